"""Readers for EDRM XML load files.

A load file holds ``<Document DocID=...>`` elements, each with a ``<Tags>``
list of ``<Tag TagName TagDataType TagValue/>`` and a ``<Files>`` list of
``<File FileType><ExternalFile FilePath FileName FileSize Hash/></File>``.

Every reader passes an explicit schema (nothing is inferred, and a numeric
looking size stays text), fails on a malformed record instead of silently
dropping the rest of its file, and keeps attribute values untrimmed, because
leading and trailing blanks in recipient lists change the extracted ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_XML_TAG = T.StructType(
    [
        T.StructField("_TagDataType", T.StringType()),
        T.StructField("_TagName", T.StringType()),
        T.StructField("_TagValue", T.StringType()),
    ]
)

_XML_EXTERNAL_FILE = T.StructType(
    [
        T.StructField("_FilePath", T.StringType()),
        T.StructField("_FileName", T.StringType()),
        T.StructField("_FileSize", T.StringType()),
        T.StructField("_Hash", T.StringType()),
    ]
)

_XML_FILE = T.StructType(
    [
        T.StructField("_FileType", T.StringType()),
        T.StructField("ExternalFile", _XML_EXTERNAL_FILE),
    ]
)

#: Schema of one ``<File>`` row.
FILE_ROW = _XML_FILE

#: Schema of one ``<Tags>`` row.
TAGS_ROW = T.StructType([T.StructField("Tag", T.ArrayType(_XML_TAG))])

#: Schema of one ``<Document>`` row, with its tags and files.
DOCUMENT_ROW = T.StructType(
    [
        T.StructField("_DocID", T.StringType()),
        T.StructField("Tags", TAGS_ROW),
        T.StructField("Files", T.StructType([T.StructField("File", T.ArrayType(_XML_FILE))])),
    ]
)


def _xml_reader(spark: SparkSession, row_tag: str, schema: T.StructType):
    return (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("mode", "FAILFAST")
        .option("ignoreSurroundingSpaces", "false")
        .option("attributePrefix", "_")
        .schema(schema)
    )


def decoded_path(uri_col):
    """A file URI from ``_metadata.file_path`` with its percent-encoding removed.

    ``+`` is left as written by the encoder, so it is protected before
    decoding (``url_decode`` would turn it into a space).
    """
    return F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B")))


def relative_path(path_col, root: str | None):
    """A file URI decoded and made relative to ``root`` (the archive directory), when given."""
    path_col = decoded_path(path_col)
    if root is None:
        return path_col
    prefix = root.rstrip("/") + "/"
    uri_prefix = "file:" + prefix if prefix.startswith("/") else prefix
    rest = 1 << 30
    return (
        F.when(path_col.startswith(F.lit(uri_prefix)), F.substring(path_col, len(uri_prefix) + 1, rest))
        .when(path_col.startswith(F.lit(prefix)), F.substring(path_col, len(prefix) + 1, rest))
        .otherwise(path_col)
    )


def scan_file_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``<File>`` element: ``_FileType`` and the nested ``ExternalFile``."""
    return _xml_reader(spark, "File", FILE_ROW).load(path)


def scan_tags_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``<Tags>`` element, its children as an array of structs."""
    return _xml_reader(spark, "Tags", TAGS_ROW).load(path)


def scan_documents(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """One row per ``<Document>``, with the load file it came from and its mtime."""
    docs = _xml_reader(spark, "Document", DOCUMENT_ROW).load(path)
    return docs.select(
        F.col("_DocID").alias("doc_id"),
        relative_path(F.col("_metadata.file_path"), root).alias("xml_file"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.col("Tags.Tag").alias("tag_xml"),
        F.col("Files.File").alias("file_xml"),
    )


def file_manifest(documents: DataFrame) -> DataFrame:
    """``xml_files`` shape: one row per File element of each Document."""
    files = documents.select("doc_id", "xml_file", F.explode("file_xml").alias("f"))
    return files.select(
        "doc_id",
        "xml_file",
        F.col("f._FileType").alias("file_type"),
        F.when(
            F.col("f.ExternalFile").isNotNull(),
            F.struct(
                F.col("f.ExternalFile._FilePath").alias("file_path"),
                F.col("f.ExternalFile._FileName").alias("file_name"),
                F.col("f.ExternalFile._FileSize").alias("file_size"),
                F.col("f.ExternalFile._Hash").alias("hash"),
            ),
        ).alias("external_file"),
    )


def message_tags(documents: DataFrame) -> DataFrame:
    """``xml_tags`` shape: one row per Document with its tags in document order."""
    return documents.select(
        "doc_id",
        "xml_file",
        "file_mtime",
        F.transform(
            "tag_xml",
            lambda t: F.struct(
                t["_TagDataType"].alias("tag_data_type"),
                t["_TagName"].alias("tag_name"),
                t["_TagValue"].alias("tag_value"),
            ),
        ).alias("tag"),
    )
