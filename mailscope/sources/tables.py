"""Typed readers for the archive tables stored as Parquet.

An archive directory holds one ``<name>.parquet`` per table.  Every read uses
an explicit schema, so nothing is inferred and Catalyst can prune columns and
push filters down to the Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TAG = T.StructType(
    [
        T.StructField("tag_data_type", T.StringType()),
        T.StructField("tag_name", T.StringType()),
        T.StructField("tag_value", T.StringType()),
    ]
)

EXTERNAL_FILE = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_size", T.StringType()),
        T.StructField("hash", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "custodians": T.StructType(
        [
            T.StructField("custodian_id", T.LongType()),
            T.StructField("folder", T.StringType()),
            T.StructField("display_name", T.StringType()),
            T.StructField("address", T.StringType()),
            T.StructField("aliases", T.ArrayType(T.StringType())),
            T.StructField("department", T.StringType()),
        ]
    ),
    "xml_files": T.StructType(
        [
            T.StructField("doc_id", T.StringType()),
            T.StructField("xml_file", T.StringType()),
            T.StructField("file_type", T.StringType()),
            T.StructField("external_file", EXTERNAL_FILE),
        ]
    ),
    "xml_tags": T.StructType(
        [
            T.StructField("doc_id", T.StringType()),
            T.StructField("xml_file", T.StringType()),
            T.StructField("file_mtime", T.TimestampType()),
            T.StructField("tag", T.ArrayType(TAG)),
        ]
    ),
    "text_bodies": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("file_mtime", T.TimestampType()),
            T.StructField("text", T.StringType()),
        ]
    ),
    "recipient_lines": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "review_codes": T.StructType(
        [
            T.StructField("review_id", T.LongType()),
            T.StructField("doc_id", T.StringType()),
            T.StructField("reviewer", T.StringType()),
            T.StructField("coded_at", T.TimestampType()),
            T.StructField("responsive", T.BooleanType()),
            T.StructField("privileged", T.BooleanType()),
            T.StructField("issues", T.ArrayType(T.StringType())),
        ]
    ),
}


def table_path(archive: str, name: str) -> str:
    """Location of one table inside an archive directory."""
    return posixpath.join(archive, f"{name}.parquet")


def read_table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read one archive table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(archive, name))


def custodians(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "custodians")


def xml_files(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "xml_files")


def xml_tags(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "xml_tags")


def text_bodies(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "text_bodies")


def recipient_lines(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "recipient_lines")


def review_codes(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "review_codes")
