"""Reports joining several archive tables: custodians, catalog, reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.archive import custodian_folder, parent_doc_id, parent_dir
from mailscope.functions.recipients import RECIPIENT_ROLES, split_recipient_list
from mailscope.functions.sizes import integer_size as integer_size_of
from mailscope.functions.text import utf8_bytes
from mailscope.operators.joins import attach_custodian, join_dimension
from mailscope.operators.messages import distinct_documents, message_headers, recipient_tags
from mailscope.operators.recipients import recipient_rows
from mailscope.operators.sizes import text_files, with_sizes
from mailscope.plans.sql_rules import (
    DISTINCT_DOCS,
    SIZED_FILES,
    folder_of,
    headers_cte,
    integer_size,
    java_split,
    recipient_rows_cte,
)
from mailscope.sources import tables
from mailscope.workspace import fresh_dir


def expected_text_paths(files: DataFrame) -> DataFrame:
    """``doc_id, path``: where each manifest row says its text file was delivered.

    A row lists a text file when its external file path starts with
    ``text_`` and it names a file; the path is the load file's folder, the
    file path and the file name.
    """
    ext = F.col("external_file")
    listed = files.where(ext["file_path"].startswith("text_") & ext["file_name"].isNotNull())
    path = F.concat(parent_dir(F.col("xml_file")), ext["file_path"], F.lit("/"), ext["file_name"])
    return listed.select("doc_id", path.alias("path"), F.col("external_file.file_size").alias("file_size"))


def manifest_body_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Text files listed but not delivered (``missing_body``) and delivered but not listed.

    One full outer join on the path; both sides are reduced to distinct
    paths first.
    """
    listed = expected_text_paths(tables.xml_files(spark, archive)).select("path").distinct()
    delivered = tables.text_bodies(spark, archive).select("path")
    both = listed.withColumn("_listed", F.lit(True)).join(
        delivered.withColumn("_delivered", F.lit(True)), "path", "full_outer"
    )
    status = (
        F.when(F.col("_delivered").isNull(), F.lit("missing_body"))
        .when(F.col("_listed").isNull(), F.lit("unlisted_body"))
    )
    return both.select("path", status.alias("status")).where(F.col("status").isNotNull())


def declared_vs_actual_size(spark: SparkSession, archive: str) -> DataFrame:
    """Delivered text files whose declared integer size differs from their UTF-8 byte length."""
    declared = expected_text_paths(tables.xml_files(spark, archive)).select(
        "path", integer_size_of(F.col("file_size")).alias("declared_size")
    ).where(F.col("declared_size").isNotNull()).distinct()
    actual = tables.text_bodies(spark, archive).select("path", utf8_bytes(F.col("text")).alias("actual_bytes"))
    joined = declared.join(actual, "path")
    return joined.where(F.col("declared_size") != F.col("actual_bytes")).select(
        "path", "declared_size", "actual_bytes", (F.col("declared_size") - F.col("actual_bytes")).alias("diff")
    )


def _role_count(tag: Column, needle: str) -> Column:
    """Recipient rows a tag array yields for one role, counted without exploding."""
    matching = F.filter(tag, lambda t: t["tag_name"].contains(needle) & t["tag_value"].isNotNull())
    total = F.aggregate(
        matching, F.lit(0).cast("bigint"), lambda acc, t: acc + F.size(split_recipient_list(t["tag_value"]))
    )
    return F.coalesce(total, F.lit(0).cast("bigint"))


def documents_with_text(spark: SparkSession, archive: str) -> DataFrame:
    """``doc_id`` of documents with at least one delivered expected text file."""
    expected = expected_text_paths(tables.xml_files(spark, archive)).select("doc_id", "path")
    delivered = tables.text_bodies(spark, archive).select("path")
    return expected.join(delivered, "path", "left_semi").select("doc_id").distinct()


def message_catalog(spark: SparkSession, archive: str, out_dir: str | None = None) -> DataFrame:
    """One searchable row per document: custodian, sender, send time, subject,
    To/CC counts, attachment parent and whether its text was delivered.

    The catalog is written as Parquet to ``out_dir`` (a fresh shared folder
    by default) and returned as read from there.
    """
    out_dir = out_dir or fresh_dir(spark, "message_catalog")
    heads = message_headers(tables.xml_tags(spark, archive))
    counts = {role: _role_count(F.col("tag"), needle) for role, needle, _ in RECIPIENT_ROLES}
    columns = heads.select(
        "doc_id",
        "folder",
        "sender",
        "sent_at",
        "subject",
        counts["To"].alias("to_count"),
        counts["CC"].alias("cc_count"),
        parent_doc_id(F.col("doc_id")).alias("parent_doc_id"),
    )
    with_id = attach_custodian(distinct_documents(columns), tables.custodians(spark, archive))
    texts = documents_with_text(spark, archive).withColumn("has_text", F.lit(True))
    catalog = with_id.join(texts, "doc_id", "left").select(
        "doc_id",
        "custodian_id",
        "sender",
        "sent_at",
        "subject",
        "to_count",
        "cc_count",
        "parent_doc_id",
        F.coalesce(F.col("has_text"), F.lit(False)).alias("has_text"),
    )
    catalog.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def custodian_summary(spark: SparkSession, archive: str) -> DataFrame:
    """One row per custodian: documents, delivered text files and bytes, distinct recipients and senders.

    Each measure is reduced per mailbox folder first; only those small
    results meet the custodian table.
    """
    tags = tables.xml_tags(spark, archive)
    heads = message_headers(tags)
    per_doc = heads.groupBy("folder").agg(
        F.countDistinct("doc_id").alias("documents"), F.countDistinct("sender").alias("senders")
    )
    rows = recipient_rows(tags.withColumn("folder", custodian_folder(F.col("xml_file"))), keep=("folder",))
    per_recipient = rows.groupBy("folder").agg(F.countDistinct("email_id").alias("recipients"))
    bodies = tables.text_bodies(spark, archive).select(
        custodian_folder(F.col("path")).alias("folder"), utf8_bytes(F.col("text")).alias("bytes")
    )
    per_text = bodies.groupBy("folder").agg(
        F.count(F.lit(1)).alias("text_files"), F.sum("bytes").cast("bigint").alias("text_bytes")
    )
    result = tables.custodians(spark, archive).select("custodian_id", "folder")
    for part in (per_doc, per_text, per_recipient):
        # The per-folder results are aggregates; measuring them up front would
        # compute them twice, so adaptive execution sees their real shuffle
        # size and turns these joins into broadcasts at run time instead.
        result = result.join(part.where(F.col("folder").isNotNull()), "folder", "left")
    zero = F.lit(0).cast("bigint")
    return result.select(
        "custodian_id",
        "folder",
        F.coalesce("documents", zero).alias("documents"),
        F.coalesce("text_files", zero).alias("text_files"),
        F.coalesce("text_bytes", zero).alias("text_bytes"),
        F.coalesce("recipients", zero).alias("recipients"),
        F.coalesce("senders", zero).alias("senders"),
    )


def custodian_names(custodians: DataFrame) -> DataFrame:
    """``custodian_id, name_key``: lower-cased display name, address and aliases."""
    names = F.concat(F.array("display_name", "address"), F.coalesce("aliases", F.array().cast("array<string>")))
    return (
        custodians.select("custodian_id", F.explode(names).alias("name"))
        .where(F.col("name").isNotNull())
        .select("custodian_id", F.lower("name").alias("name_key"))
        .distinct()
    )


def mail_received_per_custodian(spark: SparkSession, archive: str) -> DataFrame:
    """How much mail each custodian received, matching recipient ids to its names.

    The name table (a few spellings per custodian) is broadcast after a size
    check, so the recipient rows, in which one custodian may fill a quarter
    of all To lists, are never shuffled by id.
    """
    cust = tables.custodians(spark, archive)
    tags = tables.xml_tags(spark, archive).select("doc_id", recipient_tags(F.col("tag")).alias("tag"))
    rows = recipient_rows(distinct_documents(tags))
    keyed = rows.select("doc_id", "role", F.lower("email_id").alias("name_key"))
    matched = join_dimension(keyed, custodian_names(cust), "name_key", "inner")
    per = matched.groupBy("custodian_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(F.col("role") == "To", 1)).alias("to_received"),
        F.countDistinct("doc_id").alias("messages"),
    )
    zero = F.lit(0).cast("bigint")
    return cust.select("custodian_id").join(per, "custodian_id", "left").select(
        "custodian_id",
        F.coalesce("received", zero).alias("received"),
        F.coalesce("to_received", zero).alias("to_received"),
        F.coalesce("messages", zero).alias("messages"),
    )


def sender_avg_size(spark: SparkSession, archive: str) -> DataFrame:
    """Per sender: messages, messages with a declared text size and their mean size."""
    heads = message_headers(tables.xml_tags(spark, archive)).where(F.col("sender").isNotNull())
    senders = heads.select("doc_id", "sender").distinct()
    files = with_sizes(text_files(tables.xml_files(spark, archive).distinct()))
    sizes = files.groupBy("doc_id").agg(F.sum("counted_size").alias("text_size"))
    joined = senders.join(sizes, "doc_id", "left")
    return joined.groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("text_size").alias("sized_messages"),
        F.avg("text_size").cast("double").alias("avg_text_size"),
    )


# ------------------------------------------------------------- reference SQL
# DuckDB statements computing the same results over the archive tables
# registered as views; the tests compare each query with its statement.

EXPECTED_SQL = """
expected AS (
  SELECT doc_id, regexp_extract(xml_file, '^(.*/)', 1) || external_file.file_path || '/' || external_file.file_name AS path,
         external_file.file_size AS file_size
  FROM xml_files WHERE starts_with(external_file.file_path, 'text_') AND external_file.file_name IS NOT NULL)"""

MANIFEST_BODY_RECONCILIATION_SQL = f"""WITH {EXPECTED_SQL}
SELECT DISTINCT path, 'missing_body' AS status FROM expected WHERE path NOT IN (SELECT path FROM text_bodies)
UNION ALL
SELECT path, 'unlisted_body' FROM text_bodies WHERE path NOT IN (SELECT path FROM expected)"""

DECLARED_VS_ACTUAL_SIZE_SQL = f"""WITH {EXPECTED_SQL},
declared AS (SELECT DISTINCT path, {integer_size('file_size')} AS declared_size FROM expected)
SELECT d.path, d.declared_size, CAST(strlen(b.text) AS BIGINT) AS actual_bytes,
       d.declared_size - strlen(b.text) AS diff
FROM declared d JOIN text_bodies b USING (path)
WHERE d.declared_size IS NOT NULL AND d.declared_size <> strlen(b.text)"""

_ROLE_COUNT = "CAST(coalesce(list_sum(list_transform(list_filter(tag, lambda t: contains(t.tag_name, '{n}') AND t.tag_value IS NOT NULL), lambda t: len({split}))), 0) AS BIGINT)"

MESSAGE_CATALOG_SQL = f"""WITH {DISTINCT_DOCS}, {headers_cte('docs')}, {EXPECTED_SQL},
has_text AS (SELECT DISTINCT doc_id FROM expected WHERE path IN (SELECT path FROM text_bodies))
SELECT h.doc_id, c.custodian_id, h.sender, h.sent_at, h.subject,
       {_ROLE_COUNT.format(n='#To', split=java_split('t.tag_value'))} AS to_count,
       {_ROLE_COUNT.format(n='#CC', split=java_split('t.tag_value'))} AS cc_count,
       CASE WHEN len(string_split(h.doc_id, '.')) = 4
            THEN array_to_string(string_split(h.doc_id, '.')[1:3], '.') END AS parent_doc_id,
       h.doc_id IN (SELECT doc_id FROM has_text) AS has_text
FROM headers h LEFT JOIN custodians c ON c.folder = h.folder"""

CUSTODIAN_SUMMARY_SQL = f"""WITH {recipient_rows_cte()}, {headers_cte()},
d AS (SELECT folder, count(DISTINCT doc_id) AS documents, count(DISTINCT sender) AS senders FROM headers GROUP BY folder),
r AS (SELECT {folder_of('xml_file')} AS folder, count(DISTINCT email_id) AS recipients FROM recipients GROUP BY 1),
t AS (SELECT {folder_of('path')} AS folder, count(*) AS text_files, CAST(sum(strlen(text)) AS BIGINT) AS text_bytes
      FROM text_bodies GROUP BY 1)
SELECT c.custodian_id, c.folder, coalesce(d.documents, 0) AS documents, coalesce(t.text_files, 0) AS text_files,
       coalesce(t.text_bytes, 0) AS text_bytes, coalesce(r.recipients, 0) AS recipients, coalesce(d.senders, 0) AS senders
FROM custodians c LEFT JOIN d USING (folder) LEFT JOIN t USING (folder) LEFT JOIN r USING (folder)"""

MAIL_RECEIVED_PER_CUSTODIAN_SQL = f"""WITH {DISTINCT_DOCS}, {recipient_rows_cte('docs')},
names AS (SELECT DISTINCT custodian_id, lower(name) AS name_key
          FROM (SELECT custodian_id, unnest([display_name, address] || coalesce(aliases, [])) AS name FROM custodians)
          WHERE name IS NOT NULL),
m AS (SELECT n.custodian_id, count(*) AS received, count(*) FILTER (WHERE r.role = 'To') AS to_received,
             count(DISTINCT r.doc_id) AS messages
      FROM recipients r JOIN names n ON lower(r.email_id) = n.name_key GROUP BY n.custodian_id)
SELECT c.custodian_id, coalesce(m.received, 0) AS received, coalesce(m.to_received, 0) AS to_received,
       coalesce(m.messages, 0) AS messages
FROM custodians c LEFT JOIN m USING (custodian_id)"""

SENDER_AVG_SIZE_SQL = f"""WITH {headers_cte()},
senders AS (SELECT DISTINCT doc_id, sender FROM headers WHERE sender IS NOT NULL),
{SIZED_FILES.replace('FROM xml_files', 'FROM (SELECT DISTINCT * FROM xml_files)')},
sizes AS (SELECT doc_id, sum(counted_size) AS text_size FROM sized WHERE contains(file_type, 'Text') GROUP BY doc_id)
SELECT s.sender, count(*) AS messages, count(z.text_size) AS sized_messages, CAST(avg(z.text_size) AS DOUBLE) AS avg_text_size
FROM senders s LEFT JOIN sizes z USING (doc_id) GROUP BY s.sender"""
