"""Review-coding reports: current decision per document, conflicts, privilege log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.archive import parent_doc_id
from mailscope.operators.joins import attach_custodian
from mailscope.operators.messages import message_headers
from mailscope.operators.numbering import numbered
from mailscope.sinks.snapshots import read_latest, write_next
from mailscope.plans.sql_rules import DISTINCT_DOCS, headers_cte
from mailscope.sources import tables
from mailscope.workspace import fresh_dir

CODE_COLUMNS = ("doc_id", "review_id", "reviewer", "coded_at", "responsive", "privileged")


def latest_codes(codes: DataFrame) -> DataFrame:
    """Per doc_id the code with the greatest ``coded_at``, then the greatest ``review_id``.

    ``max_by`` over a struct ordered by (coded_at, review_id) is a plain
    hash aggregate: partial maxima are combined map-side, with no sort and no
    window, so a heavily coded document costs one row per task.
    """
    ordered = F.struct(F.col("coded_at"), F.col("review_id"))
    payload = F.struct(*[F.col(c) for c in CODE_COLUMNS if c != "doc_id"])
    best = codes.groupBy("doc_id").agg(F.max_by(payload, ordered).alias("c"))
    return best.select("doc_id", *[F.col(f"c.{c}").alias(c) for c in CODE_COLUMNS if c != "doc_id"])


def merge_codes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new coding rows into a table of current codes.

    A row is replaced only by a later code; merging the same codes again
    changes nothing (the merge is idempotent and order-free).
    """
    cols = list(CODE_COLUMNS)
    return latest_codes(current.select(*cols).unionByName(incoming.select(*cols)))


def review_codes_latest(spark: SparkSession, archive: str, table_dir: str | None = None) -> DataFrame:
    """The current review code of every document.

    The codes are merged into the keyed table kept as snapshots in
    ``table_dir`` (a fresh shared folder by default; created if absent) and
    the new snapshot is returned; merging the same codes again yields the
    same table.  ``latest_codes`` computes the same rows without a table.
    """
    table_dir = table_dir or fresh_dir(spark, "review_codes")
    codes = tables.review_codes(spark, archive)
    current = read_latest(spark, table_dir)
    merged = latest_codes(codes) if current is None else merge_codes(current, codes)
    return spark.read.parquet(write_next(merged, table_dir))


def review_conflicts(spark: SparkSession, archive: str) -> DataFrame:
    """Documents with both a responsive and a non-responsive code, with vote counts."""
    codes = tables.review_codes(spark, archive)
    votes = codes.groupBy("doc_id").agg(
        F.countDistinct("review_id").alias("reviews"),
        F.countDistinct(F.when(F.col("responsive"), F.col("review_id"))).alias("yes_votes"),
        F.countDistinct(F.when(~F.col("responsive"), F.col("review_id"))).alias("no_votes"),
    ).where((F.col("yes_votes") > 0) & (F.col("no_votes") > 0))
    current = latest_codes(codes).select("doc_id", F.col("responsive").alias("current_responsive"))
    return votes.join(current, "doc_id").select("doc_id", "reviews", "yes_votes", "no_votes", "current_responsive")


def document_headers(spark: SparkSession, archive: str) -> DataFrame:
    """One row per doc_id: ``custodian_id, sender, sent_at, subject`` (first copy)."""
    heads = message_headers(tables.xml_tags(spark, archive)).select(
        "doc_id", "folder", "sender", "sent_at", "subject"
    ).distinct()
    return attach_custodian(heads, tables.custodians(spark, archive)).drop("folder")


def privilege_log(spark: SparkSession, archive: str) -> DataFrame:
    """Every document whose current code is privileged, with its headers and deciding reviewer."""
    current = latest_codes(tables.review_codes(spark, archive)).where(F.col("privileged"))
    heads = document_headers(spark, archive)
    return current.join(heads, "doc_id", "left").select(
        "doc_id", "custodian_id", "sender", "sent_at", "subject", "reviewer", "coded_at"
    )


def production_set(spark: SparkSession, archive: str, out_dir: str | None = None) -> DataFrame:
    """Everything to hand over: responsive, not privileged messages with their attachments, numbered from 1.

    An attachment follows its message unless it is privileged itself.  The
    list is written to ``out_dir``, which must not exist yet (by default a
    fresh shared folder), and returned as read from there.
    """
    out_dir = out_dir or fresh_dir(spark, "production")
    codes = latest_codes(tables.review_codes(spark, archive))
    documents = tables.xml_tags(spark, archive).select("doc_id").distinct()
    documents = documents.withColumn("parent_doc_id", parent_doc_id(F.col("doc_id")))
    heads = message_headers(tables.xml_tags(spark, archive)).select(F.col("doc_id").alias("message_id"), "sent_at")
    approved = codes.where("responsive and privileged is not true").select(F.col("doc_id").alias("message_id"))
    messages = heads.where(parent_doc_id(F.col("message_id")).isNull()).distinct().join(approved, "message_id")
    produced = (
        documents.withColumn("message_id", F.coalesce("parent_doc_id", "doc_id"))
        .join(messages, "message_id")
        .join(codes.where("privileged").select("doc_id"), "doc_id", "left_anti")
    )
    order = [F.asc_nulls_last("sent_at"), F.asc("message_id"), F.asc_nulls_first("parent_doc_id"), F.asc("doc_id")]
    rows = numbered(produced, order, "production_no")
    rows.select("production_no", "doc_id", "parent_doc_id", "sent_at").write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


# ------------------------------------------------------------- reference SQL
# DuckDB statements computing the same results over the archive tables
# registered as views; the tests compare each query with its statement.

_LATEST = """
latest AS (SELECT doc_id, review_id, reviewer, coded_at, responsive, privileged FROM review_codes
           QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY coded_at DESC, review_id DESC) = 1)"""

REVIEW_CODES_LATEST_SQL = f"WITH {_LATEST} SELECT * FROM latest"

REVIEW_CONFLICTS_SQL = f"""WITH {_LATEST},
votes AS (SELECT doc_id, count(DISTINCT review_id) AS reviews,
                 count(DISTINCT review_id) FILTER (WHERE responsive) AS yes_votes,
                 count(DISTINCT review_id) FILTER (WHERE NOT responsive) AS no_votes
          FROM review_codes GROUP BY doc_id)
SELECT v.doc_id, v.reviews, v.yes_votes, v.no_votes, l.responsive AS current_responsive
FROM votes v JOIN latest l USING (doc_id) WHERE v.yes_votes > 0 AND v.no_votes > 0"""

PRIVILEGE_LOG_SQL = f"""WITH {_LATEST}, {DISTINCT_DOCS}, {headers_cte('docs')}
SELECT l.doc_id, c.custodian_id, h.sender, h.sent_at, h.subject, l.reviewer, l.coded_at
FROM latest l LEFT JOIN headers h USING (doc_id) LEFT JOIN custodians c ON c.folder = h.folder
WHERE l.privileged"""

PRODUCTION_SET_SQL = f"""WITH {_LATEST}, {DISTINCT_DOCS}, {headers_cte('docs')},
parts AS (SELECT doc_id, sent_at, string_split(doc_id, '.') AS p FROM headers),
family AS (SELECT doc_id, sent_at, CASE WHEN len(p) = 4 THEN array_to_string(p[1:3], '.') END AS parent_doc_id FROM parts)
SELECT row_number() OVER (ORDER BY m.sent_at NULLS LAST, m.doc_id, d.parent_doc_id IS NOT NULL, d.doc_id) AS production_no,
       d.doc_id, d.parent_doc_id, m.sent_at
FROM family d JOIN family m ON m.doc_id = coalesce(d.parent_doc_id, d.doc_id) AND m.parent_doc_id IS NULL
JOIN latest l ON l.doc_id = m.doc_id AND l.responsive AND l.privileged IS NOT TRUE
LEFT JOIN latest own ON own.doc_id = d.doc_id WHERE own.privileged IS NOT TRUE"""
