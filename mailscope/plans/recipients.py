"""Recipient reports: extraction, hand-off files and rankings.

Two routes lead to a ranking of recipients:

* the original two-step route: ``extract_recipients`` writes ``id,weight``
  hand-off files, and ``top_recipients`` counts the lines of such files;
* the one-job route (``top_recipients_from_tags``), which never leaves
  Catalyst: extraction, a two-phase hash aggregate and a top-k, with one
  shuffle on the recipient id.

Every query function takes ``(spark, archive)`` where ``archive`` is the
folder holding the archive's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.functions.recipients import DEFAULT_DOMAIN
from mailscope.operators.joins import attach_custodian
from mailscope.operators.recipients import (
    count_by_recipient,
    counts_by_role,
    recipient_rows,
    rejected_handoff_lines,
    valid_handoff_rows,
)
from mailscope.operators.sizes import with_folder
from mailscope.operators.topk import top_k
from mailscope.operators.views import sql_over_views
from mailscope.plans.sql_rules import HANDOFF, folder_of, recipient_rows_cte
from mailscope.sinks.files import write_handoff_files
from mailscope.sources import tables
from mailscope.sources.files import scan_handoff_lines
from mailscope.workspace import fresh_dir

TOP_K = 100


# ---------------------------------------------------------------- extraction


def extract_recipients_rows(tags: DataFrame, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """``role, email_id, weight`` for every To/CC piece of every Tags row."""
    return recipient_rows(tags, domain).select("role", "email_id", "weight")


def extract_recipients_to(tags: DataFrame, out_dir: str, domain: str = DEFAULT_DOMAIN) -> None:
    """Write the recipient hand-off files (``ToEmail`` and ``CCEmail``) under ``out_dir``."""
    write_handoff_files(extract_recipients_rows(tags, domain), out_dir)


def extract_recipients(
    spark: SparkSession, archive: str, out_dir: str | None = None, domain: str = DEFAULT_DOMAIN
) -> DataFrame:
    """Extract To/CC recipients and hand them over as ``id,weight`` files.

    Writes ``ToEmail`` and ``CCEmail`` under ``out_dir`` (a fresh shared
    folder by default) and returns the extracted ``role, email_id, weight``
    rows.  The tags are read once: the extracted rows are checkpointed to the
    shared folder, both role folders are written from that checkpoint, and
    the checkpoint is the result.  The rows are returned as extracted rather
    than parsed back from the files, because an id may contain a line break
    that a line-based reader would split.
    """
    out_dir = out_dir or fresh_dir(spark, "handoff")
    return write_handoff_files(extract_recipients_rows(tables.xml_tags(spark, archive), domain), out_dir)


# ------------------------------------------------------------ hand-off lines


def rank_by_count(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """``email_id, email_count``: the k ids named by most rows, ties by id."""
    counts = count_by_recipient(rows)
    return top_k(counts, k, [F.desc("email_count"), F.asc("email_id")]).select("email_id", "email_count")


def rank_by_score(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """``email_id, score``: the k ids with the greatest summed weight, ties by id."""
    counts = count_by_recipient(rows)
    return top_k(counts, k, [F.desc("score"), F.asc("email_id")]).select("email_id", "score")


def top_recipients_of_lines(lines: DataFrame, k: int = TOP_K, quarantine_dir: str | None = None) -> DataFrame:
    """Top ids of hand-off lines by line count; rejected lines go to ``quarantine_dir``."""
    if quarantine_dir:
        rejected_handoff_lines(lines).write.mode("errorifexists").parquet(quarantine_dir)
    return rank_by_count(valid_handoff_rows(lines), k)


def top_recipients(spark: SparkSession, archive: str, quarantine_dir: str | None = None) -> DataFrame:
    """Top 100 recipient ids of the hand-off lines by number of lines (weights ignored).

    Lines that cannot be parsed are written (path, line_no, line, reason) to
    ``quarantine_dir``, a fresh shared folder by default.  The result is in
    rank order.
    """
    quarantine_dir = quarantine_dir or fresh_dir(spark, "quarantine_handoff")
    return top_recipients_of_lines(tables.recipient_lines(spark, archive), TOP_K, quarantine_dir)


def top_recipients_weighted(spark: SparkSession, archive: str, quarantine_dir: str | None = None) -> DataFrame:
    """Top 100 recipient ids of the hand-off lines by summed weight (a CC line counts half).

    Lines that cannot be parsed are written to ``quarantine_dir`` (a fresh
    shared folder by default).  The result is in rank order.
    """
    quarantine_dir = quarantine_dir or fresh_dir(spark, "quarantine_handoff")
    lines = tables.recipient_lines(spark, archive)
    rejected_handoff_lines(lines).write.mode("errorifexists").parquet(quarantine_dir)
    return rank_by_score(valid_handoff_rows(lines), TOP_K)


def recipient_counts(spark: SparkSession, archive: str, out_dir: str | None = None) -> DataFrame:
    """Full per-id table of the hand-off lines: line count and summed weight.

    The table is written as Parquet to ``out_dir`` (a fresh shared folder by
    default) and returned as read from there.
    """
    out_dir = out_dir or fresh_dir(spark, "recipient_counts")
    counts = count_by_recipient(valid_handoff_rows(tables.recipient_lines(spark, archive)))
    counts.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def validate_recipient_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Hand-off lines that cannot be parsed, with the reason (``no_weight``/``bad_weight``)."""
    return rejected_handoff_lines(tables.recipient_lines(spark, archive))


def top_recipients_via_handoff(spark: SparkSession, archive: str, out_dir: str | None = None) -> DataFrame:
    """The original two-step route: write hand-off files from the tags, then rank their lines."""
    out_dir = out_dir or fresh_dir(spark, "handoff")
    extract_recipients_to(tables.xml_tags(spark, archive), out_dir)
    return top_recipients_of_lines(scan_handoff_lines(spark, out_dir))


# ------------------------------------------------------------ straight from tags


def top_recipients_from_tags(spark: SparkSession, archive: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Top 100 recipients by row count, extracted and ranked in one job."""
    return rank_by_count(recipient_rows(tables.xml_tags(spark, archive), domain))


def top_recipients_weighted_from_tags(spark: SparkSession, archive: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Top 100 recipients by summed To/CC weight, extracted and ranked in one job."""
    return rank_by_score(recipient_rows(tables.xml_tags(spark, archive), domain))


def recipient_counts_by_role(spark: SparkSession, archive: str) -> DataFrame:
    """Per id: To rows, CC rows and the weighted score to_count + 0.5 * cc_count."""
    counts = counts_by_role(recipient_rows(tables.xml_tags(spark, archive)))
    return counts.select(
        "email_id",
        "to_count",
        "cc_count",
        (F.col("to_count") + F.lit(0.5) * F.col("cc_count")).cast("double").alias("score"),
    )


def top_recipients_per_custodian(spark: SparkSession, archive: str, k: int = 10) -> DataFrame:
    """The k most frequent recipient ids in each custodian's mailbox.

    Counts are aggregated per (custodian, id) first, so the window that
    ranks them sees one row per distinct id of a mailbox, not one per line.
    """
    tags = with_folder(tables.xml_tags(spark, archive), "xml_file")
    rows = recipient_rows(tags, keep=("folder",))
    per_folder = rows.groupBy("folder", "email_id").agg(F.count(F.lit(1)).alias("email_count"))
    with_id = attach_custodian(per_folder, tables.custodians(spark, archive))
    # Folders of no custodian share the NULL custodian: merge their counts.
    per_custodian = with_id.groupBy("custodian_id", "email_id").agg(F.sum("email_count").alias("email_count"))
    rank = Window.partitionBy("custodian_id").orderBy(F.desc("email_count"), F.asc("email_id"))
    return (
        per_custodian.withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= k)
        .select("custodian_id", F.col("rank").cast("int"), "email_id", F.col("email_count").cast("bigint"))
    )




# Ranking of the hand-off lines in Spark SQL, over the parsed lines as a view.
RANK_BY_COUNT_SPARK_SQL = """
SELECT email_id, count(weight) AS email_count
FROM recipient_lines_parsed
GROUP BY email_id
ORDER BY email_count DESC, email_id
LIMIT 100
"""


def top_recipients_sql(spark: SparkSession, archive: str) -> DataFrame:
    """``top_recipients`` written as Spark SQL over a view of the valid hand-off lines."""
    valid = valid_handoff_rows(tables.recipient_lines(spark, archive))
    return sql_over_views(spark, RANK_BY_COUNT_SPARK_SQL, recipient_lines_parsed=valid)


# ------------------------------------------------------------ approximate


def approx_top_recipients(
    spark: SparkSession, archive: str, capacity: int = 10_000, support: float = 0.0075
) -> DataFrame:
    """Heavy-hitter ids of the hand-off lines in one bounded-memory pass.

    Spark's ``approx_top_k`` keeps at most ``capacity`` counters per task.  Ids
    whose estimate reaches ``support`` of all N lines are returned, which keeps
    every id of at least 1% of the lines and none below 0.5%; there can be no
    more than 1 / ``support`` of them.
    """
    valid = valid_handoff_rows(tables.recipient_lines(spark, archive))
    found = valid.agg(
        F.expr(f"approx_top_k(email_id, {int(1 / support) + 1}, {capacity})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    return (
        found.select("n", F.inline("top"))
        .where(F.col("count") >= F.lit(support) * F.col("n"))
        .select(F.col("item").alias("email_id"), F.col("count").cast("double").alias("est_count"))
    )


def approx_distinct_recipients(spark: SparkSession, archive: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct recipient ids (HyperLogLog++) and the exact row count."""
    rows = recipient_rows(tables.xml_tags(spark, archive))
    return rows.agg(
        F.approx_count_distinct("email_id", rsd).cast("double").alias("approx_ids"),
        F.count(F.lit(1)).alias("recipient_rows"),
    )


# ------------------------------------------------------------- reference SQL
# DuckDB statements computing the same results over the archive tables
# registered as views; the tests compare each query with its statement.

EXTRACT_RECIPIENTS_SQL = f"WITH {recipient_rows_cte()} SELECT role, email_id, weight FROM recipients"

TOP_RECIPIENTS_SQL = f"""WITH {HANDOFF}
SELECT email_id, count(*) AS email_count FROM valid GROUP BY email_id
ORDER BY email_count DESC, email_id LIMIT 100"""

TOP_RECIPIENTS_WEIGHTED_SQL = f"""WITH {HANDOFF}
SELECT email_id, CAST(sum(weight) AS DOUBLE) AS score FROM valid GROUP BY email_id
ORDER BY score DESC, email_id LIMIT 100"""

RECIPIENT_COUNTS_SQL = f"""WITH {HANDOFF}
SELECT email_id, count(*) AS email_count, CAST(sum(weight) AS DOUBLE) AS score FROM valid GROUP BY email_id"""

VALIDATE_RECIPIENT_LINES_SQL = f"WITH {HANDOFF} SELECT path, line_no, line, reason FROM handoff WHERE reason IS NOT NULL"

TOP_RECIPIENTS_FROM_TAGS_SQL = f"""WITH {recipient_rows_cte()}
SELECT email_id, count(*) AS email_count FROM recipients GROUP BY email_id
ORDER BY email_count DESC, email_id LIMIT 100"""

TOP_RECIPIENTS_WEIGHTED_FROM_TAGS_SQL = f"""WITH {recipient_rows_cte()}
SELECT email_id, CAST(sum(weight) AS DOUBLE) AS score FROM recipients GROUP BY email_id
ORDER BY score DESC, email_id LIMIT 100"""

RECIPIENT_COUNTS_BY_ROLE_SQL = f"""WITH {recipient_rows_cte()}
SELECT email_id, count(*) FILTER (WHERE role = 'To') AS to_count, count(*) FILTER (WHERE role = 'CC') AS cc_count,
       CAST(count(*) FILTER (WHERE role = 'To') + 0.5 * count(*) FILTER (WHERE role = 'CC') AS DOUBLE) AS score
FROM recipients GROUP BY email_id"""

TOP_RECIPIENTS_PER_CUSTODIAN_SQL = f"""WITH {recipient_rows_cte()},
counted AS (
  SELECT c.custodian_id, r.email_id, count(*) AS email_count
  FROM recipients r LEFT JOIN custodians c ON c.folder = {folder_of('r.xml_file')}
  GROUP BY c.custodian_id, r.email_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY custodian_id ORDER BY email_count DESC, email_id) AS rank FROM counted)
SELECT custodian_id, CAST(rank AS INTEGER) AS rank, email_id, email_count FROM ranked WHERE rank <= 10"""
