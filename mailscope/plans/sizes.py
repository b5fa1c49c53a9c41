"""Declared-size reports of the File manifest.

All reports share one parsing rule: a size is ``file_size`` trimmed of
spaces when it is a decimal number, and a sized file is counted when its
size lies within the bigint range.  Each report is a single scan and at most
one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.functions.sizes import integer_size, log2_bucket
from mailscope.functions.archive import custodian_folder
from mailscope.operators.joins import attach_custodian
from mailscope.operators.sizes import (
    files_at_path,
    observed_size_summary,
    size_aggregates,
    size_summary,
    text_files,
    with_folder,
    with_sizes,
)
from mailscope.operators.topk import top_k
from mailscope.plans.sql_rules import SIZED_FILES, folder_of
from mailscope.plans.sql_rules import integer_size as _int_size
from mailscope.sources import tables
from mailscope.workspace import ensure_checkpoint_dir, fresh_dir

PERCENTILES = (0.5, 0.9, 0.99)


def email_size_stats(spark: SparkSession, archive: str) -> DataFrame:
    """Total declared size, number of sized text files and their mean (FileType contains ``Text``).

    One scan and one aggregate.  The total and count are also published as
    job metrics (an Observation named ``email_size_metrics``, delivered to
    query listeners when the result is computed); ``email_size_stats_observed``
    returns the Observation as well.
    """
    return observed_size_summary(text_files(tables.xml_files(spark, archive)))[0]


def email_size_stats_observed(spark: SparkSession, archive: str):
    """``email_size_stats`` plus the Observation carrying ``total_size`` and ``email_count``."""
    return observed_size_summary(text_files(tables.xml_files(spark, archive)))


def email_size_stats_by_path(spark: SparkSession, archive: str, file_path: str = "text_000") -> DataFrame:
    """The same statistics for rows whose external file path is ``text_000``."""
    return size_summary(files_at_path(tables.xml_files(spark, archive), file_path))


def size_stats_by_file_type(spark: SparkSession, archive: str) -> DataFrame:
    """Size statistics per exact FileType (NULL its own group)."""
    sized = with_sizes(tables.xml_files(spark, archive))
    total, counted, avg = size_aggregates()
    return sized.groupBy("file_type").agg(
        F.count(F.lit(1)).alias("files"),
        F.count("counted_size").alias("sized"),
        total,
        avg,
    ).select("file_type", "files", "sized", "total_size", "avg_size")


def size_stats_by_custodian(spark: SparkSession, archive: str) -> DataFrame:
    """``email_size_stats`` per custodian mailbox.

    Rows are aggregated per folder first (partial aggregation absorbs the
    hot mailbox), and only the small per-folder result meets the custodian
    table.
    """
    kept = with_sizes(text_files(tables.xml_files(spark, archive)))
    per_folder = with_folder(kept, "xml_file").groupBy("folder").agg(
        F.sum("size").alias("_total"), F.count("counted_size").alias("_count")
    )
    with_id = attach_custodian(per_folder, tables.custodians(spark, archive))
    total = F.sum("_total")
    count = F.sum("_count").cast("bigint")
    return with_id.groupBy("custodian_id").agg(
        total.cast("double").alias("total_size"),
        count.alias("email_count"),
        F.try_divide(total, count).cast("double").alias("avg_size"),
    )


def size_histogram(spark: SparkSession, archive: str) -> DataFrame:
    """Sized text files per power-of-two size bucket (sizes below 1 in bucket -1)."""
    kept = with_sizes(text_files(tables.xml_files(spark, archive))).where(F.col("counted_size").isNotNull())
    return kept.groupBy(log2_bucket(F.col("counted_size")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("counted_size").cast("double").alias("total_size"),
    )


def largest_text_files(spark: SparkSession, archive: str, k: int = 100) -> DataFrame:
    """The k largest text files by declared size (identical manifest rows once)."""
    kept = with_sizes(text_files(tables.xml_files(spark, archive))).where(F.col("size").isNotNull())
    rows = kept.select(
        "doc_id",
        "file_type",
        F.col("external_file.file_name").alias("file_name"),
        F.col("external_file.file_size").alias("file_size"),
        "size",
        F.col("xml_file"),
        F.col("external_file.file_path").alias("_path"),
        F.col("external_file.hash").alias("_hash"),
    ).distinct()
    order = [
        F.desc("size"),
        F.asc("doc_id"),
        F.asc_nulls_last("file_name"),
        F.asc("file_type"),
        F.asc("file_size"),
        F.asc("xml_file"),
        F.asc("_path"),
        F.asc("_hash"),
    ]
    return top_k(rows, k, order).select("doc_id", "file_type", "file_name", "file_size", "size")


def classed_by(size):
    """Number of a size's class, an eighth of a power of two; larger sizes have larger numbers."""
    eighth = lambda x: F.floor(F.log2(x) * 8)
    return F.when(size > 0, eighth(size)).when(size < 0, -20_000 - eighth(-size)).otherwise(-10_000)


def text_size_percentiles(spark: SparkSession, archive: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of the counted sizes.

    Sizes are counted first.  Their running totals are taken in two steps:
    over size classes (an eighth of a power of two, so a thousand or so), and
    within each class, so that no task sorts all distinct sizes.
    """
    kept = with_sizes(text_files(tables.xml_files(spark, archive)))
    size = F.col("counted_size").cast("double")
    ensure_checkpoint_dir(spark)
    counts = (
        kept.where("counted_size is not null").groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("class", classed_by(F.col("size")))
        .checkpoint(eager=True)
    )
    classes = counts.groupBy("class").agg(F.sum("n").alias("in_class"))
    before = Window.orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    placed = classes.select("class", F.coalesce(F.sum("in_class").over(before), F.lit(0)).alias("below"))
    within = Window.partitionBy("class").orderBy("size")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    ranked = counts.join(placed, "class").select("size", (F.col("below") + F.sum("n").over(within)).alias("upto"))
    n = total.first()["total"]
    return ranked.agg(
        F.lit(n).cast("bigint").alias("n"),
        *[F.min(F.when(F.col("upto") >= q * n, F.col("size"))).alias(name) for q, name in zip(PERCENTILES, ("p50", "p90", "p99"))],
    )


def approx_size_percentiles(spark: SparkSession, archive: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of counted sizes from a one-pass quantile sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per task and merges
    them; the rank error is at most 1/accuracy of the population.
    """
    kept = with_sizes(text_files(tables.xml_files(spark, archive)))
    q = F.percentile_approx("counted_size", list(PERCENTILES), accuracy)
    return kept.agg(F.count("counted_size").alias("n"), q.alias("_q")).select(
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def ingest_file_manifest(spark: SparkSession, archive: str, out_dir: str | None = None) -> DataFrame:
    """Flatten the File manifest into a typed table (size parsed to bigint where possible).

    The table is written as Parquet to ``out_dir`` (a fresh shared folder by
    default) and returned as read from there.
    """
    out_dir = out_dir or fresh_dir(spark, "file_manifest")
    files = tables.xml_files(spark, archive)
    flat = files.select(
        "doc_id",
        "xml_file",
        custodian_folder(F.col("xml_file")).alias("folder"),
        "file_type",
        F.col("external_file.file_path").alias("file_path"),
        F.col("external_file.file_name").alias("file_name"),
        F.col("external_file.file_size").alias("file_size_raw"),
        integer_size(F.col("external_file.file_size")).alias("size_bytes"),
        F.col("external_file.hash").alias("hash"),
    )
    flat.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


# ------------------------------------------------------------- reference SQL
# DuckDB statements computing the same results over the archive tables
# registered as views; the tests compare each query with its statement.

_SIZE_AGGS = (
    "CAST(sum(size) AS DOUBLE) AS total_size, count(counted_size) AS email_count, "
    "CAST(sum(size) / NULLIF(count(counted_size), 0) AS DOUBLE) AS avg_size"
)

EMAIL_SIZE_STATS_SQL = f"WITH {SIZED_FILES} SELECT {_SIZE_AGGS} FROM sized WHERE contains(file_type, 'Text')"

EMAIL_SIZE_STATS_BY_PATH_SQL = (
    f"WITH {SIZED_FILES} SELECT {_SIZE_AGGS} FROM sized WHERE external_file.file_path = 'text_000'"
)

SIZE_STATS_BY_FILE_TYPE_SQL = f"""WITH {SIZED_FILES}
SELECT file_type, count(*) AS files, count(counted_size) AS sized, CAST(sum(size) AS DOUBLE) AS total_size,
       CAST(sum(size) / NULLIF(count(counted_size), 0) AS DOUBLE) AS avg_size
FROM sized GROUP BY file_type"""

SIZE_STATS_BY_CUSTODIAN_SQL = f"""WITH {SIZED_FILES}
SELECT c.custodian_id, {_SIZE_AGGS}
FROM sized s LEFT JOIN custodians c ON c.folder = {folder_of('s.xml_file')}
WHERE contains(s.file_type, 'Text') GROUP BY c.custodian_id"""

SIZE_HISTOGRAM_SQL = f"""WITH {SIZED_FILES}
SELECT CAST(CASE WHEN counted_size >= 1 THEN length(bin(CAST(floor(counted_size) AS BIGINT))) - 1 ELSE -1 END AS INTEGER) AS bucket,
       count(*) AS files, CAST(sum(counted_size) AS DOUBLE) AS total_size
FROM sized WHERE contains(file_type, 'Text') AND counted_size IS NOT NULL GROUP BY 1"""

LARGEST_TEXT_FILES_SQL = f"""WITH {SIZED_FILES},
kept AS (SELECT DISTINCT doc_id, xml_file, file_type, external_file, size FROM sized
         WHERE contains(file_type, 'Text') AND size IS NOT NULL)
SELECT doc_id, file_type, external_file.file_name AS file_name, external_file.file_size AS file_size, size
FROM kept ORDER BY size DESC, doc_id, file_name NULLS LAST, file_type LIMIT 100"""

TEXT_SIZE_PERCENTILES_SQL = f"""WITH {SIZED_FILES},
pop AS (SELECT counted_size AS v FROM sized WHERE contains(file_type, 'Text') AND counted_size IS NOT NULL),
ranked AS (SELECT v, row_number() OVER (ORDER BY v) AS r, count(*) OVER () AS n FROM pop)
SELECT (SELECT count(*) FROM pop) AS n,
  (SELECT CAST(min(v) AS DOUBLE) FROM ranked WHERE r >= ceil(0.5 * n)) AS p50,
  (SELECT CAST(min(v) AS DOUBLE) FROM ranked WHERE r >= ceil(0.9 * n)) AS p90,
  (SELECT CAST(min(v) AS DOUBLE) FROM ranked WHERE r >= ceil(0.99 * n)) AS p99"""

INGEST_FILE_MANIFEST_SQL = f"""
SELECT doc_id, xml_file, {folder_of('xml_file')} AS folder, file_type,
       external_file.file_path AS file_path, external_file.file_name AS file_name,
       external_file.file_size AS file_size_raw, {_int_size('external_file.file_size')} AS size_bytes,
       external_file.hash AS hash
FROM xml_files"""
