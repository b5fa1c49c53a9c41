"""Incremental versions of the archive jobs on Structured Streaming.

Every job reads its table as a stream of landing files and keeps progress
(and any aggregation state) in a checkpoint folder.  Results are published
under the micro-batch id, so a micro-batch replayed after a failure rewrites
the same output and every input row counts exactly once across restarts:

* small results (one row, or one row per month) are published whole, as
  numbered snapshots;
* keyed results (per recipient id, per document) are published in update
  mode: each micro-batch writes only the keys it changed, as a numbered
  version, and readers take each key's newest version (merge on read).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailscope.operators.corpus import cleaned_files, require_unique_base_names
from mailscope.operators.messages import message_headers
from mailscope.operators.recipients import recipient_rows
from mailscope.operators.sizes import size_aggregates, text_files, with_sizes
from mailscope.plans.review import CODE_COLUMNS
from mailscope.sinks.files import finished_files, path_exists, publish_text_files
from mailscope.sinks.snapshots import read_latest, snapshot_path
from mailscope.sinks.versions import latest_rows, read_versions, write_version
from mailscope.sources.tables import SCHEMAS

PARTITIONS = "spark.sql.shuffle.partitions"


def read_landing(spark: SparkSession, table: str, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of one archive table from Parquet files landing in ``landing_dir``.

    Files are taken oldest first, so rows arrive in landing order.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _publish_snapshots(result_dir: str):
    """foreachBatch sink writing each batch's full result as snapshot ``v<batch id>``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(snapshot_path(result_dir, batch_id + 1))

    return publish


def _publish_versions(result_dir: str):
    """foreachBatch sink writing each batch's changed keys as version ``v<batch id>``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, result_dir, batch_id + 1)

    return publish


def _start(df: DataFrame, checkpoint_dir: str, sink, output_mode: str, available_now: bool) -> StreamingQuery:
    """Start a stream whose state has at most two partitions per core.

    Every micro-batch writes files for each partition of the state and of the
    result, however few rows it has.  A query keeps the number it first
    started with; other queries of the session keep the session's.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir).outputMode(output_mode).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    spark = df.sparkSession
    partitions = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, min(int(partitions), 2 * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, partitions)


def stream_recipient_counts(
    tags: DataFrame, checkpoint_dir: str, result_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Running To/CC counts per recipient id (repeated Tags rows count again).

    A keyed streaming aggregation: Spark's state store keeps the counts and
    checkpoints them with the stream's progress.  In update mode each trigger
    publishes only the ids whose counts changed; ``recipient_counts_result``
    reads the current table.
    """
    rows = recipient_rows(tags)
    counts = rows.groupBy("email_id").agg(
        F.count(F.lit(1)).alias("email_count"),
        F.count(F.when(F.col("role") == "To", 1)).alias("to_count"),
        F.count(F.when(F.col("role") == "CC", 1)).alias("cc_count"),
    )
    return _start(counts, checkpoint_dir, _publish_versions(result_dir), "update", available_now)


RECIPIENT_COUNTS_SCHEMA = "email_id string, email_count bigint, to_count bigint, cc_count bigint"
SIZE_STATS_SCHEMA = "total_size double, email_count bigint, avg_size double"
MONTHLY_SCHEMA = "month string, messages bigint"


def recipient_counts_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """Current counts published by ``stream_recipient_counts`` (empty before any row)."""
    log = read_versions(spark, result_dir)
    if log is None:
        return spark.createDataFrame([], RECIPIENT_COUNTS_SCHEMA)
    return latest_rows(log, ["email_id"])


def stream_size_stats(files: DataFrame, checkpoint_dir: str, result_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running total declared text size, sized-file count and mean (one global state row)."""
    stats = with_sizes(text_files(files)).agg(*size_aggregates())
    return _start(stats, checkpoint_dir, _publish_snapshots(result_dir), "complete", available_now)


def stream_monthly_volume(tags: DataFrame, checkpoint_dir: str, result_dir: str, available_now: bool = True) -> StreamingQuery:
    """Messages per UTC send month; a doc_id already seen is ignored.

    The set of seen doc_ids is kept in the state store (it must survive
    restarts, and late documents still count, so it has no watermark).
    """
    heads = message_headers(tags).where(F.col("sent_at").isNotNull()).select("doc_id", "sent_at")
    first_seen = heads.dropDuplicates(["doc_id"])
    month = F.date_format(F.to_utc_timestamp("sent_at", F.current_timezone()), "yyyy-MM")
    counts = first_seen.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("messages"))
    return _start(counts, checkpoint_dir, _publish_snapshots(result_dir), "complete", available_now)


def stream_monthly_volume_watermark(
    tags: DataFrame, checkpoint_dir: str, result_dir: str, lateness: str = "45 days", available_now: bool = True
) -> StreamingQuery:
    """Messages per send month, each month emitted once when final.

    A watermark on the month's start (``lateness`` behind the latest send
    time seen) bounds the state: a month is emitted in append mode once the
    watermark passes it, its de-duplication state is dropped, and rows for
    months already final are discarded as too late.  Each batch's newly
    final months are appended under ``result_dir``.
    """
    heads = message_headers(tags).where(F.col("sent_at").isNotNull())
    month_start = F.date_trunc("month", F.to_utc_timestamp("sent_at", F.current_timezone()))
    dated = heads.select("doc_id", month_start.alias("month_start")).withWatermark("month_start", lateness)
    unique = dated.dropDuplicatesWithinWatermark(["doc_id"])
    counts = unique.groupBy("month_start").agg(F.count(F.lit(1)).alias("messages")).select(
        F.date_format("month_start", "yyyy-MM").alias("month"), "messages"
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(result_dir, f"batch={batch_id}"))

    return _start(counts, checkpoint_dir, append, "append", available_now)


def stream_review_codes_latest(
    codes: DataFrame, checkpoint_dir: str, result_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep each document's current review code as codes stream in, in any order.

    The state store keeps, per doc_id, the code with the greatest
    (coded_at, review_id) seen so far, so an older code arriving later never
    replaces a newer one.  Each trigger publishes the documents it touched;
    ``review_codes_result`` reads the current table.
    """
    ordered = F.struct(F.col("coded_at"), F.col("review_id"))
    payload = F.struct(*[F.col(c) for c in CODE_COLUMNS if c != "doc_id"])
    best = codes.groupBy("doc_id").agg(F.max_by(payload, ordered).alias("c"))
    current = best.select("doc_id", *[F.col(f"c.{c}").alias(c) for c in CODE_COLUMNS if c != "doc_id"])
    return _start(current, checkpoint_dir, _publish_versions(result_dir), "update", available_now)


def review_codes_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """Current codes published by ``stream_review_codes_latest`` (empty before any row)."""
    log = read_versions(spark, result_dir)
    if log is None:
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["review_codes"] if f.name in CODE_COLUMNS)
        return spark.createDataFrame([], schema).select(*CODE_COLUMNS)
    return latest_rows(log, ["doc_id"])


def stream_clean_corpus(bodies: DataFrame, checkpoint_dir: str, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Clean each landing text file of stop words and write its cleaned copy once.

    Output files are published atomically under their base names; a replayed
    batch rewrites identical bytes, so no file is lost, duplicated or
    half-written across restarts.  A file whose base name was published from
    another path before is refused.
    """

    def clean(batch: DataFrame, batch_id: int) -> None:
        require_unique_base_names(batch)
        files = cleaned_files(batch).select("path", "file_name", "text")
        known = finished_files(batch.sparkSession, out_dir).withColumnRenamed("path", "earlier")
        clash = files.join(known, "file_name").where("path <> earlier").select("file_name", "earlier", "path").first()
        if clash:
            raise ValueError(f"{clash['path']} would overwrite {clash['file_name']}, published from {clash['earlier']}")
        publish_text_files(files, out_dir, record=True).write.format("noop").mode("overwrite").save()

    return _start(bodies, checkpoint_dir, clean, "append", available_now)


def latest_result(spark: SparkSession, result_dir: str) -> DataFrame | None:
    """The newest published snapshot of a streaming job's result (None before any)."""
    return read_latest(spark, result_dir)


def size_stats_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """Current statistics of ``stream_size_stats``; before any row: no size, count 0."""
    latest = read_latest(spark, result_dir)
    return latest if latest is not None else spark.createDataFrame([(None, 0, None)], SIZE_STATS_SCHEMA)


def monthly_volume_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """Current counts of ``stream_monthly_volume`` (empty before any row)."""
    latest = read_latest(spark, result_dir)
    return latest if latest is not None else spark.createDataFrame([], MONTHLY_SCHEMA)


def final_months_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """Months emitted so far by ``stream_monthly_volume_watermark``."""
    if not path_exists(spark, result_dir):
        return spark.createDataFrame([], MONTHLY_SCHEMA)
    return spark.read.parquet(posixpath.join(result_dir, "batch=*")).select("month", "messages")
