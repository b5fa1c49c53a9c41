"""Restartable batch jobs: per-day recipient upserts and a resumable corpus cleaner."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.operators.corpus import cleaned_files, require_unique_base_names
from mailscope.operators.messages import distinct_documents, recipient_tags
from mailscope.operators.recipients import recipient_rows
from mailscope.sinks.files import finished_files, publish_text_files
from mailscope.sinks.versions import completed_versions, latest_rows, read_versions, write_version
from mailscope.sources import tables
from mailscope.workspace import fresh_dir

_STATE_COLUMNS = ("doc_id", "tag_pos", "piece_pos", "role", "email_id", "weight")


def applied_batches(spark: SparkSession, table_dir: str) -> dict[int, str | None]:
    """What each finished version of the table holds, as given when it was written."""
    log = read_versions(spark, table_dir)
    if log is None:
        return {}
    found = {r["_version"]: r["contents"] for r in log.groupBy("_version").agg(F.max("contents").alias("contents")).collect()}
    return dict.fromkeys(completed_versions(spark, table_dir)) | found


def upsert_recipient_rows(
    spark: SparkSession, tags_batch: DataFrame, table_dir: str, batch_no: int, contents: str | None = None
) -> None:
    """Apply one batch of Tags rows to the recipient-row table kept in ``table_dir``.

    The table is keyed by (doc_id, role, position) and kept as a log of
    versions, one per batch, merged on read: a doc_id present in a later
    batch replaces all its earlier rows.  Each batch writes only its own
    documents' rows (plus one marker per document, so a document that now
    has no recipients also replaces its earlier rows), so a day costs what
    its input costs.  Applying a batch again replaces its version.
    ``contents`` is kept with it and tells later runs what it was made from.
    """
    docs = distinct_documents(tags_batch.select("doc_id", recipient_tags(F.col("tag")).alias("tag")))
    rows = recipient_rows(docs, keep=("doc_id",)).select(*_STATE_COLUMNS)
    markers = docs.select(
        "doc_id",
        F.lit(None).cast("int").alias("tag_pos"),
        F.lit(None).cast("int").alias("piece_pos"),
        F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("string").alias("email_id"),
        F.lit(None).cast("double").alias("weight"),
    )
    write_version(rows.unionByName(markers).withColumn("contents", F.lit(contents).cast("string")), table_dir, batch_no)


def current_recipient_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's current rows: each doc_id's rows from the last batch that held it."""
    log = read_versions(spark, table_dir)
    if log is None:
        return spark.createDataFrame([], "doc_id string, tag_pos int, piece_pos int, role string, email_id string, weight double")
    return latest_rows(log, ["doc_id"]).where(F.col("role").isNotNull()).select(*_STATE_COLUMNS)


def recipient_counts_upsert(spark: SparkSession, archive: str, table_dir: str | None = None) -> DataFrame:
    """Recipient counts maintained by upserting one UTC day of Tags rows at a time.

    Days are applied in order, each as the version numbered by its date.  A
    rerun applies the days without a finished version and those to which
    documents were delivered since; a day that arrives late takes its place
    between those applied already.  Returns ``email_id, email_count, to_count,
    cc_count`` over the current table, where every document counts once.
    """
    table_dir = table_dir or fresh_dir(spark, "recipient_upsert")
    tags = tables.xml_tags(spark, archive)
    day = F.to_date(F.to_utc_timestamp("file_mtime", F.current_timezone()))
    # One row per distinct day: the list is bounded by the archive's time span.
    held = F.concat_ws(" ", F.count(F.lit(1)), F.bit_xor(F.xxhash64("doc_id", "xml_file", "file_mtime")))
    days = tags.groupBy(day.alias("d")).agg(held.alias("contents")).orderBy("d").collect()
    applied = applied_batches(spark, table_dir)
    for d, contents in days:
        number = (d - dt.date(1970, 1, 1)).days
        if applied.get(number) == contents:
            continue
        start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
        within = (F.col("file_mtime") >= F.lit(start)) & (F.col("file_mtime") < F.lit(start + dt.timedelta(days=1)))
        upsert_recipient_rows(spark, tags.where(within), table_dir, number, contents)
    state = current_recipient_rows(spark, table_dir)
    return state.groupBy("email_id").agg(
        F.count(F.lit(1)).alias("email_count"),
        F.count(F.when(F.col("role") == "To", 1)).alias("to_count"),
        F.count(F.when(F.col("role") == "CC", 1)).alias("cc_count"),
    )


def clean_corpus_resume(spark: SparkSession, archive: str, out_dir: str | None = None) -> DataFrame:
    """``clean_corpus`` as a restartable batch.

    Finished inputs are recorded in a ledger in the output folder as soon as
    their files are published, a few at a time, and a rerun cleans only the
    inputs not in it.  Files are written to a temporary name and renamed, so a
    file is never seen half-written; one published just before a stop and not
    yet recorded is rewritten with the same bytes.  A rerun after completion
    writes nothing.  Returns ``file_name, text`` of every input.
    """
    out_dir = out_dir or fresh_dir(spark, "clean_corpus_resume")
    bodies = tables.text_bodies(spark, archive)
    require_unique_base_names(bodies)
    todo = bodies.join(finished_files(spark, out_dir).select("path"), "path", "left_anti")
    files = cleaned_files(todo).select("path", "file_name", "text")
    publish_text_files(files, out_dir, record=True).write.format("noop").mode("overwrite").save()
    return cleaned_files(bodies).select("file_name", "text")
