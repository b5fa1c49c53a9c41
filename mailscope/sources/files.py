"""Readers for the archive's plain-text files.

* Extracted message bodies: one row per file with its whole content.
* Body lines: one row per line, blank lines included.
* Recipient hand-off files: ``id,weight`` lines under ``ToEmail/`` and
  ``CCEmail/``, with each line's number inside its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.sources.xml import relative_path


def scan_whole_files(spark: SparkSession, path: str | list[str], root: str | None = None) -> DataFrame:
    """``text_bodies`` shape: ``path, file_mtime, text``, one row per file.

    Each file is one row, so a single body must fit in an executor's memory;
    scale comes from the number of files.  Zero-byte files and names starting
    with ``_`` or ``.`` are skipped by Spark's file listing.
    """
    raw = spark.read.text(path, wholetext=True)
    return raw.select(
        relative_path(F.col("_metadata.file_path"), root).alias("path"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.col("value").alias("text"),
    )


def scan_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line (``line``), blank lines included, as a line reader splits them."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def scan_numbered_lines(spark: SparkSession, path: str | list[str], root: str | None = None) -> DataFrame:
    """``recipient_lines`` shape: ``path, line_no, line`` for line-oriented files.

    Line numbers are computed without pulling a whole file into one task:
    rows keep their read order inside each input split, so each line's number
    is the number of lines in earlier splits of its file plus its position in
    its own split.  Only one row per split is shuffled to find the offsets.
    """
    rows = spark.read.text(path).select(
        relative_path(F.col("_metadata.file_path"), root).alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    in_split = Window.partitionBy("path", "block_start").orderBy("read_order")
    numbered = rows.withColumn("pos", F.row_number().over(in_split))
    sizes = numbered.groupBy("path", "block_start").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("path", "block_start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return numbered.join(offsets, ["path", "block_start"]).select(
        "path", (F.col("offset") + F.col("pos")).cast("bigint").alias("line_no"), "line"
    )


def scan_handoff_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Numbered lines of the ``ToEmail`` and ``CCEmail`` part files under ``out_dir``.

    Paths are returned relative to the parent of ``out_dir``, e.g.
    ``out/ToEmail/part-00000``.
    """
    base = out_dir.rstrip("/")
    parent = base.rsplit("/", 1)[0] if "/" in base else None
    return scan_numbered_lines(spark, [f"{base}/ToEmail", f"{base}/CCEmail"], root=parent)
