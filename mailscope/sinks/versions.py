"""A keyed table kept as a log of numbered versions, merged on read.

Each batch writes only its own rows, to folder ``v<number>``; a folder
counts once Spark's ``_SUCCESS`` marker is in it, and rewriting a version
replaces it whole, so re-running a batch is harmless.  Readers take, per key,
the rows of the highest version that touched the key.  Writing costs what
the batch costs, instead of rewriting the whole table each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.sinks.snapshots import snapshot_numbers, snapshot_path

VERSION = "_version"


def completed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the versions fully written, ascending."""
    return snapshot_numbers(spark, table_dir)


def write_version(df: DataFrame, table_dir: str, number: int) -> None:
    """Write ``df`` as version ``number`` (replacing an unfinished earlier attempt)."""
    df.write.mode("overwrite").parquet(snapshot_path(table_dir, number))


def read_versions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """All completed versions, with their number in column ``_version``."""
    numbers = completed_versions(spark, table_dir)
    if not numbers:
        return None
    paths = [snapshot_path(table_dir, n) for n in numbers]
    rows = spark.read.parquet(*paths)
    number = F.regexp_extract(F.col("_metadata.file_path"), r"/v([0-9]+)/[^/]*$", 1).cast("int")
    return rows.withColumn(VERSION, number)


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the highest version per key (all rows of that version are kept).

    The highest version per key is found with a hash aggregate and joined
    back, so no key's rows are sorted together in one task.
    """
    newest = log.groupBy(*keys).agg(F.max(VERSION).alias(VERSION))
    return log.join(newest, [*keys, VERSION]).drop(VERSION)
