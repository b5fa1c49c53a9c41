"""A keyed table kept as numbered Parquet snapshots.

Each merge writes a complete new snapshot ``v<number>`` next to the old ones
and only then becomes visible (the highest complete number wins), so a
failed or repeated merge never leaves the table half-updated.  Readers never
see a partial write because Spark writes a ``_SUCCESS`` marker last.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def snapshot_numbers(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the complete snapshots of a table, ascending."""
    fs, hpath, jvm = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    numbers = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                numbers.append(int(name[1:]))
    return sorted(numbers)


def snapshot_path(table_dir: str, number: int) -> str:
    return posixpath.join(table_dir, f"v{number:08d}")


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete snapshot, or None for a new table."""
    numbers = snapshot_numbers(spark, table_dir)
    return spark.read.parquet(snapshot_path(table_dir, numbers[-1])) if numbers else None


def write_next(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next snapshot and return its path."""
    numbers = snapshot_numbers(df.sparkSession, table_dir)
    path = snapshot_path(table_dir, (numbers[-1] + 1) if numbers else 1)
    df.write.mode("overwrite").parquet(path)
    return path
