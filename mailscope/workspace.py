"""Shared working folders for jobs that write intermediate or output files.

Jobs that need a folder of their own (streaming checkpoints, hand-off files,
lineage cuts) take it under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  A fresh, uniquely
named sub-folder is used for every run, so nothing is ever cleared.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting to remove a query's shuffle files as soon as the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "mailscope", purpose, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(posixpath.join(checkpoint_root(spark), "lineage"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a table in the shared checkpoint folder and read back.

    Later steps read the table instead of computing ``df`` again, and a lost
    executor costs no more than the tasks it was running.  Loops that join a
    result with itself need this rather than ``checkpoint()``: a checkpoint
    keeps the size estimated for its plan, which such joins multiply in every
    round until planning takes longer than the work.

    The shuffle files of the write are removed at once, as nothing reads them
    again; otherwise they would lie beside those of all later steps.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
