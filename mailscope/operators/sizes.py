"""Declared-size statistics of the File manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from mailscope.functions.archive import custodian_folder
from mailscope.functions.sizes import countable_size, declared_size, is_text_type


def with_sizes(files: DataFrame) -> DataFrame:
    """Adds ``size`` (double or NULL) and ``counted_size`` (size within the bigint range)."""
    raw = F.col("external_file.file_size")
    return files.withColumn("size", declared_size(raw)).withColumn("counted_size", countable_size(raw))


def text_files(files: DataFrame, needle: str = "Text") -> DataFrame:
    """Manifest rows whose FileType contains ``needle`` (case-sensitive substring)."""
    return files.where(is_text_type(F.col("file_type"), needle))


def files_at_path(files: DataFrame, file_path: str = "text_000") -> DataFrame:
    """Manifest rows whose external file path equals ``file_path`` exactly."""
    return files.where(F.col("external_file.file_path") == F.lit(file_path))


def size_aggregates() -> list[Column]:
    """``total_size, email_count, avg_size`` over rows carrying ``size``/``counted_size``."""
    total = F.sum("size")
    counted = F.count("counted_size")
    return [
        total.cast("double").alias("total_size"),
        counted.alias("email_count"),
        F.try_divide(total, counted).cast("double").alias("avg_size"),
    ]


def size_summary(files: DataFrame) -> DataFrame:
    """One row: total declared size, number of sized files, mean size.

    A single global aggregate; the partial sums are combined map-side, so
    only one row per task crosses the shuffle.
    """
    return with_sizes(files).agg(*size_aggregates())


def observed_size_summary(files: DataFrame) -> tuple[DataFrame, Observation]:
    """``size_summary`` that also reports ``total_size`` and ``email_count`` as
    job metrics, available from the returned Observation after an action."""
    observation = Observation("email_size_metrics")
    sized = with_sizes(files).observe(
        observation,
        F.sum("size").cast("double").alias("total_size"),
        F.count("counted_size").alias("email_count"),
    )
    return sized.agg(*size_aggregates()), observation


def with_folder(df: DataFrame, path_col: str) -> DataFrame:
    """Adds the custodian ``folder`` parsed from a load-file or text path."""
    return df.withColumn("folder", custodian_folder(F.col(path_col)))
