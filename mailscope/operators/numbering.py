"""Consecutive numbers over a whole sorted table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.workspace import ensure_checkpoint_dir


def numbered(df: DataFrame, order: list[Column], name: str, parts: int | None = None) -> DataFrame:
    """``df`` with ``name``: its rows' numbers 1, 2, 3, ... in ``order``, which must leave no ties.

    The rows are sorted in ranges, one task each.  A row's number is its place
    in its range plus the size of all ranges before it, so only the ranges'
    sizes are ever brought together.  ``parts`` sets the number of ranges.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(parts, *order) if parts else df.repartitionByRange(*order)
    # The id holds the task's number in its upper bits and counts its rows in the lower 33.
    placed = ranged.sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_id", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    joined = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return joined.withColumn(name, F.col("_start") + place + 1).drop("_part", "_id", "_start")
