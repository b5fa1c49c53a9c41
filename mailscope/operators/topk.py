"""Top-k selection."""

from __future__ import annotations

from pyspark.sql import DataFrame


def top_k(df: DataFrame, k: int, order) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``:
    every task keeps only its own best ``k`` rows, so no global sort runs.
    The order must be total (end with a unique key) for a stable cut-off.
    """
    return df.orderBy(*order).limit(k)
