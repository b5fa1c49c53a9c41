"""Join helpers: broadcast a small side only after proving it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of rows a dimension table may have to be broadcast.
BROADCAST_ROW_LIMIT = 100_000

#: Largest total size (bytes of the rows serialised as JSON) to be broadcast.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows totalling at most ``max_bytes``.

    Runs one bounded job: at most ``limit + 1`` rows are read and measured,
    however large the table is.
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    stats = df.limit(limit + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes")).first()
    return stats["n"] <= limit and (stats["bytes"] or 0) <= max_bytes


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on,
    how: str = "left",
    limit: int = BROADCAST_ROW_LIMIT,
    max_bytes: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Join a large fact table to a dimension table.

    The dimension is broadcast when it is proven small (``is_small``), so
    the fact side is never shuffled; a larger dimension falls back to the
    optimizer's own strategy (a shuffle join, which adaptive execution may
    still switch).
    """
    side = F.broadcast(dim) if is_small(dim, limit, max_bytes) else dim
    return fact.join(side, on, how)


def attach_custodian(df: DataFrame, custodians: DataFrame, folder_col: str = "folder") -> DataFrame:
    """Add ``custodian_id`` by matching the custodian folder; NULL when unmatched."""
    dim = custodians.select(F.col("folder").alias("_cfolder"), "custodian_id")
    joined = join_dimension(df, dim, F.col(folder_col) == F.col("_cfolder"))
    return joined.drop("_cfolder")
