"""Nearest neighbours by collision-counting hashing.

The vectors are projected on ``PROJECTIONS`` random lines, and each line keeps
them as one sorted array.  A query opens a window around its own place on
every line.  A vector that lies in enough of the windows is verified by its
exact distance.  Until enough neighbours are found within the current radius,
the radius grows and all windows with it (virtual rehashing), so no further
hash tables are needed.

Every batch of vectors is indexed and searched on its own; the best of all
batches are merged.  The queries are sent to all tasks, ``QUERIES`` at a time.

Vectors that are null, zero, or hold null or non-finite components take no
part.  Only vectors of equal length are compared.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROJECTIONS = 32
#: A vector at the current radius lies in a window with probability 0.87; this share of the windows is asked for.
WINDOW = 3.0
THRESHOLD = 0.7
GROWTH = 1.3
QUERIES = 20_000
K = 10

FOUND = "query_id long, vec_id long, score double"


class CollisionIndex:
    """Sorted projections of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(float)
        self.lines = np.random.default_rng(0).standard_normal((vectors.shape[1], PROJECTIONS))
        places = self.vectors @ self.lines
        self.order = np.argsort(places, axis=0, kind="stable").T.copy()
        self.places = np.sort(places, axis=0).T.copy()
        self.least = max(float(places.std()) * 0.1, 1e-9)

    def nearest(self, query: np.ndarray, itself: int, k: int = K) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found, ties by id."""
        centre = query @ self.lines
        counts, open_ = np.zeros(len(self.ids), np.int64), self.ids != itself
        low = high = [np.searchsorted(p, c) for p, c in zip(self.places, centre)]
        rows, distances, radius = np.zeros(0, np.int64), np.zeros(0), self.least
        left = int(open_.sum())
        while left:
            half = WINDOW / 2 * radius
            wider = [(np.searchsorted(p, c - half), np.searchsorted(p, c + half, "right")) for p, c in zip(self.places, centre)]
            new = [part for o, a, b, (x, y) in zip(self.order, low, high, wider) for part in (o[min(x, a) : a], o[b : max(y, b)])]
            low, high = [min(a, x) for a, (x, _) in zip(low, wider)], [max(b, y) for b, (_, y) in zip(high, wider)]
            counts += np.bincount(np.concatenate(new), minlength=len(counts))
            fresh = np.flatnonzero(open_ & (counts >= THRESHOLD * PROJECTIONS))
            if len(fresh):
                open_[fresh] = False
                left -= len(fresh)
                rows = np.append(rows, fresh)
                distances = np.append(distances, np.sqrt(((self.vectors[fresh] - query) ** 2).sum(axis=1)))
                if (distances <= radius).sum() >= k:
                    break
            elif len(rows) >= k and (distances <= radius).sum() >= k:
                break
            radius *= GROWTH
        best = np.lexsort((self.ids[rows], distances))[:k]
        return self.ids[rows[best]], distances[best]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.where("vec_id is not null and embedding is not null").where(finite)
    return known.where(F.exists("embedding", lambda x: x != 0)).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def _by_length(rows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrices of the vectors in a pandas frame, one for each length."""
    for _, part in rows.groupby(rows["embedding"].str.len()):
        yield part["vec_id"].to_numpy(), np.stack(part["embedding"].to_list()).astype(float)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` nearest other vectors found."""
    spark = vectors.sparkSession
    vectors, queries = usable(vectors), usable(queries)
    rounds = max(1, -(-queries.count() // QUERIES))
    found = spark.createDataFrame([], FOUND)
    for i in range(rounds):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == i).toPandas()
        shared = spark.sparkContext.broadcast([(ids, matrix) for ids, matrix in _by_length(asked)])

        def search(batches, shared=shared):
            import pandas as pd

            for batch in batches:
                for ids, matrix in _by_length(batch):
                    index = CollisionIndex(ids, matrix)
                    for query_ids, wanted in shared.value:
                        if wanted.shape[1] != matrix.shape[1]:
                            continue
                        near = [index.nearest(query, query_id, k) for query_id, query in zip(query_ids.tolist(), wanted)]
                        yield pd.DataFrame({
                            "query_id": np.repeat(query_ids, [len(found) for found, _ in near]),
                            "vec_id": np.concatenate([found for found, _ in near]),
                            "score": np.concatenate([distances for _, distances in near]),
                        })

        found = found.unionByName(vectors.mapInPandas(search, FOUND))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = spark.read.parquet(posixpath.join(folder, "embeddings.parquet"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
