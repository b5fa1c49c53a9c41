"""Recall and order of the neighbours found, against exact search."""

from __future__ import annotations

import os

import numpy as np

from mailscope.llm.neighbours import embedding_neighbours, nearest_neighbours


def exact(ids, vectors, query, itself, k=10):
    distance = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    best = [i for i in np.lexsort((ids, distance)) if ids[i] != itself][:k]
    return ids[best].tolist(), distance[best]


def test_recall(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)
    found = embedding_neighbours(spark, folder).toPandas()
    hits = 0
    queries = np.flatnonzero(ids % 100 == 0)
    for i in queries:
        mine = found[found["query_id"] == ids[i]].sort_values("rank")
        wanted, _ = exact(ids, vectors, vectors[i], ids[i])
        hits += len({*wanted} & {*mine["vec_id"]})
        assert mine["rank"].tolist() == list(range(1, 11))
        place = {v: n for n, v in enumerate(ids.tolist())}
        true = [np.sqrt(((vectors[place[v]] - vectors[i]) ** 2).sum()) for v in mine["vec_id"]]
        assert np.allclose(mine["score"], true, rtol=1e-12) and sorted(true) == true
    assert hits / (10 * len(queries)) >= 0.95


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (100, [1.0, 0.0]), (1, None), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, [0.0, 0.0]), (5, [None, 1.0])]
    rows += [(6, [1.0, 2.0, 3.0]), (200, []), (300, [0.0, 0.0]), (7, [1.0, 0.5])] + [(i, [1.0, 0.0]) for i in range(20, 9, -1)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, n + 1, 10 + n, 0.0) for n in range(10)] + [(100, 1, 0, 0.0)] + [(100, n + 2, 10 + n, 0.0) for n in range(9)]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).collect() == []
    few = nearest_neighbours(vectors.where("vec_id in (0, 7)"), vectors.where("vec_id = 0")).collect()
    assert [tuple(r) for r in few] == [(0, 1, 7, 0.5)]
