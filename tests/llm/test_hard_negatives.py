"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from mailscope.llm import hard_negatives as hard
from mailscope.llm.hard_negatives import bit_planes, hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.mark.parametrize("kind", [np.int32, np.int64])
def test_lookups_equal_inner_products(kind):
    rng = np.random.default_rng(1)
    anchors, vectors = rng.integers(-300, 300, (7, 24)).astype(kind), rng.integers(-5000, 4097, (50, 24))
    assert (scores(bit_planes(vectors), subset_sums(anchors)) == vectors @ anchors.T).all()


def expected(rows, anchors):
    known = [
        (i, np.floor(np.array(v, np.float32).astype(float) * 256).astype(int), label)
        for i, v, label, _ in rows
        if v is not None and label is not None and None not in v and np.isfinite(v).all()
    ]
    found = set()
    for a, x, label in known:
        if a not in anchors:
            continue
        ranked = sorted((-int(x @ y), i, other == label) for i, y, other in known if i != a)
        for s, p, _ in [r for r in ranked if r[2]][:5]:
            fit = [(n, -t) for t, n, same in ranked if not same and 30 * -s <= 100 * -t <= 90 * -s]
            found |= {(a, p, rank, n, -s, t) for rank, (n, t) in enumerate(fit[:10], 1)}
    return found


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard, "ANCHORS", 8)
    monkeypatch.setattr(hard, "CANDIDATES", 60)
    monkeypatch.setattr(hard, "TABLES", 3)
    monkeypatch.setattr(hard, "PACKED", 17)
    rng = np.random.default_rng(2)
    # Half of the rows share one label; coarse values make ties.
    rows = [(i, (rng.integers(-2, 4, 12) / 8).tolist(), int(max(0, rng.integers(-3, 4))), "x") for i in range(300)]
    rows[10] = (10, None, 1, None)
    rows[20] = (20, rows[20][1], None, None)
    rows[30] = (30, [float("nan")] * 12, 1, None)
    rows[40] = (40, [None] + [1.0] * 11, 1, None)
    rows[50] = (50, [0.0] * 12, 0, None)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect()
    assert len(got) > 500
    assert {tuple(r) for r in got} == expected(rows, set(range(0, 300, 10)))
    assert len(got) == len({tuple(r) for r in got})


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(1, [1.0], 1, None), (2, [1.0], 2, None), (3, [0.5], 3, None)], SCHEMA)
    assert hard_negatives(one, one).collect() == []
    assert hard_negatives(one.limit(0), one.limit(0)).collect() == []
