"""Removal of repeated passages against a brute-force search of every window."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailscope.llm.repeats import SLICE, previous_factors, settled_stretches, slices_to_compare, without_repeats


def brute_force(docs: dict[int, str | None], window: int) -> dict[int, tuple[bytes, int, int]]:
    seen, out = set(), {}
    for doc_id in sorted(docs):
        text = (docs[doc_id] or "").encode()
        gone = [False] * len(text)
        for i in range(len(text) - window + 1):
            piece = text[i : i + window]
            if piece in seen:
                gone[i : i + window] = [True] * window
            seen.add(piece)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (bytes(b for b, g in zip(text, gone) if not g), sum(gone), runs)
    return out


def made_up_documents() -> dict[int, str | None]:
    """Invented texts that share passages, with edited, periodic, empty and null ones among them."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß語", k=rng.randint(1, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(n) for n in (12, 20, 40, 200)]
    docs: dict[int, str | None] = {}
    for i in range(150):
        parts = [prose(rng.randint(0, 60)) for _ in range(3)]
        parts.insert(1, rng.choice(shared))
        if rng.random() < 0.3:
            other = docs[rng.randrange(i)] if i else ""
            at = rng.randint(0, len(other or ""))
            parts.append((other or "")[:at] + "x" + (other or "")[at:])
        docs[i] = " ".join(parts)
    docs |= {200: None, 201: "", 202: "a" * 1000, 203: "ab" * 70 + "c" + "ab" * 70, 204: docs[3], -5: docs[4], 205: "short"}
    return docs


@pytest.mark.parametrize("most", [4096, 8, 1])
def test_matches_a_search_of_every_window(spark, most):
    docs = made_up_documents()
    # An extra column whose name an internal column might have.
    rows = [(i, t, "x") for i, t in docs.items()]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in without_repeats(frame, most=most).collect()}
    assert found == brute_force(docs, 100)


def test_groups_stay_small_when_many_texts_share_a_passage(spark):
    # Invented texts: one passage, continued differently on both sides in every text.
    rng = random.Random(4)
    noise = lambda: "".join(rng.choices("abcdefgh", k=60))
    passage = "".join(rng.choices("ijklmnop", k=110))
    docs = {i: noise() + passage + noise() for i in range(400)}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    texts = frame.withColumn("text", F.col("text").cast("binary"))
    slices = slices_to_compare(texts, settled_stretches(texts, 100, 50), 100)
    largest = slices.groupBy("bond").agg(F.sum(F.length("text")).alias("n")).agg(F.max("n")).first()[0]
    assert largest <= 50 * (100 + SLICE)
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in without_repeats(frame, most=50).collect()}
    assert found == brute_force(docs, 100)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_previous_factors_match_their_definition():
    rng = np.random.default_rng(5)
    text = rng.integers(97, 99, 300).astype(np.uint8)
    place = rng.permutation(300)
    raw = text.tobytes()
    common = lambda a, b: next((k for k in range(21) if raw[a + k : a + k + 1] != raw[b + k : b + k + 1] or a + k >= 300), 20)
    expected = [max([min(20, common(i, j)) for j in range(300) if place[j] < place[i]], default=0) for i in range(300)]
    assert previous_factors(text, place, 20).tolist() == expected
