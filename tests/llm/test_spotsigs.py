"""Spot signatures on known sentences and against a plain walk over all documents."""

from __future__ import annotations

import hashlib
import random

from mailscope.llm.spotsigs import fingerprints_under_edits, length_partition, likeness, signatures, written


def test_signatures_follow_anchors():
    assert len(signatures("The quick brown fox. Home | About | Contact")) == 1
    assert written(signatures("the Quick, brown")) == written(signatures("Menu item THE quick brown dog"))
    assert len(signatures(None)) == len(signatures(" - ")) == 0
    assert len(signatures("No anchors here")) == 1


def test_pruning_loses_no_likeness():
    rng = random.Random(2)
    texts = [" the ".join(f"w{rng.randrange(40)} x{i}" for i in range(rng.randint(1, 40))) for _ in range(120)]
    sets = [signatures(t) for t in texts]
    for a in sets:
        for b in sets:
            whole = likeness(a, b)
            assert whole == len({*a} & {*b}) / len({*a} | {*b})
            assert likeness(a, b, 0.8) == (whole if whole >= 0.8 else 0)
            if whole >= 0.8:
                assert abs(length_partition(len(a), 0.8) - length_partition(len(b), 0.8)) <= 1


def test_edited_texts(spark):
    rng = random.Random(1)
    docs = {rng.randrange(-5000, 5000): " the ".join(rng.choices(["émile", "语 x", "of wood"], k=rng.randint(0, 9))) for _ in range(300)}
    docs |= {6000: None, 6001: "", 6002: "a"}
    for part in (docs, {1: "only the one here"}, {}):
        frame = spark.createDataFrame([(i, t, "r") for i, t in part.items()], "doc_id long, text string, range string")
        found = {r.doc_id: r for r in fingerprints_under_edits(frame.repartition(3)).collect()}
        order = sorted(part, reverse=True)
        assert found.keys() == part.keys()
        for doc_id, after in zip(order, order[1:] + order[:1]):
            text, other = part[doc_id] or "", part[after] or ""
            half = len(text) // 2
            edited = text[: len(text) - half] + other[:half]
            r = found[doc_id]
            assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert (r.fingerprint, r.edited_fingerprint) == (written(signatures(text)), written(signatures(edited)))
            assert r.near_edited == likeness(signatures(text), signatures(edited))
            assert r.near_next == likeness(signatures(text), signatures(other))
