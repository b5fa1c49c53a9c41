"""SimHash fingerprints and links against a brute-force version."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from mailscope.llm.simhash import fingerprint, gray_rank, linked, near_duplicates


def slow_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\v", " ").replace("\f", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def components(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= distance and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_matches_brute_force(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdEFGÉ", k=rng.randint(1, 6))) for _ in range(200)]
    docs: dict[int, str | None] = {-3: None, 900: "", 901: " \t\n", 902: "One", 903: "one", 904: "a b c", 905: "A b c\x0b"}
    for i in range(120):
        docs[i] = " ".join(rng.choices(words, k=rng.randint(1, 150)))
        if i % 3 == 0 and i:
            copied = (docs[rng.randrange(i)] or "").split(" ")
            copied[rng.randrange(len(copied))] = "edit"
            docs[i] = " ".join(copied)
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, component_id string")
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(frame).collect()}
    prints = {i: slow_fingerprint(t) for i, t in docs.items()}
    groups = components(prints, 4)
    assert found == {i: (prints[i], groups[i]) for i in docs}
    assert all(fingerprint((t or "").encode()) == prints[i] for i, t in docs.items())


def test_index_finds_every_link_in_dense_buckets():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = np.unique([c ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 40, k).astype(np.uint64)) for c in centres for k in rng.integers(1, 7, 60)])
    bucket = (prints % np.uint64(3)).astype(np.int64)
    order = np.lexsort((gray_rank(prints), bucket))
    prints, bucket = prints[order], bucket[order]
    found = linked(prints, bucket, 4)
    near = (np.bitwise_count(prints[:, None] ^ prints) <= 4) & (bucket[:, None] == bucket)
    expected = np.arange(len(prints))
    while True:
        better = np.where(near, expected, len(prints)).min(axis=1)
        if (better == expected).all():
            break
        expected = better
    assert found.tolist() == expected.tolist()


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
