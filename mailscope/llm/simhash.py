"""Near-duplicate documents by SimHash, found with a Gray-order hierarchical index.

A text's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes.  Documents link if their fingerprints differ in at most
``distance`` bits, and linked documents form components.

Equal fingerprints are merged first.  Fingerprints within ``distance`` bits
agree on at least two of ``distance + 2`` blocks of bits, so each is sent
once for every pair of blocks to the bucket of all that share these bits.
In a bucket they are sorted by Gray rank, which puts similar ones together,
and built into a tree whose nodes hold the bits that all fingerprints below
agree on.  Two nodes are compared on the bits known for both; further down
more bits are known and the differences add up, and a pair of nodes is
dropped with everything below as soon as they exceed ``distance``.  Nodes
whose members are linked to each other already are not compared again.  A
bucket gives at most one link per member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.corpus import hand_back_memory, read_documents, text_parts
from mailscope.operators.graph import connected_components
from mailscope.workspace import stored

WORDS = 4
DISTANCE = 4
SEED = 42
FAN = 8
#: Fingerprints searched at once (a larger bucket is searched whole), pairs of nodes compared at once.
BATCH = 200_000
PAIRS = 1 << 18


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """The SimHash of a text's word shingles, A-Z lower-cased; 0 if it has no words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)
    starts = np.append(0, ends[: max(0, len(tokens) - words)]).tolist()
    ends = (ends[min(words, len(tokens)) - 1 :] - 1).tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        spans = zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, words: int = WORDS) -> Column:
    """SimHash of a text column as a signed long (null counts as empty)."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(t, words) for part in text_parts(texts) for t in part], np.uint64)
        hand_back_memory()
        return pa.array(values.view(np.int64))

    return hashed(text.cast("binary"))


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Place of each value in the order of the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the sets of the paired members; ``root`` names each member's smallest one."""
    while True:
        one, two = root[a], root[b]
        apart = one != two
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


class _Level:
    """Nodes of one height: the bits that all members agree on, their values, children and bucket."""

    def __init__(self, ones, zeros, bucket, first, last):
        self.ones, self.zeros, self.bucket, self.first, self.last = ones, zeros, bucket, first, last

    def parent(self) -> _Level:
        start = np.flatnonzero(np.append(True, self.bucket[1:] != self.bucket[:-1]))
        inside = np.arange(len(self.bucket)) - np.repeat(start, np.diff(np.append(start, len(self.bucket))))
        first = np.flatnonzero(inside % FAN == 0)
        last = np.append(first[1:], len(self.bucket))
        ones, zeros = np.bitwise_and.reduceat(self.ones, first), np.bitwise_and.reduceat(self.zeros, first)
        return _Level(ones, zeros, self.bucket[first], first, last)


def linked(prints: np.ndarray, bucket: np.ndarray, distance: int) -> np.ndarray:
    """For every fingerprint the smallest index linked to it within its bucket, directly or through others.

    Buckets must be contiguous and each in Gray order.
    """
    root, leaf = np.arange(len(prints)), np.arange(len(prints))
    levels = [_Level(prints, ~prints, bucket, leaf, leaf + 1)]
    while (levels[-1].bucket[1:] == levels[-1].bucket[:-1]).any():
        levels.append(levels[-1].parent())
    top = np.arange(len(levels[-1].bucket))
    todo = [(len(levels) - 1, top, top)]
    while todo:
        height, a, b = todo.pop()
        if len(a) > PAIRS:
            todo += [(height, a[i : i + PAIRS], b[i : i + PAIRS]) for i in range(0, len(a), PAIRS)][::-1]
            continue
        nodes = levels[height]
        differ = (nodes.ones[a] & nodes.zeros[b]) | (nodes.zeros[a] & nodes.ones[b])
        near = np.bitwise_count(differ) <= distance
        a, b = a[near], b[near]
        if not height:
            _merge(root, a, b)
            continue
        # Skip nodes whose members are all in one set.
        low, high = root, root
        for level in levels[1 : height + 1]:
            low, high = np.minimum.reduceat(low, level.first), np.maximum.reduceat(high, level.first)
        open_ = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        a, b = a[open_], b[open_]
        n, m = nodes.last[a] - nodes.first[a], nodes.last[b] - nodes.first[b]
        pair = np.repeat(np.arange(len(a)), n * m)
        inside = np.arange(len(pair)) - np.repeat(np.cumsum(n * m) - n * m, n * m)
        left, right = nodes.first[a][pair] + inside // m[pair], nodes.first[b][pair] + inside % m[pair]
        once = (a != b)[pair] | (left < right) | (height > 1) & (left == right)
        todo.append((height - 1, left[once], right[once]))
    return root


def _search(distance: int):
    def search(batches) -> Iterator:
        import pandas as pd

        def links(parts):
            rows = pd.concat(parts, ignore_index=True)
            rows = rows[rows.duplicated(["blocks", "bits"], keep=False)]
            if not len(rows):
                return
            bucket = rows.groupby(["blocks", "bits"], sort=False).ngroup().to_numpy()
            prints, doc = rows["fingerprint"].to_numpy().view(np.uint64), rows["doc_id"].to_numpy()
            order = np.lexsort((gray_rank(prints), bucket))
            root = linked(prints[order], bucket[order], distance)
            far = root != np.arange(len(root))
            yield pd.DataFrame({"src": doc[order][far], "dst": doc[order][root[far]]})

        waiting, size = [], 0
        for batch in batches:
            last = (batch["blocks"] == batch["blocks"].iloc[-1]) & (batch["bits"] == batch["bits"].iloc[-1])
            if size >= BATCH and not last.all():
                yield from links([*waiting, batch[~last]])
                waiting, size, batch = [], 0, batch[last]
            waiting.append(batch)
            size += len(batch)
        if waiting:
            yield from links(waiting)

    return search


def near_duplicates(docs: DataFrame, words: int = WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest id linked to the document.

    Null and empty texts have fingerprint zero and link like any other;
    rows without a ``doc_id`` are left out.
    """
    prints = stored(
        docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), fingerprints(F.col("text"), words).alias("fingerprint")),
        "fingerprints",
    )
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    edges = [round(i * 64 / (distance + 2)) for i in range(distance + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = np.array([a | b for a, b in combinations(blocks, 2)], np.uint64).view(np.int64).tolist()
    shared = [F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)]
    links = (
        distinct.select("fingerprint", "doc_id", F.inline(F.array(*shared)))
        .repartition("blocks", "bits")
        .sortWithinPartitions("blocks", "bits")
        .mapInPandas(_search(distance), "src long, dst long")
    )
    groups = connected_components(stored(links, "links")).withColumnRenamed("node", "doc_id")
    component = distinct.join(groups, "doc_id", "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(component, F.col("fingerprint") == F.col("_print")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, folder))
