"""Hard negatives: vectors that score high against an anchor although their label differs.

Scores are integer inner products, all computed exactly by the Four-Russians
method.  For every eight dimensions an anchor has a table with the sums of all
256 subsets of its components there.  A candidate is packed into bit planes,
one byte for eight dimensions; each byte looks up one sum, and the planes'
sums are shifted and added, highest plane first.

Anchors and candidates are dealt into blocks of bounded size, and each pair of
blocks is one group of rows for a task.  The best of all blocks are merged.

Rows without an id, label or vector, or with a component that is null or not
finite, take no part.  Shorter vectors count as filled up with zeros.  Rows that
share the anchor's id are the anchor itself.  Scores are 64-bit integers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailscope.workspace import stored

#: Components are scaled by this and rounded down.
SCALE = 256
#: An anchor's positives, negatives for each of them, and the scores these may have, in percent of the positive's.
POSITIVES, NEGATIVES, LEAST, MOST = 5, 10, 30, 90
#: Anchors and candidates in a block, and those scored at a time.
ANCHORS, CANDIDATES = 2_000, 20_000
TABLES, PACKED = 128, 2_048

BEST = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``[group, byte, anchor]``: the sum of the components that the byte's bits name, for each eight dimensions."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        half = 1 << bit
        sums[:, half : 2 * half] = sums[:, :half] + groups[:, bit, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """``[plane, group, vector]`` bytes of the two's complement, highest plane first."""
    highest = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length()
    bits = np.stack([(vectors >> b & 1).astype(np.uint8) for b in range(highest, -1, -1)])
    return np.packbits(bits, axis=2, bitorder="little").transpose(0, 2, 1)


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """``[vector, anchor]``: exact inner products."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for number, plane in enumerate(planes):
        total <<= 1
        for table, byte in zip(sums, plane):
            # The highest plane holds the sign.
            (np.subtract if number == 0 else np.add)(total, table[byte], out=total)
    return total


def _matrix(vectors, width: int) -> np.ndarray:
    """Scaled vectors as rows; their number of columns is a multiple of eight."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = np.floor(np.asarray(vector, float) * SCALE)
    return out


def _blocks(anchors, candidates):
    """Scores of some anchors at a time: their frame, and one row of scores for each."""
    width = -(-max(frame["embedding"].str.len().max() for frame in (anchors, candidates)) // 8) * 8
    left, right = _matrix(anchors["embedding"], width), _matrix(candidates["embedding"], width)
    # 32 bits are enough for most vectors, and twice as fast.
    if float(np.abs(left).sum(axis=1).max()) * (float(np.abs(right).max()) + 1) * 2 < 2**31:
        left = left.astype(np.int32)
    packed = [bit_planes(right[at : at + PACKED]) for at in range(0, len(right), PACKED)]
    for at in range(0, len(left), TABLES):
        sums = subset_sums(left[at : at + TABLES])
        yield anchors.iloc[at : at + TABLES], np.concatenate([scores(p, sums) for p in packed]).T.astype(np.int64)


def _first(ids: np.ndarray, found: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of some rows with the highest scores, ties by smaller id."""
    if len(rows) > k:
        rows = rows[found[rows] >= np.partition(found[rows], -k)[-k]]
    return rows[np.lexsort((ids[rows], -found[rows]))[:k]]


def _positives(anchors, candidates):
    import pandas as pd

    out = []
    same = dict(list(candidates.groupby("label")))
    for label, asked in anchors.groupby("label"):
        if label not in same:
            continue
        ids = same[label]["vec_id"].to_numpy()
        for part, found in _blocks(asked, same[label]):
            for anchor, score in zip(part["vec_id"], found):
                best = _first(ids, score, np.flatnonzero(ids != anchor), POSITIVES)
                out += [(anchor, None, None, i, s) for i, s in zip(ids[best].tolist(), score[best].tolist())]
    return pd.DataFrame(out, columns=[c.split()[0] for c in BEST.split(", ")])


def _negatives(anchors, candidates):
    import pandas as pd

    out = []
    ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
    for part, found in _blocks(anchors, candidates) if len(anchors) and len(candidates) else ():
        for anchor, label, positives, score in zip(part["vec_id"], part["label"], part["positives"], found):
            other = (labels != label) & (ids != anchor)
            for positive in positives:
                reached = positive["score"]
                least, most = -(-LEAST * reached // 100), MOST * reached // 100
                rows = np.flatnonzero(other & (score >= least) & (score <= most))
                best = _first(ids, score, rows, NEGATIVES)
                out += [(anchor, positive["vec_id"], reached, i, s) for i, s in zip(ids[best].tolist(), score[best].tolist())]
    return pd.DataFrame(out, columns=[c.split()[0] for c in BEST.split(", ")])


def _in_blocks(anchors: DataFrame, candidates: DataFrame, sizes: tuple[int, int], search) -> DataFrame:
    """``search`` applied to every pair of a block of anchors and a block of candidates."""
    parts, blocks = (F.lit(max(1, -(-n // most))) for n, most in zip(sizes, (ANCHORS, CANDIDATES)))
    key, first = F.xxhash64("vec_id"), F.lit(0).cast("long")
    left = anchors.select("*", F.pmod(key, parts).alias("part"), F.explode(F.sequence(first, blocks - 1)).alias("block"))
    # New names of their own: Spark takes equal columns of both sides for one and drops them from the second.
    right = candidates.select(*(F.col(c).alias(c) for c in candidates.columns)).select("*", F.explode(F.sequence(first, parts - 1)).alias("part"), F.pmod(key, blocks).alias("block"))
    return left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInPandas(search, BEST)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` of the rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    return known.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``POSITIVES`` best other vectors of its label.
    For each of them come the ``NEGATIVES`` best vectors of other labels that
    score at least ``LEAST`` and at most ``MOST`` percent of it.
    """
    vectors, anchors = usable(vectors), usable(anchors)
    sizes = anchors.count(), vectors.count()
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positives = (
        _in_blocks(anchors, vectors, sizes, _positives)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= POSITIVES)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    )
    asked = anchors.join(stored(positives, "positives"), "vec_id")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    found = _in_blocks(asked, vectors, sizes, _negatives).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
