"""Exact removal of repeated passages with longest-previous-factor arrays.

A byte goes if a string of ``window`` bytes that covers it also starts
earlier in the corpus (smaller ``doc_id``, or earlier in the same document);
the first copy stays.  No suffix array of the whole corpus is built.  Strings
that are equal are first brought together by their content:

1. Every window has an anchor, the ``ANCHOR``-byte string inside it with the
   smallest hash, so equal windows have equal anchors.  Neighbouring windows
   with one anchor form a *stretch* of text.
2. Stretches are compared by hash.  All copies of a stretch but the first are
   repeats as a whole.  Copies inside one block of the input are settled
   before the shuffle, so a passage that a third of the corpus shares sends
   one row per block.
3. Where one anchor has several different stretches (the edges of shared
   passages and edited copies), their text is fetched and grouped by the
   bytes that any equal windows must share.  In each group a suffix array is
   built; the previous and next smaller positions in suffix order give every
   window's longest previous factor, and factors of ``window`` bytes or more
   are repeats.
4. An anchor with more than ``MOST_STRETCHES`` different stretches (a passage
   that very many texts continue differently) would make too large an array.
   Its windows are compared one by one, by hash, and so spread over all tasks.

Null and empty texts have nothing to remove.  ``doc_id`` must not be null
and is expected once per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.llm.corpus import hand_back_memory, mix, raw_bytes, read_documents
from mailscope.workspace import stored

WINDOW = 100
ANCHOR = 32
#: Bytes of text hashed at a time, and how many low bits of a packed value hold a place among them.
BLOCK = 1 << 19
PLACE_BITS = 20
#: Windows of a stretch that are compared as one row; they share all but this many bytes.
SLICE = 16
#: Bytes from which no further group is added to a suffix array.
ARRAY_BYTES = 1 << 19
#: Different stretches of one anchor that are still compared in suffix arrays; each adds a slice to a group at most.
MOST_STRETCHES = 4096
#: Single windows brought together before the shuffle.
WINDOWS = 1 << 17
#: Documents whose stretches are compared before the shuffle.
DOCUMENTS = 2000

STRETCHES = "anchor long, body long, doc_id long, start long, n long, shift int, repeat boolean"
SLICES = "bond long, doc_id long, start long, text binary, repeat boolean"
SPANS = "doc_id long, lo long, hi long"


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, and the powers of an odd base and of its inverse modulo 2^64."""
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    base = 0x5851F42D4C957F2D
    powers = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        powers.append(np.cumprod(steps))
    return values, *powers


class Hashes:
    """Hashes of any substrings of a block of bytes."""

    def __init__(self, block: np.ndarray):
        values, up, self.down = _powers(BLOCK + 4096)
        self.sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(values[block] * up[: len(block)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def every(self, n: int) -> np.ndarray:
        """Of each substring of ``n`` bytes."""
        return mix((self.sums[n:] - self.sums[:-n]) * self.down[: len(self.sums) - n])


def smallest_of_neighbours(x: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each ``n`` neighbours."""
    width = 1
    while 2 * width <= n:
        x = np.minimum(x[:-width], x[width:])
        width *= 2
    return np.minimum(x[: len(x) - (n - width)], x[n - width :]) if width < n else x


def _stretches(data: np.ndarray, offsets: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per block: row, start in the row, number of windows, anchor's shift, anchor's and body's hash."""
    for at in range(0, len(data), BLOCK):
        block = data[at : at + BLOCK + window - 1]
        if len(block) < window:
            continue
        hashes = Hashes(block)
        anchors = hashes.every(ANCHOR)
        low = np.uint64((1 << PLACE_BITS) - 1)
        packed = (anchors & ~low) | np.arange(len(anchors), dtype=np.uint64)
        first = smallest_of_neighbours(packed, window - ANCHOR + 1)
        # A window must end in the row it starts in.
        ends = offsets[1:][(offsets[1:] > at) & (offsets[1:] < at + len(block) + window)] - at
        across = np.zeros(len(first) + 1, np.int32)
        np.add.at(across, np.clip(ends - window + 1, 0, len(first)), 1)
        np.add.at(across, np.clip(ends, 0, len(first)), -1)
        valid = np.cumsum(across[:-1]) == 0
        new = np.ones(len(first), bool)
        new[1:] = (first[1:] != first[:-1]) | (valid[1:] != valid[:-1])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(first))
        begin, end = begin[valid[begin]], end[valid[begin]]
        # Two rows can meet without an invalid window between them only if one is empty.
        row = np.searchsorted(offsets, begin + at, "right") - 1
        place = (first[begin] & low).astype(np.int64)
        body = hashes.of(begin, end + window - 1) + (end - begin).astype(np.uint64)
        yield row, begin + at - offsets[row], end - begin, place - begin, anchors[place], body


def _find_stretches(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, DOCUMENTS) for b in batches for at in range(0, len(b), DOCUMENTS)):
            doc_id = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = raw_bytes(batch.column(1))
            parts = list(_stretches(data, offsets, window))
            if not parts:
                continue
            row, start, n, shift, anchor, body = map(np.concatenate, zip(*parts))
            doc = doc_id[row]
            order = np.lexsort((start, doc, body))
            same = np.zeros(len(order), bool)
            same[1:] = body[order][1:] == body[order][:-1]
            repeat = np.zeros(len(order), bool)
            repeat[order] = same
            # Settled rows only pass through the shuffle; any key will do for them.
            anchor = np.where(repeat, mix(doc.astype(np.uint64) + body), anchor)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor.view(np.int64)),
                    pa.array(body.view(np.int64)),
                    pa.array(doc.astype(np.int64)),
                    pa.array(start),
                    pa.array(n),
                    pa.array(shift.astype(np.int32)),
                    pa.array(repeat),
                ],
                names=["anchor", "body", "doc_id", "start", "n", "shift", "repeat"],
            )

    return find


def _digest(text: bytes, kind: int) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8, salt=kind.to_bytes(2, "little")).digest(), "little", signed=True)


def _first_windows(windows: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, bytes, bool]]:
    """Rows for single windows (hash, document, start); all but the first of equal ones are repeats."""
    before = None
    for bond, doc, start in sorted(windows):
        # Settled rows only pass through the shuffle; any key will do for them.
        yield (hash((doc, start)) if bond == before else bond), doc, start, b"", bond == before
        before = bond


def _cut_slices(window: int):
    """Cut the stretches asked for out of their texts, in slices that share the bytes in ``bond``.

    Of crowded stretches every window gets a row without text; its ``bond`` is the window's hash.
    """
    types = pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_()

    def rows(out: list[tuple[int, int, int, bytes, bool]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*out), types)], names=[x.split()[0] for x in SLICES.split(", ")]
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, DOCUMENTS) for b in batches for at in range(0, len(b), DOCUMENTS)):
            out: list[tuple[int, int, int, bytes, bool]] = []
            windows: list[tuple[int, int, int]] = []
            for doc, text, wanted in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for x in wanted:
                    start, last, anchor = x["start"], x["start"] + x["n"] - 1, x["start"] + x["shift"]
                    if x["crowded"]:
                        windows += [(_digest(text[i : i + window], window), doc, i) for i in range(start, last + 1)]
                        if len(windows) >= WINDOWS:
                            yield rows(list(_first_windows(windows)))
                            windows = []
                        continue
                    while start <= last:
                        group = (anchor - start) // SLICE
                        stop = min(last, anchor - group * SLICE)
                        common = text[anchor - group * SLICE : anchor - group * SLICE - SLICE + 1 + window]
                        # With the anchor in it, a bond holds no more slices than its anchor has stretches.
                        bond = _digest(common + text[anchor : anchor + ANCHOR], group)
                        out.append((bond, doc, start, text[start : stop + window], False))
                        start = stop + 1
            out += _first_windows(windows)
            if out:
                yield rows(out)
        hand_back_memory()

    return cut


def previous_factors(text: np.ndarray, place: np.ndarray, longest: int) -> np.ndarray:
    """The longest string at each position that also starts at a smaller ``place``, up to ``longest`` bytes.

    Suffixes are ranked by ever longer prefixes (doubling).  The rank of a
    prefix names it, so two positions' common prefix is found by comparing
    names from the longest down.  A position's longest previous factor is
    shared with its nearest neighbour, on either side in suffix order, whose
    place is smaller.
    """
    size, names, width = len(text), [], 1
    rank = text.astype(np.int64)
    padded = lambda x, by: np.concatenate([x[by:], np.full(min(by, len(x)), -1, np.int64)])
    while width <= longest:
        names.append((width, rank))
        rank = np.unique((rank + 1) * (size + 257) + padded(rank, width) + 1, return_inverse=True)[1].astype(np.int64)
        width *= 2
    order = np.lexsort((place, rank))
    key = place[order]
    best = np.zeros(size, np.int64)
    for way in (-1, 1):
        # Follow pointers to the nearest smaller place; each jump skips only larger ones.
        near = np.arange(size) + way
        near[near == size] = -1
        while True:
            far = np.flatnonzero((near >= 0) & (key[near] >= key))
            if not len(far):
                break
            near[far] = near[near[far]]
        mine = order[near >= 0]
        other = order[near[near >= 0]]
        shared, a, b = np.zeros(len(mine), np.int64), mine.copy(), other.copy()
        for width, name in reversed(names):
            inside = (a < size) & (b < size)
            same = inside.copy()
            same[inside] = name[a[inside]] == name[b[inside]]
            shared += width * same
            a += width * same
            b += width * same
        best[mine] = np.maximum(best[mine], shared)
    return np.minimum(best, longest)


def _repeats_in(slices, window: int):
    """Spans of the given slices (a pandas frame) whose windows also start earlier."""
    text = np.frombuffer(b"".join(slices["text"]), np.uint8)
    length = slices["text"].str.len().to_numpy()
    begin = np.cumsum(length) - length
    doc, start = slices["doc_id"].to_numpy(), slices["start"].to_numpy()
    inside = np.arange(len(text)) - np.repeat(begin, length)
    row = np.repeat(np.arange(len(length)), length)
    place = np.empty(len(text), np.int64)
    place[np.lexsort((start[row] + inside, doc[row]))] = np.arange(len(text))
    whole = inside <= length[row] - window
    # Places that start no window come last, so they are nobody's earlier copy.
    place[~whole] += len(text)
    found = whole & (previous_factors(text, place, window) >= window)
    edge = np.flatnonzero(np.diff(np.concatenate([[0], found, [0]]).astype(np.int8)) | 0)
    lo, hi = edge[::2], edge[1::2] - 1
    return doc[row[lo]], start[row[lo]] + inside[lo], start[row[hi]] + inside[hi] + window


def _compare_slices(window: int):
    def compare(batches):
        import pandas as pd

        def spans(parts):
            slices = pd.concat(parts, ignore_index=True)
            single = slices["text"].str.len() == 0
            if single.any():
                windows = slices[single].sort_values(["repeat", "bond", "doc_id", "start"])
                again = windows[windows["repeat"] | windows.duplicated("bond")]
                yield pd.DataFrame({"doc_id": again["doc_id"], "lo": again["start"], "hi": again["start"] + window})
                slices = slices[~single]
            slices = slices[slices.duplicated("bond", keep=False)]
            if len(slices):
                yield pd.DataFrame(dict(zip(("doc_id", "lo", "hi"), _repeats_in(slices, window))))

        # Rows without text count too, so that memory stays bounded.
        weight = lambda rows: rows["text"].str.len().sum() + SLICE * len(rows)
        waiting, size = [], 0
        for batch in batches:
            last = batch["bond"].iloc[-1]
            closed = batch[batch["bond"] != last]
            if len(closed) or waiting and waiting[-1]["bond"].iloc[-1] != last:
                waiting.append(closed)
                size += weight(closed)
                if size >= ARRAY_BYTES:
                    yield from spans(waiting)
                    waiting, size = [], 0
                batch = batch[batch["bond"] == last]
            waiting.append(batch)
            size += weight(batch)
        if waiting:
            yield from spans(waiting)
        hand_back_memory()

    return compare


def settled_stretches(texts: DataFrame, window: int, most: int) -> DataFrame:
    """Stretches that are repeats as a whole, and those whose windows are still to be compared.

    ``crowded`` marks those whose anchor has more than ``most`` different ones.
    """
    copies = Window.partitionBy("anchor").orderBy("body", "doc_id", "start")
    different = F.count(F.when(~F.col("repeat"), 1)).over(Window.partitionBy("anchor"))
    return (
        texts.mapInArrow(_find_stretches(window), STRETCHES)
        .withColumn("before", F.lag("body").over(copies))
        .withColumn("repeat", F.col("repeat") | F.coalesce(F.col("before") == F.col("body"), F.lit(False)))
        .withColumn("different", different)
        .where("repeat or different > 1")
        .select("doc_id", "start", "n", "shift", "repeat", (F.col("different") > most).alias("crowded"))
    )


def slices_to_compare(texts: DataFrame, settled: DataFrame, window: int) -> DataFrame:
    """The text of the stretches that aren't settled, in groups (``bond``) of bounded size."""
    stretch = F.struct("start", "n", "shift", "crowded")
    wanted = settled.where("not repeat").groupBy("doc_id").agg(F.collect_list(stretch).alias("wanted"))
    return texts.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(_cut_slices(window), SLICES)


def repeated_spans(docs: DataFrame, window: int = WINDOW, most: int = MOST_STRETCHES) -> DataFrame:
    """``doc_id, lo, hi``: byte spans to remove from the texts; spans of a document may overlap."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    settled = stored(settled_stretches(texts, window, most), "repeats")
    slices = slices_to_compare(texts, settled, window)
    edges = (
        slices.repartition("bond").sortWithinPartitions("bond").mapInPandas(_compare_slices(window), SPANS)
    )
    whole = settled.where("repeat").select(
        "doc_id", F.col("start").alias("lo"), (F.col("start") + F.col("n") + (window - 1)).alias("hi")
    )
    return whole.unionByName(edges)


def without_repeats(docs: DataFrame, window: int = WINDOW, most: int = MOST_STRETCHES) -> DataFrame:
    """``docs`` with the columns ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` added."""
    spans = repeated_spans(docs, window, most)
    packed = F.shiftleft("lo", 32).bitwiseOR(F.col("hi"))
    by_doc = spans.groupBy("doc_id").agg(F.collect_list(packed).alias("_spans"))
    joined = docs.join(by_doc.withColumnRenamed("doc_id", "_doc_id"), F.col("doc_id") == F.col("_doc_id"), "left")

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(text, spans):
        import pandas as pd

        return pd.DataFrame(
            [keep(t or b"", s) for t, s in zip(text, spans)], columns=["kept", "n_bytes", "n_removed", "n_spans"]
        )

    cut = joined.withColumn("_cut", remove(F.col("text").cast("binary"), "_spans"))
    return cut.select(*docs.columns, "_cut.*")


def keep(text: bytes, spans: np.ndarray | None) -> tuple[bytes, int, int, int]:
    """What is left of ``text``, its length, the bytes removed and the number of removed runs."""
    if spans is None or not len(spans):
        return text, len(text), 0, 0
    spans = np.sort(np.asarray(spans))
    lo, hi = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    apart = np.flatnonzero(lo[1:] > hi[:-1])
    lo, hi = lo[np.append(0, apart + 1)], hi[np.append(apart, len(hi) - 1)]
    cuts = zip(np.append(0, hi).tolist(), np.append(lo, len(text)).tolist())
    return b"".join(text[a:b] for a, b in cuts), len(text), int((hi - lo).sum()), len(lo)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeats, and the digest of what is left."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
