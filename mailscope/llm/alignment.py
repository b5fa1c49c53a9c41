"""Which tokens of two tokenizers cover the same bytes of a text.

Tokenizer A is a byte-level BPE, tokenizer B a SentencePiece model; both encode
a blank and the text.  Which token covers which byte makes a sparse 0/1
matrix for each, in compressed rows.  Row-by-row products of these give:

* A times the transpose of B: the *links*, all pairs of tokens that share bytes;
* groups times links: the tokens of each *group*.  A group ends where tokens of
  both end.  Groups stand for all pairs of their tokens, which are never listed,
  since their number grows with the square of a group.

A text's links are kept as its different pairs of token ids and how many times
each comes, since most texts use the same words again and again.

A link is the better the more often the corpus links the same two token ids.
To count this without a hot key, pairs of ids on over 1 in ``SHARES`` of all
links, fewer than ``SHARES`` by necessity, are sent to all tasks; only the
others are shuffled.

Texts that are null, empty, or that one of the tokenizers changes have no tokens.
Every row gives one row, repeated ones too; other columns than ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.byte_pairs import BOUNDARY, LONGEST, byte_pairs, read_ranks
from mailscope.llm.corpus import hand_back_memory, read_documents
from mailscope.workspace import stored

SHARES = 1 << 18
#: Words of a text whose matrices are made at a time, and characters of texts handed on at a time.
WORDS, BLOCK = 50_000, 1 << 20
#: Words whose ids a task remembers.
REMEMBERED = 150_000
UNEVEN = re.compile(r"\A | \Z| \s|\s ")

ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<struct<a:int,b:int,times:long>>"
)


class Rows:
    """A sparse 0/1 matrix: the columns of row ``i`` are ``columns[starts[i]:starts[i + 1]]``, in order."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray):
        self.starts, self.columns = starts, columns

    @classmethod
    def runs(cls, lengths: np.ndarray) -> Rows:
        """Each row covers the columns that follow the last row's."""
        starts = np.append(0, np.cumsum(lengths))
        return cls(starts, np.arange(starts[-1]))

    def transposed(self) -> Rows:
        """Transpose of a matrix made by ``runs``: every column belongs to one row."""
        return Rows(np.arange(len(self.columns) + 1), np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)))

    def times(self, other: Rows) -> Rows:
        """Where the product is not 0: each row joins the other matrix's rows named by its columns.

        A column that a row meets several times must come in one run, as it does
        when both matrices follow the order of the text.
        """
        count = np.diff(other.starts)[self.columns]
        ends = np.cumsum(count)
        inside = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count, count)
        columns = other.columns[np.repeat(other.starts[self.columns], count) + inside]
        row = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), count)
        new = np.append(True, (columns[1:] != columns[:-1]) | (row[1:] != row[:-1]))[: len(columns)]
        return Rows(np.append(0, np.cumsum(np.bincount(row[new], minlength=len(self.starts) - 1))), columns[new])


class Aligner:
    """Encodes words with both tokenizers and lines up their tokens.

    Tokens of both end where a word ends, so the groups and links of a text are those of its words.
    """

    def __init__(self, ranks: bytes, model: bytes):
        from sentencepiece import SentencePieceProcessor

        #: By word: the number of A's tokens, the groups as text and the links' ids (32-bit, as bytes), or None where a tokenizer changes it.
        self.words: dict[str, tuple[int, bytes, bytes] | None] = {}
        self.a, self.b = byte_pairs(ranks), SentencePieceProcessor(model_proto=model)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.pieces = [
            bytes([int(n[3:-1], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
        ]
        self.sizes = [np.array([*map(len, tokens)]) for tokens in (self.a.tokens, self.pieces)]
        #: An id of A within and at the end of a group, then one of B.
        counts = [len(s) for s in self.sizes]
        self.marks = [b"%d%s" % (i, mark) for n, end in zip(counts, (b"|", b";")) for mark in (b",", end) for i in range(n)]
        self.mark_sizes = np.array([*map(len, self.marks)])

    def learn(self, words: set[str]) -> None:
        """Encode and line up words that are not remembered, all in one go."""
        batch = [*words]
        encoded = self.b.encode(batch, num_threads=1)
        joined = b"".join(map(self.pieces.__getitem__, chain.from_iterable(encoded)))
        kept = joined == f" {' '.join(batch)}".encode("utf-8", "replace")
        if not kept:
            whole = [b"".join(map(self.pieces.__getitem__, b)) == b" " + w.encode("utf-8", "replace") for w, b in zip(batch, encoded)]
            self.words.update((word, None) for word, same in zip(batch, whole) if not same)
            batch, encoded = ([*compress(x, whole)] for x in (batch, encoded))
        if batch:
            text = " ".join(batch)
            # Together where blanks divide the words, as in a text.
            ids = b"".join(self.a.plain(" " + w) for w in batch) if UNEVEN.search(text) else self.a.plain(" " + text)
            counts = np.array([*map(len, encoded)])
            b = np.fromiter(chain.from_iterable(encoded), np.int32, counts.sum())
            self.words.update(zip(batch, self.lined_up(np.frombuffer(ids, np.int32), b, np.cumsum(counts))))

    def lined_up(self, a: np.ndarray, b: np.ndarray, ends_b: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
        """What is remembered of words, given their ids in both vocabularies and where each word's ids of B end."""
        bytes_a, bytes_b = Rows.runs(self.sizes[0][a]), Rows.runs(self.sizes[1][b])
        links = bytes_a.times(bytes_b.transposed())
        last_a = np.isin(bytes_a.starts[1:], bytes_b.starts[1:])
        ends = np.flatnonzero(last_a) + 1
        group_a = Rows.runs(np.diff(ends, prepend=0))
        group_b = group_a.times(links)
        last_b = np.zeros(len(b), bool)
        last_b[group_b.columns[group_b.starts[1:] - 1]] = True
        # In the text of the groups a token comes after those of the other side in the groups before it.
        marks = np.empty(len(a) + len(b), np.int64)
        sizes_a, sizes_b = np.diff(group_a.starts), np.diff(group_b.starts)
        marks[np.arange(len(a)) + np.repeat(group_b.starts[:-1], sizes_a)] = a + last_a * len(self.sizes[0])
        marks[np.arange(len(b)) + np.repeat(group_a.starts[1:], sizes_b)] = (
            b + 2 * len(self.sizes[0]) + last_b * len(self.sizes[1])
        )
        text = b"".join(map(self.marks.__getitem__, marks.tolist()))
        pairs = np.stack([np.repeat(a, np.diff(links.starts)), b[links.columns]], 1).tobytes()
        # Both end a token where a word ends.
        ends_a = np.searchsorted(bytes_a.starts, bytes_b.starts[ends_b])
        text_ends = np.cumsum(self.mark_sizes[marks])[ends_a + ends_b - 1].tolist()
        link_ends = (8 * links.starts[ends_a]).tolist()
        for n, i, j, k, m in zip(np.diff(ends_a, prepend=0).tolist(), [0, *text_ends], text_ends, [0, *link_ends], link_ends):
            yield n, text[i:j], pairs[k:m]

    def align(self, text: str) -> list[tuple[int, bytes, bytes]]:
        """The parts of a text, each like a word's; none if a tokenizer changes it."""
        words = BOUNDARY.split(text) if UNEVEN.search(text) else text.split(" ")
        parts = []
        for at in range(0, len(words) if text else 0, WORDS):
            some = words[at : at + WORDS]
            new = set(some).difference(self.words)
            if new:
                self.learn(new)
            known = [*map(self.words.__getitem__, some)]
            for word in new:
                if len(word) > LONGEST:
                    del self.words[word]
            if len(self.words) > REMEMBERED:
                self.words.clear()
            if None in known:
                return []
            count, groups, links = zip(*known)
            parts.append((sum(count), b"".join(groups), b"".join(links)))
        return parts


_aligners: dict[int, Aligner] = {}


def aligner(ranks: bytes, model: bytes) -> Aligner:
    """One per Python process and pair of vocabularies."""
    key = zlib.crc32(model, zlib.crc32(ranks))
    if key not in _aligners:
        _aligners[key] = Aligner(ranks, model)
    return _aligners[key]


def _rows(keys: list[tuple[int, int]], texts: list[list[tuple[int, bytes, bytes]]]) -> pa.RecordBatch:
    groups = [b"".join(p[1] for p in parts) for parts in texts]
    # Two 32-bit ids make one number.
    links = [np.frombuffer(b"".join(p[2] for p in parts), np.int64) for parts in texts]
    n_links = np.array([*map(len, links)], np.int64)
    n_a = np.array([sum(p[0] for p in parts) for parts in texts], np.int64)
    # Every group has one bar, and every token one mark behind it.
    n_groups = np.array([g.count(b"|") for g in groups], np.int64)
    n_b = np.array([g.count(b",") + g.count(b";") for g in groups], np.int64) + n_groups - n_a
    different, times = zip(*(np.unique(x, return_counts=True) for x in links))
    a, b = np.concatenate(different).view(np.int32).reshape(-1, 2).T
    ends = np.cumsum([0, *map(len, different)])
    pairs = pa.StructArray.from_arrays([*map(pa.array, (a, b, np.concatenate(times)))], ["a", "b", "times"])
    row, doc_id = (pa.array(column, pa.int64()) for column in zip(*keys))
    columns = [row, doc_id, *map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array([g[:-1].decode() for g in groups])]
    columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs))
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in ALIGNED.split(", ")])


def align(docs: DataFrame, ranks_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """``ALIGNED``: each text's groups, as ``a1,a2|b1;a3|b2,b3`` of token ids, and its links, equal ones counted.

    ``ranks_file`` holds the vocabulary of A, by default ``byte_bpe_50k.tiktoken``
    in ``$TOKENIZER_DIR``; ``model_file`` that of B, by default ``piece_bpe_32k.model``.
    ``row`` numbers the rows.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((read_ranks(ranks_file), file.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = aligner(*shared.value)
        for batch in batches:
            keys, texts, size = [], [], 0
            for row, doc_id, text in zip(*batch.columns):
                text = text.as_py() or ""
                keys.append((row.as_py(), doc_id.as_py()))
                texts.append(tokenizers.align(text))
                size += len(text)
                if size >= BLOCK:
                    yield _rows(keys, texts)
                    keys, texts, size = [], [], 0
            if keys:
                yield _rows(keys, texts)
        hand_back_memory()

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(aligned, ALIGNED)


def link_scores(aligned: DataFrame) -> DataFrame:
    """``row, n_best, count_sum`` of a stored table with ``row, links``; rows without links are left out.

    A link's count is the number of links in the whole table between the same
    two ids.  ``n_best`` counts the links whose count is the highest of their B id.
    """
    links = aligned.select("row", F.inline("links"))
    counts = stored(links.groupBy("a", "b").agg(F.sum("times").alias("n")), "link_counts")
    best = counts.groupBy("b").agg(F.max("n").alias("most"))
    # One row for each id of B.
    counts = stored(counts.join(F.broadcast(best), "b").select("a", "b", "n", (F.col("n") == F.col("most")).cast("long").alias("best")), "link_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col("n") > total // SHARES))
    rare = links.join(frequent, ["a", "b"], "left_anti").join(counts, ["a", "b"])
    scored = links.join(frequent, ["a", "b"]).unionByName(rare)
    return scored.groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
    )


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are."""
    aligned = stored(align(read_documents(spark, folder)).withColumn("groups", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")), "aligned")
    numbers = aligned.select(
        "row", "doc_id", "n_a", "n_b", "n_groups", "n_links", F.col("groups").alias("groups_sha256")
    )
    return numbers.join(link_scores(aligned), "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
