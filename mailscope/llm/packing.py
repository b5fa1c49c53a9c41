"""Packing of tokenised documents into training sequences along a space-filling curve.

Each document's tokens, counted in hashed columns, make a vector that is
projected to a few dimensions; its cell there has a place on the Hilbert
curve.  Documents are range-sorted by that place (then by id, so a large
group of equal documents is split as well; long ones go in parts, so that all
partitions get about as many tokens), and neighbours on the curve fill the
same sequences.  Sequences are cut from the sorted tokens without gaps.
The rest at the end of a partition becomes sequences whose lengths are powers
of two, which need no padding.

Added tokens of the vocabulary, such as marks for the end of a text, keep their
own ids where they occur in a text.  Null texts count as empty; every document ends with ``END``.  Rows without a
``doc_id`` are left out.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.corpus import hand_back_memory, mix, read_documents
from mailscope.workspace import stored

LENGTH = 1024
#: Token that ends a document.
END = 0
COLUMNS = 256
#: Dimensions and bits per dimension of the curve.
AXES, BITS = 4, 12
#: Most tokens of a document sorted as one row.
PART = 4096
#: Encoded words remembered while a task runs, and documents encoded at a time.
MEMORY, DOCUMENTS = 500_000, 500

#: How byte-level BPE splits a text before merging: contractions, words, numbers, signs, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BESIDE_BLANK = re.compile(r" \s|\s ")
LONE_BLANK = re.compile(r"(?<!\s) (?!\s)")

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class WordEncoder(dict):
    """Token ids (16-bit, as bytes) by word; a word is encoded when first asked for.

    Texts are divided at the ``added`` tokens, which have ids of their own.

    No token spans a single blank between two words, except at a word's
    start, so texts can be encoded word by word.
    """

    def __init__(self, ranks: bytes, added: dict[str, int]):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        if max([*table.values(), *added.values()]) >= 1 << 16:
            raise ValueError("token ids must fit in 16 bits")
        self._encode = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}).encode_ordinary
        self._added = {token: array("H", [number]).tobytes() for token, number in added.items()}
        # Of two tokens that start at one place the longer counts.
        self._marks = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None

    def plain(self, text: str) -> bytes:
        return array("H", self._encode(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        ids = self[word] = self.plain(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        out, at = [], 0
        for mark in self._marks.finditer(text) if self._marks else ():
            out += [self.between_marks(text[at : mark.start()]), self._added[mark[0]]]
            at = mark.end()
        return b"".join([*out, self.between_marks(text[at:])])

    def between_marks(self, text: str) -> bytes:
        words = (LONE_BLANK if BESIDE_BLANK.search(text) else re.compile(" ")).split(text)
        return self.plain(words[0]) + b"".join(map(self.__getitem__, words[1:]))


_encoders: dict[int, WordEncoder] = {}


def read_vocabulary(ranks_file: str | None = None) -> tuple[bytes, dict[str, int]]:
    """The ranks, and the added tokens that the ``.json`` file of the same name lists, if there is one."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    described = os.path.splitext(ranks_file)[0] + ".json"
    if not os.path.exists(described):
        return ranks, {}
    with open(described, encoding="utf-8") as file:
        tokens = json.load(file).get("added_tokens") or []
    if any(t.get(rule) for t in tokens for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that depend on the text around them are not supported")
    return ranks, {t["content"]: t["id"] for t in tokens}


def word_encoder(ranks: bytes, added: dict[str, int]) -> WordEncoder:
    """One encoder per Python process and vocabulary."""
    key = zlib.crc32(repr(sorted(added.items())).encode(), zlib.crc32(ranks))
    if key not in _encoders:
        _encoders[key] = WordEncoder(ranks, added)
    return _encoders[key]


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers (``bits`` bits per column)."""
    x = cells.astype(np.int64).T.copy()
    # Undo, from the coarsest cell down, the turns that the curve takes in each one.
    for level in range(bits - 1, 0, -1):
        side = 1 << level
        for axis in range(len(x)):
            turned = (x[axis] & side) > 0
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & (side - 1))
            x[0] ^= np.where(turned, side - 1, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> level & 1)
    return place


def curve_places(documents: list[np.ndarray]) -> np.ndarray:
    """Places on the curve of documents given as token ids."""
    column = (mix(np.arange(1 << 16, dtype=np.uint64)) >> np.uint64(40)).astype(np.int64) % COLUMNS
    vectors = np.sqrt(np.array([np.bincount(column[ids], minlength=COLUMNS) for ids in documents], float))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    axes = np.linalg.qr(np.random.default_rng(1).standard_normal((COLUMNS, AXES)))[0]
    cells = np.clip((vectors @ axes + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
    return hilbert_place(cells.astype(np.int64), BITS)


def encode_documents(docs: DataFrame, ranks: bytes, added: dict[str, int]) -> DataFrame:
    """``doc_id``, its token ``ids`` (16-bit, little-endian, with ``END``) and its ``place`` on the curve."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, added))

    def encode(batches) -> Iterator:
        import pandas as pd

        encoder, end = word_encoder(*shared.value), np.uint16(END).tobytes()
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS):
                part = batch.iloc[at : at + DOCUMENTS]
                ids = [encoder.encode(t or "") + end for t in part["text"]]
                places = curve_places([np.frombuffer(i, np.uint16) for i in ids])
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": ids, "place": places})
        encoder.clear()
        hand_back_memory()

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return known.mapInPandas(encode, "doc_id long, ids binary, place long")


def _fill_sequences(length: int):
    def fill(batches) -> Iterator:
        import pandas as pd

        names = [x.split()[0] for x in PIECES.split(", ")]
        sequence, used = TaskContext.get().partitionId() << 32, 0
        open_: list[tuple] = []

        def piece(doc, ids, start, size):
            part = ids[start : start + size].astype("<u4").tobytes()
            return (doc[0], doc[1] + start, size, zlib.crc32(part), doc[2], sequence, used)

        for batch in batches:
            closed = []
            docs = zip(batch["doc_id"].tolist(), batch["first"].tolist(), batch["doc_tokens"].tolist())
            for doc, raw in zip(docs, batch["ids"]):
                ids, start = np.frombuffer(raw, np.uint16), 0
                while start < len(ids):
                    size = min(len(ids) - start, length - used)
                    open_.append((doc, ids, start, size, piece(doc, ids, start, size)))
                    start, used = start + size, used + size
                    if used == length:
                        closed += [x[-1] for x in open_]
                        open_, sequence, used = [], sequence + 1, 0
            yield pd.DataFrame(closed, columns=names)
        rest, used, closed = used, 0, []
        for doc, ids, start, size, _ in open_:
            while size:
                whole = 1 << rest.bit_length() - 1
                part = min(size, whole - used)
                closed.append(piece(doc, ids, start, part))
                start, size, used = start + part, size - part, used + part
                if used == whole:
                    rest, sequence, used = rest - whole, sequence + 1, 0
        yield pd.DataFrame(closed, columns=names)

    return fill


def pack(docs: DataFrame, ranks_file: str | None = None, length: int = LENGTH) -> DataFrame:
    """One row per piece of a document: where it starts there, and its sequence and offset.

    ``ranks_file`` is a byte-level BPE vocabulary as lines of a base64 token and
    its rank; by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.
    """
    tokens = stored(encode_documents(docs, *read_vocabulary(ranks_file)), "tokens")
    count = (F.length("ids") / 2).cast("long")
    parts = tokens.select("*", count.alias("doc_tokens"), F.explode(F.sequence(F.lit(0), count - 1, F.lit(PART))).alias("first"))
    return (
        parts.withColumn("ids", F.substring("ids", (2 * F.col("first") + 1).cast("int"), F.lit(2 * PART)))
        .repartitionByRange("place", "doc_id", "first")
        .sortWithinPartitions("place", "doc_id", "first")
        .select("doc_id", "first", "doc_tokens", "ids")
        .mapInPandas(_fill_sequences(length), PIECES)
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack(read_documents(spark, folder))
