"""Byte-level BPE encoding and decoding, with long texts encoded in overlapping chunks.

A pre-token is a word with the blank before it; no token reaches from one
into the next.  A text of over ``CHUNK`` bytes is encoded by several tasks:

1. It is cut into chunks that overlap by ``OVERLAP`` bytes, wherever the cut
   falls, and every chunk finds its pre-tokens by itself.
2. Near its edges a chunk can be wrong about them.  Two neighbours are stitched
   at the first boundary that both see in their overlap.  Where they share none,
   as inside a very long word, they become one piece.
3. The pieces between the stitches are encoded, and their ids put in order.

Decoding joins the bytes of the tokens, so it gives back every text exactly.

Null and empty texts have no tokens.  Every row gives one row, repeated ones
too; other columns than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.llm.corpus import read_documents

CHUNK, OVERLAP = 1 << 16, 1 << 10
#: Words remembered by a task, and characters of the longest one.
MEMORY, LONGEST = 200_000, 40

#: How a pre-token's own parts are found: contractions, letters, numbers, signs, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A blank that starts a pre-token: one between two characters that are not white space.
BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
BESIDE_BLANK = re.compile(r" \s|\s ")


class BytePairs(dict):
    """Encodes and decodes with the ranks of one vocabulary; remembers ids (32-bit, as bytes) by pre-token."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encode = tiktoken.Encoding("pairs", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}).encode_ordinary
        self.tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.tokens[rank] = token

    def plain(self, text: str) -> bytes:
        return array("I", self._encode(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.plain(" " + word)
        if len(word) <= LONGEST:
            if len(self) >= MEMORY:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text that starts where a pre-token does."""
        words = BOUNDARY.split(text) if BESIDE_BLANK.search(text) else text.split(" ")
        return self.plain(words[0]) + b"".join(map(self.__getitem__, words[1:]))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_known: dict[int, BytePairs] = {}


def byte_pairs(ranks: bytes) -> BytePairs:
    """One encoder per Python process and vocabulary."""
    key = zlib.crc32(ranks)
    if key not in _known:
        _known[key] = BytePairs(ranks)
    return _known[key]


def read_ranks(ranks_file: str | None = None) -> bytes:
    """A vocabulary as lines of a base64 token and its rank; by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _id_lists(encoded: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0] + [len(ids) // 4 for ids in encoded])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def _encoding(spark: SparkSession, ranks: bytes):
    """Column function: token ids of whole texts or pieces, given as UTF-8."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = byte_pairs(shared.value)
        return _id_lists([encoder.encode(t.as_py().decode("utf-8", "replace")) if t.is_valid else b"" for t in texts])

    return encode


def shared_edges(chunk: bytes) -> tuple[list[int], list[int]]:
    """Where pre-tokens start in what a chunk shares with the one before, and with the one after it.

    Counted in bytes from the start of the shared part.  A cut may fall inside a
    character; its bytes count as no white space.
    """
    text = chunk.decode("utf-8", "surrogateescape")

    def size(part: str) -> int:
        return len(part.encode("utf-8", "surrogateescape"))

    head = [size(text[: m.start()]) for m in BOUNDARY.finditer(text, 0, OVERLAP)]
    near = max(len(text) - OVERLAP - 1, 0) if len(chunk) > CHUNK else len(text)
    tail = [len(chunk) - size(text[m.start() :]) - CHUNK for m in BOUNDARY.finditer(text, near)]
    return [at for at in head if at < OVERLAP], [at for at in tail if at >= 0]


def _edges():
    @F.arrow_udf("struct<head:array<int>,tail:array<int>>")
    def edges(chunks: pa.Array) -> pa.Array:
        found = [shared_edges(c.as_py()) for c in chunks]
        kind = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], kind) for i in (0, 1)], ["head", "tail"])

    return edges


def stitched_pieces(long: DataFrame) -> DataFrame:
    """``row, doc_id, piece, part``: the texts of ``row, doc_id, text`` (binary) cut where pre-tokens start."""
    order = Window.partitionBy("row").orderBy("chunk")
    starts = F.sequence(F.lit(0), F.octet_length("text") - 1, F.lit(CHUNK))
    chunks = (
        long.select("row", "doc_id", "text", F.posexplode(starts).alias("chunk", "at"))
        .withColumn("text", F.substring("text", F.col("at") + 1, F.lit(CHUNK + OVERLAP)))
        .repartition("row", "chunk")
        .withColumn("edges", _edges()("text"))
        .withColumn("shared", F.array_min(F.array_intersect("edges.head", F.lag("edges.tail").over(order))))
        .withColumn("stitch", F.when(F.col("chunk") == 0, F.lit(0)).otherwise(F.col("shared")))
        .withColumn("piece", F.count("stitch").over(order))
        # Its last chunk reaches to where the next piece starts.
        .withColumn("after", F.coalesce(F.lead("stitch").over(order), F.lit(0)))
    )
    own = F.substring("text", 1, CHUNK).alias("own")
    rest = F.substring("text", F.lit(CHUNK + 1), F.col("after")).alias("rest")
    parts = chunks.select("row", "doc_id", "piece", F.struct("chunk", "stitch", own, rest).alias("part"))
    pieces = parts.repartition("row", "piece").groupBy("row", "doc_id", "piece").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    joined = F.concat(F.aggregate("parts.own", F.lit(b""), lambda a, b: F.concat(a, b)), F.element_at("parts", -1)["rest"])
    skip = F.col("parts")[0]["stitch"]
    return pieces.select("row", "doc_id", "piece", F.substring(joined, skip + 1, F.octet_length(joined)).alias("part"))


def encode_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``doc_id, ids``: the token ids of every text."""
    encode = _encoding(docs.sparkSession, read_ranks(ranks_file))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    long = F.coalesce(F.octet_length("text"), F.lit(0)) > CHUNK
    short = texts.where(~long).select("doc_id", encode("text").alias("ids"))
    rows = texts.where(long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    encoded = stitched_pieces(rows).select("row", "doc_id", F.struct("piece", encode("part").alias("ids")).alias("part"))
    parts = encoded.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return short.unionByName(parts.select("doc_id", F.flatten("parts.ids").alias("ids")))


def decoded(spark: SparkSession, ids: Column, ranks_file: str | None = None) -> Column:
    """The bytes that token ids stand for."""
    shared = spark.sparkContext.broadcast(read_ranks(ranks_file))

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        decoder = byte_pairs(shared.value)
        values = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum([0, *(lists.value_lengths().fill_null(0).to_pylist())])
        return pa.array([decoder.decode(values[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())

    return decode(ids)


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    encoded = encode_documents(read_documents(spark, folder))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded(spark, F.col("ids")), 256).alias("decoded_sha256"),
    )
