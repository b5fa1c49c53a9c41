"""Byte-level BPE: ids against the tokenizer library, stitching of long texts, exact round trips."""

from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from mailscope.llm.byte_pairs import CHUNK, OVERLAP, SPLIT, decoded, document_byte_pairs, encode_documents, read_ranks, shared_edges

TEXTS = [
    None, "", " ", "   ", "a", " a ", "a  b", "a \n b", "it's  we'll 12 345", "tab\tand   space", "Émile 語 😀 ok",
    "line.\r\n\r\n  end ", "<|endoftext|> is text", "x\x1c y", "x　 y  z", "\x00 a",
]


@pytest.fixture(scope="module")
def library():
    import base64

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_ranks().splitlines())}
    return tiktoken.Encoding("library", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def long_texts() -> list[str]:
    rng = random.Random(3)
    words = ["a", "語語", "слово", "don't", "　", " ", "\n", "12", "😀", "word", "end."]
    mixed = " ".join(rng.choices(words, k=60_000))
    return [
        mixed,
        "é" * 3 + mixed[:CHUNK],
        # A word over several chunks, blanks over a whole overlap, and no blank at all.
        "a b " + "x1" * CHUNK + " c d " + mixed[:1000],
        "a" * (CHUNK - 5) + " " * (OVERLAP + 20) + "b c",
        "語" * CHUNK,
        "ab " * (CHUNK // 3) + "c",
    ]


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    texts = dict(enumerate(TEXTS + long_texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, ids string").repartition(5)
    encoded = encode_documents(docs)
    rows = encoded.withColumn("bytes", decoded(spark, F.col("ids"))).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.ids == library(texts[r.doc_id] or "")
        assert bytes(r.bytes).decode() == (texts[r.doc_id] or "")


def test_a_cut_inside_white_space_is_no_boundary():
    # The second chunk starts inside the wide blank and takes what follows for a word of its own.
    text = ("a" * (CHUNK - 1) + "\u3000 b c").encode()
    before, after = shared_edges(text)[1], shared_edges(text[CHUNK:])[0]
    assert before == [4] and after == [2, 4]


def test_repeated_rows_stay_apart(spark, library):
    text = "one two " * CHUNK
    docs = spark.createDataFrame([(1, text), (1, text), (1, "a"), (1, "a"), (None, "a")], "doc_id long, text string")
    rows = encode_documents(docs).collect()
    assert sorted(len(r.ids) for r in rows) == sorted([len(library(text))] * 2 + [1] * 3)


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_digests(spark, library, scratch):
    spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in document_byte_pairs(spark, scratch).collect()}
    ids = library("some words")
    assert rows[1].n_tokens == len(ids)
    assert rows[1].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert rows[1].decoded_sha256 == hashlib.sha256(b"some words").hexdigest()
    assert (rows[2].n_tokens, rows[2].ids_sha256) == (0, hashlib.sha256(b"").hexdigest())
