"""Piece encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from mailscope.llm.pieces import encode_documents, piece_encoder

TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "a  b", "Hello  world", "▁x a▁b", "<s> </s> <unk> <0x41>", "\x00a\n\tb", "Ⅷ ﬁ é 語x 😀😀",
    " " * 100 + "x", "x" * 5000, "ciónciónmente ththeringly", "antidisestablishmentarianism internationalization",
]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_equals_the_library(model):
    library, encoder = SentencePieceProcessor(model_proto=model), piece_encoder(model)
    rng = random.Random(3)
    made_up = [" ".join("".join(rng.choices(["th", "er", "on", "ing", "a", "é", "z", "."], k=rng.randint(1, 7))) for _ in range(50)) for _ in range(200)]
    made_up += ["".join(rng.choices("ab▁ \né語", k=30)) for _ in range(500)]
    texts = [t or "" for t in TEXTS] + made_up
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, np.uint16).tolist() == library.encode(text), text
        assert encoder.decode(ids) == text.replace("▁", " ")


@pytest.mark.parametrize("letters", ["etaoinsh", "的一是不了人我在有他", "aB3/+x0Qz", "▁ ab", "\u0e01\u0e32é😀"])
def test_long_texts_without_blanks(model, letters):
    library, encoder = SentencePieceProcessor(model_proto=model), piece_encoder(model)
    text = "".join(random.Random(6).choices(letters, k=100_000))
    assert np.frombuffer(encoder.encode([text, text[:300]])[0], np.uint16).tolist() == library.encode(text)
    assert max(map(len, encoder.words), default=0) <= 256


def test_documents(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = encode_documents(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode(texts[row.doc_id])
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
