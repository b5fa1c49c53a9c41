"""Packing: token ids against the tokenizer library, the curve, and complete gapless sequences."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from mailscope.llm.packing import hilbert_place, pack, read_vocabulary, word_encoder

TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "it's  we'll 12 345 x1", "tab\tand space   wide",
    "Émile 語 😀 ok", "line.\nNext  line\r\n\r\n  end ", "<|endoftext|> is text", "a  <|endoftext|><|endoftext|> b <|endoftext|", "x\x1c y", "word " * 9000,
]


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


def test_word_by_word_encoding_equals_the_library(tokenizer):
    encoder = word_encoder(*read_vocabulary())
    rng = random.Random(1)
    made_up = ["".join(rng.choices("ab' \n\t é1.,", k=40)) for _ in range(2000)]
    for text in [t or "" for t in TEXTS] + made_up:
        assert np.frombuffer(encoder.encode(text), np.uint16).tolist() == tokenizer(text)


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    place = hilbert_place(cells, 3)
    assert sorted(place) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_pieces_hold_every_token_once(spark, tokenizer):
    docs = dict(enumerate(TEXTS * 3))
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, place int")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(frame).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == docs.keys()
    for i, text in docs.items():
        ids, at = tokenizer(text) + [0], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            part = ids[r.start : r.start + r.length]
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at & (at - 1) == 0 and at <= 1024


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).collect() == []
