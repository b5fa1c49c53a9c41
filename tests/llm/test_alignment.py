"""Alignment of two tokenizers against a plain walk over all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mailscope.llm import alignment
from mailscope.llm.alignment import document_alignments
from mailscope.llm.byte_pairs import byte_pairs, read_ranks

RNG = random.Random(5)
TEXTS = [
    None, "", " ", "a", " a", "a ", "a  b\n c", "don't stop 12345", "Émile 語 😀 ok", "<s> <|endoftext|> </s>", "has ▁ in it",
    "=" * 3000, "tab\tend\r\n", "\x00 nul", "word " * 3,
    *("".join(RNG.choices("abcé語 .=\n", k=60)) for _ in range(60)),
    *(" ".join(RNG.choices(["the", "gas", "Übung", "status", "12.5%", "don't"], k=30)) for _ in range(40)),
]


def tokens(text: str):
    """Ids and bytes of both tokenizers, by the libraries themselves."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    known = byte_pairs(read_ranks()).tokens

    def both(text: str):
        ids = b.encode(text)
        names = [b.id_to_piece(i) for i in ids]
        return (
            [(i, known[i]) for i in a.encode(" " + text, add_special_tokens=False).ids],
            [(i, bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode()) for i, n in zip(ids, names)],
        )

    return both


def spans(tokens):
    at, out = 0, []
    for number, data in tokens:
        out.append((number, at, at + len(data)))
        at += len(data)
    return out


def expected(texts: dict[int, str | None]) -> dict[int, tuple]:
    both, count, found = tokens(""), Counter(), {}
    for doc_id, text in texts.items():
        a, b = both(text) if text else ([], [])
        if text and any(b"".join(d for _, d in side) != b" " + text.encode() for side in (a, b)):
            a, b = [], []
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        ends = sorted({e for *_, e in a} & {f for *_, f in b})
        groups = [[[i for i, s, e in side if last < e <= end] for side in (a, b)] for last, end in zip([0, *ends], ends)]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        count.update(links)
        found[doc_id] = (len(a), len(b), len(groups), links, hashlib.sha256(text.encode()).hexdigest() if text else "")
    best = defaultdict(int)
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    return {
        d: (a, b, g, len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), digest)
        for d, (a, b, g, links, digest) in found.items()
    }


@pytest.mark.parametrize("shares", [alignment.SHARES, 50])
def test_equals_all_pairs_of_tokens(spark, scratch, monkeypatch, shares):
    monkeypatch.setattr(alignment, "SHARES", shares)
    monkeypatch.setattr(alignment, "WORDS", 7)
    texts = dict(enumerate(TEXTS))
    rows = [(i, t, i) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, links int").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    got = {
        r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
        for r in document_alignments(spark, scratch).collect()
    }
    assert got == expected(texts)


def test_new_words_are_encoded_together(monkeypatch):
    folder, calls = os.environ["TOKENIZER_DIR"], []
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        words = alignment.Aligner(read_ranks(), file.read())
    plain = words.a.plain
    monkeypatch.setattr(words.a, "plain", lambda text: calls.append(text) or plain(text))
    together = words.align("the gas don't status")
    assert len(calls) == 1
    words.words.clear()
    apart = [words.align(word)[0] for word in "the gas don't status".split()]
    assert together == [(sum(p[0] for p in apart), *(b"".join(p[i] for p in apart) for i in (1, 2)))]


def test_equal_links_of_a_text_are_kept_once(spark):
    docs = spark.createDataFrame([(1, "gas " * 50 + "status"), (2, None), (2, "gas")], "doc_id long, text string")
    aligned = alignment.align(docs.coalesce(1)).orderBy("row").collect()
    assert [r.n_links for r in aligned] == [sum(x.times for x in r.links) for r in aligned]
    assert [sorted(x.times for x in r.links) for r in aligned] == [[1, 50], [], [1]]


def test_empty_table_and_repeated_rows(spark, scratch):
    schema = "doc_id long, text string"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/documents.parquet")
    assert document_alignments(spark, f"{scratch}/none").collect() == []
    spark.createDataFrame([(1, "a b")] * 2, schema).write.parquet(f"{scratch}/two/documents.parquet")
    assert [(r.n_links, r.count_sum) for r in document_alignments(spark, f"{scratch}/two").collect()] == [(2, 4)] * 2
