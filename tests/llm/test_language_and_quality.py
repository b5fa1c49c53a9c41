"""Language and quality predictions: held-out accuracy and odd texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailscope.llm import language, quality
from mailscope.llm.corpus import byte_blocks


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_languages(spark, folder):
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    rows = language.document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 2000
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.99


def test_held_out_quality(spark, folder):
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").where("quality is not null")
    rows = quality.document_quality(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.quality == r.predicted for r in rows]) > 0.97


def test_odd_texts(spark):
    texts = [None, "", "123 ...", "der und die", "the and of", "語", "x" * 3_000_000]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    learned = language.LanguageFilters.build({
        name: np.unique(language._ngrams(np.frombuffer(f" {words}  ".encode(), np.uint8))[0])
        for name, words in (("de", "der und die"), ("en", "the and of"))
    })
    found = [r[0] for r in docs.select(language.identify(F.col("text"), learned).alias("p")).select("p.lang_pred").collect()]
    assert found[:5] == ["und", "und", "und", "de", "en"] and found[5] != "und"
    nothing = language.learn_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r[0] for r in docs.select(language.identify(F.col("text"), nothing)["lang_pred"]).collect()} == {"und"}
    labels = spark.createDataFrame([(3, 1), (4, 0), (5, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = quality.learn_quality(docs, known)
        scores = [r[0] for r in docs.select(quality.quality(F.col("text"), model)).collect()]
        assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == model.usual


def test_more_languages_than_bits_in_a_mask(spark):
    # Invented languages, each with words of its own.
    rng = random.Random(2)
    words = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for i in range(150)}
    rows = [(3 * i + k, " ".join(rng.sample(w, 12)), name) for i, (name, w) in enumerate(words.items()) for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn_languages(docs)
    assert len(learned.languages) > 128
    found = docs.select("lang", language.identify(F.col("text"), learned)["lang_pred"].alias("found")).collect()
    assert all(r.found == r.lang for r in found if r.lang in learned.languages)


def test_texts_in_no_known_language_go(spark):
    # Invented prose, and gibberish and a language that nothing was learned of.
    rng = random.Random(7)
    words = "the old harbour was quiet when our letters came and nobody in town could read them before winter".split()
    rows = [(i, " ".join(rng.choices(words, k=60)), "en") for i in range(80)]
    odd = {
        100: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789+/", k=2000)),
        101: "Вчера вечером мы долго гуляли по берегу реки и говорили о книгах. " * 10,
        102: "the harbour", 103: "12 345", 104: None,
    }
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in odd.items()], "doc_id long, text string, lang string")
    ids = lambda found: {r.doc_id for r in found.select("doc_id").collect()}
    assert ids(language.in_a_known_language(docs)) == {*range(80), 102}
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    assert ids(language.in_a_known_language(unnamed)) == {*range(80), 100, 101, 102}


def test_usual_scores_count_every_held_out_document(spark):
    # Invented texts: more than a thousand held out, each with another share of known words.
    rng = random.Random(3)
    known, other = "the old harbour was quiet when letters came".split(), "zq xv qj wvx kzz".split()
    rows = [(i, " ".join(rng.choices(known, k=40) + rng.choices(other, k=rng.randint(0, 30))), "en") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.LanguageFilters.build({"en": np.unique(language._ngrams(np.frombuffer(f" {' '.join(known)}  ".encode(), np.uint8))[0])})
    kept_back = [t.encode() for i, t, _ in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    expected = np.median(np.round(learned.shares(kept_back).max(axis=1), 4))
    assert language.usual_scores(docs, learned) == {"en": pytest.approx(expected, abs=1e-9)}


def test_blocks_cover_long_texts():
    texts = [b"", b"abc", bytes(range(97, 123)) * 3, b"z"]
    strings = [set() for _ in texts]
    for data, number, start, end in byte_blocks(texts, 10, 3):
        for n, a, b in zip(number, start, end):
            assert data[a - 3 : a].tobytes() == data[b : b + 3].tobytes() == b"   "
            strings[n] |= {data[i : i + 4].tobytes() for i in range(a, b - 3)}
    assert strings == [{t[i : i + 4] for i in range(len(t) - 3)} for t in texts]


def test_repeated_words():
    data = np.frombuffer(b" ab ab abc  abc\nba ba  x x", np.uint8)
    assert quality._repeated_words(data).tolist() == [4, 12, 19, 25]
