"""Queries whose cost must not grow faster than the archive: what they shuffle, write and read."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from mailscope.plans import corpus, search, words

from .test_restarts import save

NOW = dt.datetime(2001, 1, 1)


def test_word_frequencies_shuffle_words_only(spark, scratch):
    save(spark, scratch, "text_bodies", [("a", NOW, "gas gas, desk\n"), ("b", NOW, "gas ,, "), ("c", NOW, "")])
    found = words.word_frequencies(spark, scratch)
    assert sorted(map(tuple, found.collect())) == [(",,", 2, 1, 1), ("desk", 4, 1, 1), ("gas", 3, 3, 2)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "path" not in plan.split("FileScan")[0]


def test_words_are_lowered_together(spark):
    texts = ["", " ..", "Don't", "İstanbul'A ΟΔΟΣ", "ΟΔΟΣ.Α", "x_1 ²½ Ⅳ 語", " A\tb\r\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    both = rows.select(search.joined_words(F.col("text")), F.array_join(search.words_of(F.col("text")), " ")).collect()
    assert all(a == b for a, b in both)


def test_index_of_words_in_several_texts(spark, scratch):
    save(spark, scratch, "text_bodies", [("a", NOW, "Gas, gas desk gas"), ("b", NOW, "?"), ("c", NOW, "desk")])
    found = sorted(map(tuple, search.search_index(spark, scratch).collect()))
    assert found == [("desk", "a", [3]), ("desk", "c", [1]), ("gas", "a", [1, 2, 4])]


def test_each_partition_of_cleaned_lines_is_one_file(spark, scratch):
    rows = [("a/x y=1%.txt", "The gas\n\nof desk\r\n"), ("b/é'{z}.txt", "one"), ("c/empty", "")]
    bodies = spark.createDataFrame(rows, "path string, text string")
    out = os.path.join(scratch, "lines")
    corpus.clean_corpus_partitioned_to(bodies, out)
    folders = [f for f in os.listdir(out) if f.startswith("file_name=")]
    assert len(folders) == 2 and all(os.listdir(os.path.join(out, f)) == ["lines.parquet"] for f in folders)
    back = corpus.read_partitioned_lines(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, corpus.cleaned_lines(bodies).collect()))
