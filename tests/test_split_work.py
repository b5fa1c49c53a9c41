"""Operators that cut their input into ranges give the same result however it is cut."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from mailscope.operators.graph import communities
from mailscope.operators.numbering import numbered
from mailscope.plans.search import find_phrase, search_index
from mailscope.plans.threads import answered_messages
from mailscope.sources import tables

from .conftest import data_dir


@pytest.mark.parametrize("parts", [None, 1, 7])
def test_numbers_are_consecutive_in_any_number_of_ranges(spark, parts):
    rows = spark.range(1000).select(F.expr("(id * 7919) % 1000").alias("value"))
    got = numbered(rows, [F.desc("value")], "no", parts).collect()
    assert sorted((r["no"], r["value"]) for r in got) == [(i + 1, 999 - i) for i in range(1000)]


def test_numbers_of_an_empty_table(spark):
    assert numbered(spark.range(0), [F.asc("id")], "no").collect() == []


@pytest.mark.parametrize("parts", [1, 13])
def test_answers_in_a_busy_thread_match_brute_force(spark, parts):
    rng = random.Random(5)
    start = dt.datetime(2001, 1, 1)
    # Long runs by one sender and equal send times, across ranges.
    rows = []
    for i in range(600):
        sender = "ab"[i // 150 % 2] if i % 97 else "c"
        rows.append((f"d{i:04}", "busy" if i % 10 else "quiet", sender, start + dt.timedelta(seconds=i - rng.randrange(2))))
    frame = spark.createDataFrame(rows, "doc_id string, thread_key string, sender string, sent_at timestamp")
    got = {r["doc_id"]: r["answered"] and r["answered"]["doc_id"] for r in answered_messages(frame, parts).collect()}
    want = {}
    for doc, thread, sender, sent in rows:
        earlier = [(s, d) for d, t, who, s in rows if t == thread and who != sender and s < sent]
        want[doc] = max(earlier)[1] if earlier else None
    assert got == want


def test_communities_are_the_planted_groups(spark):
    group = lambda name: [(f"{name}{i}", f"{name}{j}", 1.0) for i in range(8) for j in range(i)]
    edges = [*group("a"), *group("b"), *group("c"), ("a0", "b0", 1.0), ("b1", "c1", 1.0), ("alone", "alone", 2.0)]
    got = {r["node"]: r["community"] for r in communities(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    assert got == {f"{g}{i}": f"{g}0" for g in "abc" for i in range(8)} | {"alone": "alone"}


def test_communities_without_links(spark):
    assert communities(spark.createDataFrame([], "src string, dst string, weight double")).collect() == []


def test_phrases_are_found_by_the_index_alone(spark):
    archive = data_dir("sf0.001")
    found = find_phrase(search_index(spark, archive), ["Original", "Message"]).select("path").distinct()
    want = tables.text_bodies(spark, archive).where(r"text rlike '(?i)\\boriginal[^\\p{L}\\p{N}]+message\\b'").select("path")
    assert sorted(r["path"] for r in found.collect()) == sorted(r["path"] for r in want.collect()) != []
