"""Queries without reference SQL, checked against brute force on the sf0.01 archive
or on small graphs built here."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mailscope.operators.graph import connected_components, pagerank
from mailscope.plans import recipients, sizes, words

from .conftest import data_dir


def test_approx_distinct_recipients_within_five_percent(spark):
    archive = data_dir("sf0.01")
    got = recipients.approx_distinct_recipients(spark, archive).first()
    rows = recipients.recipient_rows(recipients.tables.xml_tags(spark, archive))
    exact = rows.select("email_id").distinct().count()
    assert abs(got["approx_ids"] - exact) <= 0.05 * exact
    assert got["recipient_rows"] == rows.count()


def test_approx_vocabulary_within_three_percent(spark):
    archive = data_dir("sf0.01")
    approx = words.approx_vocabulary_size(spark, archive).first()["approx_unique_words"]
    exact = words.word_length_stats(spark, archive).first()["unique_words"]
    assert abs(approx - exact) <= 0.03 * exact


def test_approx_top_recipients_bounds(spark):
    archive = data_dir("sf0.01")
    got = {r["email_id"]: r["est_count"] for r in recipients.approx_top_recipients(spark, archive).collect()}
    valid = recipients.valid_handoff_rows(recipients.tables.recipient_lines(spark, archive))
    true = {r["email_id"]: r["n"] for r in valid.groupBy("email_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(true.values())
    for key, c in true.items():
        if c >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert true[key] >= 0.005 * n
        assert abs(est - true[key]) <= 0.001 * n


def test_approx_percentiles_rank_error(spark):
    archive = data_dir("sf0.01")
    got = sizes.approx_size_percentiles(spark, archive).first()
    kept = sizes.with_sizes(sizes.text_files(sizes.tables.xml_files(spark, archive)))
    values = sorted(r["counted_size"] for r in kept.where("counted_size IS NOT NULL").collect())
    n = len(values)
    assert got["n"] == n
    for q, v in ((0.5, got["p50"]), (0.9, got["p90"]), (0.99, got["p99"])):
        assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
        assert sum(1 for x in values if x < v) <= (q + 0.01) * n


def _edges(spark, rows):
    return spark.createDataFrame(rows, "src string, dst string, weight double")


def test_pagerank_matches_power_iteration(spark):
    rows = [("a", "b", 1.0), ("a", "c", 0.5), ("b", "c", 1.0), ("c", "a", 1.0), ("c", "c", 0.5), ("d", "a", 1.0), ("a", "e", 1.0)]
    got = {r["node"]: r["rank"] for r in pagerank(_edges(spark, rows)).collect()}
    nodes = sorted({s for s, _, _ in rows} | {d for _, d, _ in rows})
    out = defaultdict(float)
    for s, _, w in rows:
        out[s] += w
    r = {v: 1 / len(nodes) for v in nodes}
    for _ in range(500):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / len(nodes) + 0.85 * dangling / len(nodes) for v in nodes}
        for s, d, w in rows:
            new[d] += 0.85 * r[s] * w / out[s]
        r = new
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[v]) < 1e-8


def test_connected_components_small_graph(spark):
    rows = [("b", "a", 1.0), ("c", "b", 1.0), ("x", "y", 1.0), ("z", "z", 1.0), ("", "q", 0.5)]
    got = {r["node"]: r["component"] for r in connected_components(_edges(spark, rows)).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "z": "z", "": "", "q": ""}
    assert Counter(got.values()) == Counter({"a": 3, "x": 2, "z": 1, "": 2})


def test_graph_queries_on_archive_against_brute_force(spark):
    from mailscope.plans import graph

    archive = data_dir("sf0.01")
    edges = [(r["src"], r["dst"], r["weight"]) for r in graph.correspondence_edges(spark, archive).collect()]
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    r = {v: 1 / len(nodes) for v in nodes}
    for _ in range(400):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        new = {v: 0.15 / len(nodes) + 0.85 * dangling / len(nodes) for v in nodes}
        for s, d, w in edges:
            new[d] += 0.85 * r[s] * w / out[s]
        r = new
    ranks = {row["node"]: row["rank"] for row in graph.correspondence_pagerank(spark, archive).collect()}
    assert set(ranks) == set(nodes)
    assert max(abs(ranks[v] - r[v]) for v in nodes) < 1e-9

    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for s, d, _ in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for v in nodes:
        members[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in members.values() for v in g}
    got = {row["node"]: (row["component"], row["component_size"]) for row in graph.correspondence_components(spark, archive).collect()}
    assert got == want
