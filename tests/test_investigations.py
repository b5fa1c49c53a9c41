"""Queries on names, reach of news, sizes at their bounds and later deliveries, against plain searches."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from mailscope.functions.sizes import countable_size
from mailscope.plans import custodians, incremental, reach, sizes
from mailscope.plans.custodians import WHITE_SPACE, fold, name_marking
from mailscope.plans.reach import deliveries, information_reach
from mailscope.sources.tables import SCHEMAS

from .conftest import data_dir
from .test_restarts import listing, save

NOW = dt.datetime(2001, 1, 1)


def all_marks(text: str, spellings: dict[str, int]):
    """Tries every spelling at every place, character by character."""
    in_word = lambda c: unicodedata.category(c)[0] in "LN"

    def end_of(name: str, at: int) -> int | None:
        for c in name:
            if c == " ":
                if at >= len(text) or text[at] not in WHITE_SPACE:
                    return None
                while at < len(text) and text[at] in WHITE_SPACE:
                    at += 1
            elif at < len(text) and fold(text[at]) == fold(c):
                at += 1
            else:
                return None
        return at

    at = 0
    while at < len(text):
        ends = {}
        for name, custodian in spellings.items():
            end = end_of(name, at)
            if end and not (at and in_word(text[at - 1])) and not (end < len(text) and in_word(text[end])):
                ends.setdefault(end, set()).add(custodian)
        if ends:
            yield from ((at + 1, text[at : max(ends)], c) for c in sorted(ends[max(ends)]))
            at = max(ends)
        else:
            at += 1


def test_names_equal_a_search_for_each_spelling(spark, scratch):
    people = [
        (1, "a", "Ann Lee", "ann@x.test", ["LEE, ANN", None, " - "], None),
        (2, "b", "Ann  Lee Roy", "roy@x.test", ["Élan"], None),
        (3, "c", "ann lee", "c@x.test", [], "Legal"),
    ]
    spellings = {"Ann Lee": 1, "ann@x.test": 1, "LEE, ANN": 1, "Ann Lee Roy": 2, "roy@x.test": 2, "Élan": 2, "ann lee ": 3, "c@x.test": 3}
    spellings = {k.strip(): v for k, v in spellings.items()}
    rng = random.Random(1)
    parts = ["Ann", "ann", "LEE", "lee", "Roy", ",", " ", "  ", "\n", "\xa0", "x", "1", "é", "ann@x.test", "élan", "ÉLAN", "-", "😀"]
    texts = [("t0", NOW, ""), *((f"t{i}", NOW, "".join(rng.choices(parts, k=40))) for i in range(1, 300))]
    save(spark, scratch, "custodians", people)
    save(spark, scratch, "text_bodies", texts)
    got = sorted(tuple(r) for r in name_marking(spark, scratch).collect())
    # "Ann Lee" and "ann lee" are one spelling of two custodians.
    expected = sorted((path, *m) for path, _, text in texts for m in all_marks(text, spellings))
    assert len(got) > 100 and got == expected


def heard_in_time_order(rows, doc_id):
    start = [r for r in rows if r.doc_id == doc_id]
    known = {p: (r.sent_at, doc_id) for r in start for p in (r.sender, r.email_id)}
    for r in sorted(rows, key=lambda r: (r.sent_at, r.doc_id)):
        if r.sender in known and known[r.sender][0] < r.sent_at:
            known.setdefault(r.email_id, (r.sent_at, r.doc_id))
    return {(p, *x) for p, x in known.items()}


def test_reach_equals_a_search_in_time_order(spark):
    archive = data_dir("sf0.01")
    rows = deliveries(spark, archive).collect()
    early = min(rows, key=lambda r: (r.sent_at, r.doc_id)).doc_id
    for doc_id in (early, None):
        got = {tuple(r) for r in information_reach(spark, archive, doc_id).collect()}
        if doc_id is None:
            people = {}
            for r in rows:
                people.setdefault(r.doc_id, set()).add(r.email_id)
            doc_id = min(people, key=lambda d: (-len(people[d]), d))
        assert got == heard_in_time_order(rows, doc_id)


@pytest.mark.parametrize(
    "raw,counted",
    [
        ("9223372036854775807", True), ("9223372036854775808", False), ("9223372036854775806", True), ("9.223372036854775808E18", False),
        ("-9223372036854775808", True), ("-9223372036854775809", False), ("1e30", False), ("12.5", True), ("n/a", False), (None, False),
    ],
)
def test_sizes_at_the_bounds(spark, raw, counted):
    row = spark.createDataFrame([(raw,)], "raw string").select(countable_size(F.col("raw"))).first()
    assert (row[0] is not None) == counted


def test_largest_size_is_counted(spark, scratch):
    save(spark, scratch, "xml_files", [("d", "x.xml", "Text", ("text_000", "f", str(2**63 - 1), None))])
    assert sizes.email_size_stats(spark, scratch).first().email_count == 1


def test_second_delivery_on_the_same_day(spark, scratch):
    def row(doc, hour, names):
        return (doc, "edrm-v2_a_xml/z.xml", dt.datetime(2001, 1, 2, hour), [("Text", "#To", names)])

    first, second = [row("d1", 9, "Ada Park"), row("d2", 9, "Bo Lin")], [row("d3", 15, "Cy Moss")]
    table = f"{scratch}/table"
    save(spark, scratch, "xml_tags", first)
    incremental.recipient_counts_upsert(spark, scratch, table).collect()
    save(spark, f"{scratch}/all", "xml_tags", first + second)
    again = incremental.recipient_counts_upsert(spark, f"{scratch}/all", table).collect()
    assert sorted(r.email_id for r in again) == ["Ada Park", "Bo Lin", "Cy Moss"]
    before = listing(table)
    incremental.recipient_counts_upsert(spark, f"{scratch}/all", table).collect()
    assert listing(table) == before


def test_no_dated_mail_no_silences(spark, scratch):
    save(spark, scratch, "custodians", [(1, "a", "Ann Lee", "a@x.test", [], None)])
    spark.createDataFrame([], SCHEMAS["xml_tags"]).write.parquet(f"{scratch}/xml_tags.parquet")
    assert custodians.custodian_silences(spark, scratch).collect() == []
    assert reach.information_reach(spark, scratch).collect() == []
