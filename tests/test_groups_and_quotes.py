"""Sources of quoted mail and groups of recipients, against plain searches."""

from __future__ import annotations

import datetime as dt
import random
import re
from itertools import combinations

from mailscope.operators.recipients import recipient_rows
from mailscope.plans import quotes
from mailscope.plans.people import frequent_recipient_groups
from mailscope.plans.quotes import quoted_mail_sources
from mailscope.sources import tables

from .conftest import data_dir
from .test_restarts import save

NOW = dt.datetime(2001, 1, 1)
MARK = "-----Original Message-----"


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def split_text(text: str) -> tuple[list[str], list[list[str]]]:
    """The author's words and those of each quoted block, line by line."""
    own, blocks, header, after_mark = [], [[]], False, False
    for line in text.split("\n"):
        after_mark |= line.strip(" \t") == MARK
        if not (after_mark or line.startswith(">")):
            own += words(line)
            blocks.append([])
            header = False
        elif line.strip("> \t") == MARK:
            blocks.append([])
            header = True
        elif not words(line):
            header = False
        elif not header:
            blocks[-1] += words(line)
    return own, [b for b in blocks if b]


def sources_by_comparing_all(texts: dict[str, str]):
    split = {path: split_text(text) for path, text in texts.items()}
    for path, (_, blocks) in split.items():
        for number, block in enumerate(blocks, 1):
            found = sorted(p for p, (own, _) in split.items() if p != path and f" {' '.join(block)} " in f" {' '.join(own)} ")
            yield path, number, len(block), len(found), found[0] if found else None


def test_sources_equal_a_comparison_of_all_texts(spark, scratch):
    rng = random.Random(4)
    # Made-up mail: few words, so that short blocks turn up in many texts.
    texts: dict[str, str] = {"a": "", "b": ">", "c": f"{MARK}\nFrom: x", "d": f"> hi\n{MARK}\nTo: y\n\nHi", "e": "Hi! hi"}
    for i in range(250):
        lines = [" ".join(rng.choices(["Hi", "all,", "Ünal", "x2", "gas", "desk"], k=rng.randint(0, 6))) for _ in range(rng.randint(1, 8))]
        if texts and rng.random() < 0.7:
            quoted = texts[rng.choice([*texts])].split("\n")
            if rng.random() < 0.4:
                lines += [rng.choice(["", "> ", " "]) + MARK, "Subject: gas", rng.choice(["", ">", "x2"]), *quoted]
            else:
                lines += ["> " + line for line in quoted] + rng.choices(["bye", "> all", ""], k=2)
        texts[f"t{i:03}"] = "\n".join(lines)
    texts["long"] = " ".join(f"w{i}" for i in range(5000))
    texts["quotes_long"] = "> w0\n>" + texts["long"][100:20_000]
    texts["quotes_part"] = "> w9 w10 w11 w12 w13 w14 w15 w16 w17\nthanks\n> w9 w10 w12"
    save(spark, scratch, "text_bodies", [(path, NOW, text) for path, text in texts.items()])
    got = sorted((tuple(r) for r in quoted_mail_sources(spark, scratch).collect()), key=lambda r: r[:2])
    expected = sorted(sources_by_comparing_all(texts), key=lambda r: r[:2])
    assert sum(r[3] > 0 for r in expected) > 50 and sum(r[3] == 0 for r in expected) > 20
    assert got == expected


def test_fingerprints_are_handed_on_in_parts(spark, monkeypatch):
    rows = [(i, " ".join(f"w{(i * k) % 97}" for k in range(200))) for i in range(40)]
    texts = spark.createDataFrame(rows, "block long, words string").coalesce(1)
    found = lambda: sorted(map(tuple, quotes.fingerprints(texts, "block", [0, 3, 5]).collect()))
    at_once = found()
    monkeypatch.setattr(quotes, "VALUES", 100)
    assert len(at_once) > 1000 and found() == at_once


def groups_by_intersection(lists: list[frozenset[str]], least: int):
    """Complete groups are what some lists have in common."""
    common = set(lists)
    new = common
    while new:
        new = {a & b for a in new for b in lists} - common
        common |= new
    counted = {g: sum(g <= x for x in lists) for g in common if len(g) >= 3}
    return {(tuple(sorted(g)), n) for g, n in counted.items() if n >= least}


def test_groups_of_a_small_archive(spark, scratch):
    rng = random.Random(5)
    people = [f"P{i}" for i in range(9)]
    everyone = [f"Q{i}" for i in range(60)]
    lists = [rng.sample(people, rng.randint(1, 6)) for _ in range(60)] + [everyone] * 4 + [[*everyone[:30], "P1"]] * 3
    save(spark, scratch, "xml_tags", [(f"d{i}", "x.xml", NOW, [("Text", rng.choice(["#To", "#CC"]), ",".join(x))]) for i, x in enumerate(lists)])
    got = [(tuple(r.members), r.messages) for r in frequent_recipient_groups(spark, scratch).collect()]
    assert len(got) == len(set(got)) and set(got) == groups_by_intersection([frozenset(x) for x in lists], 3)
    assert (tuple(sorted(everyone)), 4) in got and (tuple(sorted(everyone[:30])), 7) in got


def test_groups_hold_on_an_archive(spark):
    archive = data_dir("sf0.01")
    lists: dict[str, set[str]] = {}
    for r in recipient_rows(tables.xml_tags(spark, archive)).select("doc_id", "email_id").distinct().collect():
        lists.setdefault(r.doc_id, set()).add(r.email_id)
    got = {tuple(r.members): r.messages for r in frequent_recipient_groups(spark, archive).collect()}
    least = max(3, -(-len(lists) // 100))
    for members, n in got.items():
        holding = [x for x in lists.values() if x.issuperset(members)]
        assert len(holding) == n >= least and set.intersection(*holding) == {*members}
    for trio in {t for a, b in combinations(lists.values(), 2) if 3 <= len(a & b) < 9 for t in combinations(sorted(a & b), 3)}:
        if sum(x.issuperset(trio) for x in lists.values()) >= least:
            assert any({*trio} <= {*members} for members in got)
