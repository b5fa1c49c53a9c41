"""Column rules against plain-Python models, on random strings generated here.

Each test builds a few thousand random values (fixed seed) from an alphabet
chosen to hit the rules' edge cases, runs the Spark expression over all of
them in one job and compares every row with the model.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from mailscope.functions.recipients import piece_to_id, split_recipient_list
from mailscope.functions.stopwords import ENGLISH_STOP_WORDS, clean_line
from mailscope.functions.text import first_alnum_run, space_pieces, utf16_length

ALPHABET = ["a", "B", "z", "0", "7", "_", " ", " ", "  ", "\t", ",", ",", ".", "@", "<", ">", "-", "'",
            "é", "😀", "\n", "\r", " ", "example.com", "EXAMPLE.COM", "Ada", "Park", "the", "The", "of"]

LINE_ENDS = "\n\r\u0085\u2028\u2029"


def _random_strings(n, seed, max_parts=8):
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, max_parts))) for _ in range(n)]


def java_split_commas(value):
    if value and set(value) == {","}:
        return []
    pieces = value.split(",")
    while len(pieces) > 1 and pieces[-1] == "":
        pieces.pop()
    return pieces


def java_trim(value):
    start, end = 0, len(value)
    while start < end and ord(value[start]) <= 0x20:
        start += 1
    while end > start and ord(value[end - 1]) <= 0x20:
        end -= 1
    return value[start:end]


def run_end(text, start, belongs):
    while start < len(text) and belongs(text[start]):
        start += 1
    return start


def is_letter_or_digit(c):
    return c.isascii() and c.isalnum()


def in_domain(text, at):
    """End of ``@`` and the domain (its dot standing for any character in a line) at ``at``, or None."""
    end = at + len("@example.com")
    found = text[at:end].lower()
    if len(found) == end - at and found.startswith("@example") and found.endswith("com") and text[at + 8] not in LINE_ENDS:
        return end
    return None


def match_at(text, start):
    """End of the name or else the address that starts at ``start``, or None."""
    word = run_end(text, start, lambda c: is_letter_or_digit(c) or c == "_")
    gap = run_end(text, word, lambda c: c in " \t\n\x0b\f\r")
    second = run_end(text, gap, lambda c: is_letter_or_digit(c) or c == "_")
    if start < word < gap < second:
        return second
    last = run_end(text, start, is_letter_or_digit)
    for first in range(last, start, -1):
        if first < len(text) and text[first] not in LINE_ENDS:
            for more in range(run_end(text, first + 1, is_letter_or_digit), first + 1, -1):
                if in_domain(text, more):
                    return in_domain(text, more)
        if in_domain(text, first):
            return in_domain(text, first)
    return None


def model_id(piece):
    trimmed = java_trim(piece)
    for start in range(len(trimmed)):
        end = match_at(trimmed, start)
        if end:
            trimmed = trimmed[start:end]
            break
    return re.sub(" +", " ", trimmed)


def model_word(piece):
    m = re.search(r"[A-Za-z0-9]+", piece)
    return m.group(0) if m else piece


def model_clean(line):
    stops = set(ENGLISH_STOP_WORDS)
    return " ".join(t for t in re.split(r"[ \t\n\x0b\f\r]+", line) if t and t.lower() not in stops)


def test_split_and_ids_match_model(spark):
    values = _random_strings(3000, 1)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", F.transform(split_recipient_list(F.col("v")), lambda p: piece_to_id(p)).alias("ids")).collect()
    for row in got:
        assert row["ids"] == [model_id(p) for p in java_split_commas(row["v"])], repr(row["v"])


def test_words_match_model(spark):
    values = _random_strings(3000, 2, 12)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    words = F.transform(F.filter(space_pieces(F.col("v")), lambda p: p != ""), lambda p: first_alnum_run(p))
    got = df.select("v", words.alias("w"), F.transform(words, lambda w: utf16_length(w)).alias("n")).collect()
    for row in got:
        pieces = [p for p in re.split(r"[ \r\n]", row["v"]) if p]
        expected = [model_word(p) for p in pieces]
        assert row["w"] == expected, repr(row["v"])
        assert row["n"] == [len(w.encode("utf-16-le")) // 2 for w in expected]


def test_cleaning_matches_model(spark):
    values = [v.replace("\n", " ").replace("\r", " ") for v in _random_strings(3000, 3, 12)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for row in df.select("v", clean_line(F.col("v")).alias("c")).collect():
        assert row["c"] == model_clean(row["v"]), repr(row["v"])


def test_results_do_not_depend_on_partitioning(spark):
    from mailscope.plans.recipients import top_recipients_from_tags

    from .conftest import data_dir

    archive = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [tuple(r) for r in top_recipients_from_tags(spark, archive).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = [tuple(r) for r in top_recipients_from_tags(spark, archive).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_vocabulary_ignores_repeated_input(spark):
    from mailscope.operators.words import vocabulary, vocabulary_summary
    from mailscope.sources import tables

    from .conftest import data_dir

    bodies = tables.text_bodies(spark, data_dir("sf0.01"))
    once = vocabulary_summary(vocabulary(bodies)).first()
    twice = vocabulary_summary(vocabulary(bodies.unionByName(bodies))).first()
    assert tuple(once) == tuple(twice)


def test_count_ranking_sums_to_extracted_rows(spark):
    from mailscope.operators.recipients import count_by_recipient, recipient_rows
    from mailscope.sources import tables

    from .conftest import data_dir

    rows = recipient_rows(tables.xml_tags(spark, data_dir("sf0.01")))
    assert count_by_recipient(rows).agg(F.sum("email_count")).first()[0] == rows.count()
