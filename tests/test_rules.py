"""Edge cases of the parsing rules, on small rows built here (all made up for the test)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailscope.functions.recipients import piece_to_id, split_recipient_list
from mailscope.functions.sizes import declared_size, log2_bucket
from mailscope.functions.stopwords import ENGLISH_STOP_WORDS, clean_line
from mailscope.functions.text import first_alnum_run, split_lines, utf16_length

SPLIT = [
    ("a, b", ["a", " b"]),
    ("a,,b", ["a", "", "b"]),
    ("a,", ["a"]),
    ("a, ", ["a", " "]),
    (",a", ["", "a"]),
    ("", [""]),
    (",", []),
    (",,,", []),
]

IDS = [
    ("Ada Park", "Ada Park"),
    ("Ada J Park", "Ada J"),
    ("Park  Ada <Ada.Park@EXAMPLE.com>", "Park Ada"),
    ("Mary-Ann Cole", "Ann Cole"),
    ("Renée Cole", "e Cole"),
    ("Bo bo@example.com", "Bo bo"),
    ("<bo.lin@example.com>", "bo.lin@example.com"),
    ("<Bo.Lin@EXAMPLE.COM>", "Bo.Lin@EXAMPLE.COM"),
    ("<bo_lin@example.com>", "bo_lin@example.com"),
    ("a.b.c@example.com", "b.c@example.com"),
    ("bo@example.community", "bo@example.com"),
    ("<cy@other.org>", "<cy@other.org>"),
    ("Ada </O=CORP/CN=APARK>", "Ada </O=CORP/CN=APARK>"),
    ("", ""),
    ("\tAda   Park ", "Ada Park"),
    ("Ada\tPark", "Ada\tPark"),
]

WORDS = [
    ("hello,", "hello"), ("don't", "don"), ("bo.lin@example.com", "bo"), ("http://x.org", "http"),
    ("$1,200", "1"), ("---", "---"), ("café", "caf"), ("éè", "éè"), ("\t", "\t"),
]

CLEAN = [
    ("The gas  is in the Pipe", "gas Pipe"),
    ("the, end of it.", "the, end it."),
    ("gas\tand gas", "gas gas"),
    ("I don't know", "know"),
    ("  of THE", ""),
    ("", ""),
]


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", SPLIT)
def test_split_recipient_list(spark, value, expected):
    assert _one(spark, value, split_recipient_list) == expected


@pytest.mark.parametrize("value,expected", IDS)
def test_recipient_id(spark, value, expected):
    assert _one(spark, value, piece_to_id) == expected


@pytest.mark.parametrize("value,expected", WORDS)
def test_first_alnum_run(spark, value, expected):
    assert _one(spark, value, first_alnum_run) == expected


@pytest.mark.parametrize("value,expected", [("gas", 3), ("éè", 2), ("😀", 2), ("", 0)])
def test_utf16_length(spark, value, expected):
    assert _one(spark, value, utf16_length) == expected


@pytest.mark.parametrize("value,expected", CLEAN)
def test_clean_line(spark, value, expected):
    assert _one(spark, value, clean_line) == expected


@pytest.mark.parametrize(
    "value,expected",
    [("a\nb", ["a", "b"]), ("a\r\nb\r\n", ["a", "b"]), ("a\n\n", ["a", ""]), ("\n", [""]), ("", []), ("a\rb", ["a", "b"])],
)
def test_split_lines(spark, value, expected):
    assert _one(spark, value, split_lines) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("100", 100.0), (" 2048", 2048.0), ("12.5", 12.5), ("4.0E3", 4000.0), ("-1", -1.0),
     ("n/a", None), ("1,024", None), ("", None), ("2.5 KB", None), ("0x1F", None), (None, None)],
)
def test_declared_size(spark, raw, expected):
    assert _one(spark, raw, declared_size) == expected


@pytest.mark.parametrize("size,bucket", [(12.5, 3), (1024.0, 10), (1023.0, 9), (1.0, 0), (0.5, -1), (0.0, -1), (-4.0, -1)])
def test_log2_bucket(spark, size, bucket):
    df = spark.createDataFrame([(size,)], "v double")
    assert df.select(log2_bucket(F.col("v")).alias("b")).first()["b"] == bucket


def test_stop_list_is_spark_default(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181
