"""Vocabulary of the text bodies by the word rule of the word-length job.

A word is the first run of ASCII letters and digits of a piece of a line
split on U+0020 (or the whole piece when it has none).  Words are
case-sensitive, and lengths are in UTF-16 code units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions.text import first_alnum_run, is_strict_word_piece, space_pieces, utf16_length


def word_occurrences(bodies: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: ``keep`` columns and ``word``.

    With ``strict``, pieces that are addresses, links or carry no letter or
    digit are dropped before the word is taken.
    """
    pieces = bodies.select(*keep, F.explode(space_pieces(F.col("text"))).alias("piece")).where(
        F.col("piece") != ""
    )
    if strict:
        pieces = pieces.where(is_strict_word_piece(F.col("piece")))
    # A non-empty piece always gives a non-empty word (its first run, or
    # itself when it has none), so no filter on the word is needed.
    return pieces.select(*keep, first_alnum_run(F.col("piece")).alias("word"))


def file_words(text: Column) -> Column:
    """All words of a text, repeats included, as an array."""
    return F.transform(F.filter(space_pieces(text), lambda piece: piece != ""), first_alnum_run)


def vocabulary(bodies: DataFrame, strict: bool = False) -> DataFrame:
    """``word, length``: each distinct word once (a partial-then-final hash aggregate)."""
    words = word_occurrences(bodies, strict).distinct()
    return words.select("word", utf16_length(F.col("word")).alias("length"))


def vocabulary_summary(vocab: DataFrame) -> DataFrame:
    """One row: ``unique_words, total_length, avg_word_length`` of a vocabulary."""
    total = F.sum("length").cast("bigint")
    count = F.count(F.lit(1))
    return vocab.agg(
        count.alias("unique_words"),
        total.alias("total_length"),
        F.try_divide(total, count).cast("double").alias("avg_word_length"),
    )
