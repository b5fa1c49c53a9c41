"""Column rules for text bodies: lines, words, tokens and lengths.

Two different notions of "word" exist and must not be shared:

* the *word rule* of the vocabulary statistics: split a line on U+0020 only
  and keep the first run of ASCII letters and digits of each piece;
* the *tokens* of stop-word removal: maximal runs of non-whitespace
  characters, punctuation attached.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators of a text file: CRLF, LF or CR.
LINE_BREAK = r"\r\n|\r|\n"
_FINAL_BREAK = r"(\r\n|\r|\n)\z"

# Whitespace that separates tokens: space, tab, LF, VT, FF, CR (not NBSP).
TOKEN = r"[^ \t\n\x0B\f\r]+"

# First run of ASCII letters and digits.
ALNUM_RUN = r"[A-Za-z0-9]+"

# Characters outside the Basic Multilingual Plane take two UTF-16 code units.
_ASTRAL = r"[\x{10000}-\x{10FFFF}]"


def split_lines(text: Column) -> Column:
    """Lines of a text as ``array<string>``, as a line reader returns them.

    One final line break does not start another line, and an empty text
    has no lines; every other line, blank ones included, is kept.
    """
    body = F.regexp_replace(text, _FINAL_BREAK, "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_BREAK, -1)
    )


def space_pieces(text: Column) -> Column:
    """Pieces of a text split at line breaks and U+0020 (empty pieces included).

    Splitting the whole text at once gives the same non-empty pieces as
    splitting it into lines and then each line on spaces.
    """
    return F.split(text, r"[ \r\n]", -1)


def first_alnum_run(piece: Column) -> Column:
    """First run of ASCII letters and digits, or the piece itself if it has none."""
    return F.coalesce(F.regexp_substr(piece, F.lit(ALNUM_RUN)), piece)


def utf16_length(value: Column) -> Column:
    """Length in UTF-16 code units: code points plus one per astral character."""
    return (F.length(value) + F.regexp_count(value, F.lit(_ASTRAL))).cast("int")


def is_strict_word_piece(piece: Column) -> Column:
    """False for pieces that are addresses, links or carry no letter or digit."""
    return ~(
        piece.contains("@")
        | piece.contains("://")
        | F.lower(piece).contains("www.")
        | ~piece.rlike("[A-Za-z0-9]")
    )


def tokens(line: Column) -> Column:
    """Whitespace tokens of a line, case kept, no empty tokens."""
    return F.regexp_extract_all(line, F.lit(TOKEN), 0)


def utf8_bytes(text: Column) -> Column:
    """UTF-8 byte length of a string."""
    return F.octet_length(text).cast("bigint")


def base_name(path: Column) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(path, "/", -1)
