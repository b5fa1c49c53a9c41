"""Column rules for the declared sizes of the File manifest.

The manifest's ``FileSize`` attribute is free text: besides plain numbers it
holds values like ``n/a``, ``1,024``, `` 2048``, ``12.5``, ``-1``, ``2.5 KB``
or ``4.0E3``.  Sizes are kept as text when read and parsed here, so one bad
value never nulls its neighbours.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# An integer: optional minus sign and digits.
INTEGER_NUMBER = r"\A-?[0-9]+\z"

# Bounds of a bigint, and the double that stands for all values near either one.
_LEAST, _MOST, _EDGE = Decimal(-(2**63)), Decimal(2**63 - 1), 2.0**63


def declared_size(raw: Column) -> Column:
    """Size as double when the text, trimmed of spaces, is a decimal number; else NULL."""
    trimmed = F.trim(raw)
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("double"))


def countable_size(raw: Column) -> Column:
    """The declared size when it is counted as a sized file (within the bigint range), else NULL.

    Near the bounds many decimal numbers share one double, so the text decides there.
    """
    size = declared_size(raw)
    exact = F.trim(raw).try_cast("decimal(38,18)")
    return F.when((F.abs(size) < _EDGE) | (F.abs(size) == _EDGE) & exact.between(_LEAST, _MOST), size)


def integer_size(raw: Column) -> Column:
    """Size as bigint when the text, trimmed of spaces, is an integer in range; else NULL."""
    trimmed = F.trim(raw)
    return F.when(trimmed.rlike(INTEGER_NUMBER), trimmed.try_cast("bigint"))


def is_text_type(file_type: Column, needle: str = "Text") -> Column:
    """Case-sensitive substring test on FileType (NULL for a NULL type, so a
    filter drops it).  Kept a bare ``contains`` so it is pushed into the
    Parquet scan as a StringContains filter."""
    return file_type.contains(needle)


def log2_bucket(value: Column) -> Column:
    """floor(log2(value)) for 1 <= value < 2^63, else -1 (zero and negatives included).

    Computed exactly as the bit length of the integer part minus one, which
    avoids the rounding of a floating-point logarithm at powers of two.
    """
    bits = F.length(F.bin(F.floor(value).cast("bigint"))) - 1
    return F.when(value >= 1, bits.cast("int")).otherwise(F.lit(-1))
