"""Stop-word removal over whole text files, and per-line views of bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions.stopwords import ENGLISH_STOP_WORDS, clean_lines, is_stop_word, join_lines
from mailscope.functions.text import base_name, split_lines, tokens


def cleaned_files(bodies: DataFrame, words=ENGLISH_STOP_WORDS) -> DataFrame:
    """``path, file_name, text, lines``: each body with its stop words removed.

    Every file is cleaned inside its own row with array expressions, so the
    whole corpus is one narrow pass with no shuffle.
    """
    lines = clean_lines(F.col("text"), words)
    return bodies.select(
        "path",
        base_name(F.col("path")).alias("file_name"),
        lines.alias("_lines"),
    ).select(
        "path",
        "file_name",
        join_lines(F.col("_lines")).alias("text"),
        F.size("_lines").cast("bigint").alias("lines"),
    )


def body_lines(bodies: DataFrame, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """One row per line: ``keep`` columns, ``line_no`` (1-based) and ``line``."""
    return bodies.select(*keep, F.posexplode(split_lines(F.col("text"))).alias("pos", "line")).select(
        *keep, (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def line_tokens(bodies: DataFrame, keep: tuple[str, ...] = ("path",), words=ENGLISH_STOP_WORDS) -> DataFrame:
    """One row per whitespace token: ``keep`` columns, ``token`` and ``is_stop``."""
    exploded = bodies.select(*keep, F.explode(split_lines(F.col("text"))).alias("line")).select(
        *keep, F.explode(tokens(F.col("line"))).alias("token")
    )
    return exploded.withColumn("is_stop", is_stop_word(F.col("token"), words))


def duplicate_base_names(bodies: DataFrame) -> DataFrame:
    """``file_name, files`` for base names shared by more than one input path."""
    return (
        bodies.select(base_name(F.col("path")).alias("file_name"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("files"))
        .where(F.col("files") > 1)
    )


def require_unique_base_names(bodies: DataFrame) -> None:
    """Raise before anything is written if two inputs share a base name."""
    clash = duplicate_base_names(bodies).limit(5).collect()
    if clash:
        names = ", ".join(repr(r["file_name"]) for r in clash)
        raise ValueError(f"several input files share the base name(s) {names}; output names would collide")
