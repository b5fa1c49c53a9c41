"""Where quoted mail comes from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.plans.corpus import ORIGINAL_MESSAGE, is_quoted, marked_lines
from mailscope.plans.search import joined_words
from mailscope.sources import tables
from mailscope.workspace import stored

#: An odd number, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Fingerprints after which a task hands on what it has found.
VALUES = 1 << 18


def quoted_blocks(lines: DataFrame) -> DataFrame:
    """``path, own, blocks``: the words of each text's author, and those of each block that it quotes.

    Every line becomes its words or a sign: ``|`` ends a block, ``#`` starts a
    mail header, which goes on to the next line without words, a point.
    """
    coded = F.transform(
        "lines",
        lambda line, i: F.when(~is_quoted(line, i), "|")
        .when(F.btrim(line, F.lit("> \t")) == ORIGINAL_MESSAGE, "|#")
        .when(joined_words(line) == "", ".")
        .otherwise(joined_words(line)),
    )
    blocks = F.transform(
        F.split(F.array_join(coded, " "), r"\|"),
        lambda block: F.trim(F.regexp_replace(F.regexp_replace(block, r"^#[^.]*", ""), "[ .]+", " ")),
    )
    own = F.array_join(F.filter("lines", lambda line, i: ~is_quoted(line, i)), "\n")
    return lines.select("path", joined_words(own).alias("own"), F.filter(blocks, lambda block: block != "").alias("blocks"))


def least_in_windows(words: np.ndarray, tier: int) -> np.ndarray:
    """Fingerprints of hashed words: the least hash of a phrase in every stretch of ``2**tier`` words.

    Phrases are about half as long as a stretch.  A text that contains another
    one of at least that length has all of its fingerprints.
    """
    stretch = 1 << tier
    if len(words) < stretch:
        return np.zeros(0, np.int64)
    width = max(1, stretch // 2)
    phrase = stretch - width + 1
    powers = np.full((2, len(words)), 1, np.uint64)
    powers[:, 1:] = np.array([[BASE], [INVERSE]], np.uint64)
    powers = np.cumprod(powers, axis=1, dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(words * powers[0], dtype=np.uint64))
    least = (sums[phrase:] - sums[:-phrase]) * powers[1, : len(words) - phrase + 1]
    step = 1
    while step < width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return np.unique(least).view(np.int64)


def fingerprints(texts: DataFrame, key: str, tiers: list[int] | None = None) -> DataFrame:
    """``key, tier, value`` for ``texts`` with ``key`` and ``words``; without ``tiers`` only for the tier of a text's length.

    A text and tier have one row with all values until Spark explodes it, and
    rows are handed on after every ``VALUES`` values, so memory stays bounded.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, held = [], 0
            for name, hashes in zip(batch[key], batch["hashes"]):
                words = np.asarray(hashes, np.int64).view(np.uint64)
                for tier in [len(words).bit_length() - 1] if tiers is None else tiers:
                    values = least_in_windows(words, tier)
                    if len(values):
                        rows.append((name, tier, values))
                        held += len(values)
                    if held >= VALUES:
                        yield pd.DataFrame(rows, columns=[key, "tier", "values"])
                        rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=[key, "tier", "values"])

    hashes = F.transform(F.split("words", " "), lambda word: F.xxhash64(word)).alias("hashes")
    found = texts.where("words != ''").select(key, hashes).mapInPandas(find, f"{key} {dict(texts.dtypes)[key]}, tier int, values array<long>")
    return found.select(key, "tier", F.explode("values").alias("value"))


def quoted_mail_sources(spark: SparkSession, archive: str) -> DataFrame:
    """``path, block_no, words, sources, source_path``: the texts in which each quoted block was first written.

    A source is another text whose author wrote all words of the block in
    the same order; without one, the quoted mail is missing from the archive.

    Equal blocks are looked up once.  Each is compared only with the texts that
    have the rarest of its fingerprints, so a greeting or a disclaimer in very many
    texts doesn't bring them all together.
    """
    texts = stored(quoted_blocks(marked_lines(tables.text_bodies(spark, archive))), "quoted_blocks")
    quoted = texts.select("path", "own", F.posexplode("blocks").alias("at", "words"))
    inside = F.concat(F.lit(" "), "own", F.lit(" ")).contains(F.concat(F.lit(" "), "words", F.lit(" ")))
    quoted = quoted.select("path", (F.col("at") + 1).cast("long").alias("block_no"), "words", inside.alias("in_itself"))
    blocks = stored(quoted.select("words").distinct().withColumn("block", F.monotonically_increasing_id()), "distinct_blocks")
    marks = stored(fingerprints(blocks, "block"), "block_fingerprints")
    tiers = sorted(r["tier"] for r in marks.select("tier").distinct().collect())
    index = fingerprints(texts.select("path", F.col("own").alias("words")), "path", tiers)
    index = stored(index.join(marks.select("tier", "value").distinct(), ["tier", "value"], "left_semi"), "text_fingerprints")
    often = index.groupBy("tier", "value").agg(F.count(F.lit(1)).alias("texts"))
    # A block with a fingerprint that no text has can't be in any.
    rarest = marks.join(often, ["tier", "value"], "left").groupBy("block").agg(F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "tier", "value")).alias("r"))
    rarest = rarest.where("r.texts > 0").select("block", "r.tier", "r.value")
    candidates = index.join(rarest, ["tier", "value"]).select("block", "path").join(blocks, "block")
    found = stored(candidates.join(texts.select("path", "own"), "path").where(inside).select("words", "path"), "block_sources")
    order = Window.partitionBy("words").orderBy("path")
    first = found.withColumn("rank", F.row_number().over(order)).where("rank <= 2").groupBy("words").agg(F.sort_array(F.collect_list("path")).alias("first"))
    known = found.groupBy("words").agg(F.count(F.lit(1)).alias("texts")).join(first, "words")
    others = F.filter("first", lambda path: path != F.col("path"))
    return quoted.join(known, "words", "left").select(
        "path",
        "block_no",
        F.size(F.split("words", " ")).cast("long").alias("words"),
        (F.coalesce("texts", F.lit(0)) - F.col("in_itself").cast("long")).alias("sources"),
        F.get(others, 0).alias("source_path"),
    )
