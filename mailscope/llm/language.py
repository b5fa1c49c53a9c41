"""Language identification with bit-sliced Bloom filters of letter n-grams.

Each language has a Bloom filter holding the n-grams that make up a notable
share of its learning texts.  The filters are stored bit-sliced: one array
whose entry at a place is a mask of the languages that have this bit set.
Looking up an n-gram's places and combining the masks returns all languages
that contain it at once; every ``SLICED`` languages have an array of their
own.  A text's n-grams are counted per language, the
counts are corrected for each filter's rate of false positives, and the
language with the largest corrected share wins.

Letters outside ASCII are compared byte by byte.  ``und`` is returned for null
texts, texts without letters, and when there was nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.corpus import byte_blocks, hand_back_memory, held_out, mix, read_documents, text_parts
from mailscope.workspace import stored

NGRAM = 4
UNKNOWN = "und"
#: Least share of a language's n-grams that one must have to enter its filter; so no filter holds over 1 / SHARE.
SHARE = 1e-4
HASHES = 3
BITS_PER_NGRAM = 16
#: Share of a language's usual score from which a document can be in it.
LEAST_OF_USUAL = 0.5
#: Languages in one array of masks.
SLICED = 64
BLOCK = 1 << 19
#: N-gram counts that a task holds at most.
COUNTS = 1 << 21


def _letters() -> np.ndarray:
    """Lower-cased byte for letters (all bytes outside ASCII count as such), a space for the rest."""
    table = np.full(256, ord(" "), np.uint8)
    for byte in range(256):
        if byte >= 128 or chr(byte).isalpha():
            table[byte] = ord(chr(byte).lower()) if byte < 128 else byte
    return table


LETTERS = _letters()


def _ngrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram starting at each place as a number, and whether its second byte is a letter."""
    letters = LETTERS[data]
    size = len(letters) - NGRAM + 1
    grams = np.zeros(size, np.uint32)
    for k in range(NGRAM):
        grams = (grams << np.uint32(8)) | letters[k : k + size]
    return grams, letters[1 : size + 1] != ord(" ")


def _places(grams: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    hashes = mix(grams.astype(np.uint64) + np.uint64(1))
    for _ in range(HASHES):
        yield (hashes & np.uint64(bits - 1)).astype(np.int64)
        hashes = mix(hashes)


@dataclass
class LanguageFilters:
    """Bit-sliced filters; bit ``i`` of the masks in array ``k`` stands for ``languages[SLICED * k + i]``."""

    languages: list[str]
    masks: list[np.ndarray]
    false_positives: np.ndarray

    @classmethod
    def build(cls, ngrams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(ngrams)
        largest = max(map(len, ngrams.values()), default=1)
        bits = 1 << int(largest * BITS_PER_NGRAM).bit_length()
        arrays, filled = [], []
        for first in range(0, len(languages), SLICED):
            part = languages[first : first + SLICED]
            kind = np.min_scalar_type((1 << len(part)) - 1)
            masks = np.zeros(bits, kind)
            for i, language in enumerate(part):
                for places in _places(np.asarray(ngrams[language], np.uint32), bits):
                    masks[places] |= kind.type(1 << i)
            arrays.append(masks)
            filled += [(masks >> kind.type(i) & kind.type(1)).mean() for i in range(len(part))]
        return cls(languages, arrays, np.array(filled) ** HASHES)

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """Per text and language, the corrected share of the text's n-grams that the language contains."""
        found = np.zeros((len(texts), len(self.languages)))
        total = np.zeros(len(texts))
        for data, number, start, end in byte_blocks(texts, BLOCK, NGRAM - 1):
            grams, counted = _ngrams(data)
            # An n-gram belongs to the text that its second byte is in.
            per_text = lambda hit: (sums := np.append(0, np.cumsum(hit, dtype=np.int64)))[end - 1] - sums[start - 1]
            np.add.at(total, number, per_text(counted))
            for k, sliced in enumerate(self.masks):
                kind = sliced.dtype.type
                masks = np.where(counted, kind(-1 % (1 << 8 * sliced.itemsize)), kind(0))
                for places in _places(grams, len(sliced)):
                    masks &= sliced[places]
                for i in range(min(SLICED, len(self.languages) - SLICED * k)):
                    np.add.at(found[:, SLICED * k + i], number, per_text(masks >> kind(i) & kind(1)))
        shares = found / np.maximum(total, 1)[:, None]
        return np.clip((shares - self.false_positives) / (1 - self.false_positives), 0, 1)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each value once, with the sum of its counts."""
    values, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[first], np.add.reduceat(counts, first)


def _count_ngrams(batches) -> Iterator:
    """How often each language has each n-gram; a task hands its counts on when they are over ``COUNTS``."""
    import pandas as pd

    def frames():
        for language, parts in found.items():
            values, counts = _summed(parts)
            yield pd.DataFrame({"lang": language, "ngram": values.astype(np.int64), "n": counts})

    found, held = {}, 0
    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            for data, *_ in byte_blocks(list(texts), BLOCK, NGRAM - 1):
                grams, counted = _ngrams(data)
                if not counted.any():
                    continue
                found.setdefault(language, []).append(np.unique(grams[counted], return_counts=True))
                held += len(found[language][-1][0])
                if held > COUNTS:
                    found = {k: [_summed(parts)] for k, parts in found.items()}
                    held = sum(len(parts[0][0]) for parts in found.values())
                    if held > COUNTS // 2:
                        yield from frames()
                        found, held = {}, 0
    yield from frames()
    hand_back_memory()


def learn_languages(docs: DataFrame) -> LanguageFilters:
    """Filters learned from all documents with a known ``lang`` that aren't held out."""
    counts = stored(
        docs.where(~held_out()).where("lang is not null and text is not null")
        .select("lang", F.col("text").cast("binary").alias("text"))
        .mapInPandas(_count_ngrams, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n")),
        "ngram_counts",
    )
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return LanguageFilters.build({})
    least = F.element_at(F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, n * SHARE)]), F.col("lang"))
    common = counts.where(F.col("n") >= least).select("lang", "ngram").toPandas()
    return LanguageFilters.build({k: part["ngram"].to_numpy() for k, part in common.groupby("lang")})


def identify(text: Column, filters: LanguageFilters) -> Column:
    """A struct of ``lang_pred`` and ``score``, the share of the text's n-grams known in that language."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(filters)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        known, best, score = shared.value, [], []
        for part in text_parts(texts) if known.languages else ():
            shares = known.shares(part)
            best.append(shares.argmax(axis=1))
            score.append(shares.max(axis=1))
        lettered = lettered.to_numpy(zero_copy_only=False) & bool(known.languages)
        names = np.full(len(texts), UNKNOWN, object)
        if lettered.any():
            names[lettered] = np.array(known.languages, object)[np.concatenate(best)[lettered]]
        scores = np.where(lettered, np.concatenate(score), 0.0) if score else np.zeros(len(texts))
        hand_back_memory()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return predict(text.cast("binary"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def usual_scores(docs: DataFrame, filters: LanguageFilters) -> dict[str, float]:
    """Median score, by language, of all held-out documents that are recognised as what they are.

    Scores count to four decimals, so a median needs 10,001 counts at most, however many documents there are.
    """
    known = docs.where(held_out()).where("lang is not null and text is not null")
    found = known.select("lang", identify(F.col("text"), filters).alias("p")).where("lang = p.lang_pred")
    usual = F.median(F.round("p.score", 4)).alias("usual")
    return {r["lang"]: r["usual"] for r in found.groupBy("lang").agg(usual).collect()}


def in_a_known_language(docs: DataFrame) -> DataFrame:
    """The documents with letters, less those that are clearly in none of the learned languages.

    A document goes if its score is below ``LEAST_OF_USUAL`` of what is usual
    in its likeliest language by more than chance explains; short texts
    vary more.  Where nothing is known to compare with, it stays.
    """
    filters = learn_languages(docs)
    usual = usual_scores(docs, filters) if filters.languages else {}
    if not usual:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(F.col("text"), filters)
    least = F.element_at(F.create_map(*[F.lit(x) for k, s in usual.items() for x in (k, s * LEAST_OF_USUAL)]), found["lang_pred"])
    # Two standard deviations of a share at most; neighbouring n-grams overlap, so only every fourth counts.
    chance = F.sqrt(F.lit(float(NGRAM)) / F.greatest(F.octet_length("text"), F.lit(1)))
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] + chance >= F.coalesce(least, F.lit(0.0))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_documents(spark, folder)
    filters = learn_languages(docs)
    return docs.select("doc_id", held_out().alias("held_out"), identify(F.col("text"), filters).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score"
    )
