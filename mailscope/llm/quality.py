"""Document quality by votes of the nearest labelled documents.

A document's terms are strings of three character classes (small letter,
capital, digit, blank, each punctuation mark), which show its form in any
language, and words that repeat the word before.  A singular value
decomposition of the labelled documents' weighted term counts gives a latent
space of few dimensions.  The labelled vectors are broadcast; every document
is compared with all of them by exact cosine, block by block, and its nearest
neighbours vote with their similarity as weight.

Null and empty texts get the share of good documents among all labelled ones.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.corpus import byte_blocks, hand_back_memory, held_out, mix, read_documents, text_parts

#: Most labelled documents learned from, chosen by a hash of their id.
SAMPLE = 6000
TERMS = 2048
DIMENSIONS = 48
NEIGHBOURS = 25
#: Least score of a good document.
GOOD = 0.7
ROWS, BLOCK = 256, 1 << 19


def _classes() -> np.ndarray:
    """Character classes by byte; all bytes outside ASCII count as small letters."""
    table = np.full(256, ord("a"), np.uint8)
    for byte in range(128):
        c = chr(byte)
        table[byte] = ord("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else " " if c in "\t\r" else c)
    return table


CLASSES = _classes()


def _repeated_words(data: np.ndarray) -> np.ndarray:
    """Starts of the words that equal the word before them."""
    blank = np.append(True, data <= 32)
    start = np.flatnonzero(blank[:-1] & ~blank[1:])
    end = np.flatnonzero(np.append(~blank[1:], False) & np.append(blank[2:], [True, True])[: len(data) + 1]) + 1
    sums = np.append(np.uint64(0), np.cumsum(mix(data.astype(np.uint64) + np.uint64(7))))
    # Equal words have equal length, bytes and byte pairs.
    pairs = np.append(np.uint64(0), np.cumsum(mix(data[:-1].astype(np.uint64) << np.uint64(8) | data[1:])))
    key = np.stack([end - start, (sums[end] - sums[start]).view(np.int64), (pairs[end - 1] - pairs[start]).view(np.int64)])
    return start[1:][(key[:, 1:] == key[:, :-1]).all(axis=0)]


def term_counts(texts: list[bytes]) -> np.ndarray:
    """Counts of each text's terms, hashed to ``TERMS`` columns (the last one: repeated words)."""
    counts = np.zeros((len(texts), TERMS), np.float32)
    for data, number, start, end in byte_blocks(texts, BLOCK, 2):
        kinds = CLASSES[data].astype(np.uint64)
        terms = mix(kinds[:-2] << np.uint64(16) | kinds[1:-1] << np.uint64(8) | kinds[2:]) >> np.uint64(40)
        terms = (terms % np.uint64(TERMS - 1)).astype(np.int64)
        part = np.repeat(np.arange(len(number)), end - start)
        inside = np.arange(len(part)) - np.repeat(np.cumsum(end - start) - (end - start), end - start)
        found = np.bincount(part * TERMS + terms[start[part] + inside - 1], minlength=len(number) * TERMS)
        found = found.reshape(-1, TERMS)
        again = _repeated_words(data)
        again = np.searchsorted(start, again, "right") - 1
        found[:, -1] = np.bincount(again[again >= 0], minlength=len(number))
        np.add.at(counts, number, found)
    return counts


@dataclass
class LabelledVectors:
    """Term weights, the map to the latent space, and the labelled documents in it."""

    weights: np.ndarray
    latent: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    usual: float

    @classmethod
    def fit(cls, counts: np.ndarray, good: np.ndarray) -> LabelledVectors:
        usual = float(good.mean()) if len(good) else 0.5
        seen = (counts > 0).sum(axis=0)
        weights = np.log((1 + len(counts)) / (1 + seen)).astype(np.float32) + 1
        model = cls(weights, np.eye(TERMS, 1, dtype=np.float32), np.zeros((0, 1), np.float32), good, usual)
        if len(counts):
            terms = model.weighted(counts)
            # Subspace iteration finds the leading right singular vectors.
            basis = np.random.default_rng(0).standard_normal((TERMS, DIMENSIONS)).astype(np.float32)
            for _ in range(8):
                basis = np.linalg.qr(terms.T @ (terms @ basis))[0]
            model.latent = np.ascontiguousarray(basis, np.float32)
            model.vectors = model.project(counts)
        return model

    def weighted(self, counts: np.ndarray) -> np.ndarray:
        terms = np.sqrt(counts) * self.weights
        return terms / np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-9)

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = self.weighted(counts) @ self.latent
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        out = np.full(len(texts), self.usual)
        k = min(NEIGHBOURS, len(self.vectors))
        for at in range(0, len(texts) if k else 0, ROWS):
            near = self.project(term_counts(texts[at : at + ROWS])) @ self.vectors.T
            best = np.argpartition(near, -k, axis=1)[:, -k:]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(float)
            total = weight.sum(axis=1)
            votes = (weight * self.good[best]).sum(axis=1)
            out[at : at + ROWS] = np.where(total > 0, votes / np.where(total > 0, total, 1), self.usual)
        return np.clip(out, 0, 1)


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LabelledVectors:
    """Learn from at most ``sample`` documents that have a ``quality`` label and aren't held out."""
    chosen = (
        labels.where(~held_out()).where("quality is not null")
        .select("doc_id", F.col("quality").cast("double").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")

    def count(batches):
        import pandas as pd

        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at : at + ROWS]
                counts = term_counts([t or b"" for t in part["text"]])
                yield pd.DataFrame({"doc_id": part["doc_id"], "good": part["good"], "counts": [c.tobytes() for c in counts]})

    rows = texts.mapInPandas(count, "doc_id long, good double, counts binary").toPandas().sort_values("doc_id")
    counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, TERMS)
    return LabelledVectors.fit(counts, rows["good"].to_numpy(float))


def quality(text: Column, model: LabelledVectors) -> Column:
    """The weighted share of good documents among a text's nearest labelled ones."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [shared.value.scores(part) for part in text_parts(texts)]
        hand_back_memory()
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return score(text.cast("binary"))


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, "labels.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_documents(spark, folder)
    model = learn_quality(docs, read_labels(spark, folder))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
