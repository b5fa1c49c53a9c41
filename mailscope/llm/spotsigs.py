"""Document fingerprints from spot signatures.

Common words (``ANCHORS``) are spread evenly over running text but rare in
menus, tables and other page furniture.  Each one starts a signature: the
anchor and the chain of the next ``CHAIN`` content words.  A text's
fingerprint is the set of its signatures' hashes, and two texts are as alike
as the Jaccard similarity of their sets.

Sets whose lengths differ too much can't be alike, so fingerprints fall into
partitions by length, and only members of one partition or of neighbouring
ones are compared for a least similarity.

A text without a signature has its whole list of words as its only one; a
text without words (or null) has an empty fingerprint, which is like other
empty ones only.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.corpus import read_documents

CHAIN = 2
#: Common English, German, French and Spanish words.
ANCHORS = frozenset(
    """
    a an and are as at be by for from in is it of on that the this to was were with
    als auf das dem den der des die ein eine für ist mit sich und von zu
    au aux dans de des du elle en est et il la le les par pas pour que qui sur un une
    al como con del el en es la las lo los no para por que se su una y
    """.split()
)
WORD = re.compile(r"\w+")


def signatures(text: str | None) -> np.ndarray:
    """The sorted 32-bit hashes of a text's spot signatures."""
    words = WORD.findall((text or "").lower())
    content: list[str] = []
    spots: list[tuple[str, int]] = []
    for word in words:
        if word in ANCHORS:
            spots.append((word, len(content)))
        else:
            content.append(word)
    chains = {f"{anchor} {' '.join(content[at : at + CHAIN])}" for anchor, at in spots if at + CHAIN <= len(content)}
    if words and not chains:
        chains = {" ".join(words)}
    return np.unique(np.array([xxhash.xxh32_intdigest(c) for c in chains], np.uint32))


def length_partition(length: int, least: float) -> int:
    """Sets with a similarity of ``least`` or more are in one partition or in neighbouring ones."""
    return 0 if length < 1 else 1 + math.floor(math.log(length) / -math.log(least) + 1e-9)


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets; 0 if it is below ``least``.

    With ``least`` set, sets of too different length are not compared at all.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if least and (
        abs(length_partition(len(a), least) - length_partition(len(b), least)) > 1
        or min(len(a), len(b)) < least * max(len(a), len(b))
    ):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    found = shared / (len(a) + len(b) - shared)
    return found if found >= least else 0.0


def written(signature_set: np.ndarray) -> str:
    """A fingerprint as text: eight hex digits per signature."""
    return signature_set.astype(">u4").tobytes().hex()


def in_descending_order(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` in partitions that hold ranges of ids, largest first, each followed by the next document.

    The row that follows a range has ``guest`` set: it is the first of the
    next range (after the last range, the very first).  Only the ranges'
    limits and largest ids come to the driver.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    limits = docs.select("doc_id").agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)])).first()[0]
    splits = [-math.inf, *sorted({float(x) for x in limits or [0]}), math.inf]
    place = Bucketizer(splits=splits, inputCol="key", outputCol="range")
    placed = place.transform(docs.withColumn("key", F.col("doc_id").cast("double"))).drop("key")
    firsts = sorted(placed.groupBy("range").agg(F.max("doc_id").alias("first")).collect())
    guests = [(first, firsts[(i + 1) % len(firsts)]["range"]) for i, (_, first) in enumerate(firsts)]
    visits = F.broadcast(spark.createDataFrame(guests, "doc_id long, visited double"))
    stays = F.array(F.struct("range", F.lit(False).alias("guest")))
    both = F.array(F.struct("range", F.lit(False).alias("guest")), F.struct(F.col("visited").alias("range"), F.lit(True).alias("guest")))
    return (
        placed.join(visits, "doc_id", "left")
        .select("doc_id", "text", F.inline(F.when(F.col("visited").isNull(), stays).otherwise(both)))
        .repartition("range")
        .sortWithinPartitions("range", "guest", F.desc("doc_id"))
    )


def _compare_with_next(batches) -> Iterator:
    import pandas as pd

    last = None
    for batch in batches:
        rows = []
        for doc_id, text, group, guest in zip(batch["doc_id"].tolist(), batch["text"], batch["range"], batch["guest"]):
            text = text or ""
            found = signatures(text)
            if last and last[2] == group:
                before, own = last[1], last[3]
                half = len(before) // 2
                edited = before[: len(before) - half] + text[:half]
                new = signatures(edited)
                digest = hashlib.sha256(edited.encode()).hexdigest()
                rows.append((last[0], len(before), digest, written(own), written(new), likeness(own, new), likeness(own, found)))
            last = None if guest else (doc_id, text, group, found)
        yield pd.DataFrame(rows, columns=[x.split()[0] for x in COMPARED.split(", ")])


COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def fingerprints_under_edits(docs: DataFrame) -> DataFrame:
    """Every text's fingerprint, and how alike it stays when its second half is replaced.

    The new half is the beginning of the next document, in descending order
    of ``doc_id`` (after the last comes the first).  Rows without an id are
    left out.
    """
    return in_descending_order(docs).mapInPandas(_compare_with_next, COMPARED)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to edited texts and to other documents."""
    return fingerprints_under_edits(read_documents(spark, folder))
