"""Prepares a text corpus for training, stage by stage.

Each stage takes the session, the documents its predecessor kept, and the
corpus folder (for the quality labels).  All but the last return documents
with the columns they got; the last returns the pieces of the training
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm import language, packing, quality, repeats, simhash
from mailscope.llm.corpus import read_documents
from mailscope.workspace import stored

SHINGLE_WORDS = 4
MOST_DIFFERING_BITS = 4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that the corpus names."""
    return language.in_a_known_language(docs)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled documents are mostly bad ones."""
    model = quality.learn_quality(docs, quality.read_labels(spark, sf_dir))
    return docs.where(quality.quality(F.col("text"), model) >= quality.GOOD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    groups = simhash.near_duplicates(docs, SHINGLE_WORDS, MOST_DIFFERING_BITS)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; characters cut in half go too."""
    cut = repeats.without_repeats(docs)
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeats", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read by the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
