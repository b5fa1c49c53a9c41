"""Searches in the text files: a word index, a report on agreed search terms, and the best files for some words."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.functions.archive import parent_doc_id
from mailscope.operators.topk import top_k
from mailscope.plans.archive import EXPECTED_SQL, expected_text_paths
from mailscope.sources import tables
from mailscope.workspace import fresh_dir, stored

#: Letters and numbers of any script; all else separates words.
WORD = r"[\p{L}\p{N}]+"
SEPARATORS = r"[^\p{L}\p{N}]+"


#: Texts whose words are handed on at a time.
TEXTS = 500

SEARCH_TERMS = ("legal", "gas desk", "force majeure", "stat*")
SEARCH_WORDS = "legal gas monday status"


def words_of(text: Column) -> Column:
    """The words of a text in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), F.lower)


def joined_words(text: Column) -> Column:
    """The words of a text in lower case, with one space between them."""
    return F.lower(F.btrim(F.regexp_replace(text, SEPARATORS, " ")))


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text with their numbers in it."""
    for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, len(b), TEXTS)):
        words = pc.split_pattern(batch.column("words"), " ")
        text = pc.list_parent_indices(words).to_numpy().astype(np.int64)
        number = np.arange(len(text)) - np.searchsorted(text, text) + 1
        coded = words.flatten().dictionary_encode()
        key = text * len(coded.dictionary) + coded.indices.to_numpy()
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        positions = pa.ListArray.from_arrays(
            pa.array(np.append(first, len(order)), pa.int32()), pa.array(number[order], pa.int32())
        )
        one = order[first]
        columns = [coded.dictionary.take(coded.indices.take(pa.array(one))), batch.column("path").take(pa.array(text[one])), positions]
        yield pa.RecordBatch.from_arrays(columns, names=["word", "path", "positions"])


def search_index(spark: SparkSession, archive: str, out_dir: str | None = None) -> DataFrame:
    """Every word of every text file, in lower case, with the numbers of its places in the text.

    Places are gathered text by text, before anything is shuffled.  The index
    is written to ``out_dir``, which must not exist yet (by default a fresh
    shared folder), sorted by word: a filter on ``word`` reads only the files
    and row groups whose range of words includes it.  A word that most texts
    hold spreads over several files.
    """
    out_dir = out_dir or fresh_dir(spark, "search_index")
    texts = tables.text_bodies(spark, archive).select("path", joined_words(F.col("text")).alias("words"))
    index = texts.where("words != ''").mapInArrow(_places, "word string, path string, positions array<int>")
    index.repartitionByRange("word", "path").sortWithinPartitions("word", "path").write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def find_phrase(index: DataFrame, phrase: list[str]) -> DataFrame:
    """``path, position`` of every place where the words of ``phrase`` follow each other."""
    hits = None
    for offset, word in enumerate(phrase):
        places = index.where(F.col("word") == word.lower()).select("path", F.explode("positions").alias("position"))
        places = places.select("path", (F.col("position") - offset).alias("position"))
        hits = places if hits is None else hits.join(places, ["path", "position"])
    return hits


def search_term_report(spark: SparkSession, archive: str, terms: Sequence[str] = SEARCH_TERMS) -> DataFrame:
    """``term, documents, only_documents, family_documents`` for each term of a search list.

    A term is one or more words that follow each other; with ``*`` at its end,
    its last word may go on.  ``only_documents`` are found by no other term,
    and ``family_documents`` come with a found message or attachment.  All terms are
    looked for in one pass over the texts, and only hits are shuffled.
    """
    terms = list(dict.fromkeys(terms))
    text = F.concat(F.lit(" "), F.array_join(words_of(F.col("text")), " "), F.lit(" "))
    hits = []
    for term in terms:
        wanted = F.array_join(words_of(F.lit(term)), " ")
        ending = F.lit("" if term.rstrip().endswith("*") else " ")
        hits.append(F.when((wanted != "") & F.col("words").contains(F.concat(F.lit(" "), wanted, ending)), F.lit(term)))
    found = (
        tables.text_bodies(spark, archive)
        .select("path", text.alias("words"))
        .select("path", F.explode(F.array_compact(F.array(*hits))).alias("term"))
    )
    manifest = tables.xml_files(spark, archive)
    family = F.coalesce(parent_doc_id(F.col("doc_id")), F.col("doc_id")).alias("family")
    by_document = expected_text_paths(manifest).select("doc_id", "path").join(found, "path").groupBy("doc_id").agg(
        F.collect_set("term").alias("terms")
    )
    by_document = stored(by_document.select("doc_id", family, "terms"), "search_hits")
    documents = by_document.select(F.explode("terms").alias("term"), F.size("terms").alias("n")).groupBy("term").agg(
        F.count(F.lit(1)).alias("documents"), F.count(F.when(F.col("n") == 1, 1)).alias("only_documents")
    )
    members = manifest.select("doc_id").distinct().groupBy(family).agg(F.count(F.lit(1)).alias("members"))
    families = by_document.select("family", F.explode("terms").alias("term")).distinct().join(members, "family")
    families = families.groupBy("term").agg(F.sum("members").alias("family_documents"))
    listed = spark.createDataFrame([(t,) for t in terms], "term string")
    return listed.join(documents, "term", "left").join(families, "term", "left").fillna(0)


def ranked_search(spark: SparkSession, archive: str, words: str = SEARCH_WORDS, k: int = 100) -> DataFrame:
    """``rank, path, score``: the ``k`` text files that fit some words best, by BM25.

    The corpus is read once, for the length of every text and how often it
    holds each word; scoring and ranking work on these few numbers.
    """
    asked = spark.range(1).select(F.array_distinct(words_of(F.lit(words))).alias("words")).first()["words"]
    often = [(F.size("words") - F.size(F.array_remove("words", x))).alias(f"n{i}") for i, x in enumerate(asked)]
    texts = tables.text_bodies(spark, archive).select("path", words_of(F.col("text")).alias("words"))
    counts = stored(texts.select("path", F.size("words").alias("length"), *often), "word_counts")
    holding = [F.count(F.when(F.col(f"n{i}") > 0, 1)) for i in range(len(asked))]
    total, mean, *holding = counts.agg(F.count(F.lit(1)), F.avg("length"), *holding).first()
    score = F.lit(0.0)
    for i, n in enumerate(holding):
        often = F.col(f"n{i}")
        weight = math.log(1 + (total - n + 0.5) / (n + 0.5))
        score += F.when(often > 0, weight * 2.2 * often / (often + 0.3 + 0.9 * F.col("length") / F.lit(mean))).otherwise(0.0)
    hit = F.greatest(F.lit(0), F.lit(0), *(F.col(f"n{i}") for i in range(len(asked)))) > 0
    best = top_k(counts.where(hit).select("path", F.round(score, 6).alias("score")), k, [F.desc("score"), F.asc("path")])
    # At most k rows are numbered.
    return best.select(F.row_number().over(Window.orderBy(F.desc("score"), F.asc("path"))).alias("rank"), "path", "score")


# ------------------------------------------------------------- reference SQL

SEARCH_INDEX_SQL = r"""WITH found AS (SELECT path, regexp_extract_all(text, '[\p{L}\p{N}]+') AS words FROM text_bodies),
places AS (SELECT path, generate_subscripts(words, 1) AS position, lower(unnest(words)) AS word FROM found)
SELECT word, path, list(position ORDER BY position) AS positions FROM places GROUP BY word, path"""


_WORDS = r"list_transform(regexp_extract_all({text}, '[\p{{L}}\p{{N}}]+'), lambda w: lower(w))"

SEARCH_TERM_REPORT_SQL = f"""WITH {EXPECTED_SQL},
terms AS (SELECT unnest({list(SEARCH_TERMS)}) AS term),
wanted AS (SELECT term, ' ' || array_to_string({_WORDS.format(text='term')}, ' ') || CASE WHEN ends_with(term, '*') THEN '' ELSE ' ' END AS w FROM terms),
found AS (SELECT path, ' ' || array_to_string({_WORDS.format(text='text')}, ' ') || ' ' AS words FROM text_bodies),
hits AS (SELECT DISTINCT term, doc_id FROM found JOIN expected USING (path) JOIN wanted ON contains(words, w)),
families AS (SELECT DISTINCT doc_id, CASE WHEN len(string_split(doc_id, '.')) = 4 THEN array_to_string(string_split(doc_id, '.')[:3], '.') ELSE doc_id END AS family FROM xml_files),
alone AS (SELECT doc_id FROM hits GROUP BY doc_id HAVING count(*) = 1)
SELECT term, (SELECT count(*) FROM hits h WHERE h.term = t.term) AS documents,
       (SELECT count(*) FROM hits h WHERE h.term = t.term AND h.doc_id IN (SELECT doc_id FROM alone)) AS only_documents,
       (SELECT count(*) FROM families f WHERE f.family IN (SELECT g.family FROM hits h JOIN families g USING (doc_id) WHERE h.term = t.term)) AS family_documents
FROM terms t"""

RANKED_SEARCH_SQL = f"""WITH texts AS (SELECT path, {_WORDS.format(text='text')} AS words FROM text_bodies),
stats AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM texts),
hits AS (SELECT path, len(words) AS length, word, len(list_filter(words, lambda w: w = word)) AS f
         FROM texts, (SELECT unnest(string_split('{SEARCH_WORDS}', ' ')) AS word)),
weights AS (SELECT word, ln(1 + (total - n + 0.5) / (n + 0.5)) AS weight
            FROM (SELECT word, count(*) FILTER (f > 0) AS n FROM hits GROUP BY word), stats),
scores AS (SELECT path, round(sum(weight * 2.2 * f / (f + 0.3 + 0.9 * length / mean)), 6) AS score
           FROM hits JOIN weights USING (word), stats WHERE f > 0 GROUP BY path)
SELECT row_number() OVER (ORDER BY score DESC, path)::INTEGER AS rank, path, score FROM scores ORDER BY rank LIMIT 100"""
