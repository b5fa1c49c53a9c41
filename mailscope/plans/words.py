"""Vocabulary reports of the text bodies, by the word rule of the word-length job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.text import utf16_length
from mailscope.operators.joins import attach_custodian
from mailscope.operators.sizes import with_folder
from mailscope.operators.topk import top_k
from mailscope.operators.words import vocabulary as vocabulary_of
from mailscope.operators.words import file_words, vocabulary_summary, word_occurrences
from mailscope.plans.sql_rules import WORD_PIECES, WORDS, folder_of, utf16_length as _u16
from mailscope.sources import tables


def word_length_stats(spark: SparkSession, archive: str) -> DataFrame:
    """Number of distinct words, their summed length and the mean length.

    One distinct (a two-phase hash aggregate on the word) and one global
    aggregate, computed in a single action.
    """
    return vocabulary_summary(vocabulary_of(tables.text_bodies(spark, archive)))


def word_length_stats_strict(spark: SparkSession, archive: str) -> DataFrame:
    """``word_length_stats`` without addresses, links and pieces with no letter or digit."""
    return vocabulary_summary(vocabulary_of(tables.text_bodies(spark, archive), strict=True))


def vocabulary(spark: SparkSession, archive: str) -> DataFrame:
    """Each distinct word of the corpus with its length in UTF-16 code units."""
    return vocabulary_of(tables.text_bodies(spark, archive))


def word_frequencies(spark: SparkSession, archive: str) -> DataFrame:
    """Per distinct word: its length, occurrences and number of files it occurs in.

    A file is one row, so its distinct words are found inside the row, and
    only each task's distinct words with their two counts are shuffled.
    """
    words = tables.text_bodies(spark, archive).select(file_words(F.col("text")).alias("words"))
    # Every word of a file, and after them each distinct one again to count the file.
    marked = F.concat(
        F.transform("words", lambda word: F.struct(word.alias("word"), F.lit(0).alias("file"))),
        F.transform(F.array_distinct("words"), lambda word: F.struct(word.alias("word"), F.lit(1).alias("file"))),
    )
    return words.select(F.inline(marked)).groupBy("word").agg(
        F.sum(1 - F.col("file")).alias("occurrences"),
        F.sum("file").alias("files"),
    ).select("word", utf16_length(F.col("word")).alias("length"), "occurrences", "files")


def top_words(spark: SparkSession, archive: str, k: int = 100) -> DataFrame:
    """The k most frequent words, ties by word."""
    occ = word_occurrences(tables.text_bodies(spark, archive))
    counts = occ.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_k(counts, k, [F.desc("occurrences"), F.asc("word")])


def word_length_histogram(spark: SparkSession, archive: str) -> DataFrame:
    """Number of distinct words of each length."""
    vocab = vocabulary_of(tables.text_bodies(spark, archive))
    return vocab.groupBy("length").agg(F.count(F.lit(1)).alias("words"))


def word_length_stats_by_custodian(spark: SparkSession, archive: str) -> DataFrame:
    """``word_length_stats`` per custodian mailbox (distinct words of its files)."""
    bodies = with_folder(tables.text_bodies(spark, archive), "path")
    folder_words = word_occurrences(bodies, keep=("folder",)).distinct()
    with_id = attach_custodian(folder_words, tables.custodians(spark, archive))
    words = with_id.select("custodian_id", "word").distinct()
    total = F.sum(utf16_length(F.col("word"))).cast("bigint")
    count = F.count(F.lit(1))
    return words.groupBy("custodian_id").agg(
        count.alias("unique_words"),
        total.alias("total_length"),
        F.try_divide(total, count).cast("double").alias("avg_word_length"),
    )


def approx_vocabulary_size(spark: SparkSession, archive: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words from a HyperLogLog++ sketch (relative sd ``rsd``).

    Never materialises the distinct words: each task keeps a fixed-size
    sketch, and only sketches are merged.
    """
    occ = word_occurrences(tables.text_bodies(spark, archive))
    return occ.agg(F.approx_count_distinct("word", rsd).cast("double").alias("approx_unique_words"))


# ------------------------------------------------------------- reference SQL
# DuckDB statements computing the same results over the archive tables
# registered as views; the tests compare each query with its statement.

_STRICT_PIECES = r"""
pieces AS (
  SELECT path, piece FROM (SELECT path, unnest(regexp_split_to_array(text, '[ \r\n]')) AS piece FROM text_bodies)
  WHERE NOT (contains(piece, '@') OR contains(piece, '://') OR contains(lower(piece), 'www.')
             OR NOT regexp_matches(piece, '[A-Za-z0-9]'))
)"""

VOCABULARY_SQL = f"""WITH {WORD_PIECES}, {WORDS}
SELECT word, CAST({_u16('word')} AS INTEGER) AS length FROM (SELECT DISTINCT word FROM words WHERE word <> '')"""

_STATS = """SELECT count(*) AS unique_words, CAST(sum(length) AS BIGINT) AS total_length,
       CAST(sum(length) / NULLIF(count(*), 0) AS DOUBLE) AS avg_word_length FROM vocab"""

WORD_LENGTH_STATS_SQL = f"""WITH {WORD_PIECES}, {WORDS},
vocab AS (SELECT word, {_u16('word')} AS length FROM (SELECT DISTINCT word FROM words WHERE word <> ''))
{_STATS}"""

WORD_LENGTH_STATS_STRICT_SQL = f"""WITH {_STRICT_PIECES}, {WORDS},
vocab AS (SELECT word, {_u16('word')} AS length FROM (SELECT DISTINCT word FROM words WHERE word <> ''))
{_STATS}"""

WORD_FREQUENCIES_SQL = f"""WITH {WORD_PIECES}, {WORDS}
SELECT word, CAST({_u16('word')} AS INTEGER) AS length, count(*) AS occurrences, count(DISTINCT path) AS files
FROM words WHERE word <> '' GROUP BY word"""

TOP_WORDS_SQL = f"""WITH {WORD_PIECES}, {WORDS}
SELECT word, count(*) AS occurrences FROM words WHERE word <> '' GROUP BY word
ORDER BY occurrences DESC, word LIMIT 100"""

WORD_LENGTH_HISTOGRAM_SQL = f"""WITH {WORD_PIECES}, {WORDS},
vocab AS (SELECT DISTINCT word FROM words WHERE word <> '')
SELECT CAST({_u16('word')} AS INTEGER) AS length, count(*) AS words FROM vocab GROUP BY 1"""

WORD_LENGTH_STATS_BY_CUSTODIAN_SQL = f"""WITH {WORD_PIECES}, {WORDS},
vocab AS (SELECT DISTINCT c.custodian_id, w.word FROM words w
          LEFT JOIN custodians c ON c.folder = {folder_of('w.path')} WHERE w.word <> '')
SELECT custodian_id, count(*) AS unique_words, CAST(sum({_u16('word')}) AS BIGINT) AS total_length,
       CAST(sum({_u16('word')}) / count(*) AS DOUBLE) AS avg_word_length
FROM vocab GROUP BY custodian_id"""
