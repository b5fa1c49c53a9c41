"""Stop-word removal and per-line reports of the text bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.functions.stopwords import ENGLISH_STOP_WORDS, clean_lines
from mailscope.functions.text import base_name, split_lines, utf8_bytes
from mailscope.operators.corpus import (
    body_lines,
    cleaned_files,
    line_tokens,
    require_unique_base_names,
)
from mailscope.operators.joins import attach_custodian
from mailscope.operators.sizes import with_folder
from mailscope.operators.topk import top_k
from mailscope.plans.sql_rules import STOP_LIST, TOKENS, folder_of
from mailscope.plans.sql_rules import split_lines as _lines
from mailscope.sinks.files import (
    path_exists,
    publish_text_files,
    read_text_per_file,
    write_partitioned_lines,
    write_text_per_file,
)
from mailscope.sources import tables
from mailscope.workspace import ensure_checkpoint_dir, fresh_dir

#: The line that mail programs put above the message being answered.
ORIGINAL_MESSAGE = "-----Original Message-----"


def clean_corpus_to(bodies: DataFrame, out_dir: str, words=ENGLISH_STOP_WORDS) -> None:
    """Write each body, stop words removed, to ``out_dir/<base name>``.

    Fails before writing anything if two inputs share a base name.  One
    distributed pass: no list of files is collected, every line of every
    file is kept, and each output is published atomically.
    """
    require_unique_base_names(bodies)
    write_text_per_file(cleaned_files(bodies, words), out_dir)


def read_cleaned(spark: SparkSession, out_dir: str, expected: DataFrame) -> DataFrame:
    """``file_name, text, lines`` of the cleaned files in ``out_dir``.

    Spark's file scan skips zero-byte files, so expected files that came out
    empty are added back with empty text.
    """
    empty = expected.where(F.col("text") == "").select("file_name", F.lit("").alias("text"))
    both = read_text_per_file(spark, out_dir).unionByName(empty) if path_exists(spark, out_dir) else empty
    lines = (F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit("")))).cast("bigint")
    return both.select("file_name", "text", lines.alias("lines"))


def clean_corpus(spark: SparkSession, archive: str, out_dir: str | None = None) -> DataFrame:
    """Remove English stop words from every text file, line by line.

    Writes one cleaned file per input under its base name (to a fresh shared
    folder by default) and returns ``file_name, text, lines``.  Cleaning,
    publishing and the result come from one pass: the published rows are
    checkpointed to the shared folder, which is also what the caller reads.
    """
    out_dir = out_dir or fresh_dir(spark, "clean_corpus")
    bodies = tables.text_bodies(spark, archive)
    require_unique_base_names(bodies)
    ensure_checkpoint_dir(spark)
    cleaned = cleaned_files(bodies).select("file_name", "text", "lines")
    return publish_text_files(cleaned, out_dir).checkpoint(eager=True)


def cleaned_lines(bodies: DataFrame, words=ENGLISH_STOP_WORDS) -> DataFrame:
    """``file_name, line_no, line``: one row per cleaned line of every body."""
    exploded = bodies.select(
        base_name(F.col("path")).alias("file_name"), F.posexplode(clean_lines(F.col("text"), words)).alias("pos", "line")
    )
    return exploded.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def clean_corpus_partitioned_to(bodies: DataFrame, out_dir: str, words=ENGLISH_STOP_WORDS) -> None:
    """Write the cleaned lines as one Parquet dataset partitioned by ``file_name``.

    Fails before writing if two inputs share a base name or ``out_dir`` exists.
    A file's lines come from one row, so each partition folder gets them in
    order without a shuffle.
    """
    require_unique_base_names(bodies)
    lines = clean_lines(F.col("text"), words)
    write_partitioned_lines(bodies.select(base_name(F.col("path")).alias("file_name"), lines.alias("lines")), out_dir)


def read_partitioned_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """``file_name, line_no, line`` read back from a partitioned cleaning output."""
    back = spark.read.parquet(out_dir)
    return back.select(F.col("file_name").cast("string"), "line_no", "line")


def clean_corpus_partitioned(spark: SparkSession, archive: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned lines written as one dataset partitioned by ``file_name``.

    Writes the dataset (to a fresh shared folder by default) and returns the
    cleaned lines, re-derived from the input rather than by listing one
    folder per file; ``read_partitioned_lines`` reads the dataset back.
    """
    out_dir = out_dir or fresh_dir(spark, "clean_corpus_partitioned")
    bodies = tables.text_bodies(spark, archive)
    clean_corpus_partitioned_to(bodies, out_dir)
    return cleaned_lines(bodies)


def stopword_removal_stats(spark: SparkSession, archive: str) -> DataFrame:
    """Per file: lines, tokens, kept and removed stop-word tokens.

    Counted inside each row with array expressions: no explode, no shuffle.
    """
    bodies = tables.text_bodies(spark, archive)
    lines = split_lines(F.col("text"))
    toks = F.flatten(F.transform(lines, lambda l: F.regexp_extract_all(l, F.lit(r"[^ \t\n\x0B\f\r]+"), 0)))
    stops = F.filter(toks, lambda t: F.lower(t).isin(list(ENGLISH_STOP_WORDS)))
    counted = bodies.select(
        "path",
        F.size(lines).cast("bigint").alias("lines"),
        F.size(toks).cast("bigint").alias("tokens"),
        F.size(stops).cast("bigint").alias("removed"),
    )
    return counted.select("path", "lines", "tokens", (F.col("tokens") - F.col("removed")).alias("kept"), "removed")


def stop_word_frequencies(spark: SparkSession, archive: str) -> DataFrame:
    """How often each stop word (lower case) is removed."""
    toks = line_tokens(tables.text_bodies(spark, archive), keep=())
    return toks.where("is_stop").groupBy(F.lower("token").alias("word")).agg(F.count(F.lit(1)).alias("removed"))


def top_content_words(spark: SparkSession, archive: str, k: int = 100) -> DataFrame:
    """The k most frequent kept tokens, lower-cased, ties by term."""
    toks = line_tokens(tables.text_bodies(spark, archive), keep=())
    counts = toks.where(~F.col("is_stop")).groupBy(F.lower("token").alias("term")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return top_k(counts, k, [F.desc("occurrences"), F.asc("term")])


def line_stats_per_file(spark: SparkSession, archive: str) -> DataFrame:
    """Per file: lines, blank lines, longest line (code points), CRLF pairs and UTF-8 bytes."""
    bodies = tables.text_bodies(spark, archive)
    lines = split_lines(F.col("text"))
    return bodies.select(
        "path",
        F.size(lines).cast("bigint").alias("lines"),
        F.size(F.filter(lines, lambda l: l.rlike(r"\A[ \t]*\z"))).cast("bigint").alias("blank_lines"),
        F.coalesce(F.array_max(F.transform(lines, lambda l: F.length(l))), F.lit(0)).cast("bigint").alias("max_line_chars"),
        F.regexp_count(F.col("text"), F.lit(r"\r\n")).cast("bigint").alias("crlf_breaks"),
        utf8_bytes(F.col("text")).alias("bytes"),
    )


def ingest_body_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Every line of every text file with its path and 1-based line number."""
    return body_lines(tables.text_bodies(spark, archive))


def marked_lines(bodies: DataFrame) -> DataFrame:
    """``path, lines, mark``: the lines of each text, and which of them (from 1; 0: none) starts a quoted original."""
    lines = bodies.select("path", split_lines(F.col("text")).alias("lines"))
    marks = F.transform("lines", lambda line: F.btrim(line, F.lit(" \t")) == ORIGINAL_MESSAGE)
    return lines.select("path", "lines", F.array_position(marks, True).alias("mark"))


def is_quoted(line: Column, i: Column) -> Column:
    """Whether line ``i`` (from 0) of ``marked_lines`` is quoted."""
    return ((F.col("mark") > 0) & (i + 1 >= F.col("mark"))) | line.startswith(">")


def authored_text(spark: SparkSession, archive: str) -> DataFrame:
    """What the author of each text file wrote, without the mail quoted in it.

    A line that starts with ``>`` is quoted, and so is everything from the
    first ``-----Original Message-----`` line on.
    """
    marked = marked_lines(tables.text_bodies(spark, archive))
    own = F.filter("lines", lambda line, i: ~is_quoted(line, i))
    return marked.select("path", F.size("lines").alias("n"), own.alias("own")).select(
        "path",
        F.array_join(F.transform("own", lambda line: F.concat(line, F.lit("\n"))), "").alias("authored_text"),
        F.size("own").cast("bigint").alias("authored_lines"),
        (F.col("n") - F.size("own")).cast("bigint").alias("quoted_lines"),
    )


def tfidf_top_terms_per_custodian(spark: SparkSession, archive: str, k: int = 10) -> DataFrame:
    """The k most characteristic content terms of each custodian's mailbox.

    score = tf * ln(N / df), where tf counts a term in a custodian's files,
    df is the number of custodians using it and N the number of custodians
    with any term.  Term counts are reduced per (folder, term) before the
    custodian join, and the ranking window sees one row per distinct term
    of a mailbox.
    """
    bodies = with_folder(tables.text_bodies(spark, archive), "path")
    toks = line_tokens(bodies, keep=("folder",)).where(~F.col("is_stop"))
    per_folder = toks.groupBy("folder", F.lower("token").alias("term")).agg(F.count(F.lit(1)).alias("tf"))
    with_id = attach_custodian(per_folder, tables.custodians(spark, archive))
    # Used three times below: checkpointed, so that the corpus is read once.
    ensure_checkpoint_dir(spark)
    tf = with_id.groupBy("custodian_id", "term").agg(F.sum("tf").alias("tf")).checkpoint(eager=True)
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    # N is one number; it reaches every row through a broadcast join on a
    # constant key (one row, so the broadcast size is fixed).
    n = tf.agg(
        (F.countDistinct("custodian_id") + F.max(F.col("custodian_id").isNull().cast("int"))).alias("n_custodians")
    ).withColumn("_one", F.lit(1))
    scored = (
        tf.join(df_, "term")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(n), "_one")
        .select(
            "custodian_id",
            "term",
            (F.col("tf") * F.log(F.col("n_custodians") / F.col("df"))).alias("score"),
        )
        .where(F.col("score") > 0)
    )
    rank = Window.partitionBy("custodian_id").orderBy(F.desc("score"), F.asc("term"))
    return (
        scored.withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= k)
        .select("custodian_id", F.col("rank").cast("int"), "term", F.col("score").cast("double"))
    )


# ------------------------------------------------------------- reference SQL
# DuckDB statements computing the same results over the archive tables
# registered as views; the tests compare each query with its statement.

_CLEANED = f"""
cleaned AS (
  SELECT path, regexp_replace(path, '^.*/', '') AS file_name,
         list_transform({_lines('text')}, lambda l: array_to_string(list_filter(
             regexp_extract_all(l, '[^ \\t\\n\\x0B\\f\\r]+'),
             lambda t: NOT list_contains({STOP_LIST}, lower(t))), ' ')) AS lines
  FROM text_bodies
)"""

CLEAN_CORPUS_SQL = f"""WITH {_CLEANED}
SELECT file_name, CASE WHEN len(lines) = 0 THEN '' ELSE array_to_string(lines, chr(10)) || chr(10) END AS text,
       CAST(len(lines) AS BIGINT) AS lines
FROM cleaned"""

CLEAN_CORPUS_PARTITIONED_SQL = f"""WITH {_CLEANED}
SELECT file_name, CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no, unnest(lines) AS line FROM cleaned"""

STOPWORD_REMOVAL_STATS_SQL = f"""WITH {TOKENS},
per AS (SELECT path, count(*) AS tokens, count(*) FILTER (WHERE is_stop) AS removed FROM tokens GROUP BY path)
SELECT b.path, CAST(len({_lines('b.text')}) AS BIGINT) AS lines, coalesce(p.tokens, 0) AS tokens,
       coalesce(p.tokens - p.removed, 0) AS kept, coalesce(p.removed, 0) AS removed
FROM text_bodies b LEFT JOIN per p USING (path)"""

STOP_WORD_FREQUENCIES_SQL = f"""WITH {TOKENS}
SELECT lower(token) AS word, count(*) AS removed FROM tokens WHERE is_stop GROUP BY 1"""

TOP_CONTENT_WORDS_SQL = f"""WITH {TOKENS}
SELECT lower(token) AS term, count(*) AS occurrences FROM tokens WHERE NOT is_stop GROUP BY 1
ORDER BY occurrences DESC, term LIMIT 100"""

LINE_STATS_PER_FILE_SQL = f"""
SELECT path, CAST(len(ls) AS BIGINT) AS lines,
       CAST(len(list_filter(ls, lambda l: regexp_matches(l, '^[ \\t]*$'))) AS BIGINT) AS blank_lines,
       CAST(coalesce(list_max(list_transform(ls, lambda l: length(l))), 0) AS BIGINT) AS max_line_chars,
       CAST((strlen(text) - strlen(replace(text, chr(13) || chr(10), ''))) / 2 AS BIGINT) AS crlf_breaks,
       CAST(strlen(text) AS BIGINT) AS bytes
FROM (SELECT path, text, {_lines('text')} AS ls FROM text_bodies)"""

INGEST_BODY_LINES_SQL = f"""
SELECT path, CAST(generate_subscripts(ls, 1) AS BIGINT) AS line_no, unnest(ls) AS line
FROM (SELECT path, {_lines('text')} AS ls FROM text_bodies)"""

TFIDF_TOP_TERMS_PER_CUSTODIAN_SQL = f"""WITH {TOKENS},
tf AS (SELECT c.custodian_id, lower(t.token) AS term, count(*) AS tf
       FROM tokens t LEFT JOIN custodians c ON c.folder = {folder_of('t.path')}
       WHERE NOT t.is_stop GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT custodian_id) + max(CASE WHEN custodian_id IS NULL THEN 1 ELSE 0 END) AS n FROM tf),
scored AS (SELECT tf.custodian_id, tf.term, tf.tf * ln(n.n / df.df) AS score FROM tf JOIN df USING (term), n),
ranked AS (SELECT *, row_number() OVER (PARTITION BY custodian_id ORDER BY score DESC, term) AS rank
           FROM scored WHERE score > 0)
SELECT custodian_id, CAST(rank AS INTEGER) AS rank, term, score FROM ranked WHERE rank <= 10"""

AUTHORED_TEXT_SQL = rf"""WITH l AS (SELECT path, {_lines('text')} AS lines FROM text_bodies),
m AS (SELECT path, lines, list_position(list_transform(lines, lambda x: trim(x, ' ' || chr(9)) = '{ORIGINAL_MESSAGE}'), true) AS mark FROM l),
o AS (SELECT path, len(lines) AS n,
             list_filter(CASE WHEN coalesce(mark, 0) = 0 THEN lines ELSE lines[:mark - 1] END, lambda x: NOT starts_with(x, '>')) AS own FROM m)
SELECT path, coalesce(array_to_string(list_transform(own, lambda x: x || chr(10)), ''), '') AS authored_text,
       len(own) AS authored_lines, n - len(own) AS quoted_lines FROM o"""
