"""Per-message reports of the Tags rows: senders, dates, threads, fan-out, tags.

Rows sharing a doc_id are identical copies of one delivery.  Reports that
count each document once either de-duplicate documents first (one shuffle on
doc_id) or, when they only need distinct doc_ids per key, count distinct
doc_ids and skip the de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.archive import date_sent_status, parent_doc_id, thread_key
from mailscope.functions.sizes import log2_bucket
from mailscope.operators.messages import distinct_documents, first_tag_value, message_headers, recipient_tags
from mailscope.operators.recipients import recipient_rows, recipients_in_row
from mailscope.operators.topk import top_k
from mailscope.plans.sql_rules import DISTINCT_DOCS, first_tag, headers_cte, quote, recipient_rows_cte
from mailscope.sources import tables
from mailscope.workspace import ensure_checkpoint_dir, fresh_dir, stored

#: Recipients of one message that are paired in one row.
PAIR_BLOCK = 256
#: Pairs of recipients that one task lists and counts, about.
PAIRS_PER_TASK = 1 << 20
IDENTITY_TAGS = ("#From", "#To", "#CC", "#BCC", "#Subject", "#DateSent")


def utc_month(ts) -> F.Column:
    """``YYYY-MM`` of a timestamp in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM")


def top_senders(spark: SparkSession, archive: str, k: int = 100) -> DataFrame:
    """The k senders of the most distinct documents (first ``#From`` through the id rule)."""
    heads = message_headers(tables.xml_tags(spark, archive)).where(F.col("sender").isNotNull())
    counts = heads.groupBy("sender").agg(F.countDistinct("doc_id").alias("messages"))
    return top_k(counts, k, [F.desc("messages"), F.asc("sender")])


def _doc_recipients(spark: SparkSession, archive: str, keep=("doc_id",)) -> DataFrame:
    """Recipient rows of one copy of every document."""
    tags = tables.xml_tags(spark, archive).select(*keep, recipient_tags(F.col("tag")).alias("tag"))
    return recipient_rows(distinct_documents(tags), keep=keep)


def message_fanout(spark: SparkSession, archive: str) -> DataFrame:
    """Per document: To and CC recipient rows and distinct ids among them.

    Copies of a document would count its recipients several times, so each
    Tags row is counted by itself first and equal counts of one document are
    then merged: only four small columns are shuffled.
    """
    tags = tables.xml_tags(spark, archive).select("doc_id", recipient_tags(F.col("tag")).alias("tag"))
    rows = tags.select("doc_id", recipients_in_row(F.col("tag")).alias("r")).where(F.size("r") > 0)
    count = lambda role: F.size(F.filter("r", lambda x: x["role"] == role)).cast("bigint")
    return distinct_documents(
        rows.select(
            "doc_id",
            count("To").alias("to_count"),
            count("CC").alias("cc_count"),
            F.size(F.array_distinct(F.transform("r", lambda x: x["email_id"]))).cast("bigint").alias("distinct_ids"),
        )
    )


def fanout_histogram(spark: SparkSession, archive: str) -> DataFrame:
    """Messages per power-of-two bucket of recipients per message."""
    fan = message_fanout(spark, archive).select((F.col("to_count") + F.col("cc_count")).alias("n"))
    return fan.groupBy(log2_bucket(F.col("n")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("n").cast("bigint").alias("recipients")
    )


def recipient_domain(email_id) -> F.Column:
    """Lower-cased text after the last ``@`` without trailing ``>``/``'``; NULL without ``@``."""
    tail = F.regexp_replace(F.substring_index(email_id, "@", -1), r"[>']+\z", "")
    return F.when(email_id.contains("@"), F.lower(tail))


def recipient_domain_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Recipient rows, distinct ids and messages per mail domain (NULL: no address)."""
    rows = _doc_recipients(spark, archive)
    return rows.groupBy(recipient_domain(F.col("email_id")).alias("domain")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("email_id").alias("ids"),
        F.countDistinct("doc_id").alias("messages"),
    )


def recipient_first_last_seen(spark: SparkSession, archive: str) -> DataFrame:
    """Per recipient id: distinct messages naming it and first/last send time."""
    heads = message_headers(tables.xml_tags(spark, archive)).select("doc_id", "sent_at", "tag")
    rows = recipient_rows(heads, keep=("doc_id", "sent_at"))
    return rows.groupBy("email_id").agg(
        F.countDistinct("doc_id").alias("messages"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )


def edges_of(tags: DataFrame) -> DataFrame:
    """Sender-to-recipient edges: ``sender, email_id, messages, rows, weight``."""
    heads = message_headers(tags).where(F.col("sender").isNotNull())
    needed = distinct_documents(heads.select("doc_id", "sender", recipient_tags(F.col("tag")).alias("tag")))
    rows = recipient_rows(needed, keep=("doc_id", "sender"))
    return rows.groupBy("sender", "email_id").agg(
        F.countDistinct("doc_id").alias("messages"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("weight").cast("double").alias("weight"),
    )


def sender_recipient_edges(spark: SparkSession, archive: str) -> DataFrame:
    """The weighted who-wrote-to-whom edge list (each document once)."""
    return edges_of(tables.xml_tags(spark, archive))


def top_communication_pairs(spark: SparkSession, archive: str, k: int = 100) -> DataFrame:
    """The k sender-recipient pairs with the greatest summed To/CC weight."""
    edges = sender_recipient_edges(spark, archive)
    return top_k(edges, k, [F.desc("weight"), F.asc("sender"), F.asc("email_id")]).select(
        "sender", "email_id", "messages", "weight"
    )


def date_sent_validation(spark: SparkSession, archive: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per document: raw ``#DateSent``, UTC ``sent_at`` and status (ok/missing/invalid).

    Invalid documents are written to ``quarantine_dir`` (a fresh shared
    folder by default).
    """
    quarantine_dir = quarantine_dir or fresh_dir(spark, "quarantine_dates")
    heads = message_headers(tables.xml_tags(spark, archive))
    checked = heads.select(
        "doc_id", "date_sent_raw", "sent_at", date_sent_status(F.col("date_sent_raw"), F.col("sent_at")).alias("status")
    ).distinct()
    checked.where(F.col("status") == "invalid").write.mode("errorifexists").parquet(quarantine_dir)
    return checked


def monthly_message_volume(spark: SparkSession, archive: str) -> DataFrame:
    """Distinct messages and senders per UTC month of the send date."""
    heads = message_headers(tables.xml_tags(spark, archive)).where(F.col("sent_at").isNotNull())
    return heads.groupBy(utc_month(F.col("sent_at")).alias("month")).agg(
        F.countDistinct("doc_id").alias("messages"),
        F.countDistinct("sender").alias("senders"),
    )


def subject_thread_sizes(spark: SparkSession, archive: str) -> DataFrame:
    """Threads by normalised subject with at least two messages, with their time span."""
    heads = message_headers(tables.xml_tags(spark, archive)).where(F.col("subject").isNotNull())
    threads = heads.groupBy(thread_key(F.col("subject")).alias("thread_key")).agg(
        F.countDistinct("doc_id").alias("messages"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )
    return threads.where(F.col("messages") >= 2)


def tag_name_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Per (tag name, data type): elements, NULL and empty values, documents."""
    tags = tables.xml_tags(spark, archive).select("doc_id", F.explode("tag").alias("t"))
    return tags.groupBy(
        F.col("t.tag_name").alias("tag_name"), F.col("t.tag_data_type").alias("tag_data_type")
    ).agg(
        F.count(F.lit(1)).alias("tags"),
        F.count(F.when(F.col("t.tag_value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.col("t.tag_value") == "", 1)).alias("empty_values"),
        F.countDistinct("doc_id").alias("docs"),
    )


def duplicate_tag_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Tags rows delivered more than once, identical in every column, with their copy count."""
    tags = tables.xml_tags(spark, archive)
    groups = tags.groupBy("doc_id", "xml_file", "file_mtime", "tag").agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select("doc_id", "xml_file", "copies")


def ingest_message_tags(spark: SparkSession, archive: str, out_dir: str | None = None) -> DataFrame:
    """One row per tag with its 1-based position, written as Parquet to ``out_dir``
    (a fresh shared folder by default) and returned as read from there."""
    out_dir = out_dir or fresh_dir(spark, "message_tags")
    tags = tables.xml_tags(spark, archive)
    flat = tags.select("doc_id", "xml_file", "file_mtime", F.posexplode("tag").alias("pos", "t")).select(
        "doc_id",
        "xml_file",
        "file_mtime",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("t.tag_data_type").alias("tag_data_type"),
        F.col("t.tag_name").alias("tag_name"),
        F.col("t.tag_value").alias("tag_value"),
    )
    flat.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def attachment_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Per parent message: its attachments, their file names and the HasAttachments flag."""
    heads = message_headers(tables.xml_tags(spark, archive))
    docs = heads.select(
        "doc_id",
        parent_doc_id(F.col("doc_id")).alias("parent"),
        first_tag_value(F.col("tag"), "#FileName").alias("file_name"),
        "has_attachments_tag",
    ).distinct()
    attachments = docs.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("doc_id")).agg(
        F.count(F.lit(1)).alias("attachments"),
        F.sort_array(F.collect_list("file_name")).alias("file_names"),
    )
    parents = docs.select("doc_id", "has_attachments_tag")
    return attachments.join(parents, "doc_id", "left").select(
        "doc_id", "attachments", "file_names", "has_attachments_tag"
    )


def dated_identities(tags: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and ``identity`` of the Tags rows with a send date; copies of one message share it."""
    picked = F.filter("tag", lambda t: t["tag_name"].isin(list(IDENTITY_TAGS)))
    identity = F.transform(picked, lambda t: F.struct(t["tag_name"].alias("n"), t["tag_value"].alias("v")))
    dated = F.exists("tag", lambda t: (t["tag_name"] == "#DateSent") & (F.coalesce(t["tag_value"], F.lit("")) != ""))
    return tags.where(dated).select(*keep, F.sha2(F.to_json(identity), 256).alias("identity"))


def cross_custodian_duplicates(spark: SparkSession, archive: str) -> DataFrame:
    """Documents filed under several DocIDs (equal header tags), each with its group's master.

    The identity is the ordered list of (name, value) of the From, To, CC,
    BCC, Subject and DateSent tags, keyed by its SHA-256 so that NULL values
    compare exactly.  Groups are found by a partially aggregated group-by and
    joined back to their members; a very large group is split across tasks
    by adaptive skew-join handling instead of landing in one task.
    """
    ensure_checkpoint_dir(spark)
    keyed = distinct_documents(
        dated_identities(tables.xml_tags(spark, archive), "doc_id")
    ).checkpoint(eager=True)
    groups = keyed.groupBy("identity").agg(
        F.min("doc_id").alias("master_doc_id"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") > 1)
    return (
        keyed.join(groups, "identity")
        .where(F.col("doc_id") != F.col("master_doc_id"))
        .select("doc_id", "master_doc_id", "group_size")
    )


def recipient_cooccurrence(spark: SparkSession, archive: str, min_messages: int = 3) -> DataFrame:
    """Pairs of recipient ids named together on at least ``min_messages`` messages.

    Every message counts, broadcasts included, so pairs cannot be capped.
    The work is cut down exactly instead:

    * an id on fewer than ``min_messages`` messages can be in no reported
      pair, so such ids are dropped from every set first;
    * identical recipient sets (the same mail filed in several mailboxes, or
      the same distribution list) are generated once and weighted by how
      many messages carry them;
    * pair counts are combined map-side before the shuffle on the pair.

    Tasks hold the pairs they count, so ids are replaced by numbers until the
    pairs are counted, and the number of tasks follows from that of the pairs:
    a few megabytes of recipient sets can make hundreds of millions.
    """
    rows = stored(_doc_recipients(spark, archive).select("doc_id", "email_id").distinct(), "message_recipients")
    frequent = rows.groupBy("email_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_messages)
    numbers = stored(frequent.select("email_id", F.monotonically_increasing_id().alias("number")), "recipient_numbers")
    kept = rows.join(numbers, "email_id")
    sets = kept.groupBy("doc_id").agg(F.array_sort(F.collect_list("number")).alias("ids"))
    weighted = stored(sets.where(F.size("ids") >= 2).groupBy("ids").agg(F.count(F.lit(1)).alias("w")), "recipient_sets")
    listed = weighted.agg(F.sum(F.expr("size(ids) * (size(ids) - 1L) div 2"))).first()[0] or 0
    # A set is cut into blocks, and every two blocks make a row of their own,
    # so the pairs of one large broadcast are listed by many tasks.
    last = f"(size(ids) - 1) div {PAIR_BLOCK}"
    blocks = weighted.select(
        "w",
        F.expr(
            f"inline(flatten(transform(sequence(0, {last}), i -> transform(sequence(i, {last}), j -> named_struct("
            f"'a', slice(ids, int(i * {PAIR_BLOCK} + 1), {PAIR_BLOCK}), 'b', slice(ids, int(j * {PAIR_BLOCK} + 1), {PAIR_BLOCK}))))))"
        ),
    ).repartition(listed // PAIRS_PER_TASK + 1, "a", "b")
    left = blocks.select("w", F.explode("a").alias("number_a"), "b")
    pairs = left.select("w", "number_a", F.explode(F.filter("b", lambda x: x > F.col("number_a"))).alias("number_b"))
    counts = pairs.groupBy("number_a", "number_b").agg(F.sum("w").cast("bigint").alias("messages"))
    named = counts.where(F.col("messages") >= min_messages)
    for side in ("a", "b"):
        named = named.join(numbers.toDF(f"email_{side}", f"number_{side}"), f"number_{side}")
    return named.select(
        F.least("email_a", "email_b").alias("id_a"), F.greatest("email_a", "email_b").alias("id_b"), "messages"
    )


# ------------------------------------------------------------- reference SQL
# DuckDB statements computing the same results over the archive tables
# registered as views; the tests compare each query with its statement.

_MONTH = "strftime(timezone('UTC', sent_at), '%Y-%m')"

TOP_SENDERS_SQL = f"""WITH {headers_cte()}
SELECT sender, count(DISTINCT doc_id) AS messages FROM headers WHERE sender IS NOT NULL
GROUP BY sender ORDER BY messages DESC, sender LIMIT 100"""

MESSAGE_FANOUT_SQL = f"""WITH {DISTINCT_DOCS}, {recipient_rows_cte('docs')}
SELECT doc_id, count(*) FILTER (WHERE role = 'To') AS to_count, count(*) FILTER (WHERE role = 'CC') AS cc_count,
       count(DISTINCT email_id) AS distinct_ids
FROM recipients GROUP BY doc_id"""

FANOUT_HISTOGRAM_SQL = f"""WITH {DISTINCT_DOCS}, {recipient_rows_cte('docs')},
fan AS (SELECT doc_id, count(*) AS n FROM recipients GROUP BY doc_id)
SELECT CAST(length(bin(n)) - 1 AS INTEGER) AS bucket, count(*) AS messages, CAST(sum(n) AS BIGINT) AS recipients
FROM fan GROUP BY 1"""

RECIPIENT_DOMAIN_COUNTS_SQL = f"""WITH {DISTINCT_DOCS}, {recipient_rows_cte('docs')}
SELECT CASE WHEN contains(email_id, '@')
            THEN lower(regexp_replace(regexp_replace(email_id, '^.*@', ''), '[>'']+$', '')) END AS domain,
       count(*) AS rows, count(DISTINCT email_id) AS ids, count(DISTINCT doc_id) AS messages
FROM recipients GROUP BY 1"""

RECIPIENT_FIRST_LAST_SEEN_SQL = f"""WITH {recipient_rows_cte()}, {headers_cte()},
sent AS (SELECT DISTINCT doc_id, sent_at FROM headers)
SELECT r.email_id, count(DISTINCT r.doc_id) AS messages, min(s.sent_at) AS first_sent, max(s.sent_at) AS last_sent
FROM recipients r JOIN sent s USING (doc_id) GROUP BY r.email_id"""

_EDGES = f"""{DISTINCT_DOCS}, {recipient_rows_cte('docs')}, {headers_cte('docs')},
edges AS (
  SELECT h.sender, r.email_id, count(DISTINCT r.doc_id) AS messages, count(*) AS rows, CAST(sum(r.weight) AS DOUBLE) AS weight
  FROM recipients r JOIN headers h USING (doc_id) WHERE h.sender IS NOT NULL GROUP BY 1, 2)"""

SENDER_RECIPIENT_EDGES_SQL = f"WITH {_EDGES} SELECT sender, email_id, messages, rows, weight FROM edges"

TOP_COMMUNICATION_PAIRS_SQL = f"""WITH {_EDGES}
SELECT sender, email_id, messages, weight FROM edges ORDER BY weight DESC, sender, email_id LIMIT 100"""

DATE_SENT_VALIDATION_SQL = f"""WITH {DISTINCT_DOCS}, {headers_cte('docs')}
SELECT doc_id, date_sent_raw, sent_at,
       CASE WHEN date_sent_raw IS NULL THEN 'missing' WHEN sent_at IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM headers"""

MONTHLY_MESSAGE_VOLUME_SQL = f"""WITH {headers_cte()}
SELECT {_MONTH} AS month, count(DISTINCT doc_id) AS messages, count(DISTINCT sender) AS senders
FROM headers WHERE sent_at IS NOT NULL GROUP BY 1"""

SUBJECT_THREAD_SIZES_SQL = f"""WITH {headers_cte()},
keyed AS (SELECT doc_id, sent_at,
                 lower(trim(regexp_replace(trim(subject, ' '), '^((?i:re|fwd|fw): *)+', ''), ' ')) AS thread_key
          FROM headers WHERE subject IS NOT NULL)
SELECT thread_key, count(DISTINCT doc_id) AS messages, min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM keyed GROUP BY thread_key HAVING count(DISTINCT doc_id) >= 2"""

TAG_NAME_PROFILE_SQL = """
SELECT t.tag_name AS tag_name, t.tag_data_type AS tag_data_type, count(*) AS tags,
       count(*) FILTER (WHERE t.tag_value IS NULL) AS null_values,
       count(*) FILTER (WHERE t.tag_value = '') AS empty_values, count(DISTINCT doc_id) AS docs
FROM (SELECT doc_id, unnest(tag) AS t FROM xml_tags) GROUP BY 1, 2"""

DUPLICATE_TAG_ROWS_SQL = """
SELECT doc_id, xml_file, count(*) AS copies FROM xml_tags
GROUP BY doc_id, xml_file, file_mtime, tag HAVING count(*) > 1"""

INGEST_MESSAGE_TAGS_SQL = """
SELECT doc_id, xml_file, file_mtime, CAST(pos AS INTEGER) AS position, t.tag_data_type AS tag_data_type,
       t.tag_name AS tag_name, t.tag_value AS tag_value
FROM (SELECT doc_id, xml_file, file_mtime, generate_subscripts(tag, 1) AS pos, unnest(tag) AS t FROM xml_tags)"""

ATTACHMENT_SUMMARY_SQL = f"""WITH {DISTINCT_DOCS},
d AS (SELECT doc_id,
             CASE WHEN len(string_split(doc_id, '.')) = 4
                  THEN array_to_string(string_split(doc_id, '.')[1:3], '.') END AS parent,
             {first_tag('tag', '#FileName')} AS file_name, {first_tag('tag', '#HasAttachments')} AS has_att
      FROM docs),
a AS (SELECT parent AS doc_id, count(*) AS attachments,
             list_sort(list(file_name) FILTER (WHERE file_name IS NOT NULL)) AS file_names
      FROM d WHERE parent IS NOT NULL GROUP BY parent)
SELECT a.doc_id, a.attachments, coalesce(a.file_names, []::VARCHAR[]) AS file_names, p.has_att AS has_attachments_tag
FROM a LEFT JOIN d p ON p.doc_id = a.doc_id"""

IDENTITY_NAMES_SQL = "[" + ", ".join(quote(n) for n in IDENTITY_TAGS) + "]"

CROSS_CUSTODIAN_DUPLICATES_SQL = f"""WITH {DISTINCT_DOCS},
ident AS (
  SELECT doc_id, list_transform(list_filter(tag, lambda t: list_contains({IDENTITY_NAMES_SQL}, t.tag_name)),
                                lambda t: {{'n': t.tag_name, 'v': t.tag_value}}) AS identity
  FROM docs
  WHERE len(list_filter(tag, lambda t: t.tag_name = '#DateSent' AND coalesce(t.tag_value, '') <> '')) > 0),
grp AS (SELECT identity, min(doc_id) AS master_doc_id, count(*) AS group_size FROM ident GROUP BY identity HAVING count(*) > 1)
SELECT i.doc_id, g.master_doc_id, g.group_size FROM ident i JOIN grp g ON i.identity IS NOT DISTINCT FROM g.identity
WHERE i.doc_id <> g.master_doc_id"""

RECIPIENT_COOCCURRENCE_SQL = f"""WITH {DISTINCT_DOCS}, {recipient_rows_cte('docs')},
ids AS (SELECT DISTINCT doc_id, email_id FROM recipients)
SELECT a.email_id AS id_a, b.email_id AS id_b, count(*) AS messages
FROM ids a JOIN ids b ON a.doc_id = b.doc_id AND a.email_id < b.email_id
GROUP BY 1, 2 HAVING count(*) >= 3"""
