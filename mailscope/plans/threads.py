"""Reports on conversations: who took part in a subject thread and how long replies took."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.functions.archive import thread_key
from mailscope.operators.messages import message_headers
from mailscope.operators.recipients import recipients_in_row
from mailscope.plans.sql_rules import headers_cte, recipient_rows_cte
from mailscope.sources import tables
from mailscope.workspace import ensure_checkpoint_dir


def thread_participants(spark: SparkSession, archive: str) -> DataFrame:
    """Per thread of at least two messages: everyone who wrote or received, first and last message.

    People are made distinct before they are listed, so a busy thread is
    combined by many tasks and only its finished list ends in one row.
    """
    heads = message_headers(tables.xml_tags(spark, archive)).where(F.col("subject").isNotNull())
    heads = heads.withColumn("thread_key", thread_key(F.col("subject")))
    dated = F.when(F.col("sent_at").isNotNull(), F.struct("sent_at", "doc_id"))
    threads = (
        heads.groupBy("thread_key")
        .agg(F.countDistinct("doc_id").alias("messages"), F.min(dated).alias("first"), F.max(dated).alias("last"))
        .where("messages >= 2")
    )
    person = lambda role, who: F.struct(F.lit(role).alias("role"), who.alias("id"))
    received = F.transform(recipients_in_row(F.col("tag")), lambda r: person("to", r["email_id"]))
    people = heads.select(
        "thread_key", F.inline(F.concat(F.array(person("from", F.col("sender"))), F.coalesce(received, F.array())))
    )
    listed = lambda role: F.sort_array(F.collect_list(F.when(F.col("role") == role, F.col("id"))))
    lists = people.distinct().groupBy("thread_key").agg(listed("from").alias("senders"), listed("to").alias("recipients"))
    return threads.join(lists, "thread_key").select(
        "thread_key",
        "messages",
        "senders",
        "recipients",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.sent_at").alias("first_sent"),
        F.col("last.doc_id").alias("last_doc_id"),
        F.col("last.sent_at").alias("last_sent"),
    )


def _message() -> Column:
    return F.struct("sent_at", "doc_id", "sender")


def with_other(messages: DataFrame, *group: str) -> DataFrame:
    """Adds ``other``: the last message before this one, in its group, that someone else sent."""
    order = Window.partitionBy(*group).orderBy("sent_at", "doc_id")
    before = messages.withColumn("before", F.lag(_message()).over(order))
    changed = F.when(F.col("before.sender") != F.col("sender"), F.col("before"))
    return before.withColumn("other", F.last(changed, ignorenulls=True).over(order)).drop("before")


def answered_messages(messages: DataFrame, parts: int | None = None) -> DataFrame:
    """Each message with ``answered``: the last one sent strictly earlier in its thread by someone else.

    ``messages`` has one row per ``doc_id`` with ``thread_key, sender, sent_at``
    (none NULL).  Threads are cut by time into ranges of about equal size, so a
    subject that everybody uses is spread over many tasks.  Each range starts
    with the last messages of two senders from before it; nothing older can be
    an answer's target.  ``parts`` sets the number of ranges.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    keys = ["thread_key", "sent_at"]
    ranged = messages.repartitionByRange(parts, *keys) if parts else messages.repartitionByRange(*keys)
    ranged = ranged.withColumn("part", F.spark_partition_id()).checkpoint(eager=True)

    # The last two senders' messages of each range, then of all ranges before it.
    ends = with_other(ranged, "part", "thread_key").groupBy("part", "thread_key")
    ends = ends.agg(F.max(F.struct("sent_at", "doc_id", "sender", "other")).alias("end"))
    last = F.struct("end.sent_at", "end.doc_id", "end.sender")
    ends = ends.select("part", "thread_key", F.inline(F.array_compact(F.array("end.other", last))))
    ends = with_other(ends, "thread_key").groupBy("part", "thread_key")
    ends = ends.agg(F.max(F.struct("sent_at", "doc_id", "sender", "other")).alias("end"))
    earlier = F.lag("end").over(Window.partitionBy("thread_key").orderBy("part"))
    start = ends.withColumn("end", earlier).where("end is not null")
    start = start.select("part", "thread_key", F.inline(F.array_compact(F.array("end.other", last))))

    columns = ["part", "thread_key", "sent_at", "doc_id", "sender"]
    both = ranged.withColumn("own", F.lit(True)).unionByName(
        start.select(*columns, F.lit(False).alias("own")), allowMissingColumns=True
    )
    until = Window.partitionBy("part", "thread_key").orderBy(F.unix_micros("sent_at")).rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.struct("sent_at", "doc_id", "sender", "other")).over(until)
    found = with_other(both, "part", "thread_key").withColumn("latest", latest).where("own")
    answered = F.when(
        F.col("latest.sender") != F.col("sender"), F.struct("latest.sent_at", "latest.doc_id", "latest.sender")
    ).otherwise(F.col("latest.other"))
    return found.withColumn("answered", answered).select(*messages.columns, "answered")


def reply_times(spark: SparkSession, archive: str) -> DataFrame:
    """How long each reply took: the message it answers and the seconds between the two."""
    heads = message_headers(tables.xml_tags(spark, archive)).select(
        "doc_id",
        thread_key(F.col("subject")).alias("thread_key"),
        "sender",
        "sent_at",
        F.trim("subject").rlike("^(?i:re):").alias("is_reply"),
    )
    messages = heads.dropna(subset=["thread_key", "sender", "sent_at"]).distinct()
    replies = answered_messages(messages).where("is_reply and answered is not null")
    waited = F.unix_micros("sent_at") - F.unix_micros("answered.sent_at")
    return replies.select(
        "doc_id",
        F.col("answered.doc_id").alias("answered_doc_id"),
        "sender",
        F.floor(waited / 1_000_000).cast("bigint").alias("wait_seconds"),
    )


# ------------------------------------------------------------- reference SQL

_THREADED = f"""{headers_cte()},
threaded AS (SELECT DISTINCT doc_id, sender, sent_at, subject,
                    lower(trim(regexp_replace(trim(subject, ' '), '^((?i:re|fwd|fw): *)+', ''), ' ')) AS thread_key
             FROM headers WHERE subject IS NOT NULL)"""

THREAD_PARTICIPANTS_SQL = f"""WITH {recipient_rows_cte()}, {_THREADED},
received AS (SELECT thread_key, list_sort(list(DISTINCT email_id)) AS recipients
             FROM threaded JOIN recipients USING (doc_id) GROUP BY thread_key)
SELECT thread_key, count(*) AS messages,
       coalesce(list_sort(list(DISTINCT sender) FILTER (WHERE sender IS NOT NULL)), []) AS senders,
       coalesce(any_value(recipients), []) AS recipients,
       first(doc_id ORDER BY sent_at, doc_id) FILTER (WHERE sent_at IS NOT NULL) AS first_doc_id, min(sent_at) AS first_sent,
       last(doc_id ORDER BY sent_at, doc_id) FILTER (WHERE sent_at IS NOT NULL) AS last_doc_id, max(sent_at) AS last_sent
FROM threaded LEFT JOIN received USING (thread_key) GROUP BY thread_key HAVING count(*) >= 2"""

REPLY_TIMES_SQL = f"""WITH {_THREADED}
SELECT r.doc_id, m.doc_id AS answered_doc_id, r.sender,
       CAST(floor((epoch_us(r.sent_at) - epoch_us(m.sent_at)) / 1000000) AS BIGINT) AS wait_seconds
FROM threaded r JOIN threaded m ON m.thread_key = r.thread_key AND m.sent_at < r.sent_at AND m.sender <> r.sender
WHERE regexp_matches(trim(r.subject, ' '), '^(?i:re):')
QUALIFY row_number() OVER (PARTITION BY r.doc_id ORDER BY m.sent_at DESC, m.doc_id DESC) = 1"""
