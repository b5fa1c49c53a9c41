"""Who could have learned of a message through later mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.operators.messages import distinct_documents, message_headers, recipient_tags
from mailscope.operators.recipients import recipient_rows
from mailscope.sources import tables
from mailscope.workspace import stored


def deliveries(spark: SparkSession, archive: str) -> DataFrame:
    """``doc_id, sent_at, sender, email_id``: one row for each person addressed by a dated message."""
    heads = message_headers(tables.xml_tags(spark, archive)).where("sender is not null and sent_at is not null")
    docs = distinct_documents(heads.select("doc_id", "sent_at", "sender", recipient_tags(F.col("tag")).alias("tag")))
    return recipient_rows(docs, keep=("doc_id", "sent_at", "sender")).select("doc_id", "sent_at", "sender", "email_id").distinct()


def information_reach(spark: SparkSession, archive: str, doc_id: str | None = None) -> DataFrame:
    """``email_id, first_heard, doc_id``: when each person could first know of one message, and what brought it.

    Sender and recipients know of it from when it was sent.  Whoever knows can
    pass it on with every later message of theirs.  ``doc_id`` names the
    message, by default the one with the most recipients.

    Each round follows the mail of those who turned out to know earlier than
    thought, until nobody does; the number of rounds is that of the hops
    news needs, not of people or messages.
    """
    sent = stored(deliveries(spark, archive), "deliveries")
    if doc_id is None:
        sizes = sent.groupBy("doc_id").agg(F.count(F.lit(1)).alias("people")).orderBy(F.desc("people"), "doc_id")
        doc_id = next((r["doc_id"] for r in sizes.take(1)), None)
    start = sent.where(F.col("doc_id") == F.lit(doc_id))
    own = start.select("sent_at", "doc_id", F.explode(F.array("sender", "email_id")).alias("email_id")).distinct()
    heard = F.min(F.struct("sent_at", "doc_id")).alias("heard")
    known = stored(own.groupBy("email_id").agg(heard), "reach")
    news = known
    while not news.isEmpty():
        since = news.select(F.col("email_id").alias("sender"), F.col("heard.sent_at").alias("since"))
        told = sent.join(since, "sender").where("sent_at > since").groupBy("email_id").agg(heard)
        both = known.withColumnRenamed("heard", "old").join(told, "email_id", "full_outer")
        merged = stored(both.select("email_id", F.least("old", "heard").alias("heard"), F.col("old.sent_at").alias("before")), "reach")
        # A person who hears at the same time from another message has nothing new to pass on.
        news = merged.where("before is null or heard.sent_at < before").select("email_id", "heard")
        known = merged.select("email_id", "heard")
    return known.select("email_id", F.col("heard.sent_at").alias("first_heard"), F.col("heard.doc_id").alias("doc_id"))
