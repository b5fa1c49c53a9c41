"""Per-message views of the Tags rows: one row per document with its headers."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions.archive import custodian_folder, parse_date_sent
from mailscope.functions.recipients import DEFAULT_DOMAIN, RECIPIENT_ROLES, sender_id


def first_tag_value(tag: Column, name: str) -> Column:
    """Value of the first tag named exactly ``name`` whose value is not NULL."""
    matching = F.filter(tag, lambda t: (t["tag_name"] == F.lit(name)) & t["tag_value"].isNotNull())
    return F.get(matching, 0)["tag_value"]


def distinct_documents(rows: DataFrame) -> DataFrame:
    """One row per doc_id, for rows that start with only the columns needed.

    Tags rows sharing a doc_id are identical copies of one delivery, and so
    are any columns computed from them, so removing identical rows leaves one
    per document.  Select the few columns a report needs first: ``distinct``
    shuffles and hashes whole rows.  It plans as a hash aggregate with a
    map-side combine, so even a document delivered very many times sends
    about one row per task across the network.
    """
    return rows.distinct()


def recipient_tags(tag: Column) -> Column:
    """The To and CC tags of a tag list."""
    return F.filter(
        tag,
        lambda t: t["tag_value"].isNotNull()
        & reduce(or_, [t["tag_name"].contains(needle) for _, needle, _ in RECIPIENT_ROLES]),
    )


def message_headers(tags: DataFrame, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Header columns of each Tags row (no de-duplication).

    Adds ``folder``, ``sender`` (first non-NULL ``#From`` through the id
    rule), ``date_sent_raw``, ``sent_at`` (UTC), ``subject`` and
    ``has_attachments_tag``; keeps ``doc_id``, ``xml_file`` and ``tag``.
    """
    date_sent = first_tag_value(F.col("tag"), "#DateSent")
    return tags.select(
        "doc_id",
        "xml_file",
        "tag",
        custodian_folder(F.col("xml_file")).alias("folder"),
        sender_id(first_tag_value(F.col("tag"), "#From"), domain).alias("sender"),
        date_sent.alias("date_sent_raw"),
        parse_date_sent(date_sent).alias("sent_at"),
        first_tag_value(F.col("tag"), "#Subject").alias("subject"),
        first_tag_value(F.col("tag"), "#HasAttachments").alias("has_attachments_tag"),
    )
