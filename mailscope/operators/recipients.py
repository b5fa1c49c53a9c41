"""Recipient extraction and hand-off line parsing.

``recipient_rows`` is the heart of the recipient reports: every To/CC tag of
every message becomes one row per list piece, with its role, id and weight.
It is a chain of narrow operations (explode, filter, regex), so it pipelines
inside the scan's stage and adds no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions.recipients import (
    DEFAULT_DOMAIN,
    RECIPIENT_ROLES,
    java_trim,
    recipient_id,
    split_recipient_list,
)
from mailscope.functions.sizes import DECIMAL_NUMBER


def _roles_of(tag_name: Column, roles=RECIPIENT_ROLES) -> Column:
    """Array of (role, weight) structs whose needle the tag name contains.

    A tag name containing both needles yields both roles.
    """
    candidates = [
        F.when(tag_name.contains(needle), F.struct(F.lit(role).alias("role"), F.lit(weight).alias("weight")))
        for role, needle, weight in roles
    ]
    return F.array_compact(F.array(*candidates))


def recipient_rows(
    tags: DataFrame,
    domain: str = DEFAULT_DOMAIN,
    keep: tuple[str, ...] = ("doc_id",),
    roles=RECIPIENT_ROLES,
) -> DataFrame:
    """One row per recipient piece of every To/CC tag.

    Input has a ``tag`` column (``array<struct<tag_data_type, tag_name,
    tag_value>>``) plus the columns named in ``keep``.  Output: ``keep``
    columns, ``tag_pos`` (0-based tag index), ``piece_pos`` (0-based index in
    the list), ``role``, ``email_id`` and ``weight``.  Tags missing a name or
    a value give nothing; empty ids and repeats are kept.
    """
    keep = list(keep)
    exploded = tags.select(*keep, F.posexplode("tag").alias("tag_pos", "t")).where(
        F.col("t.tag_name").isNotNull() & F.col("t.tag_value").isNotNull()
    )
    with_role = exploded.select(
        *keep,
        "tag_pos",
        F.col("t.tag_value").alias("tag_value"),
        F.explode(_roles_of(F.col("t.tag_name"), roles)).alias("r"),
    )
    pieces = with_role.select(
        *keep,
        "tag_pos",
        F.col("r.role").alias("role"),
        F.col("r.weight").alias("weight"),
        F.posexplode(split_recipient_list(F.col("tag_value"))).alias("piece_pos", "piece"),
    )
    trimmed = pieces.select(
        *keep, "tag_pos", "piece_pos", "role", "weight", java_trim(F.col("piece")).alias("piece")
    )
    return trimmed.select(
        *keep,
        "tag_pos",
        "piece_pos",
        "role",
        recipient_id(F.col("piece"), domain).alias("email_id"),
        F.col("weight").cast("double").alias("weight"),
    )


def recipients_in_row(tag: Column, domain: str = DEFAULT_DOMAIN, roles=RECIPIENT_ROLES) -> Column:
    """``array<struct<role, email_id>>`` of a tag list: the rows of ``recipient_rows`` kept inside the row."""

    def of_tag(t):
        ids = F.transform(split_recipient_list(t["tag_value"]), lambda p: recipient_id(java_trim(p), domain))
        return F.flatten(
            F.transform(
                _roles_of(t["tag_name"], roles),
                lambda r: F.transform(ids, lambda i: F.struct(r["role"].alias("role"), i.alias("email_id"))),
            )
        )

    named = F.filter(tag, lambda t: t["tag_name"].isNotNull() & t["tag_value"].isNotNull())
    return F.flatten(F.transform(named, of_tag))


def parse_handoff_lines(lines: DataFrame) -> DataFrame:
    """Parse ``id,weight`` hand-off lines.

    Adds ``email_id`` (field 1, possibly empty), ``weight`` (field 2 as
    double, NULL when invalid) and ``reason`` (NULL for a valid line,
    ``no_weight`` when fewer than two fields remain after dropping trailing
    empty ones, ``bad_weight`` when field 2 trimmed of spaces is not a
    decimal number).  Further fields are ignored.
    """
    fields = split_recipient_list(F.col("line"))
    weight_text = F.trim(F.get(fields, 1))
    parsed = lines.withColumn("_fields", fields)
    reason = (
        F.when(F.size("_fields") < 2, F.lit("no_weight"))
        .when(~weight_text.rlike(DECIMAL_NUMBER), F.lit("bad_weight"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("email_id", F.get(F.col("_fields"), 0))
        .withColumn("weight", F.when(F.col("reason").isNull(), weight_text.try_cast("double")))
        .drop("_fields")
    )


def valid_handoff_rows(lines: DataFrame) -> DataFrame:
    """``email_id, weight`` of the hand-off lines that parse."""
    return parse_handoff_lines(lines).where(F.col("reason").isNull()).select("email_id", "weight")


def rejected_handoff_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, line, reason`` of the hand-off lines that do not parse."""
    return parse_handoff_lines(lines).where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def count_by_recipient(rows: DataFrame) -> DataFrame:
    """``email_id, email_count, score``: rows and summed weight per exact id.

    A two-phase hash aggregate: partial counts are combined map-side, so a
    hot id costs one row per task in the shuffle, not one per line.
    """
    return rows.groupBy("email_id").agg(
        F.count(F.lit(1)).alias("email_count"),
        F.sum("weight").cast("double").alias("score"),
    )


def counts_by_role(rows: DataFrame) -> DataFrame:
    """``email_id, email_count, to_count, cc_count, score`` of recipient rows."""
    return rows.groupBy("email_id").agg(
        F.count(F.lit(1)).alias("email_count"),
        F.count(F.when(F.col("role") == "To", 1)).alias("to_count"),
        F.count(F.when(F.col("role") == "CC", 1)).alias("cc_count"),
        F.sum("weight").cast("double").alias("score"),
    )
