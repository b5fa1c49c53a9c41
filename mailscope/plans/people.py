"""Reports on people and organisations: one person's spellings, shared mailboxes, one partner's mail."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.archive import custodian_folder
from mailscope.functions.recipients import java_trim, recipient_id, split_recipient_list
from mailscope.operators.itemsets import complete_groups
from mailscope.operators.joins import join_dimension
from mailscope.operators.messages import message_headers
from mailscope.operators.recipients import count_by_recipient, recipient_rows, recipients_in_row
from mailscope.plans.messages import IDENTITY_NAMES_SQL, dated_identities
from mailscope.plans.sql_rules import folder_of, headers_cte, java_split, java_trim as trim_sql, recipient_rows_cte, to_id
from mailscope.sources import tables
from mailscope.workspace import fresh_dir, stored

PARTNER_DOMAIN = "partner.example.org"


def spelling_key(name: Column) -> Column:
    """A name for comparison: lower case, no commas, one space for each run of blanks."""
    return F.trim(F.regexp_replace(F.replace(F.lower(name), F.lit(",")), r"[\t-\r \u00A0]+", " "))


def recipient_alias_resolution(spark: SparkSession, archive: str) -> DataFrame:
    """All recipients by number of rows, with the spellings of one custodian merged.

    Rows are counted per id before the names are looked up, so a very
    frequent recipient is joined once.  A spelling that fits several
    custodians is left as it is.
    """
    people = tables.custodians(spark, archive)
    spellings = F.concat(F.array("display_name", "address"), F.coalesce("aliases", F.array().cast("array<string>")))
    owners = (
        people.select("custodian_id", "display_name", F.explode(spellings).alias("name"))
        .select("custodian_id", "display_name", spelling_key(F.col("name")).alias("key"))
        .where("key <> ''")
        .groupBy("key")
        .agg(F.countDistinct("custodian_id").alias("n"), F.min("custodian_id").alias("custodian_id"), F.min("display_name").alias("display_name"))
        .where("n = 1")
        .drop("n")
    )
    counts = count_by_recipient(recipient_rows(tables.xml_tags(spark, archive)))
    merged = join_dimension(counts.withColumn("key", spelling_key(F.col("email_id"))), owners, "key", "left")
    return (
        merged.groupBy("custodian_id", F.when(F.col("custodian_id").isNull(), F.col("email_id")).otherwise(F.col("display_name")).alias("recipient"))
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("email_count").alias("email_count"),
            F.sum("score").cast("double").alias("score"),
        )
        .orderBy(F.desc("email_count"), "recipient")
    )


def custodian_overlap(spark: SparkSession, archive: str) -> DataFrame:
    """Pairs of custodians who hold copies of the same messages, with their number.

    Messages are first counted by the set of custodians who hold them, which
    is no longer than the list of custodians, and only then listed in pairs.
    """
    copies = dated_identities(tables.xml_tags(spark, archive), "xml_file")
    held = copies.select("identity", custodian_folder(F.col("xml_file")).alias("folder")).distinct()
    people = tables.custodians(spark, archive).select("folder", "custodian_id")
    holders = join_dimension(held, people, "folder", "inner").groupBy("identity").agg(F.sort_array(F.collect_set("custodian_id")).alias("who"))
    sets = holders.where(F.size("who") > 1).groupBy("who").agg(F.count(F.lit(1)).alias("n"))
    first = sets.select("n", "who", F.explode("who").alias("custodian_a"))
    pairs = first.select("n", "custodian_a", F.explode(F.filter("who", lambda x: x > F.col("custodian_a"))).alias("custodian_b"))
    return pairs.groupBy("custodian_a", "custodian_b").agg(F.sum("n").alias("messages"))


def missing_custodian_copies(spark: SparkSession, archive: str) -> DataFrame:
    """Messages that name a custodian as sender or recipient but are not in that custodian's mailbox.

    Each document lists the names on it and the folder it was found in; both
    lead to custodians, and what is known of one message and custodian is then
    combined over all copies of the message.
    """
    heads = message_headers(tables.xml_tags(spark, archive))
    entry = lambda kind, key: F.struct(F.lit(kind).alias("kind"), key.alias("key"))
    received = F.transform(recipients_in_row(F.col("tag")), lambda r: entry("recipient", F.lower(r["email_id"])))
    entries = F.concat(F.array(entry("sender", F.lower("sender")), entry("folder", F.col("folder"))), received)
    copies = dated_identities(heads.withColumn("entries", F.array_distinct(entries)), "doc_id", "entries")

    people = tables.custodians(spark, archive)
    names = F.array_distinct(F.transform(F.concat(F.array("display_name", "address"), F.coalesce("aliases", F.array())), F.lower))
    named = people.select("custodian_id", F.explode(names).alias("key"))
    known = (
        named.select("custodian_id", F.explode(F.array(F.lit("sender"), F.lit("recipient"))).alias("kind"), "key")
        .union(people.select("custodian_id", F.lit("folder"), "folder"))
    )
    found = join_dimension(copies.select("identity", F.inline("entries")), known, ["kind", "key"], "inner")
    is_kind = lambda kind: F.bool_or(F.col("kind") == kind)
    missing = (
        found.groupBy("identity", "custodian_id")
        .agg(is_kind("sender").alias("is_sender"), is_kind("folder").alias("held"))
        .where("not held")
    )
    masters = copies.groupBy("identity").agg(F.min("doc_id").alias("master_doc_id"))
    return missing.join(masters, "identity").select("master_doc_id", "custodian_id", "is_sender")


def domain_mail_export(
    spark: SparkSession, archive: str, out_dir: str | None = None, domain: str = PARTNER_DOMAIN
) -> DataFrame:
    """All mail exchanged with one organisation: its people on each message, by role.

    The rows are written to ``out_dir``, which must not exist yet (by default a
    fresh shared folder), and returned as read from there.
    """
    out_dir = out_dir or fresh_dir(spark, "domain_mail")
    names = ["#From", "#To", "#CC", "#BCC"]
    tags = F.filter("tag", lambda t: t["tag_name"].isin(names) & t["tag_value"].isNotNull())
    lists = tables.xml_tags(spark, archive).select("doc_id", F.inline(tags))
    pieces = F.when(F.col("tag_name") == "#From", F.array("tag_value")).otherwise(split_recipient_list(F.col("tag_value")))
    people = lists.select("doc_id", F.substring("tag_name", 2, 9).alias("role"), F.explode(pieces).alias("piece"))
    ours = F.col("piece").rlike("@(?i:" + domain.replace(".", r"\.") + r")(?![A-Za-z0-9.\-])")
    rows = people.withColumn("piece", java_trim(F.col("piece"))).where(ours)
    rows.select("doc_id", "role", recipient_id(F.col("piece"), domain).alias("email_id")).distinct().write.mode(
        "errorifexists"
    ).parquet(out_dir)
    return spark.read.parquet(out_dir)


def frequent_recipient_groups(spark: SparkSession, archive: str, share: str = "0.01", smallest: int = 3) -> DataFrame:
    """``members, messages``: people who are often addressed together, To and CC alike.

    A group has ``smallest`` or more members, all addressed by at least three
    messages and by at least ``share`` of them.  Groups are complete: nobody
    else is on all of their messages, so a distribution list is one row and not one for
    each of its parts.

    Only ids frequent enough on their own can be in a group.  Their number
    depends on ``share`` and the usual length of a recipient list, not on the size of the archive.
    """
    named = stored(recipient_rows(tables.xml_tags(spark, archive)).select("doc_id", "email_id").distinct(), "addressed")
    total = named.select("doc_id").distinct().count()
    least = max(3, math.ceil(Fraction(share) * total))
    frequent = named.groupBy("email_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    names = sorted(r["email_id"] for r in frequent.select("email_id").collect())
    numbers = spark.createDataFrame([*enumerate(names)], "item int, email_id string")
    lists = named.join(numbers, "email_id").groupBy("doc_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    # Equal lists are compared once.
    lists = stored(lists.groupBy("items").agg(F.count(F.lit(1)).alias("n")), "recipient_lists")
    groups = [([names[i] for i in group], n) for group, n in complete_groups(lists, len(names), total, least) if len(group) >= smallest]
    return spark.createDataFrame(groups, "members array<string>, messages long")

# ------------------------------------------------------------- reference SQL


def _key(name: str) -> str:
    return rf"trim(regexp_replace(replace(lower({name}), ',', ''), '[\t-\r \x{{A0}}]+', ' ', 'g'), ' ')"


RECIPIENT_ALIAS_RESOLUTION_SQL = f"""WITH {recipient_rows_cte()},
names AS (SELECT custodian_id, display_name, {_key('name')} AS key
          FROM (SELECT custodian_id, display_name, unnest([display_name, address] || coalesce(aliases, [])) AS name FROM custodians)),
owners AS (SELECT key, min(custodian_id) AS custodian_id, min(display_name) AS display_name
           FROM names WHERE key <> '' GROUP BY key HAVING count(DISTINCT custodian_id) = 1)
SELECT o.custodian_id, CASE WHEN o.custodian_id IS NULL THEN email_id ELSE display_name END AS recipient,
       count(DISTINCT email_id) AS spellings, count(*) AS email_count, sum(weight) AS score
FROM recipients r LEFT JOIN owners o ON {_key('r.email_id')} = o.key GROUP BY 1, 2"""

CUSTODIAN_OVERLAP_SQL = f"""WITH held AS (
  SELECT DISTINCT c.custodian_id, CAST(to_json(list_transform(
           list_filter(tag, lambda t: list_contains({IDENTITY_NAMES_SQL}, t.tag_name)),
           lambda t: {{'n': t.tag_name, 'v': t.tag_value}})) AS VARCHAR) AS identity
  FROM xml_tags JOIN custodians c ON c.folder = {folder_of('xml_file')}
  WHERE len(list_filter(tag, lambda t: t.tag_name = '#DateSent' AND coalesce(t.tag_value, '') <> '')) > 0)
SELECT a.custodian_id AS custodian_a, b.custodian_id AS custodian_b, count(*) AS messages
FROM held a JOIN held b ON a.identity = b.identity AND a.custodian_id < b.custodian_id GROUP BY 1, 2"""

MISSING_CUSTODIAN_COPIES_SQL = f"""WITH {recipient_rows_cte()}, {headers_cte()},
dated AS (
  SELECT DISTINCT doc_id, folder, sender, CAST(to_json(list_transform(
           list_filter(tag, lambda t: list_contains({IDENTITY_NAMES_SQL}, t.tag_name)),
           lambda t: {{'n': t.tag_name, 'v': t.tag_value}})) AS VARCHAR) AS identity
  FROM headers WHERE len(list_filter(tag, lambda t: t.tag_name = '#DateSent' AND coalesce(t.tag_value, '') <> '')) > 0),
names AS (SELECT custodian_id, lower(unnest([display_name, address] || coalesce(aliases, []))) AS name FROM custodians),
named AS (
  SELECT identity, custodian_id, true AS is_sender FROM dated JOIN names ON lower(sender) = name
  UNION ALL
  SELECT identity, custodian_id, false FROM dated JOIN recipients USING (doc_id) JOIN names ON lower(email_id) = name)
SELECT (SELECT min(doc_id) FROM dated d WHERE d.identity = n.identity) AS master_doc_id, custodian_id, bool_or(is_sender) AS is_sender
FROM named n
WHERE NOT EXISTS (SELECT 1 FROM dated d JOIN custodians c ON c.folder = d.folder
                  WHERE d.identity = n.identity AND c.custodian_id = n.custodian_id)
GROUP BY n.identity, custodian_id"""

DOMAIN_MAIL_EXPORT_SQL = rf"""WITH lists AS (SELECT doc_id, unnest(tag) AS t FROM xml_tags),
pieces AS (SELECT doc_id, substr(t.tag_name, 2) AS role,
                  unnest(CASE WHEN t.tag_name = '#From' THEN [t.tag_value] ELSE {java_split('t.tag_value')} END) AS piece
           FROM lists WHERE t.tag_name IN ('#From', '#To', '#CC', '#BCC') AND t.tag_value IS NOT NULL),
trimmed AS (SELECT doc_id, role, {trim_sql('piece')} AS p FROM pieces)
SELECT DISTINCT doc_id, role, {to_id('p', PARTNER_DOMAIN)} AS email_id FROM trimmed
WHERE regexp_matches(p, '@(?i:partner\.example\.org)([^A-Za-z0-9.\-]|$)')"""
