"""Reports on custodians: silent periods of their mailboxes, and mentions of them in the texts."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.operators.joins import attach_custodian
from mailscope.operators.messages import message_headers
from mailscope.plans.sql_rules import headers_cte
from mailscope.sources import tables

WEEK = dt.timedelta(days=7)
WHITE_SPACE = "\t\n\x0b\x0c\r \xa0"


def custodian_silences(spark: SparkSession, archive: str, longest: dt.timedelta = WEEK) -> DataFrame:
    """``custodian_id, silent_from, silent_to``: where a mailbox holds no mail for more than ``longest``.

    The archive's own first and last message bound the time looked at.  Each
    mailbox is first reduced to its earliest and latest message in every
    stretch of that length: a silence can't fit between these, so only the few
    that are left need to be put in order.
    """
    heads = message_headers(tables.xml_tags(spark, archive)).where("sent_at is not null")
    sent = heads.select("folder", F.unix_micros("sent_at").alias("at"))
    first, last = sent.agg(F.min("at"), F.max("at")).first()
    length = longest // dt.timedelta(microseconds=1)
    custodians = tables.custodians(spark, archive)
    stretch = F.floor(F.col("at") / F.lit(length).cast("decimal(20,0)"))
    ends = sent.groupBy("folder", stretch.alias("stretch")).agg(F.min("at").alias("low"), F.max("at").alias("high"))
    held = attach_custodian(ends, custodians).where("custodian_id is not null").select("custodian_id", "low", "high")
    # Both ends of the period; none of them if no message has a date.
    bounds = [custodians.select("custodian_id", F.lit(x).cast("long").alias("low"), F.lit(x).cast("long").alias("high")) for x in (first, last)]
    before = F.lag("high").over(Window.partitionBy("custodian_id").orderBy("low", "high"))
    gaps = held.unionByName(bounds[0]).unionByName(bounds[1]).withColumn("before", before)
    return gaps.where(F.col("low") - F.col("before") > length).select(
        "custodian_id", F.timestamp_micros("before").alias("silent_from"), F.timestamp_micros("low").alias("silent_to")
    )


def fold(text: str) -> str:
    """The text without case, character by character."""
    if text.isascii():
        return text.lower()
    pairs = {ord(c): x for c in set(text) if len(x := c.upper()) == 1 and len(x := x.lower()) == 1}
    return text.translate(pairs)


class NameFinder:
    """Finds spellings in texts, the longest at each place, from left to right."""

    def __init__(self, spellings: dict[str, list[int]]):
        import ahocorasick

        self.owners: dict[str, set[int]] = {}
        for spelling, owners in spellings.items():
            name = fold(" ".join(p for p in spelling.translate(dict.fromkeys(map(ord, WHITE_SPACE), " ")).split(" ") if p))
            if any(map(self.in_word, name)):
                self.owners.setdefault(name, set()).update(owners)
        self.names = ahocorasick.Automaton()
        for name in self.owners:
            self.names.add_word(name, name)
        self.names.make_automaton()

    @staticmethod
    def in_word(character: str) -> bool:
        return unicodedata.category(character)[0] in "LN"

    def marks(self, text: str) -> Iterator[tuple[int, str, int]]:
        """Start (from 1), mention and custodian."""
        if not self.owners:
            return
        letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        blank = np.isin(letters, [*map(ord, WHITE_SPACE)])
        # Of each run of white space one blank stays.
        places = np.flatnonzero(~(blank & np.append(False, blank[:-1])))
        plain = np.where(blank, ord(" "), letters)[places].astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        plain = fold(plain)
        longest: dict[int, str] = {}
        for last, name in self.names.iter(plain):
            start = last + 1 - len(name)
            if (start and self.in_word(plain[start - 1])) or self.in_word(plain[last + 1 : last + 2] or " "):
                continue
            longest[start] = max(longest.get(start, ""), name, key=len)
        after = 0
        for start, name in sorted(longest.items()):
            if start >= after:
                after = start + len(name)
                first, last = int(places[start]), int(places[after - 1])
                for custodian in sorted(self.owners[name]):
                    yield first + 1, text[first : last + 1], custodian


def name_marking(spark: SparkSession, archive: str) -> DataFrame:
    """``path, start, mention, custodian_id``: every mention of a custodian's name or address in a text.

    All spellings are looked for at once, with an automaton that goes through each
    text a single time.  The custodians of an archive are few, so every task
    gets the whole list.
    """
    spelling = F.explode(F.array_union(F.array("display_name", "address"), F.coalesce("aliases", F.array().cast("array<string>"))))
    named: dict[str, list[int]] = {}
    for name, custodian in tables.custodians(spark, archive).select(spelling, "custodian_id").dropna().toLocalIterator():
        named.setdefault(name, []).append(custodian)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NameFinder(named)
        for batch in batches:
            found = [(path, *m) for path, text in zip(batch["path"], batch["text"]) for m in finder.marks(text)]
            yield pd.DataFrame(found, columns=["path", "start", "mention", "custodian_id"])

    texts = tables.text_bodies(spark, archive).select("path", "text").where("text is not null")
    return texts.mapInPandas(mark, "path string, start long, mention string, custodian_id long")


# ------------------------------------------------------------- reference SQL

CUSTODIAN_SILENCES_SQL = f"""WITH {headers_cte()},
sent AS (SELECT folder, sent_at FROM headers WHERE sent_at IS NOT NULL),
points AS (
  SELECT custodian_id, sent_at FROM sent JOIN custodians USING (folder)
  UNION ALL SELECT custodian_id, e FROM custodians, (SELECT unnest([min(sent_at), max(sent_at)]) AS e FROM sent) WHERE e IS NOT NULL
),
steps AS (SELECT custodian_id, lag(sent_at) OVER (PARTITION BY custodian_id ORDER BY sent_at) AS silent_from, sent_at AS silent_to FROM points)
SELECT * FROM steps WHERE silent_to - silent_from > INTERVAL 7 DAY"""
