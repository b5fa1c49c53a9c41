"""Licence scans by known sentences.

Licence texts are recognised sentence by sentence.  Comment marks at the edges of
lines don't count, and a sentence goes on over line breaks up to an empty line.
Sentences are normalised (case, punctuation) and known parts of them looked up
among ``SENTENCES``, which gives each an identifier; versions that they name
are kept.  A document's sequence of identifiers is then matched
against ``RULES`` in order: each rule names a licence and the identifiers that
must follow one another, and the identifiers it has matched are used up, so
that a full licence text isn't reported again by a weaker rule.  Identifiers
that no rule uses are reported as ``unknown``.  Lines that name a licence by its
SPDX expression are taken as written.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.corpus import read_documents

#: How a notice leads to the name of a licence.
UNDER = r"\b(?:licensed|released|distributed|available|provided|published|covered|modify it)(?: \w+){0,3}? (?:under|by) (?:an? |the |terms |and |conditions |of |version )*"
VERSION = r"(?: licen[cs]e)?(?: (?:either )?(?:v|version|v\.)? ?(\d(?:\.\d)?)\b)?"
LATER = r"((?: of the licen[cs]e)? or (?:at your option )?(?:any )?later(?: version)?)?"

#: Identifier, and the known part of a normalised sentence as a pattern; a group captures what the licence's name needs.
SENTENCES = [
    ("apache-notice", UNDER + r"apache(?: software)?" + VERSION),
    ("apache-use", r"you may not use this file except in compliance with the licen[cs]e"),
    ("apache-asis", r"unless required by applicable law or agreed to in writing software distributed under the licen[cs]e is distributed on an as is basis"),
    ("mit-name", UNDER + r"(?:mit|expat)(?: x11)? licen[cs]e"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit-asis", r"the software is provided as is without warranty of any kind"),
    ("isc-grant", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-name", UNDER + r"(?:(\d) clause )?bsd(?: (\d) clause)?(?: style)? licen[cs]e"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-names", r"neither the name of .{1,200}? may be used to endorse or promote products derived from this software"),
    ("bsd-asis", r"this software is provided by the .{1,200}? as is and any express or implied warranties"),
    ("gpl-name", UNDER + r"gnu (lesser |library |affero )?general public licen[cs]e(?: as published by the free software foundation)?" + VERSION + LATER),
    ("gpl-name", UNDER + r"(?:gnu )?([al]?)gpl(?: licen[cs]e)? ?v? ?(\d(?:\.\d)?)?\b" + LATER),
    ("gpl-hope", r"this \w+ is distributed in the hope that it will be useful but without any warranty"),
    ("mpl-name", r"(?:subject to the terms of the |" + UNDER + r")mozilla public" + VERSION),
    ("epl-name", UNDER + r"eclipse public" + VERSION),
    ("boost-name", UNDER + r"boost software" + VERSION),
    ("cc-name", UNDER + r"(?:cc|creative commons) ((?:by|attribution)(?: (?:nc|noncommercial|sa|sharealike|nd|noderivatives|noderivs))*)(?: (\d\.\d))?"),
    ("cc0-name", r"\b(?:cc0|creative commons zero)\b"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("all-rights", r"\ball rights reserved\b"),
]

BSD = ["bsd-grant", "bsd-source", "bsd-binary"]
#: Licence, and the identifiers that make it when they follow one another; ``{0}`` takes captured words.
RULES = [
    ("MIT", ["mit-name", "mit-grant", "mit-notice", "mit-asis"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-asis"]),
    # The copyright line above this licence ends in a formula that takes nothing back.
    *((name, [*before, *BSD, *after]) for name, after in [
        ("BSD-3-Clause", ["bsd-names", "bsd-asis"]), ("BSD-3-Clause", ["bsd-names"]), ("BSD-2-Clause", ["bsd-asis"]), ("BSD-2-Clause", []),
    ] for before in (["all-rights"], [])),
    ("Apache{0}", ["apache-notice", "apache-use", "apache-asis"]),
    ("Apache{0}", ["apache-notice"]),
    ("{0}", ["gpl-name", "gpl-hope"]),
    ("{0}", ["gpl-name"]),
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-grant", "mit-asis"]),
    ("ISC", ["isc-grant"]),
    ("BSD{0}", ["bsd-name"]),
    ("MPL{0}", ["mpl-name"]),
    ("EPL{0}", ["epl-name"]),
    ("BSL{0}", ["boost-name"]),
    ("{0}", ["cc-name"]),
    ("CC0-1.0", ["cc0-name"]),
    ("Unlicense", ["unlicense"]),
    ("{0}", ["spdx"]),
    ("proprietary", ["all-rights"]),
]

#: A sentence can only be known if it holds one of these.
HINT = re.compile(r"licen[cs]e|permission|redistribut|warrant|rights reserved|public domain|endorse|creative commons|\bcc0\b|\bgpl|under.{1,20}gpl", re.I)
SENTENCE = re.compile(r"(?:[^.!?\n]|[.!?](?=\S)|\n(?![ \t\r]*(?:\n|\Z)))+")
WORD = re.compile(r"\w+(?:(?<=\d)\.(?=\d)\w+)*")
COMMENT = re.compile(r"^[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--|>+)|\*+/|-->", re.M)
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(?[\w.+-]+\)?(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[\w.+-]+\)?)*)")
PATTERNS = [(name, re.compile(pattern)) for name, pattern in SENTENCES]
CREATIVE_COMMONS = {"attribution": "by", "noncommercial": "nc", "sharealike": "sa", "noderivatives": "nd", "noderivs": "nd"}


def named(identifier: str, words: tuple[str | None, ...]) -> str:
    """What the captured words of a sentence add to the licence's name."""
    if identifier == "gpl-name":
        kind = {"l": "LGPL", "a": "AGPL"}.get((words[0] or "g")[0], "GPL")
        version = words[1] and (words[1] if "." in words[1] else f"{words[1]}.0")
        return kind + (f"-{version}" if version else "") + ("-or-later" if words[2] else "-only" if version else "")
    if identifier == "cc-name":
        parts = [CREATIVE_COMMONS.get(w, w) for w in words[0].split()]
        return "-".join(["CC", *parts]).upper() + (f"-{words[1]}" if words[1] else "")
    version = next(filter(None, words), None)
    if identifier == "bsd-name":
        return f"-{version}-Clause" if version else ""
    return "" if not version else f"-{version}" if "." in version else f"-{version}.0"


def known_parts(text: str, start: int, end: int) -> Iterator[tuple[str, int, int, str]]:
    """Known parts of one sentence: identifier, start, end, and what they add to a name."""
    words = [*WORD.finditer(text, start, end)]
    sentence = " ".join(w[0].lower() for w in words)
    for identifier, pattern in PATTERNS:
        for hit in pattern.finditer(sentence):
            first, last = (words[sentence.count(" ", 0, at)] for at in (hit.start(), hit.end() - 1))
            yield identifier, first.start(), last.end(), named(identifier, hit.groups())


def recognise(text: str) -> list[tuple[str, int, int, str]]:
    """Known parts of all sentences of a text, in text order."""
    if not HINT.search(text):
        return []
    found = [("spdx", *m.span(), m[1]) for m in SPDX.finditer(text)]
    # Marks are blanked out, so that places stay what they are.
    text = SPDX.sub(lambda m: "\n" * len(m[0]), text)
    text = COMMENT.sub(lambda m: " " * len(m[0]), text)
    for match in SENTENCE.finditer(text):
        if HINT.search(text, *match.span()):
            found += known_parts(text, *match.span())
    return sorted(found, key=lambda x: x[1:3])


def match_rules(found: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, int]]:
    """Licences with start, end and number of sentences, in text order."""
    names, out = [f[0] for f in found], []
    for licence, wanted in RULES:
        at = 0
        while at + len(wanted) <= len(names):
            if names[at : at + len(wanted)] == wanted:
                last = at + len(wanted)
                out.append((licence.format(found[at][3]), found[at][1], found[last - 1][2], len(wanted)))
                names[at:last] = [""] * len(wanted)
                at = last
            else:
                at += 1
    out += [("unknown", found[i][1], found[i][2], 1) for i, name in enumerate(names) if name]
    return sorted(out, key=lambda x: x[1:])


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per licence found: ``doc_id, licence, start, end, sentences`` (places in code points).

    Null and empty texts have none.
    """

    def scan(batches) -> Iterator:
        import pandas as pd

        for batch in batches:
            rows = [(i, *x) for i, t in zip(batch["doc_id"], batch["text"]) if t for x in match_rules(recognise(t))]
            yield pd.DataFrame(rows, columns=["doc_id", "licence", "start", "end", "sentences"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInPandas(
        scan, "doc_id long, licence string, start long, end long, sentences int"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in the documents."""
    return scan_licences(read_documents(spark, folder))
