"""Column rules that turn a raw To/CC tag value into recipient ids.

A tag value is a comma-separated list written by a mail client, such as
``"Ada Park, <bo.lin@example.com>,Ada  Park"``.  The rules below are kept
exactly as the original extraction job applied them, quirks included, because
the resulting ids are grouping keys: tidying them would change every count.

All rules are plain Spark column expressions (Java regular expressions), so
they run inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Company domain of the archive; addresses in it are shortened to their id.
DEFAULT_DOMAIN = "example.com"

#: Recipient roles: (role, substring the tag name must contain, weight).
#: To lines count 1.0 and CC lines 0.5 in the weighted ranking.
RECIPIENT_ROLES = (("To", "#To", 1.0), ("CC", "#CC", 0.5))

# Characters that Java's String.trim removes from both ends: U+0000..U+0020.
_TRIM = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def id_pattern(domain: str = DEFAULT_DOMAIN) -> str:
    """Java regex whose leftmost match is a recipient's id.

    A name is two words.  An address is a run of letters and digits, at most
    one more run after any one character, and the domain in any case; the
    domain is inserted as written, so its dots match any character.  Where
    both start at one place, the name wins.
    """
    name = r"\w+\s+\w+"
    run = "[A-Za-z0-9]+"
    address = f"{run}(?:.{run})?@(?i:{domain})"
    return f"{name}|{address}"


def split_recipient_list(value: Column) -> Column:
    """Split a list on commas the way Java's ``String.split(",")`` does.

    Trailing empty pieces are dropped, interior and leading ones kept; an
    empty value gives one empty piece and a value made only of commas gives
    none.  Returns ``array<string>``.
    """
    return F.when(value.rlike(r"\A,+\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(value, r",+\z", ""), ",", -1)
    )


def java_trim(piece: Column) -> Column:
    """Remove every character up to U+0020 from both ends (tabs, line breaks, NUL)."""
    return F.regexp_replace(piece, _TRIM, "")


def recipient_id(piece: Column, domain: str = DEFAULT_DOMAIN) -> Column:
    """Id of one trimmed list piece: the leftmost name or in-domain address
    match, else the piece itself; then every run of spaces becomes one."""
    matched = F.regexp_substr(piece, F.lit(id_pattern(domain)))
    return collapse_spaces(F.coalesce(matched, piece))


def collapse_spaces(value: Column) -> Column:
    """Turn each run of U+0020 into one space; tabs and NBSP stay."""
    return F.regexp_replace(value, " +", " ")


def piece_to_id(raw_piece: Column, domain: str = DEFAULT_DOMAIN) -> Column:
    """Trim a raw list piece and turn it into an id."""
    return recipient_id(java_trim(raw_piece), domain)


def sender_id(from_value: Column, domain: str = DEFAULT_DOMAIN) -> Column:
    """Id of a From value: the whole value through the id rule, not split on commas."""
    return piece_to_id(from_value, domain)
