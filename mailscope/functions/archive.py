"""Column rules for archive paths, DocIDs and send dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Custodian folder inside a load-file or text path: edrm-v2_<folder>_xml/...
_FOLDER = r"^edrm-v2_(.*?)_xml/"

# Sent date as written by the export: YYYY-MM-DDThh:mm:ss[.f]+hh:mm
DATE_SENT_FORMAT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?[+-][0-9]{2}:[0-9]{2}\z"

# Reply and forward prefixes (any case, with the spaces after them) that are
# stripped from subjects to form a thread key.
_REPLY_PREFIX = r"^((?i:re|fwd|fw): *)+"


def custodian_folder(path: Column) -> Column:
    """Folder between a leading ``edrm-v2_`` and the first ``_xml/``, else NULL."""
    return F.when(path.rlike(_FOLDER), F.regexp_extract(path, _FOLDER, 1))


def parse_date_sent(raw: Column) -> Column:
    """UTC timestamp of a valid ``#DateSent`` value, else NULL.

    Valid values read ``YYYY-MM-DDThh:mm:ss``, an optional fraction and an
    offset ``+hh:mm``/``-hh:mm``, and name a real calendar time.
    """
    return F.when(raw.rlike(DATE_SENT_FORMAT), raw.try_cast("timestamp"))


def date_sent_status(raw: Column, sent_at: Column) -> Column:
    """``missing``, ``invalid`` or ``ok``."""
    return (
        F.when(raw.isNull(), F.lit("missing"))
        .when(sent_at.isNull(), F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )


def parent_doc_id(doc_id: Column) -> Column:
    """First three dot-separated parts when a DocID has four (an attachment), else NULL."""
    parts = F.split(doc_id, r"\.", -1)
    return F.when(F.size(parts) == 4, F.concat_ws(".", F.slice(parts, 1, 3)))


def thread_key(subject: Column) -> Column:
    """Subject without reply/forward prefixes, trimmed and lower-cased."""
    stripped = F.regexp_replace(F.trim(subject), _REPLY_PREFIX, "")
    return F.lower(F.trim(stripped))


def parent_dir(path: Column) -> Column:
    """Directory part of a path, up to and including its last ``/`` ('' if none)."""
    return F.regexp_extract(path, r"^(.*/)", 1)
