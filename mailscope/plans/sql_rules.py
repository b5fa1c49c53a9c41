"""The archive's parsing rules written in DuckDB SQL.

These fragments build the reference SQL that the tests run in DuckDB over
the same Parquet tables, as a second, independent implementation of each
query.  DuckDB's regular expressions are RE2, so Java's ``.`` (any character
but a line terminator) and ``\\s`` (which includes VT) are spelled out.
"""

from __future__ import annotations

from mailscope.functions.recipients import DEFAULT_DOMAIN
from mailscope.functions.stopwords import ENGLISH_STOP_WORDS

# Java's "." : any character except \n, \r, U+0085, U+2028, U+2029.
JAVA_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
JAVA_SPACE = r"[ \t\n\x0B\f\r]"


def id_regex(domain: str = DEFAULT_DOMAIN) -> str:
    """A two-word name, or an address in the domain with one or two runs before the ``@``."""
    run, any_domain = "[A-Za-z0-9]+", domain.replace(".", JAVA_DOT)
    return rf"\w+{JAVA_SPACE}+\w+|{run}(?:{JAVA_DOT}{run})?@(?i:{any_domain})"


def quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


DECIMAL_RE = quote(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
INTEGER_RE = quote(r"^-?[0-9]+$")
STOP_LIST = "[" + ", ".join(quote(w) for w in ENGLISH_STOP_WORDS) + "]"


def java_split(value: str) -> str:
    """Comma split dropping trailing empty pieces (only commas: no pieces)."""
    return (
        f"CASE WHEN regexp_matches({value}, '^,+$') THEN []::VARCHAR[] "
        f"ELSE string_split(regexp_replace({value}, ',+$', ''), ',') END"
    )


def java_trim(value: str) -> str:
    return rf"regexp_replace({value}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def to_id(piece: str, domain: str = DEFAULT_DOMAIN) -> str:
    """Id of a trimmed piece: first match, else the piece; space runs collapsed."""
    pattern = quote(id_regex(domain))
    return (
        f"regexp_replace(CASE WHEN regexp_matches({piece}, {pattern}) "
        f"THEN regexp_extract({piece}, {pattern}, 0) ELSE {piece} END, ' +', ' ', 'g')"
    )


def declared_size(raw: str) -> str:
    return f"CASE WHEN regexp_matches(trim({raw}, ' '), {DECIMAL_RE}) THEN CAST(trim({raw}, ' ') AS DOUBLE) END"


def integer_size(raw: str) -> str:
    return f"CASE WHEN regexp_matches(trim({raw}, ' '), {INTEGER_RE}) THEN TRY_CAST(trim({raw}, ' ') AS BIGINT) END"


def countable_size(raw: str) -> str:
    exact = f"TRY_CAST(trim({raw}, ' ') AS DECIMAL(38,18)) BETWEEN -9223372036854775808 AND 9223372036854775807"
    size = declared_size(raw)
    return f"CASE WHEN abs({size}) < 9.223372036854775808e18 OR abs({size}) = 9.223372036854775808e18 AND {exact} THEN {size} END"


def first_tag(tag: str, name: str) -> str:
    return f"list_filter({tag}, lambda t: t.tag_name = {quote(name)} AND t.tag_value IS NOT NULL)[1].tag_value"


def folder_of(path: str) -> str:
    return f"CASE WHEN regexp_matches({path}, '^edrm-v2_(.*?)_xml/') THEN regexp_extract({path}, '^edrm-v2_(.*?)_xml/', 1) END"


def split_lines(text: str) -> str:
    return (
        f"CASE WHEN {text} = '' THEN []::VARCHAR[] ELSE "
        rf"regexp_split_to_array(regexp_replace({text}, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END"
    )


def utf16_length(word: str) -> str:
    return rf"(length({word}) + length(regexp_replace({word}, '[^\x{{10000}}-\x{{10FFFF}}]', '', 'g')))"


def first_alnum(piece: str) -> str:
    return f"CASE WHEN regexp_matches({piece}, '[A-Za-z0-9]') THEN regexp_extract({piece}, '[A-Za-z0-9]+', 0) ELSE {piece} END"


def parse_date_sent(raw: str) -> str:
    fmt = quote(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?[+-][0-9]{2}:[0-9]{2}$")
    return f"CASE WHEN regexp_matches({raw}, {fmt}) THEN TRY_CAST({raw} AS TIMESTAMPTZ) END"


# Recipient rows of every xml_tags row: doc_id, xml_file, file_mtime, tag_pos,
# piece_pos, role, email_id, weight.
RECIPIENT_ROWS = f"""
recipient_tags AS (
  SELECT doc_id, xml_file, file_mtime, tag_pos, t.tag_name AS tag_name, t.tag_value AS tag_value
  FROM (SELECT doc_id, xml_file, file_mtime, generate_subscripts(tag, 1) - 1 AS tag_pos, unnest(tag) AS t
        FROM {{tags}})
  WHERE t.tag_name IS NOT NULL AND t.tag_value IS NOT NULL
),
recipient_roles AS (
  SELECT *, 'To' AS role, 1.0::DOUBLE AS weight FROM recipient_tags WHERE contains(tag_name, '#To')
  UNION ALL
  SELECT *, 'CC' AS role, 0.5::DOUBLE AS weight FROM recipient_tags WHERE contains(tag_name, '#CC')
),
recipient_pieces AS (
  SELECT doc_id, xml_file, file_mtime, tag_pos, role, weight,
         generate_subscripts(pieces, 1) - 1 AS piece_pos, unnest(pieces) AS raw_piece
  FROM (SELECT *, {java_split('tag_value')} AS pieces FROM recipient_roles)
),
recipients AS (
  SELECT doc_id, xml_file, file_mtime, tag_pos, piece_pos, role, weight, {to_id('p')} AS email_id
  FROM (SELECT *, {java_trim('raw_piece')} AS p FROM recipient_pieces)
)"""


def recipient_rows_cte(tags: str = "xml_tags") -> str:
    return RECIPIENT_ROWS.replace("{tags}", tags)


# One xml_tags row per doc_id (copies are identical).
DISTINCT_DOCS = "docs AS (SELECT * FROM xml_tags QUALIFY row_number() OVER (PARTITION BY doc_id) = 1)"

HEADERS = f"""
headers AS (
  SELECT doc_id, xml_file, tag, {folder_of('xml_file')} AS folder,
         CASE WHEN {first_tag('tag', '#From')} IS NOT NULL THEN {to_id(java_trim(first_tag('tag', '#From')))} END AS sender,
         {first_tag('tag', '#DateSent')} AS date_sent_raw,
         {parse_date_sent(first_tag('tag', '#DateSent'))} AS sent_at,
         {first_tag('tag', '#Subject')} AS subject
  FROM {{tags}}
)"""


def headers_cte(tags: str = "xml_tags") -> str:
    return HEADERS.replace("{tags}", tags)


HANDOFF = f"""
handoff AS (
  SELECT path, line_no, line, fields[1] AS email_id,
         CASE WHEN len(fields) < 2 THEN 'no_weight'
              WHEN NOT regexp_matches(trim(fields[2], ' '), {DECIMAL_RE}) THEN 'bad_weight' END AS reason,
         CASE WHEN len(fields) >= 2 AND regexp_matches(trim(fields[2], ' '), {DECIMAL_RE})
              THEN CAST(trim(fields[2], ' ') AS DOUBLE) END AS weight
  FROM (SELECT *, {java_split('line')} AS fields FROM recipient_lines)
),
valid AS (SELECT email_id, weight FROM handoff WHERE reason IS NULL)"""

SIZED_FILES = f"""
sized AS (
  SELECT *, {declared_size('external_file.file_size')} AS size,
         {countable_size('external_file.file_size')} AS counted_size
  FROM xml_files
)"""

WORD_PIECES = r"""
pieces AS (
  SELECT path, unnest(regexp_split_to_array(text, '[ \r\n]')) AS piece FROM text_bodies
)"""

WORDS = f"""
words AS (
  SELECT path, {first_alnum('piece')} AS word FROM pieces WHERE piece <> ''
)"""

TOKENS = f"""
body_lines AS (SELECT path, unnest({split_lines('text')}) AS line FROM text_bodies),
body_tokens AS (
  SELECT path, unnest(regexp_extract_all(line, '[^ \\t\\n\\x0B\\f\\r]+')) AS token FROM body_lines
),
tokens AS (SELECT path, token, list_contains({STOP_LIST}, lower(token)) AS is_stop FROM body_tokens)"""
