"""Builders for the DuckDB reference SQL that states what the page jobs return.

They spell the extraction rules with DuckDB's own JSON and RE2 functions, so the SQL
shares no parsing code with the Spark jobs it checks.
"""

from __future__ import annotations

from carads.functions.text import ASCII_EQUIVALENTS, DIGIT, NON_ASCII_DIGITS, WS


def jtext(doc: str, path: str) -> str:
    """Text of a JSON leaf: strings as is, numbers as decimal text, NULL for null or missing."""
    return f"json_extract_string({doc}, '{path}')"


def jfalsy(doc: str, path: str) -> str:
    """True for a missing leaf, null, false, numeric zero, "", [] or {}."""
    t = f"json_type({doc}, '{path}')"
    s = jtext(doc, path)
    return (f"({t} IS NULL OR {t} = 'NULL' OR ({t} = 'BOOLEAN' AND {s} = 'false')"
            f" OR ({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST({s} AS DOUBLE) = 0)"
            f" OR ({t} = 'VARCHAR' AND {s} = '') OR ({t} = 'ARRAY' AND json_array_length({doc}, '{path}') = 0)"
            f" OR ({t} = 'OBJECT' AND {s} = '{{}}'))")


def jbool(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'BOOLEAN' THEN {jtext(doc, path)} = 'true' END"


def jint(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({jtext(doc, path)} AS BIGINT) END"


#: A run of digits, white space, dots and commas before "km"; RE2 takes linear time as it is.
DISTANCE_RE = f"([{DIGIT}{WS}.,]+)[kK\\x{{212A}}][mM]"


def distance(text: str) -> str:
    digits = (f"translate(regexp_replace(regexp_extract({text}, '{DISTANCE_RE}', 1), '[^{DIGIT}]', '', 'g'), "
              f"'{NON_ASCII_DIGITS}', '{ASCII_EQUIVALENTS}')")
    return f"CASE WHEN {text} IS NOT NULL AND {text} <> '' THEN TRY_CAST(nullif({digits}, '') AS BIGINT) END"


def last_entry(entries: str, name: str, field: str, key: str = "key") -> str:
    chosen = f"list_filter({entries}, lambda e: json_extract_string(e, '$.{key}') = '{name}')"
    return f"json_extract_string({chosen}[-1], '$.{field}')"


#: RE2 pattern for the page's data script, written for a SQL string literal (quotes doubled);
#: comments are removed from the page before it is applied.
PAYLOAD_RE = (
    "<(?i:script)(?:[\\t\\n\\f\\r /][^>]*?)?[\\t\\n\\f\\r /](?i:id)[\\t\\n\\f\\r ]*=[\\t\\n\\f\\r ]*"
    "(?:\"__NEXT_DATA__\"|''__NEXT_DATA__''|__NEXT_DATA__)[^>]*>(.*?)(?:</(?i:script)|$)"
)


def strip_ws(text: str) -> str:
    return f"regexp_replace({text}, '^[{WS}]+|[{WS}]+$', '', 'g')"
