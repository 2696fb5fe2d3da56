"""Find the JSON payload a listing page embeds in a ``<script>`` element.

One regular expression scans the page left to right. Comments and the content of
other raw-text elements (scripts, styles, titles, text areas) are consumed whole,
so a commented-out old payload or a ``<script`` inside some text never counts. The
first script element whose ``id`` attribute is exactly the wanted id yields its
content, up to the next closing script tag or the end of the document, unchanged.
Attribute order, quote style and the case of tag and attribute names do not matter,
and ``data-id=`` is not ``id=``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Script element id under which listing pages embed their data.
NEXT_DATA_ID = "__NEXT_DATA__"

_HTML_WS = r"[\t\n\f\r ]"
_ATTR_NAME = r"[^\t\n\f\r />\"'=][^\t\n\f\r />\"'=]*"
_ATTR_VALUE = r"(?:\"[^\"]*\"|'[^']*'|[^\t\n\f\r >]+)"
_ATTR = f"{_ATTR_NAME}(?:{_HTML_WS}*={_HTML_WS}*{_ATTR_VALUE})?"
_SEP = r"[\t\n\f\r /]+"


def _up_to_end(tag: str) -> str:
    """The content of a raw-text element, up to its closing tag or the end of the page.

    Text without ``<`` is taken in one go, which is several times faster than looking for the end at every character.
    """
    return f"(?:[^<]+|<(?!/(?i:{tag})[\\t\\n\\f\\r />]))*+"


def payload_pattern(script_id: str = NEXT_DATA_ID) -> str:
    """Regex whose group 1 is ``>`` plus the payload for the wanted element, empty otherwise."""
    sid = re.escape(script_id)
    not_id = f"(?!(?i:id){_HTML_WS}*(?:=|[\\t\\n\\f\\r />]))"
    id_attr = (
        f"(?i:id){_HTML_WS}*={_HTML_WS}*"
        f"(?:\"{sid}\"|'{sid}'|{sid}(?=[\\t\\n\\f\\r >]))"
    )
    wanted = (
        f"<(?i:script)(?=[\\t\\n\\f\\r />])(?:{_SEP}{not_id}{_ATTR})*+{_SEP}{id_attr}"
        f"(?:{_SEP}{_ATTR})*+(?:{_SEP})?(>{_up_to_end('script')})"
    )
    skipped = [
        r"<!--.*?(?:-->|\z)",
        f"<(?i:script)(?=[\\t\\n\\f\\r />])[^>]*>{_up_to_end('script')}",
    ] + [
        f"<(?i:{tag})(?=[\\t\\n\\f\\r />])[^>]*>{_up_to_end(tag)}"
        for tag in ("style", "title", "textarea")
    ]
    return "(?s)" + "|".join([skipped[0], wanted] + skipped[1:])


def extract_payload(html: Column, script_id: str = NEXT_DATA_ID) -> Column:
    """Text of the first script element with the given id, or NULL (also for an empty element)."""
    hits = F.regexp_extract_all(html, F.lit(payload_pattern(script_id)), 1)
    first = F.get(F.filter(hits, lambda h: h.startswith(">")), 0)
    return F.nullif(F.substring(first, 2, 1 << 30), F.lit(""))
