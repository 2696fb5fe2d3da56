"""Shared first steps over the page table: find the payload and parse it once.

Every page is parsed with one ``from_json`` call against a schema that covers both
page kinds. Search pages keep their result array as ``array<variant>`` so a stray
number or string among the listing objects cannot null the whole array; detail
pages keep their entity map as ``map<string,string>``, which preserves document
order of the keys. Single-quoted JSON is rejected, as a strict JSON reader would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carads.functions.html import NEXT_DATA_ID, extract_payload

#: Schema of the parts of a payload the listing jobs read, and of the mark set behind it.
PAGE_JSON_SCHEMA = (
    "struct<props:struct<pageProps:struct<"
    "componentProps:struct<ads:struct<ads:array<variant>>>,"
    "apolloState:map<string,string>>>,"
    "payload_end:boolean>"
)

JSON_OPTIONS = {"allowSingleQuotes": "false"}


def parse_page_json(payload: Column) -> Column:
    """Parse a payload into :data:`PAGE_JSON_SCHEMA`; NULL fields where the JSON lacks them,
    NULL when the payload is not exactly one JSON value."""
    # The parser stops after one value. So the payload is put into a list with a mark behind it,
    # which only comes second if nothing else stands between.
    marked = F.concat(F.lit("[["), payload, F.lit('],[{"payload_end":true}]]'))
    lists = F.from_json(marked, f"array<array<{PAGE_JSON_SCHEMA}>>", JSON_OPTIONS)
    one = lambda v: F.when((F.size(v) == 2) & (F.size(F.get(v, F.lit(0))) == 1) & F.get(F.get(v, F.lit(1)), F.lit(0))["payload_end"],
                           F.get(F.get(v, F.lit(0)), F.lit(0)))
    return F.get(F.transform(F.array(lists), one), F.lit(0))


def search_array(doc: Column) -> Column:
    """The result array of a search page, NULL when the page has none."""
    return doc["props"]["pageProps"]["componentProps"]["ads"]["ads"]


def entity_map(doc: Column) -> Column:
    """The entity map of a detail page, keys in document order."""
    return doc["props"]["pageProps"]["apolloState"]


def is_valid_json(payload: Column) -> Column:
    """True when the payload is exactly one JSON value of any kind (NULL payload gives NULL)."""
    # What closes a list early can't close an object, and the other way round.
    listed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"payload":'), payload, F.lit(',"end":1}')))
    ended = F.coalesce(F.try_variant_get(named, "$.end", "int") == 1, F.lit(False))
    return F.when(payload.isNotNull(), listed.isNotNull() & ended)


def with_payload(pages: DataFrame, script_id: str = NEXT_DATA_ID) -> DataFrame:
    """Add ``payload``, the text of the page's data script (NULL when absent or empty)."""
    return pages.withColumn("payload", extract_payload(F.col("html"), script_id))


def with_page_json(pages: DataFrame, script_id: str = NEXT_DATA_ID) -> DataFrame:
    """Add ``payload`` and its parsed form ``doc``; drops ``html``, the widest column."""
    # Of a repeated key the last value counts, as strict readers have it. Frames are lazy, so
    # the session keeps the setting.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_payload(pages, script_id).drop("html").withColumn("doc", parse_page_json(F.col("payload")))
