"""Per-page outcomes and data-quality checks over the page log and the stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carads.functions import json as J
from carads.functions.text import count_phones, digits_to_long
from carads.operators.detail import listing_id_of_ad, locate_in_parsed
from carads.operators.pages import is_valid_json, search_array, with_page_json
from carads.operators.search import ITEM_DDL, listing_id_of_item
from carads.sources.page_store import cache_key


def search_listing_count(doc: Column) -> Column:
    """Number of listing objects with a usable id in a page's result array (0 when none)."""
    arr = F.coalesce(search_array(doc), F.array().cast("array<variant>"))
    items = F.transform(arr, lambda x: J.as_struct(x, ITEM_DDL))
    with_id = F.filter(items, lambda s: s.isNotNull() & (listing_id_of_item(s) != ""))
    return F.array_size(with_id)


def page_outcomes(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Per page row: ``keep`` columns plus ``failed``, ``has_payload``, ``bad_json``,
    ``search_listings`` (rows the search parser gives), ``is_ad`` and ``detail_listings``
    (1 when the page holds an ad with a usable id). One parse per page, no shuffle.

    ``bad_json`` is only worked out for pages that yield nothing, since it needs a
    second read of the payload.
    """
    cols = list(dict.fromkeys(["seq", *keep]))
    src = pages.select(*cols, "html").withColumn("failed", F.col("html").isNull())
    parsed = with_page_json(src).withColumn("search_listings", search_listing_count(F.col("doc")))
    carried = [*cols, "failed", "payload", "search_listings"]
    located = locate_in_parsed(parsed, carried, keep_misses=True)
    is_ad = F.col("a").isNotNull()
    with_id = is_ad & (listing_id_of_ad(F.col("a")) != "")
    out = located.select(
        *cols, "failed", F.col("payload").isNotNull().alias("has_payload"), "search_listings",
        is_ad.alias("is_ad"), F.when(with_id, 1).otherwise(0).alias("detail_listings"), "payload",
    )
    empty = F.col("has_payload") & (F.col("search_listings") == 0) & ~F.col("is_ad")
    return out.withColumn("bad_json", F.when(empty, ~is_valid_json(F.col("payload"))).otherwise(F.lit(False))).drop(
        "payload"
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """``seq, reason, n_rows`` for each broken rule: ``key_missing``, ``key_mismatch`` and
    ``replayed`` (the seq is delivered more than once). Failed fetches are checked like any other row."""
    per_seq = pages.select("seq", "url", "cache_key").groupBy("seq").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("cache_key").isNull().cast("int")).alias("missing"),
        F.max((F.col("cache_key").isNotNull() & (F.col("cache_key") != cache_key(F.col("url")))).cast("int"))
        .alias("mismatch"),
    )
    reasons = F.array_compact(F.array(
        F.when(F.col("missing") == 1, F.struct(F.lit("key_missing").alias("reason"), F.lit(1).cast("bigint").alias("n_rows"))),
        F.when(F.col("mismatch") == 1, F.struct(F.lit("key_mismatch").alias("reason"), F.lit(1).cast("bigint").alias("n_rows"))),
        F.when(F.col("n") > 1, F.struct(F.lit("replayed").alias("reason"), F.col("n").cast("bigint").alias("n_rows"))),
    ))
    return per_seq.select("seq", F.explode(reasons).alias("r")).select("seq", "r.reason", "r.n_rows")


def title_phones(store: DataFrame, source: str) -> DataFrame:
    """``source, listing_id, n_phones`` for stored rows whose title shows a phone number."""
    n = count_phones(F.col("title"))
    rows = store.filter(F.col("title").isNotNull() & (F.col("title") != "")).select("listing_id", n.alias("n_phones"))
    return rows.filter(F.col("n_phones") > 0).select(F.lit(source).alias("source"), "listing_id",
                                                     F.col("n_phones").cast("int"))


def price_text_mismatch(listings: DataFrame) -> DataFrame:
    """Listings whose price text, read as all its digits, is missing or differs from the price."""
    both = listings.filter(F.col("price_mad").isNotNull() & F.col("price_text").isNotNull())
    t = both.select("listing_id", "price_mad", "price_text", digits_to_long(F.col("price_text")).alias("text_price"))
    return t.filter(F.col("text_price").isNull() | (F.col("text_price") != F.col("price_mad")))
