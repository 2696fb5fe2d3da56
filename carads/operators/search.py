"""Search-result pages to listing rows.

A results page embeds about 38 listing objects. ``posexplode_outer`` turns the array into
one row per element with its position; each element is cast once to a struct of
the fields the listing table needs, which also drops elements that are not JSON
objects. Attribute entries are pivoted with array functions, so nothing here
shuffles: every function in this module is a narrow, per-page transformation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carads.functions import json as J
from carads.functions.text import parse_distance as distance_km
from carads.operators.pages import search_array, with_page_json

ITEM_DDL = (
    "struct<listId:variant,id:variant,href:variant,subject:variant,location:variant,"
    "cityId:variant,areaId:variant,date:variant,price:variant,isShop:variant,"
    "isPremium:variant,isUrgent:variant,isHighlighted:variant,isCarChecked:variant,"
    "images:variant,category:variant,seller:variant,params:variant>"
)
ENTRY_DDL = "struct<key:variant,value:variant,fullValue:variant>"

#: Attribute names on search items, and the listing column each one fills.
SEARCH_PARAM_NAMES = {"year": "regdate", "transmission": "bv", "fuel": "fuel"}
MILEAGE_PARAM = "mileage_exact"

#: Output columns of a parsed search listing, in table order.
SEARCH_LISTING_COLUMNS = [
    "listing_id", "url", "scraped_at", "search_page", "title", "price_mad", "year",
    "mileage_km", "mileage_text", "transmission", "fuel", "city", "city_id", "area_id",
    "seller_type", "is_shop", "is_premium", "is_urgent", "is_highlighted",
    "is_car_checked", "n_photos", "date_text", "category_id", "parse_errors",
]


def explode_items(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per JSON-object element of each page's result array.

    Output: ``keep`` columns of the page, ``pos`` (0-based, counting every element)
    and ``it``, the element cast to :data:`ITEM_DDL`, plus ``item``, the element itself.
    """
    keep = keep if keep is not None else ["seq"]
    parsed = with_page_json(pages.select(*set(keep) | {"html"}))
    # The outer form keeps Spark from inferring a not-empty filter on the array and pushing
    # it, parse included, below the generator, which would parse every page twice more.
    # Elements are cast before it, too: filters on their fields would repeat the cast for every mention.
    items = F.transform(search_array(F.col("doc")), lambda v: F.struct(v.alias("item"), J.as_struct(v, ITEM_DDL).alias("it")))
    rows = parsed.select(*keep, F.posexplode_outer(items).alias("pos", "element"))
    return rows.select(*keep, "pos", "element.item", "element.it").filter(F.col("it").isNotNull())


def explode_search_items(pages: DataFrame) -> DataFrame:
    """``seq, pos, item``: each listing object as JSON text with its array position."""
    return explode_items(pages).select("seq", "pos", F.to_json("item").alias("item"))


def _entries(it: Column) -> Column:
    raw = J.array_or_empty(J.get(it["params"], "$.secondary"))
    cast = F.transform(raw, lambda e: J.as_struct(e, ENTRY_DDL))
    return F.filter(cast, lambda e: e.isNotNull())


def _last_named(entries: Column, name: str) -> Column:
    return F.try_element_at(F.filter(entries, lambda e: J.text(e["key"]) == name), F.lit(-1))


def with_search_params(items: DataFrame) -> DataFrame:
    """Add ``entries`` (attribute objects) and the pivoted ``year``, ``mileage_text``,
    ``transmission``, ``fuel`` and ``mileage_entries`` (every mileage entry, in order)."""
    df = items.withColumn("entries", _entries(F.col("it")))
    e = F.col("entries")
    df = df.withColumn(
        "mileage_entries", F.filter(e, lambda x: J.text(x["key"]) == MILEAGE_PARAM)
    )
    return df.select(
        "*",
        J.text(_last_named(e, SEARCH_PARAM_NAMES["year"])["value"]).alias("year"),
        J.text(F.try_element_at(F.col("mileage_entries"), F.lit(-1))["fullValue"]).alias("mileage_text"),
        J.text(_last_named(e, SEARCH_PARAM_NAMES["transmission"])["value"]).alias("transmission"),
        J.text(_last_named(e, SEARCH_PARAM_NAMES["fuel"])["value"]).alias("fuel"),
    )


def pivot_search_params(pages: DataFrame) -> DataFrame:
    """``seq, pos, year, mileage_text, transmission, fuel`` for every search item."""
    return with_search_params(explode_items(pages)).select(
        "seq", "pos", "year", "mileage_text", "transmission", "fuel"
    )


def mileage_entries(pages: DataFrame) -> DataFrame:
    """One row per mileage entry of every search item: ``seq, pos, entry_no, mileage_text, mileage_km``."""
    items = with_search_params(explode_items(pages))
    rows = items.select("seq", "pos", F.posexplode("mileage_entries").alias("i", "entry"))
    text = J.text(F.col("entry")["fullValue"])
    return rows.select(
        "seq", "pos", (F.col("i") + 1).alias("entry_no"), text.alias("mileage_text"),
        distance_km(text).alias("mileage_km"),
    )


def listing_id_of_item(it: Column) -> Column:
    """First non-falsy of ``listId`` then ``id``, as text; ``""`` when neither is usable."""
    return J.first_truthy_text(it["listId"], it["id"])


def assign_listing_id(pages: DataFrame) -> DataFrame:
    """``seq, pos, listing_id, has_id`` for every search item."""
    items = explode_items(pages).withColumn("listing_id", listing_id_of_item(F.col("it")))
    return items.select("seq", "pos", "listing_id", (F.col("listing_id") != "").alias("has_id"))


def price_value(it: Column) -> Column:
    return J.get(it["price"], "$.value")


def search_parse_errors(it: Column, mileage: Column) -> Column:
    """``no_price`` when the price value is null or absent, then one ``bad_mileage`` per
    mileage entry whose text does not parse; ``[]`` for a clean item."""
    no_price = F.when(J.absent(price_value(it)), F.array(F.lit("no_price"))).otherwise(
        F.array().cast("array<string>")
    )
    bad = F.transform(
        F.filter(mileage, lambda m: distance_km(J.text(m["fullValue"])).isNull()),
        lambda m: F.lit("bad_mileage"),
    )
    return F.concat(no_price, bad)


def flag_parse_errors(pages: DataFrame) -> DataFrame:
    """``seq, pos, parse_errors`` for every search item."""
    items = with_search_params(explode_items(pages))
    return items.select(
        "seq", "pos", search_parse_errors(F.col("it"), F.col("mileage_entries")).alias("parse_errors")
    )


def parse_search_pages(pages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Search listing rows, many per page, without seller identity.

    Input needs ``seq, html, fetched_at, search_page``; ``extra`` page columns (for
    example ``run_id``) are carried along. Output: ``extra``, ``seq``, ``pos`` and the
    24 listing columns, one row per item with a usable id. Repeats are kept; a page
    delivered twice yields its rows twice (see :func:`carads.operators.merge.once_per_key`).
    """
    extra = list(extra or [])
    keep = list(dict.fromkeys(["seq", "fetched_at", "search_page"] + extra))
    items = with_search_params(explode_items(pages, keep))
    it = F.col("it")
    items = items.withColumn("listing_id", listing_id_of_item(it)).filter(F.col("listing_id") != "")
    cols = {
        "listing_id": F.col("listing_id"),
        "url": F.coalesce(J.text(it["href"]), F.lit("")),
        "scraped_at": F.col("fetched_at"),
        "search_page": F.col("search_page"),
        "title": J.text(it["subject"]),
        "price_mad": J.integer(price_value(it)),
        "year": F.col("year"),
        "mileage_km": distance_km(F.col("mileage_text")),
        "mileage_text": F.col("mileage_text"),
        "transmission": F.col("transmission"),
        "fuel": F.col("fuel"),
        "city": J.text(it["location"]),
        "city_id": J.text(it["cityId"]),
        "area_id": J.text(it["areaId"]),
        "seller_type": J.text(J.get(it["seller"], "$.type")),
        "is_shop": J.boolean(it["isShop"]),
        "is_premium": J.boolean(it["isPremium"]),
        "is_urgent": J.boolean(it["isUrgent"]),
        "is_highlighted": J.boolean(it["isHighlighted"]),
        "is_car_checked": J.boolean(it["isCarChecked"]),
        "n_photos": F.coalesce(F.array_size(J.array(it["images"])), F.lit(0)).cast("int"),
        "date_text": J.text(it["date"]),
        "category_id": J.text(J.get(it["category"], "$.id")),
        "parse_errors": search_parse_errors(it, F.col("mileage_entries")),
    }
    lead = [c for c in extra if c not in ("seq",)]
    return items.select(*lead, "seq", F.col("pos").cast("int").alias("pos"),
                        *[cols[c].alias(c) for c in SEARCH_LISTING_COLUMNS])
