"""Detail pages to one typed listing row each.

A detail page embeds an entity map whose nodes point at each other through
``{"__ref": name}`` objects. The ad is found through the first ``ROOT_QUERY`` key,
in document order, that mentions ``getPublishedAd``; the ad, its city and its area
are resolved one hop in the same page's map. Everything is a per-row expression
over the parsed page, so the whole job is narrow: no join, no shuffle. The located
ad passes through a one-element ``explode_outer``, which keeps the optimizer from
copying the parse into a pushed-down filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carads.functions import json as J
from carads.functions.text import redact_phones as redact
from carads.operators.pages import JSON_OPTIONS, entity_map, with_page_json

AD_DDL = (
    "struct<listId:variant,adId:variant,title:variant,description:variant,listTime:variant,"
    "sellerType:variant,isPremium:variant,isUrgent:variant,price:variant,location:variant,"
    "seller:variant,media:variant,params:variant>"
)
PARAM_DDL = "struct<id:variant,textValue:variant,numericValue:variant,unit:variant>"
EXTRA_DDL = "struct<id:variant,booleanValue:variant>"

ROOT_KEY = "ROOT_QUERY"
AD_QUERY_MARK = "getPublishedAd"
MILEAGE_PARAM = "mileage_exact"

#: Detail attribute ids, and the listing column each one fills, in table order.
DETAIL_PARAM_NAMES = {
    "brand": "brand",
    "model": "model",
    "year": "regdate",
    "fuel": "fuel",
    "transmission": "bv",
    "doors": "doors",
    "fiscal_power": "pfiscale",
    "condition": "auto_condition",
    "origin": "v_origin",
    "first_owner": "first_owner",
}

#: Output columns of a parsed detail listing, in table order.
LISTING_COLUMNS = [
    "listing_id", "url", "scraped_at", "title", "description", "price_mad", "price_text",
    "brand", "model", "year", "mileage_raw", "mileage_unit", "fuel", "transmission", "doors",
    "fiscal_power", "condition", "origin", "first_owner", "city", "area", "seller_type",
    "seller_active_ads", "is_premium", "is_urgent", "list_time", "n_photos", "equipment",
    "parse_errors",
]

_PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _resolve(node: Column, entities: Column) -> Column:
    """Follow a ``{"__ref": name}`` pointer one hop; a dangling pointer gives NULL."""
    ref = J.get(node, "$.__ref")
    target = F.when(J.jtype(ref) == "STRING", F.try_element_at(entities, J.text(ref)))
    return F.when(ref.isNotNull(), F.try_parse_json(target)).otherwise(node)


def _candidate_ad(entities: Column) -> Column:
    root = F.from_json(F.try_element_at(entities, F.lit(ROOT_KEY)), "map<string,variant>", JSON_OPTIONS)
    key = F.get(F.filter(F.map_keys(root), lambda k: k.contains(AD_QUERY_MARK)), 0)
    return J.get(F.try_element_at(root, key), "$.ad")


def locate_in_parsed(parsed: DataFrame, keep: list[str], keep_misses: bool = False) -> DataFrame:
    """Locate the ad in pages already parsed by :func:`with_page_json` (column ``doc``).

    Adds ``ad`` (variant), ``a`` (the ad cast to :data:`AD_DDL`) and ``entities``.
    Pages without a non-empty ad object are dropped, or kept with NULLs when
    ``keep_misses`` is set.
    """
    entities = entity_map(F.col("doc"))
    ad = _resolve(_candidate_ad(entities), entities)
    located = parsed.select(*keep, entities.alias("entities"), ad.alias("ad")).withColumn(
        "a", J.as_struct(F.col("ad"), AD_DDL)
    )
    a = F.col("a")
    any_field = F.lit(False)
    for name in located.schema["a"].dataType.names:
        any_field = any_field | a[name].isNotNull()
    non_empty = F.when(any_field, F.lit(True)).otherwise(J.jtype(F.col("ad")) != "OBJECT<>")
    found = a.isNotNull() & non_empty
    hit = F.when(found, F.struct("entities", "ad", "a"))
    # An outer explode keeps Spark from pushing an inferred not-empty filter, and with it
    # the whole parse, below the generator; pages without an ad are dropped after it.
    out = located.select(*keep, F.explode_outer(F.array(hit)).alias("hit")).select(
        *keep, F.col("hit.entities").alias("entities"), F.col("hit.ad").alias("ad"), F.col("hit.a").alias("a")
    )
    return out if keep_misses else out.filter(F.col("a").isNotNull())


def with_located_ad(pages: DataFrame, keep: list[str], keep_misses: bool = False) -> DataFrame:
    """Parse each page and locate its ad; see :func:`locate_in_parsed`."""
    parsed = with_page_json(pages.select(*set(keep) | {"html"}))
    return locate_in_parsed(parsed, keep, keep_misses)


def locate_detail_ad(pages: DataFrame) -> DataFrame:
    """``seq, ad``: the ad object of each detail page as JSON text."""
    return with_located_ad(pages, ["seq"]).select("seq", F.to_json("ad").alias("ad"))


def _params(a: Column) -> Column:
    params = a["params"]
    raw = F.concat(J.array_or_empty(J.get(params, "$.primary")), J.array_or_empty(J.get(params, "$.secondary")))
    cast = F.transform(raw, lambda e: J.as_struct(e, PARAM_DDL))
    return F.filter(cast, lambda e: e.isNotNull() & e["id"].isNotNull())


def _param_value(e: Column) -> Column:
    return F.when(J.absent(e["textValue"]), e["numericValue"]).otherwise(e["textValue"])


def _last_param(entries: Column, name: str) -> Column:
    return F.try_element_at(F.filter(entries, lambda e: J.text(e["id"]) == name), F.lit(-1))


def _mileage_raw(value: Column) -> Column:
    t = J.jtype(value)
    txt = J.text(value)
    return F.when(t == "STRING", F.when(txt.rlike(_PLAIN_DECIMAL), txt.try_cast("double"))).otherwise(J.number(value))


def detail_params(a: Column) -> dict[str, Column]:
    """The ten attribute columns plus ``mileage_raw``, ``mileage_unit`` and ``mileage_value``."""
    entries = _params(a)
    out = {col: J.text(_param_value(_last_param(entries, pid))) for col, pid in DETAIL_PARAM_NAMES.items()}
    mileage = _last_param(entries, MILEAGE_PARAM)
    value = _param_value(mileage)
    out["mileage_raw"] = _mileage_raw(value)
    out["mileage_unit"] = J.text(mileage["unit"])
    out["mileage_value"] = value
    return out


def city_area(a: Column, entities: Column) -> tuple[Column, Column]:
    loc = a["location"]
    city = _resolve(J.get(loc, "$.city"), entities)
    area = _resolve(J.get(loc, "$.area"), entities)
    return J.text(J.get(city, "$.name")), J.text(J.get(area, "$.name"))


def seller_active_ads(a: Column) -> Column:
    return J.integer(J.get(a["seller"], "$.numberOfActiveAds"))


def n_photos(a: Column) -> Column:
    media = a["media"]
    images = J.array(J.get(media, "$.images"))
    fallback = F.when(J.truthy(J.get(media, "$.defaultImage")), F.lit(1)).otherwise(F.lit(0))
    return F.when(F.array_size(images) > 0, F.array_size(images)).otherwise(fallback).cast("int")


def equipment(a: Column) -> Column:
    extras = F.transform(J.array_or_empty(J.get(a["params"], "$.extra")), lambda e: J.as_struct(e, EXTRA_DDL))
    on = F.filter(extras, lambda e: e.isNotNull() & J.truthy(e["booleanValue"]))
    ids = F.transform(on, lambda e: F.coalesce(J.text(e["id"]), F.when(~J.absent(e["id"]), F.to_json(e["id"]))))
    return F.when(F.array_size(ids) > 0, ids)


def detail_parse_errors(a: Column, mileage_value: Column) -> Column:
    tags = F.array(
        F.when(J.absent(J.get(a["price"], "$.withoutCurrency")), F.lit("no_price")),
        F.when(J.absent(mileage_value), F.lit("no_mileage")),
    )
    return F.array_compact(tags)


def listing_id_of_ad(a: Column) -> Column:
    """First non-falsy of ``listId`` then ``adId``, as text; ``""`` when neither is usable."""
    return J.first_truthy_text(a["listId"], a["adId"])


def resolve_refs(pages: DataFrame) -> DataFrame:
    """``seq, city, area, seller_active_ads`` for every located ad."""
    df = with_located_ad(pages, ["seq"])
    city, area = city_area(F.col("a"), F.col("entities"))
    return df.select("seq", city.alias("city"), area.alias("area"), seller_active_ads(F.col("a")).alias("seller_active_ads"))


def pivot_detail_params(pages: DataFrame) -> DataFrame:
    """Ten attribute columns plus the raw mileage value and unit, per located ad."""
    df = with_located_ad(pages, ["seq"])
    p = detail_params(F.col("a"))
    cols = list(DETAIL_PARAM_NAMES) + ["mileage_raw", "mileage_unit"]
    return df.select("seq", *[p[c].alias(c) for c in cols])


def collect_equipment(pages: DataFrame) -> DataFrame:
    """``seq, equipment``: ids of switched-on options, NULL when none."""
    return with_located_ad(pages, ["seq"]).select("seq", equipment(F.col("a")).alias("equipment"))


def count_photos(pages: DataFrame) -> DataFrame:
    """``seq, n_photos`` per located ad, with the cover-image fallback."""
    return with_located_ad(pages, ["seq"]).select("seq", n_photos(F.col("a")).alias("n_photos"))


def redact_phones(pages: DataFrame) -> DataFrame:
    """``seq, description`` per located ad, with phone numbers replaced."""
    return with_located_ad(pages, ["seq"]).select(
        "seq", redact(J.text(F.col("a")["description"])).alias("description")
    )


def detail_columns(a: Column, entities: Column) -> dict[str, Column]:
    p = detail_params(a)
    city, area = city_area(a, entities)
    price = a["price"]
    cols = {
        "listing_id": listing_id_of_ad(a),
        "url": F.col("url"),
        "scraped_at": F.col("fetched_at"),
        "title": J.text(a["title"]),
        "description": redact(J.text(a["description"])),
        "price_mad": J.integer(J.get(price, "$.withoutCurrency")),
        "price_text": J.text(J.get(price, "$.withCurrency")),
        "city": city,
        "area": area,
        "seller_type": J.text(a["sellerType"]),
        "seller_active_ads": seller_active_ads(a),
        "is_premium": J.boolean(a["isPremium"]),
        "is_urgent": J.boolean(a["isUrgent"]),
        "list_time": J.text(a["listTime"]),
        "n_photos": n_photos(a),
        "equipment": equipment(a),
        "parse_errors": detail_parse_errors(a, p["mileage_value"]),
    }
    cols.update({k: v for k, v in p.items() if k != "mileage_value"})
    return cols


def parse_detail_pages(pages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Detail listing rows, at most one per page, descriptions redacted, no seller identity.

    Input needs ``seq, url, fetched_at, html``; ``extra`` page columns are carried
    along. Output: ``extra``, ``seq`` and the 29 listing columns. The id may be
    ``""``; loaders drop such rows.
    """
    extra = list(extra or [])
    keep = list(dict.fromkeys(["seq", "url", "fetched_at"] + extra))
    df = with_located_ad(pages, keep)
    cols = detail_columns(F.col("a"), F.col("entities"))
    lead = [c for c in extra if c not in ("seq", "url", "fetched_at")]
    return df.select(*lead, "seq", *[cols[c].alias(c) for c in LISTING_COLUMNS])


def parse_yield(pages: DataFrame) -> DataFrame:
    """``seq, url, is_ad, listing_id, storable`` for every page row (repeats kept)."""
    df = with_located_ad(pages, ["seq", "url"], keep_misses=True)
    is_ad = F.col("a").isNotNull()
    lid = F.when(is_ad, listing_id_of_ad(F.col("a")))
    return df.select("seq", "url", is_ad.alias("is_ad"), lid.alias("listing_id")).withColumn(
        "storable", F.col("is_ad") & (F.col("listing_id") != "")
    ).withColumn("storable", F.coalesce(F.col("storable"), F.lit(False)))
