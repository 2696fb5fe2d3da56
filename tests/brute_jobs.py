"""Plain-Python versions of the table jobs, built on the rule versions in ``brute``.

They loop over rows in memory and are only meant for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib

SEARCH_COLS = [
    "listing_id", "url", "scraped_at", "search_page", "title", "price_mad", "year", "mileage_km",
    "mileage_text", "transmission", "fuel", "city", "city_id", "area_id", "seller_type", "is_shop",
    "is_premium", "is_urgent", "is_highlighted", "is_car_checked", "n_photos", "date_text",
    "category_id", "parse_errors",
]
LISTING_COLS = [
    "listing_id", "url", "scraped_at", "title", "description", "price_mad", "price_text", "brand", "model",
    "year", "mileage_raw", "mileage_unit", "fuel", "transmission", "doors", "fiscal_power", "condition",
    "origin", "first_owner", "city", "area", "seller_type", "seller_active_ads", "is_premium", "is_urgent",
    "list_time", "n_photos", "equipment", "parse_errors",
]


def insert_if_absent(store, rows, order):
    table = {r["listing_id"]: {c: r[c] for c in SEARCH_COLS} for r in store}
    for r in sorted(rows, key=order):
        table.setdefault(r["listing_id"], {c: r[c] for c in SEARCH_COLS})
    return list(table.values())


def upsert_latest(store, rows):
    table = {r["listing_id"]: {c: r[c] for c in LISTING_COLS} for r in store}
    for r in sorted(rows, key=lambda r: (r["scraped_at"], r["seq"])):
        table[r["listing_id"]] = {c: r[c] for c in LISTING_COLS}
    return list(table.values())


TEMPLATE = "https://www.autoannonce.example/fr/maroc/autos_d_occasion-à_vendre?o={page}"


def sample_plan(first=1, last=2999, n=900, seed=42):
    scored = sorted(range(first, last + 1), key=lambda p: (hashlib.sha256(f"{seed}:{p}".encode()).hexdigest(), p))
    return scored[:n]
