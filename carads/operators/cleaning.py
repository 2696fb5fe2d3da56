"""The cleaning step: raw listing text turned into model-ready typed values.

Listing attributes arrive as the site shows them: the year as text, fiscal power
as ``"8 CV"``, mileage as a raw number whose scale the site does not state (detail
pages give thousands of kilometres), prices that are sometimes 0 or a placeholder like
99999999. Values are kept as given; ``odd_price`` and ``odd_year`` mark implausible ones for
those who want to leave them out. Everything here is a per-row expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carads.functions.text import digits_to_long, strip_ws

#: Plausible asking prices in dirhams.
MIN_PRICE_MAD, MAX_PRICE_MAD = 1_000, 5_000_000
#: Plausible model years.
MIN_YEAR, MAX_YEAR = 1950, 2030


def norm_text(c: str) -> Column:
    """Trimmed (Unicode white space) and lower-cased text, NULL when empty."""
    return F.nullif(F.lower(strip_ws(F.col(c))), F.lit(""))


def clean_listings(listings: DataFrame) -> DataFrame:
    """One model-ready row per listing: keys, numeric year, kilometres, price and flags."""
    year = F.col("year").try_cast("int")
    raw = F.col("mileage_raw")
    first_owner = F.lower(strip_ws(F.col("first_owner")))
    return listings.select(
        "listing_id",
        norm_text("brand").alias("brand_key"),
        norm_text("model").alias("model_key"),
        year.alias("year"),
        F.round(raw * 1000).try_cast("bigint").alias("mileage_km"),
        "price_mad",
        norm_text("fuel").alias("fuel"),
        norm_text("transmission").alias("transmission"),
        digits_to_long(F.col("doors")).try_cast("int").alias("doors"),
        digits_to_long(F.col("fiscal_power")).try_cast("int").alias("fiscal_power_cv"),
        norm_text("condition").alias("condition"),
        norm_text("origin").alias("origin"),
        F.when(first_owner == "oui", True).when(first_owner == "non", False).alias("first_owner"),
        norm_text("city").alias("city"),
        norm_text("seller_type").alias("seller_type"),
        F.col("seller_active_ads"),
        F.coalesce(F.col("is_premium"), F.lit(False)).alias("is_premium"),
        F.col("n_photos"),
        F.coalesce(F.array_size(F.array_distinct("equipment")), F.lit(0)).alias("n_options"),
        (~F.col("price_mad").between(MIN_PRICE_MAD, MAX_PRICE_MAD)).alias("odd_price"),
        (~year.between(MIN_YEAR, MAX_YEAR)).alias("odd_year"),
    )
