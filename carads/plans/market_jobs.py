"""What the search crawl tells about the market: how long cars stay, and where prices fall."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carads.functions.time import utc_date
from carads.operators import market
from carads.operators.cars import with_car_id
from carads.plans.car_jobs import label_search_listings, price_training_table
from carads.plans.common import search_rows, search_store
from carads.plans.detail_jobs import loaded_listings
from carads.session import reliable_checkpoint

#: Kinds of crawl run that walk the results pages; polls of the first page are none.
CRAWL_KINDS = ("sequential", "sample")


def listing_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing, its first and last sighting, the days between, and whether the latest
    crawl run still showed it: an estimate of its time on the market."""
    rows = search_rows(spark, tables_dir, extra=["run_id", "run_kind"], once=False)
    rows = reliable_checkpoint(rows.select("listing_id", "scraped_at", "run_id", "run_kind"))
    runs = rows.filter(F.col("run_kind").isin(*CRAWL_KINDS))
    latest = runs.agg(F.max_by("run_id", F.struct("scraped_at", "run_id")).alias("latest"))
    stored = search_store(spark, tables_dir).select("listing_id", "scraped_at", F.lit(None).cast("bigint").alias("run_id"))
    seen = rows.drop("run_kind").unionByName(stored).crossJoin(F.broadcast(latest))  # latest is one row
    found = seen.groupBy("listing_id").agg(
        F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"),
        F.coalesce(F.bool_or(F.col("run_id") == F.col("latest")), F.lit(False)).alias("in_latest_run"))
    days = (F.unix_micros("last_seen") - F.unix_micros("first_seen")) / 86_400_000_000
    return found.select("listing_id", "first_seen", "last_seen", days.alias("days"), "in_latest_run")


def _shown_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price that a search page showed, and the stored one, in the order of ``scraped_at, seq, pos``."""
    stored = search_store(spark, tables_dir).select("listing_id", "price_mad", "url", "scraped_at", F.lit(-1).cast("bigint").alias("seq"),
                                                    F.lit(0).alias("pos"))
    shown = search_rows(spark, tables_dir, once=False).select("listing_id", "price_mad", "url", "scraped_at", "seq", "pos")
    return stored.unionByName(shown).filter(F.col("price_mad").isNotNull())


def price_drop_alerts(spark: SparkSession, tables_dir: str, min_drop: float = 0.1) -> DataFrame:
    """Listings whose latest shown price is at least the share ``min_drop`` below their first one."""
    shown = _shown_prices(spark, tables_dir)
    order = F.struct("scraped_at", "seq", "pos")  # the stored row comes first among equals
    found = shown.groupBy("listing_id").agg(
        F.min_by("price_mad", order).alias("first_price"), F.max_by(F.struct("price_mad", "scraped_at", "url"), order).alias("latest"))
    share = Fraction(str(min_drop))
    drop = (F.col("first_price") - F.col("latest.price_mad")).cast("decimal(38,0)")
    enough = drop * F.lit(share.denominator) >= F.col("first_price").cast("decimal(38,0)") * F.lit(share.numerator)
    return found.filter((F.col("first_price") > 0) & enough).select(
        "listing_id", "first_price", F.col("latest.price_mad").alias("latest_price"),
        ((F.col("first_price") - F.col("latest.price_mad")) / F.col("first_price")).alias("drop_share"),
        F.col("latest.scraped_at").alias("latest_at"), F.col("latest.url").alias("url"))


def time_on_market_curve(spark: SparkSession, tables_dir: str, quiet_days: int = 30) -> DataFrame:
    """How fast each car model sells. A listing is gone when no crawl showed it in the last ``quiet_days``."""
    seen = reliable_checkpoint(listing_lifetimes(spark, tables_dir).select("listing_id", "first_seen", "last_seen"))
    latest = seen.agg(F.max("last_seen").alias("latest"))  # one row
    micros = lambda column: F.unix_micros(column)
    gone = micros("last_seen") <= micros("latest") - quiet_days * 86_400_000_000
    days = F.floor((micros("last_seen") - micros("first_seen")) / 86_400_000_000)
    listings = seen.crossJoin(F.broadcast(latest)).select("listing_id", days.alias("days"), gone.alias("gone"))
    return market.on_sale_curve(listings.join(label_search_listings(spark, tables_dir), "listing_id"))


def price_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supply and typical prices by brand, model, year and city, with every subtotal and the grand total."""
    return market.price_subtotals(price_training_table(spark, tables_dir), ["brand_key", "model_key", "year", "city"])


def option_bundles(spark: SparkSession, tables_dir: str, min_share: float = 0.01, min_listings: int = 10) -> DataFrame:
    """Equipment options that cars have together, and whether more often than by chance."""
    return market.option_bundles(reliable_checkpoint(loaded_listings(spark, tables_dir, columns=["equipment"])), min_share, min_listings)


def same_car_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asking prices from month to month for the same cars. Ads of one car count together."""
    month = F.trunc(utc_date(F.col("scraped_at")), "month").alias("month")
    last = F.max_by("price_mad", F.struct("scraped_at", "seq", "pos")).alias("price")
    prices = _shown_prices(spark, tables_dir).filter("price_mad > 0").groupBy("listing_id", month).agg(last)
    details = loaded_listings(spark, tables_dir, columns=["title", "brand", "model", "year", "mileage_raw", "city"])
    prices = prices.join(with_car_id(details).select("listing_id", "car_id"), "listing_id", "left")
    return market.same_car_index(reliable_checkpoint(prices.select(F.coalesce("car_id", "listing_id").alias("car"), "month", "price")))


# Reference SQL (DuckDB) over the tables and search_rows, the parsed search listings.
LISTING_LIFETIMES_SQL = """
WITH runs AS (SELECT run_id FROM search_rows WHERE run_kind IN ('sequential', 'sample') ORDER BY scraped_at DESC, run_id DESC LIMIT 1),
seen AS (SELECT listing_id, scraped_at, run_id FROM search_rows UNION ALL SELECT listing_id, scraped_at, NULL FROM search_store)
SELECT listing_id, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
       (epoch_us(max(scraped_at)) - epoch_us(min(scraped_at))) / 86400000000.0 AS days,
       coalesce(bool_or(run_id = (SELECT run_id FROM runs)), false) AS in_latest_run
FROM seen GROUP BY listing_id
"""

PRICE_DROP_ALERTS_SQL = """
WITH shown AS (
  SELECT listing_id, price_mad, url, scraped_at, -1 AS seq, 0 AS pos FROM search_store WHERE price_mad IS NOT NULL
  UNION ALL SELECT listing_id, price_mad, url, scraped_at, seq, pos FROM search_rows WHERE price_mad IS NOT NULL),
ends AS (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at, seq, pos) AS up,
         row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, seq DESC, pos DESC) AS down FROM shown)
SELECT a.listing_id, a.price_mad AS first_price, b.price_mad AS latest_price,
       (a.price_mad - b.price_mad) / a.price_mad AS drop_share, b.scraped_at AS latest_at, b.url
FROM ends a JOIN ends b ON a.listing_id = b.listing_id AND a.up = 1 AND b.down = 1
WHERE a.price_mad > 0 AND 10 * (a.price_mad - b.price_mad) >= a.price_mad
"""
