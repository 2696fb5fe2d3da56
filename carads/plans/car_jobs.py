"""Jobs that tell cars apart: models named in titles, similar ads, training rows for prices and monthly trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carads.functions.time import utc_date
from carads.operators import cars, factors, reposts
from carads.operators import price_guide as guides
from carads.operators.merge import insert_if_absent
from carads.operators.pricing import is_held_out
from carads.plans.common import search_rows, search_store
from carads.plans.detail_jobs import UPSERT_LATEST_SQL, loaded_listings
from carads.plans.search_jobs import INSERT_IF_ABSENT_SQL, PARSE_SEARCH_PAGES_SQL, merged_search_table
from carads.plans.sql_snippets import strip_ws
from carads.session import new_work_dir, reliable_checkpoint


def label_search_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand and model of every search listing, read from its title."""
    models = cars.known_models(loaded_listings(spark, tables_dir, columns=["brand", "model"]))
    return cars.label_titles(merged_search_table(spark, tables_dir, ["title"]), models)


def comparable_listings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every listing, the ``k`` most similar priced ads of other cars."""
    columns = ["title", "brand", "model", "year", "mileage_raw", "city", "price_mad"]
    return cars.comparable_listings(loaded_listings(spark, tables_dir, columns=columns), k)


def edited_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads that offer the car of an earlier ad, with what their sellers changed."""
    columns = ["title", "description", "brand", "model", "year", "mileage_raw", "price_mad", "city", "fuel", "transmission", "fiscal_power", "equipment"]
    return reposts.edited_reposts(loaded_listings(spark, tables_dir, columns=columns))


def price_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each attribute of a car raises or lowers its asking price."""
    return factors.price_factors(loaded_listings(spark, tables_dir, columns=["price_mad", "mileage_raw", "equipment", *factors.FACTORS]))


def price_training_table(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Priced listings of both page kinds with what sets a price, written as Parquet and read back.

    Detail values come first, search values fill their gaps. ``held_out`` goes by ``car_id``, so
    all ads of one car are on the same side of a split.
    """
    shared = ["price_mad", "year", "fuel", "transmission", "city", "seller_type"]
    detail = reliable_checkpoint(loaded_listings(spark, tables_dir, columns=[*shared, "title", "brand", "model", "mileage_raw", "equipment"]))
    search = reliable_checkpoint(merged_search_table(spark, tables_dir, [*shared, "title", "mileage_km"]))
    search = search.join(cars.label_titles(search, cars.known_models(detail)), "listing_id")
    shared = [*shared, "brand_key", "model_key", "mileage_km"]
    detail = cars.with_car_id(cars.model_keys(detail)).withColumn("mileage_km", F.col("mileage_raw") * 1000)
    both = detail.select("listing_id", "car_id", "equipment", *[F.col(c).alias(f"detail_{c}") for c in shared]).join(search, "listing_id", "full")
    both = both.select("listing_id", F.coalesce("car_id", "listing_id").alias("car_id"), "equipment",
                       *[F.coalesce(f"detail_{c}", F.col(c).cast(detail.schema[c].dataType)).alias(c) for c in shared])
    path = out_path or new_work_dir(spark, "price_training")
    both.filter("price_mad > 0").select(
        "listing_id", "car_id", is_held_out(F.col("car_id")).alias("held_out"), "price_mad", "brand_key", "model_key", "year", "mileage_km",
        "fuel", "transmission", "city", "seller_type", "equipment").write.parquet(path)
    return spark.read.parquet(path)


def price_guide(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A price table by car model, year and mileage, written to ``<out_dir>/guide`` and read back.

    The trained model is in ``model`` beside it, and its error on held-out cars in ``report``. Without
    listings to learn from the table is empty and there is neither.
    """
    base = out_dir or new_work_dir(spark, "price_guide")
    listings = price_training_table(spark, tables_dir)
    trained = listings.filter("not held_out")
    model = guides.train(trained)
    if model is None:
        return spark.createDataFrame([], "brand_key string, model_key string, year int, mileage_km int, price double")
    model.write().overwrite().save(f"{base}/model")
    guides.price_guide(model, listings).write.mode("overwrite").parquet(f"{base}/guide")
    guide = spark.read.parquet(f"{base}/guide")
    guides.guide_error(guide, listings.filter("held_out"), trained).write.mode("overwrite").parquet(f"{base}/report")
    return guide


def monthly_model_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and car model, how many listings were on the market and their median price.

    A listing counts in every month from its first to its last sighting, with the last
    price shown by then.
    """
    columns = ["listing_id", "title", "price_mad", "scraped_at"]
    rows = reliable_checkpoint(search_rows(spark, tables_dir, once=False).select(*columns, "seq", "pos"))
    store = search_store(spark, tables_dir).select(*columns)
    models = cars.known_models(loaded_listings(spark, tables_dir, columns=["brand", "model"]))
    labels = cars.label_titles(insert_if_absent(store, rows, "listing_id", ["seq", "pos"]), models)

    seen = rows.unionByName(store.withColumns({"seq": F.lit(-1).cast("bigint"), "pos": F.lit(0)}))  # the stored row comes first among equals
    order = F.when(F.col("price_mad").isNotNull(), F.struct("scraped_at", "seq", "pos"))
    months = seen.groupBy("listing_id", F.trunc(utc_date(F.col("scraped_at")), "month").alias("month")).agg(F.max_by("price_mad", order).alias("price"))
    spans = months.groupBy("listing_id").agg(F.min("month").alias("first"), F.max("month").alias("last"),
                                             F.sort_array(F.collect_list(F.when(F.col("price").isNotNull(), F.struct("month", "price")))).alias("prices"))
    market = spans.join(labels, "listing_id").withColumn("month", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))))
    price = F.try_element_at(F.filter("prices", lambda p: p.month <= F.col("month")), F.lit(-1))["price"]
    return market.groupBy("month", "brand_key", "model_key").agg(
        F.count(F.lit(1)).alias("listings"), F.count(price).alias("priced"), F.median(price).alias("median_price"))


# Reference SQL (DuckDB) over the tables. It compares every title with every known model, and every
# listing with every other one.
def _occurs(key: str) -> str:
    whole = rf"regexp_matches(lower(title), '(^|[^\p{{L}}\p{{Nd}}])' || regexp_escape({key}) || '($|[^\p{{L}}\p{{Nd}}])')"
    return f"CASE WHEN contains(lower(title), {key}) THEN {whole} ELSE false END"


_CARS_CTE = f"""loaded AS MATERIALIZED ({UPSERT_LATEST_SQL}), merged AS MATERIALIZED ({INSERT_IF_ABSENT_SQL}),
keyed AS (SELECT *, lower({strip_ws('title')}) AS title_key, lower({strip_ws('brand')}) AS brand_key, lower({strip_ws('model')}) AS model_key FROM loaded),
models AS (SELECT DISTINCT brand_key, model_key FROM keyed WHERE brand_key <> '' AND model_key <> ''),
fitting AS (
  SELECT listing_id, m.brand_key, m.model_key, row_number() OVER (
           PARTITION BY listing_id ORDER BY length(m.model_key) DESC, length(m.brand_key) DESC, m.brand_key, m.model_key) AS nth
  FROM merged JOIN models m ON {_occurs('m.brand_key')} AND {_occurs('m.model_key')}),
labels AS (SELECT s.listing_id, f.brand_key, f.model_key FROM merged s LEFT JOIN fitting f ON f.listing_id = s.listing_id AND f.nth = 1),
cars AS (
  SELECT *, CASE WHEN title IS NULL OR brand IS NULL OR model IS NULL OR year IS NULL OR mileage_raw IS NULL OR city IS NULL THEN listing_id
                 ELSE min(listing_id) OVER (PARTITION BY title_key, brand_key, model_key, year, mileage_raw, city) END AS car_id
  FROM keyed)"""

LABEL_SEARCH_LISTINGS_SQL = f"WITH {_CARS_CTE} SELECT * FROM labels"

COMPARABLE_LISTINGS_SQL = f"""WITH {_CARS_CTE},
pairs AS (
  SELECT a.listing_id, b.listing_id AS comparable_id, abs(a.mileage_raw - b.mileage_raw) AS mileage_gap, b.price_mad AS comparable_price
  FROM cars a JOIN cars b USING (brand_key, model_key, year)
  WHERE a.car_id <> b.car_id AND b.price_mad IS NOT NULL AND isfinite(a.mileage_raw) AND isfinite(b.mileage_raw)),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY listing_id ORDER BY mileage_gap, comparable_id))::INTEGER AS rank FROM pairs)
SELECT listing_id, rank, comparable_id, mileage_gap, comparable_price FROM ranked WHERE rank <= 10"""

PRICE_TRAINING_TABLE_SQL = f"""WITH {_CARS_CTE},
found AS (SELECT * FROM merged JOIN labels USING (listing_id)),
both_kinds AS (
  SELECT coalesce(d.listing_id, s.listing_id) AS listing_id, coalesce(d.car_id, s.listing_id) AS car_id, coalesce(d.price_mad, s.price_mad) AS price_mad,
         coalesce(d.brand_key, s.brand_key) AS brand_key, coalesce(d.model_key, s.model_key) AS model_key, coalesce(d.year, s.year) AS year,
         coalesce(d.mileage_raw * 1000, s.mileage_km::DOUBLE) AS mileage_km, coalesce(d.fuel, s.fuel) AS fuel,
         coalesce(d.transmission, s.transmission) AS transmission, coalesce(d.city, s.city) AS city, coalesce(d.seller_type, s.seller_type) AS seller_type,
         d.equipment
  FROM cars d FULL JOIN found s ON d.listing_id = s.listing_id)
SELECT listing_id, car_id, substr(sha256(car_id), 1, 1) IN ('0', '1') AS held_out, * EXCLUDE (listing_id, car_id) FROM both_kinds WHERE price_mad > 0"""

MONTHLY_MODEL_PRICES_SQL = f"""WITH {_CARS_CTE},
parsed AS ({PARSE_SEARCH_PAGES_SQL}),
seen AS (
  SELECT listing_id, timezone('UTC', scraped_at) AS shown, seq, pos, price_mad FROM parsed
  UNION ALL SELECT listing_id, timezone('UTC', scraped_at), -1, 0, price_mad FROM search_store),
spans AS (SELECT listing_id, date_trunc('month', min(shown)) AS a, date_trunc('month', max(shown)) AS b FROM seen GROUP BY 1),
months AS (SELECT listing_id, unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS month FROM spans),
priced AS (
  SELECT m.listing_id, m.month, arg_max(s.price_mad, (s.shown, s.seq, s.pos)) AS price
  FROM months m LEFT JOIN seen s ON s.listing_id = m.listing_id AND s.shown < m.month + INTERVAL 1 MONTH AND s.price_mad IS NOT NULL GROUP BY ALL)
SELECT month::DATE AS month, brand_key, model_key, count(*) AS listings, count(price) AS priced, median(price)::DOUBLE AS median_price
FROM priced JOIN labels USING (listing_id) GROUP BY ALL"""
