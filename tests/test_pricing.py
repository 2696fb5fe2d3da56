"""The fair-price model on held-out listings, and the cleaning step."""

from __future__ import annotations

import hashlib
import random

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from carads.operators import pricing
from carads.operators.cleaning import clean_listings
from carads.plans import model_jobs


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_held_out_error(spark, name):
    fp = model_jobs.FairPrice(spark, data_dir(name))
    report = fp.report().first()
    assert report.n > 0
    assert report.model_mape <= 0.25
    assert report.model_mape <= 0.6 * report.baseline_mape
    preds = fp.predictions()
    assert preds.count() == fp.features.count()
    assert preds.filter(~(F.col("predicted_price") > 0) | F.col("predicted_price").isNull()).count() == 0
    for r in preds.limit(50).collect():
        assert r.held_out == (hashlib.sha256(r.listing_id.encode()).hexdigest()[0] in "01")


def test_ranges_hold_nine_in_ten_prices(spark, tmp_path):
    ranged = model_jobs.fair_price_range(spark, data_dir("sf0.1"), str(tmp_path))
    assert ranged.filter("not (0 < low_price and low_price <= predicted_price and predicted_price <= high_price and high_price < 1e300)").count() == 0
    asked = {r.listing_id: r.price_mad for r in model_jobs.loaded_listings(spark, data_dir("sf0.1"), columns=["price_mad"]).collect()}
    held = [r for r in ranged.collect() if r.held_out and (asked[r.listing_id] or 0) > 0]
    covered = sum(r.low_price <= asked[r.listing_id] <= r.high_price for r in held) / len(held)
    assert abs(covered - 0.9) <= 0.02 + len(held) ** -0.5
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert (report.n, report.covered) == (len(held), pytest.approx(covered)) and report.median_width <= 1


def test_ranges_follow_the_model_of_car(spark):
    """Made-up prices: those of one model stray by a factor of up to 1.1, of another by up to 3; a rare one has the range of all."""
    rnd = random.Random(7)
    rows = [(f"{i}", model, 1_000.0, int(1_000 * spread ** rnd.uniform(-1, 1))) for model, spread, n in (("calm", 1.1, 1_500), ("wild", 3.0, 1_500), ("rare", 2.0, 9))
            for i in range(n)]
    scored = spark.createDataFrame(rows, "listing_id string, model string, predicted_price double, asked long").withColumn("brand", F.lit(None).cast("string"))
    ranges = {r.model: (r.low_price, r.high_price) for r in pricing.price_ranges(scored).collect()}
    assert 900 < ranges["calm"][0] < 930 and 1_070 < ranges["calm"][1] < 1_110
    assert ranges["wild"][0] < 450 and ranges["wild"][1] > 2_200
    assert ranges["wild"][0] <= ranges["rare"][0] < ranges["calm"][0]
    bare = pricing.price_ranges(scored.filter(~pricing.sets_ranges(F.col("listing_id")))).first()
    assert bare.low_price == bare.predicted_price == bare.high_price


def test_underpriced_are_below_share(spark):
    found = model_jobs.underpriced_listings(spark, data_dir("sf0.1")).collect()
    assert found
    for r in found:
        assert 0 < r.price_mad < model_jobs.UNDERPRICED_SHARE * r.fair_price + 1


def test_clean_listings(spark):
    """Values stay as given, implausible ones marked; numbers beyond the types become NULL."""
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/listing_store.parquet").limit(1).drop("price_mad", "year", "doors", "mileage_raw", "brand")
    values = [(99_999_999, "1949", "5", 87.5, " \u00a0Dacia "), (0, "2015", "06 61 23 45 67 89", 1.999, ""), (120_000, "x", None, 1e30, None)]
    rows = spark.createDataFrame(values, "price_mad bigint, year string, doors string, mileage_raw double, brand string")
    got = clean_listings(stored.crossJoin(rows)).select(
        "price_mad", "odd_price", "year", "odd_year", "doors", "mileage_km", "brand_key").collect()
    assert {tuple(r) for r in got} == {
        (99_999_999, True, 1949, True, 5, 87_500, "dacia"), (0, True, 2015, False, None, 1_999, None), (120_000, False, None, None, None, None, None)}
