"""Models named in titles, similar ads, price training rows and monthly trends."""

from __future__ import annotations

import os
import random

import duckdb
import pytest
from helpers import assert_same_rows, norm, rows_of

from carads.operators import cars
from carads.plans import car_jobs as J


@pytest.mark.parametrize("job, sql", [
    (J.label_search_listings, J.LABEL_SEARCH_LISTINGS_SQL), (J.comparable_listings, J.COMPARABLE_LISTINGS_SQL),
    (J.price_training_table, J.PRICE_TRAINING_TABLE_SQL), (J.monthly_model_prices, J.MONTHLY_MODEL_PRICES_SQL)])
def test_jobs_equal_reference_sql(spark, tables, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(tables):
        if file.endswith(".parquet"):
            con.execute(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{tables}/{file}')")
    want = con.sql(sql)
    got = job(spark, tables)
    assert got.columns == want.columns
    assert_same_rows(rows_of(got), [tuple(map(norm, row)) for row in want.fetchall()], job.__name__)


def test_titles_name_whole_words(spark):
    models = spark.createDataFrame([("mg", "5"), ("mg", "zs"), ("mg", "zs ev"), ("mg motor", "zs"), ("c++", "+"), ("é", "1.0")], "brand_key string, model_key string")
    titles = {"MG ZS EV 2020": ("mg", "zs ev"), "zs  ev, MG": ("mg", "zs"), "MG Motor ZS": ("mg motor", "zs"), "MG 500": (None, None),
              "5-MG": ("mg", "5"), "AMG 5": (None, None), "c++ +": ("c++", "+"), "É 1.0": ("é", "1.0"), "É 1x0": (None, None), "": (None, None), None: (None, None)}
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(titles)], "listing_id string, title string")
    got = {r.listing_id: (r.brand_key, r.model_key) for r in cars.label_titles(rows, models).collect()}
    assert got == {str(i): want for i, want in enumerate(titles.values())}


def test_comparable_ads_equal_all_pairs(spark):
    """Many ties, copies of one car, unpriced stretches, and blocks far smaller than a model."""
    draw = random.Random(5)
    rows = [(f"{i:03d}", draw.choice("ab") if draw.random() < 0.5 else "a", "B", "m" if draw.random() < 0.8 else "n", "2015",
             float(draw.choice([1, 2, 2.5, *range(3, 60)])) if draw.random() < 0.7 else 7.0, "x", draw.choice([None, 5, 6])) for i in range(400)]
    rows += [("nan", "a", "B", "m", "2015", float("nan"), "x", 5), ("inf", "a", "B", "m", "2015", float("inf"), "x", 5), ("null", "a", None, "m", "2015", 3.0, "x", 5)]
    table = spark.createDataFrame(rows, "listing_id string, title string, brand string, model string, year string, mileage_raw double, city string, price_mad bigint")
    want = []
    for a in rows[:400]:
        near = sorted((abs(a[5] - b[5]), b[0], b[7]) for b in rows[:400] if a[3] == b[3] and b[7] is not None and (a[1], a[5]) != (b[1], b[5]))
        want += [(a[0], n, b, gap, price) for n, (gap, b, price) in enumerate(near[:3], 1)]
    assert_same_rows(rows_of(cars.comparable_listings(table, k=3, places=8)), want)
    assert cars.comparable_listings(table.limit(0)).count() == 0
