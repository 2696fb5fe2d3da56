"""The price guide on stored listings, and on made-up ones that would turn prices the wrong way."""

from __future__ import annotations

from itertools import pairwise

import pytest
from conftest import data_dir

from carads.operators import price_guide as G
from carads.plans import car_jobs

SCHEMA = "brand_key string, model_key string, year string, mileage_km double, price_mad long, names string"


def check_order(rows):
    for key in ("year", "mileage_km"):
        other = "mileage_km" if key == "year" else "year"
        ordered = sorted(rows, key=lambda r: (r.brand_key, r.model_key, r[other], r[key]))
        for a, b in pairwise(ordered):
            if (a.brand_key, a.model_key, a[other]) == (b.brand_key, b.model_key, b[other]):
                assert a.price <= b.price if key == "year" else a.price >= b.price


def test_guide_prices_cars_it_has_not_seen(spark, tmp_path):
    guide = car_jobs.price_guide(spark, data_dir("sf0.1"), str(tmp_path)).collect()
    assert len({(r.brand_key, r.model_key, r.year, r.mileage_km) for r in guide}) == len(guide) > 0
    assert {r.mileage_km for r in guide} == set(range(0, 400_001, 20_000)) and all(0 < r.price < 1e9 for r in guide)
    check_order(guide)
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert report.n > 100 and report.error <= min(0.25, 0.6 * report.baseline)


@pytest.mark.parametrize("turn", [1, -1])
def test_odd_rows_never_turn_prices(spark, turn):
    rows = [("fiat", f"m{i % 2}", str(2010 + i % 5), 1000.0 * i, 50_000 + turn * (1_000 * i - 5_000 * (i % 5)), "x") for i in range(20)]
    rows += [(None, "m0", "2012", 5.0, 60_000, "x"), ("fiat", "m0", "20l2", None, 60_000, "x"), ("audi", "a3", "0999", float("nan"), 1, "x"), ("audi", "", "2010", 1.0, 1, "x")]
    cars = spark.createDataFrame(rows, SCHEMA)
    guide = G.price_guide(G.train(cars), cars).collect()
    assert {(r.brand_key, r.model_key, r.year) for r in guide} == {("fiat", f"m{i}", y) for i in (0, 1) for y in range(2010, 2015)} | {("audi", "a3", 999)}
    check_order(guide)
    assert G.train(cars.limit(0)) is None
