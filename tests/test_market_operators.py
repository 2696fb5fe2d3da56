"""Market operators against plain-Python versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from carads.operators import market


def test_cars_on_sale_are_unfinished_not_sold(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice(["fiat", None]), "uno", rnd.randrange(12), rnd.random() < 0.6) for _ in range(200)]
    rows += [("audi", "a3", d, True) for d in (0, 1, 1, 5)] + [("audi", "a4", 9, False)]
    got = market.on_sale_curve(spark.createDataFrame(rows, "brand_key string, model_key string, days long, gone boolean")).collect()
    want, share = {}, defaultdict(lambda: 1.0)
    for brand, model, day in sorted({r[:3] for r in rows if r[3]}, key=lambda r: r[2]):
        at_risk = sum(r[:2] == (brand, model) and r[2] >= day for r in rows)
        gone = rows.count((brand, model, day, True))
        share[brand, model] *= 1 - gone / at_risk
        want[brand, model, day] = at_risk, gone, pytest.approx(share[brand, model])
    assert {(r.brand_key, r.model_key, r.day): (r.at_risk, r.gone, r.on_sale_share) for r in got} == want and len(got) == len(want)
    # With every car gone, the curve is the plain share that lasted longer.
    assert {r.day: r.on_sale_share for r in got if r.model_key == "a3"} == {0: 0.75, 1: 0.25, 5: 0}


def test_every_subtotal_has_its_group(spark):
    rows = [("fiat", None, 100), ("fiat", "2010", 300), ("fiat", "2010", 200), (None, "2010", 50), (None, None, 70)]
    got = market.price_subtotals(spark.createDataFrame(rows, "brand string, year string, price_mad long"), ["brand", "year"]).collect()
    groups = defaultdict(list)
    for brand, year, price in rows:
        for by, key in (("", (None, None)), ("brand", (brand, None)), ("year", (None, year)), ("brand,year", (brand, year))):
            groups[by, *key].append(price)
    assert Counter((r.grouped_by, r.brand, r.year, r.listings) for r in got) == Counter((*k, len(v)) for k, v in groups.items())
    assert all(r.p50 == sorted(groups[r.grouped_by, r.brand, r.year])[(r.listings - 1) // 2] for r in got)


@pytest.mark.parametrize("share, listings", [(0.05, 3), (0.2, 1), (0.0, 12)])
def test_bundles_are_all_frequent_sets(spark, share, listings):
    rnd = random.Random(2)
    cars = [None, [], [None, "abs"], ["abs", "abs", "gps"]] + [[o for o in ("abs", "gps", "airbag", "roof", "usb") if rnd.random() < 0.5] for _ in range(56)]
    got = market.option_bundles(spark.createDataFrame([(c, "x") for c in cars], "equipment array<string>, items string"), share, listings).collect()
    sets = [frozenset(o for o in car or () if o) for car in cars]
    count = lambda items: sum(s >= set(items) for s in sets)
    want = {}
    for size in range(2, 6):
        for items in combinations(sorted(set().union(*sets)), size):
            if (n := count(items)) >= max(listings, share * len(cars), 1):
                want[items] = n, pytest.approx(n / len(cars) / math.prod(count([i]) / len(cars) for i in items))
    assert want and {tuple(r.options): (r.listings, r.lift) for r in got} == want and len(got) == len(want)


def test_bundles_of_no_listings(spark):
    assert market.option_bundles(spark.createDataFrame([], "equipment array<string>"), 0.01, 10).count() == 0


def test_index_compares_cars_with_themselves(spark):
    rnd = random.Random(3)
    months = [dt.date(2024, m, 1) for m in range(1, 9)]
    rows = [(f"car {rnd.randrange(30)}", rnd.choice(months[:6]), rnd.randrange(10_000, 90_000)) for _ in range(90)]
    rows += [("island", months[6], 500), ("island", months[7], 1_000), ("once", months[0], 9_999_999)]
    index = lambda rows: {r.month: r for r in market.same_car_index(spark.createDataFrame(rows, "car string, month date, price long")).collect()}
    got = index(rows)
    cars, seen = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.array([[month == m for m in seen] + [car == c for c in cars] for car, month, _ in rows], dtype=float)
    level = np.linalg.lstsq(design, np.log([r[2] for r in rows]), rcond=None)[0]
    for i, month in enumerate(seen[:6]):
        assert got[month].price_index == pytest.approx(100 * math.exp(level[i] - level[0]))
    assert got[months[6]].price_index is None and got[months[7]].price_index is None  # no car links them to the first month
    for month in seen:
        both = {c for c, m, _ in rows if m == month} & {c for c, m, _ in rows if m != month}
        assert got[month].cars == len(both)
    dearer = index([(c, m, p * 3 if c == "car 4" else p) for c, m, p in rows if c != "once"])
    assert all(dearer[m].price_index == pytest.approx(got[m].price_index) for m in seen[:6])
    assert index([]) == {}


def _page(seq, day, ids):
    ads = {"props": {"pageProps": {"componentProps": {"ads": {"ads": [{"listId": i} for i in ids]}}}}}
    html = f'<script id="__NEXT_DATA__" type="application/json">{json.dumps(ads)}</script>'
    return seq, "u", 1, dt.datetime(2024, 1, 1) + dt.timedelta(days=day), html
