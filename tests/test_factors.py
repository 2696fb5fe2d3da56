"""Price factors against the normal equations, on made-up listings."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from carads.operators.factors import FACTORS, price_factors

SCHEMA = ", ".join(f"{c} string" for c in FACTORS) + ", mileage_raw double, equipment array<string>, price_mad long, label string, listings long"


def values(row):
    found = {(c, v.strip().lower()) for c, v in zip(FACTORS, row) if v is not None}
    mileage, equipment = row[len(FACTORS) : len(FACTORS) + 2]
    if mileage is not None and math.isfinite(mileage):
        found.add(("mileage", str(math.floor(mileage / 20))))
    return found | {("equipment", o) for o in equipment or () if o is not None}


@pytest.mark.parametrize("direct", [4096, 1])
def test_effects_solve_the_equations(spark, direct):
    rnd = random.Random(6)
    pick = lambda *options: rnd.choice(options)
    rows = [(pick("Fiat", " fiat ", "Audi", None), pick("a", "b: c", ""), *[pick("x", "y", None) for _ in FACTORS[2:]], pick(None, math.nan, math.inf, 0.0, 19.9, 120.0, 139.0),
             pick(None, [], ["ABS", "ABS", None], ["abs", "gps:2"]), pick(None, 9_999, 10_000, 55_000, 80_000, 2_000_000, 2_000_001), "x", 1) for _ in range(120)]
    got = {(r.factor, r.value): (r.listings, r.price_ratio) for r in price_factors(spark.createDataFrame(rows, SCHEMA), direct).collect()}
    cars = [(values(r), math.log(r[-3])) for r in rows if r[-3] and 10_000 <= r[-3] <= 2_000_000]
    names = sorted(set().union(*[v for v, _ in cars]))
    x, y = np.array([[n in v for n in names] for v, _ in cars], float), np.array([price for _, price in cars])
    centred = x - x.mean(axis=0)  # the constant has no penalty
    effects = np.linalg.solve(centred.T @ centred + np.eye(len(names)), centred.T @ (y - y.mean()))
    assert got == {n: (int(x[:, i].sum()), pytest.approx(math.exp(effects[i]), rel=1e-5)) for i, n in enumerate(names)}


def test_too_few_prices(spark):
    one = (*["x"] * len(FACTORS), 5.0, ["abs"], 50_000, "x", 1)
    assert price_factors(spark.createDataFrame([], SCHEMA)).collect() == []
    assert {r.price_ratio for r in price_factors(spark.createDataFrame([one], SCHEMA)).collect()} == {1.0}
