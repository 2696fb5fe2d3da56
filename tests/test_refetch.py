"""Change rates and the visits shared out by them, against likelihoods and gains worked out directly."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from carads.operators.refetch import change_rates, price_readings, share_visits


def test_rates_are_the_likeliest(spark):
    rnd, start = random.Random(5), dt.datetime(2024, 1, 1)
    rows = []
    for url in range(30):
        for _ in range(rnd.randrange(1, 9)):
            rows.append((len(rows), f"u{url}", start + dt.timedelta(hours=rnd.randrange(3_000)), True, rnd.choice([None, 1, 2])))
    gone = start + dt.timedelta(days=300)
    rows += [(1_000, "u0", gone, False, None), (1_001, "never an ad", gone, False, None), (1_002, "u1", rows[-1][2], True, 5), (1_003, "u1", rows[-1][2], True, 6)]
    got = {r.url: r.changes_per_day for r in change_rates(spark.createDataFrame(rows, "seq long, url string, fetched_at timestamp, is_ad boolean, price_mad long")).collect()}
    assert set(got) == {f"u{i}" for i in range(1, 30)}
    for url, rate in got.items():
        ads = sorted((at, seq, price) for seq, u, at, ad, price in rows if u == url and ad)
        pairs = [((b[0] - a[0]).total_seconds() / 86_400, a[2] != b[2]) for a, b in zip(ads, ads[1:]) if b[0] > a[0]] + [(30, True), (30, False)]
        likely = lambda r: sum(math.log(-math.expm1(-r * t)) if changed else -r * t for t, changed in pairs)
        assert likely(rate) >= max(likely(rate * 1.001), likely(rate / 1.001))


@pytest.mark.parametrize("budget", [0.5, 20, 3_000])
def test_no_visit_would_gain_more_elsewhere(spark, budget):
    rnd = random.Random(6)
    rates = [10 ** rnd.uniform(-3, 1.5) for _ in range(200)]
    rows = share_visits(spark.createDataFrame([(str(i), r) for i, r in enumerate(rates)], "url string, changes_per_day double"), budget).collect()
    assert len(rows) == 200 and sum(r.visits_per_day for r in rows) == pytest.approx(budget, rel=1e-5)
    assert sum(r.visits_per_day for r in rows) <= budget * (1 + 1e-12)
    gain = lambda r, v: (1 - (1 + r / v) * math.exp(-r / v)) / r if v else 1 / r  # of the next visit
    least = min(gain(r.changes_per_day, r.visits_per_day) for r in rows if r.visits_per_day)
    assert all(gain(r.changes_per_day, r.visits_per_day) <= least * 1.0001 for r in rows)


def test_no_pages_no_visits(spark):
    empty = spark.createDataFrame([], "url string, changes_per_day double")
    assert share_visits(empty, 10).count() == 0


def test_readings_are_pages_with_valid_payloads(spark):
    """Made-up pages: an ad, the same page again, a removed ad, broken JSON, no payload and a failed fetch."""
    page = lambda ad: json.dumps({"props": {"pageProps": {"apolloState": {"ROOT_QUERY": {"getPublishedAd": {"ad": ad}}}}}})
    ad = page({"listId": 8, "price": {"withoutCurrency": 500}})
    html = [f'<script id="__NEXT_DATA__">{payload}</script>' for payload in (ad, ad, page(None), ad + "]")] + ["<p>", None]
    rows = [(max(seq, 1), "u", None, dt.datetime(2024, 1, 1), text) for seq, text in enumerate(html)]
    got = price_readings(spark.createDataFrame(rows, "seq long, url string, search_page int, fetched_at timestamp, html string"))
    assert sorted((r.seq, r.is_ad, r.price_mad) for r in got.select("seq", "is_ad", F.col("price_mad")).collect()) == [(1, True, 500), (2, False, None)]
