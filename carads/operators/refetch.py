"""When to fetch known pages again: change rates from uneven visits, and a budget shared out by them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carads.operators.detail import detail_columns, locate_in_parsed
from carads.operators.merge import once_per_key
from carads.operators.pages import is_valid_json, search_array, with_page_json
from carads.operators.running import with_previous
from carads.session import reliable_checkpoint

#: Every page counts as if it had also been seen once changed and once unchanged after so many days.
USUAL_DAYS = 30.0
#: Values of the common gain that are tried in one pass over the pages, and passes.
TRIED, PASSES = 16, 10


def price_readings(pages: DataFrame) -> DataFrame:
    """``seq, url, fetched_at, is_ad, price_mad`` for every page, counted once, whose payload is valid JSON."""
    parsed = with_page_json(pages.select("seq", "url", "fetched_at", "html")).withColumn("is_search", search_array(F.col("doc")).isNotNull())
    found = locate_in_parsed(parsed, ["seq", "url", "fetched_at", "payload", "is_search"], keep_misses=True)
    is_ad = F.col("a").isNotNull()
    valid = F.when(is_ad | F.col("is_search"), True).otherwise(is_valid_json(F.col("payload")))
    price = detail_columns(F.col("a"), F.col("entities"))["price_mad"]
    return once_per_key(found.filter(valid).select("seq", "url", "fetched_at", is_ad.alias("is_ad"), price.alias("price_mad")), ["seq"])


def change_rates(readings: DataFrame) -> DataFrame:
    """``url, changes_per_day`` for every URL whose last reading is an ad.

    The rate is the one that makes what was seen likeliest: whether the price had changed between a reading
    and the next, however far apart. Two made-up pairs keep rates finite and positive.
    """
    readings = reliable_checkpoint(readings)
    current = readings.groupBy("url").agg(F.max_by("is_ad", F.struct("fetched_at", "seq")).alias("is_ad")).filter("is_ad").select("url")
    ads = readings.filter("is_ad").withColumn("reading", F.struct("fetched_at", "price_mad"))
    pairs = with_previous(ads, "reading", "url", ["fetched_at", "seq"])
    days = (F.unix_micros("fetched_at") - F.unix_micros("previous.fetched_at")) / 86_400_000_000
    pairs = pairs.select("url", days.alias("days"), (~F.col("price_mad").eqNullSafe(F.col("previous.price_mad"))).alias("changed")).filter("days > 0")
    seen = pairs.groupBy("url").agg(F.sum(F.when(~F.col("changed"), F.col("days"))).alias("unchanged"),
                                    F.collect_list(F.when(F.col("changed"), F.col("days"))).alias("changed"))
    return current.join(seen, "url", "left").mapInPandas(_likeliest, "url string, changes_per_day double")


def _likeliest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            changed = [np.append(days if days is not None else [], USUAL_DAYS) for days in batch["changed"]]
            starts = np.cumsum([0, *map(len, changed[:-1])])
            unchanged = batch["unchanged"].fillna(0).to_numpy(dtype=float) + USUAL_DAYS
            yield pd.DataFrame({"url": batch["url"], "changes_per_day": _rates(np.concatenate(changed), starts, unchanged)})


def _rates(changed: np.ndarray, starts: np.ndarray, unchanged: np.ndarray) -> np.ndarray:
    """Where the likelihood's slope, the sum of t / (exp(r t) - 1) less the unchanged days, is 0."""
    sizes = np.diff(np.append(starts, len(changed)))
    # Each term is below 1 / r, and above 1 / r - t.
    high = sizes / unchanged
    low = sizes / (unchanged + np.add.reduceat(changed, starts))
    for _ in range(100):
        middle = (low + high) / 2
        with np.errstate(over="ignore"):
            steep = np.add.reduceat(changed / np.expm1(np.repeat(middle, sizes) * changed), starts) > unchanged
        low, high = np.where(steep, middle, low), np.where(steep, high, middle)
    return (low + high) / 2


def share_visits(rates: DataFrame, budget: float) -> DataFrame:
    """``rates`` (``url, changes_per_day``) with ``visits_per_day``, which add up to ``budget`` and keep the most pages fresh.

    A page that changes ``r`` times and is visited ``v`` times a day is fresh for the share (v / r)(1 - exp(-r / v)) of the
    time. At the best split, one more visit gains equally much for every page; pages that change so often that no
    visit gains as much get none. That common gain is found by narrowing its range, with sums over all pages.
    """
    rates = reliable_checkpoint(rates)
    least, pages = rates.agg(F.min("changes_per_day"), F.count(F.lit(1))).first()
    if not pages or budget <= 0:
        return rates.withColumn("visits_per_day", F.lit(0.0))
    low, high = np.log(1e-12 / least), np.log(1 / least)  # a higher gain means fewer visits, none at the end
    for _ in range(PASSES):
        gains = np.linspace(low, high, TRIED + 2)
        sums = rates.mapInPandas(lambda batches, gains=gains: _sums(batches, gains), "at int, visits double")
        sums = {r["at"]: r["visits"] for r in sums.groupBy("at").agg(F.sum("visits").alias("visits")).collect()}  # one row per gain
        at = next(i for i in range(len(gains)) if i == len(gains) - 1 or sums[i] <= budget)
        low, high = gains[max(at - 1, 0)], gains[at]
    schema = "url string, changes_per_day double, visits_per_day double"
    return rates.mapInPandas(lambda batches: (batch.assign(visits_per_day=visits(batch["changes_per_day"].to_numpy(), np.exp(high)))
                                              for batch in batches), schema)


def _sums(batches: Iterator[pd.DataFrame], gains: np.ndarray) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rates = batch["changes_per_day"].to_numpy()
        yield pd.DataFrame({"at": range(len(gains)), "visits": [visits(rates, np.exp(gain)).sum() for gain in gains]})


#: x and the gain 1 - (1 + x) exp(-x), from which the other way is looked up.
_X = np.geomspace(1e-3, 50, 20_000)
_GAIN = -np.expm1(-_X) - _X * np.exp(-_X)


def visits(rates: np.ndarray, gain: float) -> np.ndarray:
    """Visits a day at which one more gains ``gain`` days of freshness a day: r / x with 1 - (1 + x) exp(-x) = gain r."""
    wanted = np.minimum(gain * rates, 1 - 1e-12)
    x = np.where(wanted < _GAIN[0], np.sqrt(2 * wanted), np.interp(wanted, _GAIN, _X))
    for _ in range(4):  # Newton's method
        x = np.maximum(x - (-np.expm1(-x) - x * np.exp(-x) - wanted) / (x * np.exp(-x)), x / 2)
    return np.where(gain * rates < 1, rates / x, 0.0)
