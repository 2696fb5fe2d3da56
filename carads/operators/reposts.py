"""Ads for one car whose text, price or mileage was edited, found by record linkage without labels.

Two ads of the same model and year may be one car or two. How much each further
agreement says is learned from the ads themselves: ads of one model and year drawn at random
show how often different cars agree by chance, and expectation maximisation over the
candidates finds how often one car's ads do (the Fellegi-Sunter model).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carads.functions.text import strip_ws
from carads.operators.cars import model_keys
from carads.operators.running import with_previous
from carads.session import reliable_checkpoint

_WORD = r"[\p{L}\p{Nd}]+"
#: Lists of words or options, compared by their smallest hashes, and plain values.
LISTS = ("title", "description", "equipment")
VALUES = ("city", "fuel", "transmission", "fiscal_power")
#: Numbers, and by what share close ones may differ.
NUMBERS = {"price": 0.15, "mileage": 0.1}
EVIDENCE = (*LISTS, *NUMBERS, *VALUES)
#: Hashes kept of each list.
SKETCH = 16
#: Orders in which each ad of a model and year meets the one before it.
ORDERS = (("description", "title"), ("title", "city", "fuel", "fiscal_power"), ("mileage", "city", "fuel", "fiscal_power"))
#: How often one car's ads differ, are close and agree, before any are seen, and how many ads that counts for.
EXPECTED, EXPECTED_WEIGHT = np.array([0.1, 0.2, 0.7]), 10.0


def _sketch(items: Column) -> Column:
    hashes = F.array_sort(F.array_distinct(F.transform(F.array_compact(items), lambda x: F.xxhash64(x))))
    return F.when(F.size(hashes) > 0, F.slice(hashes, 1, SKETCH))


def _ads(listings: DataFrame) -> DataFrame:
    """``model``, the model and year, and ``ad``, what is compared. Ads that lack a part of ``model`` are left out."""
    words = {c: F.regexp_extract_all(F.lower(c), F.lit(_WORD), F.lit(0)) for c in ("title", "description")}
    blank = lambda c: F.nullif(F.lower(strip_ws(F.col(c))), F.lit(""))
    ad = F.struct(F.struct(F.length("listing_id").alias("n"), F.col("listing_id").alias("id")).alias("key"),
                  *[_sketch(words.get(c, F.col(c))).alias(c) for c in LISTS],
                  *[F.when(F.col(c) > 0, F.col(c)).alias(name) for name, c in (("price", "price_mad"), ("mileage", "mileage_raw"))], *[blank(c).alias(c) for c in VALUES])
    model = F.struct("brand_key", "model_key", "year")
    known = model_keys(listings).filter("listing_id != '' and brand_key != '' and model_key != '' and year != ''")
    return reliable_checkpoint(known.select(model.alias("model"), ad.alias("ad")))


def _levels(a: Column, b: Column) -> list[Column]:
    """For each kind of evidence 0 (differs), 1 (close) or 2 (agrees), or NULL where an ad lacks it."""
    def level(name: str) -> Column:
        x, y = a[name], b[name]
        if name in LISTS:
            close = 2 * F.size(F.array_intersect(x, y)) >= F.greatest(F.size(x), F.size(y))
        else:
            close = F.abs(x - y) <= NUMBERS[name] * F.greatest(x, y) if name in NUMBERS else F.lit(False)
        return F.when(x.isNull() | y.isNull(), None).when(x == y, 2).when(close, 1).otherwise(0).alias(name)

    return [level(name) for name in EVIDENCE]


def _counts(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of levels (-1: lacking) and how many pairs have each: 3**4 * 4**5 rows at most."""
    found = pairs.groupBy(*EVIDENCE).count().fillna(-1).toPandas()
    return found[list(EVIDENCE)].to_numpy(dtype=int).reshape(-1, len(EVIDENCE)), found["count"].to_numpy(dtype=float)


def _shares(levels: np.ndarray, weights: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The weighted share of each level in each kind of evidence, ``before`` being counted in."""
    sums = np.stack([(levels == x).T @ weights for x in range(3)], axis=1) + before
    return sums / sums.sum(axis=1, keepdims=True)


def learn_weights(candidates: DataFrame, others: DataFrame, steps: int = 200) -> tuple[float, np.ndarray]:
    """Log odds that a candidate pair is one car, and what each level of each kind of evidence adds.

    Both tables have the columns :data:`EVIDENCE`; ``others`` are pairs drawn at random.
    """
    chance = _shares(*_counts(others), np.ones(3))
    levels, n = _counts(candidates)
    same, share = np.tile(EXPECTED, (len(EVIDENCE), 1)), 0.5
    for _ in range(steps):
        weights = np.log(same / chance)
        odds = np.log(share / (1 - share)) + np.where(levels >= 0, weights[np.arange(len(EVIDENCE)), levels], 0).sum(axis=1)
        belief = n / (1 + np.exp(-odds))
        same = _shares(levels, belief, EXPECTED * EXPECTED_WEIGHT)
        share = (belief.sum() + 1) / (n.sum() + 2)
    return float(np.log(share / (1 - share))), np.log(same / chance)


def edited_reposts(listings: DataFrame, least: float = 0.9) -> DataFrame:
    """``listing_id, original_id, probability, edited`` for each ad that probably offers the car of an earlier ad.

    Of several earlier ads (those with a smaller number) the most probable counts, then the earliest.
    ``edited`` names what differs, and is empty for a plain copy. Ads without brand, model or year
    are left out; other missing values say nothing for or against. Repeated rows count once.

    In each of the :data:`ORDERS` an ad meets only the one before it, so the work grows with
    the number of ads, however many share a model and year. A repost is found if it keeps
    its description, its title or its mileage.
    """
    ads = _ads(listings)
    fields = lambda order: {f"by{i}": F.col("ad")[c] for i, c in enumerate(order)}
    pairs = None
    for order in ORDERS:
        by = fields((*order, "key"))
        met = with_previous(ads.withColumns(by), "ad", "model", list(by)).select("ad", F.col("previous").alias("before")).dropna()
        pairs = met if pairs is None else pairs.unionByName(met)
    later = F.col("ad.key") > F.col("before.key")
    pairs = pairs.filter("ad.key != before.key").select(F.when(later, F.col("ad")).otherwise(F.col("before")).alias("ad"),
                                                        F.when(later, F.col("before")).otherwise(F.col("ad")).alias("before"))
    pairs = pairs.select(F.col("ad.key.id").alias("listing_id"), F.col("before.key").alias("original"), *_levels(F.col("ad"), F.col("before")))
    pairs = reliable_checkpoint(pairs.dropDuplicates(["listing_id", "original"]))

    mixed = ads.select("model", "ad", F.xxhash64("ad.key.id").alias("draw"), F.col("ad.key").alias("key"))
    mixed = with_previous(mixed, "ad", "model", ["draw", "key"]).filter("previous.key != key")
    start, weights = learn_weights(pairs, mixed.select(*_levels(F.col("ad"), F.col("previous"))))

    odds = F.lit(start)
    for name, row in zip(EVIDENCE, weights.tolist()):
        odds = odds + F.coalesce(F.get(F.array(*map(F.lit, row)), F.col(name)), F.lit(0.0))
    edited = F.array_compact(F.array(*[F.when(F.col(name) < 2, F.lit(name)) for name in EVIDENCE]))
    likely = pairs.select("listing_id", "original", (1 / (1 + F.exp(-odds))).alias("probability"), edited.alias("edited"))
    best = F.min_by(F.struct("original", "probability", "edited"), F.struct(-F.col("probability"), "original"))
    found = likely.filter(F.col("probability") >= least).groupBy("listing_id").agg(best.alias("best"))
    return found.select("listing_id", F.col("best.original.id").alias("original_id"), "best.probability", "best.edited")
