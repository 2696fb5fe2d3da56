"""What many listings together tell about the market: selling speed, price index, price totals, option bundles."""

from __future__ import annotations

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MODEL = ["brand_key", "model_key"]


def on_sale_curve(listings: DataFrame) -> DataFrame:
    """``brand_key, model_key, day, at_risk, gone, on_sale_share``: how many of a model's cars are still on sale after so many days.

    ``listings`` has ``brand_key, model_key``, ``days`` on the market and ``gone``. A car that is still on
    sale has lasted at least its days, so it counts among those at risk until then and is never
    taken for sold (the Kaplan-Meier estimate). There is one row for each day on which a car went.
    """
    days = listings.groupBy(*MODEL, F.col("days").cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("listings"), F.count_if("gone").alias("gone"))
    by_day = Window.partitionBy(*MODEL).orderBy("day")  # at most one row for each day of the crawl
    at_risk = F.sum("listings").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    days = days.withColumn("at_risk", at_risk).filter("gone > 0")
    share = F.product(1 - F.col("gone") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return days.select(*MODEL, "day", "at_risk", "gone", share.alias("on_sale_share"))


def price_subtotals(listings: DataFrame, by: list[str], accuracy: int = 10_000) -> DataFrame:
    """``grouped_by``, the columns ``by``, ``listings, p10, p50, p90``: supply and prices for every combination of the columns.

    Totals have NULL in the columns they sum over; ``grouped_by`` names the others, so a total is told
    from a group of NULL values. Quantiles come from sketches that are merged across tasks.
    """
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in by])
    prices = F.percentile_approx("price_mad", [0.1, 0.5, 0.9], accuracy)
    found = listings.cube(*by).agg(names.alias("grouped_by"), F.count(F.lit(1)).alias("listings"), prices.alias("p"))
    return found.select("grouped_by", *by, "listings", *[F.get("p", F.lit(i)).alias(f"p{q}") for i, q in enumerate((10, 50, 90))])


def option_bundles(listings: DataFrame, min_share: float, min_listings: int) -> DataFrame:
    """``options, listings, lift`` for every set of two or more ``equipment`` options that enough listings have together.

    ``lift`` compares how many have the set with how many would if options were independent. A NULL
    ``equipment`` has no options, and repeated and NULL ones do not count. An empty table gives no sets.
    """
    options = F.coalesce(F.array_distinct(F.array_compact("equipment")), F.array().cast("array<string>"))
    cars = listings.select(options.alias("items"))
    total = cars.count()
    least = max(min_listings, int(np.ceil(round(min_share * total, 6))), 1)
    sets = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(total, 1))).fit(cars).freqItemsets.filter(F.col("freq") >= least)
    single = sets.filter(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("option"), (F.col("freq") / total).alias("share"))
    sets = sets.filter(F.size("items") > 1).select(F.array_sort("items").alias("options"), F.col("freq").alias("listings"))
    shares = sets.select("options", "listings", F.explode("options").alias("option")).join(single, "option")
    return shares.groupBy("options", "listings").agg((F.col("listings") / total / F.product("share")).alias("lift"))


def same_car_index(prices: DataFrame) -> DataFrame:
    """``month, price_index, cars`` from ``car, month, price``: the price level of every month, the first being 100.

    Every month and every car has a level, and the levels that fit the logarithms of all prices best
    make the index: cars are only compared with themselves. ``cars`` counts those with prices in another
    month too. The index is NULL for months that no chain of such cars links to the first one.
    """
    log = F.log(F.col("price").cast("double"))
    cells = prices.groupBy("car", "month").agg(F.count(F.lit(1)).alias("n"), F.sum(log).alias("s"))
    cars = cells.groupBy("car").agg(F.sum("n").alias("total"), (F.sum("s") / F.sum("n")).alias("mean"), F.collect_list(F.struct("month", "n", "s")).alias("cells"))
    rows = cars.select("total", "mean", "cells", F.inline("cells"))
    # Without the cars' levels, what is left are equations between months: few, however many cars there are.
    sums = rows.groupBy("month").agg(F.sum("n").alias("n"), F.sum(F.col("s") - F.col("n") * F.col("mean")).alias("s"),
                                     F.count_if(F.size("cells") > 1).alias("cars")).orderBy("month").toPandas()
    pairs = rows.select("month", "n", "total", F.explode("cells").alias("other")).groupBy("month", F.col("other.month").alias("other")).agg(
        F.sum(F.col("n") * F.col("other.n") / F.col("total")).alias("w")).toPandas()
    at = {month: i for i, month in enumerate(sums["month"])}
    matrix = np.diag(sums["n"].to_numpy(dtype=float))
    np.subtract.at(matrix, (pairs["month"].map(at).to_numpy(dtype=int), pairs["other"].map(at).to_numpy(dtype=int)), pairs["w"].to_numpy(dtype=float))
    linked = np.arange(len(at)) == 0
    for _ in at:
        linked |= (np.abs(matrix[linked]) > 1e-9).any(axis=0)
    later = np.flatnonzero(linked)[1:]
    level = np.zeros(len(at))
    level[later] = np.linalg.solve(matrix[np.ix_(later, later)], sums["s"].to_numpy(dtype=float)[later])
    found = [(month, float(100 * np.exp(x)) if known else None, int(n)) for month, x, known, n in zip(at, level, linked, sums["cars"])]
    return prices.sparkSession.createDataFrame(found, "month date, price_index double, cars bigint")
