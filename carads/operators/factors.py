"""What each attribute of a car does to its asking price, all else equal."""

from __future__ import annotations

import math

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carads.functions.text import strip_ws
from carads.session import reliable_checkpoint

FACTORS = ("brand", "model", "year", "fuel", "transmission", "doors", "fiscal_power", "condition", "origin", "first_owner", "city", "seller_type")
#: Asking prices that are taken for real.
PRICES = (10_000, 2_000_000)
#: Width of a mileage class, in thousands of km.
MILEAGE_CLASS = 20
#: Up to so many values, the equations are solved directly; beyond, by repeated passes over the cars.
DIRECT = 4096


def price_factors(listings: DataFrame, direct: int = DIRECT) -> DataFrame:
    """``factor, value, listings, price_ratio``: a ratio of 1.1 means a tenth dearer than without this value.

    Factors are the columns :data:`FACTORS` (trimmed, in lower case), the class of ``mileage_raw`` and every
    ``equipment`` option. The logarithm of the price is a constant plus the effects of the car's
    values, fitted by least squares with a penalty of the effects' squares (ridge regression),
    so values that always come together share their effect. A missing value has no
    effect. Listings without a price in :data:`PRICES` are left out; without any there are no rows.
    """
    value = lambda name, text: F.concat(F.lit(f"{name}:"), text)
    mileage = F.when(F.abs("mileage_raw") < math.inf, F.floor(F.col("mileage_raw") / MILEAGE_CLASS)).cast("string")
    options = F.transform(F.array_distinct(F.array_compact("equipment")), lambda option: value("equipment", option))
    single = F.array(*[value(c, F.lower(strip_ws(F.col(c).cast("string")))) for c in FACTORS], value("mileage", mileage))
    values = F.array_compact(F.concat(single, F.coalesce(options, F.array().cast("array<string>"))))
    cars = listings.filter(F.col("price_mad").between(*PRICES)).select(F.log(F.col("price_mad").cast("double")).alias("label"), values.alias("values"))
    cars = reliable_checkpoint(cars)
    counts = cars.select(F.explode("values").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("listings"))

    found = []
    if not counts.isEmpty():
        words = CountVectorizer(inputCol="values", outputCol="features", binary=True, vocabSize=2**31 - 1).fit(cars)
        solver = "normal" if len(words.vocabulary) <= direct else "l-bfgs"
        # Each solver divides the penalty by its own estimate of the labels' deviation, and the squares by the number of cars.
        spread = F.stddev_pop("label") if solver == "normal" else F.stddev_samp("label")
        n, deviation = cars.agg(F.count(F.lit(1)), spread).first()
        model = LinearRegression(regParam=(deviation or 0.0) / n, standardization=False, solver=solver, tol=1e-12, maxIter=1_000).fit(words.transform(cars))
        found = list(zip(words.vocabulary, map(float, model.coefficients)))
    effects = cars.sparkSession.createDataFrame(found, "name string, effect double")
    split = F.instr("name", ":")
    return counts.join(effects, "name").select(
        F.substring("name", F.lit(1), split - 1).alias("factor"), F.substring("name", split + 1, F.length("name")).alias("value"),
        "listings", F.exp("effect").alias("price_ratio"))
