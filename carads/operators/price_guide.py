"""A price table by car model, year and mileage that an app can look up without running a model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carads.operators.factors import PRICES

#: Mileages with a price: 0, 20,000 and so on.
STEP_KM, MOST_KM = 20_000, 400_000
#: Years beyond these are priced like them.
YEARS = (1980, 2035)
#: What the price must do with each of the numbers.
SIGNS = {"decades": 1, "mileage": -1}
MODEL = ["brand_key", "model_key"]


def _year() -> Column:
    """``year`` as a number if it is four ASCII digits."""
    return F.when(F.rlike("year", F.lit(r"\A[0-9]{4}\z")), F.col("year").cast("int"))


def _features(cars: DataFrame) -> DataFrame:
    """Adds ``names`` of the car's brand and model, its year in ``decades`` and ``mileage`` in 100,000 km."""
    brand = F.to_json(F.struct("brand_key"))
    names = F.array(F.lit("any"), brand, F.to_json(F.struct(*MODEL)))
    decades = (F.least(F.greatest("year", F.lit(YEARS[0])), F.lit(YEARS[1])) - 2000) / 10
    return cars.withColumns({"names": names, "decades": decades, "mileage": F.least(F.greatest("mileage_km", F.lit(0)), F.lit(MOST_KM)) / 100_000})


def train(listings: DataFrame) -> PipelineModel | None:
    """Prices that fall by a fixed share for each km and rise by one for each year, at a level of each brand and model.

    ``listings`` has ``brand_key, model_key, year, mileage_km, price_mad``; only rows with a year, a mileage and a
    price in :data:`~carads.operators.factors.PRICES` count, and without any there is no model. A number
    that would move prices the wrong way, as a few odd rows can make it, is left out.
    """
    usable = listings.withColumn("year", _year()).filter(F.col("price_mad").between(*PRICES) & F.col("year").isNotNull() & (F.abs("mileage_km") < float("inf")))
    cars = _features(usable).withColumn("label", F.log(F.col("price_mad").cast("double")))
    n, numbers = cars.count(), list(SIGNS)
    while n:
        model = Pipeline(stages=[
            CountVectorizer(inputCol="names", outputCol="levels", binary=True, vocabSize=2**31 - 1),
            VectorAssembler(inputCols=[*numbers, "levels"], outputCol="features"),
            LinearRegression(regParam=1 / n, standardization=False, predictionCol="log_price")]).fit(cars)
        right = [name for name, slope in zip(numbers, model.stages[-1].coefficients) if slope * SIGNS[name] >= 0]
        if right == numbers:
            return model
        numbers = right
    return None


def price_guide(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """``brand_key, model_key, year, mileage_km, price`` for every model of ``listings`` with a year of four digits.

    Its years go from the first to the last one listed. Prices never rise with mileage nor fall with a later year.
    """
    known = listings.filter("brand_key != '' and model_key != ''").groupBy(*MODEL).agg(F.min(_year()).alias("first"), F.max(_year()).alias("last"))
    years = known.dropna(subset=["first"]).select(*MODEL, F.explode(F.sequence("first", "last")).alias("year"))
    grid = years.withColumn("mileage_km", F.explode(F.sequence(F.lit(0), F.lit(MOST_KM), F.lit(STEP_KM))))
    return model.transform(_features(grid)).select(*MODEL, "year", "mileage_km", F.exp("log_price").alias("price"))


def guide_error(guide: DataFrame, held_out: DataFrame, trained: DataFrame) -> DataFrame:
    """One row: ``n`` held-out cars in the guide, the median relative ``error`` of its prices, and the ``baseline`` of one price for all."""
    usual = trained.agg(F.median("price_mad").alias("usual"))  # one row
    nearest = F.least(F.greatest(F.ceil(F.col("mileage_km") / STEP_KM - 0.5), F.lit(0)) * STEP_KM, F.lit(MOST_KM)).cast("int")
    cars = held_out.filter(F.col("price_mad").between(*PRICES) & F.col("mileage_km").isNotNull())
    cars = cars.select(*MODEL, _year().alias("year"), nearest.alias("mileage_km"), "price_mad").join(guide, [*MODEL, "year", "mileage_km"])
    off = lambda price: F.median(F.abs(F.col(price) - F.col("price_mad")) / F.col("price_mad"))
    return cars.crossJoin(F.broadcast(usual)).agg(F.count(F.lit(1)).alias("n"), off("price").alias("error"), off("usual").alias("baseline"))
