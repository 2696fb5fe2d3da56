"""A fair-price model learned from listing attributes with Spark MLlib.

A linear model predicts the logarithm of the asking price from the cleaned attributes
(brand, model, year, kilometres, fuel, gearbox, condition, ...), so each attribute acts as
a multiplicative factor. Text attributes are hashed to a fixed number of features, so no
vocabulary is gathered and the normal equations, of a fixed size, are solved after one pass.
Numbers and prices enter through bounded transforms, so no value moves a prediction without limit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carads.operators.cars import label_titles
from carads.operators.cleaning import clean_listings

CATEGORICAL = ["brand_key", "model_key", "fuel", "transmission", "condition", "origin", "city", "seller_type", "first_owner", "is_premium"]
#: Bounds between which a number can move a prediction.
BOUNDS = {"year": (1980, 2030), "log_km": (0, 14), "doors": (0, 10), "fiscal_power_cv": (0, 60), "n_photos": (0, 50), "n_options": (0, 50),
          "seller_active_ads": (0, 1000)}
HASHED_FEATURES = 1 << 11
#: Prices are learned as the logarithm of their ratio to this one ...
USUAL_PRICE_MAD = 100_000
#: ... which counts up to this size, so placeholder prices (1, 99999999) hardly pull the fit.
FARTHEST = 4.0
#: Rows from which a model of car has a price range of its own.
OWN_RANGE = 100
#: What the features are made of.
COLUMNS = ["brand", "model", "year", "mileage_raw", "price_mad", "fuel", "transmission", "doors", "fiscal_power", "condition", "origin", "first_owner",
           "city", "seller_type", "seller_active_ads", "is_premium", "n_photos", "equipment"]


def is_held_out(listing_id) -> Column:
    """Held-out rows: the hex SHA-256 of the id starts with 0 or 1 (about one in eight)."""
    return F.substring(F.sha2(listing_id, 256), 1, 1).isin("0", "1")


def _bounded(name: str) -> list[Column]:
    """A number scaled to 0..1 within its bounds (the middle when unknown), and whether it is unknown."""
    low, high = BOUNDS[name]
    scaled = (F.greatest(F.lit(low), F.least(F.lit(high), F.col(name))).cast("double") - low) / (high - low)
    return [F.when(F.col(name).isNull(), 0.5).otherwise(scaled).alias(name), F.col(name).isNull().cast("double").alias(f"no_{name}")]


def features(listings: DataFrame) -> DataFrame:
    """Per listing: its id, brand, model and price, the hold-out flag, the label and the model's features."""
    clean = clean_listings(listings).withColumn("log_km", F.log1p(F.greatest("mileage_km", F.lit(0))))
    ratio = F.log(F.col("price_mad") / USUAL_PRICE_MAD)
    return clean.select("listing_id", F.col("brand_key").alias("brand"), F.col("model_key").alias("model"), F.col("year").alias("model_year"),
                        F.col("price_mad").alias("asked"), is_held_out(F.col("listing_id")).alias("held_out"),
                        F.when(F.col("price_mad") > 0, F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), ratio))).alias("label"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("?")).alias(c) for c in CATEGORICAL],
                        *[c for name in BOUNDS for c in _bounded(name)])


def pipeline(reg: float = 0.001) -> Pipeline:
    numbers = [c for name in BOUNDS for c in (name, f"no_{name}")]
    hashed = FeatureHasher(inputCols=CATEGORICAL + numbers, outputCol="features", numFeatures=HASHED_FEATURES)
    linear = LinearRegression(labelCol="label", featuresCol="features", regParam=reg, solver="normal")
    return Pipeline(stages=[hashed, linear])


def train(feats: DataFrame) -> PipelineModel:
    """Fit on every row that is not held out and has a positive price."""
    return pipeline().fit(feats.filter(~F.col("held_out") & (F.col("asked") > 0)))


def predict(model: PipelineModel, feats: DataFrame) -> DataFrame:
    """``feats`` with ``predicted_price``, a positive double."""
    return model.transform(feats).withColumn("predicted_price", F.exp("prediction") * USUAL_PRICE_MAD)


def held_out_error(scored: DataFrame, low: int = 10_000, high: int = 2_000_000) -> DataFrame:
    """Median relative error on held-out rows priced ``low..high``, beside that of
    predicting the median training price for every row."""
    base = scored.filter(~F.col("held_out") & (F.col("asked") > 0)).agg(F.percentile_approx("asked", 0.5, 10000).alias("median_price"))
    held = scored.filter(F.col("held_out") & F.col("asked").between(low, high)).crossJoin(F.broadcast(base))
    return held.agg(
        F.count(F.lit(1)).alias("n"),
        F.median(F.abs(F.col("predicted_price") - F.col("asked")) / F.col("asked")).alias("model_mape"),
        F.median(F.abs(F.col("median_price") - F.col("asked")) / F.col("asked")).alias("baseline_mape"),
    )


def sets_ranges(listing_id) -> Column:
    """Rows kept from training to measure how far prices stray from predictions: about a third of those not held out."""
    return ~is_held_out(listing_id) & F.substring(F.sha2(listing_id, 256), 2, 1).isin(*"01234")


def price_ranges(scored: DataFrame, covered: float = 0.9) -> DataFrame:
    """``scored`` (see :func:`predict`) with ``low_price`` and ``high_price``, which hold the share ``covered`` of asking prices.

    The range is the narrowest one, relative to the prediction, that holds this share of the rows of
    :func:`sets_ranges`, which the model has not seen (split conformal prediction). Models of car with
    :data:`OWN_RANGE` such rows have ranges of their own. Without any such row a range is its prediction.
    """
    ratio = F.log(F.col("asked") / F.col("predicted_price"))
    rows = scored.filter(sets_ranges(F.col("listing_id")) & (F.col("asked") > 0)).select("brand", "model", ratio.alias("ratio"))
    # Ranges that leave out more on one side and less on the other.
    left_out = [i * (1 - covered) / 10 for i in range(11)]
    ends = [*left_out, *(min(p + covered, 1.0) for p in left_out)]
    points = F.percentile_approx("ratio", ends, 10_000)
    spans = F.transform(F.sequence(F.lit(0), F.lit(10)), lambda i: F.struct(
        (F.get("points", i + 11) - F.get("points", i)).alias("width"), F.get("points", i).alias("low"), F.get("points", i + 11).alias("high")))
    narrowest = F.array_min(spans)
    usual = rows.agg(points.alias("points")).select(narrowest.alias("usual"))  # one row
    own = rows.groupBy("brand", "model").agg(F.count(F.lit(1)).alias("n"), points.alias("points")).filter(F.col("n") >= OWN_RANGE)
    own = own.select(F.col("brand").alias("b"), F.col("model").alias("m"), narrowest.alias("own"))
    found = scored.crossJoin(F.broadcast(usual)).join(own, F.col("brand").eqNullSafe(F.col("b")) & F.col("model").eqNullSafe(F.col("m")), "left")
    span = F.coalesce("own", "usual")
    low, high = F.least(F.coalesce(span["low"], F.lit(0.0)), F.lit(0.0)), F.greatest(F.coalesce(span["high"], F.lit(0.0)), F.lit(0.0))
    return found.select(*scored.columns, (F.col("predicted_price") * F.exp(low)).alias("low_price"), (F.col("predicted_price") * F.exp(high)).alias("high_price"))


def range_report(ranged: DataFrame, low: int = 10_000, high: int = 2_000_000) -> DataFrame:
    """Held-out rows with a price, the share of them within their range, and the median width relative to prices ``low..high``."""
    width = (F.col("high_price") - F.col("low_price")) / F.col("asked")
    return ranged.filter(F.col("held_out") & (F.col("asked") > 0)).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("asked").between(F.col("low_price"), F.col("high_price")).cast("double")).alias("covered"),
        F.median(F.when(F.col("asked").between(low, high), width)).alias("median_width"))


#: What search pages tell about a car, beside brand and model.
SHOWN = ["title", "price_mad", "year", "fuel", "transmission", "city", "seller_type", "is_premium", "n_photos"]


def shown_features(listings: DataFrame) -> DataFrame:
    """:func:`features` of listings known only by ``listing_id, brand, model, mileage_raw`` and :data:`SHOWN`."""
    unknown = {c: "string" for c in ("condition", "origin", "first_owner", "doors", "fiscal_power")}
    unknown |= {"seller_active_ads": "bigint", "equipment": "array<string>"}
    shown = listings.select("listing_id", "brand", "model", "mileage_raw", *SHOWN)
    return features(shown.withColumns({c: F.lit(None).cast(kind) for c, kind in unknown.items()}))


def train_for_search(listings: DataFrame) -> PipelineModel | None:
    """A model that prices search results, fitted on every priced row of a listings table; None without any."""
    feats = shown_features(listings).filter("asked > 0")
    return None if feats.isEmpty() else pipeline().fit(feats)


def price_search_rows(model: PipelineModel | None, rows: DataFrame, models: DataFrame) -> DataFrame:
    """Search ``rows``, one per ``listing_id``, with ``predicted_price``; ``models`` are the brands and models a title may name."""
    if model is None:
        return rows.withColumn("predicted_price", F.lit(None).cast("double"))
    labels = label_titles(rows, models).withColumnsRenamed({"brand_key": "brand", "model_key": "model"})
    shown = rows.join(labels, "listing_id").withColumn("mileage_raw", F.col("mileage_km") / 1000)
    return rows.join(predict(model, shown_features(shown)).select("listing_id", "predicted_price"), "listing_id")
