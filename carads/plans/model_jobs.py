"""Cleaning and fair-price jobs over the listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carads.operators import pricing
from carads.operators.cleaning import clean_listings as clean
from carads.plans.common import listing_store
from carads.plans.detail_jobs import loaded_listings
from carads.session import new_work_dir, reliable_checkpoint

#: A listing asking less than this share of its fair price is flagged.
UNDERPRICED_SHARE = 0.6


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(listing_store(spark, tables_dir))


class FairPrice:
    """Train the fair-price model on the loaded listings, save it, score every listing."""

    def __init__(self, spark: SparkSession, tables_dir: str, model_path: str | None = None):
        self.spark = spark
        feats = pricing.features(loaded_listings(spark, tables_dir, columns=pricing.COLUMNS))
        self.features = reliable_checkpoint(feats)
        self.model = pricing.train(self.features)
        self.model_path = model_path or new_work_dir(spark, "fair_price_model")
        self.model.write().overwrite().save(self.model_path)

    def predictions(self) -> DataFrame:
        return pricing.predict(self.model, self.features)

    def report(self) -> DataFrame:
        return pricing.held_out_error(self.predictions())


def fair_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the model, write its held-out error beside it, and return the
    predicted fair price of every listing."""
    fp = FairPrice(spark, tables_dir)
    fp.report().write.mode("overwrite").parquet(f"{fp.model_path}_held_out_error")
    return fp.predictions().select("listing_id", "held_out", "predicted_price")


def fair_price_range(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A range around each listing's fair price that holds nine in ten asking prices. The model and a report on
    held-out rows are written as ``model`` and ``report``."""
    base = out_dir or new_work_dir(spark, "fair_price_range")
    feats = reliable_checkpoint(pricing.features(loaded_listings(spark, tables_dir, columns=pricing.COLUMNS)))
    model = pricing.train(feats.filter(~pricing.sets_ranges(F.col("listing_id"))))
    model.write().overwrite().save(f"{base}/model")
    ranged = reliable_checkpoint(pricing.price_ranges(pricing.predict(model, feats).drop("features")))
    pricing.range_report(ranged).write.mode("overwrite").parquet(f"{base}/report")
    return ranged.select("listing_id", "held_out", "low_price", "predicted_price", "high_price")


def underpriced_listings(spark: SparkSession, tables_dir: str, share: float = UNDERPRICED_SHARE) -> DataFrame:
    """Listings asking less than ``share`` of their predicted fair price (positive prices only)."""
    scored = FairPrice(spark, tables_dir).predictions()
    flagged = scored.filter((F.col("asked") > 0) & (F.col("asked") < F.col("predicted_price") * share))
    return flagged.select(
        "listing_id", F.col("brand").alias("brand_key"), F.col("model").alias("model_key"), F.col("model_year").alias("year"),
        F.col("asked").alias("price_mad"), F.round("predicted_price").cast("bigint").alias("fair_price"),
        (F.col("asked") / F.col("predicted_price")).alias("price_ratio"),
    )
