"""Which car a listing is about: its model named in a title, ads of one car, and similar ads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carads.functions.text import strip_ws
from carads.operators.running import running_sum
from carads.session import reliable_checkpoint

_WORD = r"[\p{L}\p{Nd}]+"
#: Positions that are compared in one task; more positions make more tasks.
PLACES = 10_000


def model_keys(listings: DataFrame) -> DataFrame:
    """``listings`` with ``brand_key`` and ``model_key``: brand and model trimmed and lower-cased."""
    return listings.withColumns({f"{c}_key": F.lower(strip_ws(F.col(c))) for c in ("brand", "model")})


def known_models(listings: DataFrame) -> DataFrame:
    """The distinct ``brand_key, model_key`` pairs of ``listings``, neither NULL nor empty."""
    return model_keys(listings).filter("brand_key != '' and model_key != ''").select("brand_key", "model_key").distinct()


def _occurs(key: str) -> Column:
    # Keys are in lower case, so none can hold the \E that ends the quotation.
    return F.rlike("title", F.concat(F.lit(r"(?<![\p{L}\p{Nd}])\Q"), F.col(key), F.lit(r"\E(?![\p{L}\p{Nd}])")))


def label_titles(listings: DataFrame, models: DataFrame) -> DataFrame:
    """``listing_id, brand_key, model_key`` per listing: the known model that its ``title`` names.

    Brand and model must both stand in the title, in any order, as whole words. The longest
    model wins, then the longest brand, then the first in code-point order; without any, both
    are NULL. Titles meet only the models whose first word they hold.
    """
    pairs = models.select("brand_key", "model_key", F.regexp_extract("model_key", _WORD, 0).alias("first_word"))
    title = F.lower("title")
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all(title, F.lit(_WORD), F.lit(0))))
    words = listings.select("listing_id", title.alias("title"), F.explode_outer(words).alias("word"))
    fits = (F.col("word") == F.col("first_word")) & _occurs("brand_key") & _occurs("model_key")
    order = F.struct(-F.char_length("model_key"), -F.char_length("brand_key"), "brand_key", "model_key")
    best = F.min_by(F.struct("brand_key", "model_key"), F.when(F.col("model_key").isNotNull(), order))
    return words.join(pairs, fits, "left").groupBy("listing_id").agg(best.alias("best")).select("listing_id", "best.*")


def with_car_id(listings: DataFrame) -> DataFrame:
    """``listings`` with ``car_id``, the smallest ``listing_id`` among ads of the same car.

    Ads are of one car when title, brand, model, year, mileage and city agree, white space and
    case aside; an ad that lacks any of these stands alone.
    """
    mileage = F.when(F.col("mileage_raw") == 0, 0.0).otherwise(F.col("mileage_raw"))  # -0.0 is 0, too
    parts = [*[F.lower(strip_ws(F.col(c))) for c in ("title", "brand", "model")], F.col("year"), mileage, F.col("city")]
    # Incomplete ads are keyed by their own id, so they don't pile up under one empty key.
    own = F.when(F.concat_ws("", *[F.when(p.isNull(), "?") for p in parts]) != "", F.col("listing_id"))
    car = F.when(own.isNull(), F.struct(*[p.alias(f"part{i}") for i, p in enumerate(parts)]))
    marked = listings.withColumn("fingerprint", F.sha2(F.to_json(F.struct(car.alias("car"), own.alias("own"))), 256))
    cars = marked.groupBy("fingerprint").agg(F.min("listing_id").alias("car_id"))
    return marked.join(cars, "fingerprint").drop("fingerprint")


def comparable_listings(listings: DataFrame, k: int = 10, places: int = PLACES) -> DataFrame:
    """The ``k`` priced ads nearest in mileage to each listing, of the same brand, model and year.

    Returns ``listing_id, rank, comparable_id, mileage_gap, comparable_price``, nearest first, ties
    by identifier. Ads of the listing's own car are left out, as are listings without
    brand, model, year or a finite mileage.

    Every mileage of every model gets a place in one global order, and the nearest offers are
    looked up among the ``k`` places on either side. Each place offers only as many ads
    as can be among anyone's nearest, so no popular model is compared pair by pair.
    """
    place = ["brand_key", "model_key", "year", "mileage_raw"]
    usable = F.col("mileage_raw").between(-1.7976931348623157e308, 1.7976931348623157e308)
    cars = with_car_id(model_keys(listings)).dropna(subset=place).filter(usable)
    cars = reliable_checkpoint(cars.select("listing_id", "car_id", "price_mad", *place))

    # Leaving out one car takes away k ads at most, so k others are among the first 2 k.
    ads = cars.filter("price_mad is not null")
    for keys, most in (([*place, "car_id"], k), (place, 2 * k)):
        nth = F.row_number().over(Window.partitionBy(*keys).orderBy("listing_id"))
        ads = ads.withColumn("nth", nth).filter(F.col("nth") <= most).drop("nth")
    ads = ads.groupBy(*place).agg(F.collect_list(F.struct("listing_id", "car_id", "price_mad")).alias("ads"))
    spots = cars.select(*place).distinct().join(ads, place, "left").withColumn("offers", F.col("ads").isNotNull().cast("long"))
    spots = reliable_checkpoint(running_sum(spots, "offers", place, out="at"))

    # Place 0 stands for listings before the first offer of all.
    start = spots.limit(1).select(F.lit(0).cast("long").alias("at"), *place, F.lit(None).cast(spots.schema["ads"].dataType).alias("ads"))
    offers = spots.filter("offers = 1").select("at", *place, "ads").unionByName(start)
    block = lambda shift: F.floor((F.col("at") + shift) / places)
    offers = offers.withColumn("block", F.explode(F.array_distinct(F.array(block(-k), block(0), block(k)))))
    near = Window.partitionBy("block").orderBy("at").rangeBetween(-k, k)
    around = offers.withColumn("around", F.collect_list(F.struct(*place, "ads")).over(near)).filter(F.col("block") == block(0))

    found = cars.join(spots.select("at", *place).join(around.select("at", "around"), "at"), place)
    same = F.filter("around", lambda p: (p.brand_key == F.col("brand_key")) & (p.model_key == F.col("model_key")) & (p.year == F.col("year")))
    near = F.flatten(F.transform(same, lambda p: F.transform(F.coalesce(p.ads, F.array()), lambda ad: F.struct(
        F.abs(p.mileage_raw - F.col("mileage_raw")).alias("gap"), ad.listing_id.alias("id"), ad.price_mad.alias("price"), ad.car_id.alias("car")))))
    near = F.slice(F.array_sort(F.filter(near, lambda ad: ad.car != F.col("car_id"))), 1, k)
    found = found.select("listing_id", F.posexplode(near).alias("rank", "ad"))
    return found.select("listing_id", (F.col("rank") + 1).alias("rank"), F.col("ad.id").alias("comparable_id"),
                        F.col("ad.gap").alias("mileage_gap"), F.col("ad.price").alias("comparable_price"))
