"""Crawl planning: which results pages to take, in which order, and where a walk stops.

Plans are small tables (one row per planned page, bounded by the page range), so
they can be broadcast against the page store whatever the store's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Results-page URL template of the crawled site; ``{page}`` is the page number.
SEARCH_URL_TEMPLATE = "https://www.autoannonce.example/fr/maroc/autos_d_occasion-à_vendre?o={page}"
#: Pages the sampled crawl draws from, both ends included, and how many it draws.
SAMPLE_FIRST_PAGE, SAMPLE_LAST_PAGE, SAMPLE_SIZE, SAMPLE_SEED = 1, 2999, 900, 42


def page_url(template: str, page) -> F.Column:
    """The template with ``{page}`` replaced by the page number."""
    return F.replace(F.lit(template), F.lit("{page}"), page.cast("string"))


def plan_page_range(spark: SparkSession, template: str = SEARCH_URL_TEMPLATE, start: int = 1, end: int = 10) -> DataFrame:
    """``page, url`` for every page number from ``start`` to ``end``, both included."""
    pages = spark.range(start, end + 1).select(F.col("id").cast("int").alias("page"))
    return pages.select("page", page_url(template, F.col("page")).alias("url"))


def plan_page_sample(plan: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded sample of ``n`` planned pages without replacement, with its draw order ``draw``.

    Pages are ranked by a SHA-256 of ``seed:page``; the first ``n`` form the sample and
    their rank is the order in which they are visited. The result is the same on
    every run and every engine that computes the same hash.
    """
    score = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("page").cast("string")), 256)
    order = [score.asc(), F.col("page").asc()]
    top = plan.orderBy(*order).limit(n)
    return top.select("page", "url", F.row_number().over(Window.orderBy(*order)).alias("draw"))


def stop_at_empty_page(page_counts: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Pages of each ``group`` that come before its first fetched page with no listings.

    ``page_counts`` has one row per fetched page with ``group``, the ``order`` columns
    and ``n_listings``. Failed fetches must be left out; they never stop a walk.
    """
    key = F.struct(*order)
    stops = page_counts.filter(F.col("n_listings") == 0).groupBy(group).agg(F.min(key).alias("_stop"))
    j = page_counts.join(stops, group, "left")
    return j.filter(F.col("_stop").isNull() | (key < F.col("_stop"))).drop("_stop")
