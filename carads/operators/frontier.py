"""The URL frontier: known URLs, when they were first discovered, and whether they were fetched.

URLs compare as exact strings (no trimming, case folding or normalisation; ``""``
is a URL like any other). Registering batches is one aggregation over the union
of the frontier and the batches, ordered so that a stored row beats any batch
and an earlier batch beats a later one; it combines on the map side, so a URL
repeated in every batch (the promoted listing) costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carads.operators.running import with_global_rank

FRONTIER_COLUMNS = ["url", "discovered", "fetched"]


def register_urls(frontier: DataFrame, batches: DataFrame) -> DataFrame:
    """Add each URL not yet known, once, with the ``discovered`` text of its first batch
    (smallest ``batch_id``) and ``fetched`` false; known URLs keep their values.

    ``batches`` has ``batch_id, discovered, url``.
    """
    stored = frontier.select(
        "url", F.struct("discovered", "fetched").alias("v"),
        F.struct(F.lit(0).alias("src"), F.lit(None).cast("bigint").alias("batch_id")).alias("o"),
    )
    fresh = batches.select(
        "url", F.struct("discovered", F.lit(False).alias("fetched")).alias("v"),
        F.struct(F.lit(1).alias("src"), F.col("batch_id").cast("bigint").alias("batch_id")).alias("o"),
    )
    won = stored.unionByName(fresh).groupBy("url").agg(F.min_by("v", "o").alias("v"))
    return won.select("url", "v.discovered", "v.fetched")


def register_counts(frontier: DataFrame, batches: DataFrame) -> DataFrame:
    """Per ``batch_id``: ``n_rows``, ``n_distinct`` URLs and ``n_new`` URLs, those neither in
    the frontier nor in any batch with a smaller id."""
    per_url = batches.groupBy("batch_id", "url").agg(F.count(F.lit(1)).alias("n"))
    sizes = per_url.groupBy("batch_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    first = per_url.groupBy("url").agg(F.min("batch_id").alias("batch_id"))
    new = first.join(frontier.select("url"), "url", "left_anti").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_new")
    )
    return sizes.join(new, "batch_id", "left").select(
        F.col("batch_id").cast("bigint"), F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"),
        F.coalesce(F.col("n_new"), F.lit(0)).cast("bigint").alias("n_new"),
    )


def pending_order() -> list:
    """Work-list order: ``discovered`` as text (NULL first), then ``url``."""
    return [F.col("discovered").asc_nulls_first(), F.col("url").asc()]


def pending_urls(frontier: DataFrame, limit: int = 1000) -> DataFrame:
    """Up to ``limit`` unfetched URLs in work-list order, with their 1-based ``rank``.

    Planned as a per-task top-k followed by a merge of ``limit`` rows per task; the
    frontier itself is not changed.
    """
    top = frontier.filter(~F.col("fetched")).select("url", "discovered").orderBy(*pending_order()).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*pending_order())))
    return ranked.select(F.col("rank").cast("int"), "url", "discovered")


def mark_fetched(frontier: DataFrame, fetched_urls: DataFrame) -> DataFrame:
    """Set ``fetched`` on frontier URLs found in ``fetched_urls`` (column ``url``);
    unknown URLs are ignored and marking twice changes nothing."""
    done = fetched_urls.select("url").distinct().withColumn("_hit", F.lit(True))
    joined = frontier.join(done, "url", "left")
    return joined.select(
        "url", "discovered", (F.col("fetched") | F.coalesce(F.col("_hit"), F.lit(False))).alias("fetched")
    )


def drain_rounds(frontier: DataFrame, limit: int = 1000) -> DataFrame:
    """Round in which each pending URL is handed out when work lists of ``limit`` are
    taken and marked, round after round, until none is pending.

    Each round takes the next ``limit`` URLs in work-list order and marking does not
    change that order, so the round of a URL is ``ceil(rank / limit)``; one global
    ranking replaces the whole loop.
    """
    pending = frontier.filter(~F.col("fetched")).select("url", "discovered")
    ranked = with_global_rank(pending, pending_order(), out="_rank")
    return ranked.select("url", "discovered", (F.floor((F.col("_rank") - 1) / limit) + 1).cast("int").alias("round"))
