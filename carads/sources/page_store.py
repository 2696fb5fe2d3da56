"""The write-once page store: successful fetches keyed by a hash of the requested URL.

The key is the first 16 hex digits of the SHA-256 of the URL exactly as requested
(no normalisation). Failures are never stored, the first fetch of a key wins and
entries never expire. The store is a Parquet table; appending writes only keys
the store does not hold yet, so existing files are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carads.operators.merge import first_per_key
from carads.session import path_exists

STORE_COLUMNS = ["cache_key", "url", "seq", "fetched_at", "html"]


def cache_key(url: Column) -> Column:
    """First 16 lower-case hex digits of the SHA-256 of the URL's UTF-8 bytes."""
    return F.substring(F.sha2(url, 256), 1, 16)


def with_cache_key(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``cache_key`` computed from ``url_col`` (any stored key is not trusted)."""
    return df.withColumn("cache_key", cache_key(F.col(url_col)))


def store_entries(pages: DataFrame, value_columns: dict[str, Column] | None = None) -> DataFrame:
    """One entry per key from a page log: the successful fetch with the smallest ``seq``.

    ``value_columns`` replaces the stored payload (``html``) by derived columns, for
    reports that need, say, only the page length; it is computed before the shuffle.
    """
    values = value_columns if value_columns is not None else {"html": F.col("html")}
    ok = pages.filter(F.col("html").isNotNull()).select(
        cache_key(F.col("url")).alias("cache_key"), "url", "seq", "fetched_at",
        *[v.alias(k) for k, v in values.items()],
    )
    cols = ["url", "seq", "fetched_at", *values]
    return first_per_key(ok, "cache_key", ["seq"], cols).select("cache_key", *cols)


def first_fetches(pages: DataFrame, asked: DataFrame | None = None, known: DataFrame | None = None) -> DataFrame:
    """The entries that :func:`store_entries` makes, for a log read from files (it may be filtered since).

    ``asked`` and ``known`` each have a ``cache_key``: only asked keys are returned, and no known ones.
    The first fetch of each key is chosen by its place in the files, without the HTML. Pages
    then meet the chosen places in a hash join, so no HTML is sorted, and those of a URL that
    was fetched very often are spread over all tasks.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    fetched = pages.filter(F.col("html").isNotNull()).select(
        cache_key(F.col("url")).alias("cache_key"), *STORE_COLUMNS[1:], *place)
    chosen = first_per_key(fetched, "cache_key", ["seq", "_file", "_row"], ["_file", "_row"])
    if asked is not None:
        chosen = chosen.join(asked.select("cache_key"), "cache_key", "left_semi")
    if known is not None:
        chosen = chosen.join(known.select("cache_key"), "cache_key", "left_anti")
    return fetched.join(chosen.drop("cache_key").hint("shuffle_hash"), ["_file", "_row"], "left_semi").select(*STORE_COLUMNS)


def read_page_store(spark: SparkSession, store_path: str) -> DataFrame | None:
    """The store at ``store_path``, or None before its first run."""
    return spark.read.parquet(store_path) if path_exists(spark, f"{store_path}/_SUCCESS") else None


def append_page_store(spark: SparkSession, pages: DataFrame, store_path: str) -> DataFrame:
    """Append the new entries of ``pages``, a log read from files, to the store at ``store_path`` and return the store.

    The first run makes the store. Later ones write only keys that it lacks, so running
    again with the same pages adds nothing, and stored entries are never rewritten.
    """
    first_fetches(pages, known=read_page_store(spark, store_path)).write.mode("append").parquet(store_path)
    return spark.read.parquet(store_path)


def append_downloads(spark: SparkSession, downloads: DataFrame, store_path: str) -> DataFrame:
    """Append ``downloads`` of URLs that the store at ``store_path`` lacks, one row each, and return the store."""
    entries = with_cache_key(downloads.filter(F.col("html").isNotNull())).select(*STORE_COLUMNS)
    entries.write.mode("append").parquet(store_path)
    return spark.read.parquet(store_path)


def lookup_cached_pages(urls: DataFrame, store: DataFrame, url_col: str = "url") -> DataFrame:
    """Attach ``cache_key``, ``is_cached`` and the stored ``html`` (NULL on a miss) to each URL row."""
    keyed = with_cache_key(urls, url_col).hint("shuffle_hash")  # the side without HTML
    hits = store.select("cache_key", "html", F.lit(True).alias("_hit"))
    joined = keyed.join(hits, "cache_key", "left")
    return joined.withColumn("is_cached", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")
