"""Jobs over the page store, the seed lists and the URL frontier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carads.functions.text import WS
from carads.operators import frontier as FR
from carads.plans.common import frontier, listing_store, pages
from carads.session import new_work_dir, reliable_checkpoint
from carads.sources import page_store as PS
from carads.sources.tables import read_table
from carads.sources.url_lists import read_url_list as url_lines

URL_HEAD_CHARS = 60


def read_url_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_lines(read_table(spark, tables_dir, "seed_lines"))


def with_cache_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PS.with_cache_key(frontier(spark, tables_dir).select("url"))


def page_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page store built from the fetch log (not written)."""
    return PS.first_fetches(read_table(spark, tables_dir, "page_fetches"))


def append_page_store(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Write the page store from the fetch log and return it; re-running appends nothing."""
    path = store_path or new_work_dir(spark, "page_store")
    return PS.append_page_store(spark, read_table(spark, tables_dir, "page_fetches"), path)


def lookup_cached_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    urls = frontier(spark, tables_dir).select("url")
    store = PS.first_fetches(read_table(spark, tables_dir, "page_fetches"), asked=PS.with_cache_key(urls))
    hit = PS.lookup_cached_pages(urls, store)
    return hit.select("url", "cache_key", "is_cached", "html")


def _page_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store keys with the length of the stored page; lengths are taken before the shuffle."""
    entries = PS.store_entries(pages(spark, tables_dir), {"n_chars": F.length("html")})
    return entries.select("cache_key", "n_chars")


def fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per frontier URL: stored page length in characters (0 when none) and the URL's first 60."""
    urls = PS.with_cache_key(frontier(spark, tables_dir).select("url"))
    j = urls.join(_page_lengths(spark, tables_dir), "cache_key", "left")
    return j.select("url", F.coalesce("n_chars", F.lit(0)).cast("int").alias("n_chars"),
                    F.substring("url", 1, URL_HEAD_CHARS).alias("url_head"))


def fetch_seed_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seed URLs probed against the page store; rows with ``is_cached`` false are the fetch
    list, written to ``<out_dir>/fetch_list`` for the fetcher. Pages it downloads join the
    page store through :func:`fetch_seed_pages`."""
    probed = _probe_seeds(spark, tables_dir)
    base = out_dir or new_work_dir(spark, "seed_fetch")
    probed.filter(~F.col("is_cached")).select("list_name", "line_no", "url").write.mode("overwrite").parquet(
        f"{base}/fetch_list")
    return probed


def fetch_seed_pages(spark: SparkSession, urls: DataFrame, store_path: str, downloads: DataFrame) -> DataFrame:
    """Take the pages of ``urls`` from the page store at ``store_path``, and missing ones from ``downloads``.

    ``downloads`` holds what the downloader brought, one row per URL (``url, seq, fetched_at,
    html``; a failure has no ``html``). Downloaded pages join the store, so the next run finds
    them; failures never do. Returns ``url, cache_key, outcome, n_chars`` per distinct URL, with
    outcome ``cached``, ``downloaded`` or ``failed``.
    """
    keyed = PS.with_cache_key(urls.select("url").distinct())
    known = spark.read.parquet(store_path).select("cache_key", F.lit(True).alias("cached"))
    probed = reliable_checkpoint(keyed.join(known, "cache_key", "left"))  # as the store was before this run
    missing = probed.filter(F.col("cached").isNull()).select("url")
    store = PS.append_downloads(spark, downloads.join(missing, "url", "left_semi"), store_path)
    lengths = store.select("cache_key", F.length("html").alias("n_chars"))
    outcome = F.when(F.col("cached"), "cached").when(F.col("n_chars").isNotNull(), "downloaded").otherwise("failed")
    return probed.join(lengths, "cache_key", "left").select(
        "url", "cache_key", outcome.alias("outcome"), F.coalesce("n_chars", F.lit(0)).cast("int").alias("n_chars"))


def _probe_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    urls = PS.with_cache_key(read_url_list(spark, tables_dir))
    lengths = _page_lengths(spark, tables_dir).withColumn("_hit", F.lit(True))
    j = urls.join(lengths, "cache_key", "left")
    return j.select(
        "list_name", "line_no", "url", "cache_key", F.coalesce("_hit", F.lit(False)).alias("is_cached"),
        F.coalesce("n_chars", F.lit(0)).cast("int").alias("n_chars"),
        F.substring("url", 1, URL_HEAD_CHARS).alias("url_head"),
    )


def seed_fetch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seed URLs still to fetch: those the page store does not hold."""
    return _probe_seeds(spark, tables_dir).filter(~F.col("is_cached")).select("list_name", "line_no", "url")


def url_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "url_batches")


def registered_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.register_urls(frontier(spark, tables_dir), url_batches(spark, tables_dir))


def _written(spark: SparkSession, df: DataFrame, name: str, path: str | None) -> DataFrame:
    path = path or new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def register_urls(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Register every discovered batch into the frontier and write the frontier."""
    return _written(spark, registered_frontier(spark, tables_dir), "frontier", out_path)


def register_urls_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.register_counts(frontier(spark, tables_dir), url_batches(spark, tables_dir))


def pending_urls(spark: SparkSession, tables_dir: str, limit: int = 1000) -> DataFrame:
    return FR.pending_urls(frontier(spark, tables_dir), limit)


def fetched_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs with at least one successful fetch."""
    return pages(spark, tables_dir).filter(F.col("html").isNotNull()).select("url")


def mark_fetched(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    marked = FR.mark_fetched(frontier(spark, tables_dir), fetched_urls(spark, tables_dir))
    return _written(spark, marked, "frontier", out_path)


def updated_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frontier after registering all batches, then marking successfully fetched URLs."""
    return FR.mark_fetched(registered_frontier(spark, tables_dir), fetched_urls(spark, tables_dir))


def update_frontier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register batches, mark fetched URLs and write the frontier, with its reports beside it:
    ``batch_counts`` (new URLs per batch), ``work_list`` (the next 1000 pending URLs) and
    ``stats`` (the four store counters over the written frontier). Returns the frontier."""
    base = out_dir or new_work_dir(spark, "frontier_update")
    front = _written(spark, updated_frontier(spark, tables_dir), "frontier", f"{base}/frontier")
    register_urls_count(spark, tables_dir).write.mode("overwrite").parquet(f"{base}/batch_counts")
    FR.pending_urls(front, 1000).write.mode("overwrite").parquet(f"{base}/work_list")
    store_counts(listing_store(spark, tables_dir), front).write.mode("overwrite").parquet(f"{base}/stats")
    return front


def frontier_work_list(spark: SparkSession, tables_dir: str, limit: int = 1000) -> DataFrame:
    return FR.pending_urls(updated_frontier(spark, tables_dir), limit)


def frontier_drain_rounds(spark: SparkSession, tables_dir: str, limit: int = 1000) -> DataFrame:
    """Round of each initially pending URL when the frontier is drained in work lists of
    ``limit``, and whether the page store holds its page."""
    rounds = FR.drain_rounds(frontier(spark, tables_dir), limit)
    keys = _page_lengths(spark, tables_dir).select("cache_key", F.lit(True).alias("_hit"))
    j = PS.with_cache_key(rounds).join(keys, "cache_key", "left")
    return j.select("url", "round", F.coalesce("_hit", F.lit(False)).alias("cached"))


def store_counts(listings: DataFrame, front: DataFrame) -> DataFrame:
    """``listings, with_price, urls_known, urls_pending`` in one row (zeros on empty tables)."""
    a = listings.agg(F.count(F.lit(1)).alias("listings"), F.count("price_mad").alias("with_price"))
    b = front.agg(F.count(F.lit(1)).alias("urls_known"),
                  F.coalesce(F.sum(F.when(~F.col("fetched"), 1).otherwise(0)), F.lit(0)).alias("urls_pending"))
    return a.crossJoin(b).select(*[F.col(c).cast("bigint") for c in ["listings", "with_price", "urls_known", "urls_pending"]])


def store_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_counts(listing_store(spark, tables_dir), frontier(spark, tables_dir))


def frontier_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store counters after a frontier update: stored listings and the updated frontier."""
    return store_counts(listing_store(spark, tables_dir), updated_frontier(spark, tables_dir))


# Reference SQL (DuckDB, over views named after the tables) for the jobs above.


_STORE_CTE = """store AS (
  SELECT cache_key, url, seq, fetched_at, html FROM (
    SELECT substr(sha256(url), 1, 16) AS cache_key, url, seq, fetched_at, html,
           row_number() OVER (PARTITION BY substr(sha256(url), 1, 16) ORDER BY seq) AS rn
    FROM page_fetches WHERE html IS NOT NULL) WHERE rn = 1)"""

READ_URL_LIST_SQL = f"""
SELECT list_name, line_no,
       regexp_replace(split_part(line, '#', 1), '^[{WS}]+|[{WS}]+$', '', 'g') AS url
FROM seed_lines
WHERE NOT regexp_full_match(line, '[{WS}]*') AND NOT regexp_matches(line, '^[{WS}]*#')
"""

WITH_CACHE_KEY_SQL = "SELECT url, substr(sha256(url), 1, 16) AS cache_key FROM frontier"

PAGE_STORE_SQL = f"WITH {_STORE_CTE} SELECT cache_key, url, seq, fetched_at, html FROM store"

LOOKUP_CACHED_PAGES_SQL = f"""
WITH {_STORE_CTE}
SELECT f.url, substr(sha256(f.url), 1, 16) AS cache_key, s.cache_key IS NOT NULL AS is_cached, s.html
FROM frontier f LEFT JOIN store s ON s.cache_key = substr(sha256(f.url), 1, 16)
"""

FETCH_REPORT_SQL = f"""
WITH {_STORE_CTE}
SELECT f.url, coalesce(length(s.html), 0)::INTEGER AS n_chars, substr(f.url, 1, 60) AS url_head
FROM frontier f LEFT JOIN store s ON s.cache_key = substr(sha256(f.url), 1, 16)
"""

FETCH_SEED_LIST_SQL = f"""
WITH {_STORE_CTE}, urls AS ({READ_URL_LIST_SQL})
SELECT u.list_name, u.line_no, u.url, substr(sha256(u.url), 1, 16) AS cache_key,
       s.cache_key IS NOT NULL AS is_cached, coalesce(length(s.html), 0)::INTEGER AS n_chars,
       substr(u.url, 1, 60) AS url_head
FROM urls u LEFT JOIN store s ON s.cache_key = substr(sha256(u.url), 1, 16)
"""

_REGISTERED_CTE = """registered AS (
  SELECT url, discovered, fetched FROM frontier
  UNION ALL
  SELECT url, arg_min(discovered, batch_id), false FROM url_batches b
  WHERE NOT EXISTS (SELECT 1 FROM frontier f WHERE f.url = b.url)
  GROUP BY url)"""

REGISTER_URLS_SQL = f"WITH {_REGISTERED_CTE} SELECT url, discovered, fetched FROM registered"

REGISTER_URLS_COUNT_SQL = """
WITH firsts AS (SELECT url, min(batch_id) AS batch_id FROM url_batches GROUP BY url),
     fresh AS (SELECT batch_id, count(*) AS n_new FROM firsts f
               WHERE NOT EXISTS (SELECT 1 FROM frontier k WHERE k.url = f.url) GROUP BY batch_id)
SELECT b.batch_id, count(*)::BIGINT AS n_rows, count(DISTINCT b.url)::BIGINT AS n_distinct,
       coalesce(max(n.n_new), 0)::BIGINT AS n_new
FROM url_batches b LEFT JOIN fresh n USING (batch_id) GROUP BY b.batch_id
"""

PENDING_URLS_SQL = """
SELECT (row_number() OVER (ORDER BY discovered NULLS FIRST, url))::INTEGER AS rank, url, discovered
FROM frontier WHERE NOT fetched ORDER BY rank LIMIT 1000
"""

_MARK = """SELECT r.url, r.discovered,
       r.fetched OR EXISTS (SELECT 1 FROM page_fetches p WHERE p.url = r.url AND p.html IS NOT NULL) AS fetched"""

MARK_FETCHED_SQL = f"{_MARK} FROM frontier r"

UPDATE_FRONTIER_SQL = f"WITH {_REGISTERED_CTE} {_MARK} FROM registered r"

FRONTIER_DRAIN_ROUNDS_SQL = f"""
WITH {_STORE_CTE},
     p AS (SELECT url, row_number() OVER (ORDER BY discovered NULLS FIRST, url) AS rn FROM frontier WHERE NOT fetched)
SELECT url, ((rn - 1) // 1000 + 1)::INTEGER AS round,
       substr(sha256(url), 1, 16) IN (SELECT cache_key FROM store) AS cached
FROM p
"""

STORE_STATS_SQL = """
SELECT (SELECT count(*) FROM listing_store)::BIGINT AS listings,
       (SELECT count(price_mad) FROM listing_store)::BIGINT AS with_price,
       (SELECT count(*) FROM frontier)::BIGINT AS urls_known,
       (SELECT count(*) FILTER (WHERE NOT fetched) FROM frontier)::BIGINT AS urls_pending
"""

SEED_FETCH_LIST_SQL = f"""WITH f AS ({FETCH_SEED_LIST_SQL}) SELECT list_name, line_no, url FROM f WHERE NOT is_cached"""

FRONTIER_WORK_LIST_SQL = f"""
WITH {_REGISTERED_CTE}, updated AS ({_MARK} FROM registered r)
SELECT (row_number() OVER (ORDER BY discovered NULLS FIRST, url))::INTEGER AS rank, url, discovered
FROM updated WHERE NOT fetched ORDER BY rank LIMIT 1000
"""

FRONTIER_STATS_SQL = f"""
WITH {_REGISTERED_CTE}, updated AS ({_MARK} FROM registered r)
SELECT (SELECT count(*) FROM listing_store)::BIGINT AS listings,
       (SELECT count(price_mad) FROM listing_store)::BIGINT AS with_price,
       (SELECT count(*) FROM updated)::BIGINT AS urls_known,
       (SELECT count(*) FILTER (WHERE NOT fetched) FROM updated)::BIGINT AS urls_pending
"""
