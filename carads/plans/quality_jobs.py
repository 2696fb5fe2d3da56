"""Monitoring and data-quality jobs over the page log and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carads.functions.text import ASCII_EQUIVALENTS, DIGIT, NON_ASCII_DIGITS, PHONE_PATTERN
from carads.operators import quality as Q
from carads.operators.merge import once_per_key
from carads.operators.running import with_previous
from carads.plans.common import listing_store, pages, search_store
from carads.plans.detail_jobs import DETAIL_PAGES_CTE, DETAIL_SELECT
from carads.plans.search_jobs import SEARCH_ITEMS_CTE
from carads.plans.sql_snippets import PAYLOAD_RE
from carads.session import new_work_dir
from carads.sources.tables import read_table


def validate_page_fetches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report ``(seq, reason, n_rows)`` for pages breaking the page-table rules, write the
    reported rows to a quarantine table and a clean page table with one row per seq."""
    p = read_table(spark, tables_dir, "page_fetches")
    reasons = Q.validate_pages(p)
    base = out_dir or new_work_dir(spark, "validated_pages")
    reasons.write.mode("overwrite").parquet(f"{base}/reasons")
    reported = spark.read.parquet(f"{base}/reasons")
    p.join(reported.select("seq").distinct(), "seq", "left_semi").write.mode("overwrite").parquet(f"{base}/quarantine")
    # Only replayed pages are compared with each other; the rest pass through.
    replayed = reported.filter("reason = 'replayed'").select("seq")
    clean = p.join(replayed, "seq", "left_anti").unionByName(once_per_key(p.join(replayed, "seq", "left_semi"), ["seq"]))
    clean.write.mode("overwrite").parquet(f"{base}/clean")
    return reported


def quarantine_unparseable_pages(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Every page yielding no listing, with the first reason: failed, no_payload, bad_json, no_listings."""
    o = Q.page_outcomes(pages(spark, tables_dir), ["url", "search_page"])
    lost = o.filter((F.col("search_listings") == 0) & ~F.col("is_ad"))
    reason = (
        F.when(F.col("failed"), "failed").when(~F.col("has_payload"), "no_payload")
        .when(F.col("bad_json"), "bad_json").otherwise("no_listings")
    )
    out = once_per_key(lost.select("seq", "url", "search_page", reason.alias("reason")), ["seq"])
    path = out_path or new_work_dir(spark, "unparseable_pages")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def crawl_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = Q.page_outcomes(pages(spark, tables_dir), ["run_id", "search_page", "fetched_at"])
    o = once_per_key(o.drop("bad_json"), ["seq"])
    return o.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if("failed").cast("bigint").alias("failed"),
        F.count("search_page").alias("search_pages"),
        F.sum("search_listings").cast("bigint").alias("search_listings"),
        F.sum("detail_listings").cast("bigint").alias("detail_listings"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def failed_urls_to_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs whose every fetch failed: failures and the time of the last one."""
    p = once_per_key(pages(spark, tables_dir).select("seq", "url", "fetched_at", F.col("html").isNull().alias("failed")),
                     ["seq"])
    g = p.groupBy("url").agg(
        F.count_if("failed").alias("failures"), F.count_if(~F.col("failed")).alias("ok"),
        F.max(F.when(F.col("failed"), F.col("fetched_at"))).alias("last_failed_at"),
    )
    return g.filter((F.col("failures") > 0) & (F.col("ok") == 0)).select(
        "url", F.col("failures").cast("bigint"), "last_failed_at"
    )


def unchanged_refetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL fetched successfully at least twice: fetches, distinct pages and fetches that
    returned exactly the previous page. Pages are compared by SHA-256 and length, so the
    HTML itself never crosses the network."""
    ok = pages(spark, tables_dir).filter(F.col("html").isNotNull()).select(
        "seq", "url", F.concat_ws(":", F.sha2("html", 256), F.length("html").cast("string")).alias("page")
    )
    ok = once_per_key(ok, ["seq"])
    prev = with_previous(ok, "page", "url", ["seq"], out="prev_page")
    g = prev.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"), F.countDistinct("page").alias("distinct_pages"),
        F.count_if(F.col("page") == F.col("prev_page")).cast("bigint").alias("unchanged"),
    )
    return g.filter(F.col("fetches") >= 2)


def title_phone_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.title_phones(listing_store(spark, tables_dir), "listing_store").unionByName(
        Q.title_phones(search_store(spark, tables_dir), "search_store")
    )


def price_text_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.price_text_mismatch(listing_store(spark, tables_dir))


# Reference SQL (DuckDB, over views named after the tables) for the jobs above.


FAILED_URLS_TO_RETRY_SQL = """
WITH p AS (SELECT DISTINCT seq, url, fetched_at, html IS NULL AS failed FROM page_fetches)
SELECT url, count(*) FILTER (WHERE failed)::BIGINT AS failures, max(fetched_at) FILTER (WHERE failed) AS last_failed_at
FROM p GROUP BY url
HAVING count(*) FILTER (WHERE NOT failed) = 0 AND count(*) FILTER (WHERE failed) > 0
"""

UNCHANGED_REFETCHES_SQL = """
WITH ok AS (SELECT DISTINCT seq, url, html FROM page_fetches WHERE html IS NOT NULL),
     w AS (SELECT url, html, lag(html) OVER (PARTITION BY url ORDER BY seq) AS prev FROM ok)
SELECT url, count(*)::BIGINT AS fetches, count(DISTINCT html)::BIGINT AS distinct_pages,
       count(*) FILTER (WHERE html = prev)::BIGINT AS unchanged
FROM w GROUP BY url HAVING count(*) >= 2
"""

VALIDATE_PAGE_FETCHES_SQL = """
WITH per AS (
  SELECT seq, count(*) AS n, bool_or(cache_key IS NULL) AS missing,
         bool_or(cache_key IS NOT NULL AND cache_key <> substr(sha256(url), 1, 16)) AS mismatch
  FROM page_fetches GROUP BY seq)
SELECT seq, 'key_missing' AS reason, 1::BIGINT AS n_rows FROM per WHERE missing
UNION ALL SELECT seq, 'key_mismatch', 1::BIGINT FROM per WHERE mismatch
UNION ALL SELECT seq, 'replayed', n::BIGINT FROM per WHERE n > 1
"""

TITLE_PHONE_AUDIT_SQL = f"""
SELECT * FROM (
  SELECT 'listing_store' AS source, listing_id, len(regexp_extract_all(title, '{PHONE_PATTERN}'))::INTEGER AS n_phones
  FROM listing_store WHERE title IS NOT NULL AND title <> ''
  UNION ALL
  SELECT 'search_store', listing_id, len(regexp_extract_all(title, '{PHONE_PATTERN}'))::INTEGER
  FROM search_store WHERE title IS NOT NULL AND title <> '')
WHERE n_phones > 0
"""

PRICE_TEXT_MISMATCH_SQL = f"""
WITH t AS (
  SELECT listing_id, price_mad, price_text,
         TRY_CAST(nullif(translate(regexp_replace(price_text, '[^{DIGIT}]', '', 'g'),
                                   '{NON_ASCII_DIGITS}', '{ASCII_EQUIVALENTS}'), '') AS BIGINT) AS text_price
  FROM listing_store WHERE price_mad IS NOT NULL AND price_text IS NOT NULL)
SELECT listing_id, price_mad, price_text, text_price FROM t WHERE text_price IS NULL OR text_price <> price_mad
"""

CRAWL_RUN_SUMMARY_SQL = f"""
WITH s AS (WITH {SEARCH_ITEMS_CTE} SELECT seq, count(*) AS n FROM search_rows GROUP BY seq),
     d AS (WITH {DETAIL_PAGES_CTE}, rows AS (SELECT {DETAIL_SELECT} FROM ad_params)
           SELECT seq, count(*) AS n FROM rows WHERE listing_id <> '' GROUP BY seq),
     p AS (SELECT DISTINCT seq, run_id, search_page, fetched_at, html IS NULL AS failed FROM page_fetches)
SELECT run_id, count(*)::BIGINT AS pages, count(*) FILTER (WHERE failed)::BIGINT AS failed,
       count(search_page)::BIGINT AS search_pages, coalesce(sum(s.n), 0)::BIGINT AS search_listings,
       coalesce(sum(d.n), 0)::BIGINT AS detail_listings, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM p LEFT JOIN s USING (seq) LEFT JOIN d USING (seq) GROUP BY run_id"""

QUARANTINE_UNPARSEABLE_PAGES_SQL = f"""
WITH p AS (SELECT DISTINCT seq, url, search_page, html FROM page_fetches),
     pl AS (SELECT seq, url, search_page, html IS NULL AS failed,
                   nullif(regexp_extract(regexp_replace(html, '<!--.*?(?:-->|$)', '', 'gs'), '{PAYLOAD_RE}', 1, 's'), '') AS payload
            FROM p),
     s AS (WITH {SEARCH_ITEMS_CTE} SELECT DISTINCT seq FROM search_rows),
     a AS (WITH {DETAIL_PAGES_CTE} SELECT DISTINCT seq FROM ads)
SELECT seq, url, search_page,
       CASE WHEN failed THEN 'failed' WHEN payload IS NULL THEN 'no_payload'
            WHEN NOT json_valid(payload) THEN 'bad_json' ELSE 'no_listings' END AS reason
FROM pl WHERE seq NOT IN (SELECT seq FROM s) AND seq NOT IN (SELECT seq FROM a)"""


def fetch_failures_by_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed fetches per kind of run and cause, with the URLs concerned, how many failures a
    later fetch made good, and the seconds they cost."""
    log = once_per_key(read_table(spark, tables_dir, "fetch_log"), ["seq"])
    table = read_table(spark, tables_dir, "page_fetches")
    failed = once_per_key(table.filter(F.col("html").isNull()).select("seq", "url", "run_kind"), ["seq"])
    last_good = table.filter(F.col("html").isNotNull()).groupBy("url").agg(F.max("seq").alias("last_good"))
    status = F.col("http_status")
    cause = (
        F.when(F.col("elapsed_ms").isNull(), "unlogged").when(status.isin(404, 410), "gone").when(status.isin(403, 429), "blocked")
        .when(status.isNotNull(), "bad_status").when(F.lower("error").contains("timed out"), "timeout").otherwise("no_answer")
    )
    rows = failed.join(log, "seq", "left").join(last_good, "url", "left").withColumn("cause", cause)
    return rows.groupBy("run_kind", "cause").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("url").alias("urls"),
        F.count_if(F.col("last_good") > F.col("seq")).cast("bigint").alias("recovered"),
        (F.coalesce(F.sum("elapsed_ms"), F.lit(0)) / 1000).cast("double").alias("lost_seconds"),
    )


FETCH_FAILURES_BY_CAUSE_SQL = """
WITH log AS (SELECT DISTINCT seq, http_status, error, elapsed_ms FROM fetch_log),
failed AS (SELECT DISTINCT seq, url, run_kind FROM page_fetches WHERE html IS NULL)
SELECT f.run_kind,
       CASE WHEN l.seq IS NULL THEN 'unlogged' WHEN http_status IN (404, 410) THEN 'gone' WHEN http_status IN (403, 429) THEN 'blocked'
            WHEN http_status IS NOT NULL THEN 'bad_status' WHEN error ILIKE '%timed out%' THEN 'timeout' ELSE 'no_answer' END AS cause,
       count(*) AS failures, count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM page_fetches p WHERE p.url = f.url AND p.html IS NOT NULL AND p.seq > f.seq)) AS recovered,
       (coalesce(sum(elapsed_ms), 0) / 1000)::DOUBLE AS lost_seconds
FROM failed f LEFT JOIN log l ON l.seq = f.seq GROUP BY ALL
"""
