"""Market and failure reports, page-file loads and seed fetches on whole tables."""

from __future__ import annotations

import duckdb
from helpers import assert_same_rows, norm, rows_of
from pyspark.sql import functions as F

from carads.operators.detail import LISTING_COLUMNS
from carads.plans import detail_jobs, market_jobs, quality_jobs, store_jobs
from carads.plans.common import frontier, listing_store, search_rows
from carads.sources.page_store import append_page_store


def expected(spark, tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("search_store", "page_fetches", "fetch_log"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    rows = search_rows(spark, tables, extra=["run_id", "run_kind"]).drop("parse_errors")
    con.register("search_rows", rows.toArrow())
    return [tuple(norm(v) for v in row) for row in con.sql(sql).fetchall()]


def test_market_reports(spark, tables):
    for job, sql in ((market_jobs.listing_lifetimes, market_jobs.LISTING_LIFETIMES_SQL), (market_jobs.price_drop_alerts, market_jobs.PRICE_DROP_ALERTS_SQL),
                     (quality_jobs.fetch_failures_by_cause, quality_jobs.FETCH_FAILURES_BY_CAUSE_SQL)):
        assert_same_rows(rows_of(job(spark, tables)), expected(spark, tables, sql), job.__name__)


def test_page_files_load_like_the_page_table(spark, tables, tmp_path):
    """Apart from URL and time, and with the file name deciding which page is the last."""
    store = store_jobs.page_store(spark, tables)
    (tmp_path / "in").mkdir()
    for r in store.collect():
        (tmp_path / "in" / f"{r.cache_key}.html").write_bytes(r.html.encode())
    got = detail_jobs.load_page_files(spark, str(tmp_path / "in"), listing_store(spark, tables), frontier(spark, tables), str(tmp_path / "out"))
    named = store.withColumn("cache_key", F.concat("cache_key", F.lit(".html")))
    ads = detail_jobs.D.parse_detail_pages(named, extra=["cache_key"]).filter("listing_id != ''")
    want = detail_jobs.merge_last(listing_store(spark, tables), ads, "listing_id", ["cache_key"])
    columns = [c for c in LISTING_COLUMNS if c not in ("url", "scraped_at")]
    assert_same_rows(rows_of(got, columns), rows_of(want, columns), "load_page_files")
    assert spark.read.parquet(str(tmp_path / "out" / "stored")).first().stored == ads.count()


def test_seed_fetch_finds_the_pages_of_the_run_before(spark, tables, tmp_path):
    path, log = str(tmp_path / "store"), spark.read.parquet(f"{tables}/page_fetches.parquet")
    append_page_store(spark, log.filter("xxhash64(url) % 3 = 0"), path)
    urls = store_jobs.read_url_list(spark, tables)
    downloads = log.filter("xxhash64(url) % 3 = 1").dropDuplicates(["url"])
    first = {r.url: r for r in store_jobs.fetch_seed_pages(spark, urls, path, downloads).collect()}
    size = spark.read.parquet(path).count()
    again = {r.url: r for r in store_jobs.fetch_seed_pages(spark, urls, path, downloads).collect()}
    assert set(first) == {r.url for r in urls.collect()} and spark.read.parquet(path).count() == size
    for url, r in first.items():
        assert again[url].outcome == ("failed" if r.outcome == "failed" else "cached") and again[url].n_chars == r.n_chars
        assert (r.n_chars == 0) == (r.outcome == "failed")
