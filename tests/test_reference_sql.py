"""Jobs whose result can be stated in SQL, checked against DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from helpers import assert_same_rows, norm, rows_of

from carads.plans import detail_jobs, quality_jobs, store_jobs

CASES = {
    "read_url_list": (store_jobs.read_url_list, store_jobs.READ_URL_LIST_SQL),
    "with_cache_key": (store_jobs.with_cache_key, store_jobs.WITH_CACHE_KEY_SQL),
    "append_page_store": (store_jobs.append_page_store, store_jobs.PAGE_STORE_SQL),
    "lookup_cached_pages": (store_jobs.lookup_cached_pages, store_jobs.LOOKUP_CACHED_PAGES_SQL),
    "fetch_report": (store_jobs.fetch_report, store_jobs.FETCH_REPORT_SQL),
    "fetch_seed_list": (store_jobs.fetch_seed_list, store_jobs.FETCH_SEED_LIST_SQL),
    "register_urls": (store_jobs.register_urls, store_jobs.REGISTER_URLS_SQL),
    "register_urls_count": (store_jobs.register_urls_count, store_jobs.REGISTER_URLS_COUNT_SQL),
    "pending_urls": (store_jobs.pending_urls, store_jobs.PENDING_URLS_SQL),
    "mark_fetched": (store_jobs.mark_fetched, store_jobs.MARK_FETCHED_SQL),
    "update_frontier": (store_jobs.update_frontier, store_jobs.UPDATE_FRONTIER_SQL),
    "frontier_drain_rounds": (store_jobs.frontier_drain_rounds, store_jobs.FRONTIER_DRAIN_ROUNDS_SQL),
    "store_stats": (store_jobs.store_stats, store_jobs.STORE_STATS_SQL),
    "failed_urls_to_retry": (quality_jobs.failed_urls_to_retry, quality_jobs.FAILED_URLS_TO_RETRY_SQL),
    "unchanged_refetches": (quality_jobs.unchanged_refetches, quality_jobs.UNCHANGED_REFETCHES_SQL),
    "validate_page_fetches": (quality_jobs.validate_page_fetches, quality_jobs.VALIDATE_PAGE_FETCHES_SQL),
    "title_phone_audit": (quality_jobs.title_phone_audit, quality_jobs.TITLE_PHONE_AUDIT_SQL),
    "price_text_mismatch": (quality_jobs.price_text_mismatch, quality_jobs.PRICE_TEXT_MISMATCH_SQL),
    "export_flat": (detail_jobs.export_flat, detail_jobs.EXPORT_FLAT_SQL),
}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name):
    job, sql = CASES[name]
    got_df = job(spark, tables)
    got = rows_of(got_df)
    rel = duck(tables).sql(sql)
    assert [c.lower() for c in rel.columns] == got_df.columns
    want = [tuple(norm(v) for v in r) for r in rel.fetchall()]
    assert_same_rows(got, want, name)
