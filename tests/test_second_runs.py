"""Running again, odd payloads, hostile pages and other time zones."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from carads.functions.html import extract_payload
from carads.functions.text import parse_distance
from carads.functions.time import utc_text
from carads.operators.detail import LISTING_COLUMNS, parse_detail_pages
from carads.operators.quality import page_outcomes
from carads.operators.search import parse_search_pages
from carads.plans import store_jobs

HEAD = '<script id="__NEXT_DATA__" type="application/json">'
PAGE_COLUMNS = "seq long, url string, search_page int, fetched_at timestamp, html string"


def test_page_store_appends_once(spark, tmp_path):
    d, path = data_dir("sf0.001"), str(tmp_path / "store")
    pages = spark.read.parquet(f"{d}/page_fetches.parquet")
    first = store_jobs.PS.append_page_store(spark, pages.filter("xxhash64(url) % 2 = 0"), path)
    before = {(r.cache_key, r.seq) for r in first.collect()}
    store_jobs.append_page_store(spark, d, path)
    again = [(r.cache_key, r.seq) for r in store_jobs.append_page_store(spark, d, path).collect()]
    assert before < set(again) and len({key for key, _ in again}) == len(again)
    assert {key for key, _ in again} == {r.cache_key for r in store_jobs.page_store(spark, d).collect()}


@pytest.fixture()
def odd_pages(spark):
    """Made-up pages: plain payloads, with a repeated key, and with text after the payload."""
    search = json.dumps({"props": {"pageProps": {"componentProps": {"ads": {"ads": [{"listId": 7, "subject": "a"}]}}}}})
    detail = json.dumps({"props": {"pageProps": {"apolloState": {"ROOT_QUERY": {"getPublishedAd": {"ad": {"listId": 8, "title": "a"}}}}}}})
    rows = []
    for seq, page in ((0, search), (20, detail)):
        name = '"subject": "a"' if page is search else '"title": "a"'
        after = [page + more for more in (" oops", "]", "] oops", "],[1", ", 1", ', "a": 1', "}", "]]", "],[]]")]
        for i, payload in enumerate((page, page.replace(name, name + ", " + name.replace('"a"', '"b"')), *after)):
            rows.append((seq + i, "u", 1 if page is search else None, dt.datetime(2024, 1, 1), f"{HEAD}{payload}</script>"))
    return spark.createDataFrame(rows, PAGE_COLUMNS)


def test_payloads_must_be_one_json_value(odd_pages):
    assert {(r.seq, r.title) for r in parse_search_pages(odd_pages).collect()} == {(0, "a"), (1, "b")}
    assert {(r.seq, r.title) for r in parse_detail_pages(odd_pages).collect()} == {(20, "a"), (21, "b")}
    assert {r.seq for r in page_outcomes(odd_pages, []).filter("bad_json").collect()} == {seq + i for seq in (0, 20) for i in range(2, 11)}


def test_hostile_pages_take_seconds(spark):
    begun = time.time()
    attributes = " ".join(f'a{i}="{i}"' for i in range(20_000))
    html = f'<script {attributes} id="__NEXT_DATA__" {attributes}>{{}}</script>'
    row = spark.createDataFrame([(html, " " * 20_000, " " * 20_000 + "12 km")], "html string, blank string, far string")
    got = row.select(extract_payload(F.col("html")), parse_distance(F.col("blank")), parse_distance(F.col("far"))).first()
    assert tuple(got) == ("{}", None, 12) and time.time() - begun < 20


def test_utc_text_in_a_zone_that_repeats_hours(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Africa/Casablanca")
    try:
        at = F.timestamp_seconds(F.lit(int(dt.datetime(2024, 3, 10, 2, tzinfo=dt.timezone.utc).timestamp())))
        assert spark.range(1).select(utc_text(at, "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0] == "2024-03-10 02:00:00.000000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_clean_page_table_has_each_page_once(spark, tmp_path):
    from carads.plans import quality_jobs

    pages = spark.read.parquet(f"{data_dir('odd')}/page_fetches.parquet")
    quality_jobs.validate_page_fetches(spark, data_dir("odd"), str(tmp_path))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    assert clean.columns and sorted(r.seq for r in clean.select("seq").collect()) == sorted(r.seq for r in pages.select("seq").distinct().collect())
