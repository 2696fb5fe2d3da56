"""Inputs shared by the table jobs: the page log, parsed rows and the two stores.

Copies of a page arrive with the same ``seq`` and identical content. Rather than
shuffle the page log (HTML included) to drop them, jobs parse first and then
drop copies from the much narrower parsed rows, keyed by ``seq`` (and ``pos``).
Merges that pick one row per listing need no such step: copies tie and either
one wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carads.operators.detail import parse_detail_pages
from carads.operators.merge import once_per_key
from carads.operators.search import parse_search_pages
from carads.sources.tables import read_table, spread


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "page_fetches"))


def search_rows(spark: SparkSession, tables_dir: str, extra: list[str] | None = None, once: bool = True) -> DataFrame:
    """Parsed search listing rows with ``seq, pos`` (and ``extra`` page columns)."""
    rows = parse_search_pages(pages(spark, tables_dir), extra)
    return once_per_key(rows, ["seq", "pos"]) if once else rows


def detail_rows(spark: SparkSession, tables_dir: str, extra: list[str] | None = None, once: bool = True,
                page_filter=None) -> DataFrame:
    """Parsed detail listing rows with ``seq`` (and ``extra`` page columns)."""
    p = pages(spark, tables_dir)
    if page_filter is not None:
        p = p.filter(page_filter)
    rows = parse_detail_pages(p, extra)
    return once_per_key(rows, ["seq"]) if once else rows


def search_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_store")


def listing_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_store")


def frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "frontier")
