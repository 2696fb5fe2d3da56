"""Plan shape: extraction stays in the JVM, parses each page once and never shuffles;
merges are one aggregation that combines on the map side."""

from __future__ import annotations

from carads.operators.detail import parse_detail_pages
from carads.operators.merge import insert_if_absent
from carads.operators.search import parse_search_pages
from carads.plans import store_jobs
from carads.sources.page_files import read_page_files
from carads.sources.tables import read_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_nodes(df):
    out = []

    def walk(node):
        out.append((node.nodeName(), node.simpleString(100000)))
        it = node.children().iterator()
        while it.hasNext():
            walk(it.next())

    walk(df._jdf.queryExecution().optimizedPlan())
    return out


def count_nodes_with(df, text):
    return sum(1 for _, s in optimized_nodes(df) if text in s)


def test_search_parse_plan(spark, tables):
    df = parse_search_pages(read_table(spark, tables, "page_fetches"))
    plan = physical(df)
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "Exchange" not in plan
    assert count_nodes_with(df, "regexp_extract_all") == 1
    assert count_nodes_with(df, "from_json") == 1


def test_detail_parse_plan(spark, tables):
    df = parse_detail_pages(read_table(spark, tables, "page_fetches"))
    plan = physical(df)
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "Exchange" not in plan
    assert count_nodes_with(df, "regexp_extract_all") == 1


def test_scan_reads_only_needed_columns(spark, tables):
    df = parse_search_pages(read_table(spark, tables, "page_fetches")).select("listing_id", "price_mad")
    plan = physical(df)
    read_schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "run_kind" not in read_schema and "cache_key" not in read_schema and "html" in read_schema


def test_merge_is_one_map_side_combined_aggregation(spark, tables):
    store = read_table(spark, tables, "search_store")
    batch = parse_search_pages(read_table(spark, tables, "page_fetches"))
    merged = insert_if_absent(store, batch, "listing_id", ["seq", "pos"])
    plan = physical(merged)
    assert plan.count("Exchange hashpartitioning(listing_id") == 1
    assert "partial_min_by" in plan


def test_page_store_sorts_no_html(spark, tables):
    def sorted_columns(node):
        if node.nodeName() == "Sort":
            yield node.output().mkString(" ")
        for i in range(node.children().size()):
            yield from sorted_columns(node.children().apply(i))

    for job in (store_jobs.page_store, store_jobs.lookup_cached_pages):
        plan = job(spark, tables)._jdf.queryExecution().executedPlan().initialPlan()
        columns = list(sorted_columns(plan))
        assert columns and not any("html" in c for c in columns)
        assert "ShuffledHashJoin" in plan.toString()


def test_search_items_are_cast_once(spark, tmp_path):
    """A filter on a field of an item must not repeat the cast that makes the fields."""
    schema = "seq bigint, html string, fetched_at timestamp, search_page int"
    spark.createDataFrame([(1, None, None, 1)], schema).write.parquet(str(tmp_path / "pages"))
    rows = parse_search_pages(spark.read.parquet(str(tmp_path / "pages")))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("StructField(isHighlighted,") == 1


def test_small_page_files_share_tasks(spark, tmp_path):
    for i in range(1_000):
        (tmp_path / f"{i:04}.html").write_text(f"<p>{i}", encoding="utf-8")
    pages = read_page_files(spark, str(tmp_path))
    assert pages.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert {(r.file_name, r.html) for r in pages.collect()} == {(f"{i:04}.html", f"<p>{i}") for i in range(1_000)}
