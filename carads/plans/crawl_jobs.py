"""The crawl flows, replayed over stored pages: sequential walk, sampled crawl, link discovery.

No job here touches the network: a planned page is looked up in the page store and
a miss is reported as work for the fetcher. The page store is built only for the
planned URLs (a semi-join against the small, broadcast plan comes first), so the
HTML of unplanned pages is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carads.functions.time import utc_text
from carads.operators import planning as P
from carads.operators.frontier import register_urls
from carads.operators.merge import first_per_key, insert_if_absent, once_per_key
from carads.operators.refetch import change_rates, price_readings, share_visits
from carads.operators.search import SEARCH_LISTING_COLUMNS, parse_search_pages
from carads.plans.common import frontier, pages, search_rows, search_store
from carads.plans.search_jobs import SEARCH_ITEMS_CTE, search_items_cte
from carads.session import new_work_dir, path_exists, reliable_checkpoint
from carads.sources.page_store import cache_key, store_entries


def stored_plan_pages(spark: SparkSession, tables_dir: str, plan: DataFrame) -> DataFrame:
    """Planned pages joined to their page-store entry: the plan's columns plus ``seq``,
    ``fetched_at`` and ``html`` of the entry; planned URLs without an entry are dropped."""
    keys = plan.select("page", cache_key(F.col("url")).alias("cache_key"))
    p = pages(spark, tables_dir).select("url", "seq", "fetched_at", "html")
    planned = p.withColumn("cache_key", cache_key(F.col("url"))).join(F.broadcast(keys.select("cache_key")), "cache_key",
                                                                      "left_semi")
    entries = store_entries(planned)
    return plan.withColumn("cache_key", cache_key(F.col("url"))).join(
        entries.select("cache_key", "seq", "fetched_at", "html"), "cache_key"
    )


def sequential_search_crawl(spark: SparkSession, tables_dir: str, start: int = 1, end: int = 10,
                            template: str = P.SEARCH_URL_TEMPLATE) -> DataFrame:
    """Listings of results pages ``start..end`` from the page store, in page order, up to
    the first stored page that yields none; a page missing from the store is skipped."""
    plan = P.plan_page_range(spark, template, start, end)
    # at most end - start + 1 pages: looked up in the page log once and kept
    stored = reliable_checkpoint(stored_plan_pages(spark, tables_dir, plan).withColumn("search_page", F.col("page")))
    rows = parse_search_pages(stored, extra=["page"])
    present = stored.select(F.lit(1).alias("walk"), "page")
    counts = present.join(rows.groupBy("page").agg(F.count(F.lit(1)).alias("n_listings")), "page", "left")
    counts = counts.select("walk", "page", F.coalesce("n_listings", F.lit(0)).alias("n_listings"))
    kept = P.stop_at_empty_page(counts, "walk", ["page"]).select("page")
    out = rows.join(F.broadcast(kept), "page", "left_semi")
    cols = ["listing_id", "url", "scraped_at", "search_page", "pos"] + [
        c for c in SEARCH_LISTING_COLUMNS if c not in ("listing_id", "url", "scraped_at", "search_page")
    ]
    return out.select(*cols)


def stop_at_empty_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of each sequential crawl run, up to the run's first fetched page yielding none."""
    p = pages(spark, tables_dir).filter((F.col("run_kind") == "sequential") & F.col("html").isNotNull())
    # parsed once: the rows give both the counts and the result
    rows = reliable_checkpoint(once_per_key(parse_search_pages(p, extra=["run_id"]), ["seq", "pos"]).select(
        "run_id", "seq", "pos", "listing_id", "search_page", "url", "price_mad", "parse_errors"))
    index = once_per_key(p.select("seq", "run_id", "search_page"), ["seq"])
    found = rows.groupBy("seq").agg(F.count(F.lit(1)).alias("found"))
    counts = index.join(found, "seq", "left").select(
        "seq", "run_id", "search_page", F.coalesce("found", F.lit(0)).alias("n_listings")
    )
    kept = P.stop_at_empty_page(counts, "run_id", ["search_page", "seq"]).select("seq")
    return rows.join(kept, "seq", "left_semi").select(
        "run_id", "seq", "pos", "listing_id", "search_page", "url", "price_mad", "parse_errors"
    )


class SampledCrawl:
    """The main crawl: a seeded sample of results pages taken from the page store, parsed
    and merged into the search table in draw order, first write per listing wins."""

    def __init__(self, spark: SparkSession, tables_dir: str, template: str = P.SEARCH_URL_TEMPLATE,
                 first: int = P.SAMPLE_FIRST_PAGE, last: int = P.SAMPLE_LAST_PAGE, n: int = P.SAMPLE_SIZE,
                 seed: int = P.SAMPLE_SEED):
        self.spark, self.tables_dir = spark, tables_dir
        self.plan = P.plan_page_sample(P.plan_page_range(spark, template, first, last), n, seed)
        self._rows: DataFrame | None = None
        self._stored: DataFrame | None = None

    def stored(self) -> DataFrame:
        """The planned pages found in the page store (at most the plan's size in pages),
        looked up once and checkpointed."""
        if self._stored is None:
            found = stored_plan_pages(self.spark, self.tables_dir, self.plan).withColumn("search_page", F.col("page"))
            self._stored = reliable_checkpoint(found)
        return self._stored

    def fetch_list(self) -> DataFrame:
        return self.plan.join(self.stored().select("page"), "page", "left_anti")

    def rows(self) -> DataFrame:
        """Parsed rows of the stored planned pages, checkpointed on first use."""
        if self._rows is None:
            extra = [c for c in self.plan.columns if c != "url"]
            self._rows = reliable_checkpoint(parse_search_pages(self.stored(), extra=extra))
        return self._rows

    def table(self) -> DataFrame:
        return insert_if_absent(search_store(self.spark, self.tables_dir), self.rows(), "listing_id", ["draw", "pos"])

    def progress(self) -> DataFrame:
        """Per stored planned page in draw order: listings, running seen and running unique."""
        rows = self.rows()
        stored = self.stored().select("draw", "page")
        found = rows.groupBy("draw").agg(F.count(F.lit(1)).alias("n_listings"))
        store = search_store(self.spark, self.tables_dir).select("listing_id")
        first = rows.groupBy("listing_id").agg(F.min("draw").alias("draw")).join(store, "listing_id", "left_anti")
        new = first.groupBy("draw").agg(F.count(F.lit(1)).alias("new"))
        per_page = stored.join(found, "draw", "left").join(new, "draw", "left").select(
            "draw", "page", F.coalesce("n_listings", F.lit(0)).alias("n_listings"), F.coalesce("new", F.lit(0)).alias("new")
        )
        # at most the plan's size in rows, so plain windows over the whole plan are bounded
        upto = Window.orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
        per_page = per_page.withColumn("seen", F.sum("n_listings").over(upto)).withColumn(
            "new_total", F.sum("new").over(upto))
        n_store = store.agg(F.count(F.lit(1)).alias("n_store"))
        return per_page.crossJoin(F.broadcast(n_store)).select(
            "draw", "page", "n_listings", "seen", (F.col("new_total") + F.col("n_store")).alias("unique_total")
        )

    def counts(self, table: DataFrame) -> DataFrame:
        return table.agg(F.count(F.lit(1)).alias("unique_listings"), F.count("price_mad").alias("priced"))

    def run(self, out_path: str | None = None, pages_per_commit: int = 300) -> DataFrame:
        """Merge the planned pages into the search table at ``out_path``, committing
        ``pages_per_commit`` planned pages at a time, and return the table.

        Each commit appends only listings the table lacks, so a crawl stopped anywhere is
        simply run again, with any ``pages_per_commit``: what is there stays, and pages that
        have since been downloaded are merged too. The parsed rows of the planned pages (at most the plan's size
        in pages) are checkpointed once (see :meth:`rows`), so chunks do not re-read the page log.
        """
        path = out_path or new_work_dir(self.spark, "search_table")
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            search_store(self.spark, self.tables_dir).write.mode("overwrite").parquet(path)
        rows = self.rows()
        for start in range(0, self.plan.count(), pages_per_commit):
            chunk = rows.filter((F.col("draw") > start) & (F.col("draw") <= start + pages_per_commit))
            firsts = first_per_key(chunk, "listing_id", ["draw", "pos"], SEARCH_LISTING_COLUMNS)
            stored = self.spark.read.parquet(path).select("listing_id")
            firsts.join(stored, "listing_id", "left_anti").select(*SEARCH_LISTING_COLUMNS).write.mode("append").parquet(path)
        return self.spark.read.parquet(path)


def sampled_search_crawl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the sampled crawl into ``<out_dir>/search_table`` and write its plan, fetch list,
    progress rows and final counts beside it. Returns the search table."""
    crawl = SampledCrawl(spark, tables_dir)
    base = out_dir or new_work_dir(spark, "sampled_crawl")
    crawl.plan.write.mode("overwrite").parquet(f"{base}/plan")
    crawl.fetch_list().write.mode("overwrite").parquet(f"{base}/fetch_list")
    table = crawl.run(f"{base}/search_table")
    crawl.progress().write.mode("overwrite").parquet(f"{base}/progress")
    crawl.counts(table).write.mode("overwrite").parquet(f"{base}/counts")
    return table


def discovered_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing links found on search pages, one batch per page: ``batch_id`` is the page's
    ``seq`` and ``discovered`` its fetch time as UTC text."""
    rows = search_rows(spark, tables_dir, once=False).filter(F.col("url") != "")
    stamp = utc_text(F.col("scraped_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return rows.select(F.col("seq").alias("batch_id"), stamp.alias("discovered"), "url")


def discover_detail_urls(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Register every listing link of every search page into the frontier and write it."""
    table = register_urls(frontier(spark, tables_dir), discovered_batches(spark, tables_dir))
    path = out_path or new_work_dir(spark, "frontier")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def refetch_schedule(spark: SparkSession, tables_dir: str, budget: float = 1_000, out_path: str | None = None) -> DataFrame:
    """How often to visit each known ad page, so that stored prices stay fresh with ``budget`` visits a day; written and read back."""
    path = out_path or new_work_dir(spark, "refetch_schedule")
    share_visits(change_rates(price_readings(pages(spark, tables_dir))), budget).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sampled_crawl_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress rows of the sampled crawl: per stored planned page in draw order."""
    return SampledCrawl(spark, tables_dir).progress()


def sampled_crawl_fetch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned pages of the sampled crawl that the page store lacks."""
    return SampledCrawl(spark, tables_dir).fetch_list()

STOP_AT_EMPTY_PAGE_SQL = f"""WITH {SEARCH_ITEMS_CTE},
seq_pages AS (SELECT DISTINCT seq, run_id, search_page FROM page_fetches
              WHERE run_kind = 'sequential' AND html IS NOT NULL),
counts AS (SELECT p.seq, p.run_id, p.search_page, count(r.seq) AS n
           FROM seq_pages p LEFT JOIN search_rows r ON r.seq = p.seq GROUP BY p.seq, p.run_id, p.search_page),
stops AS (SELECT run_id, search_page AS stop_page, seq AS stop_seq FROM (
            SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY search_page, seq) AS rn FROM counts WHERE n = 0)
          WHERE rn = 1),
kept AS (SELECT c.seq FROM counts c LEFT JOIN stops s ON s.run_id = c.run_id
         WHERE s.run_id IS NULL OR c.search_page < s.stop_page OR (c.search_page = s.stop_page AND c.seq < s.stop_seq))
SELECT r.run_id, r.seq, r.pos, r.listing_id, r.search_page, r.url, r.price_mad, r.parse_errors
FROM search_rows r JOIN kept k ON k.seq = r.seq"""

DISCOVER_DETAIL_URLS_SQL = f"""WITH {SEARCH_ITEMS_CTE},
links AS (SELECT url AS link, seq, strftime(timezone('UTC', scraped_at), '%Y-%m-%dT%H:%M:%S.%fZ') AS discovered
          FROM search_rows WHERE url <> ''),
firsts AS (SELECT link, arg_min(discovered, seq) AS discovered FROM links GROUP BY link)
SELECT url, discovered, fetched FROM frontier
UNION ALL
SELECT link, discovered, false FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM frontier k WHERE k.url = f.link)"""

_SEARCH_COLUMNS = ", ".join(SEARCH_LISTING_COLUMNS)
_STORE_ENTRIES = """SELECT * FROM (
  SELECT substr(sha256(url), 1, 16) AS cache_key, seq, fetched_at, html,
         row_number() OVER (PARTITION BY substr(sha256(url), 1, 16) ORDER BY seq) AS rn
  FROM page_fetches WHERE html IS NOT NULL) WHERE rn = 1"""
_TEMPLATE_SQL = P.SEARCH_URL_TEMPLATE.replace("{page}", "' || p || '")

SEQUENTIAL_SEARCH_CRAWL_SQL = f"""WITH
planned AS (SELECT p::INTEGER AS page, substr(sha256('{_TEMPLATE_SQL}'), 1, 16) AS cache_key FROM range(1, 11) t(p)),
stored AS (SELECT s.seq, s.seq AS run_id, l.page AS search_page, s.fetched_at, s.html
           FROM planned l JOIN ({_STORE_ENTRIES}) s ON s.cache_key = l.cache_key),
{search_items_cte("SELECT * FROM stored")},
counts AS (SELECT s.search_page AS page, count(r.seq) AS n FROM stored s LEFT JOIN search_rows r ON r.seq = s.seq
           GROUP BY s.search_page),
stop AS (SELECT min(page) AS page FROM counts WHERE n = 0)
SELECT listing_id, url, scraped_at, search_page, pos, title, price_mad, year, mileage_km, mileage_text, transmission,
       fuel, city, city_id, area_id, seller_type, is_shop, is_premium, is_urgent, is_highlighted, is_car_checked,
       n_photos, date_text, category_id, parse_errors
FROM search_rows WHERE (SELECT page FROM stop) IS NULL OR search_page < (SELECT page FROM stop)"""

SAMPLED_SEARCH_CRAWL_SQL = f"""WITH
ranked AS (SELECT p::INTEGER AS page, row_number() OVER (ORDER BY sha256('{P.SAMPLE_SEED}:' || p), p) AS draw
           FROM range({P.SAMPLE_FIRST_PAGE}, {P.SAMPLE_LAST_PAGE + 1}) t(p)),
planned AS (SELECT page, draw, substr(sha256(replace('{P.SEARCH_URL_TEMPLATE}', '{{page}}', page::VARCHAR)), 1, 16) AS cache_key
            FROM ranked WHERE draw <= {P.SAMPLE_SIZE}),
stored AS (SELECT l.draw AS seq, s.seq AS run_id, l.page AS search_page, s.fetched_at, s.html
           FROM planned l JOIN ({_STORE_ENTRIES}) s ON s.cache_key = l.cache_key),
{search_items_cte("SELECT * FROM stored")},
fresh AS (SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY seq, pos) AS rn FROM search_rows r
            WHERE NOT EXISTS (SELECT 1 FROM search_store s WHERE s.listing_id = r.listing_id)) WHERE rn = 1)
SELECT {_SEARCH_COLUMNS} FROM search_store
UNION ALL
SELECT {_SEARCH_COLUMNS} FROM fresh"""
