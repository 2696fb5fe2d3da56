"""Jobs over search-result pages: extraction steps, the search table and its reports.

Each function takes a session and the folder holding the crawl tables, and returns
a DataFrame. Parsing is narrow; shuffles happen only where rows of one listing,
one page or one day must meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carads.functions.time import utc_date
from carads.operators import search as S
from carads.operators.merge import insert_if_absent as merge_first, once_per_key
from carads.operators.running import running_sum, with_previous
from carads.operators.pages import with_payload
from carads.plans.common import pages, search_rows, search_store
from carads.session import reliable_checkpoint
from carads.plans.sql_snippets import PAYLOAD_RE, distance, jbool, jfalsy, jint, jtext, last_entry


def extract_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, url, payload`` per page: the embedded data script's text, unchanged."""
    p = with_payload(pages(spark, tables_dir).select("seq", "url", "html")).select("seq", "url", "payload")
    return once_per_key(p, ["seq"])


def explode_search_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return once_per_key(S.explode_search_items(pages(spark, tables_dir)), ["seq", "pos"]).select(
        "seq", F.col("pos").cast("int"), "item"
    )


def pivot_search_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return once_per_key(S.pivot_search_params(pages(spark, tables_dir)), ["seq", "pos"]).select(
        "seq", F.col("pos").cast("int"), "year", "mileage_text", "transmission", "fuel"
    )


def parse_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = S.mileage_entries(pages(spark, tables_dir))
    return once_per_key(rows, ["seq", "pos", "entry_no"]).select(
        "seq", F.col("pos").cast("int"), F.col("entry_no").cast("int"), "mileage_text", "mileage_km"
    )


def assign_listing_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return once_per_key(S.assign_listing_id(pages(spark, tables_dir)), ["seq", "pos"]).select(
        "seq", F.col("pos").cast("int"), "listing_id", "has_id"
    )


def flag_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return once_per_key(S.flag_parse_errors(pages(spark, tables_dir)), ["seq", "pos"]).select(
        "seq", F.col("pos").cast("int"), "parse_errors"
    )


def parse_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_rows(spark, tables_dir)


def merged_search_table(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The search table after merging every parsed row, first write per listing wins.

    With ``columns``, only ``listing_id`` and those columns are merged, so the shuffle
    carries nothing else (the winner per listing is the same row either way).
    """
    store = search_store(spark, tables_dir)
    batch = search_rows(spark, tables_dir, once=False)
    if columns is not None:
        keep = ["listing_id", *[c for c in columns if c != "listing_id"]]
        store, batch = store.select(*keep), batch.select(*keep, "seq", "pos")
    return merge_first(store, batch, "listing_id", ["seq", "pos"])


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_search_table(spark, tables_dir)


def price_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``unique_listings, priced`` of the merged search table."""
    return merged_search_table(spark, tables_dir, ["price_mad"]).agg(
        F.count(F.lit(1)).alias("unique_listings"), F.count("price_mad").alias("priced")
    )


def search_page_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per search page arrival: ``seq, run_id, search_page, failed`` (narrow, no HTML)."""
    p = pages(spark, tables_dir).filter(F.col("search_page").isNotNull())
    p = p.select("seq", "run_id", "search_page", F.col("html").isNull().alias("failed"))
    return once_per_key(p, ["seq"])


def crawl_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search page in arrival order: listings found, running listings seen in its run,
    and running distinct listings in the store plus everything parsed so far."""
    index = search_page_index(spark, tables_dir)
    rows = search_rows(spark, tables_dir).filter(F.col("search_page").isNotNull()).select("seq", "listing_id")
    rows = reliable_checkpoint(rows)  # parsed once for both counts
    found = rows.groupBy("seq").agg(F.count(F.lit(1)).alias("found"))
    store = search_store(spark, tables_dir).select("listing_id")
    first_seen = rows.groupBy("listing_id").agg(F.min("seq").alias("seq")).join(store, "listing_id", "left_anti")
    new_at = first_seen.groupBy("seq").agg(F.count(F.lit(1)).alias("new"))
    n_store = store.agg(F.count(F.lit(1)).alias("n_store"))
    per_page = (
        index.join(found, "seq", "left").join(new_at, "seq", "left")
        .select("seq", "run_id", "search_page", "failed",
                F.when(~F.col("failed"), F.coalesce("found", F.lit(0))).alias("n_listings"),
                F.coalesce("new", F.lit(0)).alias("new"))
        .withColumn("n_count", F.coalesce("n_listings", F.lit(0)))
    )
    per_page = running_sum(per_page, "n_count", ["seq"], ["run_id"], out="seen")
    per_page = running_sum(per_page, "new", ["seq"], out="new_total")
    out = per_page.crossJoin(F.broadcast(n_store))
    return out.select(
        "seq", "run_id", "search_page", F.col("n_listings").cast("bigint"),
        F.when(~F.col("failed"), F.col("seen")).cast("bigint").alias("seen"),
        F.when(~F.col("failed"), F.col("new_total") + F.col("n_store")).cast("bigint").alias("unique_total"),
    )


def listing_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = search_rows(spark, tables_dir, extra=["run_id"])
    return rows.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("seq").alias("pages"),
        F.countDistinct("run_id").alias("runs"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        F.min("price_mad").alias("min_price"),
        F.max("price_mad").alias("max_price"),
    )


def search_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sighting whose price differs from the listing's previous priced sighting, by fetch time."""
    rows = search_rows(spark, tables_dir).filter(F.col("price_mad").isNotNull()).select(
        "listing_id", "scraped_at", "seq", "pos", "price_mad"
    )
    prev = with_previous(rows, "price_mad", "listing_id", ["scraped_at", "seq", "pos"], out="old_price")
    return prev.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("price_mad"))).select(
        "listing_id", F.col("scraped_at").alias("changed_at"), "seq", "pos", "old_price",
        F.col("price_mad").alias("new_price"),
    )


def top_repeated_listings(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    counts = search_rows(spark, tables_dir).groupBy("listing_id").agg(F.count(F.lit(1)).alias("sightings"))
    order = [F.col("sightings").desc(), F.col("listing_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "listing_id", "sightings")


def new_listings_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings seen for the first time per UTC day (absent from the store), with a running total.

    The running total is over days, a table whose size is bounded by the calendar.
    """
    rows = search_rows(spark, tables_dir, once=False).select("listing_id", "scraped_at")
    first = rows.groupBy("listing_id").agg(F.min("scraped_at").alias("first"))
    new = first.join(search_store(spark, tables_dir).select("listing_id"), "listing_id", "left_anti")
    days = new.groupBy(utc_date(F.col("first")).alias("day")).agg(F.count(F.lit(1)).alias("new_listings"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("day", "new_listings", F.sum("new_listings").over(w).alias("running_total"))


def approx_distinct_listings_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = search_rows(spark, tables_dir)
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.approx_count_distinct("listing_id", rsd=0.01).alias("distinct_listings"),
    )


def approx_heavy_listings(
    spark: SparkSession, tables_dir: str, report_share: float = 0.0075, tracked: int = 10000
) -> DataFrame:
    """Listings holding a large share of all sightings, from a frequent-items sketch.

    The sketch tracks ``tracked`` items per task and merges across tasks; its count
    error is a small fraction of all rows, so reporting estimates of at least
    ``report_share`` of the rows returns every listing at 1% or more and none below 0.5%.
    """
    rows = search_rows(spark, tables_dir)
    k = int(1 / report_share) + 1
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(listing_id, {k}, {tracked})").alias("top"),
    )
    top = agg.select("n", F.explode("top").alias("t"))
    return top.filter(F.col("t.count") >= F.col("n") * report_share).select(
        F.col("t.item").alias("listing_id"), F.col("t.count").cast("bigint").alias("est_sightings")
    )


# Reference SQL (DuckDB, over views named after the tables) for the search-page jobs above.
# The payload is found with RE2 after comments are removed, and the items are read with
# DuckDB's JSON functions, so none of the Spark parsing is shared.

_ALL_SEARCH_PAGES = "SELECT DISTINCT seq, run_id, search_page, fetched_at, html FROM page_fetches WHERE html IS NOT NULL"


def search_items_cte(page_source: str = _ALL_SEARCH_PAGES) -> str:
    """The search-parse CTEs over ``page_source``, a query giving ``seq, run_id, search_page,
    fetched_at, html``; ends with ``search_rows`` (one row per item with an id)."""
    return _SEARCH_ITEMS_TEMPLATE.replace("@PAGES@", page_source)


_SEARCH_ITEMS_TEMPLATE = f"""
pages AS (@PAGES@),
payloads AS (
  SELECT seq, run_id, search_page, fetched_at,
         nullif(regexp_extract(regexp_replace(html, '<!--.*?(?:-->|$)', '', 'gs'), '{PAYLOAD_RE}', 1, 's'), '') AS payload
  FROM pages),
arrays AS (
  SELECT seq, run_id, search_page, fetched_at,
         json_extract(payload, '$.props.pageProps.componentProps.ads.ads') AS arr
  FROM payloads WHERE json_valid(payload)),
elements AS (
  SELECT seq, run_id, search_page, fetched_at, arr, unnest(range(json_array_length(arr)::BIGINT)) AS i
  FROM arrays WHERE json_type(arr) = 'ARRAY'),
items AS (
  SELECT seq, run_id, search_page, fetched_at, i::INTEGER AS pos, json_extract(arr, '$[' || i || ']') AS it
  FROM elements),
objects AS (
  SELECT *, CASE WHEN json_type(it, '$.params.secondary') = 'ARRAY'
                 THEN list_filter(CAST(json_extract(it, '$.params.secondary') AS JSON[]), lambda e: json_type(e) = 'OBJECT')
                 ELSE []::JSON[] END AS entries,
         CASE WHEN NOT {jfalsy('it', '$.listId')} THEN {jtext('it', '$.listId')}
              WHEN NOT {jfalsy('it', '$.id')} THEN {jtext('it', '$.id')} ELSE '' END AS listing_id
  FROM items WHERE json_type(it) = 'OBJECT'),
params AS (
  SELECT *, list_filter(entries, lambda e: json_extract_string(e, '$.key') = 'mileage_exact') AS mileage
  FROM objects),
search_rows AS (
  SELECT seq, pos, run_id, listing_id,
         coalesce({jtext('it', '$.href')}, '') AS url, fetched_at AS scraped_at, search_page,
         {jtext('it', '$.subject')} AS title, {jint('it', '$.price.value')} AS price_mad,
         {last_entry('entries', 'regdate', 'value')} AS year,
         {distance(last_entry('entries', 'mileage_exact', 'fullValue'))} AS mileage_km,
         {last_entry('entries', 'mileage_exact', 'fullValue')} AS mileage_text,
         {last_entry('entries', 'bv', 'value')} AS transmission, {last_entry('entries', 'fuel', 'value')} AS fuel,
         {jtext('it', '$.location')} AS city, {jtext('it', '$.cityId')} AS city_id,
         {jtext('it', '$.areaId')} AS area_id, {jtext('it', '$.seller.type')} AS seller_type,
         {jbool('it', '$.isShop')} AS is_shop, {jbool('it', '$.isPremium')} AS is_premium,
         {jbool('it', '$.isUrgent')} AS is_urgent, {jbool('it', '$.isHighlighted')} AS is_highlighted,
         {jbool('it', '$.isCarChecked')} AS is_car_checked,
         (CASE WHEN json_type(it, '$.images') = 'ARRAY' THEN json_array_length(it, '$.images') ELSE 0 END)::INTEGER
           AS n_photos,
         {jtext('it', '$.date')} AS date_text, {jtext('it', '$.category.id')} AS category_id,
         list_concat(CASE WHEN json_type(it, '$.price.value') IS NULL OR json_type(it, '$.price.value') = 'NULL'
                          THEN ['no_price'] ELSE []::VARCHAR[] END,
                     list_transform(list_filter(mileage, lambda e: ({distance("json_extract_string(e, '$.fullValue')")}) IS NULL),
                                    lambda e: 'bad_mileage')) AS parse_errors
  FROM params WHERE listing_id <> '')"""

SEARCH_ITEMS_CTE = search_items_cte()

_LISTING_COLUMNS = ("listing_id, url, scraped_at, search_page, title, price_mad, year, mileage_km, mileage_text, "
                    "transmission, fuel, city, city_id, area_id, seller_type, is_shop, is_premium, is_urgent, "
                    "is_highlighted, is_car_checked, n_photos, date_text, category_id, parse_errors")

PARSE_SEARCH_PAGES_SQL = f"WITH {SEARCH_ITEMS_CTE} SELECT seq, pos, {_LISTING_COLUMNS} FROM search_rows"

ASSIGN_LISTING_ID_SQL = f"""WITH {SEARCH_ITEMS_CTE}
SELECT seq, pos, listing_id, listing_id <> '' AS has_id FROM objects"""

_MERGED_CTE = f"""{SEARCH_ITEMS_CTE},
merged AS (
  SELECT {_LISTING_COLUMNS} FROM search_store
  UNION ALL
  SELECT {_LISTING_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY seq, pos) AS rn FROM search_rows r
    WHERE NOT EXISTS (SELECT 1 FROM search_store s WHERE s.listing_id = r.listing_id)) WHERE rn = 1)"""

INSERT_IF_ABSENT_SQL = f"WITH {_MERGED_CTE} SELECT * FROM merged"

PRICE_COVERAGE_SQL = f"""WITH {_MERGED_CTE}
SELECT count(*)::BIGINT AS unique_listings, count(price_mad)::BIGINT AS priced FROM merged"""

LISTING_SIGHTINGS_SQL = f"""WITH {SEARCH_ITEMS_CTE}
SELECT listing_id, count(*)::BIGINT AS sightings, count(DISTINCT seq)::BIGINT AS pages,
       count(DISTINCT run_id)::BIGINT AS runs, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
       min(price_mad) AS min_price, max(price_mad) AS max_price
FROM search_rows GROUP BY listing_id"""

TOP_REPEATED_LISTINGS_SQL = f"""WITH {SEARCH_ITEMS_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, listing_id))::INTEGER AS rank, listing_id,
       count(*)::BIGINT AS sightings
FROM search_rows GROUP BY listing_id ORDER BY rank LIMIT 20"""

SEARCH_PRICE_CHANGES_SQL = f"""WITH {SEARCH_ITEMS_CTE},
priced AS (
  SELECT listing_id, scraped_at, seq, pos, price_mad,
         lag(price_mad) OVER (PARTITION BY listing_id ORDER BY scraped_at, seq, pos) AS old_price
  FROM search_rows WHERE price_mad IS NOT NULL)
SELECT listing_id, scraped_at AS changed_at, seq, pos, old_price, price_mad AS new_price
FROM priced WHERE old_price IS NOT NULL AND old_price <> price_mad"""

NEW_LISTINGS_PER_DAY_SQL = f"""WITH {SEARCH_ITEMS_CTE},
firsts AS (
  SELECT listing_id, min(scraped_at) AS first FROM search_rows r
  WHERE NOT EXISTS (SELECT 1 FROM search_store s WHERE s.listing_id = r.listing_id) GROUP BY listing_id),
days AS (SELECT CAST(timezone('UTC', first) AS DATE) AS day, count(*) AS n FROM firsts GROUP BY 1)
SELECT day, n::BIGINT AS new_listings, (sum(n) OVER (ORDER BY day))::BIGINT AS running_total FROM days"""

PIVOT_SEARCH_PARAMS_SQL = f"""WITH {SEARCH_ITEMS_CTE}
SELECT seq, pos, {last_entry('entries', 'regdate', 'value')} AS year,
       {last_entry('entries', 'mileage_exact', 'fullValue')} AS mileage_text,
       {last_entry('entries', 'bv', 'value')} AS transmission, {last_entry('entries', 'fuel', 'value')} AS fuel
FROM objects"""

FLAG_PARSE_ERRORS_SQL = f"""WITH {SEARCH_ITEMS_CTE}
SELECT seq, pos,
       list_concat(CASE WHEN json_type(it, '$.price.value') IS NULL OR json_type(it, '$.price.value') = 'NULL'
                        THEN ['no_price'] ELSE []::VARCHAR[] END,
                   list_transform(list_filter(mileage, lambda e: ({distance("json_extract_string(e, '$.fullValue')")}) IS NULL),
                                  lambda e: 'bad_mileage')) AS parse_errors
FROM params"""

EXTRACT_PAYLOAD_SQL = f"""
SELECT seq, url,
       nullif(regexp_extract(regexp_replace(html, '<!--.*?(?:-->|$)', '', 'gs'), '{PAYLOAD_RE}', 1, 's'), '') AS payload
FROM (SELECT DISTINCT seq, url, html FROM page_fetches)"""

PARSE_DISTANCE_SQL = f"""WITH {SEARCH_ITEMS_CTE},
entries AS (SELECT seq, pos, unnest(mileage) AS e, unnest(range(1, len(mileage) + 1)) AS entry_no FROM params)
SELECT seq, pos, entry_no::INTEGER AS entry_no, json_extract_string(e, '$.fullValue') AS mileage_text,
       {distance("json_extract_string(e, '$.fullValue')")} AS mileage_km
FROM entries"""

NEW_LISTING_ALERTS_SQL = f"""WITH {SEARCH_ITEMS_CTE},
fresh AS (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY seq, pos) AS rn FROM search_rows r
  WHERE NOT EXISTS (SELECT 1 FROM search_store s WHERE s.listing_id = r.listing_id))
SELECT listing_id, seq, pos, scraped_at AS first_seen_at, url, price_mad FROM fresh WHERE rn = 1"""

CRAWL_PROGRESS_SQL = f"""WITH {SEARCH_ITEMS_CTE},
idx AS (SELECT DISTINCT seq, run_id, search_page, html IS NULL AS failed FROM page_fetches WHERE search_page IS NOT NULL),
found AS (SELECT seq, count(*) AS n FROM search_rows WHERE search_page IS NOT NULL GROUP BY seq),
firsts AS (SELECT listing_id, min(seq) AS seq FROM search_rows r
           WHERE search_page IS NOT NULL AND NOT EXISTS (SELECT 1 FROM search_store s WHERE s.listing_id = r.listing_id)
           GROUP BY listing_id),
fresh AS (SELECT seq, count(*) AS n FROM firsts GROUP BY seq),
per AS (SELECT i.seq, i.run_id, i.search_page, i.failed,
               CASE WHEN NOT i.failed THEN coalesce(f.n, 0) END AS n_listings, coalesce(w.n, 0) AS new
        FROM idx i LEFT JOIN found f ON f.seq = i.seq LEFT JOIN fresh w ON w.seq = i.seq)
SELECT seq, run_id, search_page, n_listings::BIGINT AS n_listings,
       CASE WHEN NOT failed THEN (sum(coalesce(n_listings, 0)) OVER (PARTITION BY run_id ORDER BY seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT END AS seen,
       CASE WHEN NOT failed THEN (sum(new) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                                  + (SELECT count(*) FROM search_store))::BIGINT END AS unique_total
FROM per"""
