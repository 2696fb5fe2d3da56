"""Jobs over detail pages: extraction steps, the listings table and its analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carads.functions.text import PHONE_PATTERN
from carads.operators import detail as D
from carads.operators.merge import once_per_key, upsert_latest as merge_last
from carads.plans.common import detail_rows, frontier, listing_store, pages
from carads.plans.search_jobs import INSERT_IF_ABSENT_SQL, merged_search_table
from carads.plans.sql_snippets import PAYLOAD_RE, jbool, jfalsy, jint, jtext
from carads.plans.sql_snippets import strip_ws as sql_strip
from carads.session import new_work_dir, reliable_checkpoint
from carads.sources.page_files import read_page_files
from carads.sources.tables import spread


def _per_page(op, spark: SparkSession, tables_dir: str) -> DataFrame:
    return once_per_key(op(pages(spark, tables_dir)), ["seq"])


def locate_detail_ad(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_page(D.locate_detail_ad, spark, tables_dir)


def resolve_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_page(D.resolve_refs, spark, tables_dir)


def pivot_detail_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_page(D.pivot_detail_params, spark, tables_dir)


def collect_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_page(D.collect_equipment, spark, tables_dir)


def count_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_page(D.count_photos, spark, tables_dir)


def redact_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_page(D.redact_phones, spark, tables_dir)


def parse_detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detail_rows(spark, tables_dir)


def parse_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_page(D.parse_yield, spark, tables_dir)


def parse_yield_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    y = parse_yield(spark, tables_dir)
    return y.agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("is_ad")).cast("bigint").alias("parsed"),
        F.count_if(F.col("storable")).cast("bigint").alias("storable"),
    ).select(
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce("parsed", F.lit(0)).cast("bigint").alias("parsed"),
        F.coalesce("storable", F.lit(0)).cast("bigint").alias("storable"),
    )


def storable_batch(spark: SparkSession, tables_dir: str, page_filter=None) -> DataFrame:
    """Parsed detail rows with an id; page copies are left in, since they tie in the merge."""
    rows = detail_rows(spark, tables_dir, once=False, page_filter=page_filter)
    return rows.filter(F.col("listing_id") != "")


def loaded_listings(spark: SparkSession, tables_dir: str, page_filter=None, columns: list[str] | None = None) -> DataFrame:
    """The listings table after upserting every storable detail row, newest fetch wins.

    With ``columns``, only ``listing_id`` and those columns are merged (and parsed), so
    the shuffle carries nothing else.
    """
    store = listing_store(spark, tables_dir)
    batch = storable_batch(spark, tables_dir, page_filter)
    if columns is not None:
        keep = ["listing_id", *[c for c in columns if c != "listing_id"]]
        store = store.select(*keep)
        batch = batch.select(*keep, *[c for c in ("scraped_at", "seq") if c not in keep])
    return merge_last(store, batch, "listing_id", ["scraped_at", "seq"])


def upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_listings(spark, tables_dir)


def load_detail_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert every detail page into the listings table and write the result to
    ``<out_dir>/listings``, with ``stats`` (store counters) and ``yield`` (pages, ad pages,
    storable listings) beside it. Returns the listings table.

    The table goes to a fresh folder (never over its own input), so a failed run leaves
    the previous table intact and a re-run gives the same table.
    """
    from carads.plans.store_jobs import store_counts

    base = out_dir or new_work_dir(spark, "detail_load")
    # parse once: the parsed rows feed both the upsert and the yield counts
    parsed = reliable_checkpoint(detail_rows(spark, tables_dir, once=False))
    batch = parsed.filter(F.col("listing_id") != "")
    merge_last(listing_store(spark, tables_dir), batch, "listing_id", ["scraped_at", "seq"]).write.mode(
        "overwrite").parquet(f"{base}/listings")
    table = spark.read.parquet(f"{base}/listings")
    store_counts(table, frontier(spark, tables_dir)).write.mode("overwrite").parquet(f"{base}/stats")
    n_pages = pages(spark, tables_dir).select("seq").distinct().agg(F.count(F.lit(1)).alias("pages"))
    found = parsed.agg(F.count_distinct("seq").alias("parsed"),
                       F.count_distinct(F.when(F.col("listing_id") != "", F.col("seq"))).alias("storable"))
    n_pages.crossJoin(found).select(*[F.col(c).cast("bigint") for c in ("pages", "parsed", "storable")]).write.mode(
        "overwrite").parquet(f"{base}/yield")
    return table


def load_page_files(spark: SparkSession, folder: str, listings: DataFrame, front: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Upsert the ads of a folder of cached page files into ``listings`` and return the result.

    Files count in code-point order of their names, the last one of a listing wins, and a row's
    ``url`` is ``data/raw/html/`` and the file name. The table is written to
    ``<out_dir>/listings``, with ``stats`` (store counters for it and the frontier ``front``)
    and ``stored`` (how many pages gave a listing) beside it.
    """
    from carads.plans.store_jobs import store_counts

    base = out_dir or new_work_dir(spark, "page_file_load")
    files = read_page_files(spark, folder).select(
        "file_name", F.concat(F.lit("data/raw/html/"), "file_name").alias("url"), F.col("modified_at").alias("fetched_at"),
        F.lit(0).cast("bigint").alias("seq"), "html")
    ads = reliable_checkpoint(D.parse_detail_pages(spread(files), extra=["file_name"]).filter(F.col("listing_id") != ""))
    merge_last(listings, ads, "listing_id", ["file_name"]).write.mode("overwrite").parquet(f"{base}/listings")
    table = spark.read.parquet(f"{base}/listings")
    store_counts(table, front).write.mode("overwrite").parquet(f"{base}/stats")
    ads.agg(F.count(F.lit(1)).alias("stored")).write.mode("overwrite").parquet(f"{base}/stored")
    return table


def listings_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2024-04-01T00:00:00Z") -> DataFrame:
    """The listings table rebuilt from the stored table and detail fetches made up to ``as_of``.

    The time filter reaches the Parquet scan, so later pages are never read.
    """
    cutoff = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    return loaded_listings(spark, tables_dir, page_filter=F.col("fetched_at") <= F.lit(cutoff))


_COMPARED = [c for c in D.LISTING_COLUMNS if c != "listing_id"]


def listing_upsert_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Change log of one detail load: per listing from the batch, inserted, updated or
    unchanged, with the names of the changed columns in table order. The loaded table
    and the change log are written side by side (``listings``, ``changes``)."""
    base = out_dir or new_work_dir(spark, "detail_load_changes")
    batch = reliable_checkpoint(storable_batch(spark, tables_dir))  # parsed once
    merge_last(listing_store(spark, tables_dir), batch, "listing_id", ["scraped_at", "seq"]).write.mode(
        "overwrite").parquet(f"{base}/listings")
    batch_ids = batch.select("listing_id").distinct()
    after = spark.read.parquet(f"{base}/listings").join(batch_ids, "listing_id", "left_semi")
    before = listing_store(spark, tables_dir)
    b = before.select("listing_id", F.struct(*_COMPARED).alias("old"))
    joined = after.select("listing_id", F.struct(*_COMPARED).alias("new")).join(b, "listing_id", "left")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col("new")[c].eqNullSafe(F.col("old")[c]), F.lit(c)) for c in _COMPARED
    ]))
    change = F.when(F.col("old").isNull(), F.lit("inserted")).when(F.array_size(diffs) > 0, F.lit("updated")).otherwise(
        F.lit("unchanged")
    )
    out = joined.select("listing_id", change.alias("change"),
                        F.when(F.col("old").isNotNull(), diffs).alias("changed_columns"))
    out.write.mode("overwrite").parquet(f"{base}/changes")
    return spark.read.parquet(f"{base}/changes")


def city_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = loaded_listings(spark, tables_dir, columns=["city", "price_mad"])
    return t.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"), F.count("price_mad").alias("priced"),
        F.avg("price_mad").cast("double").alias("avg_price"),
    )


def equipment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = loaded_listings(spark, tables_dir, columns=["equipment"])
    t = t.select("listing_id", F.explode(F.array_distinct("equipment")).alias("option"))
    return t.filter(F.col("option").isNotNull()).groupBy("option").agg(F.count(F.lit(1)).alias("listings"))


def _trim_lower(c: str):
    from carads.functions.text import strip_ws

    return F.lower(strip_ws(F.col(c)))


def price_stats_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = loaded_listings(spark, tables_dir, columns=["brand", "model", "year", "price_mad"])
    t = t.filter(F.col("price_mad").isNotNull())
    g = t.select(_trim_lower("brand").alias("brand_key"), _trim_lower("model").alias("model_key"), "year", "price_mad")
    return g.groupBy("brand_key", "model_key", "year").agg(
        F.count(F.lit(1)).alias("n"), F.min("price_mad").alias("min_price"), F.max("price_mad").alias("max_price"),
        F.avg("price_mad").cast("double").alias("avg_price"),
    )


def price_quantiles_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th/50th/90th percentile prices per brand and model (rank error well under 1%)."""
    t = loaded_listings(spark, tables_dir, columns=["brand", "model", "price_mad"]).filter(F.col("price_mad").isNotNull())
    g = t.select(_trim_lower("brand").alias("brand_key"), _trim_lower("model").alias("model_key"), "price_mad")
    q = F.percentile_approx("price_mad", [0.1, 0.5, 0.9], 10000)
    agg = g.groupBy("brand_key", "model_key").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("brand_key", "model_key", "n", F.col("q")[0].cast("bigint").alias("p10"),
                      F.col("q")[1].cast("bigint").alias("p50"), F.col("q")[2].cast("bigint").alias("p90"))


def relisted_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of listing ids sharing a fingerprint (title, brand, model, year, mileage, city)."""
    t = loaded_listings(spark, tables_dir, columns=["title", "brand", "model", "year", "mileage_raw", "city"])
    parts = [_trim_lower("title"), _trim_lower("brand"), _trim_lower("model"), F.col("year"),
             F.col("mileage_raw"), F.col("city")]
    fp = F.when(F.greatest(*[p.isNull() for p in parts]) == F.lit(False), F.struct(*parts))
    keyed = t.select("listing_id", fp.alias("fp")).filter(F.col("fp").isNotNull())
    groups = keyed.groupBy("fp").agg(F.array_sort(F.collect_list("listing_id")).alias("listing_ids"))
    groups = groups.filter(F.array_size("listing_ids") >= 2)
    return groups.select(F.col("listing_ids")[0].alias("group_id"), "listing_ids",
                         F.array_size("listing_ids").cast("bigint").alias("n"))


def match_search_to_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = merged_search_table(spark, tables_dir, ["price_mad"]).select("listing_id", F.col("price_mad").alias("search_price"),
                                                      F.lit(True).alias("in_search"))
    d = loaded_listings(spark, tables_dir, columns=["price_mad"]).select("listing_id", F.col("price_mad").alias("detail_price"),
                                                  F.lit(True).alias("in_detail"))
    j = s.join(d, "listing_id", "full")
    return j.select(
        "listing_id", F.coalesce("in_search", F.lit(False)).alias("in_search"),
        F.coalesce("in_detail", F.lit(False)).alias("in_detail"), "search_price", "detail_price",
        (F.col("search_price") != F.col("detail_price")).alias("price_differs"),
    )


def mileage_scale_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = merged_search_table(spark, tables_dir, ["mileage_km"]).filter(F.col("mileage_km").isNotNull())
    d = loaded_listings(spark, tables_dir, columns=["mileage_raw"]).filter(F.col("mileage_raw").isNotNull())
    j = s.join(d, "listing_id")
    return j.select("listing_id", "mileage_km", "mileage_raw",
                    F.when(F.col("mileage_raw") != 0, F.col("mileage_km") / F.col("mileage_raw")).alias("ratio"))


def export_flat(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The stored listings table in flat form, written as Parquet and read back."""
    from carads.operators.export import flatten_listings

    flat = flatten_listings(listing_store(spark, tables_dir))
    path = out_path or new_work_dir(spark, "export_flat")
    flat.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, over views named after the tables) for the flat export.

EXPORT_FLAT_SQL = """
SELECT listing_id, url, strftime(timezone('UTC', scraped_at), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS scraped_at,
       title, description, price_mad, price_text, brand, model, year, mileage_raw, mileage_unit, fuel,
       transmission, doors, fiscal_power, condition, origin, first_owner, city, area, seller_type,
       seller_active_ads, is_premium::INTEGER AS is_premium, is_urgent::INTEGER AS is_urgent, list_time,
       n_photos, to_json(equipment) AS equipment, to_json(parse_errors) AS parse_errors
FROM listing_store
"""


# Reference SQL (DuckDB) for the detail-page jobs: RE2 payload match, the entity map read as a
# MAP (keys in document order), pointers followed with map lookups.
DETAIL_PAGES_CTE = f"""
pages AS (SELECT DISTINCT seq, url, fetched_at, html FROM page_fetches WHERE html IS NOT NULL),
payloads AS (
  SELECT seq, url, fetched_at,
         nullif(regexp_extract(regexp_replace(html, '<!--.*?(?:-->|$)', '', 'gs'), '{PAYLOAD_RE}', 1, 's'), '') AS payload
  FROM pages),
maps AS (
  SELECT seq, url, fetched_at, CAST(json_extract(payload, '$.props.pageProps.apolloState') AS MAP(VARCHAR, JSON)) AS ents
  FROM payloads
  WHERE json_valid(payload) AND json_type(payload, '$.props.pageProps.apolloState') = 'OBJECT'),
roots AS (
  SELECT *, CAST(ents['ROOT_QUERY'] AS MAP(VARCHAR, JSON)) AS root FROM maps
  WHERE json_type(ents['ROOT_QUERY']) = 'OBJECT'),
candidates AS (
  SELECT *, json_extract(root[list_filter(map_keys(root), lambda k: contains(k, 'getPublishedAd'))[1]], '$.ad') AS cand
  FROM roots),
resolved AS (
  SELECT seq, url, fetched_at, ents,
         CASE WHEN json_extract(cand, '$.__ref') IS NOT NULL
              THEN CASE WHEN json_type(cand, '$.__ref') = 'VARCHAR' THEN ents[json_extract_string(cand, '$.__ref')] END
              ELSE cand END AS ad
  FROM candidates),
ads AS (
  SELECT * FROM resolved WHERE json_type(ad) = 'OBJECT' AND ad::VARCHAR <> '{{}}'),
ad_params AS (
  SELECT *,
    list_filter(list_concat(
      CASE WHEN json_type(ad, '$.params.primary') = 'ARRAY' THEN CAST(json_extract(ad, '$.params.primary') AS JSON[]) ELSE []::JSON[] END,
      CASE WHEN json_type(ad, '$.params.secondary') = 'ARRAY' THEN CAST(json_extract(ad, '$.params.secondary') AS JSON[]) ELSE []::JSON[] END),
      lambda e: json_type(e) = 'OBJECT' AND json_extract(e, '$.id') IS NOT NULL) AS entries,
    CASE WHEN json_type(ad, '$.params.extra') = 'ARRAY'
         THEN list_filter(CAST(json_extract(ad, '$.params.extra') AS JSON[]), lambda e: json_type(e) = 'OBJECT' AND NOT ({jfalsy('e', '$.booleanValue')}))
         ELSE []::JSON[] END AS options
  FROM ads)"""


def _param(entries: str, pid: str) -> str:
    e = f"list_filter({entries}, lambda e: json_extract_string(e, '$.id') = '{pid}')[-1]"
    return (f"CASE WHEN json_type({e}, '$.textValue') IS NULL OR json_type({e}, '$.textValue') = 'NULL' "
            f"THEN json_extract({e}, '$.numericValue') ELSE json_extract({e}, '$.textValue') END")


def _ref_name(node: str) -> str:
    target = (f"CASE WHEN json_extract({node}, '$.__ref') IS NOT NULL THEN CASE WHEN json_type({node}, '$.__ref') = 'VARCHAR' "
              f"THEN ents[json_extract_string({node}, '$.__ref')] END ELSE {node} END")
    return f"json_extract_string({target}, '$.name')"


_MILEAGE = _param("entries", "mileage_exact")
DETAIL_SELECT = f"""
  seq, CASE WHEN NOT {jfalsy('ad', '$.listId')} THEN {jtext('ad', '$.listId')}
            WHEN NOT {jfalsy('ad', '$.adId')} THEN {jtext('ad', '$.adId')} ELSE '' END AS listing_id,
  url, fetched_at AS scraped_at, {jtext('ad', '$.title')} AS title,
  CASE WHEN {jtext('ad', '$.description')} <> ''
       THEN regexp_replace({jtext('ad', '$.description')}, '{PHONE_PATTERN}', '[PHONE]', 'g') END AS description,
  {jint('ad', '$.price.withoutCurrency')} AS price_mad, {jtext('ad', '$.price.withCurrency')} AS price_text,
  {", ".join(f"json_extract_string({_param('entries', pid)}, '$') AS {col}" for col, pid in D.DETAIL_PARAM_NAMES.items() if col in ("brand", "model", "year"))},
  CASE WHEN json_type({_MILEAGE}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string({_MILEAGE}, '$') AS DOUBLE)
       WHEN json_type({_MILEAGE}) = 'VARCHAR' AND regexp_full_match(json_extract_string({_MILEAGE}, '$'), '[+-]?[0-9]+(\\.[0-9]+)?')
       THEN CAST(json_extract_string({_MILEAGE}, '$') AS DOUBLE) END AS mileage_raw,
  json_extract_string(list_filter(entries, lambda e: json_extract_string(e, '$.id') = 'mileage_exact')[-1], '$.unit') AS mileage_unit,
  {", ".join(f"json_extract_string({_param('entries', pid)}, '$') AS {col}" for col, pid in D.DETAIL_PARAM_NAMES.items() if col not in ("brand", "model", "year"))},
  {_ref_name("json_extract(ad, '$.location.city')")} AS city, {_ref_name("json_extract(ad, '$.location.area')")} AS area,
  {jtext('ad', '$.sellerType')} AS seller_type, {jint('ad', '$.seller.numberOfActiveAds')} AS seller_active_ads,
  {jbool('ad', '$.isPremium')} AS is_premium, {jbool('ad', '$.isUrgent')} AS is_urgent,
  {jtext('ad', '$.listTime')} AS list_time,
  (CASE WHEN json_type(ad, '$.media.images') = 'ARRAY' AND json_array_length(ad, '$.media.images') > 0
        THEN json_array_length(ad, '$.media.images')
        WHEN NOT {jfalsy('ad', '$.media.defaultImage')} THEN 1 ELSE 0 END)::INTEGER AS n_photos,
  CASE WHEN len(options) > 0 THEN list_transform(options, lambda e: json_extract_string(e, '$.id')) END AS equipment,
  list_concat(CASE WHEN json_type(ad, '$.price.withoutCurrency') IS NULL OR json_type(ad, '$.price.withoutCurrency') = 'NULL'
                   THEN ['no_price'] ELSE []::VARCHAR[] END,
              CASE WHEN json_type({_MILEAGE}) IS NULL OR json_type({_MILEAGE}) = 'NULL'
                   THEN ['no_mileage'] ELSE []::VARCHAR[] END) AS parse_errors"""

PARSE_DETAIL_PAGES_SQL = f"WITH {DETAIL_PAGES_CTE} SELECT {DETAIL_SELECT} FROM ad_params"

_LOADED_CTE = f"""{DETAIL_PAGES_CTE},
detail_rows AS (SELECT {DETAIL_SELECT} FROM ad_params),
loaded AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {", ".join(D.LISTING_COLUMNS)}, row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, seq DESC) AS rn
    FROM detail_rows WHERE listing_id <> '') WHERE rn = 1
  UNION ALL
  SELECT {", ".join(D.LISTING_COLUMNS)} FROM listing_store s
  WHERE NOT EXISTS (SELECT 1 FROM detail_rows r WHERE r.listing_id = s.listing_id AND r.listing_id <> ''))"""

UPSERT_LATEST_SQL = f"WITH {_LOADED_CTE} SELECT * FROM loaded"

CITY_LISTING_COUNTS_SQL = f"""WITH {_LOADED_CTE}
SELECT city, count(*)::BIGINT AS listings, count(price_mad)::BIGINT AS priced, avg(price_mad)::DOUBLE AS avg_price
FROM loaded GROUP BY city"""

EQUIPMENT_COUNTS_SQL = f"""WITH {_LOADED_CTE},
options AS (SELECT listing_id, unnest(list_distinct(equipment)) AS option FROM loaded)
SELECT option, count(*)::BIGINT AS listings FROM options WHERE option IS NOT NULL GROUP BY option"""

PRICE_STATS_BY_MODEL_SQL = f"""WITH {_LOADED_CTE}
SELECT lower({sql_strip('brand')}) AS brand_key, lower({sql_strip('model')}) AS model_key, year,
       count(*)::BIGINT AS n, min(price_mad) AS min_price, max(price_mad) AS max_price, avg(price_mad)::DOUBLE AS avg_price
FROM loaded WHERE price_mad IS NOT NULL GROUP BY ALL"""

_STEP_COLUMNS = {
    "resolve_refs": ["city", "area", "seller_active_ads"],
    "pivot_detail_params": [*D.DETAIL_PARAM_NAMES, "mileage_raw", "mileage_unit"],
    "collect_equipment": ["equipment"],
    "count_photos": ["n_photos"],
    "redact_phones": ["description"],
}
RESOLVE_REFS_SQL, PIVOT_DETAIL_PARAMS_SQL, COLLECT_EQUIPMENT_SQL, COUNT_PHOTOS_SQL, REDACT_PHONES_SQL = (
    f"WITH {DETAIL_PAGES_CTE}, detail_rows AS (SELECT {DETAIL_SELECT} FROM ad_params) "
    f"SELECT seq, {', '.join(cols)} FROM detail_rows"
    for cols in _STEP_COLUMNS.values()
)

LISTINGS_AS_OF_SQL = UPSERT_LATEST_SQL.replace(
    "FROM page_fetches WHERE html IS NOT NULL",
    "FROM page_fetches WHERE html IS NOT NULL AND fetched_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'", 1)

PARSE_YIELD_SQL = f"""WITH {DETAIL_PAGES_CTE},
every_page AS (SELECT DISTINCT seq, url FROM page_fetches),
found AS (SELECT {DETAIL_SELECT} FROM ad_params)
SELECT p.seq, p.url, f.seq IS NOT NULL AS is_ad, f.listing_id,
       coalesce(f.listing_id <> '', false) AS storable
FROM every_page p LEFT JOIN found f USING (seq)"""

PARSE_YIELD_COUNT_SQL = f"""WITH y AS ({PARSE_YIELD_SQL})
SELECT count(*)::BIGINT AS pages, count(*) FILTER (WHERE is_ad)::BIGINT AS parsed,
       count(*) FILTER (WHERE storable)::BIGINT AS storable FROM y"""

MATCH_SEARCH_TO_DETAIL_SQL = f"""WITH {_LOADED_CTE}, s AS ({INSERT_IF_ABSENT_SQL})
SELECT coalesce(s.listing_id, d.listing_id) AS listing_id, s.listing_id IS NOT NULL AS in_search,
       d.listing_id IS NOT NULL AS in_detail, s.price_mad AS search_price, d.price_mad AS detail_price,
       CASE WHEN s.price_mad IS NOT NULL AND d.price_mad IS NOT NULL THEN s.price_mad <> d.price_mad END AS price_differs
FROM s FULL OUTER JOIN loaded d ON s.listing_id = d.listing_id"""

MILEAGE_SCALE_AUDIT_SQL = f"""WITH {_LOADED_CTE}, s AS ({INSERT_IF_ABSENT_SQL})
SELECT s.listing_id, s.mileage_km, d.mileage_raw,
       CASE WHEN d.mileage_raw <> 0 THEN s.mileage_km / d.mileage_raw END AS ratio
FROM s JOIN loaded d ON s.listing_id = d.listing_id
WHERE s.mileage_km IS NOT NULL AND d.mileage_raw IS NOT NULL"""

RELISTED_ADS_SQL = f"""WITH {_LOADED_CTE},
fp AS (SELECT listing_id, lower({sql_strip('title')}) AS t, lower({sql_strip('brand')}) AS b,
              lower({sql_strip('model')}) AS m, year, mileage_raw, city FROM loaded),
groups AS (
  SELECT list_sort(list(listing_id)) AS ids FROM fp
  WHERE t IS NOT NULL AND b IS NOT NULL AND m IS NOT NULL AND year IS NOT NULL AND mileage_raw IS NOT NULL
        AND city IS NOT NULL
  GROUP BY t, b, m, year, mileage_raw, city HAVING count(*) >= 2)
SELECT ids[1] AS group_id, ids AS listing_ids, len(ids)::BIGINT AS n FROM groups"""

_DIFFS = "[" + ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _COMPARED) + "]"
LISTING_UPSERT_CHANGES_SQL = f"""WITH {_LOADED_CTE},
batch AS (SELECT DISTINCT listing_id FROM detail_rows WHERE listing_id <> ''),
n AS (SELECT * FROM loaded WHERE listing_id IN (SELECT listing_id FROM batch))
SELECT n.listing_id,
       CASE WHEN o.listing_id IS NULL THEN 'inserted'
            WHEN len(list_filter({_DIFFS}, lambda x: x IS NOT NULL)) > 0 THEN 'updated' ELSE 'unchanged' END AS change,
       CASE WHEN o.listing_id IS NOT NULL THEN list_filter({_DIFFS}, lambda x: x IS NOT NULL) END AS changed_columns
FROM n LEFT JOIN listing_store o ON o.listing_id = n.listing_id"""
