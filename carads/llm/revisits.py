"""Resolve WARC revisit records: which stored response a "not modified" answer stands for.

An as-of join: every revisit gets the latest earlier full response of the same canonical
URL. Records are range-partitioned by URL and time, so a URL with any share of the records is
spread over tasks; one row per partition carries the last response across the edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carads.session import reliable_checkpoint

#: A revisit's headers that never replace those of the stored response: they describe the
#: message or the connection, not the resource.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")
TRACKING = r"^(utm_[^=]*|gclid|fbclid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """The URL without scheme, ``www.``, default port, fragment, last slash and tracking
    parameters, its host in lower case and its parameters sorted."""
    bare = F.regexp_replace(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def plain_headers(headers: Column) -> Column:
    """Headers with names in lower case; of repeated names the first counts, null is none."""
    names = F.transform(F.map_keys(headers), F.lower)
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    first = F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1)
    return F.coalesce(F.map_from_entries(first), F.create_map().cast("map<string,string>"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit in ``records`` with the response it stands for.

    ``records``: ``record_id, url, fetched_at, kind`` (``response`` or ``revisit``), ``headers``.
    Returns ``record_id, url, fetched_at, response_id, resolution, headers``. ``resolution`` is
    ``resolved``, ``no_response`` (no earlier full response of the URL, or a null ``url`` or
    ``fetched_at``) or ``changed`` (the ETags differ, or the dates of last modification if either has no ETag). A resolved
    revisit has the response's headers, updated by its own except :data:`KEPT_HEADERS`; any
    other keeps its own. Records of the same time count as earlier by smaller ``record_id``.
    Rows of other kinds and other columns are ignored.
    """
    order = [F.col("site"), F.col("fetched_at"), F.col("record_id")]
    rows = records.filter(F.col("kind").isin("response", "revisit")).select(
        "record_id", "url", "fetched_at", "kind", plain_headers(F.col("headers")).alias("headers"), canonical_url(F.col("url")).alias("site"))
    rows = rows.withColumn("full", F.when((F.col("kind") == "response") & F.col("fetched_at").isNotNull(), F.struct("record_id", "headers")))
    rows = reliable_checkpoint(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))

    # One row per partition: its last URL, and that URL's last response so far.
    place = F.struct("site", "fetched_at", "record_id")
    ends = rows.groupBy("part").agg(F.max("site").alias("end"))
    ends = rows.join(F.broadcast(ends), "part").filter("site = end").groupBy("part", "end").agg(
        F.max_by("full", F.when(F.col("full").isNotNull(), place)).alias("last"))
    so_far = F.last("last", ignorenulls=True).over(Window.partitionBy("end").orderBy("part"))
    ends = ends.withColumn("last", so_far).withColumn("carried", F.struct("end", "last"))
    carried = ends.select((F.col("part")).alias("part"), "carried")
    parts = rows.select("part").distinct().join(carried, "part", "left")
    carried = parts.select("part", F.last("carried", ignorenulls=True).over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))

    here = F.last("full", ignorenulls=True).over(Window.partitionBy("part", "site").orderBy("fetched_at", "record_id"))
    before = F.when(F.col("carried.end") == F.col("site"), F.col("carried.last"))
    found = rows.withColumn("here", here).filter("kind = 'revisit'").join(F.broadcast(carried), "part", "left")
    usable = F.col("site").isNotNull() & F.col("fetched_at").isNotNull()
    found = found.withColumn("response", F.when(usable, F.coalesce("here", before)))
    old, new = F.col("response.headers"), F.col("headers")
    # Weak and strong tags compare alike for "not modified"; dates count only where a tag is missing.
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    changed = F.coalesce(tag(old) != tag(new), old["last-modified"] != new["last-modified"], F.lit(False))
    resolution = F.when(F.col("response").isNull(), "no_response").when(changed, "changed").otherwise("resolved")
    update = F.map_filter(new, lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter(old, lambda name, _: ~F.array_contains(F.map_keys(update), name)), update)
    return found.select("record_id", "url", "fetched_at", F.col("response.record_id").alias("response_id"), resolution.alias("resolution"),
                        F.when(resolution == "resolved", merged).otherwise(new).alias("headers"))


def with_payload(resolved: DataFrame, records: DataFrame) -> DataFrame:
    """``resolved`` revisits with the ``payload`` of their response, null where there is none."""
    known = F.when(F.col("resolution") == "resolved", F.col("response_id"))
    payloads = records.filter("kind = 'response'").select(F.col("record_id").alias("stored_id"), "payload")
    return resolved.join(payloads, known == F.col("stored_id"), "left").drop("stored_id")
