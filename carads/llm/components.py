"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carads.session import reliable_checkpoint


#: A node is a hub when more than one link end in so many is its own; there are at most as many hubs.
HUB_SHARE = 1_000


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, component`` for every identifier that a link names; the component is its smallest identifier.

    Alternating star contraction: larger neighbours are hung under the smallest one, then
    smaller ones are, until nothing moves. The table never exceeds the number of links, the
    links of a hub stay where they are, and each round is cut by a reliable checkpoint.
    Links with a null end and links of an identifier to itself are ignored; no links give
    an empty table.
    """
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))
    )
    links, before = reliable_checkpoint(links.distinct()), None
    while (now := links.agg(F.count("u"), F.sum(F.hash("u", "v"))).first()) != before and now[0]:
        before = now
        turned = links.select(F.col("v").alias("u"), F.col("u").alias("v"))
        both = links.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        least = both.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        least = least.select("u", F.least("u", "m").alias("m"), "n")
        large = reliable_checkpoint(_with_least(turned, least, now[0]).select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = large.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        small = _with_least(large, least, now[0]).select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.unionByName(least.select("u", F.col("m").alias("v"))).filter("u != v")
        links = reliable_checkpoint(small.distinct())
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )


def _with_least(links: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """``links`` with the ``m`` of their ``u`` in ``least``; few nodes have so many links that these must not meet in one task."""
    hub = F.col("n") * HUB_SHARE > 2 * total
    hubs = F.broadcast(least.filter(hub).drop("n"))
    return links.join(hubs, "u").unionByName(links.join(hubs, "u", "left_anti").join(least.filter(~hub).drop("n"), "u"))
