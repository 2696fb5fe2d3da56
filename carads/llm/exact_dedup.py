"""Exact duplicates by sorting content: equal texts end up next to each other.

Rows are range-partitioned by the start of the text and its SHA-256 (sampled splitters, so
the driver only sees short keys), sorted externally, and neighbours are compared in full by
the window over the whole text. A text that more than one row in a thousand holds is dealt
over several ranges, whose winners are compared afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carads.session import reliable_checkpoint

#: A text is hot when more than one row in so many holds it; there are at most as many hot texts.
HOT_SHARE = 1_000
#: Ranges over which the rows of a hot text are dealt.
HOT_RANGES = 64


def mark_copies(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (``doc_id``, ``text``).

    Of equal texts the row with the smallest ``doc_id`` stays, or the largest; ``keep_id``
    is that identifier. A null text equals an empty one. Rows that also repeat the
    ``doc_id`` are copies like any other: one stays. A row without ``doc_id`` stays only
    if its whole group has none. Other columns are ignored.
    """
    runs = _runs(docs.select("doc_id", "text"), keep_largest)
    runs = reliable_checkpoint(runs.select("row.doc_id", "sha", "salt", "keep", "size", "first"))
    best = F.max("keep") if keep_largest else F.min("keep")
    hot = runs.filter("first and salt >= 0").groupBy("sha").agg(best.alias("hot_keep"), F.sum("size").alias("hot_size"))
    # At most HOT_SHARE texts are hot, however many rows there are.
    out = runs.join(F.broadcast(hot), "sha", "left").withColumn("keep_id", F.coalesce("hot_keep", "keep"))
    return out.select("doc_id", "keep_id", F.coalesce("hot_size", "size").alias("group_size"),
                      (F.col("first") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), F.col("sha").alias("text_sha256"))


def drop_copies(docs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, with all their columns."""
    winners = _runs(docs, keep_largest).filter("first").select("row", "sha")
    # A text has at most HOT_RANGES winners, so no window grows with the data.
    place = F.row_number().over(Window.partitionBy("sha").orderBy(_order("row.doc_id", keep_largest)))
    return winners.withColumn("place", place).filter("place = 1").select("row.*")


def _order(column: str, keep_largest: bool):
    return F.desc_nulls_last(column) if keep_largest else F.asc_nulls_last(column)


def _runs(docs: DataFrame, keep_largest: bool) -> DataFrame:
    """Every row with its run of equal texts: whether it comes ``first``, and the run's ``keep`` and ``size``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counts = docs.groupBy(F.xxhash64(text).alias("hash")).agg(F.count("*").alias("n"))
    hot = counts.filter(F.col("n") * HOT_SHARE > docs.count()).select("hash", F.lit(True).alias("hot"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), text.alias("whole"), F.xxhash64(text).alias("hash"))
    rows = rows.join(F.broadcast(hot), "hash", "left").select(
        "row", "whole", F.substring("whole", 1, 32).alias("start"), F.sha2("whole", 256).alias("sha"),
        F.when(F.col("hot"), F.pmod(F.xxhash64("row.doc_id"), F.lit(HOT_RANGES))).otherwise(-1).alias("salt"))
    run = Window.partitionBy("start", "sha", "salt", "whole").orderBy(_order("row.doc_id", keep_largest))
    whole_run = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.repartitionByRange("start", "sha", "salt").select(
        "row", "sha", "salt", (F.row_number().over(run) == 1).alias("first"),
        F.first("row.doc_id").over(whole_run).alias("keep"), F.count("*").over(whole_run).alias("size"))
