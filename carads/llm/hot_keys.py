"""Joins on keys that a large part of all rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when more than one row in so many holds it; there are at most as many hot keys.
HOT_SHARE = 1_000


def join_hot(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows.join(table, key, how)`` for a ``table`` with at most one row per key.

    Rows with a hot key stay where they are and meet the few rows of ``table`` that they need;
    only the others are shuffled. Both inputs are read several times, so they should be written
    tables or checkpoints. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    hot = F.broadcast(counts.filter(F.col("n") * HOT_SHARE > rows.count()).select(key))
    near = rows.join(hot, key, "left_semi").join(F.broadcast(table.join(hot, key, "left_semi")), key, how)
    return near.unionByName(rows.join(hot, key, "left_anti").join(table, key, how))
