"""Running totals and global ranks without funnelling a table through one task.

A window with an ``ORDER BY`` but no ``PARTITION BY`` sorts the whole input in a
single task, and one partition key may hold a third of all rows. These helpers
range-partition the rows instead, compute totals per partition (a table with one
row per partition and group), turn them into offsets, and finish with windows
that are local to a range partition. The range assignment is frozen with a
reliable checkpoint, so both passes see the same partitions even if an executor
is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carads.session import reliable_checkpoint


def _ranged(df: DataFrame, order: Sequence[str | Column], n: int | None) -> DataFrame:
    spark = df.sparkSession
    n = n or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    return reliable_checkpoint(ranged)


def running_sum(
    df: DataFrame,
    value: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    out: str = "running",
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``partition_by`` group whose
    ``order_by`` key is at or before this row's (the order must be total within a group)."""
    parts = list(partition_by)
    ranged = _ranged(df, parts + list(order_by), num_ranges)
    totals = ranged.groupBy("_pid", *parts).agg(F.sum(value).alias("_t"))
    before = Window.partitionBy(*parts).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *parts, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    if not parts:
        # one row per range partition: a size bound known before running
        offsets = F.broadcast(offsets)
    local = Window.partitionBy("_pid", *parts).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    joined = ranged.join(offsets, ["_pid", *parts])
    return joined.withColumn(out, F.sum(value).over(local) + F.col("_off")).drop("_pid", "_off")


def with_global_rank(df: DataFrame, order_by: Sequence[str | Column], out: str = "rank", num_ranges: int | None = None) -> DataFrame:
    """Add ``out``, the 1-based position of each row in ``order_by`` order (which must be total)."""
    ranged = _ranged(df.withColumn("_one", F.lit(1)), list(order_by), num_ranges)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    local = Window.partitionBy("_pid").orderBy(*order_by)
    joined = ranged.join(offsets, "_pid")
    return joined.withColumn(out, F.row_number().over(local) + F.col("_off")).drop("_pid", "_off", "_one")


def with_previous(
    df: DataFrame, value: str, key: str, order_by: Sequence[str], out: str = "previous", num_ranges: int | None = None
) -> DataFrame:
    """Add ``out``: ``value`` of the row just before this one among rows of the same ``key``
    in ``order_by`` order (NULL for a key's first row); the order must be total per key.

    A hot key spans several range partitions; the last row of each partition (a table
    with one row per partition) carries the value across partition boundaries.
    """
    ranged = _ranged(df, [key, *order_by], num_ranges)
    last = ranged.groupBy("_pid").agg(
        F.max_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), F.struct(key, *order_by)).alias("_last")
    )
    prev = F.broadcast(last.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_edge")))
    local = Window.partitionBy("_pid", key).orderBy(*order_by)
    joined = ranged.join(prev, "_pid", "left")
    first_here = F.row_number().over(local) == 1
    edge = F.when(F.col("_edge.k") == F.col(key), F.col("_edge.v"))
    return joined.withColumn(out, F.when(first_here, edge).otherwise(F.lag(value).over(local))).drop("_pid", "_edge")
