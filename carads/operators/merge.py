"""Keyed table maintenance: first write wins, last write wins, one row per key.

Both merges first reduce the batch to one winner per key with ``min_by``/``max_by``. That
combines on the map side, so a key that fills a third of the batch (a promoted listing
shown on every page) is one row per task before the shuffle. An anti-join on keys then
decides between winners and stored rows, so the stored table is neither aggregated nor sorted whole.
Both merges are idempotent: merging the same batch again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carads.session import reliable_checkpoint


def once_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop delivered copies: rows equal in ``keys`` are copies of one another."""
    return df.dropDuplicates(list(keys))


def _aligned(batch: DataFrame, like: DataFrame) -> list:
    types = {f.name: f.dataType for f in like.schema.fields}
    return [F.col(c).cast(types[c]).alias(c) for c in like.columns]


def insert_if_absent(existing: DataFrame, batch: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Stored rows never change; each new key gets its first batch row in ``order_by`` order.

    ``batch`` must hold ``existing``'s columns plus the ``order_by`` columns, which
    together must order the batch rows of a key completely (copies aside). Stored rows
    pass through untouched; only their keys are compared with the batch's.
    """
    won = batch.groupBy(key).agg(F.min_by(F.struct(*existing.columns), F.struct(*order_by)).alias("_w"))
    new = won.select("_w.*").join(existing.select(key), key, "left_anti")
    return existing.unionByName(new.select(*_aligned(new, existing)))


def upsert_latest(existing: DataFrame, batch: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Each key in the batch gets its last batch row in ``order_by`` order, replacing any
    stored row whole (NULLs included); keys absent from the batch keep their stored row.
    The batch's winners are worked out once and kept by a reliable checkpoint."""
    won = batch.groupBy(key).agg(F.max_by(F.struct(*existing.columns), F.struct(*order_by)).alias("_w")).select("_w.*")
    won = reliable_checkpoint(won.select(*_aligned(won, existing)))
    return existing.join(won.select(key), key, "left_anti").select(*existing.columns).unionByName(won)


def first_per_key(batch: DataFrame, key: str | Sequence[str], order_by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The first row per key in ``order_by`` order, keeping ``cols`` (map-side combined)."""
    keys = [key] if isinstance(key, str) else list(key)
    won = batch.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.struct(*order_by)).alias("_w"))
    return won.select(*keys, *[F.col("_w")[c].alias(c) for c in cols if c not in keys])
