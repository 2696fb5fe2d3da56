"""Stable shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, without a ring table.
One more shard takes its share of rows from all others, and no other row moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carads.operators.running import running_sum


def jump_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each 64-bit key."""
    keys, shard, ahead = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    while len(moving := np.flatnonzero(ahead < shards)):
        shard[moving] = ahead[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (keys[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; null is a key too."""
    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_shard(hashes.to_numpy(), shards), dtype="int32")

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``docs`` rows as ``doc_id, size, text_crc32, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 8, ``slot`` numbers a shard's rows from 0 without
    gaps in ``doc_id`` order, and ``grown_shard`` is the shard if there were one more. A null
    text counts as empty, rows without ``doc_id`` share one shard, and rows that repeat a
    ``doc_id`` go to the same shard with a slot each. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       shard_of(F.col(key), shards).alias("shard"), shard_of(F.col(key), shards + 1).alias("grown_shard"),
                       F.lit(1).alias("one"))
    placed = running_sum(rows, "one", ["doc_id"], ["shard"], "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"), "grown_shard")
