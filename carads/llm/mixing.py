"""Mix sources to target weights by pivotal dependent rounding.

Each source's target over its size says how often its documents are taken on average. The
whole part is given to all of them; the fractional part is rounded document by document:
two fractional documents trade words at random until one is in or out, so a source's total
never moves. Every task leaves at most one fractional document per source, and these meet
in a reduction tree until one is left per source. A last draw decides that one, and smaller documents are turned
in or out to make up for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carads.llm.words import mix, whole_groups
from carads.operators.running import with_global_rank
from carads.session import reliable_checkpoint

#: A source's words are taken so many times at most.
MOST_COPIES = 3
#: Documents that one task rounds at a level of the tree.
FAN_IN = 50_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, source_size, place, target`` from ``sizes`` (``source, source_size``).

    Sources in code-point order, null last, take the weights in turn and share the sum of
    all sizes by them. No target exceeds ``MOST_COPIES`` times its source's size; what is
    over is shared again by weight among the others.
    """
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    sources = reliable_checkpoint(with_global_rank(sizes, [F.asc_nulls_last("source")], "place").withColumn("weight", turn))
    most = F.col("source_size") * MOST_COPIES
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    share, before = (total or 0) / (weight or 1), -1.0
    while share > before:
        before, full = share, F.col("weight") * share >= most
        given, weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        share = (total - (given or 0)) / weight if weight else share
    return sources.select("source", "source_size", "place", F.least(F.col("weight") * share, most.cast("double")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0, fan_in: int = FAN_IN) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for every row of ``docs``.

    ``size`` counts the words of ``text`` (null: none), ``copies`` is how often the mix takes
    the document and ``taken`` the words it takes so. A source's taken words differ from its
    target by less than one document. The same rows and ``seed`` give the same mix. An empty
    text adds no words, whatever its copies; a null ``source`` is a source, the last one.
    Rows that repeat a ``doc_id`` are separate documents. Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = reliable_checkpoint(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), words.alias("size")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    rows = rows.withColumnRenamed("source", "from").join(targets, F.col("from").eqNullSafe(F.col("source"))).drop("from")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("copies", F.floor(rate)).withColumn("part", rate - F.floor(rate))
    tasks = max(1, -(-rows.count() // fan_in))
    rows, done = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(tasks))), []
    while True:
        dealt = rows.withColumn("task", F.xxhash64("place", "cell")).repartition("task")
        last = tasks == 1
        rounded = reliable_checkpoint(dealt.sortWithinPartitions("task", F.desc("size"), "doc_id").mapInArrow(
            lambda batches, last=last: _round(batches, seed, last), dealt.schema).drop("task"))
        done.append(rounded.filter("part = 0"))
        if last:
            break
        tasks = -(-tasks // 64)
        rows = rounded.filter("part > 0").withColumn("cell", F.col("cell") % tasks)
    for more in done[1:]:
        done[0] = done[0].unionByName(more)
    return done[0].select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def _round(batches: Iterator[pa.RecordBatch], seed: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Round the parts of each group; all but one of its documents become whole, or all if ``last``."""
    for group in whole_groups(batches, "task"):
        part, copies = group.column("part").to_numpy().copy(), group.column("copies").to_numpy().copy()
        sizes = group.column("size").to_numpy()
        keys = mix(group.column("doc_id").fill_null(-1).to_numpy().view(np.uint64)) + np.arange(len(part), dtype=np.uint64)
        draws = (mix(mix(keys) ^ np.uint64(seed + 1)) >> np.uint64(11)) / 2.0**53
        part[sizes == 0] = 0
        open_ = np.flatnonzero(part > 0)
        held = -1
        for at in open_:
            if held < 0:
                held = at
                continue
            p, q, s, t = part[held], part[at], sizes[held], sizes[at]
            up, down = min((1 - p) * s, q * t), min(p * s, (1 - q) * t)  # words that can move to the held one, or from it
            if draws[at] * (up + down) < down:
                p, q, whole = p + up / s, q - up / t, (1 - p) * s <= q * t
            else:
                p, q, whole = p - down / s, q + down / t, p * s <= (1 - q) * t
            part[held], part[at] = (round(p), q) if whole else (p, round(q))
            if whole:
                held = at
            if not 1e-12 < part[held] < 1 - 1e-12:
                part[held], held = round(part[held]), -1
        if last and held >= 0:
            whole = draws[held] < part[held]
            over, part[held] = (whole - part[held]) * sizes[held], whole
            for at in open_[open_ != held]:
                turned = sizes[at] * (1 - 2 * part[at])
                if abs(over + turned) < abs(over):
                    over, part[at] = over + turned, 1 - part[at]
        copies[part == 1] += 1
        part[part == 1] = 0
        for name, values in (("part", part), ("copies", copies)):
            group = group.set_column(group.column_names.index(name), name, pa.array(values))
        yield from group.combine_chunks().to_batches()
