"""Near-duplicate documents by chosen-path set similarity search.

A document is the set of its distinct word windows (shingles). Two documents are linked
when their sets have a Jaccard similarity of at least ``percent`` / 100, and a group is a
connected component of such links.

1. Every set becomes a sketch of 64 minwise tokens; equal sets collapse to one document.
2. Independent trees branch the documents: the path so far picks one or two of the 64
   positions, and documents that agree on the token there share a child node. Similar
   documents stay together on some path, so repeated trees bring recall close to one.
   Small nodes are compared exhaustively by sketch, which gives candidate groups.
3. Within a candidate group every link is confirmed on the full sets. Large groups are
   dealt over tasks in blocks. What the blocks leave apart meets all the rest of the group
   where that takes few texts. Where it would take many, as with documents that share a
   template and little else, the group is branched again and documents meet in small nodes,
   so the texts that are sent grow with the documents and not with their pairs.

A candidate group only has to contain the true links, so it is kept as one link per
document; no step lists the pairs of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carads.llm.components import connected_components
from carads.llm.words import mix, texts, whole_groups, window_hashes, word_hashes
from carads.session import reliable_checkpoint

TOKENS = 64
TREES = 12
#: Tree levels after which a node that is still large becomes one candidate group.
LEVELS = 12
#: Nodes of up to so many documents are compared exhaustively.
SMALL_NODE = 2_000
#: Nodes of up to so many documents are branched within one task, larger ones by Spark.
TASK_NODE = 50_000
#: Shingles that one task compares at once; larger candidate groups are dealt in blocks.
TASK_SHINGLES = 2_000_000
#: A group is compared across its blocks if that sends up to so many texts for each of its documents.
TEXTS_SENT = 4

_SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64))[:, None]
_LINK = "a long, b long"


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, trees: int = TREES,
                    task_node: int = TASK_NODE, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` of the group and ``kept`` marks that document.
    Words are runs of characters other than ASCII white space, with A-Z read as a-z; a text
    of fewer than ``words`` words is one shingle. A null, empty or blank text has no shingles
    and is in a group of its own, as is a row without ``doc_id`` (null ``component_id``, kept).
    Rows that repeat a ``doc_id`` count as one document. Other columns are ignored.
    """
    sketches = reliable_checkpoint(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _sketch(batches, words), "doc_id long, n_shingles long, digest binary, tokens binary"))
    sets = sketches.filter("n_shingles > 0 and doc_id is not null")
    unique = sets.groupBy("digest").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    chosen = sets.join(unique.select(F.col("id").alias("doc_id"), "digest"), ["doc_id", "digest"]).dropDuplicates(["doc_id"])
    tokens = reliable_checkpoint(chosen.select(F.col("doc_id").alias("id"), "n_shingles", "tokens"))
    candidates = connected_components(_candidates(tokens, percent, trees, task_node))
    members = candidates.join(tokens.select("id", "n_shingles"), "id")
    members = members.join(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), "id")
    groups = _confirmed(reliable_checkpoint(members), tokens, words, percent, trees, task_shingles)
    found = unique.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    named = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("digest"))
    out = sketches.select("doc_id", "n_shingles", named.alias("digest")).join(found, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _shingles(text: bytes, words: int) -> np.ndarray:
    return np.unique(window_hashes(word_hashes(text, lower=True), words))


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, tokens = [], [], []
        for text in texts(batch.column("text")):
            found = _shingles(text, words)
            least = np.full(TOKENS, 2**64 - 1, dtype=np.uint64)
            for i in range(0, len(found), 4096):
                hashed = (found[None, i : i + 4096] ^ _SEEDS) * np.uint64(0xC2B2AE3D27D4EB4F)
                np.minimum(least, (hashed ^ (hashed >> np.uint64(31))).min(axis=1), out=least)
            sizes.append(len(found))
            digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            tokens.append(mix(least).astype(np.uint32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(tokens, pa.binary())],
            ["doc_id", "n_shingles", "digest", "tokens"])


def _token_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, TOKENS)


def _positions(paths: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The positions each path branches on, 1.25 on average: (which paths, position)."""
    drawn = mix(paths)
    every = np.arange(len(paths))
    second = np.flatnonzero((drawn >> np.uint64(20)) % np.uint64(4) == 0)
    return [(every, (drawn % np.uint64(TOKENS)).astype(int)),
            (second, ((drawn[second] >> np.uint64(40)) % np.uint64(TOKENS)).astype(int))]


def _children(paths: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the child nodes they go to."""
    rows, nodes = [], []
    for which, position in _positions(paths):
        token = tokens[which, position].astype(np.uint64)
        rows.append(which)
        nodes.append(mix(paths[which] ^ (token << np.uint64(8)) ^ position.astype(np.uint64)))
    return np.concatenate(rows), np.concatenate(nodes)


def _branch(batches: Iterator[pa.RecordBatch], trees: int | None = None) -> Iterator[pa.RecordBatch]:
    """Child nodes of every row's node, or the first nodes of ``trees`` trees."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, tokens = batch.column("id").to_numpy(), _token_rows(batch.column("tokens"))
        if trees:
            paths = np.tile(mix(np.arange(1, trees + 1, dtype=np.uint64) << np.uint64(32)), len(ids))
            rows, nodes = _children(paths, np.repeat(tokens, trees, axis=0))
            rows = rows // trees
        else:
            rows, nodes = _children(batch.column("node").to_numpy().view(np.uint64), tokens)
        yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), pa.array(ids[rows])], ["node", "id"])


def _candidates(sketches: DataFrame, percent: int, trees: int, task_node: int) -> DataFrame:
    """Links that connect every pair of similar documents which shares a small node."""
    # 64 tokens agree in percent of the cases, give or take 5; far fewer can't be a link.
    enough = max(1, round(TOKENS * (percent / 100 - 0.24)))
    links = sketches.sparkSession.createDataFrame([], _LINK)
    nodes = sketches.mapInArrow(lambda batches: _branch(batches, trees), "node long, id long")
    for level in range(1, LEVELS + 1):
        sizes = reliable_checkpoint(nodes.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1"))
        shared = nodes.join(sizes, "node")
        small = shared.filter(F.col("size") <= task_node).join(sketches, "id").select("node", "id", "tokens")
        links = links.unionByName(small.repartition("node").sortWithinPartitions("node").mapInArrow(
            lambda batches, level=level: _compare(batches, enough, level), _LINK))
        large = shared.filter(F.col("size") > task_node)
        if sizes.filter(F.col("size") > task_node).isEmpty():
            return links
        if level < LEVELS:
            nodes = reliable_checkpoint(large.join(sketches, "id").select("node", "id", "tokens").mapInArrow(
                _branch, "node long, id long"))
    first = large.groupBy("node").agg(F.min("id").alias("a"))
    return links.unionByName(large.join(first, "node").select("a", F.col("id").alias("b")))


def _compare(batches: Iterator[pa.RecordBatch], enough: int, level: int) -> Iterator[pa.RecordBatch]:
    for group in whole_groups(batches, "node"):
        ids = group.column("id").to_numpy()
        found: list[tuple[np.ndarray, np.ndarray]] = []
        node = np.uint64(group.column("node")[0].as_py() % (1 << 64))
        _descend(node, np.arange(len(ids)), _token_rows(group.column("tokens")), enough, level, found)
        if found:
            a, b = (ids[np.concatenate(x)] for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _descend(node: np.uint64, rows: np.ndarray, tokens: np.ndarray, enough: int, level: int, found: list) -> None:
    if len(rows) > SMALL_NODE and level < LEVELS:
        which, nodes = _children(np.full(len(rows), node), tokens[rows])
        order = np.argsort(nodes, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(nodes[order])) + 1):
            if len(part) > 1:
                _descend(nodes[part[0]], rows[which[part]], tokens, enough, level + 1, found)
    elif len(rows) > SMALL_NODE:
        found.append((np.repeat(rows[:1], len(rows) - 1), rows[1:]))
    else:
        left = rows
        while len(left) > 1:  # spread from document to document until the group is complete
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                at = queue.pop()
                near = np.count_nonzero(tokens[left] == tokens[at], axis=1) >= enough
                if near.any():
                    found.append((np.full(near.sum(), at), left[near]))
                    queue.extend(left[near])
                    left = left[~near]


def _confirmed(members: DataFrame, tokens: DataFrame, words: int, percent: int, trees: int, task_shingles: int) -> DataFrame:
    """Groups by confirmed links; ``members``: ``id, component, n_shingles, text`` of candidate groups."""
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / task_shingles).alias("blocks"), F.ceil(F.count("*") / 16).alias("every"))
    dealt = members.join(blocks, "component")
    block = F.pmod(F.xxhash64("id"), "blocks")
    # Some 16 documents of a group go to all of its blocks and connect what the blocks find.
    guide = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), "every") == 0)
    spread = F.when(guide, _numbers("blocks")).otherwise(F.array(block))
    first = dealt.select("id", F.col("id").alias("label"), "text", "component", F.explode(spread).alias("block"))
    groups = connected_components(_compared(first, ["component", "block"], words, percent))
    if blocks.filter("blocks > 1").isEmpty():
        return groups

    apart = dealt.filter("blocks > 1").join(groups.withColumnRenamed("component", "label"), "id", "left").select(
        F.col("component").alias("node"), "id", F.coalesce("label", "id").alias("label"), "n_shingles")
    meetings = _meetings(reliable_checkpoint(apart.distinct()), tokens, trees, task_shingles)
    more = _compared(meetings.join(members.select("id", "text"), "id"), ["node", "block", "part"], words, percent)
    return connected_components(more.unionByName(groups.select(F.col("id").alias("a"), F.col("component").alias("b"))))


def _numbers(count: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count) - 1)


def _meetings(rows: DataFrame, tokens: DataFrame, trees: int, task_shingles: int) -> DataFrame:
    """Where documents of different confirmed groups meet: ``id, label, node, block, part``.

    ``rows`` are ``node, id, label, n_shingles``; a node is a candidate group at first. In a
    node each document outside the largest confirmed group (``label``) meets every document.
    A node that needs too many texts for this is branched, up to ``LEVELS`` times.
    """
    labels, found = rows.select("id", "label", "n_shingles"), []
    block, part = F.pmod(F.xxhash64("id"), "blocks"), F.pmod(F.xxhash64("id", F.lit(2)), "parts")
    for level in range(LEVELS + 1):
        sizes = rows.groupBy("node", "label").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s")).groupBy("node").agg(
            F.sum("n").alias("n"), F.sum("s").alias("s"), F.max(F.struct("n", "label", "s")).alias("main")).filter("n > main.n")
        sizes = sizes.withColumns({"blocks": F.ceil(F.col("s") / task_shingles),
                                   "parts": F.ceil((F.col("s") - F.col("main.s")) / task_shingles)})
        few = F.expr(f"n * parts + (n - main.n) * (blocks - 1) <= {TEXTS_SENT} * n") | F.lit(level == LEVELS)
        sizes = reliable_checkpoint(sizes.select("node", F.col("main.label").alias("main"), "blocks", "parts", few.alias("few")))
        here = rows.join(sizes, "node")
        meet = here.filter("few").withColumns({"block": block, "part": part})
        found.append(meet.select("id", "label", "node", "block", F.explode(_numbers("parts")).alias("part")))
        found.append(meet.filter("label != main").select(
            "id", "label", "node", F.explode(F.array_remove(_numbers("blocks"), F.col("block"))).alias("block"), "part"))
        if sizes.filter("not few").isEmpty():
            break
        many = here.filter("not few").select("node", "id").join(tokens, "id").select("node", "id", "tokens")
        branched = many.mapInArrow(lambda batches, first=level == 0: _branch(batches, trees if first else None), "node long, id long")
        rows = reliable_checkpoint(branched.distinct().join(labels, "id"))
    return reduce(DataFrame.unionByName, found)


def _compared(rows: DataFrame, keys: list[str], words: int, percent: int) -> DataFrame:
    task = rows.select(F.xxhash64(*keys).alias("task"), "id", "label", "text")
    return task.repartition("task").sortWithinPartitions("task").mapInArrow(
        lambda batches: _confirm(batches, words, percent), _LINK)


def _confirm(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for group in whole_groups(batches, "task"):
        ids, first = np.unique(group.column("id").to_numpy(), return_index=True)
        labels = np.unique(group.column("label").to_numpy()[first], return_inverse=True)[1]
        if len(ids) < 2 or not labels.any():
            continue
        sets = [_shingles(t, words) for t in texts(group.column("text").combine_chunks().take(pa.array(first)))]
        sizes = np.array([len(s) for s in sets])
        shingles = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        links, waiting = [], np.ones(len(ids), dtype=bool)
        held = np.zeros(shingles.max() + 1, dtype=bool)
        while True:
            # Documents of the largest group need no look of their own: all others look at them.
            largest = np.bincount(labels).argmax()
            todo = np.flatnonzero(waiting & (labels != largest))
            if not len(todo):
                break
            at = todo[0]
            waiting[at] = False
            own = shingles[starts[at] : starts[at] + sizes[at]]
            held[own] = True
            shared = np.add.reduceat(held[shingles], starts, dtype=np.int64)
            held[own] = False
            near = 100 * shared >= percent * (sizes + sizes[at] - shared)
            for label in np.unique(labels[near]):
                if label != labels[at]:
                    links.append((ids[at], ids[np.flatnonzero(near & (labels == label))[0]]))
                    labels[labels == label] = labels[at]
        if links:
            a, b = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
