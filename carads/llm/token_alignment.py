"""Alignment of two tokenizers over a corpus, by pointer jumping.

The tokens of both tokenizers are stretches of the same bytes. Every token points to the token
farthest to the right that overlaps it. Following pointers leads from a token to the last one of
its group, the smallest stretch where tokens of both sides end together; replacing each pointer by
its pointer's pointer finds that in a few steps for all tokens of many documents at once.

How well a pair of vocabulary entries fits is told by the corpus: how many overlaps join the two.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from carads.llm.word_tokens import byte_letters
from carads.llm.words import small_batches
from carads.session import new_work_dir

#: How a byte-level vocabulary cuts a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pairs that hold more than one link in so many are frequent; there are at most as many.
FREQUENT = 100_000

_LINKS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())]))


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, links`` for every row of ``docs`` (``doc_id``, ``text``).

    Side A encodes a space and the text with the byte-level vocabulary of a tokenizer file, side B
    the text with a piece model that puts the space there itself; both files must lie at the same
    path on every machine. ``groups`` lists the ids group by group, ``a1,a2|b1;a3|b2,b3``; ``links``
    has every pair of ids with overlapping tokens and how often it occurs. Names of special tokens in a text are plain
    text. Null and empty texts, and those that either side does not give back byte for byte, have
    no tokens: counts of 0 and nothing listed. Other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _align(batches, byte_file, piece_file),
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, n: long>>")


def score_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its ``links``.

    A pair's count is the number of links that hold it in all of ``aligned``. ``count_sum`` adds
    the counts of a row's links, and ``n_best`` tells how many of them hold a pair with the highest
    count of its id of side B, ties included. Rows without links have zeros.
    """
    spark, kept = aligned.sparkSession, [c for c in aligned.columns if c != "links"]
    path = new_work_dir(spark, "token_links")
    aligned.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("at"), "links").write.parquet(path)
    rows = spark.read.parquet(path)
    links = rows.select("at", F.inline("links"))

    path = new_work_dir(spark, "token_pairs")
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts.write.parquet(path)
    counts = spark.read.parquet(path)
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    scored = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))

    # Frequent pairs, few whatever the corpus, meet their links where these lie; only links of rare ones are shuffled.
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = F.col("count") * frequent > total
    often = F.broadcast(scored.filter(common))
    seldom = links.join(often, ["a", "b"], "left_anti").join(scored.filter(~common), ["a", "b"])
    sums = links.join(often, ["a", "b"]).unionByName(seldom, allowMissingColumns=True).groupBy("at").agg(
        F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    zero = lambda column: F.coalesce(column, F.lit(0).cast("long")).alias(column)
    return rows.drop("links").join(sums, "at", "left").select("row.*", zero("n_best"), zero("count_sum"))


class Side:
    """A vocabulary: how it encodes texts, and the bytes of every id."""

    def __init__(self, encode, tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(token) for token in tokens])


@lru_cache(maxsize=1)
def byte_side(path: str) -> Side:
    """A byte-level vocabulary; it encodes a space before each text."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters, special = byte_letters(), {token["content"] for token in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    merges = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Side(lambda texts: [merges.encode_ordinary(" " + text) for text in texts], tokens)


@lru_cache(maxsize=1)
def piece_side(path: str) -> Side:
    """A piece model, which marks spaces with U+2581 and names single bytes <0xHH>."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
    return Side(lambda texts: model.encode(texts, num_threads=1), tokens)


def _align(batches: Iterator[pa.RecordBatch], byte_file: str, piece_file: str) -> Iterator[pa.RecordBatch]:
    sides = byte_side(byte_file), piece_side(piece_file)
    # An id's text with what follows it: another id of its side, or the end of its side of the group.
    texts_of = [f"{i}{end}" for side, ends in zip(sides, (",|", ",;")) for i in range(len(side.tokens)) for end in ends]
    for batch in small_batches(batches, "text", 1 << 20):
        texts = [text or "" for text in batch.column("text").to_pylist()]
        encoded = [side.encode(texts) for side in sides]
        for i, text in enumerate(texts):
            whole = f" {text}".encode()
            if not text or any(b"".join(map(side.tokens.__getitem__, ids[i])) != whole for side, ids in zip(sides, encoded)):
                encoded[0][i] = encoded[1][i] = []
        yield _aligned(batch.column("doc_id"), encoded, sides, texts_of)


def _aligned(doc_ids: pa.Array, encoded: list[list[list[int]]], sides: tuple[Side, Side], texts_of: list[str]) -> pa.RecordBatch:
    counts = [np.array([len(ids) for ids in side]) for side in encoded]
    a, b = (np.fromiter((i for ids in side for i in ids), np.int64, n.sum()) for side, n in zip(encoded, counts))
    doc = np.repeat(np.arange(len(doc_ids)), counts[0])
    size_a, end_a, end_b = sides[0].sizes[a], np.cumsum(sides[0].sizes[a]), np.cumsum(sides[1].sizes[b])

    # Farthest overlapping token of the other side; a token of B that ends with its group points to itself.
    last_b = np.searchsorted(end_b, end_a)
    last_a = np.searchsorted(end_a, end_b)
    closes = end_a[last_a] == end_b if len(b) else np.zeros(0, dtype=bool)
    pointer = np.concatenate([len(a) + last_b, np.where(closes, len(a) + np.arange(len(b)), last_a)])
    while not np.array_equal(further := pointer[pointer], pointer):
        pointer = further
    last = np.flatnonzero(closes)
    group_a, group_b = (np.searchsorted(last, pointer[side] - len(a)) for side in (slice(0, len(a)), slice(len(a), None)))

    # Groups as text: all ids in order of group, then side.
    ends = [np.append(group[1:] != group[:-1], True)[: len(group)] for group in (group_a, group_b)]
    text_ids = np.empty(len(a) + len(b), np.int64)
    text_ids[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a + ends[0]
    text_ids[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = 2 * (len(sides[0].tokens) + b) + ends[1]
    pieces, bounds = list(map(texts_of.__getitem__, text_ids.tolist())), np.append(0, np.cumsum(counts[0] + counts[1])).tolist()
    groups = ["".join(pieces[i:j])[:-1] for i, j in zip(bounds, bounds[1:])]

    first_b = np.searchsorted(end_b, end_a - size_a, side="right")
    linked = last_b - first_b + 1
    other = np.arange(linked.sum()) - np.repeat(np.cumsum(linked) - linked - first_b, linked)
    n_a, n_b = len(sides[0].tokens), len(sides[1].tokens)
    pairs, n = np.unique((np.repeat(doc * n_a + a, linked)) * n_b + b[other], return_counts=True)
    links = pa.StructArray.from_arrays([pa.array(pairs // n_b % n_a, pa.int32()), pa.array(pairs % n_b, pa.int32()), pa.array(n, pa.int64())],
                                       fields=list(_LINKS.value_type))
    starts = np.searchsorted(pairs // (n_a * n_b), np.arange(len(doc_ids) + 1)).astype(np.int32)
    last_doc = np.searchsorted(np.cumsum(counts[1]), last, side="right")
    per_doc = [counts[0], counts[1], np.bincount(last_doc, minlength=len(doc_ids)), np.bincount(doc, linked, len(doc_ids))]
    return pa.RecordBatch.from_arrays(
        [doc_ids, *(pa.array(x.astype(np.int64)) for x in per_doc), pa.array(groups, pa.string()), pa.ListArray.from_arrays(starts, links).cast(_LINKS)],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
