"""Remove passages that an earlier document already has, by hashing stretches of text.

Text is cut where its own words say so (at the least word hash of every ``CUT`` consecutive
words), so a passage is cut alike wherever it stands and however its lines are wrapped. From
each cut, one stretch goes on and one goes back to the first cut that makes it long enough to
be a passage. Cutting at line feeds too gives more stretches, by which repeated lines are found
from their first word to their last. Stretch digests are grouped over all documents, the
earliest document keeps its copy, and later ones lose what repeated stretches cover. Common
short lines and phrases stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carads.llm.hot_keys import HOT_SHARE
from carads.llm.words import run_hashes, texts, word_hashes, word_spans
from carads.session import reliable_checkpoint

#: Any so many consecutive words hold a cut.
CUT = 11
#: Least words of a stretch. A passage of 50 words has cuts at least 50 - 2 * CUT words apart,
#: wherever it stands, and so holds a whole stretch.
LEAST_WORDS = 25

_SPAN = "array<struct<start: long, length: long, first_doc_id: long>>"


def remove_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, text, removed`` for every row of ``docs`` (``doc_id``, ``text``).

    ``text`` is what stays and ``removed`` lists what went, by start and length in characters
    of the original text, with the document that has it first: the one with the smallest
    ``doc_id``, or the document itself for its own repeats. Words are compared with A-Z read
    as a-z and white space ignored. Null and empty texts come back as they are; rows without
    ``doc_id`` lose only their own repeats, and rows that share a ``doc_id`` do not count as
    repeats of each other. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    stretches = docs.filter("doc_id is not null").mapInArrow(lambda batches: _digests(batches, least_words), "stretch long, doc_id long")
    firsts = reliable_checkpoint(stretches.groupBy("stretch").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")).filter("first < last"))
    # Few stretches can hold more than one repeated row in HOT_SHARE. Their rows meet them where they lie, and are then dealt out evenly.
    hot = F.col("n") * HOT_SHARE > (firsts.agg(F.sum("n")).first()[0] or 0)
    later = stretches.join(F.broadcast(firsts.filter(hot).select("stretch", F.col("first").alias("hot_first"))), "stretch", "left")
    later = later.withColumn("key", F.when(F.col("hot_first").isNull(), F.col("stretch")).otherwise(F.xxhash64("stretch", "doc_id")))
    later = later.join(firsts.filter(~hot).select(F.col("stretch").alias("key"), F.col("first").alias("cold_first")), "key", "left")
    later = later.select("doc_id", "stretch", F.coalesce("hot_first", "cold_first").alias("first")).filter("doc_id > first")
    # A document's list is no longer than its text.
    known = later.groupBy("doc_id").agg(F.collect_set(F.struct("stretch", "first")).alias("seen"))
    known = known.select(F.col("doc_id").alias("id"), "seen.stretch", "seen.first")
    return docs.join(known, docs.doc_id == known.id, "left").select("doc_id", "text", "stretch", "first").mapInArrow(
        lambda batches: _clean(batches, least_words), f"doc_id long, text string, removed {_SPAN}")


def _stretches(text: bytes, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, first word and end of every stretch, in text order."""
    words = word_hashes(text, lower=True)
    least = max(least_words, 1)
    if len(words) < least:
        return (np.empty(0, np.int64),) * 3
    chosen = np.zeros(len(words) + 1, dtype=bool)
    if len(words) >= CUT:
        windows = np.lib.stride_tricks.sliding_window_view(words, CUT)
        chosen[np.arange(len(windows)) + windows.argmin(axis=1)] = True
    chosen[[0, -1]] = True
    with_lines = chosen.copy()
    with_lines[np.searchsorted(word_spans(text)[0], np.flatnonzero(np.frombuffer(text, np.uint8) == 10))] = True
    found = []
    for cuts in (chosen, with_lines):
        at = np.flatnonzero(cuts)
        on = np.searchsorted(at, at + least)
        back = np.searchsorted(at, at - least, side="right") - 1
        found += [at[on < len(at)] * len(cuts) + at[on[on < len(at)]], at[back[back >= 0]] * len(cuts) + at[back >= 0]]
    first, end = np.divmod(np.unique(np.concatenate(found)), len(chosen))
    return run_hashes(words, first, end).view(np.int64), first, end


def _digests(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(_stretches(text, least_words)[0]) for text in texts(batch.column("text"))]
        if found:
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(ids)], ["stretch", "doc_id"])


def _clean(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        columns = (batch.column(name).to_pylist() for name in ("doc_id", "stretch", "first"))
        for text, doc_id, stretches, firsts in zip(texts(batch.column("text")), *columns):
            spans = _repeats(text, doc_id, dict(zip(stretches or (), firsts or ())), least_words)
            parts, at, places = [], 0, []
            for start, end, first in spans:
                parts.append(text[at:start].decode())
                length = len(text[start:end].decode())
                places.append({"start": sum(map(len, parts)) + sum(p["length"] for p in places), "length": length, "first_doc_id": first})
                at = end
            kept.append("".join(parts) + text[at:].decode())
            removed.append(places)
        kept = [None if old is None else new for old, new in zip(batch.column("text").to_pylist(), kept)]
        span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("first_doc_id", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(removed, span)],
                                         ["doc_id", "text", "removed"])


def _repeats(text: bytes, doc_id: int | None, known: dict[int, int], least_words: int) -> list[tuple]:
    """First byte, end and keeper of what repeated stretches cover."""
    own: dict[int, int] = {}
    repeated, earlier = [], []
    for digest, first, end in zip(*(x.tolist() for x in _stretches(text, least_words))):
        if digest in known:
            earlier.append((known[digest], first, end))
        elif own.setdefault(digest, end) <= first:  # a copy in the same text counts from where the first one has ended
            repeated.append((doc_id, first, end))
    if not repeated and not earlier:
        return []
    starts, ends = word_spans(text)
    keepers, chosen = [None], np.zeros(len(starts), dtype=np.int64)
    for keeper, first, end in [*repeated, *sorted(earlier, reverse=True)]:  # the smallest keeper has the last word
        if len(keepers) == 1 or keepers[-1] != keeper:
            keepers.append(keeper)
        chosen[first:end] = len(keepers) - 1
    edges = np.flatnonzero(np.diff(chosen, prepend=0, append=0)).tolist()
    return [(int(starts[a]), int(ends[b - 1]), keepers[chosen[a]]) for a, b in zip(edges, edges[1:]) if chosen[a]]
