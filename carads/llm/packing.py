"""Pack documents into fixed training windows by multiway differencing.

A document's token stream is cut at full windows; what is left of it is shared out over
windows with the Karmarkar-Karp method: partial partitions with the largest imbalance are
merged first, heavy windows with light ones, until all windows are nearly equal. When one
exceeds the capacity, there is one window more. Each task packs the documents it reads,
some hundred windows at a time, so no text or token is moved between machines.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from carads.llm.word_tokens import WordTokens, word_tokens

#: Windows that are balanced against each other.
BLOCK = 128
#: Documents that are encoded together.
TOGETHER = 256
_ROWS = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2,
                   longest_piece: int | None = None, block: int = BLOCK) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, tokens, doc_tokens, sequence_id, offset``.

    A document's ids are those of its ``text`` (null: none) and then ``end_id``; each lies in
    exactly one piece. ``tokens`` holds a piece's ids as little-endian unsigned 32-bit integers,
    ``start`` is its place in the document of ``doc_tokens`` ids and ``offset`` its place in the
    sequence. No piece is longer than ``longest_piece`` (a quarter of ``capacity``) except
    whole windows. The tokenizer file must exist on every machine, and white space must end
    its words. Rows that repeat a ``doc_id`` are packed separately; other columns are ignored.
    """
    longest = longest_piece or capacity // 4
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pack(batches, tokenizer_file, capacity, end_id, longest, block), _ROWS)


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Items by window, with the windows' sums nearly equal."""
    heap = []
    for i, size in enumerate(sizes):
        loads = np.zeros(windows, np.int64)
        loads[0] = size
        heap.append((-size, i, loads, [i] + [None] * (windows - 1)))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, loads, trees = heapq.heappop(heap)
        _, tie, more, others = heapq.heappop(heap)
        loads = loads + more[::-1]
        trees = [a if b is None else b if a is None else (a, b) for a, b in zip(trees, reversed(others))]
        order = np.argsort(-loads, kind="stable")
        loads = loads[order] - loads[order[-1]]
        heapq.heappush(heap, (-int(loads[0]), tie, loads, [trees[i] for i in order]))
    return [_leaves(tree) for tree in heap[0][3]] if heap else []


def _leaves(tree) -> list[int]:
    found, stack = [], [tree]
    while stack:
        if isinstance(node := stack.pop(), tuple):
            stack.extend(node)
        elif node is not None:
            found.append(node)
    return sorted(found)


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_file: str, capacity: int, end_id: int, longest: int,
          block: int) -> Iterator[pa.RecordBatch]:
    words = word_tokens(tokenizer_file)
    sequence = TaskContext.get().partitionId() << 32
    waiting: list[tuple] = []
    held = 0
    for doc_id, ids in _documents(batches, words, end_id):
        whole, full = len(ids) - len(ids) % capacity, []
        for start in range(0, whole, capacity):
            full.append([(doc_id, start, ids[start : start + capacity], len(ids))])
        if full:
            yield _sequences(full, sequence)
            sequence += len(full)
        parts = -(-(len(ids) - whole) // longest)
        for piece in np.array_split(np.arange(whole, len(ids)), parts) if parts else []:
            waiting.append((doc_id, int(piece[0]), ids[piece[0] : piece[-1] + 1], len(ids)))
            held += len(piece)
        if held >= block * capacity:
            yield _sequences(found := _windows(waiting, held, capacity), sequence)
            sequence, waiting, held = sequence + len(found), [], 0
    if waiting:
        yield _sequences(_windows(waiting, held, capacity), sequence)


def _documents(batches: Iterator[pa.RecordBatch], words: WordTokens, end_id: int) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(at, TOGETHER)
            found = words.encode([t or "" for t in part.column("text").to_pylist()])
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), found):
                yield doc_id, np.append(ids, np.uint32(end_id)).astype("<u4")


def _windows(pieces: list[tuple], total: int, capacity: int) -> list[list[tuple]]:
    windows = -(-total // capacity)
    while True:
        found = [[pieces[i] for i in items] for items in balance([len(p[2]) for p in pieces], windows)]
        if max(sum(len(p[2]) for p in window) for window in found) <= capacity:
            return [window for window in found if window]
        windows += 1


def _sequences(windows: list[list[tuple]], first: int) -> pa.RecordBatch:
    rows = []
    for sequence, window in enumerate(windows, first):
        offset = 0
        for doc_id, start, ids, doc_tokens in window:
            rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, sequence, offset))
            offset += len(ids)
    names = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
    types = [pa.binary() if name == "tokens" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
