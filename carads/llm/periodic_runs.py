"""Passages that repeat a few words over and over, found by recompression.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
equal) that covers at least ``periods`` periods and ``least`` words, and that neither
neighbouring word extends. Runs are found for many documents at once:

1. Words become numbers, and the documents one sequence with a different number between any two.
2. Recompression shrinks the sequence to a single symbol: repeats of a symbol become one
   symbol, then pairs of neighbours do, in turns. Equal stretches are compressed alike but
   for their edges, so the levels form a grammar that compares long stretches symbol by symbol.
3. For each period, words on a grid are compared with the word one period on. A run of that
   period covers a point of the grid; the grammar tells how far the equality goes on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carads.llm.words import small_batches

#: Places that are extended at once.
PLACES = 500_000

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame, least: int = 6, periods: int = 4) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id``, ``text``).

    ``runs`` lists every run by start, then period: its first word (numbered from 0), its length
    and its period in words. ``collapsed`` is the text without what a run repeats: of every run
    its first period stays, and one space stands between words. Words are runs of characters other
    than ASCII white space. Null, empty and blank texts have no runs and an empty ``collapsed``.
    Rows are judged one by one, whatever their ``doc_id``; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _collapse(batches, least, periods),
        "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def _collapse(batches: Iterator[pa.RecordBatch], least: int, periods: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        words = pc.ascii_split_whitespace(pc.fill_null(batch.column("text"), ""))
        flat, bounds = words.flatten(), words.offsets.to_numpy()
        held = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
        bounds = np.append(0, np.cumsum(held))[bounds]
        flat = flat.filter(pa.array(held))
        numbers = flat.dictionary_encode().indices.to_numpy()
        docs, starts, lengths, found = find_runs(numbers, bounds, least, periods)

        change = np.zeros(len(flat) + 1, np.int64)
        np.add.at(change, bounds[docs] + starts + found, 1)
        np.add.at(change, bounds[docs] + starts + lengths, -1)
        kept = np.cumsum(change[:-1]) == 0
        texts = pa.ListArray.from_arrays(np.append(0, np.cumsum(kept))[bounds].astype(np.int32), flat.filter(pa.array(kept)))
        runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (starts, lengths, found)], fields=list(_RUNS.value_type))
        ends = np.searchsorted(docs, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, runs).cast(_RUNS),
                                          pc.binary_join(texts, " ")], ["doc_id", "runs", "collapsed"])


def find_runs(words: np.ndarray, bounds: np.ndarray, least: int, periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word, length and period of every run, in this order.

    Document ``d`` has the words from ``bounds[d]`` to before ``bounds[d + 1]``.
    """
    sizes = np.diff(bounds)
    # Long documents first: those that can hold a run of some period are then the first ones.
    order = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes >= least)]
    if not len(order):
        return (np.zeros(0, np.int64),) * 4
    sizes = sizes[order]
    first = np.cumsum(sizes + 1) - sizes  # a separator stands before each document and after the last
    sequence = words.max() + 1 + np.arange(first[-1] + sizes[-1] + 1)
    nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    sequence[np.repeat(first, sizes) + nth] = words[np.repeat(bounds[order], sizes) + nth]

    grid: list[tuple[np.ndarray, np.ndarray]] = []
    for period in range(1, sizes[0] // periods + 1):
        shortest = max(least, periods * period)
        last = np.searchsorted(-sizes, -shortest, side="right") - 1
        if last < 0:
            break
        end, step = first[last] + sizes[last], shortest - period
        equal = np.flatnonzero(sequence[: end - period : step] == sequence[period:end:step])
        if len(equal):
            grid.append((equal * step, np.full(len(equal), period)))
    found = _extended(sequence, grid, least, periods) if grid else []
    if not found:
        return (np.zeros(0, np.int64),) * 4
    start, end, period = np.concatenate(found, axis=1)
    # A run is also found at multiples of its period: the smallest counts.
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    place = np.searchsorted(first, start, side="right") - 1
    docs, start, length = order[place], start - first[place], end - start
    by = np.lexsort((period, start, docs))
    return docs[by], start[by], length[by], period[by]


def _extended(sequence: np.ndarray, grid: list[tuple[np.ndarray, np.ndarray]], least: int, periods: int) -> list[np.ndarray]:
    """Start, end and period of the runs through places of the grid, some hundred thousand places at a time."""
    grammar, found = Grammar(sequence), []
    at, period = map(np.concatenate, zip(*grid))
    for i in range(0, len(at), PLACES):
        a, q = at[i : i + PLACES], period[i : i + PLACES]
        end = a + q + grammar.common(a, a + q, forward=True)
        start = a + 1 - grammar.common(a, a + q, forward=False)
        run = end - start >= np.maximum(least, periods * q)
        found.append(np.unique(np.stack([start[run], end[run], q[run]]), axis=1))
    return found


@dataclass
class Level:
    """Symbols, and for the next level which of its symbols each belongs to and where those begin."""

    symbols: np.ndarray
    blocks: bool
    parent: np.ndarray
    first: np.ndarray


class Grammar:
    """Levels of a recompressed sequence whose first and last symbols occur nowhere else."""

    def __init__(self, sequence: np.ndarray):
        self.levels: list[Level] = []
        symbols, unused, turn = sequence.astype(np.int64), int(sequence.max()) + 1, 0
        while len(symbols) > 1:
            turn += 1
            if blocks := turn % 2 == 1:
                ends = symbols[1:] != symbols[:-1]
            else:  # Symbols are dealt to two sides; a left one joins a right one that follows.
                right = _sides(symbols, turn)
                ends = right[:-1] | ~right[1:]
            if ends.all():
                continue
            first = np.concatenate(([0], np.flatnonzero(ends) + 1, [len(symbols)]))
            counts = np.diff(first)
            above = symbols[first[:-1]]
            joined = np.flatnonzero(counts > 1)
            second = counts[joined] if blocks else symbols[first[joined] + 1]
            names = np.unique(above[joined] * (int(second.max()) + 1) + second, return_inverse=True)[1]
            above[joined] = unused + names
            unused += int(names.max()) + 1
            self.levels.append(Level(symbols, blocks, np.repeat(np.arange(len(above)), counts), first))
            symbols = above

    def common(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many symbols from different places ``a`` and ``b`` on are equal, to the right or to the left."""
        step = 1 if forward else -1
        x, y = a.copy(), b.copy()
        top = np.zeros(len(a), np.int64)  # the level where each pair of places was found to differ
        going = np.arange(len(a))
        for k, level in enumerate(self.levels):
            top[going] = k
            going = going[level.symbols[x[going]] == level.symbols[y[going]]]
            if not len(going):
                break
            p, q = x[going], y[going]
            up, vp = level.parent[p], level.parent[q]
            # Symbols left in the parents; where both begin here, the parents are compared instead.
            if forward:
                left, right = level.first[up + 1] - p, level.first[vp + 1] - q
                whole = (level.first[up] == p) & (level.first[vp] == q)
            else:
                left, right = p + 1 - level.first[up], q + 1 - level.first[vp]
                whole = (level.first[up + 1] == p + 1) & (level.first[vp + 1] == q + 1)
            rise = whole | (left == right)
            stay = ~rise
            x[going[stay]] += step * np.minimum(left, right)[stay]
            y[going[stay]] += step * np.minimum(left, right)[stay]
            beyond = np.where(whole, 0, step)[rise]
            going = going[rise]
            x[going], y[going] = up[rise] + beyond, vp[rise] + beyond
        for k in range(len(self.levels) - 1, 0, -1):
            level, low = self.levels[k - 1], np.flatnonzero(top >= k)
            if not len(low):
                continue
            up, vp = x[low], y[low]
            if forward:
                p, q = level.first[up], level.first[vp]
            else:
                p, q = level.first[up + 1] - 1, level.first[vp + 1] - 1
            equal = (level.symbols[p] == level.symbols[q]).astype(np.int64)
            if level.blocks:
                equal *= np.minimum(level.first[up + 1] - level.first[up], level.first[vp + 1] - level.first[vp])
            x[low], y[low] = p + step * equal, q + step * equal
        return step * (x - a)


def _sides(symbols: np.ndarray, turn: int) -> np.ndarray:
    """True for symbols of the right side, drawn anew in every turn."""
    mixed = (symbols.astype(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(40) & np.uint64(1)).astype(bool)
