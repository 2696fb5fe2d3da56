"""Words and word windows of UTF-8 text as 64-bit hashes, computed with numpy.

A word is a run of bytes other than ASCII white space (space and 0x09-0x0D). Words are
hashed from prefix sums of a polynomial, so one text costs a handful of array
operations whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(WHITE_SPACE)] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_SAME = np.arange(256, dtype=np.uint64)

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers)), _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word."""
    space = _SPACE[np.frombuffer(text, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, lower: bool = False, first: int | None = None) -> np.ndarray:
    """A hash per word, in order; ``lower`` reads A-Z as a-z, ``first`` takes only so many bytes of a word."""
    starts, ends = word_spans(text)
    if first:
        ends = np.minimum(ends, starts + first)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    powers, inverses = _tables(len(text))
    values = (_LOWER if lower else _SAME)[np.frombuffer(text, dtype=np.uint8)] + np.uint64(1)
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(text)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per window of ``size`` consecutive words; fewer words make one window."""
    if not len(words):
        return words
    n = min(size, len(words))
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = (total ^ words[i : len(words) - n + 1 + i]) * np.uint64(0xFF51AFD7ED558CCD)
        total ^= total >> np.uint64(29)
    return mix(total)


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash per run of consecutive words, from word ``starts`` to before ``ends``."""
    powers, inverses = _tables(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers[: len(words)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def texts(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes, null as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have some ``size`` bytes together; a longer text is alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes // 2) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                yield batch.slice(a, b - a)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The groups of a partition that is sorted by ``key``, one table each."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
