"""Words, word hashes and word n-grams of Arrow text columns, computed on whole slices at once.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15 | 3)
_BYTE = np.random.default_rng(20_250_301).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BYTE[_SPACE] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_column(column: pa.Array) -> pa.Array:
    """The column with NULL as the empty text and 64-bit offsets."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``most`` bytes of text (or a single row)."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    # Idle worker processes stay beside the executor; what this task no longer needs goes back.
    pa.default_memory_pool().release_unused()


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words of each row."""
    column = text_column(column)
    rows = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + rows + 1]
    if not rows or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(rows, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    edges = offsets - offsets[0]
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = edges[:-1][edges[:-1] < len(data)]
    first[inner] = solid[inner]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(rows, np.int64)
    at = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    at[~solid[starts[0]:]] = 0
    power = np.full(int(at.max()) + 1, _STEP)
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)
    sums = np.add.reduceat(_BYTE[data[starts[0]:]] * power[at], starts - starts[0])
    return mix(sums), np.diff(np.searchsorted(starts, edges))


def ngram_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a row, and the row of each run.

    A row with 1 to n-1 words has one run: all of its words.
    """
    rows = len(counts)
    ends = np.cumsum(counts)
    row = np.repeat(np.arange(rows), counts)
    left = ends[row] - np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k in range(n):
        here = words[k:] * np.uint64(0x9E3779B97F4A7C15 + 2 * k * 0x632BE59BD9B4E019 & (2**64 - 1))
        here = np.where(left[:len(here)] > k, mix(here + np.uint64(k + 1)), np.uint64(0))
        total[:len(here)] += here
    keep = (left >= n) | ((counts[row] < n) & (left == counts[row]))
    return mix(total[keep]), row[keep]
