"""Words of many texts at once, as numpy arrays over Arrow string buffers.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z count as a-z.  Words are represented by 64-bit hashes, so equal words have
equal hashes and unequal words practically never do.  Helpers take the texts of
one slice of an Arrow batch; ``slices`` keeps a slice's memory small however long
the batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 256

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_powers = {_STEP: np.ones(1, np.uint64), _BACK: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted values without repeats; faster than ``np.unique`` on hashes."""
    x = np.sort(x)
    return x[np.concatenate([x[:1] == x[:1], x[1:] != x[:-1]])]


def powers(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        grown = np.full(max(n, SLICE_BYTES), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown)
    return _powers[base][:n]


def runs_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[start:end]``, from one running sum over all of them."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_STEP, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_BACK, len(values) + 1)[starts])


class Texts(NamedTuple):
    data: np.ndarray
    """Bytes of all texts, one after another."""
    offsets: np.ndarray
    """Where each text begins in ``data``, and the end of the last."""


class Words(NamedTuple):
    hashes: np.ndarray
    starts: np.ndarray
    """First byte of each word in the slice's data."""
    ends: np.ndarray
    first: np.ndarray
    """Index of each text's first word, and the number of words at the end."""


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most ``SLICE_ROWS`` rows and about ``SLICE_BYTES`` of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(sizes):
        before = sizes[at - 1] if at else 0
        to = min(max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right"))), at + SLICE_ROWS)
        yield batch.slice(at, to - at)
        at = to


def texts(column: pa.Array) -> Texts:
    """The column's bytes; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def split(t: Texts, marks: str = "") -> Words:
    """The words of each text.

    One of the ASCII ``marks`` that ends a word after a letter a-z is a word of its own.
    """
    data = LOWER[t.data]
    inside = ~SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    if marks and len(data) > 1:
        alone = np.isin(data[1:], np.frombuffer(marks.encode(), np.uint8)) & stops[1:] & (data[:-1] >= 97) & (data[:-1] <= 122)
        begins[1:] |= alone
        stops[:-1] |= alone
    edges = np.unique(t.offsets)
    first, last = edges[edges < len(data)], edges[edges > 0] - 1
    begins[first] = inside[first]
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # long texts in parts, cut between words
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        low = starts[at]
        hashes[at:to] = runs_hash(_BYTE[data[low : ends[to - 1]]], starts[at:to] - low, ends[at:to] - low)
        at = to
    return Words(hashes, starts, ends, np.searchsorted(starts, t.offsets))


def shingle_sets(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of ``size`` words: sorted 56-bit hashes, and where each text's begin.

    A text of fewer words has its whole sequence as its only run; one without
    words has none.  At most ``SLICE_ROWS`` texts at a time.
    """
    counts = np.diff(w.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    start = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + w.first[:-1][text]
    length = np.minimum(counts, size)[text]
    total = np.zeros(len(start), np.uint64)
    for k in range(size):
        there = k < length if k else slice(None)
        total[there] += w.hashes[start[there] + k] * np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 2**64))
    keys = distinct(text.astype(np.uint64) << np.uint64(56) | mix(total + length.astype(np.uint64)) >> np.uint64(8))
    return keys & np.uint64(2**56 - 1), np.searchsorted(keys >> np.uint64(56), np.arange(len(counts) + 1))
