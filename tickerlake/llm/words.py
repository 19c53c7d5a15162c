"""Words of whole Arrow text columns as NumPy arrays of 64-bit hashes.

A word is a run of characters other than space and U+0009 to U+000D.  Splitting
and hashing work on the UTF-8 bytes of many texts at once, so no Python code
runs per word.  Hashes are the same in every process and on every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 2**64)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

SLICE_BYTES = 1 << 20


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's odd multiplier and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_STEP, _STEP_BACK)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: byte spans, hashes, and where each text's words begin."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offset in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32, len(column) + 1, column.offset * (8 if wide else 4))
    at = at.astype(np.int64)
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Words of every text in the column; `lower` folds A-Z first."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = _IN_WORD[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    joints = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[joints] = inside[joints]
    stops[joints - 1] = inside[joints - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, offsets, starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends of byte spans to their hashes; equal spans have equal hashes wherever they stand."""
    forward, back = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * forward[:-1], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * back[starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hasher(data)(starts, ends)


def span_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts of byte spans as one Arrow string column."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    picked = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(picked))


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of word-level values for each text."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[first[1:]] - total[first[:-1]]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` consecutive words; those that cross into the next text are the caller's to skip."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    forward, back = powers(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * forward[:-1], out=total[1:])
    return mix((total[size:] - total[:-size]) * back[:n])


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Start positions of the windows of `size` words that lie within one text."""
    lengths = np.maximum(np.diff(first) - size + 1, 0)
    shift = first[:-1] - np.concatenate(([0], np.cumsum(lengths)[:-1]))
    return np.arange(lengths.sum()) + np.repeat(shift, lengths)


def chosen_positions(order: np.ndarray, first: np.ndarray, size: int, unit: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window of `size` words, and where in it the `unit` words with the smallest `order` begin.

    The choice depends on the window's words alone, so equal windows choose the same words.
    """
    at = whole_windows(first, size)
    if not len(at):
        return at, at
    # The least of a span is that of two overlapping shorter spans, so spans double in length.
    best, length, span = np.arange(len(order)), 1, size - unit + 1
    while length < span:
        step = min(length, span - length)
        left, right = best[:-step], best[step:]
        best = np.where(order[right] < order[left], right, left)
        length += step
    return at, best[at]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows` and about SLICE_BYTES of `text`; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index("text")))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            to = min(to, at + rows, batch.num_rows)
            yield batch.slice(at, to - at)
            at = to
