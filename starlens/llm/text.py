"""Vectorised text primitives: Arrow string columns as byte arrays, words and their hashes.

A word is a maximal run of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Numeric work on a text takes about a hundred times its size, so texts are handled in slices.
CHUNK_BYTES = 1 << 18

_RANDOM = np.random.Generator(np.random.PCG64(7))
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string or binary column as one byte array, and where each text starts.

    The second array has one entry more than there are texts. Null texts are empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]: ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose texts hold about ``limit`` bytes together.

    A longer text forms a slice of its own, so memory follows the longest text.
    """
    _, starts = byte_view(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = int(np.searchsorted(starts, starts[row] + limit, "right")) - 1
        end = min(max(end, row + 1), batch.num_rows)
        yield batch.slice(row, end - row)
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 2 * CHUNK_BYTES)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def prefix_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial hashes: entry ``i`` covers the first ``i`` bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    if len(data):
        values = (_FOLDED_VALUE if fold_case else _BYTE_VALUE)[data]
        values *= powers(len(data))[0]
        np.cumsum(values, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, independent of where the span lies."""
    inverse = powers(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the number of its first word.

    The last array has one entry more than there are texts. Words never cross texts.
    """
    inside = (data != 32) & ((data < 9) | (data > 13))
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = texts[1:] > texts[:-1]
    heads, tails = texts[:-1][full], texts[1:][full] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts)
