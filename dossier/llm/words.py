"""Word positions and 64-bit word hashes of whole Arrow text columns, in numpy.

Texts are handled as the bytes of an Arrow string column, many documents at a
time, so no Python code runs per word. Hashes are equal exactly when the words'
bytes are equal, up to 64-bit collisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but digits and letters; bytes of non-ASCII characters belong to words.
NON_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any bits of them can be used."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices ``(first row, end row, bytes, offsets)`` of about ``limit`` bytes; a longer text comes alone.

    Nulls count as empty texts. ``offsets`` has one entry more than the slice has rows.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and their inverses modulo 2^64, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, CHUNK_BYTES)
        for base, name in ((_BASE, "_powers"), (pow(_BASE, -1, 2**64), "_inverses")):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table, dtype=np.uint64)
    return _powers[:n], _inverses[:n]


def find_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITESPACE) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: byte ranges of all words; document ``d`` has words ``first[d]`` to ``first[d + 1]``."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = table[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash per byte range; ``lower`` folds A-Z first."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(((_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
