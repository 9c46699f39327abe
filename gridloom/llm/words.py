"""Vectorised words, word hashes and word windows over columns of text.

Everything works on one flat byte array per slice of rows. Hashes are
polynomial (Rabin-Karp) over 64-bit integers with wrap-around: prefix sums of
``value * BASE**position`` give the hash of any stretch in two lookups.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C13
STEP = 1 << 17

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**64, 256, dtype=np.uint64)
LOWER_VALUES = BYTE_VALUES[LOWER]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i < size."""
    tables = []
    for factor in (BASE, pow(BASE, -1, 2**64)):
        table = np.full(size, factor, dtype=np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(STEP.bit_length(), int(size).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def flat(column) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and its n + 1 row offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def spans(data: np.ndarray, rows: np.ndarray, breaks: np.ndarray = IS_SPACE):
    """Starts and ends of all words, and for each row the index of its first
    word (n + 1 entries). Rows end words."""
    inside = ~breaks[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    before[rows] = False
    after[rows] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, rows)


def word_hashes(data, starts, ends, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of every word; ``values`` maps bytes to numbers."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + STEP, "right")))
        low, high = starts[at], ends[to - 1]
        power, inverse = powers(high - low)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[data[low:high]] * power[:high - low], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[e] - sums[s]) * inverse[s]
        at = to
    return mix(out)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every ``size`` consecutive word hashes."""
    n = max(0, len(hashes) - size + 1)
    out = np.empty(n, dtype=np.uint64)
    power, inverse = powers(STEP + size)
    for at in range(0, n, STEP):
        to = min(n, at + STEP)
        sums = np.zeros(to - at + size, dtype=np.uint64)
        np.cumsum(hashes[at:to + size - 1] * power[:to - at + size - 1], out=sums[1:])
        out[at:to] = (sums[size:] - sums[:-size]) * inverse[:to - at]
    return mix(out)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Positions of the windows of ``size`` words that stay within one row."""
    n = int(first[-1])
    row_end = np.repeat(first[1:], np.diff(first))
    return np.flatnonzero(np.arange(size, n + size) <= row_end)


def covered(n: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of ``n`` words lie in a window beginning at one of ``starts``
    (distinct): overlapping windows merge into maximal intervals."""
    edges = np.zeros(n + 1, dtype=np.int32)
    edges[starts] += 1
    edges[starts + size] -= 1
    return np.cumsum(edges[:-1]) > 0


def per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each row's stretch."""
    sums = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
