"""Byte-pair merging of many short sequences at once, on flat NumPy arrays.

All sequences of a batch advance in step: each round applies, in every sequence
at the same time, its own lowest-ranked pair (the leftmost if several tie), which
is the order in which a byte-pair tokenizer works on a single sequence.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np

NONE = np.uint64(2**64 - 1)
LOW = np.uint64(2**32 - 1)


class Table:
    """A set of distinct 64-bit keys that looks up whole arrays at once.

    A cuckoo hash table: a key lies in one of two slots.
    """

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(62 - len(keys).bit_length())
        rows = [-1] * (1 << (64 - int(self.shift)))
        slots = [slot.tolist() for slot in self._slots(keys)]
        for row in range(len(keys)):
            at = slots[0][row]
            for _ in range(500):
                rows[at], row = row, rows[at]
                if row < 0:
                    break
                at = slots[0][row] + slots[1][row] - at
            else:
                raise ValueError("keys must be distinct")
        self.row = np.array(rows, dtype=np.int32)
        self.key = np.append(keys, NONE)[self.row]

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys ^ (keys >> np.uint64(29))
        return tuple(((keys * np.uint64(m)) >> self.shift).astype(np.int64) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key: whether the table has it, and its index."""
        one, other = self._slots(keys)
        at = np.where(self.key[one] == keys, one, other)
        return self.key[at] == keys, self.row[at]


class Merges:
    """The merge table: which pairs of symbols merge, into what, in what order."""

    def __init__(self, left, right, rank, into):
        self.table = Table(self._keys(np.asarray(left), np.asarray(right)))
        self.rank = np.asarray(rank, np.uint64)
        self.into = np.asarray(into, np.int32)

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair: whether it merges, and its row in the table."""
        return self.table.find(self._keys(left, right))


def merge_all(symbols: np.ndarray, starts: np.ndarray, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Merge every sequence to its end.

    ``symbols`` holds the (non-empty) sequences one after the other; ``starts``
    their first positions. Returns the symbols, merged in place at the leftmost
    position of each result, and a mask of the positions that survive.
    """
    n = len(symbols)
    symbols = symbols.astype(np.int32, copy=True)
    alive = np.ones(n, dtype=bool)
    if n < 2:
        return symbols, alive
    after = np.arange(1, n + 1)
    after[np.append(starts[1:], n) - 1] = n
    before = np.arange(-1, n - 1)
    before[starts] = n
    key = np.full(n + 1, NONE)
    into = np.zeros(n + 1, dtype=np.int32)

    def rate(at: np.ndarray) -> None:
        """Look up the pairs that begin at positions ``at``."""
        at = at[at < n]
        key[at] = NONE
        at = at[after[at] < n]
        found, row = merges.find(symbols[at], symbols[after[at]])
        at, row = at[found], row[found]
        key[at] = (merges.rank[row] << np.uint64(32)) | at.astype(np.uint64)
        into[at] = merges.into[row]

    rate(np.arange(n))
    # Positions still looked at; finished sequences leave when half have.
    places, heads = np.arange(n), np.asarray(starts)
    while len(heads):
        lowest = np.minimum.reduceat(key[places], heads)
        busy = lowest != NONE
        if 2 * busy.sum() < len(heads) or not busy.any():
            ends = np.append(heads[1:], len(places))
            live = np.repeat(busy, ends - heads) & alive[places]
            sizes = np.add.reduceat(live, heads)[busy] if len(heads) else heads
            places = places[live]
            heads = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64) if len(sizes) else sizes
        at = (lowest[busy] & LOW).astype(np.int64)
        gone = after[at]
        symbols[at] = into[at]
        alive[gone] = False
        key[gone] = NONE
        after[at] = after[gone]
        inner = after[at] < n
        before[after[at][inner]] = at[inner]
        rate(np.concatenate([at, before[at]]))
    return symbols, alive


def merge_long(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge one long sequence with a heap: as :func:`merge_all`, but in time
    that hardly more than follows the length."""
    n = len(symbols)
    symbols, after, before = [*symbols, -1], list(range(1, n + 2)), list(range(-1, n))
    heap = [(merges[pair][0], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:n])) if pair in merges]
    heapify(heap)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if j >= n or (symbols[i], symbols[j]) != pair:
            continue
        symbols[i], symbols[j] = merges[pair][1], -1
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        for a in (before[i], i):
            b = after[a] if a >= 0 else n
            if b < n and (made := (symbols[a], symbols[b])) in merges:
                heappush(heap, (merges[made][0], a, made))
    return [x for x in symbols[:n] if x >= 0]
