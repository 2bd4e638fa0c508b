"""Numpy tables with unsigned 64-bit keys: tallies that merge as they grow, and hashed look-up tables."""

from __future__ import annotations

import numpy as np

#: Marks a free slot of a hashed table; no key may have this value.
_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def locate(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted value its place in the ascending ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Tally:
    """Sums of several counts for each key; parts are merged whenever they exceed ``most`` rows."""

    def __init__(self, columns: int, most: int = 1 << 19):
        self.columns, self.most = columns, most
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.rows = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """``counts`` has a row for each of the keys, which may repeat."""
        self.parts.append((keys, counts))
        self.rows += len(keys)
        if self.rows > self.most:
            merged = self.merged()
            self.most = max(self.most, 2 * len(merged[0]))

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys in ascending order, each once, with their sums."""
        if not self.parts:
            return np.zeros(0, np.uint64), np.zeros((0, self.columns), np.int64)
        keys = np.concatenate([k for k, _ in self.parts])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        counts = np.concatenate([c for _, c in self.parts])[order]
        counts = np.add.reduceat(counts, first, 0) if len(first) else counts
        self.parts, self.rows = [(keys[first], counts)], len(first)
        return self.parts[0]


class HashedTable:
    """Finds values of many keys at once, in a few steps over whole arrays."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.slots = np.full(1 << bits, _FREE)
        self.values = [np.zeros(1 << bits, v.dtype) for v in values]
        left, at = np.arange(len(keys)), self._home(keys)
        while len(left):
            free = self.slots[at] == _FREE
            self.slots[at[free]] = keys[left[free]]
            done = self.slots[at] == keys[left]
            for table, v in zip(self.values, values):
                table[at[done]] = v[left[done]]
            left, at = left[~done], (at[~done] + 1) & self.last

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _SPREAD) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each key, and whether the table has it."""
        at = self._home(keys)
        there = self.slots[at]
        found = there == keys
        left = np.flatnonzero(~found & (there != _FREE))
        while len(left):
            at[left] = (at[left] + 1) & self.last
            there = self.slots[at[left]]
            found[left] = there == keys[left]
            left = left[(there != keys[left]) & (there != _FREE)]
        return at, found
