"""A minimal perfect hash: every known key has a slot of its own, and there are no others."""

from __future__ import annotations

import numpy as np

from sparkledger.llm.hashing import MIX


class SlotTable:
    """Slots 0 to n - 1 for n different pairs of 64-bit numbers.

    On each level every key left over points to one of twice as many bits.
    Keys that are alone on their bit stay there, the others go to the next
    level; the number of set bits before a key's own is its slot.  The keys
    are kept by slot, so that a lookup is checked against the real key.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, before = np.arange(len(high)), 0
        while len(left):
            places = self._places(high[left], low[left], len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            self.levels.append((alone, before + np.cumsum(alone) - 1))
            before += int(alone.sum())
            left = left[~alone[places]]
        slots = self._slots(high, low)
        self.high, self.low = np.zeros((2, len(high)), np.int64)
        self.high[slots], self.low[slots] = high, low
        if not (np.bincount(slots, minlength=len(high)) == 1).all():
            raise ValueError("two keys share a slot")

    @staticmethod
    def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        odd = np.random.default_rng(level).integers(1, 1 << 63, 2, np.uint64) * np.uint64(2) + np.uint64(1)
        h = high.view(np.uint64) * odd[0] + (low.view(np.uint64) ^ MIX) * odd[1]
        h = (h ^ (h >> np.uint64(32))) * MIX
        return ((h >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def _slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        found, left = np.full(len(high), -1), np.arange(len(high))
        for level, (alone, slot) in enumerate(self.levels):
            places = self._places(high[left], low[left], level, len(alone))
            hit = alone[places]
            found[left[hit]] = slot[places[hit]]
            left = left[~hit]
        return found

    def lookup(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The keys' slots, -1 for unknown keys."""
        found = self._slots(high, low)
        if len(self.high):
            found[(self.high[found] != high) | (self.low[found] != low)] = -1
        return found
