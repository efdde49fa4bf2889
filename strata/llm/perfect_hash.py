"""A minimal perfect hash of distinct integers.

Each level marks the places that exactly one remaining key falls on; the others go on to the
next level. A key's number is the count of marks before its own, so n keys get 0 to n - 1.
"""

from __future__ import annotations

import numpy as np

SPREAD = 2  # places per remaining key


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) & (2 ** 64 - 1))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers the keys it was built from; any other key gets some number or -1."""

    def __init__(self, keys: np.ndarray):
        self.levels, base = [], 0
        while len(keys):
            size = 64 * -(-SPREAD * len(keys) // 64)
            places = _places(keys, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            ranks = base + np.cumsum(np.r_[0, np.bitwise_count(words[:-1])], dtype=np.int64)
            self.levels.append((words, ranks))
            base += int(alone.sum())
            keys = keys[~alone[places]]
        self.size = base

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        numbers, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (words, ranks) in enumerate(self.levels):
            places = _places(keys[left], level, 64 * len(words))
            word, bit = words[places >> 6], (places & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            numbers[left[found]] = (ranks[places >> 6] + before)[found]
            left = left[~found]
        return numbers
