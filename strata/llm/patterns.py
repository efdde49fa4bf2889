"""Planning a packing from a histogram of lengths.

Only the histogram is needed, so the plan costs the same for any number of documents. Patterns
of up to three coarse lengths that fill a sequence are enumerated, and non-negative least
squares finds how often each should repeat to use up the histogram. Rounded down, the repeats
are realised with exact lengths; what is left is packed largest first, each time adding the
largest length that still fits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 128


class Slot(NamedTuple):
    """``count`` documents of one length, one per sequence from ``sequence`` on, at ``offset``."""

    length: int
    rank: int  # the first of the documents, counted among those of this length
    count: int
    sequence: int
    offset: int


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises ``|a x - b|``, by the active-set method."""
    n = a.shape[1]
    x, active = np.zeros(n), np.zeros(n, bool)
    gram, target = a.T @ a, a.T @ b
    tolerance = 1e-9 * max(1.0, np.abs(target).max(initial=0.0))
    for _ in range(3 * n):
        gain = np.where(active, -np.inf, target - gram @ x)
        if gain.max(initial=-np.inf) <= tolerance:
            break
        active[int(np.argmax(gain))] = True
        while active.any():
            on = np.flatnonzero(active)
            best = np.zeros(n)
            best[on] = np.linalg.lstsq(a[:, on], b, rcond=None)[0]
            low = on[best[on] <= 0]
            if not len(low):
                x = best
                break
            step = np.min(x[low] / np.maximum(x[low] - best[low], 1e-300))
            x = x + step * (best - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


def coarse_patterns(bins: int) -> np.ndarray:
    """Rows of up to three bin numbers (0: none), largest first, that can fill a sequence."""
    out = [(bins, 0, 0)]
    for a in range(bins, 0, -1):
        if 2 * a > bins:
            out.append((a, bins + 1 - a, 0))
        for total in (bins + 1, bins + 2):
            for b in range(min(a, total - a - 1), 0, -1):
                c = total - a - b
                if c > b:
                    break
                out.append((a, b, c))
    return np.array(sorted(set(out), reverse=True))


class _Packer:
    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64).copy()
        self.capacity = len(counts) - 1
        self.used = np.zeros_like(self.left)
        self.sequences = 0
        self.slots: list[Slot] = []

    def largest(self, most: int, least: int = 1, taken: tuple[int, ...] = ()) -> int:
        """The largest length from ``least`` to ``most`` still there after ``taken`` (0: none)."""
        left = self.left[least:most + 1].copy()
        for t in taken:
            if least <= t <= most:
                left[t - least] -= 1
        found = np.flatnonzero(left > 0)
        return least + int(found[-1]) if len(found) else 0

    def place(self, lengths: list[int], most: int | None = None) -> int:
        """Open as many sequences of these lengths as there are documents for."""
        values, times = np.unique(lengths, return_counts=True)
        repeats = int(np.min(self.left[values] // times))
        repeats = repeats if most is None else min(repeats, most)
        offset = 0
        for length in lengths:
            self.slots.append(Slot(length, int(self.used[length]), repeats, self.sequences, offset))
            self.used[length] += repeats
            self.left[length] -= repeats
            offset += length
        self.sequences += repeats
        return repeats


def plan_packing(counts: np.ndarray) -> tuple[list[Slot], int]:
    """Slots for ``counts[length]`` documents of each length, and how many sequences they fill.

    A sequence holds ``len(counts) - 1`` tokens; ``counts[0]`` is ignored.
    """
    packer = _Packer(np.r_[0, counts[1:]])
    capacity = packer.capacity
    if packer.left[capacity]:
        packer.place([capacity])
    bins = min(BINS, capacity)
    number = -(-np.arange(capacity + 1) * bins // capacity)  # each length's bin, from 1
    patterns = coarse_patterns(bins)
    uses = np.stack([(patterns == b).sum(axis=1) for b in range(1, bins + 1)]).astype(float)
    wanted = np.bincount(number, weights=packer.left, minlength=bins + 1)[1:]
    repeats = np.floor(nonnegative_least_squares(uses, wanted) + 1e-6).astype(np.int64)
    first, last = np.searchsorted(number, np.arange(bins + 2)), np.searchsorted(number, np.arange(bins + 2), "right") - 1
    for pattern, left in zip(patterns, repeats):
        members = [int(b) for b in pattern if b]
        while left > 0:
            lengths: list[int] = []
            for at, b in enumerate(members):
                room = capacity - sum(lengths)
                final = at == len(members) - 1
                low = max(1, int(first[b]) - (capacity // bins if final else 0))
                length = packer.largest(min(room, room if final else int(last[b])), low, tuple(lengths))
                if not length:
                    break
                lengths.append(length)
            if len(lengths) < len(members):
                break
            left -= packer.place(lengths, int(left))
    while (length := packer.largest(capacity)):
        lengths = [length]
        while (more := packer.largest(capacity - sum(lengths), 1, tuple(lengths))):
            lengths.append(more)
        packer.place(lengths)
    return packer.slots, packer.sequences
