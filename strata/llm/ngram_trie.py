"""An n-gram trie of characters in compact, memory-mapped levels.

Contexts are read backwards from the character they predict, so a node's parent is its context
shortened by one. The nodes of a level and the characters seen after them are increasing
sequences, kept in Elias-Fano form: the low bits as they are, the high bits in unary. Children
lie between two pointers, which form an increasing sequence too, and a lookup searches only
there. Probabilities are smoothed when the trie is built and stored in 16 bits.
"""

from __future__ import annotations

import tempfile

import numpy as np

ORDER = 5          # characters of context
SYMBOL_BITS = 9    # 0: before the word; 1 to 256: bytes; 257: the word's end
SYMBOLS = 257
LEAST_CONTEXT = 2  # shorter contexts are not stored; below them all symbols are equally likely
_STEPS = 2048      # quantisation steps of a natural logarithm
_SELECT = np.array([[([i for i in range(8) if b >> i & 1] + [0] * 8)[k] for k in range(8)] for b in range(256)], np.uint8)
_ONES = np.array([bin(b).count("1") for b in range(256)])


def mapped(values: np.ndarray) -> np.ndarray:
    """The same values, memory-mapped from an unnamed file that goes with the last reference."""
    if not values.nbytes:
        return values
    with tempfile.TemporaryFile() as f:
        values.tofile(f)
        f.flush()
        return np.memmap(f, values.dtype, "r", shape=values.shape)


class Increasing:
    """A non-decreasing sequence of non-negative integers in Elias-Fano form."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        top = int(values[-1]) if len(values) else 0
        self.low_bits = max(0, (top // max(1, len(values))).bit_length() - 1)
        kind = np.uint8 if self.low_bits <= 8 else np.uint16 if self.low_bits <= 16 else np.int64
        self.low = mapped((values & ((1 << self.low_bits) - 1)).astype(kind))
        bits = np.zeros((top >> self.low_bits) + len(values) + 1, bool)
        bits[(values >> self.low_bits) + np.arange(len(values))] = True
        packed = np.packbits(bits, bitorder="little")
        self.high = mapped(packed)
        self.before = mapped(np.r_[0, np.cumsum(_ONES[packed])].astype(np.uint32))

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, i.astype(np.uint32), side="right") - 1
        bit = byte * 8 + _SELECT[self.high[byte], i - self.before[byte]]
        return (bit - i) << self.low_bits | self.low[i].astype(np.int64)

    def find(self, value: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where each value stands between ``begin`` and ``end``; -1 where it does not."""
        low, high = begin.copy(), end.copy()
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) >> 1
            less = self[middle] < value[active]
            low[active[less]] = middle[less] + 1
            high[active[~less]] = middle[~less]
        found = np.flatnonzero(low < end)
        out = np.full(len(value), -1)
        hit = found[self[low[found]] == value[found]]
        out[hit] = low[hit]
        return out


def _starts(parents: np.ndarray, n: int) -> Increasing:
    return Increasing(np.searchsorted(parents, np.arange(n + 1)))


def _quantised(logs: np.ndarray) -> np.ndarray:
    return mapped(np.minimum(np.round(-logs * _STEPS), 65535).astype(np.uint16))


class Trie:
    """Smoothed probabilities of symbols after contexts, from counted n-grams.

    An n-gram is one integer: the context from its nearest symbol to its farthest, then the
    symbol that follows, ``SYMBOL_BITS`` each. All n-grams that share ``LEAST_CONTEXT`` nearest
    symbols must be given together.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        grams, at = np.unique(grams[counts > 0], return_inverse=True)
        counts = np.bincount(at, counts[counts > 0], minlength=len(grams))
        symbol = grams & ((1 << SYMBOL_BITS) - 1)
        self.nodes, self.children, self.next, self.next_at, self.chance, self.shorter = {}, {}, {}, {}, {}, {}
        parents, pairs, chance = np.zeros(1, np.int64), None, None
        for depth in range(1, ORDER + 1):
            context = grams >> SYMBOL_BITS * (ORDER + 1 - depth)
            nodes, node = np.unique(context, return_inverse=True)
            up = np.searchsorted(parents, nodes >> SYMBOL_BITS if depth > 1 else np.zeros_like(nodes))
            self.nodes[depth] = Increasing(up << SYMBOL_BITS | nodes & ((1 << SYMBOL_BITS) - 1))
            self.children[depth] = _starts(up, len(parents))
            parents = nodes
            if depth < LEAST_CONTEXT:
                continue
            keys, code = np.unique(node << SYMBOL_BITS | symbol, return_inverse=True)
            seen, owner = np.bincount(code, counts, minlength=len(keys)), keys >> SYMBOL_BITS
            kinds, total = np.bincount(owner, minlength=len(nodes)), np.bincount(owner, seen, minlength=len(nodes))
            if depth == LEAST_CONTEXT:
                lower = np.full(len(keys), 1 / SYMBOLS)
            else:
                lower = chance[np.searchsorted(pairs, up[owner] << SYMBOL_BITS | keys & ((1 << SYMBOL_BITS) - 1))]
            # As many observations as there are distinct followers speak for the shorter context.
            chance, pairs = (seen + kinds[owner] * lower) / (total + kinds)[owner], keys
            self.next[depth], self.next_at[depth] = Increasing(keys), _starts(owner, len(nodes))
            self.chance[depth] = _quantised(np.log(chance))
            self.shorter[depth] = _quantised(np.log(kinds / (total + kinds)))

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """``-log`` of each n-gram's probability, in steps of ``1 / 2048``."""
        node, path = np.zeros(len(grams), np.int64), {}
        for depth in range(1, ORDER + 1):
            symbol = grams >> SYMBOL_BITS * (ORDER + 1 - depth) & ((1 << SYMBOL_BITS) - 1)
            there, parent = node >= 0, np.maximum(node, 0)
            begin = np.where(there, self.children[depth][parent], 0)
            end = np.where(there, self.children[depth][np.where(there, parent + 1, 0)], 0)
            node = path[depth] = self.nodes[depth].find(parent << SYMBOL_BITS | symbol, begin, end)
        cost, left = np.zeros(len(grams), np.int64), np.arange(len(grams))
        for depth in range(ORDER, LEAST_CONTEXT - 1, -1):
            own = left[path[depth][left] >= 0]
            node = path[depth][own]
            place = self.next[depth].find(node << SYMBOL_BITS | grams[own] & ((1 << SYMBOL_BITS) - 1),
                                          self.next_at[depth][node], self.next_at[depth][node + 1])
            cost[own[place >= 0]] += self.chance[depth][place[place >= 0]]
            cost[own[place < 0]] += self.shorter[depth][node[place < 0]]
            left = np.setdiff1d(left, own[place >= 0], assume_unique=True)
        cost[left] += round(np.log(SYMBOLS) * _STEPS)
        return cost


def log10_of(costs: np.ndarray) -> np.ndarray:
    return -costs / (_STEPS * np.log(10))


def spelled(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(n-grams, where each word's begin) of words spelled out up to their end symbol.

    The empty word is the end symbol alone.
    """
    at = offsets + np.arange(len(offsets))
    symbols = np.full(at[-1], SYMBOLS, np.int64)
    inner = np.ones(len(symbols), bool)
    inner[at[1:] - 1] = False
    symbols[inner] = data.astype(np.int64) + 1
    place = np.arange(len(symbols)) - np.repeat(at[:-1], np.diff(at))
    grams = np.zeros(len(symbols), np.int64)
    for back in range(1, ORDER + 1):
        grams[back:] |= np.where(place[back:] >= back, symbols[:-back], 0) << SYMBOL_BITS * (ORDER + 1 - back)
    return grams | symbols, at
