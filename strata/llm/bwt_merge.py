"""Burrows-Wheeler transforms of string collections, and their merge.

``transform`` sorts one shard's suffixes. ``merge`` finds the order of all shards' suffixes
from the transforms alone: it starts from any interleaving and refines it, one character of
depth per round, by dealing the entries stably into buckets by their preceding character.
Blocks of entries that no round has told apart share a prefix as long as the number of rounds,
so the repeated strings fall out of the merge without sorting all suffixes again.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Transform(NamedTuple):
    before: np.ndarray    # the character before each sorted suffix; 0 at a string's start
    suffixes: np.ndarray  # each sorted suffix's place in the shard's text
    strings: int          # how many strings the shard holds


def transform(text: np.ndarray) -> Transform:
    """The transform of strings of characters above 0, each ended by one 0.

    The ends sort before all characters and among themselves by place, so no two suffixes are
    equal and prefix doubling stops after the logarithm of the longest string.
    """
    n = len(text)
    ends = text == 0
    strings = int(ends.sum())
    rank = text.astype(np.int64) + strings
    rank[ends] = np.arange(strings)
    step, size = 0, strings + int(text.max(initial=0)) + 1
    while True:
        if step:
            key = rank * (n + 1)
            key[:-step] += rank[step:] + 1
        else:  # the first three characters at once
            key = rank * size ** 2
            key[:-1] += rank[1:] * size
            key[:-2] += rank[2:]
        order = np.argsort(key)
        ordered = key[order]
        dense = np.zeros(n, np.int64)
        np.cumsum(ordered[1:] != ordered[:-1], out=dense[1:])
        rank = np.empty(n, np.int64)
        rank[order] = dense
        if n == 0 or dense[-1] == n - 1:
            break
        step = step * 2 or 3
    return Transform(text[order - 1] if n else text, order, strings)


def merge(shards: list[Transform], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The repeated prefixes of ``depth`` characters among all shards' suffixes.

    Returns suffixes, as places in the shards' concatenated texts, in merged order, and a number
    for each that is equal exactly for equal prefixes. Suffixes whose prefix is unique, or holds
    a string's end, are left out: an extension of a unique prefix is unique, so they are dropped
    from the interleaving as soon as a round tells them from the others.
    """
    sizes = [len(s.before) for s in shards]
    base = np.repeat(np.cumsum(sizes) - sizes, sizes).astype(np.int32)
    before = np.concatenate([s.before for s in shards])
    suffixes = np.concatenate([s.suffixes for s in shards]).astype(np.int32) + base
    # Where the suffix that starts one character earlier stands in its own shard.
    earlier, at = np.zeros(len(before), np.int32), 0
    for s in shards:
        inner = np.flatnonzero(s.before)
        earlier[at + inner[np.argsort(s.before[inner], kind="stable")]] = at + s.strings + np.arange(len(inner))
        at += len(s.before)

    turn = np.arange(len(before), dtype=np.int32)
    block = np.zeros(len(turn), np.int32)
    for _ in range(depth):
        char = before[turn]
        order = np.argsort(char, kind="stable")
        order = order[np.searchsorted(char[order], 1):]
        char, old = char[order], block[order]
        fresh = np.ones(len(order) + 1, bool)
        fresh[1:-1] = (char[1:] != char[:-1]) | (old[1:] != old[:-1])
        repeated = ~(fresh[:-1] & fresh[1:])
        turn = earlier[turn[order[repeated]]]
        block = np.cumsum(fresh[:-1], dtype=np.int32)[repeated]
    return suffixes[turn], block
