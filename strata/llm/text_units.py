"""Cutting texts into units that tokenizers treat alone, so that each distinct one is done once.

A space or line feed after a visible character always starts a token of the tokenizers here, so
texts may be cut there. The same holds when units are strung together again, which lets one
library call handle many.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

# Rare white space, and characters that only some tables count as white space.
_RARE = r"\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff"
UNITS = re.compile(rf"[ \n{_RARE}]*[^ \n{_RARE}]+(?:[{_RARE}][ \n{_RARE}]*[^ \n{_RARE}]*)*|[ \n{_RARE}]+")
_RARE_SPACES = frozenset(filter(re.compile(f"[{_RARE}]").match, map(chr, range(0x10000))))
_BLANKS = _RARE_SPACES | {" ", "\n"}
KNOWN_UNITS = 600_000
SLICE_CHARACTERS = 2_000_000


def string_together(units: list[str]) -> list[tuple[list[str], np.ndarray]]:
    """Units as few texts: each the strings to join, and each string's place in ``units``.

    A line feed (place -1) goes before a unit that starts with a visible character.
    """
    strings, places, alone = [], [], []
    for i, unit in enumerate(units):
        if unit[-1] in _BLANKS or unit[0] in _RARE_SPACES:
            alone.append(([unit], np.array([i])))
            continue
        if unit[0] not in " \n":
            strings.append("\n")
            places.append(-1)
        strings.append(unit)
        places.append(i)
    return [(strings, np.array(places)), *alone] if strings else alone


class UnitNumbers:
    """Numbers distinct units as texts bring them; starts anew when it holds too many."""

    def __init__(self):
        self._known: dict[str, int] = {}

    def number(self, texts: Iterable[str]) -> tuple[bool, list[str], np.ndarray, np.ndarray]:
        """(whether all numbers start anew, new units, all units' numbers, each text's units)."""
        units, ends = [], [0]
        for text in texts:
            units += UNITS.findall(text)
            ends.append(len(units))
        if anew := len(self._known) > KNOWN_UNITS:
            self._known = {}
        new = list(set(units).difference(self._known))
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
        return anew, new, np.fromiter(map(self._known.__getitem__, units), np.int64, len(units)), np.array(ends)


def text_slices(texts: list[str]) -> Iterable[tuple[int, int]]:
    """Ranges of texts with a bounded number of characters (or one longer text)."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > SLICE_CHARACTERS:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)
