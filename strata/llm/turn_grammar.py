"""The cheapest edits that turn a row of chat turns into a well-formed dialogue.

A dialogue is empty, or an optional system turn and then pairs of user and assistant turns. In
Chomsky normal form its grammar has one symbol for each pair of points in that course: it spans
turns that lead from the first point to the second, and is either one edited turn or two symbols
that meet at a point between. A span's cell holds each symbol's least (cost, audit).

Cells are combined bottom-up by span length. Any split of a span yields every pair of symbols
that meet there, so one split is enough and the length of spans can double each time. Audits of
equal cost over the same turns never begin with one another (they would differ by insertions,
which cost), so joining the least parts gives the least whole.
"""

from __future__ import annotations

from functools import lru_cache

START, OPENED, ASKED, ANSWERED = range(4)
STEPS = {(START, "s"): OPENED, (START, "u"): ASKED, (OPENED, "u"): ASKED, (ASKED, "a"): ANSWERED,
         (ANSWERED, "u"): ASKED}
KEEP, REROLE, DELETE, INSERT, LEFT_OPEN = 0, 1, 2, 5, 5
MUST_GO = "x"

Cell = dict[tuple[int, int], tuple[int, str]]


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    whole: Cell = {}
    for (begin, middle), (cost, audit) in left.items():
        for end in range(4):
            if (other := right.get((middle, end))) is not None:
                found = (cost + other[0], audit + other[1])
                if (begin, end) not in whole or found < whole[begin, end]:
                    whole[begin, end] = found
    return whole


def _insertions() -> Cell:
    """What insertions alone reach, to be closed over by every turn's cell."""
    none: Cell = {(p, p): (0, "") for p in range(4)}
    once = none | {(p, q): (INSERT, "I") for (p, role), q in STEPS.items() if role != "s"}
    return join(once, once)


@lru_cache(maxsize=None)
def turn_cell(kind: str) -> Cell:
    """The cell of one turn: ``x`` if it must be deleted, else its role's initial, in upper case
    if its text breaks off."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if kind != MUST_GO:
        extra = LEFT_OPEN if kind.isupper() else 0
        for (p, role), q in STEPS.items():
            edits = [(KEEP + extra, "K")] if role == kind.lower() else []
            edits += [(REROLE + extra, "R")] if role != "s" else []
            if edits:
                cell[p, q] = min(edits)
    return join(join(_insertions(), cell), _insertions())


@lru_cache(maxsize=100_000)
def cheapest_edits(kinds: str) -> tuple[int, str]:
    """(cost, audit): the initials of Keep, Rerole, Delete and Insert in order; ties ASCII-least."""
    cells = [turn_cell(kind) for kind in kinds]
    if not cells:
        return 0, ""
    while len(cells) > 1:
        joined = [join(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = joined + cells[len(joined) * 2:]
    return min(cells[0][START, START], cells[0][START, ANSWERED])
