"""Finding and repairing faults in the structure of chat conversations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .turn_grammar import ASKED, MUST_GO, START, STEPS, cheapest_edits

SPACES = " \t\n\x0b\x0c\r"
OUTPUT_BYTES = 8 << 20
SCHEMA = ("id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired string")
_NAMES = [column.split()[0] for column in SCHEMA.split(", ")]


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The (role, text) turns that are left after the edits."""
    repaired, rest, point = [], iter(turns), START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if point == ASKED else "user"
        repaired.append((role, text))
        point = STEPS[point, role[0]]
    return repaired


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """Faults, cheapest edits and repaired text of one conversation, from its turns in order."""
    kinds, seen, faults = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        role, text = turn[0], turn[1].rstrip(SPACES)
        kind = role[0] if role[:1] in ("s", "u", "a") else "o"
        fault = "blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else None
        if fault:
            faults[fault] += 1
            kind = kind.upper() if fault == "truncated" else MUST_GO
        seen.add(turn)
        kinds.append(kind)
    known = {n for n in numbers if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = cheapest_edits("".join(kinds))
    text = "\n".join(f"{role}:{text}" for role, text in apply_edits(turns, audit))
    return gaps, *faults.values(), illegal, cost, audit, text


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from turns sorted by conversation."""
    def batch(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.string() if n in ("audit", "repaired") else pa.int64()) for n, c in zip(_NAMES, zip(*rows))],
            _NAMES)

    current, numbers, turns, done, size = None, [], [], [], 0
    for rows in batches:
        for conversation, number, role, text in zip(*(rows.column(c).to_pylist() for c in ("id", "turn", "role", "text"))):
            if turns and conversation != current:
                done.append((current, *repair(numbers, turns)))
                size += len(done[-1][-1])
                numbers, turns = [], []
                if size >= OUTPUT_BYTES:
                    yield batch(done)
                    done, size = [], 0
            current = conversation
            numbers.append(number)
            turns.append((role, text))
    if turns:
        yield batch([*done, (current, *repair(numbers, turns))])


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", tie_cols: Sequence[str] = ()) -> DataFrame:
    """One row per conversation: its faults, its cheapest repair and the repaired text.

    Turns are taken by number, nulls first; ``tie_cols``, then role and text, order turns of
    equal number. A turn is blank (only white space), a duplicate (role and text seen earlier in
    the conversation) or truncated (it ends without ``.``, ``!`` or ``?``); its first fault
    counts. ``gaps`` are missing numbers between the least and the highest, and ``illegal``
    neighbours are others than system-user, user-assistant and assistant-user.

    ``audit`` lists the edits in order: K keeps a turn, R gives it another role (cost 1), D
    deletes it (2; always for blank and duplicate turns), I inserts an empty one (5). A truncated
    turn that stays costs 5 more. ``repaired`` holds ``role:text`` lines. A null role or text is
    one space; other roles than the three cannot stay. Null ids are one conversation, an empty
    table gives no rows, and other columns are ignored.

    A conversation's repaired text is one value of the result, so its turns meet in one task.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{turn_col}`").cast("long").alias("turn"),
                        F.coalesce(F.col(f"`{role_col}`"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(f"`{text_col}`"), F.lit(" ")).alias("text"),
                        *(F.col(f"`{c}`").alias(f"tie_{i}") for i, c in enumerate(tie_cols)))
    ties = [f"tie_{i}" for i in range(len(tie_cols))]
    return (rows.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), *ties, "role", "text")
            .select("id", "turn", "role", "text").mapInArrow(_repair_sorted, SCHEMA))
