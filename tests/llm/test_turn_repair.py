"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import itertools
import random
import re

from strata.llm.turn_grammar import cheapest_edits
from strata.llm.turn_repair import apply_edits, repair, repair_conversations


def all_edits(kinds: str, inserts: int = 2):
    """Every (cost, audit) that gives a dialogue, with at most ``inserts`` insertions in a gap."""
    gaps = ["", *("".join(p) for n in range(1, inserts + 1) for p in itertools.product("ua", repeat=n))]
    options = []
    for kind in kinds:
        edits = [(2, "D", "")]
        if kind != "x":
            extra = 5 * kind.isupper()
            edits += [(extra, "K", kind.lower()), (1 + extra, "R", "u"), (1 + extra, "R", "a")]
        options.append(edits)
    for edits in itertools.product(*options):
        for added in itertools.product(gaps, repeat=len(kinds) + 1):
            roles, audit, cost = added[0], "I" * len(added[0]), 5 * len(added[0])
            for (price, name, role), more in zip(edits, added[1:]):
                roles, audit, cost = roles + role + more, audit + name + "I" * len(more), cost + price + 5 * len(more)
            if re.fullmatch(r"(s?(ua)+)?", roles):
                yield cost, audit


def test_edits_are_the_cheapest():
    for n in range(4):
        for kinds in map("".join, itertools.product("suaoxUA", repeat=n)):
            assert cheapest_edits(kinds) == min(all_edits(kinds, 2 if n < 3 else 1)), kinds


def test_long_conversations_match_a_forward_search():
    steps = {("0", "s"): "1", ("0", "u"): "2", ("1", "u"): "2", ("2", "a"): "3", ("3", "u"): "2"}

    def insert(best):
        for _ in range(3):
            for (p, role), q in steps.items():
                if role != "s" and p in best:
                    best[q] = min(best.get(q, (1e9, "")), (best[p][0] + 5, best[p][1] + "I"))
        return best

    rng = random.Random(1)
    for _ in range(200):
        kinds = "".join(rng.choices("suaoxSUAO", k=rng.randrange(1, 120)))
        best = insert({"0": (0, "")})
        for kind in kinds:
            after = {p: (c + 2, a + "D") for p, (c, a) in best.items()}
            for (p, role), q in steps.items():
                if kind != "x" and p in best:
                    for cost, edit in [(0, "K")] * (role == kind.lower()) + [(1, "R")] * (role != "s"):
                        found = (best[p][0] + cost + 5 * kind.isupper(), best[p][1] + edit)
                        after[q] = min(after.get(q, (1e9, "")), found)
            best = insert(after)
        assert cheapest_edits(kinds) == min(best[p] for p in "03" if p in best)


def test_worked_example():
    turns = [("system", "Be kind."), ("user", "Hi."), ("user", "Hi."), ("assistant", "Hello"), ("assistant", " \n"),
             ("tool", "Why?")]
    gaps, blank, duplicate, truncated, illegal, cost, audit, text = repair([0, 1, 1, 3, None, 6], turns)
    assert (gaps, blank, duplicate, truncated, illegal) == (3, 1, 1, 1, 3)
    assert (cost, audit) == (7, "KKDDDR")
    assert [r[0] for r, _ in apply_edits(turns, audit)] == list("sua")
    assert text.startswith("system:Be kind.\nuser:Hi.\nassistant:")


def test_tables(spark):
    rows = [(1, 2, "assistant", "Yes.", "x"), (1, None, "user", "No?", "y"), (None, 1, None, None, "z"),
            (None, 1, None, None, "z"), (2, 0, "user", "One.", "b"), (2, 0, "user", "Two.", "a"), (3, 7, "", "Three!", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string")
    found = {r["id"]: r for r in repair_conversations(turns, tie_cols=["id"]).collect()}
    assert found[1]["repaired"] == "user:No?\nassistant:Yes." and found[1]["audit"] == "KK"
    assert (found[None]["blank"], found[None]["audit"], found[None]["repaired"]) == (2, "DD", "")
    assert found[2]["repaired"] == "user:Two.\nassistant:One." and found[2]["cost"] == 1
    assert found[3]["audit"] == "D"
    assert repair_conversations(turns.limit(0)).count() == 0
