"""Repaired conversations against all possible edits, and their faults against hand-made rows.

All turns here are made up for the test.
"""

import hashlib
import itertools
import random
import re

from drivescore.llm import turn_repair
from drivescore.llm.turn_repair import Turn, TurnRepair, repair

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """(cost, initials of the edits, roles) by trying everything, with up to two turns inserted anywhere."""
    def choices(turn):
        extra = turn.fault == "truncated"
        yield 3, "D", ""
        if turn.fault not in ("blank", "duplicate"):
            yield extra, "K", turn.role[:1]
            yield from ((2 + extra, "R", role) for role in "ua")

    inserts = [(2 * n, "I" * n, "".join(r)) for n in range(3) for r in itertools.product("ua", repeat=n)]
    steps = [inserts]
    for turn in turns:
        steps += [list(choices(turn)), inserts]
    found = []
    for way in itertools.product(*steps):
        roles = "".join(w[2] for w in way)
        if WELL_FORMED.fullmatch(roles):
            found.append((sum(w[0] for w in way), "".join(w[1] for w in way), roles))
    return min(found)


def cost(edits):
    return sum(turn_repair.COSTS[e.kind] + (e.kind in "KR" and e.turn.fault == "truncated")
               for e in edits)


def test_edits_are_the_cheapest():
    rng = random.Random(7)
    for length in (0, 1, 2, 3, 3, 3, 3, 3, 3, 3) * 4:
        turns = [Turn(i, rng.choice(["user", "assistant", "system", " "]), "x",
                      rng.choice([None, None, "blank", "duplicate", "truncated"]))
                 for i in range(length)]
        edits = list(repair(turns))
        roles = "".join(e.role[0] for e in edits if e.kind != "D")
        assert (cost(edits), "".join(e.kind for e in edits), roles) == cheapest(turns), turns


def by_whole_text(turns):
    """The same search with every way's edits written out, for long conversations."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def offer(to, state, way):
        to[state] = min(to.get(state, way), way)

    for turn in turns:
        opened, new = dict(best), {}
        for last, (price, edits) in best.items():
            offer(opened, after[last], (price + 2, edits + "I"))
        for last, (price, edits) in opened.items():
            offer(new, last, (price + 3, edits + "D"))
            if turn.fault in ("blank", "duplicate"):
                continue
            price += turn.fault == "truncated"
            offer(new, after[last], (price + 2, edits + "R"))
            if turn.role[0] == after[last] or (turn.role[0] == "s" and last == ""):
                offer(new, turn.role[0], (price, edits + "K"))
        best = new
    missing = {"": 0, "s": 2, "u": 1, "a": 0}
    return min((price + 2 * missing[s], edits + "I" * missing[s]) for s, (price, edits) in best.items())


def test_long_conversations_with_ties():
    rng = random.Random(3)
    for roles in (["assistant"], ["user", "assistant"], ["user", "user", "assistant"], ["system", "user"]):
        turns = [Turn(i, rng.choice(roles), "x", rng.choice([None, None, None, "truncated", "blank"]))
                 for i in range(400)]
        edits = list(repair(turns))
        assert (cost(edits), "".join(e.kind for e in edits)) == by_whole_text(turns)


def test_settled_edits_leave_memory():
    conversation, given = TurnRepair(), 0
    for i in range(10_000):
        given += len(list(conversation.add(Turn(i, ("user", "assistant")[i % 2], "x", None))))
        assert i - given < 10


def test_report(spark):
    rows = [(1, None, "system", "Be kind."), (1, 0, "user", "Hi."), (1, 2, "user", "Hi."),
            (1, 3, "assistant", "Well, "), (1, 7, "assistant", " \n"),
            (2, None, None, None), (2, None, None, None), (3, 5, "tool", "Sunny!  ")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    report = turn_repair.repair_report(turn_repair.repair_conversations(turns))
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (4, 1, 1, 1, 2, 7, "KKDKD", digest("system:Be kind.\nuser:Hi.\nassistant:Well, ")),
        2: (0, 2, 0, 0, 1, 6, "DD", digest("")),
        3: (0, 0, 0, 0, 0, 3, "D", digest("")),
    }


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string, cost int")
    assert turn_repair.repair_report(turn_repair.repair_conversations(turns)).count() == 0
