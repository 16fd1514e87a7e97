"""Conversation repair against a search through all edits; all chat turns are made up for the test."""

import itertools
import random
import re

from gridmarket.llm.conversation_repair import cheapest_edits, repair, repair_conversations

ALLOWED = re.compile("(s?(ua)+)?")


def every_edit(initials, faults):
    """The cheapest edits by trying all of them."""
    rows = []
    for initial, fault in zip(initials, faults):
        extra = 5 if fault == "truncated" else 0
        kept = [] if fault in ("blank", "duplicate") else [("K", initial, extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
        rows.append([("D", "", 2), *kept])
    inserts = ["", "u", "a", "ua", "au"]
    found = []
    for edits in itertools.product(*rows):
        for gaps in itertools.product(inserts, repeat=len(rows) + 1):
            if ALLOWED.fullmatch(gaps[0] + "".join(e[1] + g for e, g in zip(edits, gaps[1:]))):
                found.append((sum(e[2] for e in edits) + 5 * sum(map(len, gaps)),
                              "I" * len(gaps[0]) + "".join(e[0] + "I" * len(g) for e, g in zip(edits, gaps[1:]))))
    return min(found)


def test_cheapest_edits():
    chance = random.Random(3)
    for _ in range(150):
        size = chance.randint(0, 3)
        initials = [chance.choice("suax") for _ in range(size)]
        faults = [chance.choice([None, None, "blank", "duplicate", "truncated"]) for _ in range(size)]
        assert cheapest_edits(initials, faults) == every_edit(initials, faults)


def test_faults_and_turns():
    found = repair([("system", "Be kind."), ("user", "Hi"), ("user", "Hello."), ("user", "Hello."), ("user", " \n"), ("user", "Welcome!")])
    assert (found.blank, found.duplicate, found.truncated, found.illegal) == (1, 1, 1, 4)
    assert (found.cost, found.audit) == (7, "KDKDDR")
    assert found.turns == [("system", "Be kind."), ("user", "Hello."), ("assistant", "Welcome!")]
    assert repair([]) == (0, 0, 0, 0, 0, "", [])
    assert len(cheapest_edits(["u", "a"] * 1500, [None] * 3000)[1]) == 3000


def test_conversations(spark):
    rows = [(1, 3, "assistant", "Yes."), (1, None, "user", "Well?"), (1, 1, "assistant", "No."), (1, 1, "assistant", "No."), (2, None, None, None),
            (None, 5, "user", "Who?"), (None, 9, "assistant", "Me.")]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[1].gaps, got[1].duplicate, got[1].audit) == (1, 1, "KDDK")
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].turns) == (0, 1, "D", [])
    assert (got[None].gaps, got[None].cost, [tuple(t) for t in got[None].turns]) == (3, 0, [("user", "Who?"), ("assistant", "Me.")])
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
