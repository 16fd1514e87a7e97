"""Repair of conversations whose turns are missing, empty, doubled, cut off or in the wrong order.

A repaired conversation alternates between user and assistant, starts with the
user, ends with the assistant, and may have a system turn in front. Each turn is
kept, given another role or deleted, and empty turns may be inserted. The
cheapest edits are a shortest path through the turns and the roles expected next.

Path weights are single integers. Their high digits are the cost. Below these
stand the letters of the edits, one digit each from the left and zeros after the
last one. The least integer is then the cheapest path, and of equally cheap ones
that whose letters come first in the alphabet; nothing else has to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
LETTERS = "\0DIKR"
SPACE = " \t\n\v\f\r"
LEGAL = {"su", "ua", "au"}
START, SYSTEM, USER, ASSISTANT = range(4)
#: What comes next after nothing, a system, a user and an assistant turn.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}


class Repair(NamedTuple):
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str
    turns: list[tuple[str, str]]


def cheapest_edits(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Cost and letters (D, I, K, R) of the best edits for turns with these role initials and faults.

    Goes through the turns from the last to the first. Time grows with the square
    of their number, as the integers have three bits a letter: 10,000 turns take about a second.
    """
    width = 3 * (2 * len(initials) + 3)  # at most two inserted turns at the start, and one after each turn
    low = (1 << width) - 1

    def step(letter: str, cost: int, rest: int | None) -> int | None:
        """The weight of an edit followed by ``rest``, whose letters move one digit to the right."""
        if rest is None:
            return None
        return ((rest >> width) + cost << width) | LETTERS.index(letter) << width - 3 | (rest & low) >> 3

    def least(*weights: int | None) -> int | None:
        return min((w for w in weights if w is not None), default=None)

    def with_inserts(plain: list[int | None]) -> list[int | None]:
        user = least(plain[USER], step("I", INSERT, plain[ASSISTANT]))
        return [least(plain[START], step("I", INSERT, user)), least(plain[SYSTEM], step("I", INSERT, user)),
                user, least(plain[ASSISTANT], step("I", INSERT, plain[USER]))]

    best = with_inserts([0, None, None, 0])
    for initial, fault in zip(reversed(initials), reversed(faults)):
        weights = []
        for state in range(4):
            edits = [step("D", DELETE, best[state])]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                edits.append(step("R", REROLE + extra, best[NEXT[state]]))
                if initial == ROLES[NEXT[state]][0]:
                    edits.append(step("K", KEEP + extra, best[NEXT[state]]))
                elif initial == "s" and state == START:
                    edits.append(step("K", KEEP + extra, best[SYSTEM]))
            weights.append(least(*edits))
        best = with_inserts(weights)
    digits = best[START] & low
    letters = (LETTERS[digits >> at & 7] for at in range(width - 3, -1, -3)) if digits else ()
    return best[START] >> width, "".join(letters).rstrip("\0")


def repair(turns: list[tuple[str, str]]) -> Repair:
    """Find the faults of a conversation, given as (role, text), and mend it."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        faults.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else None)
        seen.add(turn)
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(initials, faults)
    mended, rest, state = [], iter(turns), START
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        system = letter == "K" and state == START and role[:1] == "s"
        state = SYSTEM if system else NEXT[state]
        mended.append((role if letter == "K" else ROLES[state], text))
    return Repair(*(faults.count(kind) for kind in ("blank", "duplicate", "truncated")),
                  sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), cost, audit, mended)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    for batch in batches:
        found = [repair([(t["role"], t["text"]) for t in turns.as_py()]) for turns in batch.column(2)]
        columns = [pa.array(values) for values in ([getattr(r, name) for r in found] for name in Repair._fields[:-1])]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns,
                                          pa.array([[dict(zip(("role", "text"), t)) for t in r.turns] for r in found], pa.list_(turn))],
                                         ["conv_id", "gaps", *Repair._fields])


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation with its faults, the cheapest edits and the repaired turns.

    Turns are taken by number, those without one first; turns with the same
    number by role, then text. Returns ``conv_id``, ``gaps`` (turn numbers missing
    between the first and the last), the number of ``blank``, ``duplicate``
    (role and text seen earlier) and ``truncated`` turns (no ``.``, ``!`` or ``?`` at
    the end), of which each turn has the first that fits, ``illegal`` (neighbours
    whose roles may not follow each other), ``cost``, ``audit`` (a letter per edit:
    D delete, I insert, K keep, R another role) and ``turns`` (role and text).
    Null roles and texts count as empty, rows without a conversation id form one
    conversation. A conversation is gathered in one row, as its repaired form is. Other columns are ignored.
    """
    number = F.col(turn).cast("long")
    gathered = (turns.select(F.col(conv_id).alias("conv_id"), number.alias("turn"),
                             F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
                .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    numbers = F.filter(F.col("turns.turn"), lambda t: t.isNotNull())
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).cast("long")
    kind = turns.select(F.col(conv_id)).schema[0].dataType.simpleString()
    return gathered.select("conv_id", gaps.alias("gaps"), "turns").mapInArrow(
        _repaired, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                   "turns array<struct<role: string, text: string>>")
