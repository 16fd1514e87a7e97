"""Closed frequent sets: groups that occur together, without the smaller groups they imply."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def closed_sets_from(first: int, sets: list[int], weights: list[int], least: int) -> Iterator[tuple[int, int]]:
    """Closed sets with support of at least ``least`` whose lowest member is ``first``, with their support.

    Sets are integers with a bit per member, and all of ``sets`` hold ``first``.
    A set is extended member by member in ascending order. The closure of an
    extension is what all sets that hold it have in common; if it brings in a
    member below the new one, the same closure is found elsewhere, and the branch ends.
    """
    def closure(rows: list[int]) -> int:
        common = sets[rows[0]]
        for row in rows:
            common &= sets[row]
        return common

    rows = list(range(len(sets)))
    found = closure(rows)
    if found & ((1 << first) - 1) or sum(weights) < least:
        return
    branches = [(found, rows, first)]
    while branches:
        found, rows, last = branches.pop()
        yield found, sum(weights[row] for row in rows)
        members = 0
        for row in rows:
            members |= sets[row]
        members = (members & ~found) >> (last + 1) << (last + 1)
        while members:
            member = (members & -members).bit_length() - 1
            members &= members - 1
            holding = [row for row in rows if sets[row] >> member & 1]
            if sum(weights[row] for row in holding) >= least:
                wider = closure(holding)
                if not (wider & ~found) & ((1 << member) - 1):
                    branches.append((wider, holding, member))


def closed_frequent_sets(groups: DataFrame, members: str, count: str, least: int) -> DataFrame:
    """Sets of two or more members that occur together at least ``least`` times and cannot grow without becoming rarer.

    ``groups`` has an array of distinct strings and how often it occurs. Members
    that are too rare on their own are left out first. Then each member gets the
    groups that hold it and finds the sets in which it is the first, so no pairs
    are listed, and the work is spread over the members. Returns ``members``
    (ascending) and ``support``.
    """
    single = groups.select(F.explode(members).alias("member"), F.col(count).alias("n"), F.col(members).alias("_set"))
    frequent = single.groupBy("member").agg(F.sum("n").alias("_n")).where(F.col("_n") >= least).select("member")
    kept = (single.join(frequent, "member").groupBy("_set", "n").agg(F.sort_array(F.collect_list("member")).alias("_kept"))
            .groupBy("_kept").agg(F.sum("n").alias("n")).where(F.size("_kept") > 1))

    def mine(own: pd.DataFrame) -> pd.DataFrame:
        names = sorted({m for row in own["_kept"] for m in row})
        place = {name: i for i, name in enumerate(names)}
        sets = [sum(1 << place[m] for m in row) for row in own["_kept"]]
        found = [([names[i] for i in range(len(names)) if bits >> i & 1], support)
                 for bits, support in closed_sets_from(place[own["_first"].iloc[0]], sets, own["n"].tolist(), least)]
        return pd.DataFrame([row for row in found if len(row[0]) > 1], columns=["members", "support"])

    return (kept.select("_kept", "n", F.explode("_kept").alias("_first")).groupBy("_first")
            .applyInPandas(mine, "members array<string>, support long"))
