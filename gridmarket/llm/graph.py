"""Connected components, and pairwise work in groups of any size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.llm.tables import saved

#: Rows of one group that a task compares with one another, and rows that it gets at once.
BLOCK_ROWS, SLOT_ROWS = 1000, 10_000


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest connected node) of all nodes in ``edges`` (a, b).

    Large-star and small-star steps alternate: nodes hand their neighbours the
    smallest node they know until every component is a star around it.
    """
    stars = saved(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "stars")
    state = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = stars.union(stars.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        stars = saved(small.select("e.a", F.col("e.low").alias("b")).filter("a <> b").distinct(), "stars")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def compare_within(members: DataFrame, compare: Callable[[pa.Table, np.ndarray], pa.Table], schema: str, details: DataFrame | None = None) -> DataFrame:
    """Let ``compare`` see every two rows of each group (column ``key``) together at least once.

    Groups beyond ``BLOCK_ROWS`` rows are cut into blocks, and each pair of
    blocks is a piece of work of its own. ``compare`` gets the rows of one
    piece and, for each row, its block. ``details`` holds columns per ``node`` that
    are wide, so they are joined last and move once per piece.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    rows = (members.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64(F.lit(3), "node"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("piece", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))).drop("size", "other"))
    if details is not None:
        rows = rows.join(details, "node")
    slots = max(1, sizes.agg(F.sum(F.col("size") * blocks)).first()[0] or 0) // SLOT_ROWS + 1

    def run(table: pa.Table) -> pa.Table:
        table = table.drop_columns("slot").sort_by("piece").combine_chunks()
        piece = table["piece"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1], [True]]))
        found = []
        for start, stop in zip(cuts, cuts[1:]):
            if stop - start > 1:
                part = table.slice(start, stop - start)
                found.append(compare(part, part["block"].to_numpy()))
        return pa.concat_tables(found) if found else compare(table.slice(0, 0), np.zeros(0, np.int32))

    return rows.withColumn("slot", F.pmod("piece", F.lit(slots))).groupBy("slot").applyInArrow(run, schema)
