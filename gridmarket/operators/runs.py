"""Runs of consecutive intervals, computed without a window over a whole series.

A series of one region or unit grows with the covered time, so a window
partitioned by the series key alone would put its whole history in one task.
Here windows are partitioned by (key, block), a block being a day by default,
and only a small per-block summary is ordered across blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.functions.time import floor_to, plus_minutes


def label_runs(df: DataFrame, keys: Sequence[str], time_col: str, step_minutes: int,
               block_minutes: int = 1440, run_col: str = "run_start") -> DataFrame:
    """Add ``run_col``: the first stamp of the maximal run holding each row.

    A run is a sequence of stamps of one key, each exactly ``step_minutes``
    after the previous one. ``df`` must hold each (keys, time) once.

    1. A row starts a run when the stamp one step earlier is absent (an
       equi-join on the shifted stamp).
    2. Within each (key, block), the running maximum of start stamps gives
       the run start of every row after the block's first start.
    3. Rows before that take the last start of earlier blocks, found by a
       window over the per-block summary, which has one row per key and day.
    """
    keys = list(keys)
    earlier = df.select(*keys, plus_minutes(F.col(time_col), step_minutes).alias(time_col)) \
        .withColumn("_has_prev", F.lit(True))
    flagged = df.join(earlier, [*keys, time_col], "left") \
        .withColumn("_start_t", F.when(F.col("_has_prev").isNull(), F.col(time_col))) \
        .withColumn("_block", floor_to(F.col(time_col), block_minutes)) \
        .drop("_has_prev")
    w_in = Window.partitionBy(*keys, "_block").orderBy(time_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = flagged.withColumn("_within", F.max("_start_t").over(w_in))
    blocks = flagged.groupBy(*keys, "_block").agg(F.max("_start_t").alias("_blk_last"))
    w_blk = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.withColumn("_carry", F.max("_blk_last").over(w_blk)).drop("_blk_last")
    out = within.join(carry, [*keys, "_block"], "left")
    return out.withColumn(run_col, F.coalesce(F.col("_within"), F.col("_carry"))) \
        .drop("_start_t", "_block", "_within", "_carry")


def dense_index(stamps: DataFrame, time_col: str, index_col: str = "idx",
                block_minutes: int = 1440) -> DataFrame:
    """Number distinct stamps 0, 1, 2, ... in time order.

    Stamps are numbered within each block by a window partitioned by block,
    and each block is offset by the count of all earlier blocks, taken from a
    per-block summary with one row per block.
    """
    s = stamps.select(time_col).distinct().withColumn("_block", floor_to(F.col(time_col), block_minutes))
    w_in = Window.partitionBy("_block").orderBy(time_col)
    numbered = s.withColumn("_rn", F.row_number().over(w_in) - 1)
    counts = s.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    w_all = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w_all), F.lit(0))).drop("_n")
    return numbered.join(offsets, "_block") \
        .select(F.col(time_col), (F.col("_off") + F.col("_rn")).cast("bigint").alias(index_col))
