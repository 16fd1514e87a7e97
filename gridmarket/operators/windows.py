"""Trailing time windows over interval series, partitioned by (key, day).

A trailing window of length L only looks back L, so a series can be cut into
blocks of a day, or of as many days as the window has, as long as each block also sees the rows of the last L of the block
before it. Those rows are copied into the next block as context, the window is
evaluated per (key, block), and only the block's own rows are kept. The
result equals one window over the whole series, but the work is spread over
key x day tasks instead of one task per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmarket.functions.time import MICROS_PER_MINUTE, epoch_micros, floor_to, from_epoch_micros


def trailing_window(df: DataFrame, keys: Sequence[str], time_col: str, minutes: int,
                    aggs: dict[str, Column], block_minutes: int = 1440) -> DataFrame:
    """Add one column per entry of ``aggs`` over rows with stamps in (t - minutes, t].

    ``aggs`` maps output names to aggregate expressions such as
    ``F.avg("RRP")``; they are evaluated over the key's rows in the window.
    """
    block_minutes *= max(1, -(-int(minutes) // block_minutes))  # a window reaches into one block before its own at most
    length_us = int(minutes) * MICROS_PER_MINUTE
    block_us = int(block_minutes) * MICROS_PER_MINUTE
    us = epoch_micros(F.col(time_col))
    block = floor_to(F.col(time_col), block_minutes)
    # A row at s lies in the windows of stamps in [s, s + L); it is also sent
    # to the next block, as context, when that range reaches past its own.
    reaches_next = floor_to(from_epoch_micros(us + F.lit(length_us - 1)), block_minutes) != block
    own = F.struct(block.alias("b"), F.lit(True).alias("own"))
    context = F.struct(from_epoch_micros(epoch_micros(block) + F.lit(block_us)).alias("b"),
                       F.lit(False).alias("own"))
    copies = F.when(reaches_next, F.array(own, context)).otherwise(F.array(own))
    both = df.withColumn("_copy", F.explode(copies)) \
        .withColumn("_block", F.col("_copy.b")).withColumn("_own", F.col("_copy.own")) \
        .drop("_copy").withColumn("_us", us)
    w = Window.partitionBy(*keys, "_block").orderBy("_us").rangeBetween(-(length_us - 1), 0)
    out = both
    for name, expr in aggs.items():
        out = out.withColumn(name, expr.over(w))
    return out.where(F.col("_own")).drop("_block", "_own", "_us")
