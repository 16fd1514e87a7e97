"""Exact and approximate quantiles per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, keys: Sequence[str], value_col: str, probs: Sequence[float],
                      out_col: str, bucket_width: float = 1.0) -> DataFrame:
    """Linearly interpolated percentiles: the value at position p x (n - 1).

    Values are first counted per (key, value) with map-side combining, so
    repeats travel once. Each value's rank range comes from two levels:

    * within a (key, value bucket) of width ``bucket_width``, a running count
      over the bucket's distinct values, sorted per bucket task;
    * an offset per bucket, the count of all lower buckets of the key, from a
      small per-bucket summary (one row per key and bucket).

    So no task holds a whole group's values; the values at the floor and
    ceiling of each target position are then picked by a filtered
    aggregation. Null values are ignored.
    """
    keys = list(keys)
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col) \
        .agg(F.count(F.lit(1)).alias("_c")) \
        .withColumn("_b", F.floor(F.col(value_col) / F.lit(float(bucket_width))))
    w_in = Window.partitionBy(*keys, "_b").orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = counts.withColumn("_hi_in", F.sum("_c").over(w_in))
    buckets = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bn"))
    w_before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_off", F.coalesce(F.sum("_bn").over(w_before), F.lit(0))) \
        .withColumn("_n", F.sum("_bn").over(Window.partitionBy(*keys))).drop("_bn")
    ranked = within.join(buckets, [*keys, "_b"]) \
        .withColumn("_hi", F.col("_off") + F.col("_hi_in")) \
        .withColumn("_lo", F.col("_hi") - F.col("_c"))
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = ranked.withColumn("p", F.explode(p_arr)) \
        .withColumn("_pos", F.col("p") * (F.col("_n") - 1)) \
        .withColumn("_r_lo", F.floor("_pos")) \
        .withColumn("_r_hi", F.ceil("_pos"))

    def holds(rank):
        return (F.col("_lo") <= F.col(rank)) & (F.col(rank) < F.col("_hi"))

    picked = targets.where(holds("_r_lo") | holds("_r_hi")).groupBy(*keys, "p").agg(
        F.max(F.when(holds("_r_lo"), F.col(value_col))).alias("_v_lo"),
        F.max(F.when(holds("_r_hi"), F.col(value_col))).alias("_v_hi"),
        F.first("_pos").alias("_pos"),
    )
    frac = F.col("_pos") - F.floor("_pos")
    return picked.select(*keys, "p",
                         (F.col("_v_lo") + (F.col("_v_hi") - F.col("_v_lo")) * frac).alias(out_col))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value_col: str, probs: Sequence[float],
                     out_col: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from a bounded-memory sketch per group.

    The rank error is at most about 1 / ``accuracy`` of the group size, and
    each result is one of the group's values. The sketch is built partially
    on the map side and merged per group.
    """
    keys = list(keys)
    probs = [float(p) for p in probs]
    sketch = df.where(F.col(value_col).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(value_col, probs, accuracy).alias("_q"))
    return sketch.select(*keys, F.posexplode("_q").alias("_i", out_col)) \
        .withColumn("p", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1)) \
        .select(*keys, "p", out_col)
