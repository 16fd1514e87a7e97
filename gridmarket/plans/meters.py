"""Settlement meter readings: copied days, shifts in capacity, and meters that fail together."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmarket.functions.time import epoch_micros, minus_minutes
from gridmarket.operators.change_points import level_runs
from gridmarket.operators.closed_sets import closed_frequent_sets
from gridmarket.operators.joins import lookup_join
from gridmarket.operators.runs import dense_index
from gridmarket.operators.versions import latest_per_key
from gridmarket.sources.tables import read_table, stored

METER_MINUTES = 30
LEAST_SIMILARITY = 0.8
LEAST_DISTINCT_VALUES = 12
MIN_SHARE = 0.005
REGISTRY_DAYS = 7


# ---------------------------------------------------------------- transforms

def metered_values(meter: DataFrame) -> DataFrame:
    """The latest non-null reading of each half hour and unit, with its day and its time of day."""
    begins = minus_minutes("SETTLEMENTDATE", METER_MINUTES)
    latest = latest_per_key(meter, ["SETTLEMENTDATE", "DUID"], ["LASTCHANGED", "ENERGY_MWH"]).where("ENERGY_MWH IS NOT NULL")
    return latest.select("DUID", F.to_date(begins).alias("day"), F.pmod(epoch_micros(begins), F.lit(86_400_000_000)).alias("time"),
                         F.col("ENERGY_MWH").alias("value"))


def similar_days(values: DataFrame, least: float = LEAST_SIMILARITY, distinct_values: int = LEAST_DISTINCT_VALUES) -> DataFrame:
    """Pairs of days of different units that agree at ``least`` of their times of day.

    Two days that alike share at least one of their rarest readings: with n
    readings, one of the first n - ceil(least x n) + 1 by how often the same value
    occurs at the same time of day. Only days that meet in such a reading are compared,
    so nothing is missed, and night-time zeros bring no days together. Days
    with few distinct values are left out.
    """
    lively = values.groupBy("DUID", "day").agg(F.count_distinct("value").alias("_d")).where(F.col("_d") >= distinct_values)
    values = values.join(lively.select("DUID", "day"), ["DUID", "day"])
    often = values.groupBy(F.col("time").alias("_t"), F.col("value").alias("_v")).agg(F.count("*").alias("often"))
    rated = lookup_join(values, often, ["time", "value"], ["_t", "_v"], size_check="adaptive")
    days = rated.groupBy("DUID", "day").agg(F.sort_array(F.collect_list(F.struct("often", "time", "value"))).alias("_all"))
    # The small amount guards against a product such as 0.8 x 45 that comes out just above the whole number.
    shown = F.size("_all") - F.ceil(F.size("_all") * F.lit(least) - 1e-9) + 1
    days = stored(days.select("DUID", "day", F.transform("_all", lambda r: F.struct(r["time"], r["value"])).alias("readings"),
                              F.filter(F.slice("_all", F.lit(1), shown.cast("int")), lambda r: r["often"] > 1).alias("_rare")), "unit-days")
    rare = days.select("DUID", "day", F.explode("_rare").alias("_r")).select("DUID", "day", "_r.time", "_r.value")
    one, two = (rare.select(F.col("DUID").alias(f"duid_{s}"), F.col("day").alias(f"day_{s}"), "time", "value") for s in "ab")
    pairs = one.join(two, ["time", "value"]).where("duid_a < duid_b").select("duid_a", "day_a", "duid_b", "day_b").distinct()
    for s in "ab":
        pairs = pairs.join(days.select(F.col("DUID").alias(f"duid_{s}"), F.col("day").alias(f"day_{s}"), F.col("readings").alias(f"_{s}")),
                           [f"duid_{s}", f"day_{s}"])
    times = F.array_union(F.col("_a.time"), F.col("_b.time"))
    similarity = F.size(F.array_intersect("_a", "_b")) / F.size(times)
    return pairs.select("duid_a", "day_a", "duid_b", "day_b", similarity.alias("similarity")).where(F.col("similarity") >= least)


def peak_shifts(values: DataFrame) -> DataFrame:
    """The days on which a unit's daily peak moved to another level, with the mean peaks before and after.

    A unit's peaks, one a day, are bounded by the calendar and make one group.
    """
    peaks = values.groupBy("DUID", "day").agg(F.max("value").alias("peak"))

    def shifts(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("day")
        starts = level_runs(own["peak"].to_numpy())
        means = np.add.reduceat(own["peak"].to_numpy(), starts) / np.diff(np.append(starts, len(own)))
        return pd.DataFrame({"DUID": own["DUID"].iloc[0], "changed_on": own["day"].to_numpy()[starts[1:]],
                             "peak_before": means[:-1], "peak_after": means[1:]})

    return peaks.groupBy("DUID").applyInPandas(shifts, "DUID string, changed_on date, peak_before double, peak_after double")


def missing_together(meter: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Sets of units whose meters are missing at the same half hours.

    Half hours are numbered in time order. A unit is missing at those between
    two of its neighbouring readings, so only gaps are listed, not the whole grid.
    """
    grid = dense_index(meter.select("SETTLEMENTDATE"), "SETTLEMENTDATE")
    present = meter.select("SETTLEMENTDATE", "DUID").distinct().join(grid, "SETTLEMENTDATE")
    before = F.lag("idx").over(Window.partitionBy("DUID").orderBy("idx"))
    gaps = present.withColumn("_before", before).where(F.col("idx") - F.col("_before") > 1)
    missing = gaps.select("DUID", F.explode(F.sequence(F.col("_before") + 1, F.col("idx") - 1)).alias("idx"))
    together = missing.groupBy("idx").agg(F.sort_array(F.collect_list("DUID")).alias("duids")).groupBy("duids").agg(F.count("*").alias("n"))
    least = max(2, math.ceil(min_share * meter.select("SETTLEMENTDATE").distinct().count() - 1e-9))
    return closed_frequent_sets(together, "duids", "n", least)


# ---------------------------------------------------------------------- jobs

def copied_meter_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of meter readings that were sent again under another unit's name, nearly unchanged."""
    return similar_days(metered_values(read_table(spark, root, "unit_meter")))


def unit_capacity_changes(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a unit's peak output shifted for good, and the registry change nearest to them."""
    shifts = peak_shifts(metered_values(read_table(spark, root, "unit_meter")))
    versions = read_table(spark, root, "dispatch_unit").select(F.col("DUID").alias("_unit"), F.to_date("START_DATE").alias("_start")).distinct()
    away = F.abs(F.datediff("changed_on", "_start"))
    near = lookup_join(shifts, versions, ["DUID"], ["_unit"], how="left", extra=away <= REGISTRY_DAYS)
    nearest = F.min(F.when(F.col("_start").isNotNull(), F.struct(away.alias("away"), "_start")))
    return (near.groupBy("DUID", "changed_on", "peak_before", "peak_after").agg(nearest.alias("_n"))
            .select("DUID", "changed_on", "peak_before", "peak_after", F.col("_n._start").alias("registry_date")))


def units_missing_together(spark: SparkSession, root: str) -> DataFrame:
    """Groups of units whose settlement meters keep failing at the same times."""
    found = missing_together(read_table(spark, root, "unit_meter"))
    return found.select(F.col("members").alias("duids"), F.size("members").cast("long").alias("n_units"), F.col("support").alias("n_missing"))
