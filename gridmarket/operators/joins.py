"""Joins: the interval equi-join, size-checked lookups and the registry as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.config import JOIN_SALTS, MAX_BROADCAST_ROWS
from gridmarket.functions.time import interval_start

INTERVAL_KEY = ["SETTLEMENTDATE", "REGIONID"]


def join_intervals(left: DataFrame, right: DataFrame, keys: Sequence[str] = INTERVAL_KEY,
                   how: str = "inner", null_safe: bool = False) -> DataFrame:
    """Equi-join two interval tables on time and region.

    Nothing is de-duplicated: m rows on the left and n on the right sharing a
    key give m x n rows. With ``null_safe`` a null key matches a null key.
    """
    if not null_safe:
        return left.join(right, list(keys), how)
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it is cheap on a small
    lookup table and stops early on a large one.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(large: DataFrame, small: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str],
                how: str = "inner", extra: Column | None = None, salt_by: Sequence[str] | None = None,
                max_rows: int = MAX_BROADCAST_ROWS, salts: int = JOIN_SALTS,
                size_check: str = "count") -> DataFrame:
    """Join a large table to a lookup table whose size is checked before broadcasting.

    ``size_check="count"`` suits lookup tables that are cheap to produce, such
    as a scanned registry: their rows are counted (at most ``max_rows + 1``)
    and the table is broadcast only under the bound. Otherwise both sides are
    shuffled on the keys; with ``salt_by`` each large row also gets one of
    ``salts`` buckets from a hash of those columns and the lookup rows are
    replicated to every bucket, so a key holding a large share of the rows
    is spread over ``salts`` tasks instead of one.

    ``size_check="adaptive"`` suits lookup tables derived by an expensive
    plan (counting would run that plan twice): the join is planned as a
    shuffle join and adaptive execution measures the lookup side's real
    shuffle size at run time, switches to a broadcast only under its
    threshold, and otherwise splits skewed partitions of the large side.

    Column names of the two sides must be distinct.
    """
    cond = [F.col(lk) == F.col(rk) for lk, rk in zip(left_keys, right_keys)]
    if size_check == "count":
        if fits_broadcast(small, max_rows):
            small = F.broadcast(small)
        elif salt_by:
            large = large.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salts)))
            small = small.withColumn("_salt_r", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
            cond.append(F.col("_salt") == F.col("_salt_r"))
    elif size_check != "adaptive":
        raise ValueError("size_check must be 'count' or 'adaptive'")
    joined_cond = cond[0]
    for c in cond[1:]:
        joined_cond = joined_cond & c
    if extra is not None:
        joined_cond = joined_cond & extra
    out = large.join(small, joined_cond, how)
    return out.drop("_salt", "_salt_r")


def attach_registry_version(readings: DataFrame, registry: DataFrame, attrs: Sequence[str],
                            how: str = "inner", key: str = "DUID", time_col: str = "SETTLEMENTDATE",
                            max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Attach to each reading the registry version valid at its interval start.

    A version is valid at instant x when ``START_DATE <= x`` and ``END_DATE``
    is null or later than x, x being the stamp minus one interval; unit codes
    match as exact text. If several versions are valid the one with the
    latest START_DATE wins. ``how="inner"`` drops readings without a valid
    version; ``how="left"`` keeps them with null attributes.

    Each reading gives one row at most and keeps its other columns. The versions
    of a unit are joined as one array, from which each reading picks its own, so
    with a registry that is checked to be small enough to broadcast no reading is
    shuffled; otherwise the join is salted by time so that a heavily reporting
    unit does not land in one task.
    """
    versions = registry.groupBy(F.col(key).alias("_r_key")).agg(
        F.collect_list(F.struct("START_DATE", *attrs, F.col("END_DATE").alias("_end"))).alias("_versions"))
    at = interval_start(F.col(time_col))
    joined = lookup_join(readings, versions, [key], ["_r_key"], how=how, salt_by=[time_col], max_rows=max_rows)
    valid = F.filter("_versions", lambda v: (v["START_DATE"] <= at) & (v["_end"].isNull() | (v["_end"] > at)))
    picked = joined.select(*readings.columns, F.array_max(valid).alias("_v"))
    if how == "inner":
        picked = picked.where(F.col("_v").isNotNull())
    return picked.select(*readings.columns, *[F.col(f"_v.{c}").alias(c) for c in ("START_DATE", *attrs)])
