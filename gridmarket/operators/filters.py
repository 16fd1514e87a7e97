"""Row filters and projections of the interval tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmarket.config import TARGET_REGIONS
from gridmarket.functions.time import ntz


def filter_time_range(df: DataFrame, start: str, end: str, time_col: str = "SETTLEMENTDATE",
                      closed: str = "right") -> DataFrame:
    """Keep rows whose stamp lies in the window; null stamps always go.

    ``closed="right"`` keeps ``(start, end]``: a stamp marks the end of its
    interval, so adjacent windows never share a row. ``"left"`` keeps
    ``[start, end)`` and ``"both"`` keeps ``[start, end]``.
    """
    t = F.col(time_col)
    lo = (t >= ntz(start)) if closed in ("left", "both") else (t > ntz(start))
    hi = (t <= ntz(end)) if closed in ("right", "both") else (t < ntz(end))
    if closed not in ("left", "right", "both"):
        raise ValueError("closed must be 'left', 'right' or 'both'")
    return df.where(lo & hi)


def filter_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Keep rows whose column holds one of the values exactly; nulls go."""
    values = list(values)
    if col not in df.columns:
        raise ValueError(f"table has no column {col!r}")
    return df.where(F.col(col).isin(values))


def exclude_interventions(df: DataFrame, flag_col: str = "INTERVENTION") -> DataFrame:
    """Keep normal dispatch rows: flag 0. Flagged rows and null flags go."""
    return df.where(F.col(flag_col) == 0)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"table has no column(s) {missing}")
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns that must exist; a missing name is an error, not a no-op."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing column(s) {missing}")
    return df.drop(*columns)


def normal_target_rows(df: DataFrame, regions: Sequence[str] = TARGET_REGIONS,
                       time_col: str = "SETTLEMENTDATE") -> DataFrame:
    """Non-intervention rows of the target regions with a stamp.

    Region codes compare as exact text: case or space variants are left out.
    """
    return exclude_interventions(
        filter_values(df.where(F.col(time_col).isNotNull()), "REGIONID", regions))
