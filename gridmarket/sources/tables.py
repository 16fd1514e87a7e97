"""Readers for the landed market tables.

A table named ``name`` under a data folder ``root`` is the Parquet file or
folder ``root/name.parquet``. Tables are read with their declared schema; the
returned DataFrame is lazy, so later projections and filters reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.functions.time import ntz, month_start
from gridmarket.operators.filters import filter_time_range, filter_values
from gridmarket.session import work_dir
from gridmarket.sources.schemas import TABLES, TIME_COLUMN


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one market table with its declared schema."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; known tables: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several later steps use to the shared checkpoint folder, and read it back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scan_table(df: DataFrame, start: str, end: str, columns: Sequence[str],
               filters: Mapping[str, Iterable] | None = None,
               time_col: str = "SETTLEMENTDATE", closed: str = "right") -> DataFrame:
    """Restrict a table to a time window, allowed values and chosen columns.

    Rows keep their values and repeats. A column the table lacks is an error.
    When the table is stored partitioned by ``month``, a month predicate is
    added so that partition pruning skips months outside the window.
    """
    wanted = list(columns) + [c for c in (filters or {}) if c not in columns] + [time_col]
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"table has no column(s) {missing}; it has {df.columns}")
    out = filter_time_range(df, start, end, time_col=time_col, closed=closed)
    if "month" in df.columns:
        # Both ends inclusive: a window ending at midnight on the 1st still
        # needs the month that holds the interval ending then.
        out = out.where((F.col("month") >= month_start(ntz(start)))
                        & (F.col("month") <= month_start(ntz(end))))
    for col, values in (filters or {}).items():
        out = filter_values(out, col, values)
    return out.select(*columns)


def scan_named_table(spark: SparkSession, root: str, table: str, start: str, end: str,
                     columns: Sequence[str], filters: Mapping[str, Iterable] | None = None) -> DataFrame:
    """Load a named interval table limited to a window, columns and values."""
    if table not in TIME_COLUMN:
        raise ValueError(f"{table!r} is not an interval table; choose one of {sorted(TIME_COLUMN)}")
    return scan_table(read_table(spark, root, table), start, end, columns, filters,
                      time_col=TIME_COLUMN[table])
