"""Regional price and demand series and the merged price and demand export.

The export is the core dataset: non-intervention 5-minute regional prices
joined to total demand for the five target regions over a window, sorted by
interval and region and written as one CSV. The plan is two pruned Parquet
scans with the window, region and flag filters pushed into them, one
shuffle join on (interval, region), one range-partitioned sort and a parallel
write.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmarket.config import (DEFAULT_END, DEFAULT_START, ROLLUP_END, ROLLUP_START,
                               TARGET_REGIONS)
from gridmarket.functions.time import time_bucket, interval_energy
from gridmarket.operators.filters import drop_columns, exclude_interventions
from gridmarket.operators.joins import join_intervals
from gridmarket.session import work_dir
from gridmarket.sources.csv_sink import read_csv, write_csv
from gridmarket.sources.tables import read_table, scan_named_table, scan_table

log = logging.getLogger(__name__)

EXPORT_SCHEMA = T.StructType([
    T.StructField("SETTLEMENTDATE", T.TimestampNTZType()),
    T.StructField("REGIONID", T.StringType()),
    T.StructField("RRP", T.DoubleType()),
    T.StructField("TOTALDEMAND", T.DoubleType()),
])


# ---------------------------------------------------------------- transforms

def regional_series(df: DataFrame, measure: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                    regions: Sequence[str] = TARGET_REGIONS) -> DataFrame:
    """Non-intervention rows of the regions inside (start, end]: time, region, measure.

    Repeated, revised and null-measure rows all stay.
    """
    cols = ["SETTLEMENTDATE", "REGIONID", measure, "INTERVENTION"]
    rows = scan_table(df, start, end, cols, {"REGIONID": list(regions)})
    return drop_columns(exclude_interventions(rows), ["INTERVENTION"])


def merge_price_demand(prices: DataFrame, demand: DataFrame) -> DataFrame:
    """Join price rows to demand rows on (SETTLEMENTDATE, REGIONID); m x n rows per key."""
    merged = join_intervals(prices, demand)
    return merged.select("SETTLEMENTDATE", "REGIONID", "RRP", "TOTALDEMAND")


def sort_intervals(df: DataFrame) -> DataFrame:
    """Ascending by time then region as text, nulls last; remaining columns break ties."""
    first = ["SETTLEMENTDATE", "REGIONID"]
    rest = [c for c in df.columns if c not in first]
    return df.orderBy(*[F.asc_nulls_last(c) for c in first + rest])


def count_merged_records(prices: DataFrame, demand: DataFrame) -> DataFrame:
    """Number of rows the merge gives, without building the m x n pairs.

    Each side is counted per key first; the merge has the sum over keys of
    (price rows x demand rows).
    """
    keys = ["SETTLEMENTDATE", "REGIONID"]
    p = prices.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    d = demand.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return p.join(d, keys).agg(F.coalesce(F.sum(F.col("_m") * F.col("_n")), F.lit(0)).cast("bigint")
                               .alias("n_records"))


def energy_by_bucket(demand: DataFrame, power_col: str = "TOTALDEMAND", minutes: int = 60) -> DataFrame:
    """Energy per time bucket and region from 5-minute power readings.

    A stamp ends its interval, so the bucket is the one holding the stamp
    minus 5 minutes. Energy sums power x 5/60 over non-null readings and is
    null when all are null; empty buckets are not made up.
    """
    return demand.groupBy(time_bucket("SETTLEMENTDATE", minutes).alias("interval_start"), "REGIONID").agg(
        F.sum(interval_energy(power_col)).alias("energy_mwh"),
        F.count(power_col).alias("n_intervals"),
    )


def unmatched_rows(prices: DataFrame, demand: DataFrame) -> DataFrame:
    """Rows of either side whose (interval, region) has no row on the other side."""
    keys = ["SETTLEMENTDATE", "REGIONID"]
    p_keys = prices.select(*keys).distinct()
    d_keys = demand.select(*keys).distinct()
    p_only = prices.join(d_keys, keys, "left_anti") \
        .select(F.lit("price").alias("side"), *keys, F.col("RRP").alias("value"))
    d_only = demand.join(p_keys, keys, "left_anti") \
        .select(F.lit("demand").alias("side"), *keys, F.col("TOTALDEMAND").alias("value"))
    return p_only.unionByName(d_only)


# ---------------------------------------------------------------------- jobs

def dispatch_prices(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                    regions: Sequence[str] = TARGET_REGIONS) -> DataFrame:
    """Non-intervention 5-minute regional prices inside (start, end]."""
    return regional_series(read_table(spark, root, "dispatch_price"), "RRP", start, end, regions)


def dispatch_demand(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                    regions: Sequence[str] = TARGET_REGIONS) -> DataFrame:
    """Non-intervention 5-minute regional total demand inside (start, end]."""
    return regional_series(read_table(spark, root, "dispatch_region_sum"), "TOTALDEMAND", start, end, regions)


def price_demand(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The merged, sorted price and demand dataset as one lazy plan."""
    return sort_intervals(merge_price_demand(dispatch_prices(spark, root, start, end),
                                             dispatch_demand(spark, root, start, end)))


def price_demand_export(spark: SparkSession, root: str, out_path: str | None = None,
                        start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Write the merged dataset as one sorted CSV and return the rows written.

    The file replaces earlier output at ``out_path`` (by default a new folder
    under the session's checkpoint root). The record count is logged.
    """
    path = out_path or f"{work_dir(spark, 'price_demand_export')}/price_demand.csv"
    result = write_csv(price_demand(spark, root, start, end), path)
    log.info("price and demand export: %d records written to %s", result.n_records, result.path)
    return read_csv(spark, result.path, EXPORT_SCHEMA)


def record_count(spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """One row: the number of records of the merged price and demand dataset."""
    return count_merged_records(dispatch_prices(spark, root, start, end), dispatch_demand(spark, root, start, end))


def network_energy_hourly(spark: SparkSession, root: str, start: str = ROLLUP_START,
                          end: str = ROLLUP_END, bucket_minutes: int = 60) -> DataFrame:
    """Energy per bucket (an hour by default) and region from non-intervention demand inside (start, end]."""
    return energy_by_bucket(dispatch_demand(spark, root, start, end), minutes=bucket_minutes)


def scan_table_job(spark: SparkSession, root: str, table: str = "dispatch_region_sum",
                   start: str = DEFAULT_START, end: str = DEFAULT_END,
                   columns: Sequence[str] = ("SETTLEMENTDATE", "REGIONID", "TOTALDEMAND", "INTERVENTION"),
                   filters: Mapping[str, Iterable] | None = None) -> DataFrame:
    """Load a named table limited to a window, columns and allowed values."""
    if filters is None:
        filters = {"REGIONID": list(TARGET_REGIONS)}
    return scan_named_table(spark, root, table, start, end, list(columns), filters)


def unmatched_price_demand(spark: SparkSession, root: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END) -> DataFrame:
    """Price and demand rows the merge drops because the other side lacks their key."""
    return unmatched_rows(dispatch_prices(spark, root, start, end), dispatch_demand(spark, root, start, end))


# -------------------------------------------------- reference SQL (DuckDB)

_PRICE_CTE = """price AS (
  SELECT SETTLEMENTDATE, REGIONID, RRP FROM dispatch_price
  WHERE SETTLEMENTDATE > TIMESTAMP '2025-01-01 00:00:00' AND SETTLEMENTDATE <= TIMESTAMP '2025-01-07 00:00:00'
    AND REGIONID IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1') AND INTERVENTION = 0)"""
_DEMAND_CTE = """demand AS (
  SELECT SETTLEMENTDATE, REGIONID, TOTALDEMAND FROM dispatch_region_sum
  WHERE SETTLEMENTDATE > TIMESTAMP '2025-01-01 00:00:00' AND SETTLEMENTDATE <= TIMESTAMP '2025-01-07 00:00:00'
    AND REGIONID IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1') AND INTERVENTION = 0)"""

DISPATCH_PRICES_SQL = f"WITH {_PRICE_CTE} SELECT * FROM price"
DISPATCH_DEMAND_SQL = f"WITH {_DEMAND_CTE} SELECT * FROM demand"
PRICE_DEMAND_EXPORT_SQL = f"""WITH {_PRICE_CTE}, {_DEMAND_CTE}
SELECT SETTLEMENTDATE, REGIONID, RRP, TOTALDEMAND FROM price JOIN demand USING (SETTLEMENTDATE, REGIONID)
ORDER BY SETTLEMENTDATE, REGIONID"""
RECORD_COUNT_SQL = f"""WITH {_PRICE_CTE}, {_DEMAND_CTE}
SELECT count(*) AS n_records FROM price JOIN demand USING (SETTLEMENTDATE, REGIONID)"""
NETWORK_ENERGY_HOURLY_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, SETTLEMENTDATE - INTERVAL 5 MINUTE) AS interval_start, REGIONID,
       sum(TOTALDEMAND * 5.0 / 60) AS energy_mwh, count(TOTALDEMAND) AS n_intervals
FROM dispatch_region_sum
WHERE SETTLEMENTDATE > TIMESTAMP '2024-01-01 00:00:00' AND SETTLEMENTDATE <= TIMESTAMP '2024-01-02 00:00:00'
  AND REGIONID IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1') AND INTERVENTION = 0
GROUP BY 1, 2"""
SCAN_TABLE_SQL = """
SELECT SETTLEMENTDATE, REGIONID, TOTALDEMAND, INTERVENTION FROM dispatch_region_sum
WHERE SETTLEMENTDATE > TIMESTAMP '2025-01-01 00:00:00' AND SETTLEMENTDATE <= TIMESTAMP '2025-01-07 00:00:00'
  AND REGIONID IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1')"""
UNMATCHED_PRICE_DEMAND_SQL = f"""WITH {_PRICE_CTE}, {_DEMAND_CTE}
SELECT 'price' AS side, SETTLEMENTDATE, REGIONID, RRP AS value FROM price p
WHERE NOT EXISTS (SELECT 1 FROM demand d WHERE d.SETTLEMENTDATE = p.SETTLEMENTDATE AND d.REGIONID = p.REGIONID)
UNION ALL
SELECT 'demand' AS side, SETTLEMENTDATE, REGIONID, TOTALDEMAND AS value FROM demand d
WHERE NOT EXISTS (SELECT 1 FROM price p WHERE d.SETTLEMENTDATE = p.SETTLEMENTDATE AND d.REGIONID = p.REGIONID)"""
