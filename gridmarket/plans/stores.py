"""Tables of current values kept up to date by merging new batches of published rows.

* price_demand_upsert: current price and demand per interval and region.
* scada_store_merge: latest unit telemetry per interval and unit.

Batches may come in any split and order: the store keeps, per key, the row
latest by (LASTCHANGED, SOURCE_FILE, value with null lowest), so older rows
never overwrite newer ones and re-applying a batch is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmarket.config import TARGET_REGIONS
from gridmarket.operators.versions import latest_scada
from gridmarket.session import work_dir
from gridmarket.sources.store import merge_batch, read_store
from gridmarket.sources.tables import read_table

PRICE_DEMAND_STORE = T.StructType([
    T.StructField("SETTLEMENTDATE", T.TimestampNTZType()),
    T.StructField("REGIONID", T.StringType()),
    T.StructField("_price", T.StructType([
        T.StructField("LASTCHANGED", T.TimestampNTZType()), T.StructField("SOURCE_FILE", T.StringType()),
        T.StructField("RRP", T.DoubleType())])),
    T.StructField("_demand", T.StructType([
        T.StructField("LASTCHANGED", T.TimestampNTZType()), T.StructField("SOURCE_FILE", T.StringType()),
        T.StructField("TOTALDEMAND", T.DoubleType())])),
])

SCADA_STORE = T.StructType([
    T.StructField("SETTLEMENTDATE", T.TimestampNTZType()),
    T.StructField("DUID", T.StringType()),
    T.StructField("SCADAVALUE", T.DoubleType()),
    T.StructField("LASTCHANGED", T.TimestampNTZType()),
    T.StructField("SOURCE_FILE", T.StringType()),
])


def _applicable(df: DataFrame) -> DataFrame:
    return df.where(F.col("SETTLEMENTDATE").isNotNull() & F.col("REGIONID").isin(*TARGET_REGIONS)
                    & (F.col("INTERVENTION") == 0))


def price_demand_batch(prices: DataFrame | None, demand: DataFrame | None) -> DataFrame:
    """Published price and demand rows in store columns; either side may be absent."""
    parts = []
    if prices is not None:
        parts.append(_applicable(prices).select(
            "SETTLEMENTDATE", "REGIONID", F.struct("LASTCHANGED", "SOURCE_FILE", "RRP").alias("_price"),
            F.lit(None).cast(PRICE_DEMAND_STORE["_demand"].dataType).alias("_demand")))
    if demand is not None:
        parts.append(_applicable(demand).select(
            "SETTLEMENTDATE", "REGIONID", F.lit(None).cast(PRICE_DEMAND_STORE["_price"].dataType).alias("_price"),
            F.struct("LASTCHANGED", "SOURCE_FILE", "TOTALDEMAND").alias("_demand")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _reduce_price_demand(df: DataFrame) -> DataFrame:
    return df.groupBy("SETTLEMENTDATE", "REGIONID").agg(F.max("_price").alias("_price"),
                                                        F.max("_demand").alias("_demand"))


def merge_price_demand(batch: DataFrame, store_dir: str) -> None:
    merge_batch(batch, store_dir, _reduce_price_demand, "SETTLEMENTDATE", PRICE_DEMAND_STORE)


def read_price_demand_store(spark: SparkSession, store_dir: str) -> DataFrame:
    s = read_store(spark, store_dir, PRICE_DEMAND_STORE)
    return s.select("SETTLEMENTDATE", "REGIONID", F.col("_price.RRP").alias("RRP"),
                    F.col("_price.LASTCHANGED").alias("price_changed"),
                    F.col("_demand.TOTALDEMAND").alias("TOTALDEMAND"),
                    F.col("_demand.LASTCHANGED").alias("demand_changed"))


def _reduce_scada(df: DataFrame) -> DataFrame:
    return latest_scada(df).select("SETTLEMENTDATE", "DUID", "SCADAVALUE", "LASTCHANGED", "SOURCE_FILE")


def merge_scada(batch: DataFrame, store_dir: str) -> None:
    merge_batch(batch.select("SETTLEMENTDATE", "DUID", "SCADAVALUE", "LASTCHANGED", "SOURCE_FILE"), store_dir,
                _reduce_scada, "SETTLEMENTDATE", SCADA_STORE)


def read_scada_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return read_store(spark, store_dir, SCADA_STORE)


# ---------------------------------------------------------------------- jobs

def price_demand_upsert(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Merge the published price and demand rows into the store and return its current table."""
    path = store_dir or work_dir(spark, "price_demand_upsert")
    batch = price_demand_batch(read_table(spark, root, "dispatch_price"),
                               read_table(spark, root, "dispatch_region_sum"))
    merge_price_demand(batch, path)
    return read_price_demand_store(spark, path)


def scada_store_merge(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Merge landed unit telemetry into the keyed store and return its current rows."""
    path = store_dir or work_dir(spark, "scada_store_merge")
    merge_scada(read_table(spark, root, "unit_scada"), path)
    return read_scada_store(spark, path)


# -------------------------------------------------- reference SQL (DuckDB)

def _latest(table: str, measure: str) -> str:
    return f"""(SELECT SETTLEMENTDATE, REGIONID, {measure}, LASTCHANGED FROM (
  SELECT *, row_number() OVER (PARTITION BY SETTLEMENTDATE, REGIONID
                               ORDER BY LASTCHANGED DESC, SOURCE_FILE DESC, {measure} DESC NULLS LAST) AS rn
  FROM {table} WHERE SETTLEMENTDATE IS NOT NULL AND INTERVENTION = 0
    AND REGIONID IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1')) WHERE rn = 1)"""


PRICE_DEMAND_UPSERT_SQL = f"""
SELECT coalesce(p.SETTLEMENTDATE, d.SETTLEMENTDATE) AS SETTLEMENTDATE, coalesce(p.REGIONID, d.REGIONID) AS REGIONID,
       p.RRP, p.LASTCHANGED AS price_changed, d.TOTALDEMAND, d.LASTCHANGED AS demand_changed
FROM {_latest("dispatch_price", "RRP")} p
FULL OUTER JOIN {_latest("dispatch_region_sum", "TOTALDEMAND")} d
  ON p.SETTLEMENTDATE = d.SETTLEMENTDATE AND p.REGIONID = d.REGIONID"""

SCADA_STORE_MERGE_SQL = """
SELECT SETTLEMENTDATE, DUID, SCADAVALUE, LASTCHANGED, SOURCE_FILE FROM (
  SELECT *, row_number() OVER (PARTITION BY SETTLEMENTDATE, DUID
                               ORDER BY LASTCHANGED DESC, SOURCE_FILE DESC, SCADAVALUE DESC NULLS LAST) AS rn
  FROM unit_scada) WHERE rn = 1"""
