"""Capacity offered by units in their bids, against telemetry and regional demand.

A bid restates its whole market day, so an interval has one offer per bid and
busy units have many. The offer in force is chosen by a partially aggregated
``max(struct)``, which drops replaced offers before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.functions.time import interval_start
from gridmarket.operators.joins import attach_registry_version
from gridmarket.operators.versions import latest_per_key
from gridmarket.plans.quality import latest_series
from gridmarket.plans.units import READING_KEY, readings, registry
from gridmarket.sources.tables import read_table


def offers_in_force(bids: DataFrame) -> DataFrame:
    """The energy offer that counts per interval and unit: the last one submitted by the interval's start."""
    rows = bids.where((F.col("BIDTYPE") == "ENERGY") & (F.col("OFFERDATE") <= interval_start("SETTLEMENTDATE")))
    return latest_per_key(rows, READING_KEY, ["OFFERDATE", "LASTCHANGED", "SOURCE_FILE", "MAXAVAIL"]) \
        .select(*READING_KEY, F.col("MAXAVAIL").alias("offered_mw"))


# ---------------------------------------------------------------------- jobs

def unit_bid_availability(spark: SparkSession, root: str) -> DataFrame:
    """Offered capacity of each unit and interval beside its latest reading, and the shortfall."""
    offers = offers_in_force(read_table(spark, root, "bid_offer"))
    return offers.join(readings(spark, root), READING_KEY, "left").select(
        *READING_KEY, "offered_mw", "SCADAVALUE", (F.col("offered_mw") - F.col("SCADAVALUE")).alias("shortfall_mw"))


def region_supply_margin(spark: SparkSession, root: str) -> DataFrame:
    """Capacity offered in each region and interval less its demand; negative when it relied on imports."""
    offers = offers_in_force(read_table(spark, root, "bid_offer")).where(F.col("offered_mw").isNotNull())
    offered = attach_registry_version(offers, registry(spark, root), ["REGIONID"]) \
        .groupBy("SETTLEMENTDATE", "REGIONID").agg(F.sum("offered_mw").alias("offered_mw"), F.count(F.lit(1)).alias("n_units"))
    demand = latest_series(read_table(spark, root, "dispatch_region_sum"), "TOTALDEMAND", regions=None) \
        .where(F.col("TOTALDEMAND").isNotNull()).withColumnRenamed("TOTALDEMAND", "demand_mw")
    return offered.join(demand, ["SETTLEMENTDATE", "REGIONID"]).select(
        "SETTLEMENTDATE", "REGIONID", "offered_mw", "n_units", "demand_mw",
        (F.col("offered_mw") - F.col("demand_mw")).alias("margin_mw"))


# -------------------------------------------------- reference SQL (DuckDB)

_OFFERS = """
offers AS (SELECT SETTLEMENTDATE, DUID, MAXAVAIL AS offered_mw FROM (
  SELECT *, row_number() OVER (PARTITION BY SETTLEMENTDATE, DUID
    ORDER BY OFFERDATE DESC, LASTCHANGED DESC, SOURCE_FILE DESC, MAXAVAIL DESC NULLS LAST) AS rn
  FROM bid_offer WHERE BIDTYPE = 'ENERGY' AND OFFERDATE <= SETTLEMENTDATE - INTERVAL 5 MINUTE) WHERE rn = 1)"""

UNIT_BID_AVAILABILITY_SQL = f"""
WITH {_OFFERS},
r AS (SELECT SETTLEMENTDATE, DUID, SCADAVALUE FROM (
  SELECT *, row_number() OVER (PARTITION BY SETTLEMENTDATE, DUID
    ORDER BY LASTCHANGED DESC, SOURCE_FILE DESC, SCADAVALUE DESC NULLS LAST) AS rn FROM unit_scada) WHERE rn = 1)
SELECT SETTLEMENTDATE, DUID, offered_mw, SCADAVALUE, offered_mw - SCADAVALUE AS shortfall_mw
FROM offers LEFT JOIN r USING (SETTLEMENTDATE, DUID)"""

REGION_SUPPLY_MARGIN_SQL = f"""
WITH {_OFFERS},
placed AS (SELECT o.SETTLEMENTDATE, o.DUID, o.offered_mw, arg_max(u.REGIONID, u.START_DATE) AS REGIONID
  FROM offers o JOIN dispatch_unit u ON u.DUID = o.DUID AND u.START_DATE <= o.SETTLEMENTDATE - INTERVAL 5 MINUTE
    AND (u.END_DATE IS NULL OR u.END_DATE > o.SETTLEMENTDATE - INTERVAL 5 MINUTE)
  WHERE o.offered_mw IS NOT NULL GROUP BY ALL),
d AS (SELECT SETTLEMENTDATE, REGIONID, TOTALDEMAND AS demand_mw FROM (
  SELECT *, row_number() OVER (PARTITION BY SETTLEMENTDATE, REGIONID
    ORDER BY LASTCHANGED DESC, SOURCE_FILE DESC, TOTALDEMAND DESC NULLS LAST) AS rn
  FROM dispatch_region_sum WHERE SETTLEMENTDATE IS NOT NULL AND INTERVENTION = 0) WHERE rn = 1)
SELECT SETTLEMENTDATE, REGIONID, sum(offered_mw) AS offered_mw, count(*) AS n_units, any_value(demand_mw) AS demand_mw,
       sum(offered_mw) - any_value(demand_mw) AS margin_mw
FROM placed JOIN d USING (SETTLEMENTDATE, REGIONID) WHERE demand_mw IS NOT NULL GROUP BY 1, 2"""
