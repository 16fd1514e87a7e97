"""Metered flows between regions: where a region's electricity comes from, and whether reported interchange agrees.

A link is an interconnector between two of the target regions. Its flow at a
stamp is the latest published one. Results hold only intervals in which every
flow they depend on is known.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.config import TARGET_REGIONS
from gridmarket.operators.versions import latest_per_key
from gridmarket.plans.quality import latest_series
from gridmarket.sources.tables import read_table

LINK = ["INTERCONNECTORID", "FROM_REGIONID", "TO_REGIONID"]


def link_rows(spark: SparkSession, root: str) -> DataFrame:
    """Published flows of the links between two different target regions."""
    ends = [F.col(c) for c in LINK[1:]]
    return read_table(spark, root, "dispatch_interconnector").where(
        ends[0].isin(*TARGET_REGIONS) & ends[1].isin(*TARGET_REGIONS) & (ends[0] != ends[1]))


def latest_flows(rows: DataFrame) -> DataFrame:
    """Latest flow per stamp and link; ties go to the greatest file name, then the greatest flow."""
    return latest_per_key(rows.where(F.col("SETTLEMENTDATE").isNotNull()), ["SETTLEMENTDATE", *LINK],
                          ["LASTCHANGED", "SOURCE_FILE", "METEREDMWFLOW"])


def origin_shares(demand: np.ndarray, flow: np.ndarray) -> np.ndarray:
    """Share of each region's supply (second axis) that was generated in each region (third axis), per interval.

    ``flow`` holds the MW sent from each region (second axis) to each other one
    (third axis). What leaves a region has the mix of all that it generates and
    receives, so the mixes of an interval solve one small linear system. It has
    one solution where every region generates something; other intervals give NaN.
    """
    net = np.maximum(flow - flow.transpose(0, 2, 1), 0)
    supply = demand + net.sum(2)
    generated = supply - net.sum(1)
    shares = np.full(flow.shape, np.nan)
    some = (generated > 0).all(1)
    each = np.eye(flow.shape[1])
    shares[some] = np.linalg.solve(supply[some][:, :, None] * each - net[some].transpose(0, 2, 1), generated[some][:, :, None] * each)
    return shares


# ---------------------------------------------------------------------- jobs

def region_supply_origin(spark: SparkSession, root: str) -> DataFrame:
    """The part of each region's electricity that was generated in each region, per interval."""
    rows, n = link_rows(spark, root), len(TARGET_REGIONS)
    n_links = rows.select(*LINK).distinct().count()
    pairs = [F.coalesce(F.sum(F.when((F.col("FROM_REGIONID") == a) & (F.col("TO_REGIONID") == b), F.col("METEREDMWFLOW"))), F.lit(0.0))
             for a in TARGET_REGIONS for b in TARGET_REGIONS]
    flows = latest_flows(rows).groupBy("SETTLEMENTDATE").agg(F.count("METEREDMWFLOW").alias("known"), F.array(*pairs).alias("flow"))
    demand = latest_series(read_table(spark, root, "dispatch_region_sum"), "TOTALDEMAND").groupBy("SETTLEMENTDATE").agg(
        F.count("TOTALDEMAND").alias("regions"),
        F.array(*[F.max(F.when(F.col("REGIONID") == r, F.col("TOTALDEMAND"))) for r in TARGET_REGIONS]).alias("demand"))
    complete = demand.where(F.col("regions") == n).join(flows, "SETTLEMENTDATE", "left").where(
        F.coalesce("known", F.lit(0)) == n_links)

    @F.pandas_udf("array<double>")
    def shares(demand: pd.Series, flow: pd.Series) -> pd.Series:
        found = origin_shares(np.stack(demand), np.stack(flow).reshape(-1, n, n)) if len(demand) else np.empty((0, n, n))
        return pd.Series(list(found.reshape(-1, n * n)))

    none = F.array(*[F.lit(0.0)] * n * n)
    names = F.array(*[F.lit(r) for r in TARGET_REGIONS])
    region, origin = F.floor(F.col("pos") / n).cast("int"), F.col("pos") % n
    return (complete.select("SETTLEMENTDATE", "demand", shares("demand", F.coalesce("flow", none)).alias("shares"))
            .select("SETTLEMENTDATE", "demand", F.posexplode("shares").alias("pos", "share")).where(~F.isnan("share"))
            .select("SETTLEMENTDATE", names[region].alias("REGIONID"), names[origin].alias("ORIGIN_REGIONID"), "share",
                    (F.col("share") * F.col("demand")[region]).alias("mw")))


def interconnector_metering_check(spark: SparkSession, root: str) -> DataFrame:
    """Reported net interchange of each region less the metered flows out of it, per interval."""
    rows = link_rows(spark, root)
    ends = F.array(F.struct(F.col("FROM_REGIONID").alias("REGIONID"), F.lit(1).alias("sign")),
                   F.struct(F.col("TO_REGIONID").alias("REGIONID"), F.lit(-1).alias("sign")))
    links = rows.select(*LINK).distinct().select(F.inline(ends)).groupBy("REGIONID").agg(F.count("*").alias("n_links"))
    metered = latest_flows(rows).select("SETTLEMENTDATE", "METEREDMWFLOW", F.inline(ends)).groupBy("SETTLEMENTDATE", "REGIONID").agg(
        F.count("METEREDMWFLOW").alias("known"), F.sum(F.col("sign") * F.col("METEREDMWFLOW")).alias("metered_mw"))
    reported = latest_series(read_table(spark, root, "dispatch_region_sum"), "NETINTERCHANGE").where("NETINTERCHANGE is not null")
    return (metered.join(links, "REGIONID").where(F.col("known") == F.col("n_links")).join(reported, ["SETTLEMENTDATE", "REGIONID"])
            .select("SETTLEMENTDATE", "REGIONID", "n_links", "metered_mw", F.col("NETINTERCHANGE").alias("reported_mw"),
                    (F.col("NETINTERCHANGE") - F.col("metered_mw")).alias("gap_mw")))


# -------------------------------------------------- reference SQL (DuckDB)

_TARGETS = "('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1')"

INTERCONNECTOR_METERING_CHECK_SQL = f"""
WITH l AS (SELECT * FROM dispatch_interconnector
           WHERE FROM_REGIONID IN {_TARGETS} AND TO_REGIONID IN {_TARGETS} AND FROM_REGIONID <> TO_REGIONID),
f AS (SELECT * FROM l WHERE SETTLEMENTDATE IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY SETTLEMENTDATE, INTERCONNECTORID, FROM_REGIONID, TO_REGIONID
        ORDER BY LASTCHANGED DESC NULLS LAST, SOURCE_FILE DESC NULLS LAST, METEREDMWFLOW DESC NULLS LAST) = 1),
r AS (SELECT SETTLEMENTDATE, REGIONID, NETINTERCHANGE FROM dispatch_region_sum WHERE INTERVENTION = 0 QUALIFY row_number() OVER (
        PARTITION BY SETTLEMENTDATE, REGIONID
        ORDER BY LASTCHANGED DESC NULLS LAST, SOURCE_FILE DESC NULLS LAST, NETINTERCHANGE DESC NULLS LAST) = 1),
n AS (SELECT REGIONID, count(*) AS n_links FROM (VALUES ('NSW1'), ('QLD1'), ('VIC1'), ('SA1'), ('TAS1')) t(REGIONID),
        (SELECT DISTINCT INTERCONNECTORID, FROM_REGIONID, TO_REGIONID FROM l) d WHERE REGIONID IN (FROM_REGIONID, TO_REGIONID) GROUP BY 1),
m AS (SELECT f.SETTLEMENTDATE, n.REGIONID, n_links, count(METEREDMWFLOW) AS known,
        sum(CASE WHEN n.REGIONID = FROM_REGIONID THEN METEREDMWFLOW ELSE -METEREDMWFLOW END) AS metered_mw
      FROM f JOIN n ON n.REGIONID IN (FROM_REGIONID, TO_REGIONID) GROUP BY 1, 2, 3)
SELECT SETTLEMENTDATE, REGIONID, n_links, metered_mw, NETINTERCHANGE AS reported_mw, NETINTERCHANGE - metered_mw AS gap_mw
FROM m JOIN r USING (SETTLEMENTDATE, REGIONID) WHERE known = n_links AND NETINTERCHANGE IS NOT NULL"""
