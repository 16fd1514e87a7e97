"""Data-quality audits of the regional price and demand tables.

Landed market tables are dirty: intervals go missing, files are re-landed,
prices are revised, intervention runs add flagged twin rows and region codes
arrive with case or space variants. These jobs find and reduce that dirt.
Each is one or two aggregations with map-side combining; none needs a window
over a whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.config import TARGET_REGIONS
from gridmarket.functions.text import normalize_code
from gridmarket.operators.versions import latest_per_key, latest_regional_version
from gridmarket.sources.schemas import MEASURE_COLUMN
from gridmarket.sources.tables import read_table

REGIONAL_TABLES = ("dispatch_price", "dispatch_region_sum")


# ---------------------------------------------------------------- transforms

def missing_target_intervals(df: DataFrame, table_name: str) -> DataFrame:
    """Grid stamps where a target region has no normal row.

    The grid is every non-null stamp of the table. One aggregation per stamp
    records which target regions have a row with the exact code and flag 0;
    the regions without one are then listed. Rows with null measures fill a
    gap; variant codes, flagged rows and null flags do not.
    """
    normal = F.col("INTERVENTION") == 0
    present = [F.max(F.when(normal & (F.col("REGIONID") == r), F.lit(1)).otherwise(F.lit(0))).alias(f"_{i}")
               for i, r in enumerate(TARGET_REGIONS)]
    per_stamp = df.where(F.col("SETTLEMENTDATE").isNotNull()).groupBy("SETTLEMENTDATE").agg(*present)
    flags = F.array(*[F.struct(F.lit(r).alias("REGIONID"), F.col(f"_{i}").alias("present"))
                      for i, r in enumerate(TARGET_REGIONS)])
    exploded = per_stamp.select("SETTLEMENTDATE", F.explode(flags).alias("_r"))
    return exploded.where(F.col("_r.present") == 0).select(
        F.lit(table_name).alias("table_name"), "SETTLEMENTDATE", F.col("_r.REGIONID").alias("REGIONID"))


def repeated_keys(df: DataFrame, table_name: str, measure: str) -> DataFrame:
    """Keys (time, region, flag) with several rows and the number of distinct values.

    Nulls are equal within each key part, and a null measure counts as one
    more value. Counting distinct values is two aggregations: rows per
    (key, value), then values and rows per key.
    """
    keys = ["SETTLEMENTDATE", "REGIONID", "INTERVENTION"]
    per_value = df.groupBy(*keys, measure).agg(F.count(F.lit(1)).alias("_c"))
    per_key = per_value.groupBy(*keys).agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_values"))
    return per_key.where(F.col("n_rows") > 1).select(
        F.lit(table_name).alias("table_name"), *keys, F.col("n_rows").cast("bigint"),
        F.col("n_values").cast("bigint"))


def price_revision_summary(df: DataFrame) -> DataFrame:
    """Price keys whose published price changed, with the first and last value."""
    keys = ["SETTLEMENTDATE", "REGIONID", "INTERVENTION"]
    rows = df.where(F.col("SETTLEMENTDATE").isNotNull() & F.col("INTERVENTION").isNotNull()
                    & F.col("RRP").isNotNull())
    agg = rows.groupBy(*keys).agg(
        F.min(F.struct("LASTCHANGED", "RRP")).alias("_first"),
        F.max(F.struct("LASTCHANGED", "RRP")).alias("_last"),
        F.min("RRP").alias("_lo"), F.max("RRP").alias("_hi"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.where(F.col("_lo") != F.col("_hi")).select(
        *keys,
        F.col("_first.RRP").alias("first_rrp"), F.col("_first.LASTCHANGED").alias("first_changed"),
        F.col("_last.RRP").alias("last_rrp"), F.col("_last.LASTCHANGED").alias("last_changed"),
        "n_rows")


def normal_vs_intervention(df: DataFrame) -> DataFrame:
    """Latest normal and intervention price of each interval and region having both."""
    rows = df.where(F.col("SETTLEMENTDATE").isNotNull() & F.col("RRP").isNotNull()
                    & F.col("REGIONID").isin(*TARGET_REGIONS))
    agg = rows.groupBy("SETTLEMENTDATE", "REGIONID").agg(
        F.max(F.when(F.col("INTERVENTION") == 0, F.struct("LASTCHANGED", "RRP"))).alias("_n"),
        F.max(F.when(F.col("INTERVENTION") == 1, F.struct("LASTCHANGED", "RRP"))).alias("_i"),
    )
    return agg.where(F.col("_n").isNotNull() & F.col("_i").isNotNull()).select(
        "SETTLEMENTDATE", "REGIONID", F.col("_n.RRP").alias("rrp_normal"),
        F.col("_i.RRP").alias("rrp_intervention"), (F.col("_i.RRP") - F.col("_n.RRP")).alias("delta"))


def region_code_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Every region code as written, its row count and what it normalises to."""
    counts = df.groupBy("REGIONID").agg(F.count(F.lit(1)).alias("n_rows"))
    norm = normalize_code(F.col("REGIONID"))
    return counts.select(
        F.lit(table_name).alias("table_name"), "REGIONID", F.col("n_rows").cast("bigint"),
        F.coalesce(F.col("REGIONID").isin(*TARGET_REGIONS), F.lit(False)).alias("is_target"),
        norm.alias("normalized"),
        F.coalesce(norm.isin(*TARGET_REGIONS), F.lit(False)).alias("normalizes_to_target"))


# ---------------------------------------------------------------------- jobs

def _both(spark: SparkSession, root: str, fn) -> DataFrame:
    a, b = (fn(read_table(spark, root, t), t) for t in REGIONAL_TABLES)
    return a.unionByName(b)


def missing_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Intervals where a target region lacks a normal price or demand row."""
    return _both(spark, root, missing_target_intervals)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (time, region, flag) keys of the price and demand tables."""
    return _both(spark, root, lambda df, t: repeated_keys(df, t, MEASURE_COLUMN[t]))


def latest_price_version(spark: SparkSession, root: str) -> DataFrame:
    """Latest published version of each price key, with the number of versions."""
    return latest_regional_version(read_table(spark, root, "dispatch_price"), "RRP") \
        .select("SETTLEMENTDATE", "REGIONID", "INTERVENTION", "RRP", "LASTCHANGED", "SOURCE_FILE", "n_versions")


def latest_demand_version(spark: SparkSession, root: str) -> DataFrame:
    """Latest published version of each demand key, with the number of versions."""
    return latest_regional_version(read_table(spark, root, "dispatch_region_sum"), "TOTALDEMAND") \
        .select("SETTLEMENTDATE", "REGIONID", "INTERVENTION", "TOTALDEMAND", "LASTCHANGED", "SOURCE_FILE",
                "n_versions")


def price_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Price keys whose value changed between versions."""
    return price_revision_summary(read_table(spark, root, "dispatch_price"))


def intervention_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Normal against intervention price where both were published."""
    return normal_vs_intervention(read_table(spark, root, "dispatch_price"))


def region_code_audit(spark: SparkSession, root: str) -> DataFrame:
    """Region codes as written in both tables, flagged when only case or spaces are off."""
    return _both(spark, root, region_code_counts)


def latest_series(df: DataFrame, measure: str, regions=TARGET_REGIONS) -> DataFrame:
    """(SETTLEMENTDATE, REGIONID, measure): the latest normal version per interval and region.

    ``regions`` limits the series to exact region codes; ``None`` keeps all.
    """
    rows = df.where(F.col("SETTLEMENTDATE").isNotNull() & (F.col("INTERVENTION") == 0))
    if regions is not None:
        rows = rows.where(F.col("REGIONID").isin(*regions))
    return latest_per_key(rows, ["SETTLEMENTDATE", "REGIONID"], ["LASTCHANGED", "SOURCE_FILE", measure]) \
        .select("SETTLEMENTDATE", "REGIONID", measure)


# -------------------------------------------------- reference SQL (DuckDB)

_TARGETS = "('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1')"

MISSING_INTERVALS_SQL = f"""
WITH regions(REGIONID) AS (VALUES ('NSW1'), ('QLD1'), ('VIC1'), ('SA1'), ('TAS1')),
t AS (SELECT 'dispatch_price' AS table_name, * EXCLUDE (RRP, ROP, PRICE_STATUS) FROM dispatch_price
      UNION ALL BY NAME
      SELECT 'dispatch_region_sum' AS table_name, * EXCLUDE (TOTALDEMAND, AVAILABLEGENERATION, NETINTERCHANGE)
      FROM dispatch_region_sum),
grid AS (SELECT DISTINCT table_name, SETTLEMENTDATE FROM t WHERE SETTLEMENTDATE IS NOT NULL)
SELECT g.table_name, g.SETTLEMENTDATE, r.REGIONID FROM grid g, regions r
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.table_name = g.table_name AND t.SETTLEMENTDATE = g.SETTLEMENTDATE
                  AND t.REGIONID = r.REGIONID AND t.INTERVENTION = 0)"""

DUPLICATE_KEYS_SQL = """
SELECT 'dispatch_price' AS table_name, SETTLEMENTDATE, REGIONID, INTERVENTION, count(*) AS n_rows,
       count(DISTINCT RRP) + max(CASE WHEN RRP IS NULL THEN 1 ELSE 0 END) AS n_values
FROM dispatch_price GROUP BY SETTLEMENTDATE, REGIONID, INTERVENTION HAVING count(*) > 1
UNION ALL
SELECT 'dispatch_region_sum', SETTLEMENTDATE, REGIONID, INTERVENTION, count(*),
       count(DISTINCT TOTALDEMAND) + max(CASE WHEN TOTALDEMAND IS NULL THEN 1 ELSE 0 END)
FROM dispatch_region_sum GROUP BY SETTLEMENTDATE, REGIONID, INTERVENTION HAVING count(*) > 1"""


def _latest_sql(table: str, measure: str) -> str:
    return f"""
SELECT SETTLEMENTDATE, REGIONID, INTERVENTION, {measure}, LASTCHANGED, SOURCE_FILE, n_versions FROM (
  SELECT *, count(*) OVER (PARTITION BY SETTLEMENTDATE, REGIONID, INTERVENTION) AS n_versions,
         row_number() OVER (PARTITION BY SETTLEMENTDATE, REGIONID, INTERVENTION
                            ORDER BY LASTCHANGED DESC, SOURCE_FILE DESC, {measure} DESC NULLS LAST) AS rn
  FROM {table} WHERE SETTLEMENTDATE IS NOT NULL AND INTERVENTION IS NOT NULL)
WHERE rn = 1"""


LATEST_PRICE_VERSION_SQL = _latest_sql("dispatch_price", "RRP")
LATEST_DEMAND_VERSION_SQL = _latest_sql("dispatch_region_sum", "TOTALDEMAND")

PRICE_REVISIONS_SQL = """
SELECT SETTLEMENTDATE, REGIONID, INTERVENTION,
       arg_min(RRP, (LASTCHANGED, RRP)) AS first_rrp, min(LASTCHANGED) AS first_changed,
       arg_max(RRP, (LASTCHANGED, RRP)) AS last_rrp, max(LASTCHANGED) AS last_changed,
       count(*) AS n_rows
FROM dispatch_price
WHERE SETTLEMENTDATE IS NOT NULL AND INTERVENTION IS NOT NULL AND RRP IS NOT NULL
GROUP BY SETTLEMENTDATE, REGIONID, INTERVENTION HAVING count(DISTINCT RRP) >= 2"""

INTERVENTION_INTERVALS_SQL = f"""
WITH n AS (SELECT SETTLEMENTDATE, REGIONID, arg_max(RRP, (LASTCHANGED, RRP)) AS rrp FROM dispatch_price
           WHERE SETTLEMENTDATE IS NOT NULL AND RRP IS NOT NULL AND REGIONID IN {_TARGETS} AND INTERVENTION = 0
           GROUP BY 1, 2),
     i AS (SELECT SETTLEMENTDATE, REGIONID, arg_max(RRP, (LASTCHANGED, RRP)) AS rrp FROM dispatch_price
           WHERE SETTLEMENTDATE IS NOT NULL AND RRP IS NOT NULL AND REGIONID IN {_TARGETS} AND INTERVENTION = 1
           GROUP BY 1, 2)
SELECT SETTLEMENTDATE, REGIONID, n.rrp AS rrp_normal, i.rrp AS rrp_intervention, i.rrp - n.rrp AS delta
FROM n JOIN i USING (SETTLEMENTDATE, REGIONID)"""

REGION_CODE_AUDIT_SQL = f"""
WITH c AS (
  SELECT 'dispatch_price' AS table_name, REGIONID, count(*) AS n_rows FROM dispatch_price GROUP BY REGIONID
  UNION ALL
  SELECT 'dispatch_region_sum', REGIONID, count(*) FROM dispatch_region_sum GROUP BY REGIONID)
SELECT table_name, REGIONID, n_rows, coalesce(REGIONID IN {_TARGETS}, false) AS is_target,
       upper(regexp_replace(REGIONID, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS normalized,
       coalesce(upper(regexp_replace(REGIONID, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) IN {_TARGETS}, false)
         AS normalizes_to_target
FROM c"""
