"""Unit telemetry (SCADA) and the effective-dated unit registry.

unit_scada is the largest table and it is skewed: one aggregated battery fleet
is re-sent many times per interval. Every job starts from the latest reading
per (interval, unit), chosen by a partially aggregated ``max(struct)`` so the
copies collapse on the map side (``operators.versions``). Registry attributes
come from the version valid at the interval start, joined by
``operators.joins.attach_registry_version``, which broadcasts the registry
only after checking its size and otherwise salts the join by time.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmarket.config import INTERVAL_MINUTES, ROLLUP_END, ROLLUP_START
from gridmarket.functions.time import floor_to, time_bucket, interval_energy, ntz, plus_minutes, trading_date, trading_month
from gridmarket.operators.filters import filter_time_range
from gridmarket.operators.joins import attach_registry_version, lookup_join
from gridmarket.operators.runs import dense_index
from gridmarket.operators.versions import latest_per_key, latest_scada
from gridmarket.plans.quality import latest_series
from gridmarket.sources.tables import read_table

READING_KEY = ["SETTLEMENTDATE", "DUID"]


def energy():
    """Energy of a 5-minute reading in MWh: SCADAVALUE x 5/60."""
    return interval_energy("SCADAVALUE")

HLL_LG_K = 14


def scada(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "unit_scada")


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dispatch_unit")


def readings(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Latest reading per (interval, unit), optionally for stamps in (start, end]."""
    rows = scada(spark, root)
    if start is not None:
        rows = filter_time_range(rows, start, end)
    return latest_scada(rows).select("SETTLEMENTDATE", "DUID", "SCADAVALUE")


def versioned_readings(spark: SparkSession, root: str, attrs, how: str = "inner",
                       start: str | None = None, end: str | None = None) -> DataFrame:
    """Latest readings with the registry attributes valid at each interval start."""
    return attach_registry_version(readings(spark, root, start, end), registry(spark, root), attrs, how=how)


# ---------------------------------------------------------------------- jobs

def scada_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Latest published reading per interval and unit, with its number of copies."""
    return latest_scada(scada(spark, root), count_as="n_copies") \
        .select("SETTLEMENTDATE", "DUID", "SCADAVALUE", "LASTCHANGED", "SOURCE_FILE", "n_copies")


def late_scada_summary(spark: SparkSession, root: str, limit_seconds: int = 3600) -> DataFrame:
    """Daily count of telemetry rows published more than ``limit_seconds`` late."""
    us = F.timestamp_diff("MICROSECOND", F.col("SETTLEMENTDATE"), F.col("LASTCHANGED"))
    delay = ((us - F.pmod(us, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")
    rows = scada(spark, root).select(trading_date("SETTLEMENTDATE").alias("trading_date"), delay.alias("_d"))
    return rows.groupBy("trading_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_d") > F.lit(int(limit_seconds)), F.lit(1))).alias("n_late"),
        F.max("_d").alias("max_delay_seconds"))


def scada_orphan_readings(spark: SparkSession, root: str) -> DataFrame:
    """Units with readings that no valid registry version covers, with why and when."""
    per_key = scada(spark, root).groupBy(*READING_KEY).agg(F.count(F.lit(1)).alias("_n"))
    checked = attach_registry_version(per_key, registry(spark, root), [], how="left")
    orphans = checked.where(F.col("START_DATE").isNull()).groupBy("DUID").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.min("SETTLEMENTDATE").alias("first_seen"),
        F.max("SETTLEMENTDATE").alias("last_seen"))
    known = registry(spark, root).select(F.col("DUID").alias("_known")).distinct()
    out = lookup_join(orphans, known, ["DUID"], ["_known"], how="left", size_check="adaptive")
    return out.select("DUID", "n_rows", "first_seen", "last_seen",
                      F.when(F.col("_known").isNull(), F.lit("unregistered"))
                      .otherwise(F.lit("outside_validity")).alias("reason"))


def unit_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last report of every unit code and how complete its rows are."""
    per_stamp = scada(spark, root).groupBy(*READING_KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.when(F.col("SCADAVALUE").isNull(), F.lit(1))).alias("_nulls"))
    return per_stamp.groupBy("DUID").agg(
        F.min("SETTLEMENTDATE").alias("first_interval"), F.max("SETTLEMENTDATE").alias("last_interval"),
        F.sum("_rows").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_intervals"),
        F.sum("_nulls").cast("bigint").alias("n_null_values"))


def unit_outage_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of grid intervals in which a unit sent nothing, between its first and last report.

    Grid stamps are numbered in time order (``dense_index``). For each stamp
    a unit reported at, the previous reported index comes from a lag within
    (unit, day) windows; a day's first stamp takes the last index of the
    unit's previous reporting day from a per-(unit, day) summary. A
    difference above one is a gap of the grid stamps in between, so every
    episode lies between the unit's first and last report. The only large
    shuffles are the de-duplication of (unit, stamp) and the window.
    """
    rows = scada(spark, root)
    grid = dense_index(rows.select("SETTLEMENTDATE"), "SETTLEMENTDATE", "idx")
    present = rows.select(*READING_KEY).distinct().join(grid, "SETTLEMENTDATE") \
        .withColumn("_block", floor_to(F.col("SETTLEMENTDATE"), 1440)).select("DUID", "_block", "idx")
    within = present.withColumn("_prev", F.lag("idx").over(Window.partitionBy("DUID", "_block").orderBy("idx")))
    days = present.groupBy("DUID", "_block").agg(F.max("idx").alias("_last"))
    days = days.withColumn("_carry", F.lag("_last").over(Window.partitionBy("DUID").orderBy("_block"))) \
        .select("DUID", "_block", "_carry")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    gaps = within.join(days, ["DUID", "_block"]).where(prev.isNotNull() & (F.col("idx") - prev > 1)) \
        .select("DUID", (prev + 1).alias("_s"), (F.col("idx") - 1).alias("_e"))
    g1 = grid.select(F.col("idx").alias("_s"), F.col("SETTLEMENTDATE").alias("gap_start"))
    g2 = grid.select(F.col("idx").alias("_e"), F.col("SETTLEMENTDATE").alias("gap_end"))
    return gaps.join(g1, "_s").join(g2, "_e").select(
        "DUID", "gap_start", "gap_end", (F.col("_e") - F.col("_s") + 1).cast("bigint").alias("n_intervals"))


def unit_energy_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy of every unit code from its latest readings."""
    return readings(spark, root).groupBy("DUID", trading_date("SETTLEMENTDATE").alias("trading_date")).agg(
        F.sum(energy()).alias("energy_mwh"), F.count("SCADAVALUE").alias("n_intervals"))


def unit_ramp_max(spark: SparkSession, root: str) -> DataFrame:
    """Largest 5-minute rise and fall of each unit's output per day.

    Each reading is sent to its own stamp and to the next one, where the two
    of a pair meet. So the telemetry is read once, and a unit's history is
    never held in one task.
    """
    r = readings(spark, root).where(F.col("SCADAVALUE").isNotNull())
    none = F.lit(None).cast("double")
    sent = F.array(
        F.struct("SETTLEMENTDATE", F.col("SCADAVALUE").alias("_now"), none.alias("_prev")),
        F.struct(plus_minutes("SETTLEMENTDATE", INTERVAL_MINUTES).alias("SETTLEMENTDATE"), none.alias("_now"), F.col("SCADAVALUE").alias("_prev")))
    pairs = r.select("DUID", F.inline(sent)).groupBy("DUID", "SETTLEMENTDATE").agg(
        (F.max("_now") - F.max("_prev")).alias("_chg")).where(F.col("_chg").isNotNull())
    return pairs.groupBy("DUID", trading_date("SETTLEMENTDATE").alias("trading_date")).agg(
        F.max(F.greatest(F.col("_chg"), F.lit(0.0))).alias("max_ramp_up_mw"),
        F.max(F.greatest(-F.col("_chg"), F.lit(0.0))).alias("max_ramp_down_mw"),
        F.count(F.lit(1)).alias("n_pairs"))


def scada_capacity_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Readings above 1.1 x the capacity of the unit's valid registry version."""
    v = versioned_readings(spark, root, ["MAXCAPACITY", "REGISTEREDCAPACITY"])
    limit = F.lit(1.1) * F.coalesce(F.col("MAXCAPACITY"), F.col("REGISTEREDCAPACITY"))
    return v.withColumn("limit_mw", limit).where(F.col("SCADAVALUE") > F.col("limit_mw")) \
        .select("SETTLEMENTDATE", "DUID", "SCADAVALUE", "limit_mw")


def scada_registry_asof(spark: SparkSession, root: str) -> DataFrame:
    """Every latest reading with the registry attributes valid at its interval start."""
    attrs = ["REGIONID", "FUELTYPE", "PARTICIPANTID", "REGISTEREDCAPACITY"]
    return versioned_readings(spark, root, attrs, how="left").select("SETTLEMENTDATE", "DUID", "SCADAVALUE", *attrs)


def region_generation_hourly(spark: SparkSession, root: str, start: str = ROLLUP_START,
                             end: str = ROLLUP_END, bucket_minutes: int = 60) -> DataFrame:
    """Energy per bucket (an hour by default) and region from unit telemetry inside (start, end]."""
    v = versioned_readings(spark, root, ["REGIONID"], start=start, end=end)
    return hourly_region_energy(v, bucket_minutes)


def hourly_region_energy(v: DataFrame, minutes: int = 60) -> DataFrame:
    """Energy, readings and distinct units per time bucket and region of versioned readings."""
    per_unit = v.groupBy(time_bucket("SETTLEMENTDATE", minutes).alias("interval_start"), "REGIONID", "DUID").agg(
        F.sum(energy()).alias("_e"), F.count("SCADAVALUE").alias("_n"))
    return per_unit.groupBy("interval_start", "REGIONID").agg(
        F.coalesce(F.sum("_e"), F.lit(0.0)).alias("energy_mwh"),
        F.sum("_n").cast("bigint").alias("n_readings"),
        F.count(F.when(F.col("_n") > 0, F.lit(1))).alias("n_units"))


def fuel_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily generation per region and fuel with each fuel's share of the region's total."""
    v = versioned_readings(spark, root, ["REGIONID", "FUELTYPE"])
    gen = interval_energy(F.greatest(F.col("SCADAVALUE"), F.lit(0.0)))
    per_fuel = v.groupBy("REGIONID", trading_date("SETTLEMENTDATE").alias("trading_date"), "FUELTYPE").agg(
        F.coalesce(F.sum(gen), F.lit(0.0)).alias("generation_mwh"))
    total = F.sum("generation_mwh").over(Window.partitionBy("REGIONID", "trading_date"))
    return per_fuel.withColumn("share", F.when(total != 0, F.col("generation_mwh") / total))


def unit_capacity_factor(spark: SparkSession, root: str) -> DataFrame:
    """Monthly capacity factor of each registered unit, each reading weighed by its own version."""
    v = versioned_readings(spark, root, ["REGISTEREDCAPACITY"]).where(F.col("SCADAVALUE").isNotNull())
    agg = v.groupBy("DUID", trading_month("SETTLEMENTDATE").alias("month")).agg(
        F.count(F.lit(1)).alias("n_intervals"), F.sum(energy()).alias("energy_mwh"),
        F.sum("SCADAVALUE").alias("_s"), F.sum("REGISTEREDCAPACITY").alias("_c"))
    return agg.select("DUID", "month", "n_intervals", "energy_mwh",
                      F.when(F.col("_c") != 0, F.col("_s") / F.col("_c")).alias("capacity_factor"))


def participant_energy_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly energy per participant, each reading credited to its owner at the time."""
    v = versioned_readings(spark, root, ["PARTICIPANTID"])
    per_unit = v.groupBy("PARTICIPANTID", trading_month("SETTLEMENTDATE").alias("month"), "DUID").agg(
        F.sum(energy()).alias("_e"))
    return per_unit.groupBy("PARTICIPANTID", "month").agg(
        F.coalesce(F.sum("_e"), F.lit(0.0)).alias("energy_mwh"), F.count(F.lit(1)).alias("n_units"))


def energy_cube_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly energy by region, fuel and participant, with the totals over each of them and over all.

    Readings are summed per unit and month first, so only these few rows are
    repeated for the eight levels. A second step per level and unit counts a
    unit once where it changed its owner, fuel or region within the month.
    """
    levels = ["REGIONID", "FUELTYPE", "PARTICIPANTID"]
    v = versioned_readings(spark, root, levels)
    per_unit = v.groupBy(trading_month("SETTLEMENTDATE").alias("month"), "DUID", *levels).agg(F.sum(energy()).alias("_e"))
    sets = [["month", "DUID", *kept] for n in range(4) for kept in combinations(levels, n)]
    flags = ["all_regions", "all_fuels", "all_participants"]
    totalled = [F.grouping(c).cast("boolean").alias(flag) for c, flag in zip(levels, flags)]
    cube = per_unit.groupingSets(sets, "month", "DUID", *levels).agg(F.sum("_e").alias("_e"), *totalled)
    return cube.groupBy("month", *levels, *flags).agg(
        F.coalesce(F.sum("_e"), F.lit(0.0)).alias("energy_mwh"), F.count(F.lit(1)).alias("n_units"))


def _unit_mw_by_region(v: DataFrame, name: str) -> DataFrame:
    return v.where(F.col("SCADAVALUE").isNotNull()).groupBy("SETTLEMENTDATE", "REGIONID").agg(
        F.sum("SCADAVALUE").alias(name))


def generation_vs_demand(spark: SparkSession, root: str) -> DataFrame:
    """Summed unit telemetry against reported regional demand per interval."""
    unit_mw = _unit_mw_by_region(versioned_readings(spark, root, ["REGIONID"]), "unit_mw")
    demand = latest_series(read_table(spark, root, "dispatch_region_sum"), "TOTALDEMAND", regions=None) \
        .where(F.col("TOTALDEMAND").isNotNull()).withColumnRenamed("TOTALDEMAND", "demand_mw")
    return unit_mw.join(demand, ["SETTLEMENTDATE", "REGIONID"]).select(
        "SETTLEMENTDATE", "REGIONID", "unit_mw", "demand_mw", (F.col("demand_mw") - F.col("unit_mw")).alias("gap_mw"))


def residual_demand(spark: SparkSession, root: str) -> DataFrame:
    """Demand left after wind and solar output per interval and region."""
    v = versioned_readings(spark, root, ["REGIONID", "FUELTYPE"]).where(F.col("FUELTYPE").isin("Wind", "Solar"))
    ws = _unit_mw_by_region(v, "_ws")
    demand = latest_series(read_table(spark, root, "dispatch_region_sum"), "TOTALDEMAND") \
        .where(F.col("TOTALDEMAND").isNotNull()).withColumnRenamed("TOTALDEMAND", "demand_mw")
    out = demand.join(ws, ["SETTLEMENTDATE", "REGIONID"], "left") \
        .withColumn("wind_solar_mw", F.coalesce(F.col("_ws"), F.lit(0.0)))
    return out.select("SETTLEMENTDATE", "REGIONID", "demand_mw", "wind_solar_mw",
                      (F.col("demand_mw") - F.col("wind_solar_mw")).alias("residual_mw"))


def battery_cycles_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy charged and discharged by each battery unit."""
    v = versioned_readings(spark, root, ["FUELTYPE"]) \
        .where((F.col("FUELTYPE") == "Battery Storage") & F.col("SCADAVALUE").isNotNull())
    return v.groupBy("DUID", trading_date("SETTLEMENTDATE").alias("trading_date")).agg(
        F.sum(interval_energy(-F.least(F.col("SCADAVALUE"), F.lit(0.0)))).alias("charged_mwh"),
        F.sum(interval_energy(F.greatest(F.col("SCADAVALUE"), F.lit(0.0)))).alias("discharged_mwh"),
        F.count(F.lit(1)).alias("n_intervals"))


def unit_market_value_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy and market value of each unit at its region's latest 5-minute price."""
    v = versioned_readings(spark, root, ["REGIONID"]).where(F.col("SCADAVALUE").isNotNull())
    price = latest_series(read_table(spark, root, "dispatch_price"), "RRP", regions=None) \
        .where(F.col("RRP").isNotNull())
    j = v.join(price, ["SETTLEMENTDATE", "REGIONID"])
    return j.groupBy("DUID", trading_date("SETTLEMENTDATE").alias("trading_date")).agg(
        F.sum(energy()).alias("energy_mwh"), F.sum(energy() * F.col("RRP")).alias("market_value"),
        F.count(F.lit(1)).alias("n_intervals"))


def distinct_units_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reporting units per region and day from mergeable HLL sketches."""
    v = versioned_readings(spark, root, ["REGIONID"]).where(F.col("SCADAVALUE").isNotNull())
    return v.groupBy("REGIONID", trading_date("SETTLEMENTDATE").alias("trading_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("DUID", HLL_LG_K)).alias("n_units"))


def unit_registry_current(spark: SparkSession, root: str, as_of: str = "2025-01-07 00:00:00") -> DataFrame:
    """The registry as it stood at ``as_of``: one valid version per unit, latest start first."""
    at = ntz(as_of)
    reg = registry(spark, root)
    valid = reg.where((F.col("START_DATE") <= at) & (F.col("END_DATE").isNull() | (F.col("END_DATE") > at)))
    attrs = ["STATIONNAME", "PARTICIPANTID", "REGIONID", "FUELTYPE", "REGISTEREDCAPACITY"]
    return latest_per_key(valid, ["DUID"], ["START_DATE"], attrs).select("DUID", "START_DATE", *attrs)


# -------------------------------------------------- reference SQL (DuckDB)

_READINGS = """(SELECT SETTLEMENTDATE, DUID, SCADAVALUE FROM (
  SELECT *, row_number() OVER (PARTITION BY SETTLEMENTDATE, DUID
                               ORDER BY LASTCHANGED DESC, SOURCE_FILE DESC, SCADAVALUE DESC NULLS LAST) AS rn
  FROM unit_scada) WHERE rn = 1)"""


def _versioned(join: str = "JOIN", readings: str = _READINGS) -> str:
    return f"""(SELECT r.SETTLEMENTDATE, r.DUID, r.SCADAVALUE, u.START_DATE, u.REGIONID, u.FUELTYPE, u.PARTICIPANTID,
        u.REGISTEREDCAPACITY, u.MAXCAPACITY
  FROM {readings} r {join} dispatch_unit u ON u.DUID = r.DUID
    AND u.START_DATE <= r.SETTLEMENTDATE - INTERVAL 5 MINUTE
    AND (u.END_DATE IS NULL OR u.END_DATE > r.SETTLEMENTDATE - INTERVAL 5 MINUTE)
  QUALIFY row_number() OVER (PARTITION BY r.SETTLEMENTDATE, r.DUID ORDER BY u.START_DATE DESC) = 1)"""


_V = _versioned()
_DATE = "CAST(SETTLEMENTDATE - INTERVAL 5 MINUTE AS DATE)"
_MONTH = "CAST(date_trunc('month', SETTLEMENTDATE - INTERVAL 5 MINUTE) AS DATE)"


def _demand_series(targets: bool) -> str:
    where = "AND REGIONID IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1')" if targets else ""
    return f"""(SELECT SETTLEMENTDATE, REGIONID, TOTALDEMAND FROM (
  SELECT *, row_number() OVER (PARTITION BY SETTLEMENTDATE, REGIONID
                               ORDER BY LASTCHANGED DESC, SOURCE_FILE DESC, TOTALDEMAND DESC NULLS LAST) AS rn
  FROM dispatch_region_sum WHERE SETTLEMENTDATE IS NOT NULL AND INTERVENTION = 0 {where}) WHERE rn = 1)"""


SCADA_LATEST_VERSION_SQL = """
SELECT SETTLEMENTDATE, DUID, SCADAVALUE, LASTCHANGED, SOURCE_FILE, n_copies FROM (
  SELECT *, count(*) OVER (PARTITION BY SETTLEMENTDATE, DUID) AS n_copies,
         row_number() OVER (PARTITION BY SETTLEMENTDATE, DUID
                            ORDER BY LASTCHANGED DESC, SOURCE_FILE DESC, SCADAVALUE DESC NULLS LAST) AS rn
  FROM unit_scada) WHERE rn = 1"""

LATE_SCADA_SUMMARY_SQL = f"""
SELECT {_DATE} AS trading_date, count(*) AS n_rows,
       count(*) FILTER (WHERE floor(epoch_us(LASTCHANGED - SETTLEMENTDATE) / 1e6) > 3600) AS n_late,
       CAST(max(floor(epoch_us(LASTCHANGED - SETTLEMENTDATE) / 1e6)) AS BIGINT) AS max_delay_seconds
FROM unit_scada GROUP BY 1"""

SCADA_ORPHAN_READINGS_SQL = """
WITH o AS (SELECT * FROM unit_scada s WHERE NOT EXISTS (
  SELECT 1 FROM dispatch_unit u WHERE u.DUID = s.DUID AND u.START_DATE <= s.SETTLEMENTDATE - INTERVAL 5 MINUTE
    AND (u.END_DATE IS NULL OR u.END_DATE > s.SETTLEMENTDATE - INTERVAL 5 MINUTE)))
SELECT DUID, count(*) AS n_rows, min(SETTLEMENTDATE) AS first_seen, max(SETTLEMENTDATE) AS last_seen,
       CASE WHEN DUID IN (SELECT DUID FROM dispatch_unit) THEN 'outside_validity' ELSE 'unregistered' END AS reason
FROM o GROUP BY DUID"""

UNIT_ACTIVITY_SPAN_SQL = """
SELECT DUID, min(SETTLEMENTDATE) AS first_interval, max(SETTLEMENTDATE) AS last_interval, count(*) AS n_rows,
       count(DISTINCT SETTLEMENTDATE) AS n_intervals, count(*) FILTER (WHERE SCADAVALUE IS NULL) AS n_null_values
FROM unit_scada GROUP BY DUID"""

UNIT_OUTAGE_EPISODES_SQL = """
WITH grid AS (SELECT SETTLEMENTDATE, row_number() OVER (ORDER BY SETTLEMENTDATE) AS idx
              FROM (SELECT DISTINCT SETTLEMENTDATE FROM unit_scada)),
p AS (SELECT DISTINCT s.DUID, g.idx FROM unit_scada s JOIN grid g USING (SETTLEMENTDATE)),
n AS (SELECT DUID, idx, lead(idx) OVER (PARTITION BY DUID ORDER BY idx) AS nxt FROM p)
SELECT n.DUID, g1.SETTLEMENTDATE AS gap_start, g2.SETTLEMENTDATE AS gap_end, n.nxt - n.idx - 1 AS n_intervals
FROM n JOIN grid g1 ON g1.idx = n.idx + 1 JOIN grid g2 ON g2.idx = n.nxt - 1
WHERE n.nxt - n.idx > 1"""

UNIT_ENERGY_DAILY_SQL = f"""
SELECT DUID, {_DATE} AS trading_date, sum(SCADAVALUE * 5.0 / 60) AS energy_mwh, count(SCADAVALUE) AS n_intervals
FROM {_READINGS} GROUP BY 1, 2"""

UNIT_RAMP_MAX_SQL = f"""
WITH r AS (SELECT * FROM {_READINGS} WHERE SCADAVALUE IS NOT NULL)
SELECT a.DUID, CAST(a.SETTLEMENTDATE - INTERVAL 5 MINUTE AS DATE) AS trading_date,
       max(greatest(a.SCADAVALUE - b.SCADAVALUE, 0)) AS max_ramp_up_mw,
       max(greatest(b.SCADAVALUE - a.SCADAVALUE, 0)) AS max_ramp_down_mw, count(*) AS n_pairs
FROM r a JOIN r b ON a.DUID = b.DUID AND b.SETTLEMENTDATE = a.SETTLEMENTDATE - INTERVAL 5 MINUTE
GROUP BY 1, 2"""

SCADA_CAPACITY_BREACHES_SQL = f"""
SELECT SETTLEMENTDATE, DUID, SCADAVALUE, 1.1 * coalesce(MAXCAPACITY, REGISTEREDCAPACITY) AS limit_mw
FROM {_V} v WHERE SCADAVALUE > 1.1 * coalesce(MAXCAPACITY, REGISTEREDCAPACITY)"""

SCADA_REGISTRY_ASOF_SQL = f"""
SELECT SETTLEMENTDATE, DUID, SCADAVALUE, REGIONID, FUELTYPE, PARTICIPANTID, REGISTEREDCAPACITY
FROM {_versioned("LEFT JOIN")} v"""

_WINDOWED = _versioned(readings=_READINGS.replace(
    "FROM unit_scada)", "FROM unit_scada WHERE SETTLEMENTDATE > TIMESTAMP '2024-01-01 00:00:00' "
                        "AND SETTLEMENTDATE <= TIMESTAMP '2024-01-02 00:00:00')"))

REGION_GENERATION_HOURLY_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, SETTLEMENTDATE - INTERVAL 5 MINUTE) AS interval_start, REGIONID,
       coalesce(sum(SCADAVALUE * 5.0 / 60), 0) AS energy_mwh, count(SCADAVALUE) AS n_readings,
       count(DISTINCT DUID) FILTER (WHERE SCADAVALUE IS NOT NULL) AS n_units
FROM {_WINDOWED} v GROUP BY 1, 2"""

FUEL_MIX_DAILY_SQL = f"""
WITH f AS (SELECT REGIONID, {_DATE} AS trading_date, FUELTYPE,
                  coalesce(sum(greatest(SCADAVALUE, 0) * 5.0 / 60), 0) AS generation_mwh
           FROM {_V} v GROUP BY 1, 2, 3)
SELECT *, CASE WHEN sum(generation_mwh) OVER w <> 0 THEN generation_mwh / sum(generation_mwh) OVER w END AS share
FROM f WINDOW w AS (PARTITION BY REGIONID, trading_date)"""

UNIT_CAPACITY_FACTOR_SQL = f"""
SELECT DUID, {_MONTH} AS month, count(*) AS n_intervals, sum(SCADAVALUE * 5.0 / 60) AS energy_mwh,
       CASE WHEN sum(REGISTEREDCAPACITY) <> 0 THEN sum(SCADAVALUE) / sum(REGISTEREDCAPACITY) END AS capacity_factor
FROM {_V} v WHERE SCADAVALUE IS NOT NULL GROUP BY 1, 2"""

PARTICIPANT_ENERGY_MONTHLY_SQL = f"""
SELECT PARTICIPANTID, {_MONTH} AS month, coalesce(sum(SCADAVALUE * 5.0 / 60), 0) AS energy_mwh,
       count(DISTINCT DUID) AS n_units
FROM {_V} v GROUP BY 1, 2"""

ENERGY_CUBE_MONTHLY_SQL = f"""
SELECT {_MONTH} AS month, REGIONID, FUELTYPE, PARTICIPANTID, grouping(REGIONID) = 1 AS all_regions,
       grouping(FUELTYPE) = 1 AS all_fuels, grouping(PARTICIPANTID) = 1 AS all_participants,
       coalesce(sum(SCADAVALUE * 5.0 / 60), 0) AS energy_mwh, count(DISTINCT DUID) AS n_units
FROM {_V} v GROUP BY {_MONTH}, CUBE (REGIONID, FUELTYPE, PARTICIPANTID)"""

GENERATION_VS_DEMAND_SQL = f"""
WITH u AS (SELECT SETTLEMENTDATE, REGIONID, sum(SCADAVALUE) AS unit_mw FROM {_V} v
           WHERE SCADAVALUE IS NOT NULL GROUP BY 1, 2)
SELECT SETTLEMENTDATE, REGIONID, unit_mw, TOTALDEMAND AS demand_mw, TOTALDEMAND - unit_mw AS gap_mw
FROM u JOIN {_demand_series(False)} d USING (SETTLEMENTDATE, REGIONID) WHERE TOTALDEMAND IS NOT NULL"""

RESIDUAL_DEMAND_SQL = f"""
WITH w AS (SELECT SETTLEMENTDATE, REGIONID, sum(SCADAVALUE) AS ws FROM {_V} v
           WHERE SCADAVALUE IS NOT NULL AND FUELTYPE IN ('Wind', 'Solar') GROUP BY 1, 2)
SELECT SETTLEMENTDATE, REGIONID, TOTALDEMAND AS demand_mw, coalesce(ws, 0) AS wind_solar_mw,
       TOTALDEMAND - coalesce(ws, 0) AS residual_mw
FROM {_demand_series(True)} d LEFT JOIN w USING (SETTLEMENTDATE, REGIONID) WHERE TOTALDEMAND IS NOT NULL"""

BATTERY_CYCLES_DAILY_SQL = f"""
SELECT DUID, {_DATE} AS trading_date, sum(-least(SCADAVALUE, 0) * 5.0 / 60) AS charged_mwh,
       sum(greatest(SCADAVALUE, 0) * 5.0 / 60) AS discharged_mwh, count(*) AS n_intervals
FROM {_V} v WHERE FUELTYPE = 'Battery Storage' AND SCADAVALUE IS NOT NULL GROUP BY 1, 2"""

UNIT_MARKET_VALUE_DAILY_SQL = f"""
WITH p AS (SELECT SETTLEMENTDATE, REGIONID, RRP FROM (
  SELECT *, row_number() OVER (PARTITION BY SETTLEMENTDATE, REGIONID
                               ORDER BY LASTCHANGED DESC, SOURCE_FILE DESC, RRP DESC NULLS LAST) AS rn
  FROM dispatch_price WHERE SETTLEMENTDATE IS NOT NULL AND INTERVENTION = 0) WHERE rn = 1)
SELECT DUID, {_DATE} AS trading_date, sum(SCADAVALUE * 5.0 / 60) AS energy_mwh,
       sum(SCADAVALUE * 5.0 / 60 * RRP) AS market_value, count(*) AS n_intervals
FROM {_V} v JOIN p USING (SETTLEMENTDATE, REGIONID)
WHERE SCADAVALUE IS NOT NULL AND RRP IS NOT NULL GROUP BY 1, 2"""

UNIT_REGISTRY_CURRENT_SQL = """
SELECT DUID, START_DATE, STATIONNAME, PARTICIPANTID, REGIONID, FUELTYPE, REGISTEREDCAPACITY FROM dispatch_unit
WHERE START_DATE <= TIMESTAMP '2025-01-07 00:00:00'
  AND (END_DATE IS NULL OR END_DATE > TIMESTAMP '2025-01-07 00:00:00')
QUALIFY row_number() OVER (PARTITION BY DUID ORDER BY START_DATE DESC) = 1"""
