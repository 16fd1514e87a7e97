"""Input series for models: complete regional series, features known at forecast time, day-ahead forecasts.

All jobs keep to what was published: a value counts from its LASTCHANGED on.
Earlier values are found in windows of one region and day; only one summary
row per region and day is ordered over the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmarket.config import DEFAULT_END, INTERVAL_MINUTES, TARGET_REGIONS
from gridmarket.functions.text import normalize_code
from gridmarket.functions.time import MICROS_PER_MINUTE, epoch_micros, floor_to, minus_minutes, ntz, plus_minutes
from gridmarket.operators.versions import latest_per_key
from gridmarket.plans.quality import latest_series
from gridmarket.session import work_dir
from gridmarket.sources.schemas import MEASURE_COLUMN
from gridmarket.sources.tables import read_table

DAY = 24 * 60
KEY = ["SETTLEMENTDATE", "REGIONID"]


def running_latest(df: DataFrame, time_col: str, values: list[str], block_minutes: int = DAY) -> DataFrame:
    """Replace each of ``values`` by its greatest up to the row's time, equal times included, per region."""
    df = df.withColumn("_block", floor_to(time_col, block_minutes))
    within = Window.partitionBy("REGIONID", "_block").orderBy(time_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("REGIONID").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = df.groupBy("REGIONID", "_block").agg(*[F.max(v).alias(f"_{v}") for v in values]) \
        .select("REGIONID", "_block", *[F.max(f"_{v}").over(before).alias(f"_{v}") for v in values])
    out = df.select(*[F.max(c).over(within).alias(c) if c in values else F.col(c) for c in df.columns]) \
        .join(carried, ["REGIONID", "_block"])
    return out.withColumns({v: F.greatest(v, f"_{v}") for v in values}).drop("_block", *[f"_{v}" for v in values])


def _repaired(df: DataFrame, measure: str) -> DataFrame:
    """Latest known value per interval and region, with region codes repaired."""
    rows = df.withColumn("REGIONID", normalize_code(F.col("REGIONID"))).where(
        F.col("SETTLEMENTDATE").isNotNull() & (F.col("INTERVENTION") == 0) & F.col(measure).isNotNull()
        & F.col("REGIONID").isin(*TARGET_REGIONS))
    return latest_per_key(rows, KEY, ["LASTCHANGED", "SOURCE_FILE", measure]).select(*KEY, measure)


# ---------------------------------------------------------------------- jobs

def complete_price_demand(spark: SparkSession, root: str, max_gap: int = 60) -> DataFrame:
    """Price and demand of all five regions at every stamp, gaps of up to ``max_gap`` minutes filled and marked.

    A gap takes the region's latest earlier known value; filled values are
    never carried on.
    """
    known = _repaired(read_table(spark, root, "dispatch_price"), "RRP").unionByName(
        _repaired(read_table(spark, root, "dispatch_region_sum"), "TOTALDEMAND"), allowMissingColumns=True)
    per_stamp = known.groupBy("SETTLEMENTDATE").agg(*[
        F.struct(F.lit(r).alias("REGIONID"), *[F.max(F.when(F.col("REGIONID") == r, F.col(m))).alias(m) for m in ("RRP", "TOTALDEMAND")])
        .alias(r) for r in TARGET_REGIONS])
    grid = per_stamp.select("SETTLEMENTDATE", F.inline(F.array(*TARGET_REGIONS)))
    earlier = running_latest(grid.withColumns({
        name: F.when(F.col(m).isNotNull(), F.struct("SETTLEMENTDATE", m)) for name, m in (("price", "RRP"), ("demand", "TOTALDEMAND"))}),
        "SETTLEMENTDATE", ["price", "demand"])

    def value(name: str, measure: str) -> Column:
        near = F.col(f"{name}.SETTLEMENTDATE") >= minus_minutes("SETTLEMENTDATE", max_gap)
        return F.when(near, F.col(f"{name}.{measure}"))

    rrp, demand = value("price", "RRP"), value("demand", "TOTALDEMAND")
    return earlier.select(*KEY, rrp.alias("RRP"), demand.alias("TOTALDEMAND"),
                          (F.col("RRP").isNull() & rrp.isNotNull()).alias("rrp_filled"),
                          (F.col("TOTALDEMAND").isNull() & demand.isNotNull()).alias("demand_filled"))


def forecast_features(spark: SparkSession, root: str, horizon: int = 60) -> DataFrame:
    """Price and demand of each interval beside earlier values published ``horizon`` minutes before it.

    Whether a row was published in time for the interval one day or one week
    later depends on that row alone, so both values come from the aggregation
    that finds the latest versions. The last known value is a running maximum
    over the times at which rows became known.
    """
    now, events = [], []
    for table, name in (("dispatch_price", "rrp"), ("dispatch_region_sum", "demand")):
        measure = MEASURE_COLUMN[table]
        rows = read_table(spark, root, table).where(
            F.col("SETTLEMENTDATE").isNotNull() & (F.col("INTERVENTION") == 0) & F.col("REGIONID").isin(*TARGET_REGIONS))
        version = F.struct("LASTCHANGED", "SOURCE_FILE", measure)
        by = {"now": version} | {part: F.when(F.col("LASTCHANGED") <= plus_minutes("SETTLEMENTDATE", days * DAY - horizon), version)
                                 for part, days in (("day", 1), ("week", 7))}
        latest = rows.groupBy(*KEY).agg(*[F.max(v).alias(part) for part, v in by.items()])
        none = F.lit(None).cast("double")
        sent = F.array(*[F.struct(plus_minutes("SETTLEMENTDATE", days * DAY).alias("SETTLEMENTDATE"), *[
            (F.col(f"{part}.{measure}") if part == own else none).alias(column)
            for part, column in (("now", measure), ("day", f"{name}_day"), ("week", f"{name}_week"))])
            for own, days in (("now", 0), ("day", 1), ("week", 7))])
        now.append(latest.select("REGIONID", F.inline(sent)))
        events.append(rows.select("REGIONID", F.greatest("SETTLEMENTDATE", "LASTCHANGED").alias("at"),
                                  F.struct("SETTLEMENTDATE", "LASTCHANGED", "SOURCE_FILE", measure).alias(f"{name}_last")))
    values = now[0].unionByName(now[1], allowMissingColumns=True)
    targets = values.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in values.columns if c not in KEY]) \
        .where(F.col("RRP").isNotNull() & F.col("TOTALDEMAND").isNotNull()) \
        .withColumn("at", minus_minutes("SETTLEMENTDATE", horizon))
    known = running_latest(targets.unionByName(events[0], allowMissingColumns=True).unionByName(events[1], allowMissingColumns=True),
                           "at", ["rrp_last", "demand_last"])
    return known.where(F.col("SETTLEMENTDATE").isNotNull()).select(
        *KEY, "RRP", "TOTALDEMAND", F.col("rrp_last.RRP").alias("rrp_last"), "rrp_day", "rrp_week",
        F.col("demand_last.TOTALDEMAND").alias("demand_last"), "demand_day", "demand_week")


def _day_ahead(history: DataFrame, measure: str, issued_at: str) -> tuple[DataFrame, DataFrame]:
    """Forecast per region and time of day, and the region's last value for times of day without one.

    The forecast is the median at that time of day over the last seven days,
    which price spikes hardly move. A value that was withdrawn later counts only
    as the last value of a region that has no other.
    """
    seen = history.where((F.col("SETTLEMENTDATE") <= ntz(issued_at)) & (F.col("LASTCHANGED") <= ntz(issued_at)))
    rows = latest_series(seen, measure).where(F.col(measure).isNotNull())
    recent = rows.where(F.col("SETTLEMENTDATE") > minus_minutes(ntz(issued_at), 7 * DAY))
    by_time = recent.groupBy("REGIONID", _time_of_day("SETTLEMENTDATE").alias("time")).agg(
        F.median(measure).alias(f"{measure}_time"))
    ever = latest_series(seen.where(F.col(measure).isNotNull()), measure)
    last = rows.withColumn("standing", F.lit(True)).unionByName(ever.withColumn("standing", F.lit(False))) \
        .groupBy("REGIONID").agg(F.max_by(measure, F.struct("standing", "SETTLEMENTDATE")).alias(f"{measure}_last"))
    return by_time, last


def _time_of_day(ts) -> Column:
    return F.pmod(epoch_micros(ts), F.lit(DAY * MICROS_PER_MINUTE))


def day_ahead_forecast_run(spark: SparkSession, root: str, issued_at: str = DEFAULT_END, out_path: str | None = None) -> DataFrame:
    """Forecast price and demand of the 24 hours after ``issued_at`` from what was published by then.

    The forecasts are stored under ``out_path`` by issue time; a rerun
    replaces those of its own issue time only.
    """
    out_path = out_path or work_dir(spark, "day-ahead")
    stamps = F.transform(F.sequence(F.lit(1), F.lit(DAY // INTERVAL_MINUTES)), lambda i: F.timestamp_add(
        "MINUTE", i * INTERVAL_MINUTES, floor_to(ntz(issued_at), INTERVAL_MINUTES)))
    out = spark.range(1).select(ntz(issued_at).alias("issued_at"), F.explode(stamps).alias("SETTLEMENTDATE")) \
        .withColumn("REGIONID", F.explode(F.array(*[F.lit(r) for r in TARGET_REGIONS]))) \
        .withColumn("time", _time_of_day("SETTLEMENTDATE"))
    for table in ("dispatch_price", "dispatch_region_sum"):
        by_time, last = _day_ahead(read_table(spark, root, table), MEASURE_COLUMN[table], issued_at)
        out = out.join(by_time, ["REGIONID", "time"], "left").join(last, "REGIONID", "left")
    out = out.select("issued_at", *KEY, F.coalesce("RRP_time", "RRP_last").alias("rrp_forecast"),
                     F.coalesce("TOTALDEMAND_time", "TOTALDEMAND_last").alias("demand_forecast"))
    out.write.partitionBy("issued_at").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(out_path)
    return spark.read.schema(out.schema).parquet(out_path).where(F.col("issued_at") == ntz(issued_at)).select(*out.columns)


# -------------------------------------------------- reference SQL (DuckDB)

_TARGETS = "('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1')"


def _known_sql(table: str, measure: str) -> str:
    code = r"upper(regexp_replace(REGIONID, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))"
    return f"""(SELECT SETTLEMENTDATE, {code} AS REGIONID, arg_max({measure}, (LASTCHANGED, SOURCE_FILE, {measure})) AS v
  FROM {table} WHERE SETTLEMENTDATE IS NOT NULL AND INTERVENTION = 0 AND {measure} IS NOT NULL AND {code} IN {_TARGETS} GROUP BY 1, 2)"""


COMPLETE_PRICE_DEMAND_SQL = f"""
WITH p AS {_known_sql("dispatch_price", "RRP")}, d AS {_known_sql("dispatch_region_sum", "TOTALDEMAND")},
g AS (SELECT * FROM (SELECT SETTLEMENTDATE FROM p UNION SELECT SETTLEMENTDATE FROM d),
      (VALUES ('NSW1'), ('QLD1'), ('VIC1'), ('SA1'), ('TAS1')) r(REGIONID)),
f AS (SELECT g.*,
  (SELECT arg_max(v, p.SETTLEMENTDATE) FROM p WHERE p.REGIONID = g.REGIONID AND p.SETTLEMENTDATE <= g.SETTLEMENTDATE
     AND p.SETTLEMENTDATE >= g.SETTLEMENTDATE - INTERVAL 60 MINUTE) AS RRP,
  (SELECT arg_max(v, d.SETTLEMENTDATE) FROM d WHERE d.REGIONID = g.REGIONID AND d.SETTLEMENTDATE <= g.SETTLEMENTDATE
     AND d.SETTLEMENTDATE >= g.SETTLEMENTDATE - INTERVAL 60 MINUTE) AS TOTALDEMAND FROM g)
SELECT f.*, f.RRP IS NOT NULL AND p.v IS NULL AS rrp_filled, f.TOTALDEMAND IS NOT NULL AND d.v IS NULL AS demand_filled
FROM f LEFT JOIN p USING (SETTLEMENTDATE, REGIONID) LEFT JOIN d USING (SETTLEMENTDATE, REGIONID)"""


def _in_view_sql(table: str, measure: str, when: str, order: str = "") -> str:
    """The measure of the row that counts at ``when``, among rows published an hour before the interval of ``t``."""
    return f"""(SELECT {measure} FROM {table} x WHERE x.REGIONID = t.REGIONID AND x.{when}
     AND x.LASTCHANGED <= t.SETTLEMENTDATE - INTERVAL 1 HOUR
     ORDER BY {order}x.LASTCHANGED DESC, x.SOURCE_FILE DESC, {measure} DESC NULLS LAST LIMIT 1)"""


def _features_sql(table: str, measure: str, name: str) -> str:
    last = _in_view_sql(table, measure, "SETTLEMENTDATE <= t.SETTLEMENTDATE - INTERVAL 1 HOUR", "x.SETTLEMENTDATE DESC, ")
    day, week = (_in_view_sql(table, measure, f"SETTLEMENTDATE = t.SETTLEMENTDATE - INTERVAL {n} DAY") for n in (1, 7))
    return f"{last} AS {name}_last, {day} AS {name}_day, {week} AS {name}_week"


def _latest_sql(table: str, measure: str) -> str:
    return f"""(SELECT SETTLEMENTDATE, REGIONID, {measure} FROM {table} QUALIFY row_number() OVER (PARTITION BY SETTLEMENTDATE, REGIONID
    ORDER BY LASTCHANGED DESC, SOURCE_FILE DESC, {measure} DESC NULLS LAST) = 1)"""


FORECAST_FEATURES_SQL = f"""
WITH p AS (SELECT * FROM dispatch_price WHERE SETTLEMENTDATE IS NOT NULL AND INTERVENTION = 0 AND REGIONID IN {_TARGETS}),
d AS (SELECT * FROM dispatch_region_sum WHERE SETTLEMENTDATE IS NOT NULL AND INTERVENTION = 0 AND REGIONID IN {_TARGETS}),
t AS (SELECT * FROM {_latest_sql("p", "RRP")} JOIN {_latest_sql("d", "TOTALDEMAND")} USING (SETTLEMENTDATE, REGIONID)
      WHERE RRP IS NOT NULL AND TOTALDEMAND IS NOT NULL)
SELECT t.*, {_features_sql("p", "x.RRP", "rrp")}, {_features_sql("d", "x.TOTALDEMAND", "demand")} FROM t"""
