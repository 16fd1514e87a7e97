"""Price and demand statistics of the regional series.

Two kinds of input are used:

* price rows / demand rows: every non-intervention row of a target region,
  repeats and revisions included (``normal_target_rows``);
* price series / demand series: the latest published version per interval
  and region (``latest_series``).

Joined statistics never build the m x n pairs of repeated keys: each side is
reduced per key to counts and sums first, and the pair statistics are
products of those, so a key repeated many times costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmarket.config import (INTERVAL_MINUTES, MARKET_PRICE_CAP, MARKET_PRICE_FLOOR, SPIKE_THRESHOLD,
                               TARGET_REGIONS)
from gridmarket.functions.time import ceil_to, interval_energy, plus_minutes, trading_date, trading_month
from gridmarket.operators.filters import normal_target_rows
from gridmarket.operators.quantiles import approx_quantiles, exact_percentiles
from gridmarket.operators.runs import label_runs
from gridmarket.operators.windows import trailing_window
from gridmarket.plans.quality import latest_series
from gridmarket.sources.tables import read_table

KEY = ["SETTLEMENTDATE", "REGIONID"]
PERCENTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
DEMAND_QUANTILES = (0.5, 0.9, 0.99)


def price_rows(spark: SparkSession, root: str) -> DataFrame:
    return normal_target_rows(read_table(spark, root, "dispatch_price"))


def demand_rows(spark: SparkSession, root: str) -> DataFrame:
    return normal_target_rows(read_table(spark, root, "dispatch_region_sum"))


def price_series(spark: SparkSession, root: str) -> DataFrame:
    return latest_series(read_table(spark, root, "dispatch_price"), "RRP")


def demand_series(spark: SparkSession, root: str) -> DataFrame:
    return latest_series(read_table(spark, root, "dispatch_region_sum"), "TOTALDEMAND")


# ---------------------------------------------------------------- transforms

def pair_moments(prices: DataFrame, demand: DataFrame) -> DataFrame:
    """Per key, the sums over all (price, demand) pairs with both values non-null.

    With m non-null prices and n non-null demands at a key there are m x n
    pairs; their sums are products of the per-side sums, so the pairs are
    never built.
    """
    p = prices.where(F.col("RRP").isNotNull()).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_m"), F.sum("RRP").alias("_sp"), F.sum(F.col("RRP") * F.col("RRP")).alias("_spp"),
        F.min("RRP").alias("_p_lo"), F.max("RRP").alias("_p_hi"))
    d = demand.where(F.col("TOTALDEMAND").isNotNull()).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("TOTALDEMAND").alias("_sd"),
        F.sum(F.col("TOTALDEMAND") * F.col("TOTALDEMAND")).alias("_sdd"),
        F.min("TOTALDEMAND").alias("_d_lo"), F.max("TOTALDEMAND").alias("_d_hi"))
    j = p.join(d, KEY)
    return j.select(
        *KEY,
        (F.col("_m") * F.col("_n")).alias("pairs"),
        (F.col("_sp") * F.col("_n")).alias("sum_p"),
        (F.col("_sd") * F.col("_m")).alias("sum_d"),
        (F.col("_spp") * F.col("_n")).alias("sum_pp"),
        (F.col("_sdd") * F.col("_m")).alias("sum_dd"),
        (F.col("_sp") * F.col("_sd")).alias("sum_pd"),
        "_p_lo", "_p_hi", "_d_lo", "_d_hi",
    )


def spike_episodes(prices: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Maximal runs of consecutive 5-minute spike intervals per region."""
    per_interval = prices.where(F.col("RRP").isNotNull()).groupBy(*KEY).agg(F.max("RRP").alias("_max"))
    spikes = per_interval.where(F.col("_max") >= F.lit(float(threshold)))
    labelled = label_runs(spikes, ["REGIONID"], "SETTLEMENTDATE", INTERVAL_MINUTES)
    return labelled.groupBy("REGIONID", F.col("run_start").alias("episode_start")).agg(
        F.max("SETTLEMENTDATE").alias("episode_end"),
        F.count(F.lit(1)).cast("bigint").alias("n_intervals"),
        F.max("_max").alias("max_rrp"),
    )


# ---------------------------------------------------------------------- jobs

def daily_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily count, mean, minimum and maximum of normal prices per region."""
    return price_rows(spark, root).groupBy("REGIONID", trading_date("SETTLEMENTDATE").alias("trading_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("RRP").alias("mean_rrp"),
        F.min("RRP").alias("min_rrp"), F.max("RRP").alias("max_rrp"))


def demand_weighted_price(spark: SparkSession, root: str) -> DataFrame:
    """Daily demand-weighted and plain mean price per region over joined pairs."""
    m = pair_moments(price_rows(spark, root), demand_rows(spark, root))
    agg = m.groupBy("REGIONID", trading_date("SETTLEMENTDATE").alias("trading_date")).agg(
        F.sum("pairs").alias("n_pairs"), F.sum("sum_pd").alias("_spd"), F.sum("sum_d").alias("_sd"),
        F.sum("sum_p").alias("_sp"))
    return agg.select(
        "REGIONID", "trading_date", F.col("n_pairs").cast("bigint"),
        F.when(F.col("_sd") != 0, F.col("_spd") / F.col("_sd")).alias("demand_weighted_rrp"),
        (F.col("_sp") / F.col("n_pairs")).alias("mean_rrp"))


def _centred(rows: DataFrame, value: str) -> DataFrame:
    """Values less their region's monthly mean, so that sums of squares don't cancel out."""
    rows = rows.withColumn("_month", trading_month("SETTLEMENTDATE"))
    means = rows.groupBy("REGIONID", "_month").agg(F.avg(value).alias("_mean"))
    return rows.join(means, ["REGIONID", "_month"]).withColumn(value, F.col(value) - F.col("_mean")).drop("_month", "_mean")


def price_demand_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly Pearson correlation of price and demand per region over joined pairs."""
    m = pair_moments(_centred(price_rows(spark, root), "RRP"), _centred(demand_rows(spark, root), "TOTALDEMAND"))
    agg = m.groupBy("REGIONID", trading_month("SETTLEMENTDATE").alias("month")).agg(
        F.sum("pairs").alias("n"), F.sum("sum_p").alias("sp"), F.sum("sum_d").alias("sd"),
        F.sum("sum_pp").alias("spp"), F.sum("sum_dd").alias("sdd"), F.sum("sum_pd").alias("spd"),
        F.min("_p_lo").alias("p_lo"), F.max("_p_hi").alias("p_hi"),
        F.min("_d_lo").alias("d_lo"), F.max("_d_hi").alias("d_hi"))
    n = F.col("n")
    cov = F.col("spd") - F.col("sp") * F.col("sd") / n
    vp = F.col("spp") - F.col("sp") * F.col("sp") / n
    vd = F.col("sdd") - F.col("sd") * F.col("sd") / n
    constant = (F.col("p_lo") == F.col("p_hi")) | (F.col("d_lo") == F.col("d_hi"))
    r = F.when((n >= 2) & ~constant & (vp > 0) & (vd > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(vp * vd))))
    return agg.select("REGIONID", "month", n.cast("bigint").alias("n_pairs"), r.alias("pearson_r"))


def price_spike_episodes(spark: SparkSession, root: str, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Runs of consecutive high-price intervals per region."""
    return spike_episodes(price_rows(spark, root), threshold) \
        .select("REGIONID", "episode_start", "episode_end", "n_intervals", "max_rrp")


def negative_price_share(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of normal price rows below zero per region."""
    rows = price_rows(spark, root).where(F.col("RRP").isNotNull())
    agg = rows.groupBy("REGIONID", trading_month("SETTLEMENTDATE").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("RRP") < 0, F.lit(1))).alias("n_negative"))
    return agg.withColumn("negative_share", F.col("n_negative") / F.col("n_rows"))


def top_price_intervals(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k highest-priced normal rows per region.

    ``row_number() <= k`` lets Spark keep only the top k of each region in
    every map task before the shuffle, so the shuffle moves at most
    k x regions x tasks rows.
    """
    rows = price_rows(spark, root).where(F.col("RRP").isNotNull())
    w = Window.partitionBy("REGIONID").orderBy(F.desc("RRP"), F.asc("SETTLEMENTDATE"), F.asc("LASTCHANGED"),
                                               F.asc("SOURCE_FILE"))
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("REGIONID", F.col("rank").cast("int"), "SETTLEMENTDATE", "RRP")


def price_percentiles(spark: SparkSession, root: str, probs: Sequence[float] = PERCENTILES) -> DataFrame:
    """Exact interpolated price percentiles per region (price duration curve points)."""
    return exact_percentiles(price_rows(spark, root), ["REGIONID"], "RRP", probs, "rrp")


def price_quantiles_approx(spark: SparkSession, root: str, probs: Sequence[float] = PERCENTILES) -> DataFrame:
    """Approximate price quantiles per region in one bounded-memory pass."""
    return approx_quantiles(price_rows(spark, root), ["REGIONID"], "RRP", probs, "rrp")


def demand_quantiles_approx(spark: SparkSession, root: str, probs: Sequence[float] = DEMAND_QUANTILES) -> DataFrame:
    """Approximate demand median and upper quantiles per region."""
    return approx_quantiles(demand_rows(spark, root), ["REGIONID"], "TOTALDEMAND", probs, "total_demand")


def half_hour_price(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-minute mean price per region from the 5-minute prices of each half hour."""
    rows = price_rows(spark, root).where(F.col("RRP").isNotNull())
    return rows.groupBy("REGIONID", ceil_to("SETTLEMENTDATE", 30).alias("period_end")).agg(
        F.avg("RRP").alias("trading_rrp"), F.count(F.lit(1)).alias("n_rows"))


def region_price_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per interval, the spread between the highest and lowest regional price."""
    rows = price_rows(spark, root).where(F.col("RRP").isNotNull())
    agg = rows.groupBy("SETTLEMENTDATE").agg(
        *[F.max(F.when(F.col("REGIONID") == r, F.lit(1))).alias(f"_{i}") for i, r in enumerate(TARGET_REGIONS)],
        F.min("RRP").alias("min_rrp"), F.max("RRP").alias("max_rrp"))
    n_regions = sum(F.coalesce(F.col(f"_{i}"), F.lit(0)) for i in range(len(TARGET_REGIONS)))
    return agg.select("SETTLEMENTDATE", n_regions.cast("int").alias("n_regions"), "min_rrp", "max_rrp",
                      (F.col("max_rrp") - F.col("min_rrp")).alias("spread"))


def price_by_region_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per interval with each region's latest price side by side."""
    rows = price_rows(spark, root).where(F.col("RRP").isNotNull())
    regions = sorted(TARGET_REGIONS)
    agg = rows.groupBy("SETTLEMENTDATE").agg(
        *[F.max(F.when(F.col("REGIONID") == r, F.struct("LASTCHANGED", "RRP"))).alias(r) for r in regions])
    return agg.select("SETTLEMENTDATE", *[F.col(f"{r}.RRP").alias(r) for r in regions])


def rolling_price_mean(spark: SparkSession, root: str, minutes: int = 60) -> DataFrame:
    """Trailing one-hour mean of the latest price per region and interval."""
    series = price_series(spark, root).where(F.col("RRP").isNotNull())
    out = trailing_window(series, ["REGIONID"], "SETTLEMENTDATE", minutes,
                          {"rolling_mean_rrp": F.avg("RRP"), "n_in_window": F.count("RRP")})
    return out.select("SETTLEMENTDATE", "REGIONID", "RRP", "rolling_mean_rrp",
                      F.col("n_in_window").cast("int"))


def price_demand_changes(spark: SparkSession, root: str) -> DataFrame:
    """Interval-to-interval change of the latest price and demand per region.

    The previous point is looked up by an equi-join on the stamp shifted by
    one interval, so no window has to hold a region's whole series.
    """
    p = price_series(spark, root)
    d = demand_series(spark, root)
    both = p.join(d, KEY)
    prev_p = p.select(plus_minutes("SETTLEMENTDATE", INTERVAL_MINUTES).alias("SETTLEMENTDATE"), "REGIONID",
                      F.col("RRP").alias("_prev_rrp"))
    prev_d = d.select(plus_minutes("SETTLEMENTDATE", INTERVAL_MINUTES).alias("SETTLEMENTDATE"), "REGIONID",
                      F.col("TOTALDEMAND").alias("_prev_td"))
    out = both.join(prev_p, KEY, "left").join(prev_d, KEY, "left")
    return out.select(*KEY, "RRP", "TOTALDEMAND",
                      (F.col("RRP") - F.col("_prev_rrp")).alias("d_rrp"),
                      (F.col("TOTALDEMAND") - F.col("_prev_td")).alias("d_demand"))


def peak_demand_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily peak and minimum demand per region and when they first occurred."""
    rows = demand_rows(spark, root).where(F.col("TOTALDEMAND").isNotNull())
    agg = rows.groupBy("REGIONID", trading_date("SETTLEMENTDATE").alias("trading_date")).agg(
        F.min(F.struct((-F.col("TOTALDEMAND")).alias("neg"), F.col("SETTLEMENTDATE").alias("t"))).alias("_pk"),
        F.min(F.struct(F.col("TOTALDEMAND").alias("v"), F.col("SETTLEMENTDATE").alias("t"))).alias("_mn"))
    return agg.select("REGIONID", "trading_date", (-F.col("_pk.neg")).alias("peak_mw"),
                      F.col("_pk.t").alias("peak_at"), F.col("_mn.v").alias("min_mw"), F.col("_mn.t").alias("min_at"))


def regional_market_value(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy and its value at the regional price, from the latest versions."""
    pts = price_series(spark, root).join(demand_series(spark, root), KEY) \
        .where(F.col("RRP").isNotNull() & F.col("TOTALDEMAND").isNotNull())
    energy = interval_energy("TOTALDEMAND")
    return pts.groupBy("REGIONID", trading_date("SETTLEMENTDATE").alias("trading_date")).agg(
        F.count(F.lit(1)).alias("n_intervals"), F.sum(energy).alias("energy_mwh"),
        F.sum(energy * F.col("RRP")).alias("value"))


def price_volatility_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily spread of normal prices per region: standard deviation and interquartile range.

    Price rows as in ``daily_price_summary`` (repeats and revisions count);
    only non-null prices count. The quartiles are exact and interpolated,
    computed per (region, day) group, which holds at most a day of rows.
    """
    rows = price_rows(spark, root).where(F.col("RRP").isNotNull()) \
        .withColumn("trading_date", trading_date("SETTLEMENTDATE"))
    keys = ["REGIONID", "trading_date"]
    stats = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.stddev_samp("RRP").alias("stddev_rrp"))
    q = exact_percentiles(rows, keys, "RRP", (0.25, 0.75), "_q")
    iqr = q.groupBy(*keys).agg((F.max(F.when(F.col("p") == 0.75, F.col("_q")))
                                - F.max(F.when(F.col("p") == 0.25, F.col("_q")))).alias("iqr_rrp"))
    return stats.join(iqr, keys).select("REGIONID", "trading_date", "n_rows", "stddev_rrp", "iqr_rrp")


def interconnector_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy exported and imported by each region from its net interchange.

    Uses the latest normal version of each interval's regional summary;
    NETINTERCHANGE is MW with exports positive. Nulls add nothing.
    """
    rows = read_table(spark, root, "dispatch_region_sum")
    series = latest_series(rows, "NETINTERCHANGE")
    ni = F.col("NETINTERCHANGE")
    return series.groupBy("REGIONID", trading_date("SETTLEMENTDATE").alias("trading_date")).agg(
        F.sum(interval_energy(F.greatest(ni, F.lit(0.0)))).alias("export_mwh"),
        F.sum(interval_energy(F.greatest(-ni, F.lit(0.0)))).alias("import_mwh"),
        F.sum(interval_energy(ni)).alias("net_export_mwh"),
        F.count(ni).alias("n_intervals"))


def price_limit_episodes(spark: SparkSession, root: str, floor: float = MARKET_PRICE_FLOOR,
                         cap: float = MARKET_PRICE_CAP) -> DataFrame:
    """Runs of consecutive intervals in which a region's price sat at the market floor or cap.

    Price rows as in ``price_spike_episodes``. An interval is at the floor
    when its lowest non-null price is at or below ``floor`` and at the cap
    when its highest is at or above ``cap``; runs of each kind are labelled
    separately, with the same day-blocked run labelling as spike episodes.
    """
    per_interval = price_rows(spark, root).where(F.col("RRP").isNotNull()).groupBy(*KEY).agg(
        F.min("RRP").alias("_lo"), F.max("RRP").alias("_hi"))
    at_limit = per_interval.select(*KEY, F.explode(F.array(
        F.when(F.col("_lo") <= F.lit(float(floor)), F.lit("floor")),
        F.when(F.col("_hi") >= F.lit(float(cap)), F.lit("cap")))).alias("kind")).where(F.col("kind").isNotNull())
    labelled = label_runs(at_limit, ["REGIONID", "kind"], "SETTLEMENTDATE", INTERVAL_MINUTES)
    return labelled.groupBy("REGIONID", "kind", F.col("run_start").alias("episode_start")).agg(
        F.max("SETTLEMENTDATE").alias("episode_end"), F.count(F.lit(1)).cast("bigint").alias("n_intervals"))


# -------------------------------------------------- reference SQL (DuckDB)

_P = """(SELECT * FROM dispatch_price WHERE SETTLEMENTDATE IS NOT NULL
         AND REGIONID IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1') AND INTERVENTION = 0)"""
_D = """(SELECT * FROM dispatch_region_sum WHERE SETTLEMENTDATE IS NOT NULL
         AND REGIONID IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1') AND INTERVENTION = 0)"""
_DATE = "CAST(SETTLEMENTDATE - INTERVAL 5 MINUTE AS DATE)"
_MONTH = "CAST(date_trunc('month', SETTLEMENTDATE - INTERVAL 5 MINUTE) AS DATE)"


def _series_sql(table: str, measure: str) -> str:
    return f"""(SELECT SETTLEMENTDATE, REGIONID, {measure} FROM (
  SELECT *, row_number() OVER (PARTITION BY SETTLEMENTDATE, REGIONID
                               ORDER BY LASTCHANGED DESC, SOURCE_FILE DESC, {measure} DESC NULLS LAST) AS rn
  FROM {table} WHERE SETTLEMENTDATE IS NOT NULL AND INTERVENTION = 0
    AND REGIONID IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1')) WHERE rn = 1)"""


_PS = _series_sql("dispatch_price", "RRP")
_DS = _series_sql("dispatch_region_sum", "TOTALDEMAND")

DAILY_PRICE_SUMMARY_SQL = f"""
SELECT REGIONID, {_DATE} AS trading_date, count(*) AS n_rows, avg(RRP) AS mean_rrp, min(RRP) AS min_rrp,
       max(RRP) AS max_rrp
FROM {_P} GROUP BY 1, 2"""

DEMAND_WEIGHTED_PRICE_SQL = f"""
SELECT REGIONID, {_DATE} AS trading_date, count(*) AS n_pairs,
       CASE WHEN sum(TOTALDEMAND) <> 0 THEN sum(RRP * TOTALDEMAND) / sum(TOTALDEMAND) END AS demand_weighted_rrp,
       avg(RRP) AS mean_rrp
FROM {_P} p JOIN {_D} d USING (SETTLEMENTDATE, REGIONID)
WHERE RRP IS NOT NULL AND TOTALDEMAND IS NOT NULL GROUP BY 1, 2"""

PRICE_DEMAND_CORRELATION_SQL = f"""
SELECT REGIONID, {_MONTH} AS month, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(RRP) > 0 AND var_pop(TOTALDEMAND) > 0 THEN corr(RRP, TOTALDEMAND) END
         AS pearson_r
FROM {_P} p JOIN {_D} d USING (SETTLEMENTDATE, REGIONID)
WHERE RRP IS NOT NULL AND TOTALDEMAND IS NOT NULL GROUP BY 1, 2"""

PRICE_SPIKE_EPISODES_SQL = f"""
WITH s AS (SELECT REGIONID, SETTLEMENTDATE, max(RRP) AS mx FROM {_P} WHERE RRP IS NOT NULL
           GROUP BY 1, 2 HAVING max(RRP) >= 300),
f AS (SELECT *, CASE WHEN lag(SETTLEMENTDATE) OVER (PARTITION BY REGIONID ORDER BY SETTLEMENTDATE)
                          = SETTLEMENTDATE - INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS st FROM s),
g AS (SELECT *, sum(st) OVER (PARTITION BY REGIONID ORDER BY SETTLEMENTDATE) AS grp FROM f)
SELECT REGIONID, min(SETTLEMENTDATE) AS episode_start, max(SETTLEMENTDATE) AS episode_end,
       count(*) AS n_intervals, max(mx) AS max_rrp
FROM g GROUP BY REGIONID, grp"""

NEGATIVE_PRICE_SHARE_SQL = f"""
SELECT REGIONID, {_MONTH} AS month, count(*) AS n_rows, count(*) FILTER (WHERE RRP < 0) AS n_negative,
       count(*) FILTER (WHERE RRP < 0) / count(*) AS negative_share
FROM {_P} WHERE RRP IS NOT NULL GROUP BY 1, 2"""

TOP_PRICE_INTERVALS_SQL = f"""
SELECT REGIONID, CAST(rank AS INTEGER) AS rank, SETTLEMENTDATE, RRP FROM (
  SELECT *, row_number() OVER (PARTITION BY REGIONID
                               ORDER BY RRP DESC, SETTLEMENTDATE, LASTCHANGED, SOURCE_FILE) AS rank
  FROM {_P} WHERE RRP IS NOT NULL) WHERE rank <= 10"""

PRICE_PERCENTILES_SQL = f"""
WITH q AS (SELECT REGIONID, quantile_cont(RRP, [0.05, 0.25, 0.5, 0.75, 0.95]) AS v
           FROM {_P} WHERE RRP IS NOT NULL GROUP BY 1)
SELECT REGIONID, CAST([0.05, 0.25, 0.5, 0.75, 0.95][i] AS DOUBLE) AS p, v[i] AS rrp
FROM q, range(1, 6) t(i)"""

HALF_HOUR_PRICE_SQL = f"""
SELECT REGIONID,
       CASE WHEN SETTLEMENTDATE = time_bucket(INTERVAL 30 MINUTE, SETTLEMENTDATE) THEN SETTLEMENTDATE
            ELSE time_bucket(INTERVAL 30 MINUTE, SETTLEMENTDATE) + INTERVAL 30 MINUTE END AS period_end,
       avg(RRP) AS trading_rrp, count(*) AS n_rows
FROM {_P} WHERE RRP IS NOT NULL GROUP BY 1, 2"""

REGION_PRICE_SPREAD_SQL = f"""
SELECT SETTLEMENTDATE, CAST(count(DISTINCT REGIONID) AS INTEGER) AS n_regions, min(RRP) AS min_rrp,
       max(RRP) AS max_rrp, max(RRP) - min(RRP) AS spread
FROM {_P} WHERE RRP IS NOT NULL GROUP BY 1"""

PRICE_BY_REGION_WIDE_SQL = f"""
WITH l AS (SELECT SETTLEMENTDATE, REGIONID, RRP FROM (
  SELECT *, row_number() OVER (PARTITION BY SETTLEMENTDATE, REGIONID ORDER BY LASTCHANGED DESC, RRP DESC) AS rn
  FROM {_P} WHERE RRP IS NOT NULL) WHERE rn = 1)
SELECT SETTLEMENTDATE,
       max(RRP) FILTER (WHERE REGIONID = 'NSW1') AS NSW1, max(RRP) FILTER (WHERE REGIONID = 'QLD1') AS QLD1,
       max(RRP) FILTER (WHERE REGIONID = 'SA1') AS SA1, max(RRP) FILTER (WHERE REGIONID = 'TAS1') AS TAS1,
       max(RRP) FILTER (WHERE REGIONID = 'VIC1') AS VIC1
FROM l GROUP BY 1"""

ROLLING_PRICE_MEAN_SQL = f"""
WITH s AS (SELECT * FROM {_PS} WHERE RRP IS NOT NULL)
SELECT a.SETTLEMENTDATE, a.REGIONID, a.RRP, avg(b.RRP) AS rolling_mean_rrp, CAST(count(b.RRP) AS INTEGER) AS n_in_window
FROM s a JOIN s b ON a.REGIONID = b.REGIONID AND b.SETTLEMENTDATE <= a.SETTLEMENTDATE
  AND b.SETTLEMENTDATE > a.SETTLEMENTDATE - INTERVAL 60 MINUTE
GROUP BY 1, 2, 3"""

PRICE_DEMAND_CHANGES_SQL = f"""
WITH p AS {_PS}, d AS {_DS}
SELECT SETTLEMENTDATE, REGIONID, p.RRP, d.TOTALDEMAND, p.RRP - pp.RRP AS d_rrp, d.TOTALDEMAND - pd.TOTALDEMAND AS d_demand
FROM p JOIN d USING (SETTLEMENTDATE, REGIONID)
LEFT JOIN p pp ON pp.REGIONID = p.REGIONID AND pp.SETTLEMENTDATE = p.SETTLEMENTDATE - INTERVAL 5 MINUTE
LEFT JOIN d pd ON pd.REGIONID = p.REGIONID AND pd.SETTLEMENTDATE = p.SETTLEMENTDATE - INTERVAL 5 MINUTE"""

PEAK_DEMAND_DAILY_SQL = f"""
SELECT REGIONID, {_DATE} AS trading_date, max(TOTALDEMAND) AS peak_mw,
       arg_min(SETTLEMENTDATE, (-TOTALDEMAND, SETTLEMENTDATE)) AS peak_at,
       min(TOTALDEMAND) AS min_mw, arg_min(SETTLEMENTDATE, (TOTALDEMAND, SETTLEMENTDATE)) AS min_at
FROM {_D} WHERE TOTALDEMAND IS NOT NULL GROUP BY 1, 2"""

REGIONAL_MARKET_VALUE_SQL = f"""
SELECT REGIONID, {_DATE} AS trading_date, count(*) AS n_intervals, sum(TOTALDEMAND * 5.0 / 60) AS energy_mwh,
       sum(TOTALDEMAND * 5.0 / 60 * RRP) AS value
FROM {_PS} p JOIN {_DS} d USING (SETTLEMENTDATE, REGIONID)
WHERE RRP IS NOT NULL AND TOTALDEMAND IS NOT NULL GROUP BY 1, 2"""

PRICE_VOLATILITY_DAILY_SQL = f"""
SELECT REGIONID, {_DATE} AS trading_date, count(*) AS n_rows, stddev_samp(RRP) AS stddev_rrp,
       quantile_cont(RRP, 0.75) - quantile_cont(RRP, 0.25) AS iqr_rrp
FROM {_P} WHERE RRP IS NOT NULL GROUP BY 1, 2"""

INTERCONNECTOR_FLOW_DAILY_SQL = f"""
SELECT REGIONID, {_DATE} AS trading_date, sum(greatest(NETINTERCHANGE, 0) * 5.0 / 60) AS export_mwh,
       sum(greatest(-NETINTERCHANGE, 0) * 5.0 / 60) AS import_mwh, sum(NETINTERCHANGE * 5.0 / 60) AS net_export_mwh,
       count(NETINTERCHANGE) AS n_intervals
FROM (SELECT SETTLEMENTDATE, REGIONID, NETINTERCHANGE FROM (
  SELECT *, row_number() OVER (PARTITION BY SETTLEMENTDATE, REGIONID
                               ORDER BY LASTCHANGED DESC, SOURCE_FILE DESC, NETINTERCHANGE DESC NULLS LAST) AS rn
  FROM dispatch_region_sum WHERE SETTLEMENTDATE IS NOT NULL AND INTERVENTION = 0
    AND REGIONID IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1')) WHERE rn = 1) GROUP BY 1, 2"""

PRICE_LIMIT_EPISODES_SQL = f"""
WITH i AS (SELECT REGIONID, SETTLEMENTDATE, min(RRP) AS lo, max(RRP) AS hi FROM {_P} WHERE RRP IS NOT NULL
           GROUP BY 1, 2),
k AS (SELECT REGIONID, SETTLEMENTDATE, 'floor' AS kind FROM i WHERE lo <= -1000
      UNION ALL SELECT REGIONID, SETTLEMENTDATE, 'cap' FROM i WHERE hi >= 17500),
f AS (SELECT *, CASE WHEN lag(SETTLEMENTDATE) OVER (PARTITION BY REGIONID, kind ORDER BY SETTLEMENTDATE)
                          = SETTLEMENTDATE - INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS st FROM k),
g AS (SELECT *, sum(st) OVER (PARTITION BY REGIONID, kind ORDER BY SETTLEMENTDATE) AS grp FROM f)
SELECT REGIONID, kind, min(SETTLEMENTDATE) AS episode_start, max(SETTLEMENTDATE) AS episode_end,
       count(*) AS n_intervals
FROM g GROUP BY REGIONID, kind, grp"""
