"""Price quantiles of any period from one small stored summary per region and day.

A summary is a mergeable quantile sketch (KLL) of the day's prices with their
exact number. Months and years are answered by merging the sketches of their
days, so prices are read once, on the day they come in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.functions.time import trading_date
from gridmarket.operators.filters import normal_target_rows
from gridmarket.plans.prices import PERCENTILES
from gridmarket.session import work_dir
from gridmarket.sources.tables import read_table

SUMMARIES = "REGIONID string, n_values bigint, sketch binary, day date"
#: Size parameter of the sketches; the rank error stays under 0.5 % of the values however many days are merged.
SKETCH_K = 1024


def store_daily_summaries(prices: DataFrame, store_dir: str) -> None:
    """Summarise the days in ``prices`` and put them into the store; other days stay as they are.

    ``prices`` must hold all rows of its days: a day that is stored already is replaced,
    so a rerun changes nothing.
    """
    counting = normal_target_rows(prices).where("RRP IS NOT NULL")
    daily = counting.groupBy("REGIONID", trading_date("SETTLEMENTDATE").alias("day")).agg(
        F.count("*").alias("n_values"), F.kll_sketch_agg_double("RRP", SKETCH_K).alias("sketch"))
    (daily.select("REGIONID", "n_values", "sketch", "day").repartition("day").write.partitionBy("day")
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(store_dir))


def stored_quantiles(spark: SparkSession, store_dir: str, probs: Sequence[float] = PERCENTILES) -> DataFrame:
    """Price quantiles per region for each day, month and year in the store."""
    days = spark.read.schema(SUMMARIES).parquet(store_dir)
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start")) for name, start in
                        (("day", F.col("day")), ("month", F.trunc("day", "month")), ("year", F.trunc("day", "year")))])
    merged = (days.select("REGIONID", "n_values", "sketch", F.inline(periods)).groupBy("REGIONID", "period", "period_start")
              .agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch")))
    answers = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.kll_sketch_get_quantile_double("sketch", F.lit(float(p))).alias("rrp")) for p in probs])
    return (merged.select("REGIONID", "period", "period_start", "n_values", F.inline(answers))
            .select("REGIONID", "period", "period_start", "p", "n_values", "rrp"))


def price_quantile_store(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Store the daily summaries of all prices and answer the quantiles of days, months and years from them."""
    path = store_dir or work_dir(spark, "price_quantile_store")
    store_daily_summaries(read_table(spark, root, "dispatch_price"), path)
    return stored_quantiles(spark, path)
