"""What storage could earn on the regional prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.config import INTERVAL_MINUTES
from gridmarket.functions.time import minus_minutes
from gridmarket.plans.quality import latest_series
from gridmarket.sources.tables import read_table


def best_revenue(prices: Column, step_mwh: float, steps: int, efficiency: float) -> Column:
    """The most that a store of ``steps`` equal steps can earn on an array of prices, starting empty.

    At each price it takes in one step, gives out one or rests. The best result
    so far is kept for every level of the store.
    """
    def after(best: Column, price: Column) -> Column:
        def at(level: Column) -> Column:
            bought = F.when(level > 0, F.get(best, level - 1) - price * step_mwh)
            sold = F.get(best, level + 1) + price * (step_mwh * efficiency)
            return F.greatest(F.get(best, level), bought, sold)
        return F.transform(F.sequence(F.lit(0), F.lit(steps)), at)

    empty = F.array(F.lit(0.0), *[F.lit(None).cast("double")] * steps)
    return F.aggregate(prices, empty, after, F.array_max)


def battery_arbitrage_daily(spark: SparkSession, root: str, power_mw: float = 1.0, capacity_mwh: float = 2.0,
                            efficiency: float = 0.85) -> DataFrame:
    """The highest possible revenue of a battery per region and day, if all prices were known ahead.

    The capacity counts in whole steps of what the battery takes in during one
    interval. A day holds at most one price per interval, so its array is small.
    """
    step = power_mw * INTERVAL_MINUTES / 60
    prices = latest_series(read_table(spark, root, "dispatch_price"), "RRP").where(F.col("RRP").isNotNull())
    days = prices.groupBy("REGIONID", F.to_date(minus_minutes("SETTLEMENTDATE", INTERVAL_MINUTES)).alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("SETTLEMENTDATE", "RRP"))).alias("prices"))
    return days.select("REGIONID", "day", best_revenue(F.col("prices.RRP"), step, int(capacity_mwh / step + 1e-9), efficiency)
                       .alias("best_revenue"), F.size("prices").cast("long").alias("n_prices"))
