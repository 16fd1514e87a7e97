"""Quantiles from stored sketches: ranks within one percent for every period, and days that are added later."""

import os

import pytest
from pyspark.sql import functions as F

from gridmarket.plans import price_summaries as ps
from gridmarket.sources.tables import read_table
from tests.oracle import duckdb_rows

VALUES = """WITH v AS (SELECT REGIONID, CAST(SETTLEMENTDATE - INTERVAL 5 MINUTE AS DATE) AS day, RRP FROM dispatch_price
    WHERE SETTLEMENTDATE IS NOT NULL AND REGIONID IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1') AND INTERVENTION = 0 AND RRP IS NOT NULL)
SELECT REGIONID, period, CAST(date_trunc(period, day) AS DATE)::VARCHAR AS start, list(RRP) AS prices
FROM v, (SELECT unnest(['day', 'month', 'year']) AS period) GROUP BY 1, 2, 3"""


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_ranks(spark, request, data):
    root = request.getfixturevalue(data)
    prices = {(r.REGIONID, r.period, r.start): r.prices for r in duckdb_rows(root, VALUES).itertuples()}
    got = ps.price_quantile_store(spark, root).collect()
    assert len(got) == 5 * len(prices)
    for r in got:
        own = prices[r.REGIONID, r.period, str(r.period_start)]
        assert r.n_values == len(own) and r.rrp in own
        assert (own < r.rrp).sum() <= (r.p + 0.01) * len(own) and (own <= r.rrp).sum() >= (r.p - 0.01) * len(own)


def test_a_new_day_leaves_the_other_summaries(spark, sf001, scratch):
    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(store) for f in names if f.endswith(".parquet")}

    store = os.path.join(scratch, "store")
    prices = read_table(spark, sf001, "dispatch_price").withColumn("_day", F.to_date(F.expr("SETTLEMENTDATE - INTERVAL 5 MINUTES")))
    last = prices.agg(F.max("_day")).first()[0]
    ps.store_daily_summaries(prices.where(F.col("_day") < last), store)
    before, n = files(), ps.stored_quantiles(spark, store).count()
    for _ in range(2):
        ps.store_daily_summaries(prices.where(F.col("_day") == last), store)
        assert before.items() <= files().items() and any(str(last) in f for f in files())
    assert ps.stored_quantiles(spark, store).count() > n
    assert ps.stored_quantiles(spark, store).groupBy("REGIONID", "period", "period_start", "p").count().where("count > 1").isEmpty()
