"""Flows between regions and storage revenue against plain calculations."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmarket.config import TARGET_REGIONS
from gridmarket.plans import flows
from gridmarket.plans.arbitrage import battery_arbitrage_daily, best_revenue
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_metering_check_matches_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(flows.interconnector_metering_check(spark, root), root, flows.INTERCONNECTOR_METERING_CHECK_SQL)


def test_origins_follow_the_flows_round_a_loop():
    demand, flow = np.array([[10.0, 20, 30], [1, 1, 1]]), np.zeros((2, 3, 3))
    flow[0, 0, 1], flow[0, 1, 2], flow[0, 2, 0] = 4, 6, 3
    flow[1, 0, 1] = 5  # the second region would generate less than nothing
    got = flows.origin_shares(demand, flow)
    mix = np.eye(3)
    for _ in range(200):  # pass the mixes along the flows until they settle
        supply = demand[0] + flow[0].sum(1)
        mix = (np.diag(supply - flow[0].sum(0)) + flow[0].T @ mix) / supply[:, None]
    assert np.allclose(got[0], mix) and np.allclose(got[0].sum(1), 1) and np.isnan(got[1]).all()


def test_supply_origins_are_whole(spark, sf001):
    got = flows.region_supply_origin(spark, sf001).toPandas()
    assert len(got) > 0 and len(got) == 25 * got.SETTLEMENTDATE.nunique() and set(got.REGIONID) == set(TARGET_REGIONS)
    assert np.allclose(got.groupby(["SETTLEMENTDATE", "REGIONID"]).share.sum(), 1) and got.share.min() > -1e-9


def test_best_revenue_equals_trying_everything(spark):
    days = [[50.0, -20.0, 80.0, 80.0, 10.0, 300.0, -5.0], [5.0, 4.0, 3.0], [-1.0, -1.0, -1.0, -1.0], [10.0]]

    def tried(prices):
        best = 0.0
        for moves in itertools.product((-1, 0, 1), repeat=len(prices)):
            if all(0 <= level <= 2 for level in np.cumsum(moves)):
                best = max(best, sum(-p * 0.5 if m > 0 else p * 0.4 if m < 0 else 0 for m, p in zip(moves, prices)))
        return best

    got = spark.createDataFrame([(d,) for d in days], "prices array<double>").select(
        "prices", best_revenue(F.col("prices"), 0.5, 2, 0.8).alias("best")).collect()
    assert {tuple(r.prices): pytest.approx(r.best) for r in got} == {tuple(d): tried(d) for d in days}


def test_every_day_with_a_price_has_a_revenue(spark, sf001):
    got = battery_arbitrage_daily(spark, sf001).toPandas()
    assert len(got) > 0 and got.best_revenue.min() >= 0 and got.n_prices.between(1, 288).all()
    assert not got.duplicated(["REGIONID", "day"]).any()
