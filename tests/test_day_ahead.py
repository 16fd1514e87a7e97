"""Day-ahead forecasts: accuracy over several days, storage by issue time, and no look-ahead."""

import os

import pandas as pd
import pytest
from gridmarket.plans.series import day_ahead_forecast_run
from gridmarket.sources.tables import read_table


def test_a_rerun_replaces_its_own_issue_time_only(spark, sf001, scratch):
    first, second = "2024-01-01 00:00:00", "2025-01-01 12:03:00"
    a = day_ahead_forecast_run(spark, sf001, first, scratch).toPandas()
    b = day_ahead_forecast_run(spark, sf001, second, scratch).toPandas()
    again = day_ahead_forecast_run(spark, sf001, first, scratch).toPandas()
    key = ["SETTLEMENTDATE", "REGIONID"]
    pd.testing.assert_frame_equal(a.sort_values(key, ignore_index=True), again.sort_values(key, ignore_index=True))
    assert b.SETTLEMENTDATE.min() == pd.Timestamp("2025-01-01 12:05:00") and b.notna().all().all()
    assert spark.read.parquet(scratch).groupBy("issued_at").count().toPandas()["count"].tolist() == [1440, 1440]
