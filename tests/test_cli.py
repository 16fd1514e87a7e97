"""The command-line runner writes a job's result where asked."""

import os

import pandas as pd

from gridmarket.__main__ import main
from gridmarket.jobs import JOBS


def test_runner_writes_result(spark, sf001, scratch):
    out = os.path.join(scratch, "daily")
    assert main(["daily_price_summary", sf001, "--out", out]) == 0
    written = pd.read_parquet(out)
    assert list(written.columns) == ["REGIONID", "trading_date", "n_rows", "mean_rrp", "min_rrp", "max_rrp"]
    assert len(written) == JOBS["daily_price_summary"](spark, sf001).count()
