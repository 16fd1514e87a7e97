import contextlib
import io
import os

import pandas as pd
import pytest

from gridmarket.plans import dispatch as d
from tests.oracle import assert_matches_sql, duckdb_rows


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (d.dispatch_prices, d.DISPATCH_PRICES_SQL),
    (d.dispatch_demand, d.DISPATCH_DEMAND_SQL),
    (d.record_count, d.RECORD_COUNT_SQL),
    (d.network_energy_hourly, d.NETWORK_ENERGY_HOURLY_SQL),
    (d.scan_table_job, d.SCAN_TABLE_SQL),
    (d.unmatched_price_demand, d.UNMATCHED_PRICE_DEMAND_SQL),
])
def test_matches_sql(spark, root_name, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    assert_matches_sql(job(spark, root), root, sql)


def test_export_writes_one_sorted_csv(spark, sf001, scratch):
    path = os.path.join(scratch, "out.csv")
    rows = d.price_demand_export(spark, sf001, out_path=path)
    assert os.path.isfile(path)
    text = open(path).read().splitlines()
    assert text[0] == "SETTLEMENTDATE,REGIONID,RRP,TOTALDEMAND"
    expected = duckdb_rows(sf001, d.PRICE_DEMAND_EXPORT_SQL)
    assert len(text) - 1 == len(expected) == rows.count()
    written = pd.read_csv(path, keep_default_na=True)
    keys = list(zip(written.SETTLEMENTDATE, written.REGIONID))
    assert keys == sorted(keys)
    assert written.SETTLEMENTDATE.str.match(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$").all()
    # a second export replaces the first
    d.price_demand_export(spark, sf001, out_path=path)
    assert len(open(path).read().splitlines()) == len(text)


def test_export_empty_window_writes_header(spark, sf001, scratch):
    path = os.path.join(scratch, "empty.csv")
    rows = d.price_demand_export(spark, sf001, out_path=path, start="1990-01-01 00:00:00",
                                 end="1990-01-02 00:00:00")
    assert rows.count() == 0
    assert open(path).read() == "SETTLEMENTDATE,REGIONID,RRP,TOTALDEMAND\n"


def test_scan_table_rejects_unknown_column(spark, sf001):
    with pytest.raises(ValueError, match="NOPE"):
        d.scan_table_job(spark, sf001, columns=["SETTLEMENTDATE", "NOPE"])


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_push_into_scan(spark, sf001):
    plan = formatted_plan(d.dispatch_prices(spark, sf001))
    assert "PushedFilters" in plan and "EqualTo(INTERVENTION,0)" in plan
    assert "ReadSchema: struct<SETTLEMENTDATE:timestamp_ntz,REGIONID:string,INTERVENTION:int,RRP:double>" in plan
