"""Streaming jobs: rows land in two drops with a restart between; the result equals the batch answer."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridmarket.plans import reports as r
from gridmarket.plans import units as u
from gridmarket.streaming import jobs as s
from tests.oracle import assert_matches_sql, assert_same_rows

TABLES = ["dispatch_price", "dispatch_region_sum", "dispatch_unit", "unit_scada", "report_lines"]


def land(src: str, dst: str, part: int, of: int = 2) -> None:
    """Copy the ``part``-th of ``of`` slices of every table into folder tables under ``dst``."""
    os.makedirs(dst, exist_ok=True)
    for name in TABLES:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        if name == "dispatch_unit":
            if part == 0:
                pq.write_table(table, os.path.join(dst, f"{name}.parquet"))
            continue
        if name == "report_lines":
            files = table.column("SOURCE_FILE").to_pylist()
            keep = set(sorted(set(files))[part::of])
            chunk = table.filter(pa.array([f in keep for f in files]))
        else:
            chunk = table.take(pa.array(range(part, table.num_rows, of)))
        folder = os.path.join(dst, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        pq.write_table(chunk, os.path.join(folder, f"part-{part}.parquet"))


@pytest.fixture()
def landed(odd, scratch):
    root = os.path.join(scratch, "landing")
    return odd, root


def run_twice(job, src, root, out):
    land(src, root, 0)
    job(out)
    land(src, root, 1)
    return job(out)


def test_price_demand_join(spark, landed, scratch):
    src, root = landed
    out = os.path.join(scratch, "out")
    got = run_twice(lambda o: s.run_price_demand_join(spark, root, o), src, root, out)
    sql = """SELECT SETTLEMENTDATE, REGIONID, RRP, TOTALDEMAND
             FROM (SELECT * FROM dispatch_price WHERE SETTLEMENTDATE IS NOT NULL
                   AND REGIONID IN ('NSW1','QLD1','VIC1','SA1','TAS1') AND INTERVENTION = 0) p
             JOIN (SELECT * FROM dispatch_region_sum WHERE SETTLEMENTDATE IS NOT NULL
                   AND REGIONID IN ('NSW1','QLD1','VIC1','SA1','TAS1') AND INTERVENTION = 0) d
             USING (SETTLEMENTDATE, REGIONID)"""
    assert_matches_sql(got, src, sql)


def test_price_alerts(spark, landed, scratch):
    src, root = landed
    out = os.path.join(scratch, "out")
    got = run_twice(lambda o: s.run_price_alerts(spark, root, o), src, root, out)
    sql = """SELECT SETTLEMENTDATE, REGIONID, max(RRP) AS max_rrp, count(*) AS n_alert_rows FROM dispatch_price
             WHERE SETTLEMENTDATE IS NOT NULL AND REGIONID IN ('NSW1','QLD1','VIC1','SA1','TAS1')
               AND INTERVENTION = 0 AND RRP >= 300 GROUP BY 1, 2"""
    assert_matches_sql(got, src, sql)
    alerts = spark.read.parquet(os.path.join(out, "alerts")).toPandas()
    assert not alerts.duplicated(["SETTLEMENTDATE", "REGIONID"]).any()
    assert len(alerts) == got.count()


def test_unit_latest_state(spark, landed, scratch):
    src, root = landed
    out = os.path.join(scratch, "out")
    got = run_twice(lambda o: s.run_unit_latest_state(spark, root, o), src, root, out)
    sql = """SELECT DUID, SETTLEMENTDATE, SCADAVALUE, LASTCHANGED FROM unit_scada
             QUALIFY row_number() OVER (PARTITION BY DUID ORDER BY SETTLEMENTDATE DESC, LASTCHANGED DESC,
                                        SOURCE_FILE DESC, SCADAVALUE DESC NULLS LAST) = 1"""
    assert_matches_sql(got, src, sql)


def test_region_generation(spark, landed, scratch):
    src, root = landed
    out = os.path.join(scratch, "out")
    got = run_twice(lambda o: s.run_region_generation(spark, root, o), src, root, out)
    expected = u.hourly_region_energy(u.versioned_readings(spark, src, ["REGIONID"]))
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_report_ingest(spark, landed, scratch):
    src, root = landed
    out = os.path.join(scratch, "out")
    got = run_twice(lambda o: s.run_report_ingest(spark, root, o), src, root, out)
    once = r.report_ingest(spark, src, out_dir=os.path.join(scratch, "once"))
    assert_same_rows(got.toPandas(), once.toPandas())


def test_bounded_state_options_keep_rows_within_the_delay(spark, landed, scratch):
    src, root = landed
    land(src, root, 0)
    land(src, root, 1)
    exact = s.run_price_demand_join(spark, root, os.path.join(scratch, "a")).count()
    bounded = s.run_price_demand_join(spark, root, os.path.join(scratch, "b"), max_delay="3650 days").count()
    assert exact == bounded > 0
    alerts = s.run_price_alerts(spark, root, os.path.join(scratch, "c"), max_delay="3650 days")
    assert alerts.count() == s.run_price_alerts(spark, root, os.path.join(scratch, "d")).count()
