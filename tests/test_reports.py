"""Report-file jobs against a plain-Python reading of the same lines."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridmarket.functions.report_fields import first_fields, split_fields
from gridmarket.plans import reports as r
from tests import report_plain_reader as plain
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    lines = pd.read_parquet(os.path.join(root, "report_lines.parquet"))
    return root, plain.read(lines)


def test_file_audit(spark, case):
    root, (audit, _, _, _) = case
    assert_same_rows(r.report_file_audit(spark, root).toPandas(), audit)


@pytest.mark.parametrize("name, job", [
    ("price", r.report_price_rows), ("region_sum", r.report_region_sum_rows),
    ("unit_scada", r.report_unit_scada_rows), ("recovery_split", r.report_recovery_split_rows)])
def test_typed_rows(spark, case, name, job):
    root, (_, rows, _, _) = case
    assert_same_rows(job(spark, root).toPandas(), rows[name])


def test_bad_records(spark, case, scratch):
    root, (_, _, bad, _) = case
    assert_same_rows(r.report_bad_records(spark, root, out_dir=os.path.join(scratch, "q")).toPandas(), bad)


def test_layouts(spark, case):
    root, (_, _, _, layouts) = case
    assert_same_rows(r.report_layouts(spark, root).toPandas(), layouts)


def test_export_from_reports(spark, case, scratch):
    root, (_, rows, _, _) = case
    got = r.report_price_demand_export(spark, root, out_path=os.path.join(scratch, "x.csv")).toPandas()
    lo, hi = pd.Timestamp("2025-01-01 00:00:00"), pd.Timestamp("2025-01-07 00:00:00")
    targets = ["NSW1", "QLD1", "VIC1", "SA1", "TAS1"]

    def keep(df):
        t = pd.to_datetime(df.SETTLEMENTDATE)
        return df[(t > lo) & (t <= hi) & df.REGIONID.isin(targets) & (df.INTERVENTION == 0)]

    p = keep(rows["price"])[["SETTLEMENTDATE", "REGIONID", "RRP"]]
    d = keep(rows["region_sum"])[["SETTLEMENTDATE", "REGIONID", "TOTALDEMAND"]]
    expected = p.merge(d, on=["SETTLEMENTDATE", "REGIONID"])
    expected["SETTLEMENTDATE"] = pd.to_datetime(expected.SETTLEMENTDATE)
    assert_same_rows(got, expected)


@pytest.mark.parametrize("broadcast, most_shuffles", [("10MB", 1), ("-1", 5)])
def test_typed_rows_scan_the_lines_once(spark, sf001, broadcast, most_shuffles):
    """With broadcasts, only repeated lines need a shuffle; without them, layouts and verdicts add one for each side."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = r.report_price_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert plan.count("report_lines.parquet") == 1
    assert plan.count("Exchange hashpartitioning") <= most_shuffles


def test_fields_of_odd_lines(spark):
    # Made-up lines: quoted commas and quotes, empty fields, an unclosed quote, short lines.
    lines = {
        'D,A,"B,1",2,,"x ""y"", z",': ["D", "A", "B,1", "2", "", 'x "y", z', ""],
        ',a,\r': ["", "a", ""], "": [""], '"D"': ["D"], 'a,b"c,d': ["a", 'b"c', "d"], '"",""': ["", ""],
        "D,A,B": ["D", "A", "B"], 'D,"A",B,2\r': ["D", "A", "B", "2"]}
    line = F.col("line")
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(
        "line", split_fields(line).alias("fields"), first_fields(line, 4).alias("first")).collect()
    assert {x.line: x.fields for x in got} == lines
    assert {x.line: x["first"] for x in got} == {x: f[:4] if len(f) >= 4 else None for x, f in lines.items()}
