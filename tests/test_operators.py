"""Operators against brute-force Python on small rows built here, odd rows included."""

import contextlib
import datetime as dt
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from gridmarket.operators.joins import attach_registry_version
from gridmarket.operators.quantiles import exact_percentiles
from gridmarket.operators.runs import dense_index, label_runs
from gridmarket.operators.versions import latest_per_key
from gridmarket.operators.windows import trailing_window
from gridmarket.plans import units as u

T0 = dt.datetime(2024, 3, 30, 22, 0)


def stamps(n, step=5, start=T0):
    return [start + dt.timedelta(minutes=step * i) for i in range(n)]


def test_label_runs_across_days_matches_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for key in ["A", "B", "C"]:
        for t in stamps(1500):
            if rng.random() < 0.7 or key == "C":
                rows.append((key, t))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    got = {(r.k, r.t): r.run_start for r in label_runs(df, ["k"], "t", 5).collect()}
    expected = {}
    for key in ["A", "B", "C"]:
        ts = sorted(t for k, t in rows if k == key)
        start = None
        for i, t in enumerate(ts):
            if i == 0 or t - ts[i - 1] != dt.timedelta(minutes=5):
                start = t
            expected[(key, t)] = start
    assert got == expected
    # key C is one run of more than five days
    assert len({v for (k, _), v in got.items() if k == "C"}) == 1


def test_trailing_window_across_days_matches_brute_force(spark):
    rng = random.Random(9)
    rows = [(k, t, float(rng.randint(-50, 300))) for k in ["A", "B"] for t in stamps(900) if rng.random() < 0.8]
    rows.append(("A", T0 + dt.timedelta(minutes=7, seconds=30), 1.0))  # off the 5-minute grid
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")
    out = trailing_window(df, ["k"], "t", 60, {"m": F.avg("v"), "n": F.count("v")}).collect()
    assert len(out) == len(rows)
    for r in out:
        window = [v for k, t, v in rows if k == r.k and r.t - dt.timedelta(minutes=60) < t <= r.t]
        assert r.n == len(window)
        assert r.m == pytest.approx(sum(window) / len(window))


def test_dense_index_is_time_order(spark):
    ts = stamps(2000, step=7)
    df = spark.createDataFrame([(t,) for t in ts + ts[:10]], "t timestamp_ntz")
    got = sorted((r.idx, r.t) for r in dense_index(df, "t").collect())
    assert got == list(enumerate(sorted(ts)))


def test_latest_per_key_ties_and_nulls(spark):
    rows = [("k", dt.datetime(2024, 1, 1), "f1", 1.0), ("k", dt.datetime(2024, 1, 2), "f1", None),
            ("k", dt.datetime(2024, 1, 2), "f1", 3.0), ("k", dt.datetime(2024, 1, 2), "f0", 9.0),
            ("j", dt.datetime(2024, 1, 1), "f1", None), ("j", dt.datetime(2024, 1, 1), "f1", None)]
    df = spark.createDataFrame(rows, "key string, lc timestamp_ntz, sf string, v double")
    got = {r.key: (r.lc, r.sf, r.v, r.n) for r in latest_per_key(df, ["key"], ["lc", "sf", "v"], count_as="n").collect()}
    assert got == {"k": (dt.datetime(2024, 1, 2), "f1", 3.0, 4), "j": (dt.datetime(2024, 1, 1), "f1", None, 2)}


def test_exact_percentiles_match_numpy(spark):
    import numpy as np
    rng = random.Random(3)
    rows = [(g, float(rng.choice([rng.uniform(-100, 100), 5.0]))) for g in "ab" for _ in range(rng.randint(1, 300))]
    rows.append(("c", 7.0))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.05, 0.5, 0.95, 1.0]
    got = {(r.g, r.p): r.q for r in exact_percentiles(df, ["g"], "v", probs, "q").collect()}
    for g in "abc":
        vals = np.array([v for k, v in rows if k == g])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_registry_join_salted_path_equals_broadcast(spark, how):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    readings = u.readings(spark, root)
    registry = u.registry(spark, root)
    attrs = ["REGIONID", "FUELTYPE"]
    broadcast = attach_registry_version(readings, registry, attrs, how=how).toPandas()
    salted = attach_registry_version(readings, registry, attrs, how=how, max_rows=0).toPandas()
    keys = ["SETTLEMENTDATE", "DUID"]
    a = broadcast.sort_values(keys).reset_index(drop=True)
    b = salted.sort_values(keys).reset_index(drop=True)
    assert a.equals(b) and len(a) > 0


def test_hot_key_with_a_third_of_rows(spark):
    # made-up telemetry: one unit holds a third of all rows, re-sent with revisions
    rows = []
    for i, t in enumerate(stamps(600)):
        rows.append((t, f"U{i % 40}", float(i), t, "file_a"))
        for copy in range(3):
            rows.append((t, "HOT", float(copy), t + dt.timedelta(minutes=copy), f"file_{copy}"))
    df = spark.createDataFrame(rows, "SETTLEMENTDATE timestamp_ntz, DUID string, SCADAVALUE double, "
                                     "LASTCHANGED timestamp_ntz, SOURCE_FILE string")
    got = latest_per_key(df, ["SETTLEMENTDATE", "DUID"], ["LASTCHANGED", "SOURCE_FILE", "SCADAVALUE"], count_as="n")
    hot = got.where(F.col("DUID") == "HOT").collect()
    assert len(hot) == 600 and all(r.SCADAVALUE == 2.0 and r.n == 3 for r in hot)


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [u.fuel_mix_daily, u.unit_outage_episodes, u.unit_ramp_max])
def test_no_python_in_plans(spark, sf001, job):
    plan = formatted_plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from gridmarket.plans import prices
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Australia/Adelaide"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(tuple(r) for r in prices.half_hour_price(spark, sf001).collect()))
            results.append(sorted(tuple(r) for r in u.region_generation_hourly(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[2] and results[1] == results[3]


def test_parse_timestamp_column(spark):
    from gridmarket.functions.report_fields import parse_timestamp_column
    ok = spark.createDataFrame([("2025/01/01 00:05:00",), (None,)], "t string")
    got = [r.t for r in parse_timestamp_column(ok, "t").collect()]
    assert got == [dt.datetime(2025, 1, 1, 0, 5), None]
    already = spark.createDataFrame([(dt.datetime(2025, 1, 1),)], "t timestamp_ntz")
    assert parse_timestamp_column(already, "t").collect()[0].t == dt.datetime(2025, 1, 1)
    for bad in ["2025/01/01 24:00:00", "2025/02/30 10:00:00", "1/1/2025"]:
        df = spark.createDataFrame([(bad,)], "t string")
        with pytest.raises(Exception, match="unparseable timestamp"):
            parse_timestamp_column(df, "t").collect()


def test_time_range_bounds_and_null_safe_join(spark):
    from gridmarket.operators.filters import drop_columns, filter_time_range
    from gridmarket.operators.joins import join_intervals
    rows = [(dt.datetime(2025, 1, 1, 0, m), "NSW1", float(m)) for m in (0, 5, 10)] + [(None, "NSW1", 99.0)]
    df = spark.createDataFrame(rows, "SETTLEMENTDATE timestamp_ntz, REGIONID string, v double")
    def kept(closed):
        out = filter_time_range(df, "2025-01-01 00:00:00", "2025-01-01 00:10:00", closed=closed)
        return sorted(r.v for r in out.collect())
    assert kept("right") == [5.0, 10.0]
    assert kept("left") == [0.0, 5.0]
    assert kept("both") == [0.0, 5.0, 10.0]
    with pytest.raises(ValueError):
        drop_columns(df, ["NOPE"])
    other = df.select("SETTLEMENTDATE", "REGIONID", F.col("v").alias("w"))
    plain = join_intervals(df, other).count()
    null_safe = join_intervals(df, other, null_safe=True).count()
    assert (plain, null_safe) == (3, 4)


def test_scan_named_table_on_telemetry(spark, sf001):
    from gridmarket.sources.tables import scan_named_table
    from tests.oracle import assert_matches_sql
    got = scan_named_table(spark, sf001, "unit_scada", "2025-01-01 00:00:00", "2025-01-02 00:00:00",
                           ["DUID", "SETTLEMENTDATE", "SCADAVALUE"], {"DUID": ["XQVPP1", "HPAAWF1"]})
    assert got.columns == ["DUID", "SETTLEMENTDATE", "SCADAVALUE"]
    assert_matches_sql(got, sf001, """SELECT DUID, SETTLEMENTDATE, SCADAVALUE FROM unit_scada
        WHERE SETTLEMENTDATE > TIMESTAMP '2025-01-01 00:00:00' AND SETTLEMENTDATE <= TIMESTAMP '2025-01-02 00:00:00'
          AND DUID IN ('XQVPP1', 'HPAAWF1')""")
    with pytest.raises(ValueError):
        scan_named_table(spark, sf001, "dispatch_unit", "2025-01-01", "2025-01-02", ["DUID"])


def test_registry_join_leaves_readings_in_place(spark):
    at = stamps(3)
    readings = spark.createDataFrame([(t, d, 1.0) for t in at for d in ("A", "B")], "SETTLEMENTDATE timestamp_ntz, DUID string, v double")
    start = at[0] - dt.timedelta(days=1)
    registry = spark.createDataFrame([("A", start, None, "NSW1"), ("A", at[0], None, "VIC1"), ("B", start, at[0], "SA1")],
                                     "DUID string, START_DATE timestamp_ntz, END_DATE timestamp_ntz, REGIONID string")
    got = attach_registry_version(readings, registry, ["REGIONID"])
    assert sorted((r.SETTLEMENTDATE, r.DUID, r.REGIONID) for r in got.collect()) == [
        (at[0], "A", "NSW1"), (at[0], "B", "SA1"), (at[1], "A", "VIC1"), (at[2], "A", "VIC1")]
    assert "hashpartitioning(SETTLEMENTDATE" not in formatted_plan(got)
