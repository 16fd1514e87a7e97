"""Silence alarms on telemetry that lands in several files, late rows and a restart included."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from gridmarket.streaming import silence
from tests.oracle import assert_matches_sql

NOON = dt.datetime(2025, 1, 1, 12)


def land(folder, part, readings):
    """Write one landed file of invented readings, given as unit and minutes after noon."""
    stamps = [NOON + dt.timedelta(minutes=m) for _, m in readings]
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table({"SETTLEMENTDATE": pa.array(stamps, pa.timestamp("us")), "DUID": [u for u, _ in readings],
                             "SCADAVALUE": pa.array([None] * len(stamps), pa.float64()), "LASTCHANGED": pa.array(stamps, pa.timestamp("us")),
                             "SOURCE_FILE": [part] * len(stamps)}), os.path.join(folder, f"{part}.parquet"))


def minutes(stamp):
    return None if stamp is None else int((stamp - NOON).total_seconds() / 60)


def alarms(table):
    return {(r.DUID, minutes(r.last_seen), minutes(r.alarm_at), minutes(r.cleared_at)) for r in table.collect()}


def test_alarms_follow_late_rows_and_restarts(spark, scratch):
    folder, out = os.path.join(scratch, "unit_scada.parquet"), os.path.join(scratch, "out")
    land(folder, "a", [("A", 0), ("A", 5), ("A", 5), ("B", 0), ("B", 30), ("B", 60)])
    assert alarms(silence.run_silent_units(spark, scratch, out)) == {("A", 5, 35, None)}
    land(folder, "b", [("A", 100), ("B", 90), ("B", 1500)])
    assert alarms(silence.run_silent_units(spark, scratch, out)) == {("A", 5, 35, 100), ("A", 100, 130, None), ("B", 90, 120, 1500)}
    land(folder, "c", [("A", 50), ("B", 115), ("A", 50)])  # late rows split one alarm and move another
    assert alarms(silence.run_silent_units(spark, scratch, out)) == {
        ("A", 5, 35, 50), ("A", 50, 80, 100), ("A", 100, 130, None), ("B", 115, 145, 1500)}
    changes = {(r.DUID, minutes(r.last_seen), r.change) for r in silence.alarm_changes(spark, out, 2).collect()}
    assert changes == {("A", 5, "cleared"), ("A", 50, "raised"), ("B", 90, "withdrawn"), ("B", 115, "raised")}


def test_job_matches_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_matches_sql(silence.stream_silent_units(spark, root), root, silence.STREAM_SILENT_UNITS_SQL)
