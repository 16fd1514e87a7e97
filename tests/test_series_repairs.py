"""Month ends, long windows, near-constant series and stores whose write is cut off."""

import datetime as dt
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmarket.functions.report_fields import strip_line_end
from gridmarket.operators.windows import trailing_window
from gridmarket.plans.dispatch import energy_by_bucket
from gridmarket.sources.store import merge_batch, read_store

UNITS = T.StructType([T.StructField("DUID", T.StringType()), T.StructField("v", T.LongType())])


def latest(df):
    return df.groupBy("DUID").agg(F.max("v").alias("v"))


def test_a_failed_store_write_keeps_earlier_keys(spark, scratch):
    path = f"{scratch}/units"
    merge_batch(spark.createDataFrame([("A", 1), ("B", 1)], UNITS), path, latest, None, UNITS)
    broken = spark.createDataFrame([("A", 2)], UNITS).withColumn("v", F.raise_error(F.lit("cut off")).cast("long"))
    with pytest.raises(Exception, match="cut off"):
        merge_batch(broken, path, latest, None, UNITS)
    merge_batch(spark.createDataFrame([("A", 2)], UNITS), path, latest, None, UNITS)
    assert {tuple(r) for r in read_store(spark, path, UNITS, partitioned=False).collect()} == {("A", 2), ("B", 1)}


def test_a_failed_write_of_touched_days_keeps_earlier_rows(spark, scratch):
    path, schema = f"{scratch}/readings", T.StructType([T.StructField("t", T.TimestampNTZType()), *UNITS.fields])
    newest = lambda df: df.groupBy("t", "DUID").agg(F.max("v").alias("v"))
    first, second = dt.datetime(2025, 1, 31, 23), dt.datetime(2025, 2, 1)
    merge_batch(spark.createDataFrame([(first, "A", 1), (second, "A", 1), (None, "A", 1)], schema), path, newest, "t", schema)
    late = spark.createDataFrame([(first, "B", 2), (None, "B", 2)], schema)
    with pytest.raises(Exception, match="cut off"):
        merge_batch(late.withColumn("v", F.raise_error(F.lit("cut off")).cast("long")), path, newest, "t", schema)
    assert read_store(spark, path, schema).count() == 3
    merge_batch(late, path, newest, "t", schema)
    rows = {tuple(r) for r in read_store(spark, path, schema).collect()}
    assert rows == {(first, "A", 1), (second, "A", 1), (None, "A", 1), (first, "B", 2), (None, "B", 2)}
    rewritten = {p.name for p in max(Path(path).glob("version=*")).glob("month=*/day=*")}
    assert rewritten == {"day=2025-01-31", "day=__HIVE_DEFAULT_PARTITION__"}


def test_windows_longer_than_a_day(spark):
    start = dt.datetime(2025, 1, 1)
    rows = [("NSW1", start + dt.timedelta(hours=6 * i), float(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")
    got = {r.t: r.s for r in trailing_window(df, ["k"], "t", 2880, {"s": F.sum("v")}).collect()}
    assert got == {t: sum(v for _, u, v in rows if t - dt.timedelta(days=2) < u <= t) for _, t, _ in rows}


def test_energy_buckets_of_any_length(spark):
    rows = [(dt.datetime(2025, 1, 1, 0, 5) + dt.timedelta(minutes=5 * i), "NSW1", 12.0) for i in range(288)]
    df = spark.createDataFrame(rows, "SETTLEMENTDATE timestamp_ntz, REGIONID string, TOTALDEMAND double")
    for minutes, buckets in ((30, 48), (1440, 1)):
        got = [r.energy_mwh for r in energy_by_bucket(df, minutes=minutes).collect()]
        assert np.allclose(got, [288 / buckets]) and len(got) == buckets


def test_one_carriage_return_is_dropped(spark):
    rows = spark.createDataFrame([("a,b\r\r",), ("a\r",), ("a",)], "l string")
    assert [r[0] for r in rows.select(strip_line_end(F.col("l"))).collect()] == ["a,b\r", "a", "a"]
