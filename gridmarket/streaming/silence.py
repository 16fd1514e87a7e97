"""Alarms for units whose live telemetry stops, and all-clears when they return.

What is kept of a unit are its runs: stretches of stamps that are never further
apart than the allowed silence. Between two runs lies an alarm that was cleared,
and after the last run there is an open one once other units are far enough
ahead. A late row can only join runs or add one, so it moves, splits or removes
an alarm whenever it comes, and repeated rows change nothing.

The runs form a small keyed store that each micro-batch is merged into, so the
state survives restarts and a batch that is replayed leaves it as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmarket.functions.time import plus_minutes
from gridmarket.session import work_dir
from gridmarket.sources.store import merge_batch, read_store
from gridmarket.streaming.jobs import table_stream

SILENCE_MINUTES = 30
RUNS = T.StructType([
    T.StructField("DUID", T.StringType()),
    T.StructField("first_seen", T.TimestampNTZType()),
    T.StructField("last_seen", T.TimestampNTZType()),
])
ALARM_COLUMNS = ["DUID", "last_seen", "alarm_at", "cleared_at"]


def join_runs(runs: DataFrame, silence: int) -> DataFrame:
    """Join the runs of each unit that are at most ``silence`` minutes apart or overlap."""
    before = Window.partitionBy("DUID").orderBy("first_seen", "last_seen")
    reached = F.max("last_seen").over(before.rowsBetween(Window.unboundedPreceding, -1))
    is_new = F.when(F.col("first_seen") <= plus_minutes(reached, silence), 0).otherwise(1)
    return (runs.withColumn("_new", is_new).withColumn("_run", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("DUID", "_run").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).drop("_run"))


def telemetry_runs(rows: DataFrame, silence: int) -> DataFrame:
    """The runs of each unit in telemetry rows.

    Each unit's distinct stamps of a day come together (288 at most on the
    five-minute grid) and give a few runs; only these are joined over days.
    """
    days = rows.groupBy("DUID", F.to_date("SETTLEMENTDATE").alias("_day")).agg(F.sort_array(F.collect_set("SETTLEMENTDATE")).alias("_stamps"))
    starts = F.filter("_stamps", lambda t, i: F.coalesce(t > plus_minutes(F.get("_stamps", i - 1), silence), F.lit(True)))
    ends = F.filter("_stamps", lambda t, i: F.coalesce(F.get("_stamps", i + 1) > plus_minutes(t, silence), F.lit(True)))
    runs = days.select("DUID", F.inline(F.arrays_zip(starts.alias("first_seen"), ends.alias("last_seen"))))
    return join_runs(runs.toDF(*RUNS.fieldNames()), silence).select(*RUNS.fieldNames())


def silent_periods(runs: DataFrame, silence: int) -> DataFrame:
    """One alarm per run that was followed by more than ``silence`` minutes without the unit.

    The last run of a unit has an alarm if any unit's latest stamp is that much later.
    """
    latest = runs.agg(F.max("last_seen").alias("_latest"))  # one row
    back = F.lead("first_seen").over(Window.partitionBy("DUID").orderBy("first_seen"))
    alarm_at = plus_minutes("last_seen", silence)
    return (runs.withColumn("cleared_at", back).crossJoin(F.broadcast(latest)).withColumn("alarm_at", alarm_at)
            .where(F.col("cleared_at").isNotNull() | (F.col("_latest") > F.col("alarm_at"))).select(*ALARM_COLUMNS))


def run_silent_units(spark: SparkSession, root: str, out_dir: str, silence: int = SILENCE_MINUTES) -> DataFrame:
    """Drain the telemetry that has landed and return the alarms as they now stand.

    Each micro-batch also leaves all current alarms in ``alarms/batch=N``;
    :func:`alarm_changes` tells what a batch raised, cleared, moved or withdrew.
    """
    store = f"{out_dir}/runs"

    def update(batch: DataFrame, batch_id: int) -> None:
        merge_batch(telemetry_runs(batch, silence), store, lambda runs: join_runs(runs, silence), None, RUNS)
        alarms = silent_periods(read_store(spark, store, RUNS, partitioned=False), silence)
        alarms.write.mode("overwrite").parquet(f"{out_dir}/alarms/batch={batch_id}")

    query = (table_stream(spark, root, "unit_scada").writeStream.foreachBatch(update)
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return silent_periods(read_store(spark, store, RUNS, partitioned=False), silence)


def alarm_changes(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """What a micro-batch changed: alarms ``raised``, ``cleared`` (or cleared at another time) and ``withdrawn``."""
    after = spark.read.parquet(f"{out_dir}/alarms/batch={batch_id}")
    before = spark.read.parquet(f"{out_dir}/alarms/batch={batch_id - 1}") if batch_id else after.limit(0)
    old = before.select("DUID", "last_seen", F.col("alarm_at").alias("_old"), F.col("cleared_at").alias("_cleared"))
    change = (F.when(F.col("_old").isNull(), "raised").when(F.col("alarm_at").isNull(), "withdrawn")
              .when(~F.col("cleared_at").eqNullSafe(F.col("_cleared")), "cleared"))
    return (after.join(old, ["DUID", "last_seen"], "full").withColumn("change", change).where("change IS NOT NULL")
            .select("DUID", "last_seen", F.coalesce("alarm_at", "_old").alias("alarm_at"), "cleared_at", "change"))


def stream_silent_units(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return run_silent_units(spark, root, out_dir or work_dir(spark, "stream_silent_units"))


# -------------------------------------------------- reference SQL (DuckDB)

STREAM_SILENT_UNITS_SQL = """
WITH s AS (SELECT DISTINCT DUID, SETTLEMENTDATE FROM unit_scada),
n AS (SELECT DUID, SETTLEMENTDATE AS last_seen, lead(SETTLEMENTDATE) OVER (PARTITION BY DUID ORDER BY SETTLEMENTDATE) AS cleared_at,
             max(SETTLEMENTDATE) OVER () AS latest FROM s)
SELECT DUID, last_seen, last_seen + INTERVAL 30 MINUTE AS alarm_at, cleared_at FROM n
WHERE coalesce(cleared_at, latest) > last_seen + INTERVAL 30 MINUTE"""
