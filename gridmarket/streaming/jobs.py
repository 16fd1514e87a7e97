"""Structured Streaming jobs over appended market rows and landed report files.

Sources are the tables' Parquet folders read as file streams: new files that
land are new rows. Every job writes through a checkpoint folder, so a restart
resumes after the last committed micro-batch. Sinks are either exactly-once
file sinks or ``foreachBatch`` functions whose writes are idempotent
(upserts into keyed stores, partition overwrites), so a micro-batch replayed
after a failure changes nothing.

Each ``run_*`` function drains what has landed (``availableNow``) and
returns the job's result table; on a cluster the same query can run with a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmarket.config import SPIKE_THRESHOLD, TARGET_REGIONS
from gridmarket.functions.time import epoch_micros, time_bucket
from gridmarket.operators.joins import attach_registry_version
from gridmarket.plans.stores import SCADA_STORE, merge_scada
from gridmarket.plans.units import hourly_region_energy
from gridmarket.session import work_dir
from gridmarket.sources.ingest import ingest_new_reports, read_manifest
from gridmarket.sources.schemas import TABLES
from gridmarket.sources.store import merge_batch, read_store, touched_days
from gridmarket.sources.tables import read_table

JOINED_SCHEMA = "SETTLEMENTDATE timestamp_ntz, REGIONID string, RRP double, TOTALDEMAND double"


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's landed Parquet files as a stream of appended rows."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A brace glob matches the table whether it is one file or a folder of files.
    return reader.parquet(f"{root.rstrip('/')}/{{{name}.parquet}}")


def _normal_target(df: DataFrame) -> DataFrame:
    return df.where(F.col("SETTLEMENTDATE").isNotNull() & F.col("REGIONID").isin(*TARGET_REGIONS)
                    & (F.col("INTERVENTION") == 0))


def _event_time(df: DataFrame, max_delay: str) -> DataFrame:
    """Add a watermarked event time derived from the zone-less stamp.

    Watermarks need a zoned timestamp; the stamp's microseconds from the
    zone-less epoch give one without involving the session time zone.
    """
    return df.withColumn("_event", F.timestamp_micros(epoch_micros(F.col("SETTLEMENTDATE")))) \
        .withWatermark("_event", max_delay)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------- price-demand join

def run_price_demand_join(spark: SparkSession, root: str, out_dir: str, max_delay: str | None = None) -> DataFrame:
    """Join live price and demand rows on (interval, region) as either side arrives.

    A stream-stream inner join keeps both sides in state and emits each pair
    once, however late its second row lands; the file sink commits each
    micro-batch exactly once. Exactness for any lateness means the state
    grows with the regional tables. Given ``max_delay`` (for example
    ``"2 days"``), both sides get a watermark on the interval stamp, which is
    part of the join key, so state older than the delay is dropped, and so
    are rows arriving later than that.
    """
    p = _normal_target(table_stream(spark, root, "dispatch_price")).select("SETTLEMENTDATE", "REGIONID", "RRP")
    d = _normal_target(table_stream(spark, root, "dispatch_region_sum")) \
        .select("SETTLEMENTDATE", "REGIONID", "TOTALDEMAND")
    keys = ["SETTLEMENTDATE", "REGIONID"]
    if max_delay:
        p, d = _event_time(p, max_delay), _event_time(d, max_delay)
        keys.append("_event")
    joined = p.join(d, keys).select("SETTLEMENTDATE", "REGIONID", "RRP", "TOTALDEMAND")
    q = (joined.writeStream.format("parquet").outputMode("append")
         .option("path", f"{out_dir}/pairs").option("checkpointLocation", f"{out_dir}/_checkpoint")
         .trigger(availableNow=True).start())
    _drain(q)
    return spark.read.schema(JOINED_SCHEMA).parquet(f"{out_dir}/pairs")


def stream_price_demand_join(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return run_price_demand_join(spark, root, out_dir or work_dir(spark, "stream_price_demand_join"))


# ---------------------------------------------------------- price alerts

ALERT_STORE = T.StructType([
    T.StructField("SETTLEMENTDATE", T.TimestampNTZType()),
    T.StructField("REGIONID", T.StringType()),
    T.StructField("max_rrp", T.DoubleType()),
    T.StructField("n_alert_rows", T.LongType()),
])


def _reduce_alerts(df: DataFrame) -> DataFrame:
    # Updates carry running totals, so the one with more rows is the newer.
    best = F.max(F.struct("n_alert_rows", "max_rrp")).alias("_b")
    return df.groupBy("SETTLEMENTDATE", "REGIONID").agg(best).select(
        "SETTLEMENTDATE", "REGIONID", F.col("_b.max_rrp").alias("max_rrp"),
        F.col("_b.n_alert_rows").alias("n_alert_rows"))


def run_price_alerts(spark: SparkSession, root: str, out_dir: str, threshold: float = SPIKE_THRESHOLD,
                     max_delay: str | None = None) -> DataFrame:
    """Raise one alert per (interval, region) when a live price reaches ``threshold``.

    Two queries share the source: deduplication by key emits each alert once
    (its state survives restarts), and a running aggregation keeps the
    per-key maximum and count current in a keyed store. With ``max_delay``
    the state of both is bounded by a watermark on the interval stamp;
    without it every alerted key is remembered.
    """
    rows = _normal_target(table_stream(spark, root, "dispatch_price")).where(F.col("RRP") >= F.lit(float(threshold)))
    keyed = _event_time(rows, max_delay) if max_delay else rows
    dedupe_keys = ["SETTLEMENTDATE", "REGIONID"] + (["_event"] if max_delay else [])
    alerts = keyed.dropDuplicates(dedupe_keys).select(
        "SETTLEMENTDATE", "REGIONID", F.col("RRP").alias("first_rrp"), "LASTCHANGED", "SOURCE_FILE")
    q1 = (alerts.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/alerts")
          .option("checkpointLocation", f"{out_dir}/_checkpoint_alerts").trigger(availableNow=True).start())
    summary = keyed.groupBy(*dedupe_keys).agg(
        F.max("RRP").alias("max_rrp"), F.count(F.lit(1)).alias("n_alert_rows")) \
        .select("SETTLEMENTDATE", "REGIONID", "max_rrp", "n_alert_rows")

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        merge_batch(batch, f"{out_dir}/summary", _reduce_alerts,
                    "SETTLEMENTDATE", ALERT_STORE)

    q2 = (summary.writeStream.outputMode("update").foreachBatch(upsert)
          .option("checkpointLocation", f"{out_dir}/_checkpoint_summary").trigger(availableNow=True).start())
    _drain(q1)
    _drain(q2)
    return read_store(spark, f"{out_dir}/summary", ALERT_STORE)


def stream_price_alerts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return run_price_alerts(spark, root, out_dir or work_dir(spark, "stream_price_alerts"))


# ------------------------------------------------------ unit latest state

UNIT_STATE = T.StructType([
    T.StructField("DUID", T.StringType()),
    T.StructField("SETTLEMENTDATE", T.TimestampNTZType()),
    T.StructField("LASTCHANGED", T.TimestampNTZType()),
    T.StructField("SOURCE_FILE", T.StringType()),
    T.StructField("SCADAVALUE", T.DoubleType()),
])


def _reduce_unit_state(df: DataFrame) -> DataFrame:
    best = F.max(F.struct("SETTLEMENTDATE", "LASTCHANGED", "SOURCE_FILE", "SCADAVALUE")).alias("_b")
    return df.groupBy("DUID").agg(best).select("DUID", *[F.col(f"_b.{c}").alias(c) for c in
                                                        ("SETTLEMENTDATE", "LASTCHANGED", "SOURCE_FILE", "SCADAVALUE")])


def run_unit_latest_state(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Each unit's most recent reading, kept in streaming state keyed by unit.

    The newest reading is the greatest (interval, publication time, file,
    value), so a late row for an older interval never replaces a newer one.
    Updated units are upserted into a small table keyed by unit.
    """
    rows = table_stream(spark, root, "unit_scada")
    latest = _reduce_unit_state(rows)

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        merge_batch(batch, f"{out_dir}/state", _reduce_unit_state, None, UNIT_STATE)

    q = (latest.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    _drain(q)
    return read_store(spark, f"{out_dir}/state", UNIT_STATE, partitioned=False) \
        .select("DUID", "SETTLEMENTDATE", "SCADAVALUE", "LASTCHANGED")


def stream_unit_latest_state(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return run_unit_latest_state(spark, root, out_dir or work_dir(spark, "stream_unit_latest_state"))


# ------------------------------------------------- regional generation

GENERATION_STORE = T.StructType([
    T.StructField("interval_start", T.TimestampNTZType()),
    T.StructField("REGIONID", T.StringType()),
    T.StructField("_batch", T.LongType()),
    T.StructField("energy_mwh", T.DoubleType()),
    T.StructField("n_readings", T.LongType()),
    T.StructField("n_units", T.LongType()),
])


def _reduce_generation(df: DataFrame) -> DataFrame:
    best = F.max(F.struct("_batch", "energy_mwh", "n_readings", "n_units")).alias("_b")
    return df.groupBy("interval_start", "REGIONID").agg(best).select(
        "interval_start", "REGIONID", *[F.col(f"_b.{c}").alias(c) for c in
                                        ("_batch", "energy_mwh", "n_readings", "n_units")])


def run_region_generation(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Hourly regional energy from live telemetry, corrected as late rows and revisions land.

    Each micro-batch is merged into the keyed telemetry store (latest version
    per interval and unit); the hours it touched are then recomputed from the
    store and replace their earlier results. Both writes are idempotent, so a
    replayed micro-batch counts nothing twice.
    """
    registry = read_table(spark, root, "dispatch_unit")
    store = f"{out_dir}/scada_store"

    def update(batch: DataFrame, batch_id: int) -> None:
        merge_scada(batch, store)
        hours = batch.select(time_bucket("SETTLEMENTDATE").alias("_h")).distinct()
        # The last reading of an hour is stamped with the next hour's start, which may lie in the next day.
        ends = F.explode(F.array("_h", F.col("_h") + F.expr("INTERVAL 1 HOUR")))
        # The calendar bounds the number of hours, so they can go to every task and the telemetry stays in place.
        current = read_store(spark, store, SCADA_STORE, days=touched_days(hours.select(ends))) \
            .withColumn("_h", time_bucket("SETTLEMENTDATE")).join(F.broadcast(hours), "_h", "left_semi").drop("_h")
        versioned = attach_registry_version(current.select("SETTLEMENTDATE", "DUID", "SCADAVALUE"), registry,
                                            ["REGIONID"])
        energy = hourly_region_energy(versioned).withColumn("_batch", F.lit(batch_id).cast("bigint"))
        merge_batch(energy, f"{out_dir}/hourly", _reduce_generation,
                    "interval_start", GENERATION_STORE)

    q = (table_stream(spark, root, "unit_scada").writeStream.foreachBatch(update)
         .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    _drain(q)
    return read_store(spark, f"{out_dir}/hourly", GENERATION_STORE).drop("_batch")


def stream_region_generation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return run_region_generation(spark, root, out_dir or work_dir(spark, "stream_region_generation"))


# --------------------------------------------------------- report ingest

def run_report_ingest(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """Ingest report files as they land; a file name already handled is ignored.

    Each micro-batch is one incremental ingest run: its files are checked
    against the manifest, valid ones are loaded with partition overwrite and
    then recorded, so a replayed batch neither repeats nor loses a file.
    """
    def ingest(batch: DataFrame, _batch_id: int) -> None:
        ingest_new_reports(batch, state_dir)

    q = (table_stream(spark, root, "report_lines").writeStream.foreachBatch(ingest)
         .option("checkpointLocation", f"{state_dir}/_checkpoint").trigger(availableNow=True).start())
    _drain(q)
    return read_manifest(spark, state_dir)


def stream_report_ingest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    return run_report_ingest(spark, root, state_dir or work_dir(spark, "stream_report_ingest"))


# -------------------------------------------------- reference SQL (DuckDB)

_NORMAL = "SETTLEMENTDATE IS NOT NULL AND REGIONID IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1') AND INTERVENTION = 0"

STREAM_PRICE_DEMAND_JOIN_SQL = f"""
SELECT SETTLEMENTDATE, REGIONID, RRP, TOTALDEMAND
FROM (SELECT * FROM dispatch_price WHERE {_NORMAL}) p
JOIN (SELECT * FROM dispatch_region_sum WHERE {_NORMAL}) d USING (SETTLEMENTDATE, REGIONID)"""

STREAM_PRICE_ALERTS_SQL = f"""
SELECT SETTLEMENTDATE, REGIONID, max(RRP) AS max_rrp, count(*) AS n_alert_rows FROM dispatch_price
WHERE {_NORMAL} AND RRP >= 300 GROUP BY 1, 2"""

STREAM_UNIT_LATEST_STATE_SQL = """
SELECT DUID, SETTLEMENTDATE, SCADAVALUE, LASTCHANGED FROM unit_scada
QUALIFY row_number() OVER (PARTITION BY DUID ORDER BY SETTLEMENTDATE DESC, LASTCHANGED DESC,
                           SOURCE_FILE DESC, SCADAVALUE DESC NULLS LAST) = 1"""

STREAM_REGION_GENERATION_SQL = """
WITH r AS (SELECT SETTLEMENTDATE, DUID, SCADAVALUE FROM unit_scada
           QUALIFY row_number() OVER (PARTITION BY SETTLEMENTDATE, DUID
                                      ORDER BY LASTCHANGED DESC, SOURCE_FILE DESC, SCADAVALUE DESC NULLS LAST) = 1),
v AS (SELECT r.*, u.REGIONID FROM r JOIN dispatch_unit u ON u.DUID = r.DUID
        AND u.START_DATE <= r.SETTLEMENTDATE - INTERVAL 5 MINUTE
        AND (u.END_DATE IS NULL OR u.END_DATE > r.SETTLEMENTDATE - INTERVAL 5 MINUTE)
      QUALIFY row_number() OVER (PARTITION BY r.SETTLEMENTDATE, r.DUID ORDER BY u.START_DATE DESC) = 1)
SELECT time_bucket(INTERVAL 1 HOUR, SETTLEMENTDATE - INTERVAL 5 MINUTE) AS interval_start, REGIONID,
       coalesce(sum(SCADAVALUE * 5.0 / 60), 0) AS energy_mwh, count(SCADAVALUE) AS n_readings,
       count(DISTINCT DUID) FILTER (WHERE SCADAVALUE IS NOT NULL) AS n_units
FROM v GROUP BY 1, 2"""
