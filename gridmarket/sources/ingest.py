"""Ingest landed report files into typed, month-partitioned tables.

Each typed table is Parquet partitioned by ``month`` (first day of the month
of its time column) and ``SOURCE_FILE``. Loading writes with dynamic partition
overwrite, so a rerun replaces exactly the partitions of the files it loads and
loading a file twice keeps one copy of its rows. Refused files load nothing.

Incremental ingest keeps a manifest of handled files under the state folder.
A run loads only files missing from the manifest and appends their statuses
after the typed tables are committed; a run stopped before that append
leaves its files unhandled, and the next run overwrites their partitions.
Readers see typed rows only of files the manifest lists, so a half-written
file never becomes visible.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.functions.time import month_start
from gridmarket.operators.joins import lookup_join
from gridmarket.sources.reports import REPORT_TABLES, ReportBatch, typed_table_schema
from gridmarket.sources.store import path_exists

MANIFEST = "_manifest"


def table_dir(state_dir: str, name: str) -> str:
    return f"{state_dir.rstrip('/')}/{name}"


def write_typed_tables(batch: ReportBatch, out_dir: str) -> None:
    """Write the typed rows of the batch's valid files, replacing only their partitions."""
    for name, t in REPORT_TABLES.items():
        rows = batch.table_rows(name).withColumn("month", month_start(F.col(t.time_column)))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month", "SOURCE_FILE").parquet(table_dir(out_dir, name)))


def ingest_reports(lines: DataFrame, out_dir: str) -> DataFrame:
    """Validate and load every landed file; return one status row per file.

    The statuses replace the manifest under ``out_dir``, so the typed tables
    read through :func:`read_ingested_table` show exactly the loaded files.
    """
    spark = lines.sparkSession
    batch = ReportBatch(lines)
    write_typed_tables(batch, out_dir)
    _manifest_entries(batch).write.mode("overwrite").parquet(table_dir(out_dir, MANIFEST))
    return read_manifest(spark, out_dir)


def _manifest_entries(batch: ReportBatch) -> DataFrame:
    return batch.status.withColumn("run_id", F.lit(uuid.uuid4().hex)).withColumn("run_seq", F.lit(time.time_ns()))


def read_manifest(spark: SparkSession, state_dir: str) -> DataFrame:
    """Handled files with their status; the latest entry per file wins."""
    path = table_dir(state_dir, MANIFEST)
    schema = "SOURCE_FILE string, status string, reason string, rows_loaded bigint, run_id string, run_seq bigint"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).drop("run_id", "run_seq")
    m = spark.read.schema(schema).parquet(path)
    latest = m.groupBy("SOURCE_FILE").agg(F.max(F.struct("run_seq", "status", "reason", "rows_loaded")).alias("_m"))
    return latest.select("SOURCE_FILE", F.col("_m.status").alias("status"), F.col("_m.reason").alias("reason"),
                         F.col("_m.rows_loaded").alias("rows_loaded"))


def ingest_new_reports(lines: DataFrame, state_dir: str, stop_before_commit: bool = False) -> DataFrame:
    """One incremental run: load landed files not yet handled, then record them.

    ``lines`` holds every file landed so far. ``stop_before_commit`` ends the
    run after the typed tables are written and before the manifest records
    the files, as a stop at the worst moment would.
    """
    spark = lines.sparkSession
    batch = ReportBatch(new_report_lines(lines, read_manifest(spark, state_dir)))
    write_typed_tables(batch, state_dir)
    if not stop_before_commit:
        _manifest_entries(batch).write.mode("append").parquet(table_dir(state_dir, MANIFEST))
    return read_manifest(spark, state_dir)


def new_report_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """The lines of files that the manifest does not list.

    The new files are found from the column of file names alone. The least and
    the greatest of their names then limit what is read of the lines
    themselves: names start with the kind of report and its time, so the new
    files of a store sorted by name lie together.
    """
    handled, name = manifest.select(F.col("SOURCE_FILE").alias("_done")), F.col("SOURCE_FILE")
    unlisted = lambda rows: lookup_join(rows, handled, ["SOURCE_FILE"], ["_done"], how="left_anti", size_check="adaptive")
    least, greatest = unlisted(lines.select("SOURCE_FILE")).agg(F.min(name), F.max(name)).first()
    return unlisted(lines.where(name.between(least, greatest) | name.isNull()))


def read_ingested_table(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """A typed table restricted to files the manifest records as loaded."""
    loaded = read_manifest(spark, state_dir).where(F.col("status") == "loaded") \
        .select(F.col("SOURCE_FILE").alias("_loaded"))
    path = table_dir(state_dir, name)
    schema = typed_table_schema(name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return lookup_join(rows, loaded, ["SOURCE_FILE"], ["_loaded"], how="left_semi", size_check="adaptive")
