"""Jobs over landed market report files.

``report_lines`` holds landed files one row per line. These jobs audit the
files, read their typed tables, list their layouts, quarantine bad records,
ingest valid files into month-partitioned tables (once, or incrementally run
after run) and run the merged price and demand export straight from them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gridmarket.config import DEFAULT_END, DEFAULT_START
from gridmarket.plans.dispatch import EXPORT_SCHEMA, merge_price_demand, regional_series, sort_intervals
from gridmarket.session import work_dir
from gridmarket.sources.csv_sink import read_csv, write_csv
from gridmarket.sources.ingest import ingest_new_reports, ingest_reports
from gridmarket.sources.reports import ReportBatch
from gridmarket.sources.tables import read_table

log = logging.getLogger(__name__)


def report_batch(spark: SparkSession, root: str) -> ReportBatch:
    return ReportBatch(read_table(spark, root, "report_lines"))


def report_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per landed file: copies, lines, trailer count, headerless and bad records."""
    return report_batch(spark, root).audit.select(
        "SOURCE_FILE", "copies", "n_lines", "trailer_count", "orphan_records", "bad_records", "valid")


def report_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed regional price rows of valid files, whatever their column layout."""
    return report_batch(spark, root).table_rows("price")


def report_region_sum_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed regional demand rows of valid files."""
    return report_batch(spark, root).table_rows("region_sum")


def report_unit_scada_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed unit telemetry rows of valid files."""
    return report_batch(spark, root).table_rows("unit_scada")


def report_recovery_split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed effective-dated recovery split configuration rows of valid files."""
    return report_batch(spark, root).table_rows("recovery_split")


def report_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Every declared column layout and how many files use it."""
    return report_batch(spark, root).layouts


def report_bad_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write data records that cannot be loaded to a quarantine table and return it."""
    path = out_dir or work_dir(spark, "report_bad_records")
    report_batch(spark, root).bad_records.write.mode("overwrite").parquet(path)
    return spark.read.schema("SOURCE_FILE string, LINE_NO bigint, LINE string, reason string").parquet(path)


def report_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load valid landed files into typed, partitioned tables; one status row per file."""
    path = out_dir or work_dir(spark, "report_ingest")
    return ingest_reports(read_table(spark, root, "report_lines"), path)


def incremental_report_ingest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Load files landed since the last run into the tables kept under ``state_dir``.

    Each call is one run over everything landed so far; files the state's
    manifest already lists are skipped. With no ``state_dir`` a new state is
    started, so the run handles every landed file.
    """
    path = state_dir or work_dir(spark, "incremental_report_ingest")
    return ingest_new_reports(read_table(spark, root, "report_lines"), path)


def report_price_demand_export(spark: SparkSession, root: str, out_path: str | None = None,
                               start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The merged price and demand export computed straight from raw report files."""
    batch = report_batch(spark, root)
    prices = regional_series(batch.table_rows("price"), "RRP", start, end)
    demand = regional_series(batch.table_rows("region_sum"), "TOTALDEMAND", start, end)
    path = out_path or f"{work_dir(spark, 'report_price_demand_export')}/price_demand.csv"
    result = write_csv(sort_intervals(merge_price_demand(prices, demand)), path)
    log.info("report price and demand export: %d records written to %s", result.n_records, result.path)
    return read_csv(spark, result.path, EXPORT_SCHEMA)

