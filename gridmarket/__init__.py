"""Spark-native analytics for five-minute electricity-market interval data.

The package loads regional price and demand series, unit telemetry, the unit
registry and raw market report files, and turns them into the datasets an
energy-analytics team works with: the merged price and demand export, data
quality audits, price statistics, unit energy and value rollups, report-file
ingestion, keyed stores kept current by upserts, streaming jobs and simple
forecasting and clustering models.

Everything is expressed with the DataFrame API so that Catalyst prunes columns,
pushes filters into the Parquet scans and plans the shuffles.

Layout:

* ``gridmarket.sources``   table schemas and readers, report-file parsing and
  ingestion, the CSV sink.
* ``gridmarket.functions`` column expressions (time buckets, report fields,
  region-code normalisation).
* ``gridmarket.operators`` reusable DataFrame operators (filters, latest
  version per key, size-checked joins, registry as-of lookup, runs of
  consecutive intervals, trailing windows, quantiles).
* ``gridmarket.plans``     the jobs, one function per dataset.
* ``gridmarket.streaming`` Structured Streaming versions of the live jobs.
"""

__version__ = "0.1.0"
