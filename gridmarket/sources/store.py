"""Keyed Parquet stores kept current by merging batches (upserts).

Merging a batch writes a new version beside the earlier ones:

1. the days that the batch touches are found from its time stamps;
2. the store's rows of these days are read from the versions that hold them;
3. old and new rows together are reduced to one row per key with the store's
   choice rule (a ``max`` over a struct of the tie-break columns), so an older
   row never replaces a newer one and re-applying a batch changes nothing;
4. the result is written as ``version=N/month=.../day=...``.

Readers take each day from the newest complete version that has it. A write
that is cut off is never read, so no stop loses earlier rows, and one late row
rewrites one day. Folders of replaced days stay until the store's owner removes
them.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a file pattern."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(jpath)
    return [f.getPath().toString() for f in found or []]


def _version(folder: str) -> int:
    return int(folder.split("/version=")[-1].split("/")[0])


def _complete_versions(spark: SparkSession, path: str) -> set[int]:
    return {_version(f) for f in _matching(spark, f"{path}/version=*/_SUCCESS")}


def _current_days(spark: SparkSession, path: str) -> dict[str, str]:
    """For each day of the store, by its folder name, the folder of the newest complete version."""
    whole = _complete_versions(spark, path)
    folders = [f for f in _matching(spark, f"{path}/version=*/month=*/day=*") if _version(f) in whole]
    return {f.rsplit("/day=", 1)[1]: f for f in sorted(folders, key=_version)}


def touched_days(stamps: DataFrame) -> set[str]:
    """Folder names of the days in a table's only column, a time stamp; their number is bounded by the calendar."""
    days = stamps.select(F.to_date(F.col(stamps.columns[0])).alias("day")).distinct().collect()
    return {str(r.day) if r.day else "__HIVE_DEFAULT_PARTITION__" for r in days}


def read_store(spark: SparkSession, path: str, schema: T.StructType, partitioned: bool = True,
               days: Collection[str] | None = None) -> DataFrame:
    """The store's current rows, or an empty table before the first merge.

    ``days`` (see :func:`touched_days`) limits what is read of a partitioned store.
    """
    if partitioned:
        folders = [f for day, f in _current_days(spark, path).items() if days is None or day in days]
    else:
        folders = [f"{path}/version={n}" for n in sorted(_complete_versions(spark, path))[-1:]]
    if not folders:
        return spark.createDataFrame([], schema)
    split = [T.StructField("month", T.DateType()), T.StructField("day", T.DateType())] if partitioned else []
    rows = spark.read.schema(T.StructType([*schema.fields, *split])).option("basePath", path).parquet(*folders)
    return rows.select(*schema.fieldNames())


def merge_batch(batch: DataFrame, path: str, reduce, time_col: str | None, schema: T.StructType) -> None:
    """Merge ``batch`` (already in store columns) into the store at ``path``.

    ``reduce(df)`` must return one row per key in store columns, and ``time_col``
    must be part of the key. With ``time_col=None`` the store is one unpartitioned
    table that each merge writes in full, for stores whose size is bounded by their
    number of keys, such as one row per unit.
    """
    spark, cols = batch.sparkSession, schema.fieldNames()
    target = f"{path}/version={max(map(_version, _matching(spark, f'{path}/version=*')), default=0) + 1}"
    days = touched_days(batch.select(time_col)) if time_col else None
    old = read_store(spark, path, schema, partitioned=time_col is not None, days=days)
    merged = reduce(old.unionByName(batch.select(*cols))).select(*cols)
    if time_col is None:
        merged.write.parquet(target)
        return
    day: Column = F.to_date(F.col(time_col))
    # Rows of one day come together, and days too large for one task are split, so that few files are written.
    (merged.withColumns({"month": F.trunc(day, "month").cast("date"), "day": day}).hint("rebalance", "month", "day")
     .write.partitionBy("month", "day").parquet(target))
