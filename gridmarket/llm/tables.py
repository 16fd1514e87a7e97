"""Reading document tables and saving intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmarket.session import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(table: DataFrame, name: str, *, lasting: bool = False, codec: str | None = None) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks. Inside :func:`passing_tables` the files go
    at the end of the block; if they are ``lasting``, at the end of the block
    around it, if there is one.
    """
    path = work_dir(table.sparkSession, name)
    if len(_passing) > lasting:
        _passing[-1 - lasting].append(path)
    table.write.parquet(path, compression=codec)
    return table.sparkSession.read.schema(table.schema).parquet(path)


_passing: list[list[str]] = []


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[int, int | None], None]]:
    """Delete the tables that are saved in this block when it ends; what is read from them must be saved as lasting by then.

    The block gets a function that deletes some of them earlier: those from the
    first to before the last given position, in the order of saving.
    """
    paths: list[str] = []

    def drop(first: int, last: int | None) -> None:
        for path in map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, paths[first:last]):
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        del paths[first:last]

    _passing.append(paths)
    try:
        yield drop
    finally:
        _passing.pop()
        drop(0, None)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Pass rows of many numbers to Python a few megabytes at a time, since both sides hold a batch."""
    with _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(1 << 23)):
        yield


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each step in this block as soon as the step ends, not when memory is next cleaned."""
    with _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield


def row_key(docs: DataFrame) -> Column:
    """A 128-bit code of each row's columns, the same for equal rows only and whenever it is computed."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    values = [*columns, F.concat(*[F.col(f"`{c}`").isNull().cast("string") for c in docs.columns])]
    return F.struct(F.xxhash64(F.lit(5), *values).alias("a"), F.xxhash64(F.lit(6), *values).alias("b"))


def rows_with_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row of ``docs`` for each :func:`row_key` in the column ``key`` of ``keys``."""
    rows = docs.select(row_key(docs).alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return rows.join(keys, "key", "left_semi").groupBy("key").agg(F.first("doc").alias("doc")).select("doc.*")


def most_frequent(table: DataFrame, count: str, most: int) -> DataFrame:
    """The rows with the highest counts, at most ``most``; rows of one size class stay or go together.

    The class to stop at is found from the number of rows per class, so no task
    sorts or sends more rows than are returned.
    """
    size = F.floor(16 * F.log2(count))
    total, least = 0, None
    for row in table.groupBy(size.alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("size")).collect():
        total += row["n"]
        if total > most:
            break
        least = row["size"]
    return table.filter(size >= least if least is not None else F.lit(False))
