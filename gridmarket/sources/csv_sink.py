"""CSV output: a folder of ordered part files, or one file built from them."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


@dataclass
class CsvExport:
    path: str
    n_records: int


def _csv_writer(df: DataFrame, header: bool):
    return (df.write.mode("overwrite")
            .option("header", header)
            .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, jpath.getFileSystem(conf), jpath


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> CsvExport:
    """Write ``df`` as CSV with a header and no index, replacing earlier output.

    Rows keep the order of ``df``: sort it first. Timestamps are written as
    ``YYYY-MM-DD HH:MM:SS`` and nulls as empty fields; an empty result still
    gets its header line.

    The rows are written in parallel as ordered part files without headers.
    With ``single_file`` those parts are then joined into the one file
    ``path``: a header file is concatenated with the parts in partition order,
    which is a metadata operation on file systems that support ``concat`` and
    a streamed copy elsewhere. Without it ``path`` is a folder of part files,
    each with its own header.

    The number of records written is counted during the write itself and is
    returned with the path.
    """
    spark = df.sparkSession
    obs = Observation(f"csv_export_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("n_records"))
    if not single_file:
        _csv_writer(observed, header=True).csv(path)
        n = int(obs.get["n_records"])
        log.info("wrote %d records to %s", n, path)
        return CsvExport(path, n)

    parts_dir = f"{path}._parts-{uuid.uuid4().hex}"
    _csv_writer(observed, header=False).csv(parts_dir)
    n = int(obs.get["n_records"])
    jvm, conf, fs, target = _hadoop_fs(spark, path)
    parts_path = jvm.org.apache.hadoop.fs.Path(parts_dir)
    statuses = fs.listStatus(parts_path)
    parts = sorted((s.getPath() for s in statuses if s.getPath().getName().startswith("part-")),
                   key=lambda p: p.getName())
    header = ",".join(df.columns) + "\n"
    # The file is put together beside the earlier one and takes its place once it is whole.
    whole = jvm.org.apache.hadoop.fs.Path(f"{path}._new-{uuid.uuid4().hex}")
    out = fs.create(whole, True)
    out.write(bytearray(header.encode("utf-8")))
    out.close()
    if parts and not _concat(spark, fs, whole, parts):
        # No concat on this file system: rewrite the file as a streamed copy.
        out = fs.create(whole, True)
        out.write(bytearray(header.encode("utf-8")))
        try:
            for part in parts:
                stream = fs.open(part)
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
                finally:
                    stream.close()
        finally:
            out.close()
    fs.delete(parts_path, True)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
        fs.makeQualified(whole), fs.makeQualified(target), options)
    log.info("wrote %d records to %s", n, path)
    return CsvExport(path, n)


def _concat(spark: SparkSession, fs, target, parts) -> bool:
    """Concatenate part files onto ``target`` without copying, where supported."""
    try:
        arr = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(parts))
        for i, p in enumerate(parts):
            arr[i] = p
        fs.concat(target, arr)
        return True
    except Exception:
        return False


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with a declared schema."""
    return (spark.read.schema(schema).option("header", True)
            .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST").csv(path))
