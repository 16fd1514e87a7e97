"""Raw market report files: parse, audit and type them with Spark.

A landed file is stored one row per line (SOURCE_FILE, LINE_NO, LINE). Lines
are tagged ``C`` (file header and ``END OF REPORT`` trailer), ``I`` (declares
the columns of a group, table and layout version) and ``D`` (data). Nothing
depends on row order: a split of a file may land in any task.

1. The ``I`` lines give the position of every known column in each layout.
   This small table is stored once.
2. Every line is split once, next to its layout, and checked. Only the outcome
   is shuffled, to count repeated lines once and to reach a verdict per file.
   The verdicts are stored too.
3. A typed table reads the lines of its own records alone, picks the fields by
   name and keeps those of valid files. Its rows are shuffled once, to drop
   repeated lines; layouts and verdicts come to them by broadcast while they
   are small.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmarket.functions.report_fields import (empty_to_null, first_fields, has_tag, parse_report_integer,
                                                parse_report_number, parse_report_timestamp, split_fields)
from gridmarket.operators.joins import lookup_join
from gridmarket.sources.tables import stored

# How each known report column is typed.
TIMESTAMP_COLUMNS = ("SETTLEMENTDATE", "LASTCHANGED", "EFFECTIVEDATE")
INTEGER_COLUMNS = {"RUNNO": "int", "INTERVENTION": "int", "DISPATCHINTERVAL": "bigint", "VERSIONNO": "int"}
NUMBER_COLUMNS = ("RRP", "ROP", "TOTALDEMAND", "AVAILABLEGENERATION", "NETINTERCHANGE", "SCADAVALUE",
                  "CUSTOMER_PORTION")
TEXT_COLUMNS = ("REGIONID", "PRICE_STATUS", "DUID", "SERVICE", "PAYMENTTYPE")


@dataclass(frozen=True)
class ReportTable:
    name: str
    group: str
    table: str
    columns: tuple[str, ...]
    time_column: str


# The typed tables read from report files: record group and table tags and
# the output columns of each.
REPORT_TABLES = {
    "price": ReportTable("price", "DISPATCH", "PRICE",
                         ("SETTLEMENTDATE", "RUNNO", "REGIONID", "DISPATCHINTERVAL", "INTERVENTION", "RRP", "ROP",
                          "PRICE_STATUS", "LASTCHANGED"), "SETTLEMENTDATE"),
    "region_sum": ReportTable("region_sum", "DISPATCH", "REGIONSUM",
                              ("SETTLEMENTDATE", "RUNNO", "REGIONID", "DISPATCHINTERVAL", "INTERVENTION",
                               "TOTALDEMAND", "AVAILABLEGENERATION", "NETINTERCHANGE", "LASTCHANGED"),
                              "SETTLEMENTDATE"),
    "unit_scada": ReportTable("unit_scada", "DISPATCH", "UNIT_SCADA",
                              ("SETTLEMENTDATE", "DUID", "SCADAVALUE", "LASTCHANGED"), "SETTLEMENTDATE"),
    "recovery_split": ReportTable("recovery_split", "SETTLEMENT_CONFIG", "ANCILLARY_RECOVERY_SPLIT",
                                  ("EFFECTIVEDATE", "VERSIONNO", "SERVICE", "PAYMENTTYPE", "CUSTOMER_PORTION",
                                   "LASTCHANGED"), "EFFECTIVEDATE"),
}

KNOWN_COLUMNS = TIMESTAMP_COLUMNS + tuple(INTEGER_COLUMNS) + NUMBER_COLUMNS + TEXT_COLUMNS
TYPED_COLUMNS = TIMESTAMP_COLUMNS + tuple(INTEGER_COLUMNS) + NUMBER_COLUMNS

# Lines of one file that one task holds: small files stay in one task (one
# output file per partition), a very large file is split across tasks.
LINES_PER_TASK = 1_000_000


def column_type(name: str) -> T.DataType:
    if name in TIMESTAMP_COLUMNS:
        return T.TimestampNTZType()
    if name in INTEGER_COLUMNS:
        return T.LongType() if INTEGER_COLUMNS[name] == "bigint" else T.IntegerType()
    if name in NUMBER_COLUMNS:
        return T.DoubleType()
    return T.StringType()


def typed_table_schema(name: str, stored: bool = True) -> T.StructType:
    """Schema of a typed report table; ``stored`` adds the ``month`` partition column."""
    t = REPORT_TABLES[name]
    fields = [T.StructField("SOURCE_FILE", T.StringType()), T.StructField("LINE_NO", T.LongType())]
    fields += [T.StructField(c, column_type(c)) for c in t.columns]
    if stored:
        fields.append(T.StructField("month", T.DateType()))
    return T.StructType(fields)


def _typed(name: str, text):
    if name in TIMESTAMP_COLUMNS:
        return parse_report_timestamp(text)
    if name in INTEGER_COLUMNS:
        return parse_report_integer(text, INTEGER_COLUMNS[name])
    if name in NUMBER_COLUMNS:
        return parse_report_number(text)
    return text


class ReportBatch:
    """The parsed view of a set of landed report lines.

    :attr:`headers` and :attr:`verdicts` are stored when first used; everything
    else is lazy.
    """

    def __init__(self, lines: DataFrame):
        self.lines = lines

    def _tagged(self, tag: str) -> DataFrame:
        """Lines with one tag, and the ``record`` (group, table and version) they belong to."""
        return self.lines.where(has_tag(F.col("LINE"), tag)).withColumn("record", _record(F.col("LINE")))

    @cached_property
    def headers(self) -> DataFrame:
        """Each file's layouts: where the fields of every known column stand in a line."""
        layouts = self._tagged("I").where(F.size("record") > 0).groupBy("SOURCE_FILE", "record").agg(
            F.min(F.struct("LINE_NO", "LINE")).alias("_first"))
        names = layouts.withColumn("_names", _column_names(split_fields(F.col("_first.LINE"))))
        place = {c: F.array_position("_names", c).cast("int") for c in KNOWN_COLUMNS}
        return stored(names.select(F.col("SOURCE_FILE").alias("_h_file"), F.col("record").alias("_h_record"),
                                   F.struct(*[F.when(p > 0, p + 4).alias(c) for c, p in place.items()]).alias("_at")),
                      "report-headers")

    def _with_headers(self, lines: DataFrame, how: str, headers: DataFrame | None = None) -> DataFrame:
        """Lines split into ``_fields``, with the layout of their record."""
        joined = lookup_join(lines, self.headers if headers is None else headers, ["SOURCE_FILE", "record"],
                             ["_h_file", "_h_record"], how=how, size_check="adaptive")
        return joined.withColumn("_fields", split_fields(F.col("LINE")))

    @cached_property
    def audit(self) -> DataFrame:
        """One verdict per file: line count against trailer, headerless and bad records."""
        lines = self._with_headers(self.lines.withColumn("record", _record(F.col("LINE"))), "left")
        tag, data = F.col("_fields")[0], F.col("_fields")[0] == "D"
        trailer = (tag == "C") & (F.try_element_at("_fields", F.lit(2)) == "END OF REPORT")
        trailer_n = parse_report_integer(F.try_element_at("_fields", F.lit(3)), "bigint")
        known = F.struct(F.try_element_at("_fields", F.lit(2)), F.try_element_at("_fields", F.lit(3))).isin(
            *[F.struct(F.lit(t.group), F.lit(t.table)) for t in REPORT_TABLES.values()])
        checked = lines.select("SOURCE_FILE", "LINE_NO", (data & F.col("_h_file").isNull()).alias("orphan"),
                               (data & _is_bad()).alias("bad"), (data & known).alias("known"),
                               trailer.alias("trailer"), F.when(trailer, trailer_n).alias("trailer_n"))
        unique = checked.groupBy("SOURCE_FILE", "LINE_NO").agg(
            F.count(F.lit(1)).alias("_copies"), *[F.max(c).alias(c) for c in checked.columns[2:]])
        files = unique.groupBy("SOURCE_FILE").agg(
            F.coalesce(F.max(F.when(F.col("LINE_NO") == 1, F.col("_copies"))), F.lit(0)).cast("bigint").alias("copies"),
            F.count(F.lit(1)).alias("n_lines"),
            F.max(F.struct("LINE_NO", "trailer", "trailer_n")).alias("_last"),
            F.count_if("orphan").alias("orphan_records"), F.count_if("bad").alias("bad_records"),
            F.count_if("known").alias("_known_records")).withColumn("trailer_count", F.col("_last.trailer_n"))
        complete = F.coalesce(F.col("trailer_count") == F.col("n_lines"), F.lit(False))
        reason = (F.when(~F.coalesce(F.col("_last.trailer"), F.lit(False)), F.lit("no_trailer"))
                  .when(~complete, F.lit("count_mismatch"))
                  .when(F.col("orphan_records") > 0, F.lit("no_header"))
                  .when(F.col("bad_records") > 0, F.lit("bad_value")))
        return files.select("SOURCE_FILE", "copies", "n_lines", "trailer_count", "orphan_records", "bad_records",
                            reason.isNull().alias("valid"), reason.alias("reason"), "_known_records")

    @cached_property
    def verdicts(self) -> DataFrame:
        return stored(self.audit, "report-verdicts")

    @cached_property
    def status(self) -> DataFrame:
        """Per file: 'loaded' or 'refused', the first failing check and rows loaded."""
        valid = F.col("valid")
        return self.verdicts.select(
            "SOURCE_FILE", F.when(valid, F.lit("loaded")).otherwise(F.lit("refused")).alias("status"), "reason",
            F.when(valid, F.col("_known_records")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"))

    def table_rows(self, name: str) -> DataFrame:
        """Typed rows of one report table from valid files, any layout version.

        The rows of a file come in the same task, up to :data:`LINES_PER_TASK` lines.
        """
        t = REPORT_TABLES[name]
        valid = self.verdicts.where("valid").select(F.col("SOURCE_FILE").alias("_v_file"))
        own = (F.col("_h_record")[0] == t.group) & (F.col("_h_record")[1] == t.table)
        headers = lookup_join(self.headers.where(own), valid, ["_h_file"], ["_v_file"], how="left_semi",
                              size_check="adaptive")
        rows = self._with_headers(self._tagged("D").where(F.col("LINE").contains(t.table)), "inner", headers)
        part = F.floor(F.col("LINE_NO") / F.lit(LINES_PER_TASK)).alias("_part")
        typed = rows.select("SOURCE_FILE", part, "LINE_NO", *[_typed(c, _text(c)).alias(c) for c in t.columns])
        return typed.repartition("SOURCE_FILE", "_part").dropDuplicates(["SOURCE_FILE", "_part", "LINE_NO"]).drop("_part")

    @cached_property
    def layouts(self) -> DataFrame:
        """Every declared column layout and the number of files using it."""
        i = self._tagged("I").withColumn("_fields", split_fields(F.col("LINE"))).select(
            F.try_element_at("_fields", F.lit(2)).alias("record_group"),
            F.try_element_at("_fields", F.lit(3)).alias("record_table"),
            F.try_element_at("_fields", F.lit(4)).try_cast("int").alias("layout_version"),
            _column_names(F.col("_fields")).alias("column_names"), "SOURCE_FILE").distinct()
        return i.groupBy("record_group", "record_table", "layout_version", "column_names").agg(
            F.count(F.lit(1)).alias("n_files"))

    @cached_property
    def bad_records(self) -> DataFrame:
        """Data records that cannot be loaded, with the reason."""
        d = self._with_headers(self._tagged("D"), "left").select(
            "SOURCE_FILE", "LINE_NO", "LINE",
            F.when(F.col("_h_file").isNull(), F.lit("no_header")).when(_is_bad(), F.lit("bad_value")).alias("reason"))
        # A filter before the aggregation would split each line again for every field that it tests.
        unique = d.groupBy("SOURCE_FILE", "LINE_NO").agg(
            F.max(F.when(F.col("reason").isNotNull(), F.col("LINE"))).alias("LINE"), F.max("reason").alias("reason"))
        return unique.where(F.col("reason").isNotNull())


def _record(line: Column) -> Column:
    """Group, table and version of a record; empty if the line has fewer fields.

    It is never null, so that joins on it need not compute it again to test that.
    """
    return F.coalesce(F.slice(first_fields(line, 4), 2, 3), F.array().cast("array<string>"))


def _column_names(fields: Column) -> Column:
    """The fields of an I record after its group, table and version."""
    return F.slice(fields, 5, F.size(fields))


def _text(name: str) -> Column:
    return empty_to_null(F.try_element_at("_fields", F.col(f"_at.{name}")))


def _is_bad() -> Column:
    """Whether a typed field of a headed record does not parse."""
    failed = [_text(c).isNotNull() & _typed(c, _text(c)).isNull() for c in TYPED_COLUMNS]
    return F.coalesce(F.greatest(*failed), F.lit(False))
