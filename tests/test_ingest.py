"""Report ingestion: statuses, typed tables, reruns, incremental runs with stops."""

import os

import pandas as pd
import pytest

from gridmarket.plans import reports as r
from gridmarket.sources.ingest import ingest_new_reports, new_report_lines, read_ingested_table, read_manifest, table_dir
from gridmarket.sources.reports import REPORT_TABLES
from tests import report_plain_reader as plain
from tests.oracle import assert_same_rows

# A made-up report file: invented names and values in the market report layout.
# The second I record reorders the columns and adds one.
SYNTHETIC = [
    'C,TEST.SYSTEM,TEST_PRICE,TEST,PUBLIC,2025/02/07,00:00:08,0000000000000001,,0000000000000001',
    'I,DISPATCH,PRICE,1,SETTLEMENTDATE,REGIONID,INTERVENTION,RRP',
    'D,DISPATCH,PRICE,1,"2025/01/01 00:05:00",SA1,0,80',
    'D,DISPATCH,PRICE,1,"2025/01/01 00:10:00",TAS1,0,',
    'I,DISPATCH,PRICE,2,SETTLEMENTDATE,NOTE,RRP,REGIONID,INTERVENTION',
    'D,DISPATCH,PRICE,2,"2025/01/01 00:05:00","a, b",-12.5,VIC1,0',
    'C,"END OF REPORT",7',
]


def write_lines(folder, files: dict[str, list[str]]):
    rows = [(name, i + 1, line + "\r") for name, lines in files.items() for i, line in enumerate(lines)]
    os.makedirs(folder, exist_ok=True)
    pd.DataFrame(rows, columns=["SOURCE_FILE", "LINE_NO", "LINE"]).to_parquet(
        os.path.join(folder, "report_lines.parquet"), index=False)
    return folder


def test_synthetic_file_reads_columns_by_name(spark, scratch):
    root = write_lines(os.path.join(scratch, "in"), {"TEST_PRICE_1.CSV": SYNTHETIC})
    got = r.report_price_rows(spark, root).orderBy("LINE_NO").toPandas()
    assert got.RRP.tolist()[0] == 80.0 and pd.isna(got.RRP.tolist()[1]) and got.RRP.tolist()[2] == -12.5
    assert got.REGIONID.tolist() == ["SA1", "TAS1", "VIC1"]


@pytest.mark.parametrize("change, reason", [
    (lambda ls: ls[:-1], "no_trailer"),
    (lambda ls: ls[:3] + ls[4:], "count_mismatch"),
    (lambda ls: ls[:4] + ls[5:-1] + ['C,"END OF REPORT",6'], "no_header"),
    (lambda ls: ls[:2] + ['D,DISPATCH,PRICE,1,"2025/01/01 24:00:00",SA1,0,80'] + ls[3:], "bad_value"),
])
def test_damaged_file_is_refused_whole(spark, scratch, change, reason):
    root = write_lines(os.path.join(scratch, "in"), {"TEST_PRICE_1.CSV": change(list(SYNTHETIC))})
    status = r.report_ingest(spark, root, out_dir=os.path.join(scratch, "out")).toPandas()
    assert status.to_dict("records") == [{"SOURCE_FILE": "TEST_PRICE_1.CSV", "status": "refused",
                                          "reason": reason, "rows_loaded": 0}]
    assert read_ingested_table(spark, os.path.join(scratch, "out"), "price").count() == 0


def test_ingest_matches_plain_reading_and_rerun_is_unchanged(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    audit, rows, _, _ = plain.read(pd.read_parquet(os.path.join(sf001, "report_lines.parquet")))
    first = r.report_ingest(spark, sf001, out_dir=out).toPandas()
    loaded = first[first.status == "loaded"]
    assert set(loaded.SOURCE_FILE) == set(audit[audit.valid].SOURCE_FILE)
    counts = pd.concat([df[["SOURCE_FILE"]] for df in rows.values()]).value_counts("SOURCE_FILE")
    for rec in loaded.itertuples(index=False):
        assert rec.rows_loaded == counts.get(rec.SOURCE_FILE, 0)
    assert (first[first.status == "refused"].rows_loaded == 0).all()
    assert first[first.status == "refused"].reason.notna().all()
    for name in REPORT_TABLES:
        stored = spark.read.parquet(table_dir(out, name)).drop("month").toPandas()
        assert_same_rows(stored[rows[name].columns.tolist()], rows[name])
    second = r.report_ingest(spark, sf001, out_dir=out).toPandas()
    assert_same_rows(second, first)
    for name in REPORT_TABLES:
        assert spark.read.parquet(table_dir(out, name)).count() == len(rows[name])


def test_second_file_for_same_month_keeps_both(spark, scratch):
    other = [line.replace("SA1", "NSW1") for line in SYNTHETIC]
    root = write_lines(os.path.join(scratch, "in"), {"A.CSV": SYNTHETIC, "B.CSV": other})
    out = os.path.join(scratch, "out")
    r.report_ingest(spark, root, out_dir=out)
    assert read_ingested_table(spark, out, "price").count() == 6


def test_incremental_runs_with_stops_equal_one_ingest(spark, sf001, scratch):
    lines = pd.read_parquet(os.path.join(sf001, "report_lines.parquet"))
    names = sorted(lines.SOURCE_FILE.unique())
    state = os.path.join(scratch, "state")
    landed = []
    for i, chunk in enumerate([names[:5], names[5:12], names[12:]]):
        landed += chunk
        df = spark.createDataFrame(lines[lines.SOURCE_FILE.isin(landed)])
        if i == 1:
            ingest_new_reports(df, state, stop_before_commit=True)
        ingest_new_reports(df, state)
    # a file landing again is ignored
    ingest_new_reports(spark.createDataFrame(lines), state)
    once = r.report_ingest(spark, sf001, out_dir=os.path.join(scratch, "once")).toPandas()
    assert_same_rows(read_manifest(spark, state).toPandas(), once)
    for name in REPORT_TABLES:
        inc = read_ingested_table(spark, state, name).toPandas()
        one = spark.read.parquet(table_dir(os.path.join(scratch, "once"), name)).toPandas()
        assert_same_rows(inc[one.columns.tolist()], one)


def test_scan_of_ingested_table_prunes_months(spark, sf001, scratch):
    from gridmarket.sources.tables import scan_table
    from tests.test_dispatch import formatted_plan
    out = os.path.join(scratch, "out")
    r.report_ingest(spark, sf001, out_dir=out)
    stored = spark.read.parquet(table_dir(out, "price"))
    rows = scan_table(stored, "2025-01-01 00:00:00", "2025-01-07 00:00:00", ["SETTLEMENTDATE", "REGIONID", "RRP"],
                      {"REGIONID": ["NSW1"]})
    plan = formatted_plan(rows)
    assert "PartitionFilters: [isnotnull(month" in plan and "2025-01-01" in plan
    got = rows.toPandas()
    assert len(got) > 0 and (got.REGIONID == "NSW1").all()
    assert got.SETTLEMENTDATE.min() > pd.Timestamp("2025-01-01") and got.SETTLEMENTDATE.max() <= pd.Timestamp("2025-01-07")


def test_incremental_run_reads_only_the_range_of_new_files(spark, sf001, scratch):
    from tests.test_dispatch import formatted_plan
    lines = spark.read.parquet(os.path.join(sf001, "report_lines.parquet"))
    names = sorted(r.SOURCE_FILE for r in lines.select("SOURCE_FILE").distinct().collect())
    manifest = spark.createDataFrame([(n,) for n in names[:-2]], "SOURCE_FILE string")
    new = new_report_lines(lines, manifest)
    assert f"GreaterThanOrEqual(SOURCE_FILE,{names[-2]})" in formatted_plan(new)
    assert {r.SOURCE_FILE for r in new.select("SOURCE_FILE").distinct().collect()} == set(names[-2:])
    assert new_report_lines(lines, lines.select("SOURCE_FILE")).count() == 0
