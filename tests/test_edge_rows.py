"""The merged export on hand-made edge rows: bounds, nulls, duplicates, flags and codes."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from gridmarket.plans import dispatch

# Made-up price and demand rows, each exercising one rule of the export.
PRICE = [
    ("2025-01-01 00:00:00", "NSW1", 10.0, 0),   # on the start bound: dropped
    ("2025-01-01 00:05:00", "VIC1", -12.5, 0),  # negative price: kept
    ("2025-01-01 00:05:00", "SA1", 80.0, 0),    # sorts before VIC1
    ("2025-01-01 00:05:00", "SA1", 999.0, 1),   # intervention twin: dropped
    ("2025-01-01 00:05:00", "ZZZ1", 1.0, 0),    # region not listed: dropped
    ("2025-01-01 00:05:00", "sa1", 2.0, 0),     # case variant: dropped
    ("2025-01-01 00:10:00", "QLD1", 55.0, 0),   # no demand row: dropped
    ("2025-01-01 00:10:00", "TAS1", None, 0),   # null measure: kept
    ("2025-01-01 00:15:00", "NSW1", 70.0, None),  # null flag: dropped
    ("2025-01-01 00:20:00", "NSW1", 60.0, 0),   # duplicate key: 2 x 2 rows out
    ("2025-01-01 00:20:00", "NSW1", 61.0, 0),
    ("2025-01-07 00:00:00", "NSW1", 90.0, 0),   # on the end bound: kept
    ("2025-01-07 00:05:00", "NSW1", 91.0, 0),   # past the end: dropped
    (None, "NSW1", 5.0, 0),                     # null stamp: dropped
]
DEMAND = [
    ("2025-01-01 00:00:00", "NSW1", 7000.0, 0),
    ("2025-01-01 00:05:00", "VIC1", 4500.0, 0),
    ("2025-01-01 00:05:00", "SA1", 1400.0, 0),
    ("2025-01-01 00:05:00", "SA1", 1450.0, 1),
    ("2025-01-01 00:05:00", "ZZZ1", 2.0, 0),
    ("2025-01-01 00:10:00", "TAS1", 1000.0, 0),
    ("2025-01-01 00:15:00", "NSW1", 7050.0, 0),
    ("2025-01-01 00:20:00", "NSW1", 7100.0, 0),
    ("2025-01-01 00:20:00", "NSW1", 7101.0, 0),
    ("2025-01-07 00:00:00", "NSW1", 7300.0, 0),
    ("2025-01-07 00:05:00", "NSW1", 7310.0, 0),
    (None, "NSW1", 6.0, 0),
]

EXPECTED = """SETTLEMENTDATE,REGIONID,RRP,TOTALDEMAND
2025-01-01 00:05:00,SA1,80.0,1400.0
2025-01-01 00:05:00,VIC1,-12.5,4500.0
2025-01-01 00:10:00,TAS1,,1000.0
2025-01-01 00:20:00,NSW1,60.0,7100.0
2025-01-01 00:20:00,NSW1,60.0,7101.0
2025-01-01 00:20:00,NSW1,61.0,7100.0
2025-01-01 00:20:00,NSW1,61.0,7101.0
2025-01-07 00:00:00,NSW1,90.0,7300.0
"""


def _write(folder, name, rows, measure):
    import datetime as dt
    stamps = [None if r[0] is None else dt.datetime.fromisoformat(r[0]) for r in rows]
    n = len(rows)
    table = pa.table({
        "SETTLEMENTDATE": pa.array(stamps, pa.timestamp("us")),
        "RUNNO": pa.array([1] * n, pa.int32()),
        "REGIONID": [r[1] for r in rows],
        "DISPATCHINTERVAL": pa.array([1] * n, pa.int64()),
        "INTERVENTION": pa.array([r[3] for r in rows], pa.int32()),
        measure: pa.array([r[2] for r in rows], pa.float64()),
        "LASTCHANGED": pa.array([dt.datetime(2025, 1, 1)] * n, pa.timestamp("us")),
        "SOURCE_FILE": ["edge.csv"] * n,
    })
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_export_of_edge_rows(spark, scratch):
    _write(scratch, "dispatch_price", PRICE, "RRP")
    _write(scratch, "dispatch_region_sum", DEMAND, "TOTALDEMAND")
    out = os.path.join(scratch, "out.csv")
    rows = dispatch.price_demand_export(spark, scratch, out_path=out)
    assert open(out).read() == EXPECTED
    assert rows.count() == 8
    assert dispatch.record_count(spark, scratch).collect()[0].n_records == 8
