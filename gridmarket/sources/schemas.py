"""Declared schemas of the market tables.

Tables are always read with these schemas, never inferred, so that a file with
a drifted type fails loudly instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()

DISPATCH_PRICE = T.StructType([
    T.StructField("SETTLEMENTDATE", TS),
    T.StructField("RUNNO", T.IntegerType()),
    T.StructField("REGIONID", T.StringType()),
    T.StructField("DISPATCHINTERVAL", T.LongType()),
    T.StructField("INTERVENTION", T.IntegerType()),
    T.StructField("RRP", T.DoubleType()),
    T.StructField("ROP", T.DoubleType()),
    T.StructField("PRICE_STATUS", T.StringType()),
    T.StructField("LASTCHANGED", TS),
    T.StructField("SOURCE_FILE", T.StringType()),
])

DISPATCH_REGION_SUM = T.StructType([
    T.StructField("SETTLEMENTDATE", TS),
    T.StructField("RUNNO", T.IntegerType()),
    T.StructField("REGIONID", T.StringType()),
    T.StructField("DISPATCHINTERVAL", T.LongType()),
    T.StructField("INTERVENTION", T.IntegerType()),
    T.StructField("TOTALDEMAND", T.DoubleType()),
    T.StructField("AVAILABLEGENERATION", T.DoubleType()),
    T.StructField("NETINTERCHANGE", T.DoubleType()),
    T.StructField("LASTCHANGED", TS),
    T.StructField("SOURCE_FILE", T.StringType()),
])

DISPATCH_UNIT = T.StructType([
    T.StructField("DUID", T.StringType()),
    T.StructField("START_DATE", TS),
    T.StructField("END_DATE", TS),
    T.StructField("STATIONNAME", T.StringType()),
    T.StructField("PARTICIPANTID", T.StringType()),
    T.StructField("REGIONID", T.StringType()),
    T.StructField("FUELTYPE", T.StringType()),
    T.StructField("DISPATCHTYPE", T.StringType()),
    T.StructField("REGISTEREDCAPACITY", T.DoubleType()),
    T.StructField("MAXCAPACITY", T.DoubleType()),
    T.StructField("CONNECTIONPOINTID", T.StringType()),
    T.StructField("LASTCHANGED", TS),
])

UNIT_SCADA = T.StructType([
    T.StructField("SETTLEMENTDATE", TS),
    T.StructField("DUID", T.StringType()),
    T.StructField("SCADAVALUE", T.DoubleType()),
    T.StructField("LASTCHANGED", TS),
    T.StructField("SOURCE_FILE", T.StringType()),
])

REPORT_LINES = T.StructType([
    T.StructField("SOURCE_FILE", T.StringType()),
    T.StructField("LINE_NO", T.LongType()),
    T.StructField("LINE", T.StringType()),
])

BID_OFFER = T.StructType([
    T.StructField("SETTLEMENTDATE", TS),
    T.StructField("DUID", T.StringType()),
    T.StructField("BIDTYPE", T.StringType()),
    T.StructField("MAXAVAIL", T.DoubleType()),
    T.StructField("OFFERDATE", TS),
    T.StructField("LASTCHANGED", TS),
    T.StructField("SOURCE_FILE", T.StringType()),
])

UNIT_METER = T.StructType([
    T.StructField("SETTLEMENTDATE", TS),
    T.StructField("DUID", T.StringType()),
    T.StructField("ENERGY_MWH", T.DoubleType()),
    T.StructField("LASTCHANGED", TS),
])

DISPATCH_INTERCONNECTOR = T.StructType([
    T.StructField("SETTLEMENTDATE", TS),
    T.StructField("INTERCONNECTORID", T.StringType()),
    T.StructField("FROM_REGIONID", T.StringType()),
    T.StructField("TO_REGIONID", T.StringType()),
    T.StructField("METEREDMWFLOW", T.DoubleType()),
    T.StructField("LASTCHANGED", TS),
    T.StructField("SOURCE_FILE", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "dispatch_price": DISPATCH_PRICE,
    "dispatch_region_sum": DISPATCH_REGION_SUM,
    "dispatch_unit": DISPATCH_UNIT,
    "unit_scada": UNIT_SCADA,
    "report_lines": REPORT_LINES,
    "bid_offer": BID_OFFER,
    "unit_meter": UNIT_METER,
    "dispatch_interconnector": DISPATCH_INTERCONNECTOR,
}

# Name of each interval table's time column.
TIME_COLUMN = {
    "dispatch_price": "SETTLEMENTDATE",
    "dispatch_region_sum": "SETTLEMENTDATE",
    "unit_scada": "SETTLEMENTDATE",
    "bid_offer": "SETTLEMENTDATE",
    "unit_meter": "SETTLEMENTDATE",
    "dispatch_interconnector": "SETTLEMENTDATE",
}

# The measure column of each regional table.
MEASURE_COLUMN = {
    "dispatch_price": "RRP",
    "dispatch_region_sum": "TOTALDEMAND",
}
