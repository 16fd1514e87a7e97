"""A plain-Python reading of report lines, used to check the Spark jobs row by row."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pandas as pd

TIMESTAMPS = {"SETTLEMENTDATE", "LASTCHANGED", "EFFECTIVEDATE"}
INTEGERS = {"RUNNO", "INTERVENTION", "DISPATCHINTERVAL", "VERSIONNO"}
NUMBERS = {"RRP", "ROP", "TOTALDEMAND", "AVAILABLEGENERATION", "NETINTERCHANGE", "SCADAVALUE", "CUSTOMER_PORTION"}
TABLES = {
    "price": ("DISPATCH", "PRICE", ["SETTLEMENTDATE", "RUNNO", "REGIONID", "DISPATCHINTERVAL", "INTERVENTION", "RRP",
                                    "ROP", "PRICE_STATUS", "LASTCHANGED"]),
    "region_sum": ("DISPATCH", "REGIONSUM", ["SETTLEMENTDATE", "RUNNO", "REGIONID", "DISPATCHINTERVAL",
                                             "INTERVENTION", "TOTALDEMAND", "AVAILABLEGENERATION", "NETINTERCHANGE",
                                             "LASTCHANGED"]),
    "unit_scada": ("DISPATCH", "UNIT_SCADA", ["SETTLEMENTDATE", "DUID", "SCADAVALUE", "LASTCHANGED"]),
    "recovery_split": ("SETTLEMENT_CONFIG", "ANCILLARY_RECOVERY_SPLIT",
                       ["EFFECTIVEDATE", "VERSIONNO", "SERVICE", "PAYMENTTYPE", "CUSTOMER_PORTION", "LASTCHANGED"]),
}


def fields(line: str) -> list[str]:
    if line.endswith("\r"):
        line = line[:-1]
    return next(csv.reader([line]))


def typed(name: str, text):
    """(ok, value) for one field."""
    if text is None or text == "":
        return True, None
    if name in TIMESTAMPS:
        if not re.fullmatch(r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}", text):
            return False, None
        try:
            return True, dt.datetime.strptime(text, "%Y/%m/%d %H:%M:%S")
        except ValueError:
            return False, None
    if name in INTEGERS:
        if not re.fullmatch(r"[+-]?\d+", text):
            return False, None
        v = int(text)
        limit = 2 ** 63 if name == "DISPATCHINTERVAL" else 2 ** 31
        return (-limit <= v < limit), v
    if name in NUMBERS:
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
            return False, None
        return True, float(text)
    return True, text


def read(lines: pd.DataFrame):
    """(audit rows, typed rows per table, bad records, layouts) from the stored lines."""
    files: dict[str, dict[int, str]] = {}
    copies: dict[str, int] = {}
    for rec in lines.itertuples(index=False):
        files.setdefault(rec.SOURCE_FILE, {})[rec.LINE_NO] = rec.LINE
        if rec.LINE_NO == 1:
            copies[rec.SOURCE_FILE] = copies.get(rec.SOURCE_FILE, 0) + 1
    audit, bad_rows, layout_files = [], [], {}
    rows = {name: [] for name in TABLES}
    for name, by_no in files.items():
        parsed = {no: fields(line) for no, line in by_no.items()}
        headers = {}
        for no in sorted(parsed):
            f = parsed[no]
            if f[0] == "I":
                headers.setdefault((f[1], f[2], f[3]), f[4:])
                layout_files.setdefault((f[1], f[2], int(f[3]), tuple(f[4:])), set()).add(name)
        last = parsed[max(parsed)]
        trailer = None
        if last[0] == "C" and len(last) > 1 and last[1] == "END OF REPORT":
            trailer = int(last[2]) if len(last) > 2 and re.fullmatch(r"[+-]?\d+", last[2]) else None
        orphans = bad = 0
        typed_rows = []
        for no in sorted(parsed):
            f = parsed[no]
            if f[0] != "D":
                continue
            cols = headers.get((f[1], f[2], f[3]) if len(f) > 3 else None)
            if cols is None:
                orphans += 1
                bad_rows.append((name, no, by_no[no], "no_header"))
                continue
            vals = f[4:]
            rec = {}
            ok_all = True
            for i, c in enumerate(cols):
                text = vals[i] if i < len(vals) else None
                ok, v = typed(c, text)
                ok_all &= ok
                rec[c] = v
            if not ok_all:
                bad += 1
                bad_rows.append((name, no, by_no[no], "bad_value"))
            typed_rows.append((f[1], f[2], no, rec))
        valid = trailer == len(parsed) and orphans == 0 and bad == 0
        audit.append((name, copies.get(name, 0), len(parsed), trailer, orphans, bad, valid))
        if valid:
            for g, t, no, rec in typed_rows:
                for tname, (tg, tt, cols) in TABLES.items():
                    if (g, t) == (tg, tt):
                        rows[tname].append((name, no, *[rec.get(c) for c in cols]))
    audit_df = pd.DataFrame(audit, columns=["SOURCE_FILE", "copies", "n_lines", "trailer_count", "orphan_records",
                                            "bad_records", "valid"])
    row_dfs = {t: pd.DataFrame(r, columns=["SOURCE_FILE", "LINE_NO", *TABLES[t][2]]) for t, r in rows.items()}
    bad_df = pd.DataFrame(bad_rows, columns=["SOURCE_FILE", "LINE_NO", "LINE", "reason"])
    layouts = pd.DataFrame([(g, t, v, list(c), len(fs)) for (g, t, v, c), fs in layout_files.items()],
                           columns=["record_group", "record_table", "layout_version", "column_names", "n_files"])
    return audit_df, row_dfs, bad_df, layouts
