"""Meter jobs against plain comparisons of all unit days, all cuts of a series and all sets of units."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from gridmarket.operators.change_points import level_runs
from gridmarket.plans import meters

READINGS = """SELECT DUID, CAST(SETTLEMENTDATE - INTERVAL 30 MINUTE AS DATE), CAST(SETTLEMENTDATE - INTERVAL 30 MINUTE AS TIME), ENERGY_MWH
FROM '{}/unit_meter.parquet' QUALIFY ENERGY_MWH IS NOT NULL AND row_number() OVER (PARTITION BY SETTLEMENTDATE, DUID
ORDER BY LASTCHANGED DESC, ENERGY_MWH DESC NULLS LAST) = 1"""


def unit_days(root):
    days = defaultdict(dict)
    for unit, day, time, value in duckdb.sql(READINGS.format(root)).fetchall():
        days[unit, day][time] = value
    return days


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_copied_days(spark, request, data):
    root = request.getfixturevalue(data)
    days = {k: v for k, v in unit_days(root).items() if len(set(v.values())) >= 12}
    times = sorted({t for d in days.values() for t in d})
    keys, table = list(days), np.array([[d.get(t, math.nan) for t in times] for d in days.values()])
    wanted = {}
    for i, row in enumerate(table):
        same = (table[i + 1:] == row).sum(1)
        either = (~np.isnan(table[i + 1:]) | ~np.isnan(row)).sum(1)
        for j in i + 1 + np.flatnonzero(same >= 0.8 * either):
            one, two = sorted((keys[i], keys[j]))
            if one[0] != two[0]:
                wanted[one + two] = same[j - i - 1] / either[j - i - 1]
    got = meters.copied_meter_days(spark, root).collect()
    assert wanted and {tuple(r)[:4]: r.similarity for r in got} == pytest.approx(wanted) and len(got) == len(wanted)


def test_peaks_and_registry_dates(spark, sf001):
    peaks = defaultdict(dict)
    for (unit, day), values in unit_days(sf001).items():
        peaks[unit][day] = max(values.values())
    starts = defaultdict(set)
    for unit, start in duckdb.sql(f"SELECT DUID, CAST(START_DATE AS DATE) FROM '{sf001}/dispatch_unit.parquet'").fetchall():
        starts[unit].add(start)
    wanted = set()
    for unit, own in peaks.items():
        days = sorted(own)
        for first in level_runs(np.array([own[d] for d in days]))[1:]:
            near = [s for s in starts[unit] if abs((s - days[first]).days) <= 7]
            wanted.add((unit, days[first], min(near, key=lambda s: (abs((s - days[first]).days), s), default=None)))
    got = meters.unit_capacity_changes(spark, sf001).collect()
    assert {(r.DUID, r.changed_on, r.registry_date) for r in got} == wanted and len(got) == len(wanted)
    for r in got:
        before = [v for d, v in peaks[r.DUID].items() if d < r.changed_on][-3:]
        assert r.peak_before != r.peak_after and len(before) == 3


def test_level_runs_are_the_best_cut():
    chance = random.Random(4)
    for n in [0, 1, 5, *range(6, 13)] * 3:
        values = [round(chance.choice([2.0, 5.0]) + chance.gauss(0, 0.3), 2) for _ in range(n)]
        if n % 4 == 0:
            values = sorted(values)
        got = level_runs(np.array(values)).tolist()
        if n < 6:
            assert got == [0][:n]
            continue
        noise = np.mean(np.diff(values) ** 2) / 2

        def total(cuts):
            runs = [values[a:b] for a, b in zip(cuts, [*cuts[1:], n])]
            return math.inf if min(map(len, runs)) < 3 else sum(np.var(r) * len(r) for r in runs) + 3 * math.log(n) * noise * (len(runs) - 1)

        best = min(total([0, *cut]) for k in range(n // 3) for cut in itertools.combinations(range(1, n), k))
        assert total(got) == pytest.approx(best)
    assert level_runs(np.full(40, 0.1)).tolist() == [0]
    assert level_runs(np.array([1.0] * 30 + [4.0] * 30 + [1.0] * 30) + np.tile([0, 0.01, 0.02], 30)).tolist() == [0, 30, 60]


def closed_sets(present, stamps, least):
    """All closed sets by intersecting the missing units of stamps until nothing new comes."""
    missing = [frozenset(u for u, own in present.items() if min(own) < s < max(own) and s not in own) for s in stamps]
    found = set(missing)
    while True:
        new = {a & b for a in found for b in missing} - found
        if not new:
            break
        found |= new
    support = {s: sum(s <= m for m in missing) for s in found if len(s) > 1}
    return {tuple(sorted(s)): n for s, n in support.items() if n >= least}


@pytest.mark.parametrize("share", [0.005, 0.05])
def test_units_missing_together_on_invented_gaps(spark, share):
    chance = random.Random(6)
    stamps = [dt.datetime(2025, 1, 1) + dt.timedelta(minutes=30 * i) for i in range(120)]
    present = {f"U{u}": set(stamps[u:]) for u in range(9)}
    for units, count in (((0, 1, 2), 9), ((1, 2, 3, 4), 6), ((5, 6), 3), ((0, 5), 1), (range(9), 2)):
        for stamp in chance.sample(stamps[10:-5], count):
            for u in units:
                present[f"U{u}"].discard(stamp)
    rows = [(s, u, None) for u, own in present.items() for s in own for _ in range(chance.randint(1, 2))]
    found = meters.missing_together(spark.createDataFrame(rows, "SETTLEMENTDATE timestamp_ntz, DUID string, ENERGY_MWH double"), share).collect()
    seen = sorted({r[0] for r in rows})
    assert {tuple(r.members): r.support for r in found} == closed_sets(present, seen, max(2, math.ceil(share * len(seen))))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_units_missing_together(spark, request, data):
    root = request.getfixturevalue(data)
    present = defaultdict(set)
    for unit, stamp in duckdb.sql(f"SELECT DISTINCT DUID, SETTLEMENTDATE FROM '{root}/unit_meter.parquet'").fetchall():
        present[unit].add(stamp)
    stamps = sorted(set().union(*present.values()))
    got = meters.units_missing_together(spark, root).collect()
    assert got and {tuple(r.duids): r.n_missing for r in got} == closed_sets(present, stamps, max(2, 0.005 * len(stamps)))
    assert all(r.n_units == len(r.duids) and r.duids == sorted(r.duids) for r in got)
