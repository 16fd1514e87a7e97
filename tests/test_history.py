"""Registry timelines and published prices against plain readings of their rows at many moments."""

import datetime as dt
import random

import pytest

from gridmarket.operators.versions import latest_regional_version
from gridmarket.plans import history as h
from gridmarket.sources.tables import read_table
from tests.oracle import assert_matches_sql

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, data):
    root = request.getfixturevalue(data)
    assert_matches_sql(h.registry_timeline(spark, root), root, h.REGISTRY_TIMELINE_SQL)
    assert_matches_sql(h.price_publication_history(spark, root), root, h.PRICE_PUBLICATION_HISTORY_SQL)


def test_timeline_shows_the_version_of_every_day(spark):
    chance = random.Random(2)
    versions = []
    for unit in range(30):
        for start in chance.sample(range(12), chance.randint(1, 5)):
            end = None if chance.random() < 0.2 else START + DAY * (start + chance.randint(-1, 8))
            versions.append((f"U{unit}", START + DAY * start, end, "R", chance.choice(["Wind", None]), "P", float(start)))
    schema = "DUID string, START_DATE timestamp_ntz, END_DATE timestamp_ntz, REGIONID string, FUELTYPE string, PARTICIPANTID string, REGISTEREDCAPACITY double"
    rows = h.disjoint_versions(spark.createDataFrame(versions, schema)).collect()
    for unit in {v[0] for v in versions}:
        own = [v for v in versions if v[0] == unit and (v[2] is None or v[2] > v[1])]
        line = sorted((r for r in rows if r.DUID == unit), key=lambda r: r.valid_from)
        assert all(a.valid_to == b.valid_from and a.START_DATE != b.START_DATE for a, b in zip(line, line[1:]))
        for day in (START + DAY * n for n in range(-2, 25)):
            holding = max((v[1] for v in own if v[1] <= day and (v[2] is None or v[2] > day)), default=None)
            at = [r for r in line if r.valid_from <= day and (r.valid_to is None or r.valid_to > day)]
            inside = own and min(v[1] for v in own) <= day and any(v[2] is None or v[2] > day for v in own)
            assert len(at) == bool(inside)
            if inside:
                assert (at[0].START_DATE, at[0].is_gap) == (holding, holding is None)


def test_past_states_of_the_price_table(spark, odd):
    prices = read_table(spark, odd, "dispatch_price")
    periods = h.publication_periods(prices).cache()
    moments = [r[0] for r in prices.select("LASTCHANGED").distinct().orderBy("LASTCHANGED").collect()]
    for moment in (moments[0] - DAY, moments[len(moments) // 2], moments[-40], moments[-1]):
        known = latest_regional_version(prices.where(prices.LASTCHANGED <= moment), "RRP").select(*h.PRICE_KEY, "RRP")
        then = h.prices_as_published(periods, str(moment))
        assert then.exceptAll(known).isEmpty() and known.exceptAll(then).isEmpty()
    periods.unpersist()
