"""Approximate quantiles: every answer must be a group value within 1% rank error."""

import os

import pytest

from gridmarket.plans import prices as p
from tests.oracle import duckdb_rows

TARGETS = "('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1')"


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, table, measure, out", [
    (p.price_quantiles_approx, "dispatch_price", "RRP", "rrp"),
    (p.demand_quantiles_approx, "dispatch_region_sum", "TOTALDEMAND", "total_demand"),
])
def test_rank_error_within_one_percent(spark, root_name, job, table, measure, out):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    values = duckdb_rows(root, f"""SELECT REGIONID, {measure} AS v FROM {table}
        WHERE SETTLEMENTDATE IS NOT NULL AND REGIONID IN {TARGETS} AND INTERVENTION = 0 AND {measure} IS NOT NULL""")
    got = job(spark, root).toPandas()
    assert len(got) == values.REGIONID.nunique() * len(got.p.unique())
    for rec in got.itertuples(index=False):
        vs = values.loc[values.REGIONID == rec.REGIONID, "v"]
        q = getattr(rec, out)
        n = len(vs)
        assert (vs == q).any()
        assert (vs < q).sum() <= (rec.p + 0.01) * n
        assert (vs <= q).sum() >= (rec.p - 0.01) * n


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_distinct_units_within_five_percent(spark, root_name):
    from gridmarket.plans import units as u
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    exact = duckdb_rows(root, f"""SELECT REGIONID, CAST(SETTLEMENTDATE - INTERVAL 5 MINUTE AS DATE) AS trading_date,
        count(DISTINCT DUID) AS n FROM {u._V} v WHERE SCADAVALUE IS NOT NULL GROUP BY 1, 2""")
    got = u.distinct_units_approx(spark, root).toPandas()
    assert len(got) == len(exact)
    merged = got.merge(exact.assign(trading_date=exact.trading_date.dt.date), on=["REGIONID", "trading_date"])
    assert len(merged) == len(exact)
    small = merged.n < 20
    assert (merged.n_units[small] == merged.n[small]).all()
    assert ((merged.n_units - merged.n).abs() <= 0.05 * merged.n).all()
