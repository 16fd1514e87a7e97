"""Keyed stores: any split and order of batches, applied twice, gives the single-batch table."""

import os

import pytest

from gridmarket.plans import stores as s
from gridmarket.sources.tables import read_table
from tests.oracle import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_upsert_matches_sql(spark, root_name, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    assert_matches_sql(s.price_demand_upsert(spark, root, os.path.join(scratch, "st")), root,
                       s.PRICE_DEMAND_UPSERT_SQL)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_scada_store_matches_sql(spark, root_name, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    assert_matches_sql(s.scada_store_merge(spark, root, os.path.join(scratch, "st")), root, s.SCADA_STORE_MERGE_SQL)


def test_upsert_batches_in_any_order_and_twice(spark, odd, scratch):
    price = read_table(spark, odd, "dispatch_price")
    demand = read_table(spark, odd, "dispatch_region_sum")
    p_parts = price.randomSplit([1.0, 1.0, 1.0], seed=7)
    d_parts = demand.randomSplit([1.0, 1.0], seed=3)
    store = os.path.join(scratch, "st")
    # newest-first order, then every batch again
    for part in [p_parts[2], d_parts[1], p_parts[0], d_parts[0], p_parts[1]] + p_parts:
        is_price = "RRP" in part.columns
        s.merge_price_demand(s.price_demand_batch(part if is_price else None, None if is_price else part), store)
    got = s.read_price_demand_store(spark, store).toPandas()
    once = s.price_demand_upsert(spark, odd, os.path.join(scratch, "once")).toPandas()
    assert_same_rows(got, once)


def test_scada_batches_in_any_order_and_twice(spark, odd, scratch):
    rows = read_table(spark, odd, "unit_scada")
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=11)
    store = os.path.join(scratch, "st")
    for part in [parts[1], parts[2], parts[0], parts[1]]:
        s.merge_scada(part, store)
    got = s.read_scada_store(spark, store).toPandas()
    once = s.scada_store_merge(spark, odd, os.path.join(scratch, "once")).toPandas()
    assert_same_rows(got, once)
