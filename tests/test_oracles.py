"""Each job against DuckDB SQL that states its result, on sf0.01 and on the odd-rows tables."""

import os

import pytest

from gridmarket.plans import bids, series
from gridmarket.plans import prices as p
from gridmarket.plans import quality as q
from gridmarket.plans import units as u
from tests.oracle import assert_matches_sql

CASES = [
    ("missing_intervals", q.missing_intervals, q.MISSING_INTERVALS_SQL),
    ("duplicate_keys", q.duplicate_keys, q.DUPLICATE_KEYS_SQL),
    ("latest_price_version", q.latest_price_version, q.LATEST_PRICE_VERSION_SQL),
    ("latest_demand_version", q.latest_demand_version, q.LATEST_DEMAND_VERSION_SQL),
    ("price_revisions", q.price_revisions, q.PRICE_REVISIONS_SQL),
    ("intervention_intervals", q.intervention_intervals, q.INTERVENTION_INTERVALS_SQL),
    ("region_code_audit", q.region_code_audit, q.REGION_CODE_AUDIT_SQL),
    ("daily_price_summary", p.daily_price_summary, p.DAILY_PRICE_SUMMARY_SQL),
    ("demand_weighted_price", p.demand_weighted_price, p.DEMAND_WEIGHTED_PRICE_SQL),
    ("price_demand_correlation", p.price_demand_correlation, p.PRICE_DEMAND_CORRELATION_SQL),
    ("price_spike_episodes", p.price_spike_episodes, p.PRICE_SPIKE_EPISODES_SQL),
    ("negative_price_share", p.negative_price_share, p.NEGATIVE_PRICE_SHARE_SQL),
    ("top_price_intervals", p.top_price_intervals, p.TOP_PRICE_INTERVALS_SQL),
    ("price_percentiles", p.price_percentiles, p.PRICE_PERCENTILES_SQL),
    ("half_hour_price", p.half_hour_price, p.HALF_HOUR_PRICE_SQL),
    ("region_price_spread", p.region_price_spread, p.REGION_PRICE_SPREAD_SQL),
    ("price_by_region_wide", p.price_by_region_wide, p.PRICE_BY_REGION_WIDE_SQL),
    ("rolling_price_mean", p.rolling_price_mean, p.ROLLING_PRICE_MEAN_SQL),
    ("price_demand_changes", p.price_demand_changes, p.PRICE_DEMAND_CHANGES_SQL),
    ("peak_demand_daily", p.peak_demand_daily, p.PEAK_DEMAND_DAILY_SQL),
    ("regional_market_value", p.regional_market_value, p.REGIONAL_MARKET_VALUE_SQL),
    ("price_volatility_daily", p.price_volatility_daily, p.PRICE_VOLATILITY_DAILY_SQL),
    ("interconnector_flow_daily", p.interconnector_flow_daily, p.INTERCONNECTOR_FLOW_DAILY_SQL),
    ("price_limit_episodes", p.price_limit_episodes, p.PRICE_LIMIT_EPISODES_SQL),
    ("scada_latest_version", u.scada_latest_version, u.SCADA_LATEST_VERSION_SQL),
    ("late_scada_summary", u.late_scada_summary, u.LATE_SCADA_SUMMARY_SQL),
    ("scada_orphan_readings", u.scada_orphan_readings, u.SCADA_ORPHAN_READINGS_SQL),
    ("unit_activity_span", u.unit_activity_span, u.UNIT_ACTIVITY_SPAN_SQL),
    ("unit_outage_episodes", u.unit_outage_episodes, u.UNIT_OUTAGE_EPISODES_SQL),
    ("unit_energy_daily", u.unit_energy_daily, u.UNIT_ENERGY_DAILY_SQL),
    ("unit_ramp_max", u.unit_ramp_max, u.UNIT_RAMP_MAX_SQL),
    ("scada_capacity_breaches", u.scada_capacity_breaches, u.SCADA_CAPACITY_BREACHES_SQL),
    ("scada_registry_asof", u.scada_registry_asof, u.SCADA_REGISTRY_ASOF_SQL),
    ("region_generation_hourly", u.region_generation_hourly, u.REGION_GENERATION_HOURLY_SQL),
    ("fuel_mix_daily", u.fuel_mix_daily, u.FUEL_MIX_DAILY_SQL),
    ("unit_capacity_factor", u.unit_capacity_factor, u.UNIT_CAPACITY_FACTOR_SQL),
    ("participant_energy_monthly", u.participant_energy_monthly, u.PARTICIPANT_ENERGY_MONTHLY_SQL),
    ("generation_vs_demand", u.generation_vs_demand, u.GENERATION_VS_DEMAND_SQL),
    ("residual_demand", u.residual_demand, u.RESIDUAL_DEMAND_SQL),
    ("battery_cycles_daily", u.battery_cycles_daily, u.BATTERY_CYCLES_DAILY_SQL),
    ("unit_market_value_daily", u.unit_market_value_daily, u.UNIT_MARKET_VALUE_DAILY_SQL),
    ("unit_bid_availability", bids.unit_bid_availability, bids.UNIT_BID_AVAILABILITY_SQL),
    ("region_supply_margin", bids.region_supply_margin, bids.REGION_SUPPLY_MARGIN_SQL),
    ("complete_price_demand", series.complete_price_demand, series.COMPLETE_PRICE_DEMAND_SQL),
    ("forecast_features", series.forecast_features, series.FORECAST_FEATURES_SQL),
    ("energy_cube_monthly", u.energy_cube_monthly, u.ENERGY_CUBE_MONTHLY_SQL),
    ("unit_registry_current", u.unit_registry_current, u.UNIT_REGISTRY_CURRENT_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, root_name, name, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    assert_matches_sql(job(spark, root), root, sql)
