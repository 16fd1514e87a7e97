"""Every job by name, for the command line.

Each job takes a session and the folder holding the market tables
(``<folder>/<table>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

from gridmarket.plans import (arbitrage, bids, dispatch, flows, history, meters, models, price_summaries, prices, quality, reports, series,
                              stores, units)
from gridmarket.streaming import jobs as streaming, silence

JOBS = {
    # merged price and demand export and its parts
    "price_demand_export": dispatch.price_demand_export,
    "dispatch_prices": dispatch.dispatch_prices,
    "dispatch_demand": dispatch.dispatch_demand,
    "network_energy_hourly": dispatch.network_energy_hourly,
    "scan_table": dispatch.scan_table_job,
    "record_count": dispatch.record_count,
    "unmatched_price_demand": dispatch.unmatched_price_demand,
    # data quality
    "missing_intervals": quality.missing_intervals,
    "duplicate_keys": quality.duplicate_keys,
    "latest_price_version": quality.latest_price_version,
    "latest_demand_version": quality.latest_demand_version,
    "price_revisions": quality.price_revisions,
    "intervention_intervals": quality.intervention_intervals,
    "region_code_audit": quality.region_code_audit,
    # price and demand statistics
    "daily_price_summary": prices.daily_price_summary,
    "demand_weighted_price": prices.demand_weighted_price,
    "price_demand_correlation": prices.price_demand_correlation,
    "price_spike_episodes": prices.price_spike_episodes,
    "negative_price_share": prices.negative_price_share,
    "top_price_intervals": prices.top_price_intervals,
    "price_percentiles": prices.price_percentiles,
    "price_quantiles_approx": prices.price_quantiles_approx,
    "demand_quantiles_approx": prices.demand_quantiles_approx,
    "half_hour_price": prices.half_hour_price,
    "region_price_spread": prices.region_price_spread,
    "price_by_region_wide": prices.price_by_region_wide,
    "rolling_price_mean": prices.rolling_price_mean,
    "price_demand_changes": prices.price_demand_changes,
    "peak_demand_daily": prices.peak_demand_daily,
    "regional_market_value": prices.regional_market_value,
    "price_volatility_daily": prices.price_volatility_daily,
    "interconnector_flow_daily": prices.interconnector_flow_daily,
    "price_limit_episodes": prices.price_limit_episodes,
    # flows between regions and storage revenue
    "region_supply_origin": flows.region_supply_origin,
    "interconnector_metering_check": flows.interconnector_metering_check,
    "battery_arbitrage_daily": arbitrage.battery_arbitrage_daily,
    # unit telemetry and registry
    "scada_latest_version": units.scada_latest_version,
    "late_scada_summary": units.late_scada_summary,
    "scada_orphan_readings": units.scada_orphan_readings,
    "unit_activity_span": units.unit_activity_span,
    "unit_outage_episodes": units.unit_outage_episodes,
    "unit_energy_daily": units.unit_energy_daily,
    "unit_ramp_max": units.unit_ramp_max,
    "scada_capacity_breaches": units.scada_capacity_breaches,
    "scada_registry_asof": units.scada_registry_asof,
    "region_generation_hourly": units.region_generation_hourly,
    "fuel_mix_daily": units.fuel_mix_daily,
    "unit_capacity_factor": units.unit_capacity_factor,
    "participant_energy_monthly": units.participant_energy_monthly,
    "generation_vs_demand": units.generation_vs_demand,
    "residual_demand": units.residual_demand,
    "battery_cycles_daily": units.battery_cycles_daily,
    "unit_market_value_daily": units.unit_market_value_daily,
    "distinct_units_approx": units.distinct_units_approx,
    "unit_registry_current": units.unit_registry_current,
    "energy_cube_monthly": units.energy_cube_monthly,
    # what held when
    "registry_timeline": history.registry_timeline,
    "price_publication_history": history.price_publication_history,
    "price_quantile_store": price_summaries.price_quantile_store,
    # settlement meters
    "copied_meter_days": meters.copied_meter_days,
    "unit_capacity_changes": meters.unit_capacity_changes,
    "units_missing_together": meters.units_missing_together,
    # offered capacity
    "unit_bid_availability": bids.unit_bid_availability,
    "region_supply_margin": bids.region_supply_margin,
    # raw report files
    "report_file_audit": reports.report_file_audit,
    "report_price_rows": reports.report_price_rows,
    "report_region_sum_rows": reports.report_region_sum_rows,
    "report_unit_scada_rows": reports.report_unit_scada_rows,
    "report_recovery_split_rows": reports.report_recovery_split_rows,
    "report_layouts": reports.report_layouts,
    "report_bad_records": reports.report_bad_records,
    "report_ingest": reports.report_ingest,
    "incremental_report_ingest": reports.incremental_report_ingest,
    "report_price_demand_export": reports.report_price_demand_export,
    # keyed stores
    "price_demand_upsert": stores.price_demand_upsert,
    "scada_store_merge": stores.scada_store_merge,
    # streaming
    "stream_price_demand_join": streaming.stream_price_demand_join,
    "stream_region_generation": streaming.stream_region_generation,
    "stream_price_alerts": streaming.stream_price_alerts,
    "stream_report_ingest": streaming.stream_report_ingest,
    "stream_unit_latest_state": streaming.stream_unit_latest_state,
    "stream_silent_units": silence.stream_silent_units,
    # model inputs and day-ahead forecasts
    "complete_price_demand": series.complete_price_demand,
    "forecast_features": series.forecast_features,
    "day_ahead_forecast_run": series.day_ahead_forecast_run,
    # models
    "demand_forecast": models.demand_forecast,
    "price_forecast": models.price_forecast,
    "daily_profile_clusters": models.daily_profile_clusters,
    "demand_forecast_accuracy": models.demand_forecast_accuracy,
}
