"""Registry of the reports, audits and models that can be run by name against a lake's layers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterlake.cleaning import accounting, quarantine
from meterlake.models import (
    anomalies,
    demand_forecast,
    durations,
    fares,
    holdout,
    tips,
    zone_profiles,
)
from meterlake.network import communities, flow_rank, travel_times
from meterlake.plans.lake import Lake
from meterlake.profiling import sampling, sketches
from meterlake.quality import (
    billing,
    coverage,
    drift,
    duplicates,
    near_duplicates,
    vendors,
)
from meterlake.reports import demand, distributions, fleet, revenue, routes


def _read_raw(lake: Lake) -> DataFrame:
    return lake.raw.as_rides(lake.month_in_name)


def _read_processed(lake: Lake) -> DataFrame:
    return lake.processed.read()


def _read_numbered(lake: Lake) -> DataFrame:
    return lake.numbered_rides()


def _run_duration_model(lake: Lake) -> DataFrame:
    return durations.predict_durations(
        _read_numbered(lake), holdout.get_holdout_cutoff(lake.year)
    ).predictions


def _run_tip_model(lake: Lake) -> DataFrame:
    return tips.predict_generous_tips(
        _read_numbered(lake), holdout.get_holdout_cutoff(lake.year)
    ).predictions


ANALYSES: dict[str, Callable[[Lake], DataFrame]] = {
    "approx_frequent_routes": lambda lake: sketches.frequent_routes(
        lake.raw.records().where(lake.rules.keeps())
    ),
    "approx_raw_profile": lambda lake: sketches.approximate_profile(lake.raw.records()),
    "borough_demand_rollup": lambda lake: demand.borough_demand_rollup(
        _read_processed(lake), lake.zones()
    ),
    "code_value_audit": lambda lake: vendors.code_value_audit(_read_raw(lake)),
    "daily_revenue_trend": lambda lake: revenue.daily_revenue_trend(
        _read_processed(lake), lake.year
    ),
    "distance_duration_fare_correlation": lambda lake: distributions.correlations(
        _read_processed(lake)
    ),
    "duplicate_conflicts": lambda lake: duplicates.duplicate_conflicts(_read_raw(lake)),
    "fare_model": lambda lake: fares.fit_fares(_read_processed(lake)),
    "fare_percentiles_by_band": lambda lake: distributions.fare_percentiles_by_band(
        _read_processed(lake)
    ),
    "file_verdicts": lambda lake: quarantine.evaluate_file_quality(
        _read_raw(lake), lake.rules
    ),
    "generous_tip_model": _run_tip_model,
    "landed_file_contribution": lambda lake: accounting.count_outcomes_by_file(
        lake.raw.records(), lake.rules
    ),
    "late_and_stray_rides": lambda lake: coverage.late_and_stray_rides(_read_raw(lake)),
    "monthly_distribution_drift": lambda lake: drift.monthly_distribution_drift(
        _read_raw(lake)
    ),
    "near_duplicate_clusters": lambda lake: near_duplicates.near_duplicate_clusters(
        _read_numbered(lake)
    ),
    "null_patterns": lambda lake: coverage.null_patterns(lake.raw.records()),
    "passenger_volume_estimate": lambda lake: demand.passenger_volume_estimate(
        _read_processed(lake), lake.year
    ),
    "peak_rides_in_progress": lambda lake: fleet.peak_rides_in_progress(
        _read_processed(lake), lake.year
    ),
    "quarantined_rows": lambda lake: quarantine.triage(
        _read_raw(lake), lake.rules
    ).where("outcome = 'quarantined'"),
    "refund_matching": lambda lake: billing.match_refunds(_read_raw(lake)),
    "removal_audit": lambda lake: accounting.removal_audit(
        lake.raw.records(), lake.rules
    ),
    "revenue_components": lambda lake: revenue.revenue_components(
        _read_processed(lake), lake.year
    ),
    "revenue_maturity": lambda lake: revenue.revenue_maturity(
        _read_numbered(lake), lake.year
    ),
    "revenue_net_of_refunds": lambda lake: billing.revenue_net_of_refunds(
        _read_numbered(lake), _read_raw(lake), lake.year
    ),
    "ride_anomaly_scores": lambda lake: anomalies.score_anomalies(_read_numbered(lake)),
    "ride_key_impact": lambda lake: accounting.ride_key_impact(
        _read_raw(lake), lake.rules
    ),
    "route_fare_outliers": lambda lake: billing.route_fare_outliers(
        _read_numbered(lake)
    ),
    "route_matrix": lambda lake: routes.route_matrix(_read_processed(lake)),
    "rule_preset_impact": lambda lake: accounting.rule_preset_impact(_read_raw(lake)),
    "stratified_ride_sample": lambda lake: sampling.stratified_sample(
        _read_numbered(lake), "pu_location_id"
    ),
    "tipping_by_payment_type": lambda lake: revenue.tipping_by_payment_type(
        _read_processed(lake)
    ),
    "top_destinations_per_zone": lambda lake: routes.top_destinations_per_zone(
        _read_processed(lake)
    ),
    "total_amount_check": lambda lake: billing.total_amount_check(_read_raw(lake)),
    "trip_duration_model": _run_duration_model,
    "unknown_zone_audit": lambda lake: coverage.unknown_zone_audit(
        _read_raw(lake), lake.zones()
    ),
    "vendor_scorecard": lambda lake: vendors.vendor_scorecard(
        _read_raw(lake), lake.rules
    ),
    "vendor_silent_spells": lambda lake: coverage.vendor_silent_spells(
        lake.raw.records(), lake.year
    ),
    "weekday_hour_demand": lambda lake: demand.weekday_hour_demand(
        _read_processed(lake), lake.year
    ),
    "zone_communities": lambda lake: communities.zone_communities(
        _read_processed(lake)
    ),
    "zone_demand_forecast": lambda lake: demand_forecast.forecast_month(
        _read_processed(lake), lake.year
    ).predictions,
    "zone_demand_spikes": lambda lake: demand.zone_demand_spikes(
        _read_processed(lake), lake.year
    ),
    "zone_flow_rank": lambda lake: flow_rank.zone_flow_rank(_read_processed(lake)),
    "zone_hourly_net_flow": lambda lake: demand.zone_hourly_net_flow(
        _read_processed(lake)
    ),
    "zone_monthly_growth": lambda lake: demand.zone_monthly_growth(
        _read_processed(lake), lake.year
    ),
    "zone_peak_hours": lambda lake: demand.zone_peak_hours(_read_processed(lake)),
    "zone_profile_clusters": lambda lake: zone_profiles.cluster_zone_profiles(
        _read_processed(lake)
    ),
    "zone_travel_times": lambda lake: travel_times.zone_travel_times(
        _read_processed(lake)
    ),
}
