"""Test the reports against hand-computed results, including ties and boundary values."""

import math
from datetime import date, datetime, timedelta

from meterlake.reports import queries
from tests.builders import NOON, ride, make_zone_row
from tests.compare import assert_same_rows


def make_rides(count, start_ts=NOON, **overrides):
    return [ride(at=start_ts + timedelta(seconds=i), **overrides) for i in range(count)]


def test_day_parts_change_on_the_hour_and_ties_sort_by_name(result_of):
    timestamps = [
        NOON.replace(hour=5, minute=59),
        NOON.replace(hour=6),
        NOON.replace(hour=11),
        NOON.replace(hour=18),
    ]
    rides = [
        ride(at=ts, fare_amount=fare)
        for ts, fare in zip(timestamps, (4.0, 10.0, 15.0, 7.0))
    ]
    expected = [
        ("morning", 2, 12.5, 2.0),
        ("evening", 1, 7.0, 2.0),
        ("night", 1, 4.0, 2.0),
    ]
    assert_same_rows(
        result_of(queries.demand_by_day_part, rides + rides), expected, ordered=True
    )


def test_rides_by_hour_uses_wall_clock_time_in_dst_gap(result_of):
    gap_ts = datetime(2025, 3, 9, 2, 30)
    rides = [
        ride(at=datetime(2025, 3, 8, 23, 59, 59, 999_999)),
        ride(at=datetime(2025, 3, 9)),
        *make_rides(2, gap_ts),
    ]
    rides += [ride(trip_distance=0.0), rides[0]]
    assert_same_rows(
        result_of(queries.rides_by_hour, rides), [(0, 1), (2, 2), (23, 1)], ordered=True
    )


def test_zone_demand_breaks_ties_by_id_with_nulls_first(result_of):
    pickups = {9: 1, 4: 1, None: 1, 999: 3}
    rides = [
        row
        for zone, count in pickups.items()
        for row in make_rides(count, pu_location_id=zone)
    ]
    assert_same_rows(
        result_of(queries.pickup_zone_demand, rides),
        [(999, 3), (None, 1), (4, 1), (9, 1)],
        ordered=True,
    )


def test_fare_per_mile_is_mean_of_per_ride_ratios(result_of):
    rides = [
        ride(trip_distance=1.0),
        ride(seconds=1200, trip_distance=2.5, fare_amount=5.0),
    ]
    assert_same_rows(
        result_of(queries.fare_by_distance_band, rides),
        [("1-3 miles", 2, 15.0, 7.5, 6.0)],
    )


def test_monthly_revenue_respects_year_boundaries(result_of):
    boundaries = [
        datetime(year, 1, 1) - timedelta(microseconds=offset)
        for year in (2025, 2026)
        for offset in (0, 1)
    ]
    rides = [ride(at=ts) for ts in boundaries] + [
        ride(at=datetime(2025, 1, 2), total_amount=None)
    ]
    assert_same_rows(
        result_of(queries.monthly_revenue, rides),
        [(1, 2, 10.0, 10.0), (12, 1, 10.0, 10.0)],
    )


def test_adjacent_and_zero_duration_rides_do_not_increase_peak_concurrency(result_of):
    late_night = datetime(2025, 3, 4, 23, 50)
    rides = [ride(), ride(at=NOON + timedelta(minutes=10)), *make_rides(3, seconds=0)]
    rides += [
        ride(at=late_night, seconds=1200),
        ride(at=late_night),
        ride(at=datetime(2024, 12, 31, 23), seconds=7200),
    ]
    result = result_of(queries.peak_rides_in_progress, rides)
    expected = [
        (date(2025, 1, 1), 1, datetime(2025, 1, 1), 1),
        (date(2025, 3, 4), 2, late_night, 0),
        (date(2025, 3, 5), 1, datetime(2025, 3, 5), 1),
    ]
    assert result.count() == 365
    assert_same_rows(result.where("peak_rides > 0 OR peak_at IS NOT NULL"), expected)


def test_spike_requires_five_pickups_and_more_than_three_times_baseline(result_of):
    spike_ts = datetime(2025, 1, 29, 12)
    prior_weeks = [spike_ts - timedelta(weeks=week) for week in range(1, 5)]
    baseline_rides = [
        row
        for ts in prior_weeks
        for zone in (1, 2)
        for row in make_rides(2, ts, pu_location_id=zone)
    ]
    pickups = {1: 6, 2: 7, 3: 5, 4: 4}
    current_rides = [
        row
        for zone, count in pickups.items()
        for row in make_rides(count, spike_ts, pu_location_id=zone)
    ]
    expected = [(2, spike_ts.date(), 7, 2.0, 3.5), (3, spike_ts.date(), 5, 0.0, None)]
    assert_same_rows(
        result_of(queries.zone_demand_spikes, baseline_rides + current_rides), expected
    )


def test_passenger_count_imputation_by_zone_and_hour_requires_five_observations(
    result_of,
):
    rides = make_rides(5, passenger_count=4) + make_rides(4, pu_location_id=2)
    rides += [ride(at=NOON.replace(month=4), pu_location_id=3, passenger_count=6)]
    rides += [
        ride(seconds=1, pu_location_id=zone, passenger_count=None) for zone in (1, 2)
    ]
    rides += [ride(at=NOON.replace(year=2024), passenger_count=9)]
    assert_same_rows(
        result_of(queries.passenger_volume_estimate, rides),
        [(3, 11, 2, 24, 31.0), (4, 1, 0, 6, 6.0)],
    )


def test_seven_day_moving_average_includes_days_without_rides(result_of):
    rides = [
        ride(at=datetime(2025, 1, 1), total_amount=7.0),
        ride(at=datetime(2025, 1, 8), total_amount=14.0),
    ]
    daily_df = result_of(queries.daily_revenue_trend, rides).where(
        "pickup_date BETWEEN '2025-01-06' AND '2025-01-08'"
    )
    expected = [(None, 700, None), (100.0, 700, None), (200.0, 2100, 2.0)]
    assert_same_rows(
        daily_df.select("avg_7d_cents", "ytd_cents", "week_ratio"), expected
    )


def test_borough_rollup_is_case_sensitive_and_groups_unknown_zones(result_of):
    zones = [
        make_zone_row(1, "North", "Quay"),
        make_zone_row(2, "NORTH", "Hill"),
        make_zone_row(3, None, "Moor"),
    ]
    rides = [*make_rides(2), ride(pu_location_id=2, total_amount=None)]
    rides += [ride(pu_location_id=location_id) for location_id in (3, 9, None)]
    expected = [
        ("zone", "North", 1, "Quay", 2, 20.0),
        ("zone", "NORTH", 2, "Hill", 1, None),
        ("zone", "Unknown", 3, "Moor", 1, 10.0),
        ("zone", "Unknown", 9, None, 1, 10.0),
        ("zone", "Unknown", None, None, 1, 10.0),
        ("borough", "North", None, None, 2, 20.0),
        ("borough", "NORTH", None, None, 1, None),
        ("borough", "Unknown", None, None, 3, 30.0),
        ("total", None, None, None, 6, 50.0),
    ]
    assert_same_rows(
        result_of(queries.borough_demand_rollup, rides, zones=zones), expected
    )


def test_correlation_averages_tied_ranks_and_is_null_for_constant_columns(result_of):
    pairs = [(1.0, 1.0), (2.0, 1.0), (6.0, 4.0)]
    rides = [
        ride(vendor_id=i, trip_distance=miles, fare_amount=fare)
        for i, (miles, fare) in enumerate(pairs)
    ]
    expected = [
        ("trip_distance", "trip_minutes", 3, None, None),
        (
            "trip_distance",
            "fare_amount",
            3,
            9 / math.sqrt(14 * 6),
            1.5 / math.sqrt(2 * 1.5),
        ),
        ("trip_minutes", "fare_amount", 3, None, None),
    ]
    assert_same_rows(
        result_of(queries.distance_duration_fare_correlation, rides), expected
    )


def test_percentiles_are_interpolated_including_duplicate_values(result_of):
    rides = [
        *make_rides(2, trip_distance=5.0),
        ride(vendor_id=2, trip_distance=3.0, fare_amount=30.0),
    ]
    expected = [
        ("3-6 miles", "fare_amount", 3, 10.0, 10.0, 20.0, 28.0, 29.6),
        ("3-6 miles", "trip_minutes", 3, 10.0, 10.0, 10.0, 10.0, 10.0),
        ("3-6 miles", "fare_per_mile", 3, 2.0, 2.0, 6.0, 9.2, 9.84),
    ]
    assert_same_rows(result_of(queries.fare_percentiles_by_band, rides), expected)


def test_revenue_components_include_negative_charges_and_count_nulls_as_unreported(
    result_of,
):
    rides = [ride(tip_amount=6.0, airport_fee=None), ride(vendor_id=2, tip_amount=-1.0)]
    result = result_of(
        queries.revenue_components, [*rides, ride(at=NOON.replace(year=2024))]
    )
    expected = [
        (3, "fare_amount", 2000, 2, 0, 0.8),
        (3, "tip_amount", 500, 1, 0, 0.2),
        (3, "airport_fee", 0, 0, 1, 0.0),
    ]
    assert result.count() == 9
    assert_same_rows(
        result.where("amount_cents != 0 OR unreported_rides > 0"), expected
    )


def test_revenue_maturity_treats_rides_in_earlier_files_as_on_time(result_of):
    totals = {2: 10.0, 3: 20.0, 5: 70.0}
    rides = [
        ride(vendor_id=month, file_month=date(2025, month, 1), total_amount=total)
        for month, total in totals.items()
    ]
    expected = [(3, 0, 2, 3000, 2 / 3, 0.3), (3, 2, 1, 7000, 1.0, 1.0)]
    assert_same_rows(result_of(queries.revenue_maturity, rides), expected)


def test_intra_zone_route_is_its_own_reverse_route(result_of):
    routes = [(2, 1), (3, 3), (1, 3), (1, None)]
    rides = [ride(), ride(seconds=900, fare_amount=20.0)]
    rides += [ride(pu_location_id=src, do_location_id=dst) for src, dst in routes]
    expected = [
        (1, 2, 2, 15.0, 12.5, 1),
        (2, 1, 1, 10.0, 10.0, 2),
        (3, 3, 1, 10.0, 10.0, 1),
        (1, 3, 1, 10.0, 10.0, 0),
    ]
    assert_same_rows(result_of(queries.route_matrix, rides), expected)


def test_tip_rate_excludes_fares_of_rides_with_null_tips(result_of):
    rides = [
        ride(vendor_id=i, tip_amount=tip) for i, tip in enumerate([5.0, 0.0, None])
    ]
    rides.append(ride(vendor_id=9, payment_type=None, fare_amount=0.0, tip_amount=1.0))
    expected = [
        (1, "afternoon", 3, 1, 0.75, 0.25),
        (None, "afternoon", 1, 1, 0.25, None),
    ]
    assert_same_rows(result_of(queries.tipping_by_payment_type, rides), expected)


def test_top_destinations_break_ties_by_id_and_compute_shares_over_all_destinations(
    result_of,
):
    rides = make_rides(2, do_location_id=7) + [
        ride(do_location_id=dst) for dst in (5, 1, 3, None)
    ]
    expected = [
        (1, "afternoon", 1, 7, 2, 0.4),
        (1, "afternoon", 2, 1, 1, 0.2),
        (1, "afternoon", 3, 3, 1, 0.2),
    ]
    assert_same_rows(result_of(queries.top_destinations_per_zone, rides), expected)


def test_weekday_demand_counts_53_wednesdays_and_excludes_zero_durations_from_speed(
    result_of,
):
    wednesday = NOON + timedelta(days=1)
    rides = [
        ride(seconds=0),
        *(ride(at=wednesday, seconds=seconds) for seconds in (0, 600, 1200)),
    ]
    result = result_of(queries.weekday_hour_demand, rides)
    assert result.count() == 168
    assert_same_rows(
        result.where("total_rides > 0"),
        [(2, 12, 1, 1 / 52, None), (3, 12, 3, 3 / 53, 9.0)],
    )


def test_net_flow_excludes_only_the_endpoint_with_null_zone(result_of):
    rides = [
        ride(do_location_id=None),
        ride(seconds=7200, pu_location_id=None, do_location_id=1),
    ]
    result = result_of(queries.zone_hourly_net_flow, rides)
    expected = [(1, 12, 1, 0, -1, -1), (1, 13, 0, 0, 0, -1), (1, 14, 0, 1, 1, 0)]
    assert result.count() == 24
    assert_same_rows(result.where("net_flow != 0 OR running_net != 0"), expected)


def test_tied_zones_share_rank_and_growth_from_zero_is_null(result_of):
    pickups = {(1, 1): 2, (2, 1): 2, (1, 2): 1, (3, 2): 3}
    rides = [
        row
        for (location_id, month), count in pickups.items()
        for row in make_rides(
            count, NOON.replace(month=month), pu_location_id=location_id
        )
    ]
    january = [
        (1, 1, 2, 1, None, None),
        (2, 1, 2, 1, None, None),
        (3, 1, 0, 3, None, None),
    ]
    february = [(1, 2, 1, 2, -1, 0.5), (2, 2, 0, 3, -2, 0.0), (3, 2, 3, 1, 2, None)]
    result = result_of(queries.zone_monthly_growth, rides)
    assert result.count() == 36
    assert_same_rows(result.where("pickup_month <= 2"), january + february)


def test_peak_hour_ties_resolve_to_earliest_and_weekend_starts_at_midnight(result_of):
    saturday = datetime(2025, 3, 8)
    rides = [
        ride(),
        ride(at=saturday - timedelta(microseconds=1)),
        ride(at=saturday),
        ride(pu_location_id=None),
    ]
    expected = [(1, "weekday", 2, 12, 1, 0.5), (1, "weekend", 1, 0, 1, 1.0)]
    assert_same_rows(result_of(queries.zone_peak_hours, rides), expected)
