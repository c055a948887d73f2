"""Test the data quality audits against hand-computed results, including ties and boundary values."""

import math
from datetime import date, datetime, timedelta

import pytest

from meterlake.corrections.queries import reissue_diff, ride_version_history
from meterlake.operators import by_month
from meterlake.profiling.exact import profile_rides
from meterlake.quality import queries
from meterlake.quality.duplicates import duplicate_conflicts
from tests.builders import NOON, make_df, published, ride, update, make_zone_row
from tests.compare import assert_same_rows, collect_rows


def test_vendor_gap_threshold_is_six_wall_clock_hours_inclusive(result_of):
    start = datetime(2025, 3, 9, 1)
    timestamps = [
        start,
        start + timedelta(hours=6),
        start + timedelta(hours=12, microseconds=-1),
        datetime(2026, 1, 1),
    ]
    rides = [ride(at=ts, trip_distance=0.0) for ts in timestamps] + [
        ride(vendor_id=2),
        ride(vendor_id=None),
    ]
    assert_same_rows(
        result_of(queries.vendor_silent_spells, rides), [(1, start, timestamps[1], 6.0)]
    )


def test_nth_refund_matches_nth_charge_of_same_amount(result_of):
    rides = [
        ride(fare_amount=fare)
        for fare in (-10.0, 10.0, 10.004, -10.0, -10.0, 9.99, 0.0)
    ]
    rides[3]["file_month"] = date(2025, 4, 1)
    expected = [(0, 1, 1000, True), (3, 2, 1000, False), (4, None, 1000, None)]
    assert_same_rows(
        result_of(queries.refund_matching, rides + [ride(vendor_id=2)]), expected
    )


def test_fare_outliers_must_exceed_bounds_on_routes_with_at_least_ten_rides(result_of):
    fares = [6.99, 7.0, 13.0, 13.01] + [10.0] * 6
    rides = [ride(seconds=i, fare_amount=fare) for i, fare in enumerate(fares)]
    low_volume_rides = [row | {"do_location_id": 3} for row in rides[:9]]
    expected = [(0, 1, 2, 699, 1000, 1000, "low"), (3, 1, 2, 1301, 1000, 1000, "high")]
    assert_same_rows(
        result_of(queries.route_fare_outliers, rides + low_volume_rides), expected
    )


def test_drift_compares_to_previous_available_month_with_null_bin(result_of):
    may = NOON.replace(month=5)
    rides = [ride(), ride(), ride(at=may), ride(at=may, payment_type=None)]
    result = result_of(queries.monthly_distribution_drift, rides)
    expected = [
        (date(2025, 5, 1), "payment_type", date(2025, 3, 1), 2, math.log(3) / 4)
    ]
    assert_same_rows(result.where("psi > 0"), expected)
    assert result.count() == 4


def test_null_conflicts_with_non_null_value_among_duplicates(result_of):
    rides = [
        ride(),
        ride(file_month=date(2025, 4, 1)),
        ride(tip_amount=None, store_and_fwd_flag="n"),
    ]
    rides.append(ride(vendor_id=2))
    result = result_of(queries.duplicate_conflicts, rides)
    assert [row[5:] for row in collect_rows(result)] == [
        (3, 0, 2, 2, "store_and_fwd_flag,tip_amount")
    ]


@pytest.mark.parametrize(
    "rows_per_task", [4, by_month.MAX_ROWS_PER_TASK], ids=["frequent", "rare"]
)
def test_duplicate_conflicts_with_null_keys_repeated_ids_nan_and_signed_zero(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(by_month, "MAX_ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(by_month, "SAMPLED_SHARE", 1.0)
    # Spark's hash functions skip nulls, so these two distinct rides have colliding hashes.
    rides = [
        ride(1, pu_location_id=7, do_location_id=None),
        ride(2, pu_location_id=None, do_location_id=7),
    ]
    rides += [{"row_id": 3}] * 3
    rides += [
        ride(4, extra=0.0, tip_amount=math.nan),
        ride(5, extra=-0.0, tip_amount=math.nan),
        ride(6),
    ]
    result = duplicate_conflicts(make_df(spark, rides))
    assert_same_rows(
        [row[5:] for row in collect_rows(result)],
        [(3, 3, 0, 1, ""), (3, 4, 1, 2, "tip_amount")],
    )
    assert duplicate_conflicts(make_df(spark, [])).isEmpty()


def test_version_history_orders_by_time_then_id_and_deduplicates_updates(result_of):
    updates = [
        update(8, "delete", ride(), day=2),
        update(7, "upsert", ride(), day=2, fare_amount=12.0),
    ]
    updates += [
        updates[0],
        update(9, "UPSERT ", ride(), day=1, fare_amount=11.0),
        update(1, "hold", ride()),
    ]
    result = result_of(
        ride_version_history,
        [ride(), ride(fare_amount=99.0), ride(vendor_id=2)],
        ride_updates=updates,
    )
    jan_1 = datetime(2026, 1, 1)
    jan_2 = datetime(2026, 1, 2)
    expected = [
        (0, None, jan_1, 10.0),
        (1, 9, jan_2, 11.0),
        (2, 7, jan_2, 12.0),
        (3, 8, None, None),
    ]
    assert_same_rows(
        result.select("version_no", "update_id", "valid_to", "fare_amount"), expected
    )


def test_reissue_diff_compares_first_row_per_ride_within_reissued_month(result_of):
    unchanged, changed, removed, added = (
        ride(vendor_id=vendor) for vendor in (None, 1, 2, 3)
    )
    rides = [
        unchanged,
        unchanged | {"fare_amount": 1.0},
        changed,
        removed,
        ride(at=NOON.replace(month=4)),
    ]
    reissued = [unchanged, changed | {"extra": None, "total_amount": 9.0}, added]
    result = result_of(reissue_diff, rides, reissued_rides=reissued)
    expected = [
        (1, "changed", "extra,total_amount", 9.0),
        (2, "removed", None, None),
        (3, "added", None, 10.0),
    ]
    assert_same_rows(
        result.select("vendor_id", "diff_type", "changed_columns", "new_total"),
        expected,
    )


def test_profile_resolves_source_column_names_case_insensitively(spark):
    rides = [ride(), ride(), ride(seconds=-1, airport_fee=None)]
    table = published(rides)
    uppercase_df = spark.createDataFrame(
        table.rename_columns([name.upper() for name in table.column_names])
    )
    result = profile_rides(uppercase_df)
    assert_same_rows(
        result.drop("column_name"),
        collect_rows(profile_rides(make_df(spark, rides)).drop("column_name")),
    )
    expected = {
        ("duplicates", "*", 1.0),
        ("dropoff_before_pickup", "*", 1.0),
        ("nulls", "AIRPORT_FEE", 1.0),
    }
    assert expected < set(collect_rows(result))


def test_ride_is_late_within_twelve_months_and_stray_if_lag_is_out_of_range(result_of):
    march = date(2025, 3, 1)
    periods = [date(2025, 3, 1), date(2024, 3, 1), date(2024, 2, 1), date(2025, 4, 1)]
    rides = [
        ride(at=datetime(period.year, period.month, 28), file_month=march)
        for period in periods
    ]
    timings = zip(
        [*periods, None],
        (0, 12, 13, -1, None),
        ("on_time", "late", "stray", "stray", "unknown"),
    )
    result = result_of(queries.late_and_stray_rides, [*rides, ride(pickup_ts=None)])
    assert_same_rows(result, [(march, *timing, 1, 0.2) for timing in timings])


def test_null_patterns_use_schema_order_and_treat_empty_string_as_non_null(result_of):
    rides = [
        ride(),
        ride(store_and_fwd_flag=""),
        ride(passenger_count=0),
        ride(extra=None, trip_distance=None),
    ]
    expected = [
        (1, "", 3, 0.75, 1),
        (1, "trip_distance,extra", 1, 0.25, 0),
        (None, "vendor_id", 1, 1.0, 0),
    ]
    assert_same_rows(
        result_of(queries.null_patterns, [*rides, ride(vendor_id=None)]), expected
    )


def test_total_amount_check_rounds_each_charge_to_cents(result_of):
    rides = [
        ride(extra=0.004, mta_tax=0.004),
        ride(tip_amount=None),
        ride(extra=2.5),
        ride(total_amount=None),
    ]
    expected = [(1, 0, 2, 1, 0), (1, -250, 1, 0, 2), (1, None, 1, 0, 3)]
    assert_same_rows(result_of(queries.total_amount_check, rides), expected)


def test_zone_audit_reports_invalid_and_unused_ids_for_pickup_and_dropoff(result_of):
    march, may = date(2025, 3, 1), date(2025, 5, 1)
    rides = [ride(), ride(file_month=may), ride(pu_location_id=9, do_location_id=None)]
    expected = [
        ("pickup", 9, "not_in_lookup", 1, march, march),
        ("pickup", 2, "unused", 0, None, None),
        ("dropoff", None, "null_id", 1, march, march),
        ("dropoff", 2, "no_borough", 2, march, may),
        ("dropoff", 1, "unused", 0, None, None),
    ]
    zones = [make_zone_row(1, "North"), make_zone_row(2, None)]
    assert_same_rows(
        result_of(queries.unknown_zone_audit, rides, zones=zones), expected
    )


def test_scorecard_excludes_rejected_rows_from_duplicate_count(result_of):
    rides = [
        ride(trip_distance=0.0),
        ride(),
        ride(file_month=date(2025, 4, 1)),
        ride(seconds=1, total_amount=11.0),
    ]
    assert_same_rows(
        result_of(queries.vendor_scorecard, rides),
        [(1, 2025, 3, 4, 2, 1, 1, 1, 1, 0.5)],
    )


def test_code_audit_flags_only_case_and_whitespace_mismatches_as_untidy(result_of):
    findings = {
        "Y": "known",
        " n ": "untidy",
        "": "unknown",
        "No": "unknown",
        None: "missing",
    }
    result = result_of(
        queries.code_value_audit, [ride(store_and_fwd_flag=flag) for flag in findings]
    )
    expected = [
        ("1", "known", 1.0),
        *((flag, finding, 0.2) for flag, finding in findings.items()),
    ]
    assert_same_rows(result.select("stored_value", "finding", "vendor_share"), expected)


def test_net_revenue_deducts_total_amount_of_refunded_ride(result_of):
    refunded = [ride(total_amount=12.0), ride(fare_amount=-10.0)]
    unmatched = [ride(vendor_id=2), ride(vendor_id=2, fare_amount=-9.0)]
    assert_same_rows(
        result_of(queries.revenue_net_of_refunds, refunded + unmatched),
        [(3, 2, 1, 2200, 1200, 1000)],
    )
