"""Edge-case tests for validation rules, enrichment, the transformation job and its data quality checks."""

from datetime import date, datetime, timedelta

import pytest

from meterlake.cleaning.accounting import ReconciliationError, reconcile
from meterlake.cleaning.quarantine import (
    apply_quality_gate,
    monthly_files_layer,
    triage,
    triage_layer,
)
from meterlake.cleaning.rules import AS_CODED_RULES, DOCUMENTED_RULES
from meterlake.cleaning.transform import (
    clean,
    enrich,
    process,
    processed_layer,
    transform,
)
from meterlake.functions.bands import distance_range
from meterlake.functions.clock import epoch_micros, slot_start
from meterlake.functions.money import cents
from meterlake.schema import PROCESSED_RIDES_SCHEMA
from meterlake.sources.tables import read_rides
from tests.builders import NOON, make_df, ride
from tests.compare import assert_same_rows


def values(df, column):
    return [row[0] for row in df.orderBy("row_id").select(column).collect()]


@pytest.mark.parametrize(
    ("changes", "documented", "as_coded"),
    [
        ({}, True, True),
        ({"passenger_count": None}, True, False),
        ({"passenger_count": 0}, False, False),
        ({"fare_amount": 0.0}, True, False),
        ({"fare_amount": -0.01}, False, False),
        ({"fare_amount": None}, False, False),
        ({"seconds": 0}, True, False),
        ({"seconds": -0.000001}, False, False),
        ({"pickup_ts": None}, False, False),
        ({"trip_distance": 0.0}, False, False),
        ({"trip_distance": None}, False, False),
        ({"vendor_id": None, "pu_location_id": None, "total_amount": None}, True, True),
    ],
)
def test_validation_rule_presets(spark, changes, documented, as_coded):
    results = (
        make_df(spark, [ride(**changes)])
        .select(DOCUMENTED_RULES.passes(), AS_CODED_RULES.passes())
        .first()
    )
    assert tuple(results) == (documented, as_coded)


def test_deduplication_keeps_first_valid_row_per_ride(spark):
    rows = [
        ride(3, vendor_id=None),
        ride(1, vendor_id=None, fare_amount=-1.0),
        ride(2, vendor_id=None),
        ride(4),
    ]
    assert values(clean(make_df(spark, rows)), "row_id") == [2, 4]


def test_day_parts_change_on_the_hour(spark):
    starts = [datetime(2025, 5, 5, hour) for hour in (0, 6, 12, 18)]
    timestamps = [
        ts
        for start in starts
        for ts in (start, start + timedelta(hours=6, microseconds=-1))
    ]
    rides_df = enrich(
        make_df(spark, [ride(row_id, ts) for row_id, ts in enumerate(timestamps)])
    )
    day_parts = ("night", "morning", "afternoon", "evening")
    assert values(rides_df, "day_part") == [
        part for part in day_parts for _ in range(2)
    ]


def test_duration_uses_wall_clock_time_in_whole_seconds(spark):
    rows = [
        ride(1, datetime(2025, 1, 1, 0, 0, 0, 900_000), seconds=59.2),
        ride(2, datetime(2025, 3, 9, 1, 30), seconds=7200),
        ride(3, datetime(1969, 12, 31, 23, 59, 59, 500_000), seconds=0.6),
    ]
    assert values(enrich(make_df(spark, rows)), "trip_minutes") == [1.0, 120.0, 0.02]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 45, 0, 7)
    rides_df = make_df(spark, [ride(at=dst_gap_ts)])
    start, micros = rides_df.select(
        slot_start("pickup_ts", 30), epoch_micros("pickup_ts")
    ).first()
    assert start == datetime(2025, 3, 9, 2, 30)
    assert micros == (dst_gap_ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def test_distance_bands_include_their_lower_bound(spark):
    miles = [0.99, 1.0, 2.99, 3.0, 6.0, 10.0, None]
    rides_df = make_df(
        spark,
        [ride(row_id, trip_distance=distance) for row_id, distance in enumerate(miles)],
    )
    bands = [
        "0-1 miles",
        "1-3 miles",
        "1-3 miles",
        "3-6 miles",
        "6-10 miles",
        "10+ miles",
        None,
    ]
    assert values(rides_df, distance_range()) == bands


def test_half_cents_round_away_from_zero(spark):
    amounts = [0.29, -0.29, 0.125, -0.125, 0.004, None]
    rides_df = make_df(
        spark,
        [ride(row_id, fare_amount=amount) for row_id, amount in enumerate(amounts)],
    )
    assert values(rides_df, cents("fare_amount")) == [29, -29, 13, -13, 0, None]


def test_cents_match_decimal_rounding_for_every_tenth_of_a_cent(spark):
    amounts_df = spark.range(-200_000, 200_000).selectExpr("id / 1000 AS amount")
    assert (
        amounts_df.select(cents("amount").alias("cents"), "amount")
        .where("cents / 100 != round(amount, 2)")
        .isEmpty()
    )


def test_transform_overwrites_layer_and_returns_row_counts(spark, tmp_path):
    layer = processed_layer(spark, str(tmp_path / "processed"))
    transform(make_df(spark, [ride(1, datetime(2009, 1, 1))]), layer)
    counts = transform(
        make_df(spark, [ride(1), ride(2), ride(3, trip_distance=0.0)]), layer
    )
    assert (counts.rows_read, counts.rows_kept, counts.rows_removed) == (3, 1, 2)
    assert [path.name for path in tmp_path.glob("processed/pickup_year=*")] == [
        "pickup_year=2025"
    ]
    assert layer.read().schema == PROCESSED_RIDES_SCHEMA


@pytest.mark.parametrize(
    "stored",
    [[], [ride(1, total_amount=10.01)], [ride(1), ride(2, datetime(2025, 8, 1))]],
)
def test_reconciliation_detects_missing_modified_or_unexpected_rides(spark, stored):
    with pytest.raises(ReconciliationError, match="2025-"):
        reconcile(make_df(spark, [ride(1)]), process(make_df(spark, stored)))


def test_union_of_quarantined_and_kept_rows_equals_raw_layer(spark, odd_dir, tmp_path):
    raw_df = read_rides(spark, odd_dir)
    layer = triage_layer(spark, str(tmp_path / "triage"))
    layer.overwrite(triage(raw_df))
    assert_same_rows(layer.read().select(raw_df.columns), raw_df.collect())
    valid_df = spark.read.parquet(str(tmp_path / "triage" / "outcome=kept"))
    assert values(valid_df, "row_id") == values(clean(raw_df), "row_id")


def test_quality_gate_publishes_at_threshold_and_releases_revalidated_month(
    spark, tmp_path
):
    published_layer, held_layer = (
        monthly_files_layer(spark, str(tmp_path / name))
        for name in ("published", "held")
    )

    def make_monthly_rows(month, invalid_count):
        pickup_ts = NOON.replace(month=month)
        return [
            ride(month * 100 + i, pickup_ts, trip_distance=float(i >= invalid_count))
            for i in range(100)
        ]

    verdicts_df = apply_quality_gate(
        make_df(spark, make_monthly_rows(1, 8) + make_monthly_rows(2, 9)),
        published_layer,
        held_layer,
    )
    expected = [(date(2025, 1, 1), "publish", 100), (date(2025, 2, 1), "hold", 0)]
    assert_same_rows(
        verdicts_df.select("file_month", "verdict", "published_rows"), expected
    )
    assert_same_rows(
        held_layer.read(), make_df(spark, make_monthly_rows(2, 9)).collect()
    )

    apply_quality_gate(
        make_df(spark, make_monthly_rows(2, 0)), published_layer, held_layer
    )
    assert (published_layer.read().count(), held_layer.read().count()) == (200, 0)
