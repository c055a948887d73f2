"""Correctness and idempotency of merges, restatements and reloads."""

from datetime import date, datetime

import pytest

from meterlake.cleaning.transform import (
    FILE_ORDER,
    count_by_file,
    process,
    processed_layer,
)
from meterlake.corrections import queries
from meterlake.corrections.merge import ResolvedUpdates, merge_updates
from meterlake.corrections.reissues import reload_months
from meterlake.corrections.restatement import RevenueSummary
from meterlake.corrections.updates import dead_letter_layer, quarantine_unknown_changes
from meterlake.operators import by_month, joins
from meterlake.schema import RIDE_UPDATES_SCHEMA
from meterlake.sources.tables import read_reissued_rides, read_ride_updates, read_rides
from tests.builders import make_df, ride, update
from tests.compare import assert_same_rows, collect_rows


def list_partition_files(tmp_path, month):
    return sorted(
        tmp_path.glob(f"processed/pickup_year=2025/pickup_month={month}/*.parquet")
    )


def test_merge_applies_upserts_and_deletes_idempotently(spark, tmp_path):
    updated, deleted, invalidated, unchanged, inserted = (
        ride(month, datetime(2025, month, 1)) for month in range(1, 6)
    )
    layer = processed_layer(spark, str(tmp_path / "processed"))
    layer.overwrite(process(make_df(spark, [updated, deleted, invalidated, unchanged])))
    april_files = list_partition_files(tmp_path, 4)
    updates = [
        update(9, "delete", updated, day=1),
        update(1, "upsert", updated, day=2, fare_amount=20.0),
        update(2, " Upsert ", updated, day=2, fare_amount=30.0),
        update(3, "DELETE", deleted),
        update(4, "upsert", invalidated, trip_distance=0.0),
        update(5, "hold", unchanged, fare_amount=1.0),
        update(6, "upsert", inserted),
    ]

    for _ in range(2):
        merge_updates(layer, make_df(spark, updates * 2, RIDE_UPDATES_SCHEMA))
        assert_same_rows(
            layer.read().select(
                "pickup_month",
                "origin",
                "update_id",
                "fare_amount",
                "trip_minutes",
                "day_part",
            ),
            [
                (1, "updated", 2, 30.0, 10.0, "night"),
                (4, "original", None, 10.0, 10.0, "night"),
                (5, "inserted", 6, 10.0, 10.0, "night"),
            ],
        )
    assert len(layer.partitions()) == 3
    assert list_partition_files(tmp_path, 4) == april_files


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_merge_matches_null_keys_and_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    null_pickup_zone = ride(1, pu_location_id=None, do_location_id=7)
    null_dropoff_zone = ride(2, pu_location_id=7, do_location_id=None)
    layer = processed_layer(spark, str(tmp_path / "processed"))
    layer.overwrite(
        process(
            make_df(
                spark,
                [null_pickup_zone, null_pickup_zone, ride(3, datetime(2025, 8, 1))],
            )
        )
    )
    # Deliberately corrupt the August file so that reading it would fail the job.
    (august_file,) = list_partition_files(tmp_path, 8)
    august_file.write_bytes(b"\0" * august_file.stat().st_size)
    updates = [
        update(1, "upsert", null_pickup_zone),
        update(2, "upsert", null_dropoff_zone),
        update(3, "upsert", ride(pickup_ts=None)),
    ]

    assert not merge_updates(layer, make_df(spark, [], RIDE_UPDATES_SCHEMA))
    for _ in range(2):
        affected_partitions = merge_updates(
            layer, make_df(spark, updates * 2, RIDE_UPDATES_SCHEMA)
        )
        assert_same_rows(
            layer.read(affected_partitions).select(
                "pu_location_id", "origin", "update_id", "trip_minutes"
            ),
            [(None, "updated", 1, 10.0), (7, "inserted", 2, 10.0)],
        )


def test_unknown_change_types_are_quarantined_once(spark, tmp_path):
    layer = dead_letter_layer(spark, str(tmp_path / "aside"))
    updates = [
        update(update_id, change_type, ride())
        for update_id, change_type in enumerate(
            ["upsert", "hold", "", None, "\tdelete"]
        )
    ]
    for _ in range(2):
        quarantine_unknown_changes(
            make_df(spark, updates * 2, RIDE_UPDATES_SCHEMA), layer
        )
    assert_same_rows(layer.read().select("update_id"), [(1,), (2,), (3,), (4,)])


def test_incremental_and_repeated_restatements_match_single_run(
    spark, odd_dir, tmp_path
):
    raw_df = read_rides(spark, odd_dir)
    updates_df = read_ride_updates(spark, odd_dir)
    summary = RevenueSummary(spark, str(tmp_path / "revenue"))
    summary.build(raw_df)
    summary.restate(updates_df)
    expected = collect_rows(summary.statement(2025))

    for batch_df in (updates_df.where("update_id < 100"), updates_df, updates_df):
        summary.restate(batch_df)
    assert_same_rows(summary.statement(2025), expected)


def test_latest_revenue_history_matches_restated_totals(spark, odd_dir):
    history = (
        queries.monthly_revenue_history(spark, odd_dir)
        .orderBy("issued_month")
        .collect()
    )
    latest_by_month = {
        row.pickup_month: (row.pickup_month, row.total_rides, row.total_cents)
        for row in history
    }
    restated_df = queries.refresh_monthly_revenue(spark, odd_dir).where(
        "rides_after > 0"
    )
    expected = [totals for totals in latest_by_month.values() if totals[1]]
    assert_same_rows(
        restated_df.select("pickup_month", "rides_after", "cents_after"), expected
    )


def test_reload_handles_late_and_out_of_period_rides_and_skips_unaffected_partitions(
    spark, tmp_path
):
    march, april = date(2025, 3, 1), date(2025, 4, 1)
    raw_rows = [
        ride(1),
        ride(2, datetime(2009, 1, 1), file_month=march),
        ride(3, datetime(2025, 2, 2), file_month=march),
        ride(4, datetime(2025, 2, 2), file_month=april),
        ride(5, datetime(2025, 4, 4)),
    ]
    reissued_rows = [
        ride(90, fare_amount=11.0),
        ride(91, datetime(2025, 1, 5), file_month=march),
    ]
    layer = processed_layer(spark, str(tmp_path / "processed"))
    layer.overwrite(process(make_df(spark, raw_rows), order=FILE_ORDER))
    april_files = list_partition_files(tmp_path, 4)

    for _ in range(2):
        reload_months(layer, make_df(spark, raw_rows), make_df(spark, reissued_rows))
        assert_same_rows(
            layer.read().select("pickup_month", "row_id"),
            [(1, 91), (2, 4), (3, 90), (4, 5)],
        )
    assert list_partition_files(tmp_path, 4) == april_files
    assert not (tmp_path / "processed" / "pickup_year=2009").exists()


def test_reload_matches_full_rebuild(spark, odd_dir, tmp_path):
    raw_df = read_rides(spark, odd_dir)
    reissued_df = read_reissued_rides(spark, odd_dir)
    layer = processed_layer(spark, str(tmp_path / "processed"))
    layer.overwrite(process(raw_df, order=FILE_ORDER))
    reload_months(layer, raw_df, reissued_df)
    current_df = raw_df.join(reissued_df, "file_month", "left_anti").unionByName(
        reissued_df
    )
    assert_same_rows(layer.read(), collect_rows(process(current_df, order=FILE_ORDER)))


def test_repeated_reload_preserves_corrections(spark, odd_dir, tmp_path):
    raw_df = read_rides(spark, odd_dir)
    reissued_df = read_reissued_rides(spark, odd_dir)
    current_df = raw_df.join(reissued_df, "file_month", "left_anti").unionByName(
        reissued_df
    )
    updates_df = read_ride_updates(spark, odd_dir)
    reloaded_layer, rebuilt_layer = (
        processed_layer(spark, str(tmp_path / name)) for name in ("reloaded", "rebuilt")
    )
    for layer, source_df in ((reloaded_layer, raw_df), (rebuilt_layer, current_df)):
        layer.overwrite(process(source_df, order=FILE_ORDER))
        merge_updates(layer, updates_df)
    for _ in range(2):
        reload_months(reloaded_layer, raw_df, reissued_df, updates=updates_df)
        assert_same_rows(reloaded_layer.read(), collect_rows(rebuilt_layer.read()))


@pytest.mark.parametrize(
    "rows_per_task", [4, by_month.MAX_ROWS_PER_TASK], ids=["thinned", "plain"]
)
def test_reload_handles_duplicates_null_keys_and_corrections_together(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(by_month, "MAX_ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(by_month, "SAMPLED_SHARE", 1.0)
    null_vendor = ride(1, vendor_id=None)
    deleted = ride(2, vendor_id=2)
    not_reissued = ride(3, vendor_id=3)
    null_zone = ride(4, pu_location_id=None)
    june_ride = ride(5, datetime(2025, 6, 6))
    late_duplicate = null_zone | {"row_id": 0, "file_month": date(2025, 6, 1)}
    raw_df = make_df(
        spark, [null_vendor, deleted, not_reissued, late_duplicate, june_ride] * 3
    )
    reissued_df = make_df(
        spark, [null_vendor, deleted, null_zone, ride(6, pickup_ts=None)] * 3
    )
    update_rows = [
        update(7, "upsert", null_vendor),
        update(8, "delete", deleted),
        update(9, "upsert", not_reissued),
    ]
    update_rows += [
        update(10, "upsert", june_ride),
        update(11, None, null_zone),
        update(12, "upsert", ride(pickup_ts=None)),
    ]
    resolved_updates = ResolvedUpdates.of(
        make_df(spark, update_rows * 2, RIDE_UPDATES_SCHEMA)
    )
    layer = processed_layer(spark, str(tmp_path / "processed"))
    layer.overwrite(process(raw_df, order=FILE_ORDER))
    merge_updates(layer, resolved_updates)
    june_files = list_partition_files(tmp_path, 6)

    assert not reload_months(
        layer,
        raw_df,
        make_df(spark, []),
        updates=resolved_updates,
        raw_counts=count_by_file(raw_df),
    )
    reload_months(
        layer,
        raw_df,
        reissued_df,
        updates=resolved_updates,
        raw_counts=count_by_file(raw_df),
    )
    assert_same_rows(
        layer.read().select("row_id", "origin", "update_id", "trip_minutes"),
        [
            (None, "updated", 7, 10.0),
            (None, "inserted", 9, 10.0),
            (4, "original", None, 10.0),
            (None, "updated", 10, 10.0),
        ],
    )
    assert list_partition_files(tmp_path, 6) == june_files


def test_restatement_reads_only_affected_partitions(spark, tmp_path):
    summary = RevenueSummary(spark, str(tmp_path))
    summary.build(make_df(spark, [ride(1), ride(2, datetime(2025, 8, 1))]))
    # Deliberately corrupt the August file so that reading it would fail the job.
    (august_file,) = tmp_path.glob("ledger/*/pickup_month=8/*.parquet")
    august_file.write_bytes(b"\0" * august_file.stat().st_size)

    summary.restate(
        make_df(
            spark, [update(1, "upsert", ride(), total_amount=12.5)], RIDE_UPDATES_SCHEMA
        )
    )
    assert_same_rows(
        summary.statement(2025).select("pickup_month", "cents_after"),
        [(3, 1250), (8, 1000)],
    )
