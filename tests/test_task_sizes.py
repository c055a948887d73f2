"""Tests that task count grows with data volume while task size stays bounded."""

from collections import Counter

import pytest

from meterlake.cleaning import queries as cleaning
from meterlake.cleaning.accounting import reconcile
from meterlake.cleaning.queries import written_layer
from meterlake.corrections import queries as corrections
from meterlake.corrections.merge import _get_stored_month_sizes, merge_updates
from meterlake.corrections.reissues import reload_months
from meterlake.operators import by_month
from meterlake.operators.by_month import MonthSizes
from meterlake.plans import queries as plans
from meterlake.plans.queries import partition_sync_after_overwrite
from meterlake.quality import duplicates
from meterlake.reports import queries as reports
from meterlake.sources.tables import (
    read_reissued_rides,
    read_ride_updates,
    read_rides,
    short_scans,
)
from tests.builders import make_df, ride

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SMALL_PARTITION_BYTES = str(32 << 20)


@pytest.fixture
def scan_sizes(spark, monkeypatch):
    """Record the maxPartitionBytes setting in effect for each Parquet write."""
    sizes, writer_cls = [], type(spark.range(0).write)
    original_write = writer_cls.parquet

    def recording_write(self, path):
        sizes.append(spark.conf.get(MAX_PARTITION_BYTES_KEY))
        original_write(self, path)

    monkeypatch.setattr(writer_cls, "parquet", recording_write)
    return sizes


@pytest.fixture
def thinned_rows(monkeypatch):
    """Cap tasks at 200 rows and record how many rows each write sorts for deduplication before repartitioning."""
    row_counts = []
    original_deduplicate = by_month.first_per_ride

    def recording_deduplicate(df, order):
        row_counts.append(df.count())
        return original_deduplicate(df, order)

    monkeypatch.setattr(by_month, "MAX_ROWS_PER_TASK", 200)
    monkeypatch.setattr(by_month, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(by_month, "first_per_ride", recording_deduplicate)
    return row_counts


@pytest.mark.parametrize("rides_per_month", [2_500_000, 15_000_000, 400_000_000])
def test_task_sorts_at_most_half_a_million_rides(rides_per_month):
    num_tasks, rows_per_task = MonthSizes(
        dict.fromkeys(range(1, 13), rides_per_month), 0
    ).tasks(cores=12)
    assert (
        rows_per_task <= 500_000 and num_tasks * rows_per_task >= 12 * rides_per_month
    )


@pytest.mark.parametrize(
    "own, within",
    [
        ("134217728b", SMALL_PARTITION_BYTES),
        ("1GB", SMALL_PARTITION_BYTES),
        ("4m", "4194304"),
        ("900", "900"),
    ],
)
def test_short_scans_caps_max_partition_bytes_and_restores_it_on_failure(
    spark, configure, own, within
):
    configure(MAX_PARTITION_BYTES_KEY, own)
    with pytest.raises(InterruptedError), short_scans(spark):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == within
        raise InterruptedError
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == own


def test_merge_copies_stored_rides_with_small_input_partitions(
    spark, odd_dir, scan_sizes
):
    assert merge_updates(
        written_layer(spark, odd_dir), read_ride_updates(spark, odd_dir)
    )
    assert scan_sizes[-1] == SMALL_PARTITION_BYTES


def test_month_sizes_from_parquet_footers_match_full_scan(spark, odd_dir, empty_dir):
    layer = written_layer(spark, odd_dir)
    scanned_counts = MonthSizes.of(layer.read()).rows
    assert _get_stored_month_sizes(layer, scanned_counts).rows == scanned_counts
    assert not _get_stored_month_sizes(
        written_layer(spark, empty_dir), scanned_counts
    ).rows


def test_reconcile_groups_raw_rows_with_small_input_partitions(
    spark, odd_dir, scan_sizes
):
    reconcile(read_rides(spark, odd_dir), written_layer(spark, odd_dir).read())
    assert scan_sizes[-1] == SMALL_PARTITION_BYTES


def test_overwrite_with_single_year_uses_small_input_partitions(
    spark, odd_dir, scan_sizes
):
    partition_sync_after_overwrite(spark, odd_dir)
    assert scan_sizes[-1] == SMALL_PARTITION_BYTES


def test_reload_sorts_corrections_with_small_input_partitions(
    spark, odd_dir, scan_sizes
):
    raw_df = read_rides(spark, odd_dir)
    reissued_df = read_reissued_rides(spark, odd_dir)
    assert reload_months(
        written_layer(spark, odd_dir),
        raw_df,
        reissued_df,
        updates=read_ride_updates(spark, odd_dir),
    )
    _, decisions_scan_size, _ = scan_sizes
    assert decisions_scan_size == SMALL_PARTITION_BYTES


def test_deduplication_keeps_first_row_per_hot_key_despite_hash_collisions(
    spark, thinned_rows
):
    # Spark's hash functions skip nulls, so the first two keys collide.
    keys = [{"pu_location_id": 7, "do_location_id": None}] * 150 + [
        {"pu_location_id": None, "do_location_id": 7}
    ] * 2
    keys += [{"pickup_ts": None}] * 150 + [{"vendor_id": 9}] * 2
    rides_df = make_df(
        spark, [ride(row_id, **key) for row_id, key in enumerate(keys)][::-1]
    )
    deduplicated_df = by_month.first_per_ride_by_month(rides_df, ["row_id"])
    assert sorted(row.row_id for row in deduplicated_df.collect()) == [0, 150, 152, 302]
    assert thinned_rows == [302]


@pytest.mark.parametrize(
    "query",
    [
        corrections.reload_corrected_lake,
        corrections.month_reload,
        reports.pruned_month_read,
        reports.published_view_scan,
        plans.register_processed_table,
        reports.report_suite,
        reports.table_scan,
        cleaning.transform_rides,
        plans.compact_processed_layer,
        cleaning.transform_rides_as_coded,
    ],
)
def test_only_hot_key_rows_are_deduplicated_before_repartitioning(
    result_of, thinned_rows, query
):
    rides = [ride(row_id, vendor_id=max(row_id, 149)) for row_id in range(600)]
    result_of(query, rides, reissued_rides=rides)
    assert set(thinned_rows) == {150}


def test_duplicate_candidates_exclude_unique_rides_and_spread_hot_key_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(by_month, "MAX_ROWS_PER_TASK", 200)
    monkeypatch.setattr(by_month, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(duplicates, "ROWS_PER_TASK", 50)
    vendor_ids = [None] * 1_000 + [0, 0] + list(range(1, 999))
    raw_df = make_df(
        spark,
        [
            ride(row_id, vendor_id=vendor_id)
            for row_id, vendor_id in enumerate(vendor_ids)
        ],
    )
    candidate_rows = (
        duplicates._find_duplicate_candidates(raw_df)
        .selectExpr("row_id", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row.row_id for row in candidate_rows) == list(range(1_002))
    rows_per_task = Counter(row.task for row in candidate_rows)
    assert len(rows_per_task) >= 40 and max(rows_per_task.values()) <= 50
