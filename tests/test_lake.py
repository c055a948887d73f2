"""Tests for the end-to-end lake pipeline, failure recovery, and processed layer maintenance."""

import logging
import math
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterlake import plain_sql
from meterlake.cleaning.rules import AS_CODED_RULES
from meterlake.cleaning.transform import process, processed_layer
from meterlake.corrections.merge import merge_updates
from meterlake.landing.folder import write_missing_files
from meterlake.landing.queries import MID_YEAR, landed_before
from meterlake.plans import queries
from meterlake.plans.analyses import ANALYSES
from meterlake.plans.compaction import compact
from meterlake.plans.incremental import load_increment, load_monthly_files
from meterlake.plans.lake import Lake, StepFailedError
from meterlake.reports.queries import scratch_table_name
from meterlake.schema import RIDE_UPDATES_SCHEMA
from meterlake.sources.tables import read_landing_files, read_rides
from tests.builders import (
    NOON,
    make_df,
    to_parquet_bytes,
    published,
    cast_column,
    ride,
    update,
    write_tables,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.faults import SimulatedJobFailure, stop_at_move
from tests.landed import write_landed_rides_table, read_data_files

CLEAN_RIDES_SQL = plain_sql.statement("clean_rides")
REPORT_STATEMENTS = {
    "day_part": "demand_by_day_part",
    "hour": "rides_by_hour",
    "zone": "pickup_zone_demand",
    "distance": "fare_by_distance_band",
    "month": "monthly_revenue",
}


def ingest_rides(lake, tmp_path, file_stem, rides):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / f"{file_stem}.parquet").write_bytes(
        to_parquet_bytes(published(rides))
    )
    lake.take_in(str(landing_dir))


def test_full_run_monthly_revenue_matches_landed_records(spark, data_dir, tmp_path):
    result = queries.lake_full_run(spark, data_dir)
    assert_matches_sql(
        result,
        write_landed_rides_table(data_dir, tmp_path),
        plain_sql.statement("monthly_revenue"),
        ordered=True,
    )


def test_restart_does_not_lose_or_duplicate_rows(spark, data_dir, tmp_path):
    counts_sql = f"""
        SELECT year(pickup_ts)::INT AS pickup_year, month(pickup_ts)::INT AS pickup_month, count(*) AS raw_rows,
               count(*) FILTER (row_id IN (SELECT row_id FROM ({CLEAN_RIDES_SQL}))) AS processed_rows
        FROM rides GROUP BY 1, 2"""
    assert_matches_sql(
        queries.lake_restart_after_stop(spark, data_dir),
        write_landed_rides_table(data_dir, tmp_path),
        counts_sql,
    )


def test_rerun_after_transform_failure_matches_uninterrupted_run(
    spark, odd_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "meterlake")
    files = read_landing_files(spark, odd_dir)
    landing_dir = str(tmp_path / "landing")
    crashed_lake, baseline_lake = (
        Lake(spark, str(tmp_path / name), scratch_table_name())
        for name in ("crashed", "steady")
    )

    write_missing_files(landed_before(files, MID_YEAR), landing_dir)
    with stop_at_move(
        among=lambda target: target.endswith("/processed")
    ), pytest.raises(StepFailedError) as exc_info:
        crashed_lake.run(landing_dir)
    assert exc_info.value.step == "transform"
    assert (
        "month 2025-12 is missing" in caplog.text
        and "step 'register'" not in caplog.text
    )
    first_load_files = set(crashed_lake.raw.records().inputFiles())

    write_missing_files(files, landing_dir)
    reports = crashed_lake.run(landing_dir)
    baseline_lake.run(landing_dir)
    assert first_load_files < set(crashed_lake.raw.records().inputFiles())
    assert_same_rows(
        crashed_lake.raw.records(), collect_rows(baseline_lake.raw.records())
    )
    assert_same_rows(
        crashed_lake.table.read(), collect_rows(baseline_lake.table.read())
    )

    rides_dir = write_landed_rides_table(odd_dir, tmp_path / "tables")
    for name, statement in REPORT_STATEMENTS.items():
        report_df = reports[name].orderBy("line_no").drop("line_no")
        assert_matches_sql(
            report_df, rides_dir, plain_sql.statement(statement), ordered=True
        )

    raw_files = set(baseline_lake.raw.records().inputFiles())
    baseline_lake.run(landing_dir)
    assert set(baseline_lake.raw.records().inputFiles()) == raw_files
    assert_same_rows(
        baseline_lake.table.read(), collect_rows(crashed_lake.table.read())
    )


def test_file_with_type_mismatch_is_ingested_after_fix(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    valid_table = published([ride()])
    (tmp_path / "landing").mkdir()
    for table, status in (
        (cast_column(valid_table, "passenger_count", pa.float64()), "failed"),
        (valid_table, "ingested"),
    ):
        (tmp_path / "landing/a.parquet").write_bytes(to_parquet_bytes(table))
        assert lake.take_in(str(tmp_path / "landing")).first().status == status
    assert lake.raw.records().count() == 1


def test_incremental_run_matches_full_load(spark, data_dir, tmp_path):
    totals_sql = f"SELECT pickup_year, pickup_month, count(*), sum(total_amount) FROM ({CLEAN_RIDES_SQL}) GROUP BY ALL"
    result = queries.lake_incremental_run(spark, data_dir)
    assert_same_rows(
        result.drop("rewritten"),
        fetch_sql_rows(write_landed_rides_table(data_dir, tmp_path), totals_sql),
    )

    late_records = [
        record
        for file in read_data_files(data_dir)
        if file.landed_at.date() >= MID_YEAR
        for record in file.records
    ]
    affected_months = fetch_sql_rows(
        write_tables(tmp_path / "late", rides=late_records), totals_sql
    )
    assert_same_rows(
        result.where("rewritten").select("pickup_year", "pickup_month"),
        [row[:2] for row in affected_months],
    )


def test_table_and_analyses_reflect_corrections(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), scratch_table_name())
    deleted, updated, unchanged = (ride(vendor_id=vendor) for vendor in range(3))
    ingest_rides(
        lake, tmp_path, "yellow_tripdata_2025-03", [deleted, updated, unchanged]
    )
    lake.refresh()
    lake.register()
    assert lake.table.read().count() == 3

    updates = [
        update(1, "delete", deleted),
        update(2, "upsert", updated, total_amount=25.0),
    ]
    lake.correct(make_df(spark, updates, RIDE_UPDATES_SCHEMA))
    assert_same_rows(lake.table.read().select("total_amount"), [(10.0,), (25.0,)])
    assert_same_rows(
        lake.numbered_rides().select("row_id", "vendor_id"), [(2, 2), (-3, 1)]
    )
    assert_same_rows(
        ANALYSES["revenue_maturity"](lake).select("added_rides", "added_cents"),
        [(2, 3500)],
    )
    assert_same_rows(
        ANALYSES["revenue_net_of_refunds"](lake).select("total_rides", "net_cents"),
        [(2, 3500)],
    )


def test_refresh_rewrites_only_affected_partitions_and_keeps_corrections_after_failure(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))
    corrected = ride(at=NOON + timedelta(days=1))
    ingest_rides(
        lake, tmp_path, "b", [ride(), corrected, ride(at=datetime(2025, 8, 1))]
    )
    assert len(lake.refresh()) == 2
    merge_updates(
        lake.processed,
        make_df(
            spark,
            [update(1, "upsert", corrected, fare_amount=20.0)],
            RIDE_UPDATES_SCHEMA,
        ),
    )
    august_files = list(tmp_path.glob("lake/processed/*/pickup_month=8/*.parquet"))

    ingest_rides(lake, tmp_path, "a", [ride(fare_amount=11.0), corrected])
    with stop_at_move(among=lambda target: target.endswith(".json")), pytest.raises(
        StepFailedError
    ):
        lake.refresh()
    assert lake.refresh() == {"pickup_year=2025/pickup_month=3"}
    assert lake.refresh() == set()

    processed_df = lake.processed.read().select("file_name", "fare_amount")
    assert_same_rows(
        processed_df, [("a.parquet", 11.0), (None, 20.0), ("b.parquet", 10.0)]
    )
    assert (
        list(tmp_path.glob("lake/processed/*/pickup_month=8/*.parquet")) == august_files
    )


def test_corrections_persist_after_stale_updates_late_duplicates_and_rebuild(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))
    deleted, updated, inserted, unchanged, late_arrival = (
        ride(vendor_id=vendor) for vendor in (None, 1, 2, 3, 4)
    )
    ingest_rides(lake, tmp_path, "b", [deleted, updated, unchanged])
    lake.refresh()

    first_batch = [
        update(1, "delete", deleted, day=5),
        update(2, "upsert", updated, day=5, fare_amount=20.0),
    ]
    second_batch = [
        update(3, "upsert", deleted, day=4),
        update(4, "upsert", inserted),
        update(5, "hold", unchanged),
    ]
    for batch in (first_batch, second_batch):
        assert lake.correct(make_df(spark, batch, RIDE_UPDATES_SCHEMA)) == {
            "pickup_year=2025/pickup_month=3"
        }
    ingest_rides(lake, tmp_path, "a", [deleted, updated, late_arrival])

    expected = [
        (1, "updated", 20.0),
        (2, "inserted", 10.0),
        (3, "original", 10.0),
        (4, "original", 10.0),
    ]
    for update_processed_layer in (lake.refresh, lake.transform):
        update_processed_layer()
        assert_same_rows(
            lake.processed.read().select("vendor_id", "origin", "fare_amount"), expected
        )
    assert_same_rows(lake.unknown_updates.read().select("update_id"), [(5,)])


def test_refresh_rebuilds_on_rule_change_even_after_interrupted_rebuild(
    spark, tmp_path
):
    lenient_lake = Lake(spark, str(tmp_path / "lake"))
    strict_lake = Lake(spark, str(tmp_path / "lake"), rules=AS_CODED_RULES)
    ingest_rides(
        lenient_lake, tmp_path, "a", [ride(), ride(vendor_id=2, passenger_count=None)]
    )
    lenient_lake.refresh()

    with stop_at_move(1, among=lambda target: target.endswith(".json")), pytest.raises(
        StepFailedError
    ):
        strict_lake.refresh()
    assert strict_lake.processed.read().count() == 1
    lenient_lake.refresh()
    assert lenient_lake.processed.read().count() == 2


def test_incremental_load_partitions_late_rides_and_preserves_existing_rows(
    spark, tmp_path
):
    layer = processed_layer(spark, str(tmp_path / "processed"))
    load_increment(layer, make_df(spark, [ride(5)]))
    increment_df = make_df(
        spark,
        [
            ride(1, fare_amount=99.0),
            ride(6, NOON + timedelta(days=1)),
            ride(7, datetime(2025, 4, 1)),
        ],
    )
    with stop_at_move(2), pytest.raises(SimulatedJobFailure):
        load_increment(layer, increment_df)
    for _ in range(2):
        load_increment(layer, increment_df)
        assert_same_rows(
            layer.read().select("row_id", "pickup_month"), [(5, 3), (6, 3), (7, 4)]
        )


def test_interrupted_backfill_matches_sequential_loads(spark, odd_dir, tmp_path):
    raw_df = read_rides(spark, odd_dir)
    months = sorted(
        month for (month,) in raw_df.select("file_month").distinct().collect()
    )
    backfill_layer, sequential_layer = (
        processed_layer(spark, str(tmp_path / name))
        for name in ("backlog", "one by one")
    )

    def load_and_assert_layers_match(new_months):
        for month in new_months:
            load_increment(sequential_layer, raw_df.where(F.col("file_month") == month))
        assert_same_rows(backfill_layer.read(), collect_rows(sequential_layer.read()))

    with stop_at_move(
        2, among=lambda target: target.endswith("/pending")
    ), pytest.raises(SimulatedJobFailure):
        load_monthly_files(backfill_layer, raw_df)
    load_and_assert_layers_match(months[:2])
    load_monthly_files(backfill_layer, raw_df)
    load_and_assert_layers_match(months[2:])


def test_compaction_after_monthly_appends(spark, data_dir):
    result = queries.compact_processed_layer(spark, data_dir)
    totals_sql = f"SELECT pickup_year, pickup_month, count(*), sum(total_amount) FROM ({CLEAN_RIDES_SQL}) GROUP BY ALL"
    assert_same_rows(
        result.drop("files_before", "files_after"), fetch_sql_rows(data_dir, totals_sql)
    )
    assert result.where(
        (F.col("files_after") != 1) | (F.col("files_before") < 1)
    ).isEmpty()


def test_compaction_splits_large_partitions_skips_compact_ones_and_recovers_from_failure(
    spark, tmp_path
):
    layer = processed_layer(spark, str(tmp_path / "processed"), max_rows_per_file=200)
    layer.append(process(make_df(spark, [ride(-1, datetime(2025, 8, 1))])))
    for start in range(0, 480, 60):
        layer.append(
            process(
                make_df(
                    spark,
                    [
                        ride(n, NOON + timedelta(seconds=n))
                        for n in range(start, start + 60)
                    ],
                )
            )
        )
    expected = collect_rows(layer.read())
    august_files = list(tmp_path.glob("processed/*/pickup_month=8/*.parquet"))

    with stop_at_move(3), pytest.raises(SimulatedJobFailure):
        compact(layer)
    compact(layer)

    assert_same_rows(layer.read(), expected)
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("processed/*/pickup_month=3/*.parquet")
    ]
    assert (
        len(row_counts) <= math.ceil(480 / 180)
        and 0 < min(row_counts)
        and max(row_counts) <= 200
    )
    assert list(tmp_path.glob("processed/*/pickup_month=8/*.parquet")) == august_files
