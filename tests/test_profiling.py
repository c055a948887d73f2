"""Test adaptive and incremental profiling, sketch error bounds and stratified sampling."""

import math
import statistics
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from meterlake import plain_sql
from meterlake.profiling import exact, queries
from meterlake.profiling.incremental import IncrementalProfile
from meterlake.profiling.sampling import stratified_sample
from meterlake.profiling.sketches import DistinctCountSketches
from meterlake.schema import MEASURE_COLUMNS
from tests.builders import make_df, ride
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows


def assert_within_tolerance(estimate, expected):
    assert abs(estimate - expected) <= max(2, 0.05 * expected)


def test_profile_skips_checks_for_missing_columns(spark):
    df = spark.createDataFrame(
        [(0.0, "a"), (None, None)], "trip_distance double, `odd.name` string"
    )
    metrics = {
        (metric, column): value
        for metric, column, value in exact.profile_rides(df).collect()
    }
    assert {metric for metric, column in metrics if column == "*"} == {
        "rows",
        "invalid_distance",
    }
    assert (metrics["count", "trip_distance"], metrics["stddev", "trip_distance"]) == (
        1,
        None,
    )
    assert ("nulls", "odd.name", 1.0) in collect_rows(
        exact.profile(df, key=["odd.name"])
    )


def test_incremental_profile_is_idempotent_and_numerically_stable(spark, tmp_path):
    fares = {1: [1e9 + 0.25], 2: [1e9 + 0.5, 1e9 + 1.0], 3: [None]}
    profile = IncrementalProfile(spark, str(tmp_path / "profile"))
    for months in ([2], [1, 2], [1, 2, 3], [3]):
        rows = [
            ride(at=datetime(2025, month, 1), fare_amount=fare)
            for month in months
            for fare in fares[month]
        ]
        profile.take_in(make_df(spark, rows))
    stddev = statistics.stdev(fares[1] + fares[2])
    stats_df = (
        profile.figures()
        .where("column_name = 'fare_amount'")
        .select("null_count", "value_count", "stddev_value")
    )
    assert_same_rows(stats_df, [(0, 1, None), (0, 3, stddev), (1, 3, stddev)])


def test_approximate_profile_is_within_error_bounds(spark, data_dir):
    profile = {
        row.column_name: row
        for row in queries.approx_raw_profile(spark, data_dir).collect()
    }
    assert set(profile) == set(MEASURE_COLUMNS)
    for name, row in profile.items():
        values = np.array(
            fetch_sql_rows(
                data_dir, f"SELECT {name} FROM rides WHERE {name} IS NOT NULL"
            )
        ).ravel()
        assert row.value_count == len(values)
        assert_within_tolerance(row.approx_distinct, len(set(values)))
        for estimate, quantile in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            if not len(values):
                assert estimate is None
                continue
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.002 and (
                values <= estimate
            ).mean() >= quantile - 0.002


def test_distinct_ride_and_route_estimates_are_within_error_bounds(spark, data_dir):
    expected = fetch_sql_rows(
        data_dir,
        f"""SELECT period, count(*), count(DISTINCT struct_pack({plain_sql.statement("ride_key")})),
                   count(DISTINCT pu_location_id || '>' || do_location_id)
            FROM (SELECT *, unnest([strftime(file_month, '%Y-%m'), year(file_month) || '-Q' || quarter(file_month),
                                    strftime(file_month, '%Y')]) AS period FROM rides)
            GROUP BY period""",
    )
    estimates = queries.approx_distinct_routes(spark, data_dir).collect()
    for estimate, (period, row_count, ride_count, route_count) in zip(
        sorted(estimates), sorted(expected), strict=True
    ):
        assert (estimate.period, estimate.row_count) == (period, row_count)
        assert_within_tolerance(estimate.approx_rides, ride_count)
        assert_within_tolerance(estimate.approx_routes, route_count)


def test_sketches_distinguish_null_positions_and_are_idempotent(spark, tmp_path):
    sketches = DistinctCountSketches(spark, str(tmp_path / "sketches"))
    df = make_df(
        spark,
        [
            ride(pu_location_id=None, do_location_id=7),
            ride(pu_location_id=7, do_location_id=None),
        ],
    )
    for _ in range(2):
        sketches.take_in(df)
    assert_same_rows(
        sketches.by_period(),
        [(period, 2, 2, 0) for period in ("2025-03", "2025-Q1", "2025")],
    )


def test_frequent_routes_finds_all_heavy_hitters_with_exact_counts(spark, data_dir):
    heavy_hitters_sql = f"""
        SELECT pu_location_id, do_location_id, day_part, count(*) AS n, sum(n) OVER ()::BIGINT AS total
        FROM (SELECT *, {plain_sql.statement("derived_columns")} FROM ({plain_sql.statement("clean_documented")}))
        WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
        GROUP BY 1, 2, 3 QUALIFY n * 1000 >= total"""
    assert_same_rows(
        queries.approx_frequent_routes(spark, data_dir),
        fetch_sql_rows(data_dir, heavy_hitters_sql),
    )


def test_stratified_sample_has_exact_size_and_weight_per_zone(spark, data_dir):
    columns = "row_id, pu_location_id, pickup_ts, fare_amount"
    rides = fetch_sql_rows(
        data_dir, f"SELECT {columns} FROM ({plain_sql.statement('clean_rides')})"
    )
    sizes = Counter(zone for _, zone, _, _ in rides)
    sample = queries.stratified_ride_sample(spark, data_dir).collect()

    assert len({row[:4] for row in sample} & set(rides)) == len(sample)
    assert Counter(row.pu_location_id for row in sample) == {
        zone: math.ceil(n / 100) for zone, n in sizes.items()
    }
    for row in sample:
        assert row.weight == pytest.approx(
            sizes[row.pu_location_id] / math.ceil(sizes[row.pu_location_id] / 100)
        )
    if len(sample) >= 200:
        h1_estimate = sum(row.weight for row in sample if row.pickup_ts.month <= 6)
        assert abs(h1_estimate - sum(ts.month <= 6 for _, _, ts, _ in rides)) / len(
            rides
        ) <= 3 / math.sqrt(len(sample))


def test_large_stratum_sample_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(300_000).selectExpr("id AS row_id", "CAST(NULL AS long) AS zone")
    sample = collect_rows(stratified_sample(df, "zone"))
    assert len(sample) == 3000
    assert all(
        240 <= count <= 360
        for count in Counter(row_id // 30_000 for row_id, _, _ in sample).values()
    )
    assert_same_rows(
        stratified_sample(df.repartition(5).sortWithinPartitions(-df.row_id), "zone"),
        sample,
    )
    assert set(collect_rows(stratified_sample(df, "zone", seed=1))) != set(sample)
