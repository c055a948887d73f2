"""Test that each query with a reference SQL statement matches DuckDB's result for that statement."""

import inspect
from importlib import import_module
from pathlib import Path

import pytest

import meterlake
from meterlake import plain_sql
from meterlake.operators import joins
from tests.compare import assert_matches_sql

PACKAGES = [
    path.parent.name for path in Path(meterlake.__file__).parent.glob("*/queries.py")
]
MODULES = [import_module(f"meterlake.{package}.queries") for package in PACKAGES]
QUERIES = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and plain_sql.has_statement(name)
    and name != "clean_rides"
}
ORDERED_QUERIES = {
    "demand_by_day_part",
    "rides_by_hour",
    "pickup_zone_demand",
    "fare_by_distance_band",
    "monthly_revenue",
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        data_dir,
        plain_sql.statement(name),
        name in ORDERED_QUERIES,
    )


@pytest.mark.parametrize(
    "name",
    [
        "distance_duration_fare_correlation",
        "duplicate_conflicts",
        "incremental_transform",
        "merge_ride_updates",
        "near_duplicate_clusters",
        "quarantine_rejected_rides",
        "refresh_monthly_revenue",
        "refund_matching",
        "ride_version_history",
        "route_fare_outliers",
    ],
)
def test_query_matches_reference_sql_when_lookups_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch, many_tasks, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), odd_dir, plain_sql.statement(name)
    )
