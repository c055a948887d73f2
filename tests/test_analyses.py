"""Compare analyses on the lake's layers with equivalent queries on a plain table of the landed records."""

from shutil import copyfile

import pytest

from meterlake import plain_sql
from meterlake.landing.folder import write_missing_files
from meterlake.landing.queries import landed_file_contribution
from meterlake.models import queries as models
from meterlake.network import queries as network
from meterlake.plans.analyses import ANALYSES
from meterlake.plans.lake import Lake
from meterlake.profiling import queries as profiling
from meterlake.schema import RIDE_COLUMNS
from meterlake.sources.tables import read_landing_files, read_zones
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.landed import write_landed_rides_table

ANALYSES_WITH_SQL = sorted(filter(plain_sql.has_statement, ANALYSES))
DETERMINISTIC_ANALYSES = [
    profiling.approx_frequent_routes,
    models.fare_model,
    models.zone_demand_forecast,
    network.zone_communities,
    network.zone_flow_rank,
    network.zone_travel_times,
]
# Sketches and trained models, whose results may vary with file layout and row order.
APPROXIMATE_ANALYSES = [
    profiling.approx_raw_profile,
    models.generous_tip_model,
    models.ride_anomaly_scores,
    models.trip_duration_model,
    models.zone_profile_clusters,
]


@pytest.fixture(scope="module")
def lake(spark, sample_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("analysed")
    write_missing_files(
        read_landing_files(spark, sample_dir), str(base_dir / "landing")
    )
    lake = Lake(spark, str(base_dir / "lake"))
    lake.take_in(str(base_dir / "landing"))
    lake.refresh()
    read_zones(spark, sample_dir).write.parquet(f"{lake.root}/zones.parquet")
    return lake


@pytest.fixture(scope="module")
def rides_dir(sample_dir, tmp_path_factory):
    data_dir = write_landed_rides_table(sample_dir, tmp_path_factory.mktemp("landed"))
    copyfile(f"{sample_dir}/zones.parquet", f"{data_dir}/zones.parquet")
    return data_dir


@pytest.mark.parametrize("name", ANALYSES_WITH_SQL)
def test_analysis_matches_reference_sql(lake, rides_dir, name):
    assert_matches_sql(ANALYSES[name](lake), rides_dir, plain_sql.statement(name))


@pytest.mark.parametrize("query", DETERMINISTIC_ANALYSES + APPROXIMATE_ANALYSES)
def test_analysis_matches_query_on_plain_table(spark, lake, rides_dir, query):
    """Approximate analyses are compared on their key column only (ride, zone or column name)."""
    result = ANALYSES[query.__name__](lake)
    expected = query(spark, rides_dir)
    assert result.dtypes == expected.dtypes
    column_slice = slice(None) if query in DETERMINISTIC_ANALYSES else slice(1)
    actual_rows, expected_rows = (
        [row[column_slice] for row in collect_rows(df)] for df in (result, expected)
    )
    assert actual_rows
    assert_same_rows(actual_rows, expected_rows)


@pytest.mark.parametrize(
    "name, statement, columns",
    [
        (
            "file_verdicts",
            "file_quality_gate",
            ["file_month", "row_count", "failed_rows", "duplicate_rows", "verdict"],
        ),
        (
            "quarantined_rows",
            "quarantine_rejected_rides",
            ["row_id", "reasons", "kept_row_id"],
        ),
    ],
)
def test_quality_analysis_matches_sql_of_corresponding_job(
    lake, rides_dir, name, statement, columns
):
    expected = fetch_sql_rows(
        rides_dir,
        f"SELECT {', '.join(columns)} FROM ({plain_sql.statement(statement)})",
    )
    assert expected
    assert_same_rows(ANALYSES[name](lake).select(columns), expected)


def test_stratified_sample_matches_query_and_includes_all_ride_columns(
    spark, lake, rides_dir
):
    result = ANALYSES["stratified_ride_sample"](lake)
    expected = profiling.stratified_ride_sample(spark, rides_dir)
    assert set(RIDE_COLUMNS) < set(result.columns) and not expected.isEmpty()
    assert_same_rows(result.select(expected.columns), collect_rows(expected))


def test_file_contributions_match_landing_files(spark, lake, sample_dir):
    expected = collect_rows(landed_file_contribution(spark, sample_dir))
    assert expected
    assert_same_rows(ANALYSES["landed_file_contribution"](lake), expected)


def test_all_analyses_are_tested():
    tested_separately = [
        "file_verdicts",
        "landed_file_contribution",
        "quarantined_rows",
        "stratified_ride_sample",
    ]
    assert set(ANALYSES) == {
        *ANALYSES_WITH_SQL,
        *(query.__name__ for query in DETERMINISTIC_ANALYSES + APPROXIMATE_ANALYSES),
        *tested_separately,
    }
