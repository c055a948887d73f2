"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from meterlake.cleaning import queries as cleaning
from meterlake.cleaning.transform import process, processed_layer
from meterlake.corrections import queries as corrections
from meterlake.corrections.merge import merge_updates
from meterlake.corrections.reissues import reload_months
from meterlake.models import queries as models
from meterlake.operators import joins
from meterlake.plans.incremental import Footprint
from meterlake.profiling import queries as profiling
from meterlake.quality import queries as quality
from meterlake.reports import queries as reports
from meterlake.reports.revenue import daily_revenue_for_month
from meterlake.reports.standard import monthly_revenue
from meterlake.sources.catalog import ExternalTable
from meterlake.sources.tables import read_ride_updates, read_rides
from tests.builders import NOON, make_df, ride


@pytest.fixture
def final_plan(capsys, configure):
    """Return a function that executes a DataFrame and returns its final plan after adaptive query execution."""
    configure("spark.sql.maxMetadataStringLength", "2000")

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def plans_run(spark, capsys, configure, monkeypatch):
    """Return a list that accumulates the physical plan of every write, collect and count."""
    configure("spark.sql.maxMetadataStringLength", "2000")
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            df.explain()
            plans.append(capsys.readouterr().out)
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "collect", capture_plan(df_class.collect))
    monkeypatch.setattr(df_class, "count", capture_plan(df_class.count))
    return plans


def test_cleaning_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, sample_dir, final_plan
):
    plan = final_plan(reports.demand_by_day_part(spark, sample_dir))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert (
        "GreaterThan(trip_distance,0.0)" in pushed_filters
        and "GreaterThanOrEqual(fare_amount,0.0)" in pushed_filters
    )
    assert (
        "Or(IsNull(passenger_count),Not(EqualTo(passenger_count,0)))" in pushed_filters
    )
    assert read_schema.count(":") == 9


@pytest.mark.parametrize(
    "query",
    [
        cleaning.removal_audit,
        cleaning.rule_preset_impact,
        models.fare_model,
        profiling.approx_raw_profile,
        quality.code_value_audit,
        quality.duplicate_conflicts,
        quality.late_and_stray_rides,
        quality.monthly_distribution_drift,
        quality.null_patterns,
        quality.unknown_zone_audit,
        quality.vendor_scorecard,
        quality.vendor_silent_spells,
        reports.borough_demand_rollup,
        reports.fare_by_distance_band,
        reports.fare_percentiles_by_band,
        reports.monthly_revenue,
        reports.passenger_volume_estimate,
        reports.peak_rides_in_progress,
        reports.revenue_components,
        reports.revenue_maturity,
        reports.route_matrix,
        reports.top_destinations_per_zone,
        reports.weekday_hour_demand,
        reports.zone_demand_spikes,
        reports.zone_hourly_net_flow,
        reports.zone_monthly_growth,
    ],
    ids=lambda query: query.__name__,
)
def test_query_scans_rides_once_without_python_udfs(
    spark, sample_dir, final_plan, query
):
    plan = final_plan(query(spark, sample_dir))
    assert plan.count("/rides.parquet") == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas|Arrow", plan)
    deduplicates = re.search(r"row_number\(\) windowspecdefinition\(pickup_ts", plan)
    assert not deduplicates or re.search(r"WindowGroupLimit \[pickup_ts.*Partial", plan)


def test_partition_pruning_skips_other_months(spark, tmp_path, final_plan):
    layer = processed_layer(spark, str(tmp_path / "processed"))
    layer.overwrite(
        process(
            make_df(
                spark,
                [
                    ride(1),
                    ride(2, NOON.replace(year=2024)),
                    ride(3, NOON.replace(month=4)),
                ],
            )
        )
    )
    table = ExternalTable(reports.scratch_table_name(), layer)
    table.register()

    def corrupt_partitions(pattern):
        # Deliberately corrupt the files so that any query that opens them fails.
        for path in tmp_path.glob(f"processed/{pattern}/*.parquet"):
            path.write_bytes(b"\0" * path.stat().st_size)

    corrupt_partitions("pickup_year=2024/*")
    assert len(monthly_revenue(table.read(), 2025).in_order().collect()) == 2
    corrupt_partitions("*/pickup_month=4")
    assert daily_revenue_for_month(table.read(), 2025, 3).first().total_rides == 1
    affected_df = Footprint.of(make_df(spark, [ride()]), layer).read(layer)
    assert "EqualTo(pickup_date,2025-03-04)" in final_plan(affected_df)


def test_report_year_filter_is_pushed_down_to_raw_scan(spark, sample_dir, final_plan):
    assert "GreaterThanOrEqual(pickup_ts,2025-01-01T00:00)" in final_plan(
        reports.monthly_revenue(spark, sample_dir)
    )


def test_reload_month_range_is_pushed_down_to_raw_scan(
    spark, sample_dir, tmp_path, monkeypatch, final_plan
):
    layer = processed_layer(spark, str(tmp_path / "processed"))
    plans = []
    monkeypatch.setattr(
        layer, "replace", lambda df, *_, **__: plans.append(final_plan(df))
    )
    reload_months(
        layer,
        read_rides(spark, sample_dir),
        make_df(spark, [ride(1), ride(2, NOON.replace(month=4))]),
    )
    assert (
        "GreaterThanOrEqual(pickup_ts,2025-03-01T00:00), LessThan(pickup_ts,2025-05-01T00:00)"
        in plans[0]
    )


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_reload_does_not_recompute_build_or_merge(
    spark, odd_dir, monkeypatch, plans_run, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    corrections.reload_corrected_lake(spark, odd_dir)
    assert "".join(plans_run).count("/ride_updates.parquet") == 1
    assert "".join(plans_run).count("/rides.parquet") == 3
    _, _, reload_plan = (plan for plan in plans_run if "/rides.parquet" in plan)
    assert (
        reload_plan.count("Exchange") == 1 and reload_plan.count("Sort [pickup_ts") == 1
    )


def test_duplicate_conflicts_scan_stage_has_no_aggregate_or_sort(
    spark, sample_dir, final_plan
):
    scan_stage = final_plan(quality.duplicate_conflicts(spark, sample_dir)).split(
        "Exchange"
    )[-1]
    assert "/rides.parquet" in scan_stage and not re.search(
        "Aggregate|Sort", scan_stage
    )


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_merge_scans_target_table_once(
    spark, odd_dir, monkeypatch, plans_run, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    layer = cleaning.written_layer(spark, odd_dir)
    merge_updates(layer, read_ride_updates(spark, odd_dir))
    scans = re.findall(rf".*{re.escape(str(layer.root))}[]/].*", "".join(plans_run))
    assert sum("PushedAggregation: [COUNT(*)]" not in scan for scan in scans) == 1
