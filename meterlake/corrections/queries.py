"""Correction jobs that run against a data directory. Layers are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.cleaning.queries import written_layer
from meterlake.cleaning.transform import (
    FILE_ORDER,
    count_by_file,
    process_by_month,
    processed_layer,
)
from meterlake.corrections import reissues
from meterlake.corrections.history import build_revenue_history, build_version_history
from meterlake.corrections.merge import ResolvedUpdates, merge_updates
from meterlake.corrections.restatement import RevenueSummary
from meterlake.corrections.updates import dead_letter_layer, quarantine_unknown_changes
from meterlake.functions.money import cents_or_zero
from meterlake.operators.by_month import MonthSizes
from meterlake.reports.queries import scratch_table_name
from meterlake.schema import DEFAULT_YEAR, PICKUP_MONTH_COLUMNS, RIDE_COLUMNS
from meterlake.sources.catalog import ExternalTable
from meterlake.sources.scratch import materialize, scratch_path
from meterlake.sources.tables import read_reissued_rides, read_ride_updates, read_rides


def merge_ride_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed layer, merge the corrections into it, and read it back with each ride's origin."""
    layer = written_layer(spark, data_dir)
    updates = read_ride_updates(spark, data_dir)
    quarantine_unknown_changes(
        updates, dead_letter_layer(spark, scratch_path(spark, "set-aside"))
    )
    merge_updates(layer, updates)
    return layer.read().select(*RIDE_COLUMNS, "origin", "update_id")


def ride_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of every corrected ride."""
    return build_version_history(
        read_rides(spark, data_dir), read_ride_updates(spark, data_dir)
    )


def monthly_revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ride counts and revenue as of each month of corrections."""
    return build_revenue_history(
        read_rides(spark, data_dir), read_ride_updates(spark, data_dir)
    )


def refresh_monthly_revenue(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Build the monthly revenue summary, restate it with the corrections, and return the totals before and after."""
    summary = RevenueSummary(spark, scratch_path(spark, "revenue"))
    summary.build(read_rides(spark, data_dir))
    summary.restate(read_ride_updates(spark, data_dir))
    return summary.statement(year)


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides added, removed or changed by each reissued monthly file."""
    return reissues.diff_reissued_files(
        read_rides(spark, data_dir), read_reissued_rides(spark, data_dir)
    )


def month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed layer, load the reissued files, and compare monthly totals before and after."""
    raw = read_rides(spark, data_dir)
    layer = processed_layer(spark, scratch_path(spark, "processed"))

    def compute_monthly_totals(suffix: str) -> DataFrame:
        aggregations = F.count("*").alias(f"rides_{suffix}"), F.sum(
            "total_amount"
        ).alias(f"revenue_{suffix}")
        return layer.read().groupBy(*PICKUP_MONTH_COLUMNS).agg(*aggregations)

    layer.overwrite(process_by_month(raw, order=FILE_ORDER), rebalance=False)
    totals_before = materialize(compute_monthly_totals("before"), "figures")
    reissues.reload_months(layer, raw, read_reissued_rides(spark, data_dir))
    return (
        totals_before.join(
            compute_monthly_totals("after"), list(PICKUP_MONTH_COLUMNS), "full"
        )
        .fillna(0, ["rides_before", "rides_after"])
        .select(
            *PICKUP_MONTH_COLUMNS,
            "rides_before",
            "rides_after",
            "revenue_before",
            "revenue_after",
        )
    )


def reload_corrected_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register the processed layer, merge corrections, then load reissued files, preserving the corrections.

    Returns monthly ride counts and revenue after each of the three stages, read from the catalog table.
    """
    raw = read_rides(spark, data_dir)
    updates = read_ride_updates(spark, data_dir)
    layer = processed_layer(spark, scratch_path(spark, "processed"))
    table = ExternalTable(scratch_table_name(), layer)

    def snapshot_monthly_totals(stage: str) -> DataFrame:
        by_month = table.read().groupBy(
            F.lit(stage).alias("stage"), *PICKUP_MONTH_COLUMNS
        )
        totals = by_month.agg(
            F.count("*").alias("total_rides"),
            F.count("update_id").alias("corrected_rides"),
            F.sum(cents_or_zero("total_amount")).alias("revenue_cents"),
        )
        return materialize(totals, "figures")

    counts = count_by_file(raw)
    layer.overwrite(
        process_by_month(raw, order=FILE_ORDER, sizes=MonthSizes.from_counts(counts)),
        rebalance=False,
    )
    table.register()
    initial_totals = snapshot_monthly_totals("built")
    decisions = ResolvedUpdates.of(updates)
    merge_updates(layer, decisions)
    corrected_totals = snapshot_monthly_totals("corrected")
    reissues.reload_months(
        layer,
        raw,
        read_reissued_rides(spark, data_dir),
        updates=decisions,
        raw_counts=counts,
    )
    return initial_totals.union(corrected_totals).union(
        snapshot_monthly_totals("reloaded")
    )
