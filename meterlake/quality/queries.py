"""Entry points that run the data quality audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.cleaning.queries import clean_rides
from meterlake.quality import (
    billing,
    coverage,
    drift,
    duplicates,
    near_duplicates,
    vendors,
)
from meterlake.sources.tables import read_rides, read_zones


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are null together, to distinguish optional fields from recording errors."""
    return coverage.null_patterns(read_rides(spark, data_dir))


def late_and_stray_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each monthly file by actual pickup month."""
    return coverage.late_and_stray_rides(read_rides(spark, data_dir))


def vendor_silent_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps in which a vendor recorded no pickups."""
    return coverage.vendor_silent_spells(read_rides(spark, data_dir))


def unknown_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between ride zone IDs and the zone lookup, in both directions."""
    return coverage.unknown_zone_audit(
        read_rides(spark, data_dir), read_zones(spark, data_dir)
    )


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between consecutive monthly files."""
    return drift.monthly_distribution_drift(read_rides(spark, data_dir))


def total_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed totals against the sum of their charges."""
    return billing.total_amount_check(read_rides(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge it reverses. Cleaning drops the refund but keeps the charge."""
    return billing.match_refunds(read_rides(spark, data_dir))


def revenue_net_of_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, excluding clean rides that were later refunded."""
    return billing.revenue_net_of_refunds(
        clean_rides(spark, data_dir), read_rides(spark, data_dir)
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean rides whose fare is an outlier for their route."""
    return billing.route_fare_outliers(clean_rides(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ride keys and their conflicting columns."""
    return duplicates.duplicate_conflicts(read_rides(spark, data_dir))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clean rides that differ only by clock drift."""
    return near_duplicates.near_duplicate_clusters(clean_rides(spark, data_dir))


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean, duplicate, rejected, late and misbilled rows per vendor and month."""
    return vendors.vendor_scorecard(read_rides(spark, data_dir))


def code_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each vendor's payment types and flags, identifying badly formatted or unknown codes."""
    return vendors.code_value_audit(read_rides(spark, data_dir))
