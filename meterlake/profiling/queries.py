"""Profiling queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.cleaning.queries import clean_rides
from meterlake.cleaning.rules import DOCUMENTED_RULES
from meterlake.landing.queries import scan_landed_rides
from meterlake.profiling import exact, sketches
from meterlake.profiling.incremental import IncrementalProfile
from meterlake.profiling.sampling import stratified_sample
from meterlake.schema import (
    MEASURE_COLUMNS,
    SOURCE_COLUMN_NAMES,
    RIDE_COLUMNS,
    RIDE_KEY,
)
from meterlake.sources.scratch import scratch_path
from meterlake.sources.tables import read_rides, read_table


def scan_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw rows with the declared schema."""
    return read_rides(spark, data_dir)


def profile_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw layer: row count, nulls, statistics, quality checks and duplicate count."""
    return exact.profile_rides(read_rides(spark, data_dir))


def profile_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landed files using the source column names. Unreadable files are logged."""
    return exact.profile_rides(
        scan_landed_rides(spark, data_dir).withColumnsRenamed(SOURCE_COLUMN_NAMES)
    )


def profile_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the generic profiler on `lineitem`, including some requested columns that the table does not have."""
    return exact.profile(
        read_table(spark, data_dir, "lineitem"),
        numeric=["l_quantity", "l_extendedprice", "l_discount", "l_tax", "tip_amount"],
        key=["l_orderkey", "l_linenumber", "vendor_id"],
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows without reading any columns."""
    return read_rides(spark, data_dir).agg(F.count("*").alias("row_count"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and null fraction of each ride column."""
    return exact.null_profile(read_rides(spark, data_dir).select(*RIDE_COLUMNS))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics for each numeric ride column."""
    return exact.numeric_summary(read_rides(spark, data_dir), MEASURE_COLUMNS)


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each quality check."""
    raw = read_rides(spark, data_dir)
    return raw.agg(*exact.violation_counts(raw, exact.RIDE_CHECKS))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw rows by ride key."""
    return exact.duplicate_count(read_rides(spark, data_dir), RIDE_KEY)


def incremental_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of each monthly file and derive the cumulative profile from the summaries."""
    profile = IncrementalProfile(spark, scratch_path(spark, "profile"))
    profile.take_in(read_rides(spark, data_dir))
    return profile.figures()


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and percentiles of the numeric ride columns."""
    return sketches.approximate_profile(read_rides(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rides and routes per month, quarter and year from stored monthly sketches."""
    monthly_sketches = sketches.DistinctCountSketches(
        spark, scratch_path(spark, "sketches")
    )
    monthly_sketches.take_in(read_rides(spark, data_dir))
    return monthly_sketches.by_period()


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent combinations of route and time of day among valid rows."""
    return sketches.frequent_routes(
        read_rides(spark, data_dir).where(DOCUMENTED_RULES.keeps())
    )


def stratified_ride_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample of the clean rides that includes every pickup zone."""
    rides = clean_rides(spark, data_dir).select(
        "row_id", "pu_location_id", "pickup_ts", "fare_amount"
    )
    return stratified_sample(rides, "pu_location_id")
