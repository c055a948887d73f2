"""Audit reports for the landing folder. Each takes the file metadata produced by `meterlake.landing.inspection`."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import date_of
from meterlake.functions.money import cents_or_zero
from meterlake.landing.folder import is_data_file
from meterlake.landing.inspection import is_readable
from meterlake.landing.parquet_files import TARGET_CODEC
from meterlake.operators.joins import join_lookup
from meterlake.operators.quantiles import nearest_rank, with_cumulative_counts
from meterlake.schema import DEFAULT_YEAR, SOURCE_COLUMN_NAMES

logger = logging.getLogger(__name__)

# Extract YYYY-MM from a file name: at any position, as in 'yellow_tripdata_2025-03.parquet', or after a 'rides_' prefix.
MONTH_IN_NAME_PATTERN = r"(?<![0-9])([0-9]{4}-[0-9]{2})(?![0-9])"
RIDES_MONTH_PATTERN = r"^rides_([0-9]{4}-[0-9]{2})"


def file_month(pattern: str = MONTH_IN_NAME_PATTERN) -> Column:
    """Return the first day of the month parsed from `file_name`, or null if there is none."""
    return F.concat(F.regexp_extract("file_name", pattern, 1), F.lit("-01")).try_cast(
        "date"
    )


def ride_column(stored_name: Column) -> Column:
    """Map the source column name `stored_name` to its ride column, ignoring case; null if it has no mapping."""
    map_args = (
        F.lit(item)
        for name, source_name in SOURCE_COLUMN_NAMES.items()
        for item in (source_name.lower(), name)
    )
    return F.try_element_at(F.create_map(*map_args), F.lower(stored_name))


def failures(files: DataFrame) -> DataFrame:
    """Return `file_name` and `error` for every data file with an error."""
    return files.where(is_data_file() & ~is_readable()).select("file_name", "error")


def log_failures(files: DataFrame) -> int:
    """Log all `failures` in a materialized DataFrame and return the count. Rows are fetched one partition at a time."""
    count = 0
    for count, (name, error) in enumerate(
        failures(files).hint("rebalance").toLocalIterator(), 1
    ):
        logger.warning("cannot use %s: %s", name, error)
    return count


def completeness(
    file_metadata: DataFrame,
    year: int = DEFAULT_YEAR,
    pattern: str = MONTH_IN_NAME_PATTERN,
) -> DataFrame:
    """Return file counts, row counts and a status (missing, failed, partial or complete) for each month of `year`."""
    monthly_counts = (
        file_metadata.where(is_data_file())
        .groupBy(file_month(pattern).alias("file_month"))
        .agg(
            F.count("*").alias("files"),
            F.count_if(is_readable()).alias("readable_files"),
            F.sum(F.when(is_readable(), F.col("row_count"))).alias("row_count"),
        )
    )
    months = file_metadata.sparkSession.range(1, 13, numPartitions=1).select(
        F.make_date(F.lit(year), F.col("id").cast("int"), F.lit(1)).alias("file_month")
    )
    status = (
        F.when(F.col("files") == 0, "missing")
        .when(F.col("readable_files") == 0, "failed")
        .when(F.col("readable_files") < F.col("files"), "partial")
        .otherwise("complete")
    )
    return (
        months.join(monthly_counts, "file_month", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def latency(
    file_metadata: DataFrame, pattern: str = MONTH_IN_NAME_PATTERN
) -> DataFrame:
    """For each non-empty month, return the days from month end until the first, 50%, 95% and all of its records landed."""
    quantiles = {
        "days_to_first": 0,
        "days_to_half": 0.5,
        "days_to_most": 0.95,
        "days_to_all": 1,
    }
    daily_counts = (
        file_metadata.withColumn("file_month", file_month(pattern))
        .where(is_data_file() & F.isnotnull("file_month") & (F.col("row_count") > 0))
        .groupBy(
            "file_month",
            F.datediff(date_of("landed_at"), F.last_day("file_month")).alias("value"),
        )
        .agg(F.sum("row_count").alias("copies"))
    )
    return (
        with_cumulative_counts(daily_counts, ["file_month"])
        .groupBy("file_month")
        .agg(
            F.sum("copies").alias("row_count"),
            *(
                nearest_rank(quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )


def inventory(file_metadata: DataFrame) -> DataFrame:
    """List every file with its kind, size, row count, pickup time range and the earlier download it duplicates, if any.

    Requires materialized metadata at depth `BYTES`. Duplicates are detected by digest, so no file content is shuffled.
    """
    kind = (
        F.when(~is_data_file(), "other")
        .when(~is_readable(), "unreadable")
        .when(F.col("row_count") == 0, "empty")
        .otherwise("data")
    )
    files = file_metadata.withColumn("kind", kind)
    has_data = F.col("kind") == "data"
    originals = (
        files.where(has_data)
        .groupBy("digest")
        .agg(
            F.min_by("file_name", F.struct("landed_at", "file_name")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    return join_lookup(
        files, originals, ["digest"], "left", spread_by=["file_name"]
    ).select(
        "file_name",
        "size_bytes",
        "kind",
        F.when(is_data_file(), F.col("row_count")).alias("row_count"),
        F.when(has_data, F.col("first_pickup")).alias("first_pickup"),
        F.when(has_data, F.col("last_pickup")).alias("last_pickup"),
        F.when(has_data, F.nullif("original", "file_name")).alias("copy_of"),
    )


def audit_codecs(file_metadata: DataFrame) -> DataFrame:
    """Report each data file's codecs across all column chunks, since the first chunk may not be representative."""
    return file_metadata.where(is_data_file()).select(
        "file_name",
        is_readable().alias("readable"),
        "row_groups",
        "first_codec",
        F.nullif(F.array_join("codecs", ","), F.lit("")).alias("codecs"),
        F.exists("codecs", lambda codec: codec != TARGET_CODEC).alias("needs_rewrite"),
    )


def detect_schema_drift(file_metadata: DataFrame) -> DataFrame:
    """For each stored column name and type, count the files that have it and the files missing the column entirely.

    `file_metadata` must be materialized because it is read twice.
    """
    files = file_metadata.where(is_data_file() & is_readable())
    files_with_column = F.sum("files").over(Window.partitionBy(F.lower("stored_name")))
    return (
        files.select(
            "row_count", F.inline("stored_columns").alias("stored_name", "stored_type")
        )
        .groupBy("stored_name", "stored_type")
        .agg(F.count("*").alias("files"), F.sum("row_count").alias("row_count"))
        .select(
            "stored_name",
            "stored_type",
            ride_column(F.col("stored_name")).alias("ride_column"),
            "files",
            "row_count",
            (files.count() - files_with_column).alias("files_without"),
        )
    )


def verify_raw_layer(file_metadata: DataFrame, raw_records: DataFrame) -> DataFrame:
    """Reconcile `raw_records` against each source file on row count, fare total and pickup time range.

    Requires metadata at depth `PAGES`. The metadata reflects the current files, so the check detects replaced
    files, incorrectly mapped columns and shifted timestamps. `verdict` is 'verified', 'differs',
    'not_ingested' or, for records whose source file is missing or no longer readable, 'no_original'.
    """
    metrics = {
        "row_count": F.count("*"),
        "fare_cents": F.sum(cents_or_zero("fare_amount")),
        "first_pickup": F.min("pickup_ts"),
        "last_pickup": F.max("pickup_ts"),
    }
    source_files = file_metadata.where(is_data_file() & (F.col("row_count") > 0))
    raw_metrics = raw_records.groupBy("file_name").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    landed, raw = F.col("landed"), F.col("raw")
    status = (
        F.when(raw.isNull(), "not_ingested")
        .when(landed.isNull(), "no_original")
        .when(landed == raw, "verified")
        .otherwise("differs")
    )
    return (
        source_files.select("file_name", F.struct(*metrics).alias("landed"))
        .join(
            raw_metrics.select("file_name", F.struct(*metrics).alias("raw")),
            "file_name",
            "full",
        )
        .select(
            "file_name",
            status.alias("verdict"),
            landed["row_count"].alias("landed_rows"),
            raw["row_count"].alias("raw_rows"),
            landed["fare_cents"].alias("landed_cents"),
            raw["fare_cents"].alias("raw_cents"),
        )
    )
