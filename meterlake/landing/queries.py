"""Landing jobs that run on the `landing_files` table of a data folder.

Audits inspect the file contents in place. Jobs that need a folder first write the files to scratch space.
"""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.cleaning.accounting import count_outcomes_by_file
from meterlake.functions.clock import midnight
from meterlake.functions.columns import coalesce_zero
from meterlake.landing import audits
from meterlake.landing.folder import is_data_file, write_missing_files
from meterlake.landing.ingest import IncompleteIngestError, ingest
from meterlake.landing.inspection import (
    InspectionDepth,
    inspect_contents,
    inspect_listing,
    is_readable,
)
from meterlake.landing.raw_layer import RawLayer
from meterlake.landing.recompress import recompress
from meterlake.landing.scan import scan_folder
from meterlake.schema import DEFAULT_YEAR
from meterlake.sources.scratch import materialize, scratch_path
from meterlake.sources.tables import read_landing_files

logger = logging.getLogger(__name__)

MID_YEAR = date(DEFAULT_YEAR, 7, 1)


def landed_before(files_df: DataFrame, cutoff_date: date) -> DataFrame:
    return files_df.where(F.col("landed_at") < midnight(cutoff_date))


def landed_since(files_df: DataFrame, cutoff_date: date) -> DataFrame:
    return files_df.where(F.col("landed_at") >= midnight(cutoff_date))


def _inspect_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspect_contents(read_landing_files(spark, data_dir).where(is_data_file()))


def _run_ingest_with_report(
    listing_df: DataFrame, raw: RawLayer, run_no: int = 1
) -> DataFrame:
    """Run an ingest and return the per-file report. Failed files are logged instead of raising an error."""
    try:
        return ingest(listing_df, raw)
    except IncompleteIngestError as error:
        logger.error("run %d failed: %s", run_no, error)
        return error.report


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether data has landed for each month of the year. Failed files are logged by name."""
    stats_df = materialize(
        _inspect_data_files(spark, data_dir).select("file_name", "row_count", "error"),
        "file-facts",
    )
    audits.log_failures(stats_df)
    return audits.completeness(stats_df, pattern=audits.RIDES_MONTH_PATTERN)


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its size, row count and pickup time range, and flag duplicate downloads."""
    stats_df = inspect_contents(
        read_landing_files(spark, data_dir), InspectionDepth.BYTES
    )
    return audits.inventory(materialize(stats_df, "file-facts"))


def landing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days after month end each month's records landed, to help schedule runs."""
    return audits.latency(
        _inspect_data_files(spark, data_dir), audits.RIDES_MONTH_PATTERN
    )


def codec_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the compression codecs that each landed file actually uses."""
    return audits.audit_codecs(_inspect_data_files(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences in column names and types across the landed files."""
    return audits.detect_schema_drift(
        materialize(_inspect_data_files(spark, data_dir), "file-facts")
    )


def scan_landed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed records as one DataFrame, handling schema drift and mixed codecs."""
    landing_path = scratch_path(spark, "landing")
    write_missing_files(read_landing_files(spark, data_dir), landing_path)
    return scan_folder(spark, landing_path)


def codec_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompress the landed files to snappy, then compute row counts and fare totals from the resulting files."""
    listing_df = write_missing_files(
        read_landing_files(spark, data_dir), scratch_path(spark, "landing")
    )
    recompressed_df = recompress(listing_df, scratch_path(spark, "snappy"))
    audits.log_failures(recompressed_df)
    return (
        inspect_listing(recompressed_df)
        .join(recompressed_df.select("file_name", "action"), "file_name")
        .select(
            "file_name",
            F.when(is_readable(), F.col("action")).otherwise("failed").alias("action"),
            "row_count",
            "fare_cents",
        )
    )


def incremental_ingest(
    spark: SparkSession, data_dir: str, first_run_on: date = MID_YEAR
) -> DataFrame:
    """Load one raw layer in three runs: on `first_run_on`, after all files have landed, and again with no new files.

    Returns each file's status in each run, and its row count in the raw layer after that run.
    """
    files_df = read_landing_files(spark, data_dir)
    landing_path = scratch_path(spark, "landing")
    raw = RawLayer(spark, scratch_path(spark, "raw"))

    def run_ingest(run_no: int, listing_df: DataFrame) -> DataFrame:
        return (
            _run_ingest_with_report(listing_df, raw, run_no)
            .drop("row_count")
            .join(raw.files(), "file_name", "left")
            .select(
                F.lit(run_no).alias("run_no"),
                "file_name",
                "status",
                coalesce_zero("row_count").alias("raw_rows"),
            )
        )

    initial_listing_df = write_missing_files(
        landed_before(files_df, first_run_on), landing_path
    )
    first_run_df = run_ingest(1, initial_listing_df)
    full_listing_df = initial_listing_df.union(
        write_missing_files(landed_since(files_df, first_run_on), landing_path)
    )
    return reduce(
        DataFrame.unionByName,
        [first_run_df, run_ingest(2, full_listing_df), run_ingest(3, full_listing_df)],
    )


def raw_layer_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files, then reconcile the raw layer against each file using control totals."""
    listing_df = write_missing_files(
        read_landing_files(spark, data_dir), scratch_path(spark, "landing")
    )
    raw = RawLayer(spark, scratch_path(spark, "raw"))
    _run_ingest_with_report(listing_df, raw)
    return audits.verify_raw_layer(
        inspect_listing(listing_df.where(is_data_file())), raw.records()
    )


def landed_file_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files and count record outcomes per file, to identify files that contribute no rides."""
    raw = RawLayer(spark, scratch_path(spark, "raw"))
    _run_ingest_with_report(
        write_missing_files(
            read_landing_files(spark, data_dir), scratch_path(spark, "landing")
        ),
        raw,
    )
    return count_outcomes_by_file(raw.records())
