"""Pipeline and maintenance jobs over a data directory. Lakes and layers are written to scratch space."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.cleaning.transform import process_by_month, processed_layer
from meterlake.functions.clock import pickup_calendar
from meterlake.functions.columns import coalesce_zero
from meterlake.landing.folder import write_missing_files
from meterlake.landing.queries import MID_YEAR, landed_before, landed_since
from meterlake.plans.compaction import compact, file_statistics
from meterlake.plans.incremental import load_monthly_files
from meterlake.plans.lake import Lake
from meterlake.reports.queries import registered_table, scratch_table_name
from meterlake.schema import DEFAULT_YEAR, PICKUP_MONTH_COLUMNS
from meterlake.sources.scratch import materialize, scratch_path
from meterlake.sources.tables import read_landing_files, read_rides, short_scans


def lake_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the landed files and return the final report, monthly revenue."""
    landing_dir = scratch_path(spark, "landing")
    write_missing_files(read_landing_files(spark, data_dir), landing_dir)
    reports = Lake(spark, scratch_path(spark, "lake"), scratch_table_name()).run(
        landing_dir
    )
    return reports["month"].orderBy("line_no").drop("line_no")


def lake_restart_after_stop(
    spark: SparkSession, data_dir: str, first_run_date: date = MID_YEAR
) -> DataFrame:
    """Simulate a restart: one run stops after ingesting the early files, and a second completes the pipeline.

    Returns the raw and processed row counts per pickup month.
    """
    files = read_landing_files(spark, data_dir)
    landing_dir = scratch_path(spark, "landing")
    root = scratch_path(spark, "lake")
    table_name = scratch_table_name()

    write_missing_files(landed_before(files, first_run_date), landing_dir)
    Lake(spark, root, table_name).take_in(landing_dir)

    write_missing_files(landed_since(files, first_run_date), landing_dir)
    lake = Lake(spark, root, table_name)
    lake.run(landing_dir)

    raw = (
        lake.raw.records()
        .withColumns(pickup_calendar())
        .select(*PICKUP_MONTH_COLUMNS, F.lit(True).alias("is_raw"))
    )
    return (
        raw.unionByName(
            lake.processed.read().select(
                *PICKUP_MONTH_COLUMNS, F.lit(False).alias("is_raw")
            )
        )
        .groupBy(*PICKUP_MONTH_COLUMNS)
        .agg(
            F.count_if("is_raw").alias("raw_rows"),
            F.count_if(~F.col("is_raw")).alias("processed_rows"),
        )
    )


def lake_incremental_run(
    spark: SparkSession, data_dir: str, first_run_date: date = MID_YEAR
) -> DataFrame:
    """Build the lake from the files landed before `first_run_date`, then load the rest incrementally.

    Returns the ride count and revenue per pickup month, and whether the second run rewrote that month.
    """
    files = read_landing_files(spark, data_dir)
    landing_dir = scratch_path(spark, "landing")
    lake = Lake(spark, scratch_path(spark, "lake"), scratch_table_name())
    for batch in (
        landed_before(files, first_run_date),
        landed_since(files, first_run_date),
    ):
        write_missing_files(batch, landing_dir)
        lake.take_in(landing_dir)
        rewritten = lake.refresh()
    return (
        lake.processed.read()
        .groupBy(*PICKUP_MONTH_COLUMNS)
        .agg(F.count("*").alias("total_rides"), F.sum("total_amount").alias("revenue"))
        .withColumn(
            "rewritten", lake.processed.partition_name().isin(sorted(rewritten))
        )
    )


def register_processed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed layer, register it as an external table and list its partitions with ride counts."""
    return registered_table(spark, data_dir).partition_inventory()


def partition_sync_after_overwrite(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Overwrite a registered layer to keep only `year`, which syncs the catalog, and compare partition listings."""
    table = registered_table(spark, data_dir)
    before = materialize(table.partition_inventory(), "partitions")

    with short_scans(spark):
        table.layer.overwrite(
            table.read().where(F.col("pickup_year") == year), rebalance=False
        )

    after = table.partition_inventory().select(
        "partition_spec", F.col("total_rides").alias("rides_after")
    )
    return before.join(after, "partition_spec", "left").select(
        *PICKUP_MONTH_COLUMNS,
        F.col("total_rides").alias("rides_before"),
        coalesce_zero("rides_after").alias("rides_after"),
        F.isnotnull("rides_after").alias("still_listed"),
    )


def compact_processed_layer(
    spark: SparkSession, data_dir: str, max_rows_per_file: int = 1_000_000
) -> DataFrame:
    """Build the processed layer with one append per monthly file, compact it, and count files before and after."""
    layer = processed_layer(spark, scratch_path(spark, "processed"), max_rows_per_file)
    layer.append_each(
        process_by_month(read_rides(spark, data_dir)), "file_month", rebalance=False
    )

    before = compact(layer).select(
        *PICKUP_MONTH_COLUMNS, F.col("files").alias("files_before")
    )
    after = file_statistics(layer).select(
        *PICKUP_MONTH_COLUMNS, F.col("files").alias("files_after")
    )
    return (
        layer.read()
        .groupBy(*PICKUP_MONTH_COLUMNS)
        .agg(F.count("*").alias("total_rides"), F.sum("total_amount").alias("revenue"))
        .join(before, list(PICKUP_MONTH_COLUMNS))
        .join(after, list(PICKUP_MONTH_COLUMNS))
    )


def incremental_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly files sequentially and return load metrics per file and pickup month."""
    return load_monthly_files(
        processed_layer(spark, scratch_path(spark, "processed")),
        read_rides(spark, data_dir),
    )
