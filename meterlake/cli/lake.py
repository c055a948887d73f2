"""Commands that operate on a lake: the full pipeline, individual steps, maintenance, analyses and SQL."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from meterlake.cleaning.rules import RULE_PRESETS
from meterlake.cli.shared import (
    CALENDAR_ARGS,
    INTERVAL_ARGS,
    LANDING_ARGS,
    LISTING_OUTPUT_ARGS,
    OUTPUT_ARGS,
    RULES_ARGS,
    Command,
    output_result,
    output_listing,
    fail_if_any,
    show,
)
from meterlake.landing.audits import verify_raw_layer
from meterlake.landing.folder import is_data_file, list_folder
from meterlake.landing.ingest import ingest
from meterlake.landing.inspection import inspect_listing
from meterlake.plans.analyses import ANALYSES
from meterlake.plans.compaction import compact
from meterlake.plans.lake import DEFAULT_TABLE, Lake
from meterlake.profiling.exact import profile_rides
from meterlake.schema import RIDE_UPDATES_SCHEMA
from meterlake.sources.scratch import materialize
from meterlake.streaming.feeds import StreamConfig
from meterlake.streaming.landing import skipped_files_layer, watch_landing

_LAKE_ARGS = {
    "--lake": {"required": True, "help": "folder that holds the layers and reports"},
    "--table": {"default": DEFAULT_TABLE, "help": "name of the external table"},
    "--view": {"help": "name of the view with the publisher's column names"},
    **RULES_ARGS,
    **CALENDAR_ARGS,
}
_ANALYSIS_ARGS = {
    "analysis": {"choices": ANALYSES, "metavar": "NAME", "help": "one of: %(choices)s"}
}
_SQL_ARGS = {"statement": {"help": "such as 'SELECT count(*) FROM processed_rides'"}}
_MERGE_ARGS = {
    "--updates": {"required": True, "help": "Parquet file or folder of corrections"}
}


def _open_lake(spark: SparkSession, options: Namespace) -> Lake:
    rules = RULE_PRESETS[options.rules]
    return Lake(
        spark,
        options.lake,
        options.table,
        options.year,
        rules,
        options.month_in_name,
        options.view,
    )


def _show_reports(reports: dict[str, DataFrame]) -> None:
    for name, report in reports.items():
        print(f"Rides by {name.replace('_', ' ')}")
        amounts = {
            column: report[column].cast("decimal(38, 2)")
            for column, dtype in report.dtypes
            if dtype == "double"
        }
        show(report.orderBy("line_no").drop("line_no").withColumns(amounts))


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run the full pipeline, from the landing folder to the five reports."""
    _show_reports(_open_lake(spark, options).run(options.landing))


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest newly landed files into the raw layer, list its files, and fail at the end if any file was unusable."""
    raw_layer = _open_lake(spark, options).raw
    try:
        ingest(list_folder(spark, options.landing), raw_layer)
    finally:
        output_listing(raw_layer.files().orderBy("file_name"), options)


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Ingest landed files into the raw layer as they arrive."""
    lake = _open_lake(spark, options)
    skipped_files = skipped_files_layer(spark, f"{lake.root}/unused_files")
    config = StreamConfig(f"{lake.root}/progress/landing", options.interval)
    watch_landing(options.landing, lake.raw, skipped_files, config).awaitTermination()


def _verify(spark: SparkSession, options: Namespace) -> None:
    """Compare the raw layer with the landed files, list mismatched files, and fail if there are any."""
    file_metadata = inspect_listing(
        list_folder(spark, options.landing).where(is_data_file())
    )
    verdicts = verify_raw_layer(file_metadata, _open_lake(spark, options).raw.records())
    mismatches = materialize(verdicts.where("verdict != 'verified'"), "verdicts")
    output_result(mismatches, options)
    fail_if_any(mismatches, "files that do not agree with the raw layer")


def _profile(spark: SparkSession, options: Namespace) -> None:
    """Profile the raw layer: nulls, statistics, quality checks and duplicates."""
    output_result(profile_rides(_open_lake(spark, options).raw.records()), options)


def _transform(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the processed layer from the raw layer and the recorded corrections, and register it."""
    lake = _open_lake(spark, options)
    lake.transform()
    lake.register()


def _register(spark: SparkSession, options: Namespace) -> None:
    """Register the processed layer as an external table and print its partitions."""
    lake = _open_lake(spark, options)
    lake.register()
    output_listing(
        lake.table.partition_inventory().orderBy(*lake.processed.partition_columns),
        options,
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write and print the five standard reports."""
    lake = _open_lake(spark, options)
    lake.register()
    _show_reports(lake.report())


def _analyse(spark: SparkSession, options: Namespace) -> None:
    """Run one report, audit or model on the lake's layers."""
    output_result(ANALYSES[options.analysis](_open_lake(spark, options)), options)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run one SQL statement, which can query the external table and the view with the source column names."""
    _open_lake(spark, options).register()
    output_result(spark.sql(options.statement), options)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Record corrections to individual rides and merge them into the processed layer."""
    lake = _open_lake(spark, options)
    lake.correct(spark.read.schema(RIDE_UPDATES_SCHEMA).parquet(options.updates))
    lake.register()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in the processed layer."""
    lake = _open_lake(spark, options)
    compact(lake.processed)
    lake.register()


COMMANDS = {
    "run": Command(_run, LANDING_ARGS | _LAKE_ARGS),
    "ingest": Command(_ingest, LANDING_ARGS | _LAKE_ARGS | LISTING_OUTPUT_ARGS),
    "watch": Command(_watch, LANDING_ARGS | _LAKE_ARGS | INTERVAL_ARGS),
    "verify": Command(_verify, LANDING_ARGS | _LAKE_ARGS | OUTPUT_ARGS),
    "profile": Command(_profile, _LAKE_ARGS | OUTPUT_ARGS),
    "transform": Command(_transform, _LAKE_ARGS),
    "register": Command(_register, _LAKE_ARGS | LISTING_OUTPUT_ARGS),
    "report": Command(_report, _LAKE_ARGS),
    "analyse": Command(_analyse, _ANALYSIS_ARGS | _LAKE_ARGS | OUTPUT_ARGS),
    "sql": Command(_sql, _SQL_ARGS | _LAKE_ARGS | OUTPUT_ARGS),
    "merge": Command(_merge, _MERGE_ARGS | _LAKE_ARGS),
    "compact": Command(_compact, _LAKE_ARGS),
}
