"""Commands that run without a lake, on a landing folder, raw tables or a streaming feed."""

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from meterlake.cleaning import quarantine
from meterlake.cleaning.accounting import reconcile
from meterlake.cleaning.rules import RULE_PRESETS
from meterlake.cleaning.transform import processed_layer, transform
from meterlake.cli.shared import (
    CALENDAR_ARGS,
    INTERVAL_ARGS,
    LANDING_ARGS,
    OUTPUT_ARGS,
    RULES_ARGS,
    Command,
    output_result,
    fail_if_any,
)
from meterlake.corrections.reissues import diff_reissued_files, reload_months
from meterlake.corrections.updates import latest_updates_layer, dead_letter_layer
from meterlake.landing import audits
from meterlake.landing.folder import list_folder
from meterlake.landing.inspection import InspectionDepth, inspect_listing
from meterlake.landing.recompress import recompress
from meterlake.landing.scan import scan_folder
from meterlake.plans.incremental import load_monthly_files
from meterlake.profiling.exact import profile, profile_rides
from meterlake.profiling.incremental import IncrementalProfile
from meterlake.schema import SOURCE_COLUMN_NAMES, RAW_RIDES_SCHEMA, RIDE_UPDATES_SCHEMA
from meterlake.sources.scratch import materialize
from meterlake.streaming.feeds import StreamConfig, read_feed
from meterlake.streaming.monitor import (
    get_counters_layer,
    monitor_quality,
    create_monitor_session,
)
from meterlake.streaming.rides import track_latest_updates, transform_stream
from meterlake.streaming.zones import ZoneActivity


def _read_raw_rides(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_RIDES_SCHEMA).parquet(path)


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Run a read-only audit of the files in a landing folder. 'completeness' fails if any month is incomplete."""
    depth = (
        InspectionDepth.BYTES
        if options.subject == "inventory"
        else InspectionDepth.PAGES
    )
    file_metadata = materialize(
        inspect_listing(list_folder(spark, options.landing), depth), "file-facts"
    )
    audits.log_failures(file_metadata)
    report_builders = {
        "completeness": lambda: audits.completeness(
            file_metadata, options.year, options.month_in_name
        ),
        "inventory": lambda: audits.inventory(file_metadata),
        "latency": lambda: audits.latency(file_metadata, options.month_in_name),
        "codecs": lambda: audits.audit_codecs(file_metadata),
        "schemas": lambda: audits.detect_schema_drift(file_metadata),
    }
    report = report_builders[options.subject]()
    output_result(report.orderBy(1), options)
    if options.subject == "completeness":
        fail_if_any(
            report.where("status != 'complete'"), "months that have not landed in full"
        )


def _explore(spark: SparkSession, options: Namespace) -> None:
    """Profile the records in a landing folder using the source column names, without ingesting them."""
    output_result(
        profile_rides(
            scan_folder(spark, options.landing).withColumnsRenamed(SOURCE_COLUMN_NAMES)
        ),
        options,
    )


def _recompress(spark: SparkSession, options: Namespace) -> None:
    """Recompress landed files with Snappy where needed, writing them to the store's 'snappy' folder."""
    results = recompress(list_folder(spark, options.landing), f"{options.store}/snappy")
    output_result(
        results.select("file_name", "action", "error").orderBy("file_name"), options
    )
    fail_if_any(
        results.where("action = 'failed'"), "files that could not be recompressed"
    )


def _describe(spark: SparkSession, options: Namespace) -> None:
    """Profile any Parquet table, skipping requested columns that do not exist."""
    output_result(
        profile(spark.read.parquet(options.path), options.numeric, options.key), options
    )


def _summarise(spark: SparkSession, options: Namespace) -> None:
    """Store a summary of each new monthly file, and show the cumulative profile of all files."""
    incremental_profile = IncrementalProfile(spark, f"{options.store}/profile")
    incremental_profile.take_in(_read_raw_rides(spark, options.raw))
    output_result(incremental_profile.figures(), options)


def _gate(spark: SparkSession, options: Namespace) -> None:
    """Route each monthly file to the store's 'published' folder, or to 'held' if it exceeds the failure threshold."""
    published_layer = quarantine.monthly_files_layer(
        spark, f"{options.store}/published"
    )
    held_layer = quarantine.monthly_files_layer(spark, f"{options.store}/held")
    raw = _read_raw_rides(spark, options.raw)
    rules = RULE_PRESETS[options.rules]
    output_result(
        quarantine.apply_quality_gate(
            raw, published_layer, held_layer, rules, options.max_failed_percent
        ),
        options,
    )


def _quarantine(spark: SparkSession, options: Namespace) -> None:
    """Write kept and quarantined rows to separate partitions of the store's 'triage' folder, and count by reason."""
    layer = quarantine.triage_layer(spark, f"{options.store}/triage")
    quarantine.write_triage(
        _read_raw_rides(spark, options.raw), layer, RULE_PRESETS[options.rules]
    )
    output_result(layer.read().groupBy("outcome", "reasons").count(), options)


def _build(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the store's processed layer with the clean rides from a raw table, and reconcile the two."""
    layer = processed_layer(spark, f"{options.store}/processed")
    raw = _read_raw_rides(spark, options.raw)
    rules = RULE_PRESETS[options.rules]
    transform(raw, layer, rules)
    output_result(reconcile(raw, layer.read(), rules), options)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load monthly files into the store's processed layer, skipping existing rides."""
    layer = processed_layer(spark, f"{options.store}/processed")
    output_result(
        load_monthly_files(
            layer, _read_raw_rides(spark, options.raw), RULE_PRESETS[options.rules]
        ),
        options,
    )


def _reload(spark: SparkSession, options: Namespace) -> None:
    """Load reissued monthly files into the store's processed layer, and list the changes."""
    raw = _read_raw_rides(spark, options.raw)
    reissued = _read_raw_rides(spark, options.reissued)
    updates = (
        spark.read.schema(RIDE_UPDATES_SCHEMA).parquet(options.updates)
        if options.updates
        else None
    )
    reload_months(
        processed_layer(spark, f"{options.store}/processed"),
        raw,
        reissued,
        RULE_PRESETS[options.rules],
        updates,
    )
    output_result(diff_reissued_files(raw, reissued), options)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming query that updates one table in the store from Parquet files arriving in a feed folder."""
    path = f"{options.store}/{options.table}"
    rules = RULE_PRESETS[options.rules]
    session = create_monitor_session(spark) if options.table == "quality" else spark
    feed = read_feed(
        session,
        options.feed,
        RIDE_UPDATES_SCHEMA if options.table == "corrections" else RAW_RIDES_SCHEMA,
    )
    config = StreamConfig(f"{options.store}/progress/{options.table}", options.interval)
    dead_letters = dead_letter_layer(spark, f"{options.store}/unknown_updates")
    stream_factories = {
        "processed": lambda: transform_stream(
            feed, processed_layer(spark, path), config, rules
        ),
        "zone_activity": lambda: ZoneActivity(spark, path).track(feed, config, rules),
        "quality": lambda: monitor_quality(
            feed, get_counters_layer(spark, path), config
        ),
        "corrections": lambda: track_latest_updates(
            feed, latest_updates_layer(spark, path), dead_letters, config
        ),
    }
    stream_factories[options.table]().awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one named query over a folder of input tables."""
    output_result(options.query(spark, options.data_dir), options)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, function = name.partition(".")
    try:
        return getattr(import_module(f"meterlake.{package}.queries"), function)
    except (ModuleNotFoundError, AttributeError):
        raise ArgumentTypeError(f"there is no query {name!r}") from None


_STORE_ARGS = {"--store": {"required": True, "help": "folder for what the job keeps"}}
_RAW_ARGS = (
    {
        "--raw": {
            "required": True,
            "help": "Parquet table of raw rows with row_id and file_month",
        }
    }
    | _STORE_ARGS
    | OUTPUT_ARGS
)
_AUDIT_ARGS = {
    "subject": {
        "choices": ["completeness", "inventory", "latency", "codecs", "schemas"]
    }
}
_DESCRIBE_ARGS = {
    "path": {"help": "Parquet file or folder"},
    "--numeric": {
        "nargs": "*",
        "default": [],
        "help": "columns to compute statistics of",
    },
    "--key": {
        "nargs": "*",
        "default": [],
        "help": "columns by which duplicates are counted",
    },
}
_THRESHOLD_ARGS = {
    "--max-failed-percent": {
        "type": int,
        "default": quarantine.MAX_FAILED_PERCENT,
        "help": "most that may fail",
    }
}
_RELOAD_ARGS = {
    "--reissued": {
        "required": True,
        "help": "Parquet table with the latest issue of every reissued file",
    },
    "--updates": {
        "help": "Parquet table of the corrections that the reloaded months must keep"
    },
}
_STREAM_ARGS = {
    "table": {"choices": ["processed", "zone_activity", "quality", "corrections"]},
    "--feed": {
        "required": True,
        "help": "folder in which corrections, or for the other tables raw rows, arrive",
    },
}
_QUERY_ARGS = {
    "query": {
        "type": _resolve_query,
        "metavar": "PACKAGE.NAME",
        "help": "such as reports.rides_by_hour",
    },
    "data_dir": {"help": "folder with rides.parquet and the other input tables"},
}

COMMANDS = {
    "audit": Command(_audit, _AUDIT_ARGS | LANDING_ARGS | CALENDAR_ARGS | OUTPUT_ARGS),
    "explore": Command(_explore, LANDING_ARGS | OUTPUT_ARGS),
    "recompress": Command(_recompress, LANDING_ARGS | _STORE_ARGS | OUTPUT_ARGS),
    "describe": Command(_describe, _DESCRIBE_ARGS | OUTPUT_ARGS),
    "summarise": Command(_summarise, _RAW_ARGS),
    "gate": Command(_gate, _RAW_ARGS | RULES_ARGS | _THRESHOLD_ARGS),
    "quarantine": Command(_quarantine, _RAW_ARGS | RULES_ARGS),
    "build": Command(_build, _RAW_ARGS | RULES_ARGS),
    "load": Command(_load, _RAW_ARGS | RULES_ARGS),
    "reload": Command(_reload, _RAW_ARGS | _RELOAD_ARGS | RULES_ARGS),
    "stream": Command(_stream, _STREAM_ARGS | _STORE_ARGS | RULES_ARGS | INTERVAL_ARGS),
    "query": Command(_query, _QUERY_ARGS | OUTPUT_ARGS),
}
