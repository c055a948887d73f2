"""Queries that run the streaming jobs against a data directory.

Each input table is replayed in two batches. The stream stops after the first and restarts from its checkpoint
for the second; the query returns what the job has written by then.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.cleaning.transform import processed_layer
from meterlake.corrections.updates import latest_updates_layer, dead_letter_layer
from meterlake.functions.money import cents_or_zero
from meterlake.landing.folder import write_missing_files
from meterlake.landing.queries import MID_YEAR, landed_before, landed_since
from meterlake.landing.raw_layer import RawLayer
from meterlake.schema import PICKUP_MONTH_COLUMNS, RIDE_KEY
from meterlake.sources.scratch import scratch_path
from meterlake.sources.tables import read_landing_files, read_ride_updates, read_rides
from meterlake.streaming.feeds import StreamConfig, replay_in_batches, read_feed
from meterlake.streaming.landing import skipped_files_layer, watch_landing
from meterlake.streaming.monitor import (
    get_counters_layer,
    monitor_quality,
    create_monitor_session,
)
from meterlake.streaming.rides import track_latest_updates, transform_stream
from meterlake.streaming.zones import ZoneActivity

# The only columns needed by the cleaning rules, quality checks and deduplication.
_QUALITY_CHECK_COLUMNS = (
    "row_id",
    *RIDE_KEY,
    "passenger_count",
    "trip_distance",
    "fare_amount",
)


def _replay_as_stream(
    df: DataFrame,
    order_column: str,
    start: Callable[[DataFrame, StreamConfig], StreamingQuery],
) -> None:
    spark = df.sparkSession
    feed_path = scratch_path(spark, "feed")
    stream_config = StreamConfig(scratch_path(spark, "progress"))
    for _ in replay_in_batches(df, feed_path, order_column):
        start(read_feed(spark, feed_path, df.schema), stream_config).awaitTermination()


def _build_zone_activity(spark: SparkSession, data_dir: str) -> ZoneActivity:
    activity = ZoneActivity(spark, scratch_path(spark, "zone-activity"))
    _replay_as_stream(
        read_rides(spark, data_dir).select(*_QUALITY_CHECK_COLUMNS),
        "row_id",
        activity.track,
    )
    return activity


def stream_landing_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing files as they arrive and return each data file's status, raw row count and fare total."""
    files_df = read_landing_files(spark, data_dir)
    landing_dir = scratch_path(spark, "landing")
    raw_layer = RawLayer(spark, scratch_path(spark, "raw"))
    skipped_layer = skipped_files_layer(spark, scratch_path(spark, "unused-files"))
    stream_config = StreamConfig(scratch_path(spark, "progress"))
    for batch_df in (
        landed_before(files_df, MID_YEAR),
        landed_since(files_df, MID_YEAR),
    ):
        write_missing_files(batch_df, landing_dir)
        watch_landing(
            landing_dir, raw_layer, skipped_layer, stream_config
        ).awaitTermination()

    ingested_df = (
        raw_layer.records()
        .groupBy("file_name", F.lit("ingested").alias("status"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.sum(cents_or_zero("fare_amount")).alias("fare_cents"),
        )
    )
    return ingested_df.unionByName(
        skipped_layer.read().select("file_name", "status"), allowMissingColumns=True
    ).fillna(0)


def stream_transform_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed layer from a stream of raw rows and read it back."""
    layer = processed_layer(spark, scratch_path(spark, "processed"))
    _replay_as_stream(
        read_rides(spark, data_dir),
        "row_id",
        lambda raw_df, config: transform_stream(raw_df, layer, config),
    )
    return layer.read().select(
        *RIDE_KEY,
        "row_id",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "trip_minutes",
        "day_part",
        *PICKUP_MONTH_COLUMNS
    )


def stream_zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone and hour from a stream, updating the counts for late-arriving rides."""
    return _build_zone_activity(spark, data_dir).hourly_demand()


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed pickups into periods of continuous activity per zone."""
    return _build_zone_activity(spark, data_dir).busy_spells()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-vendor violation counts and alerts from a stream over a 24-hour sliding window."""
    counters_layer = get_counters_layer(spark, scratch_path(spark, "counters"))
    rides_df = read_rides(create_monitor_session(spark), data_dir).select(
        *_QUALITY_CHECK_COLUMNS
    )
    _replay_as_stream(
        rides_df,
        "row_id",
        lambda raw_df, config: monitor_quality(raw_df, counters_layer, config),
    )
    return counters_layer.read().drop("window_year")


def stream_ride_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update for each ride from the change feed. Value columns are null for deletes."""
    latest_layer = latest_updates_layer(spark, scratch_path(spark, "latest-updates"))
    quarantine_layer = dead_letter_layer(spark, scratch_path(spark, "set-aside"))
    _replay_as_stream(
        read_ride_updates(spark, data_dir),
        "update_id",
        lambda updates_df, config: track_latest_updates(
            updates_df, latest_layer, quarantine_layer, config
        ),
    )
    value_columns = (
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "remark",
    )
    value_exprs = (
        F.when(~F.col("is_deleted"), F.col(name)).alias(name) for name in value_columns
    )
    return latest_layer.read().select(
        *RIDE_KEY, "update_id", "issued_at", "is_deleted", *value_exprs
    )
