"""Streaming data quality monitor: per-vendor error rates over a 24-hour sliding window."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, TimestampNTZType

from meterlake.functions.clock import slot_start
from meterlake.functions.columns import any_of
from meterlake.operators.joins import join_null_safe
from meterlake.profiling.exact import RIDE_CHECKS, violation_counts
from meterlake.schema import build_schema
from meterlake.session import clone_session
from meterlake.sources.layer import Layer
from meterlake.streaming.feeds import StreamConfig

logger = logging.getLogger(__name__)

WINDOW_HOURS = 24
SLIDE_HOURS = 6
MIN_ROWS_FOR_ALERT = 20
MAX_INVALID_PERCENT = 20
STATE_PARTITIONS = 4

# A missing passenger count is normal, so it is counted but raises no alert.
_ALERT_RULES = ("invalid_distance", "negative_fare", "dropoff_before_pickup")
_COUNTER_KEY = ("window_start", "vendor_id")
_COUNTERS_SCHEMA = build_schema(
    window_start=TimestampNTZType(),
    vendor_id=LongType(),
    row_count=LongType(),
    **dict.fromkeys(RIDE_CHECKS, LongType()),
    alert=BooleanType(),
    window_year=IntegerType(),
)


def create_monitor_session(spark: SparkSession) -> SparkSession:
    """Create the session used to read the monitor's input stream.

    A streaming query commits one state file per shuffle partition per micro-batch. The monitor's state is tiny,
    so it uses a few partitions rather than the thousands configured for ride data on a cluster.
    """
    return clone_session(spark, {"spark.sql.shuffle.partitions": STATE_PARTITIONS})


def get_counters_layer(spark: SparkSession, path: str) -> Layer:
    """Return the counters table that `monitor_quality` upserts into."""
    return Layer(spark, path, _COUNTERS_SCHEMA, ["window_year"])


def compute_quality_counters(raw_df: DataFrame) -> DataFrame:
    """Count violations per vendor and sliding window in a streaming or batch DataFrame.

    Windows are built manually because `window` drops rows with a null pickup time; here they get a null window start.
    """
    window_starts = (
        F.timestamp_add("HOUR", F.lit(-hours), "latest")
        for hours in range(0, WINDOW_HOURS, SLIDE_HOURS)
    )
    row_count = F.count("*")
    invalid_count = F.count_if(
        any_of(F.expr(RIDE_CHECKS[name].violation) for name in _ALERT_RULES)
    )
    return (
        raw_df.withColumn("latest", slot_start("pickup_ts", SLIDE_HOURS * 60))
        .withColumn(
            "window_start",
            F.explode_outer(F.when(F.isnotnull("latest"), F.array(*window_starts))),
        )
        .groupBy(*_COUNTER_KEY)
        .agg(
            row_count.alias("row_count"),
            *violation_counts(raw_df, RIDE_CHECKS),
            (
                (row_count >= MIN_ROWS_FOR_ALERT)
                & (invalid_count * 100 > row_count * MAX_INVALID_PERCENT)
            ).alias("alert"),
        )
    )


def monitor_quality(
    raw_df: DataFrame, counters_layer: Layer, stream_config: StreamConfig
) -> StreamingQuery:
    """Upsert quality counters and log alerts. State is four rows per vendor per day, regardless of input volume."""

    def merge_counters(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return join_null_safe(
            existing_df, updates_df.select(*_COUNTER_KEY), _COUNTER_KEY, "left_anti"
        ).unionByName(updates_df)

    def process_batch(batch_df: DataFrame) -> None:
        updates_df = batch_df.withColumn(
            "window_year", F.year("window_start")
        ).persist()
        try:
            counters_layer.upsert(updates_df, merge_counters)
            alert_count = updates_df.where("alert").count()
            if alert_count:
                logger.warning(
                    "%d updated windows are over the error limit; see %s",
                    alert_count,
                    counters_layer.root,
                )
        finally:
            updates_df.unpersist()

    return stream_config.start(
        compute_quality_counters(raw_df), process_batch, mode="update"
    )
