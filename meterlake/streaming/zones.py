"""Streaming pickup counts per zone, with derived hourly demand and activity sessions (busy spells)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampNTZType

from meterlake.cleaning.rules import DOCUMENTED_RULES, RuleSet
from meterlake.functions.clock import pickup_calendar, slot_start
from meterlake.operators.joins import prefilter_by_keys
from meterlake.plans.incremental import Footprint, find_new_rides
from meterlake.schema import (
    PICKUP_CALENDAR_SCHEMA,
    PICKUP_MONTH_COLUMNS,
    RIDE_SCHEMA,
    RIDE_KEY,
    build_schema,
)
from meterlake.sources.live_layer import MergeOnReadLayer
from meterlake.streaming.feeds import StreamConfig

SLOT_MINUTES = 30

_SLOT_KEY = ("pu_location_id", "slot_start")
_SEEN_KEYS_SCHEMA = build_schema(
    PICKUP_CALENDAR_SCHEMA, **{name: RIDE_SCHEMA[name].dataType for name in RIDE_KEY}
)
_SLOTS_SCHEMA = build_schema(
    PICKUP_CALENDAR_SCHEMA,
    pu_location_id=LongType(),
    slot_start=TimestampNTZType(),
    total_pickups=LongType(),
    first_pickup=TimestampNTZType(),
    last_pickup=TimestampNTZType(),
)


def _get_latest_counts(versions: DataFrame) -> DataFrame:
    """Return the latest version of each slot. Pickup counts never decrease, so the latest is the maximum."""
    return versions.groupBy(*PICKUP_CALENDAR_SCHEMA.fieldNames(), *_SLOT_KEY).agg(
        F.max("total_pickups").alias("total_pickups"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
    )


class ZoneActivity:
    """Distinct pickup counts per zone and 30-minute slot, stored under `path` with the ride keys seen so far."""

    def __init__(self, spark: SparkSession, path: str):
        self._seen = MergeOnReadLayer(
            spark,
            f"{path}/seen",
            _SEEN_KEYS_SCHEMA,
            PICKUP_MONTH_COLUMNS,
            sort_columns=["pickup_date"],
        )
        self.slots = MergeOnReadLayer(
            spark,
            f"{path}/slots",
            _SLOTS_SCHEMA,
            PICKUP_MONTH_COLUMNS,
            settle=_get_latest_counts,
        )

    def track(
        self,
        raw_df: DataFrame,
        stream_config: StreamConfig,
        rules: RuleSet = DOCUMENTED_RULES,
    ) -> StreamingQuery:
        """Start a streaming query that updates the pickup counts from raw rows."""
        return stream_config.start(
            raw_df.where(rules.keeps()).select(*RIDE_KEY), self.take_in
        )

    def take_in(self, keys_df: DataFrame) -> None:
        """Record unseen ride keys and append a recomputed count for each slot affected by the batch.

        Counts are recomputed rather than incremented, so retrying a fully or partially processed batch is idempotent.
        """
        batch_extent = Footprint.of(keys_df, self._seen)
        if not batch_extent.days:
            return
        self._seen.add(
            find_new_rides(keys_df, batch_extent, self._seen).withColumns(
                pickup_calendar()
            ),
            rebalance=False,
        )
        slot_columns = {"slot_start": slot_start("pickup_ts", SLOT_MINUTES)}
        counts_df = (
            batch_extent.read(self._seen)
            .withColumns(slot_columns)
            .groupBy(*PICKUP_CALENDAR_SCHEMA.fieldNames(), *_SLOT_KEY)
            .agg(
                F.count("*").alias("total_pickups"),
                F.min("pickup_ts").alias("first_pickup"),
                F.max("pickup_ts").alias("last_pickup"),
            )
        )
        self.slots.add(
            prefilter_by_keys(
                counts_df,
                keys_df.withColumns(slot_columns),
                _SLOT_KEY,
                sum(batch_extent.sizes.rows.values()),
            )
        )

    def hourly_demand(self) -> DataFrame:
        """Return pickup counts per hour and zone."""
        hour_start = slot_start("slot_start", 60).alias("hour_start")
        return (
            self.slots.read()
            .groupBy(hour_start, "pu_location_id")
            .agg(F.sum("total_pickups").alias("total_pickups"))
        )

    def busy_spells(
        self, max_gap_minutes: int = SLOT_MINUTES, min_pickups: int = 3
    ) -> DataFrame:
        """Sessionize pickups per zone, splitting on gaps over `max_gap_minutes`. A late ride can merge two sessions.

        Such a gap cannot occur within a slot, so a zone's window needs at most 48 rows per day, regardless of volume.
        """
        if max_gap_minutes < SLOT_MINUTES:
            raise ValueError(f"pauses under {SLOT_MINUTES} minutes are not recorded")
        zone_window = Window.partitionBy("pu_location_id").orderBy("slot_start")
        session_cutoff = F.timestamp_add(
            "MINUTE", F.lit(max_gap_minutes), F.lag("last_pickup").over(zone_window)
        )
        return (
            self.slots.read()
            .where(F.isnotnull("pu_location_id"))
            .withColumn("after_pause", F.col("first_pickup") > session_cutoff)
            .withColumn("spell_no", F.count_if("after_pause").over(zone_window))
            .groupBy("pu_location_id", "spell_no")
            .agg(
                F.min("first_pickup").alias("spell_start"),
                F.max("last_pickup").alias("spell_end"),
                F.sum("total_pickups").alias("total_pickups"),
            )
            .where(F.col("total_pickups") >= min_pickups)
            .drop("spell_no")
        )
