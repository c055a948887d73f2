"""Read the corrections feed, which has out-of-order and duplicate events and inconsistently formatted change types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from meterlake.functions.clock import pickup_calendar
from meterlake.operators.dedup import RIDE_KEY_BY_TIME, deduplicate_by_key
from meterlake.schema import (
    PICKUP_CALENDAR_SCHEMA,
    PICKUP_MONTH_COLUMNS,
    RIDE_UPDATES_SCHEMA,
    build_schema,
)
from meterlake.sources.layer import Layer
from meterlake.sources.live_layer import MergeOnReadLayer


def _has_change_type(*change_types: str) -> Column:
    """Return whether `change_type` is in `change_types`, ignoring case and surrounding spaces. Never null."""
    return F.coalesce(
        F.col("change_type").rlike(rf"(?i)^ *({'|'.join(change_types)}) *\z"),
        F.lit(False),
    )


def _is_known_change_type() -> Column:
    return _has_change_type("upsert", "delete")


def filter_known_changes(updates: DataFrame) -> DataFrame:
    """Keep upserts and deletes, ignoring case and padding, and add an `is_deleted` flag."""
    return updates.where(_is_known_change_type()).withColumn(
        "is_deleted", _has_change_type("delete")
    )


def latest_per_ride(updates: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest correction per ride and `group_columns` by `issued_at`, breaking ties by highest `update_id`."""
    return deduplicate_by_key(
        filter_known_changes(updates),
        [*RIDE_KEY_BY_TIME, *group_columns],
        [F.desc("issued_at"), F.desc("update_id")],
    )


def latest_updates_layer(spark: SparkSession, path: str) -> MergeOnReadLayer:
    """Return the layer holding each ride's latest correction.

    It includes the feed's columns, so merges and restatements can use it in place of the feed.
    """
    schema = build_schema(
        RIDE_UPDATES_SCHEMA, PICKUP_CALENDAR_SCHEMA, is_deleted=BooleanType()
    )
    return MergeOnReadLayer(
        spark, path, schema, PICKUP_MONTH_COLUMNS, settle=latest_per_ride
    )


def upsert_latest_updates(updates: DataFrame, layer: MergeOnReadLayer) -> set[str]:
    """Upsert `updates` into `layer` without reading its existing rows, and return the affected partitions.

    Deletes are kept as tombstones, so an older, late-arriving upsert cannot restore a deleted ride.
    """
    return layer.add(latest_per_ride(updates).withColumns(pickup_calendar()))


def dead_letter_layer(spark: SparkSession, path: str) -> Layer:
    """Return the dead-letter layer that `quarantine_unknown_changes` writes to."""
    return Layer(
        spark,
        path,
        build_schema(RIDE_UPDATES_SCHEMA, issued_year=IntegerType()),
        ["issued_year"],
    )


def quarantine_unknown_changes(updates: DataFrame, layer: Layer) -> None:
    """Append updates with an unknown change type to `layer` for manual review, skipping duplicates."""
    unknown_changes = (
        updates.where(~_is_known_change_type())
        .distinct()
        .withColumn("issued_year", F.year("issued_at"))
    )
    layer.append(unknown_changes.join(layer.read(), "update_id", "left_anti"))
