"""Merge corrections into the processed layer."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.cleaning.rules import DOCUMENTED_RULES, RuleSet
from meterlake.cleaning.transform import to_processed_schema
from meterlake.corrections.updates import latest_per_ride
from meterlake.operators.by_month import SALTED_RIDE_KEY, MonthSizes
from meterlake.operators.dedup import deduplicate_by_key
from meterlake.operators.joins import fits_broadcast, join_lookup, join_null_safe
from meterlake.schema import FILE_POSITION_SCHEMA, RIDE_COLUMNS, RIDE_KEY
from meterlake.sources.layer import Layer
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import short_scans


@dataclass(frozen=True)
class ResolvedUpdates:
    """Materialized `resolve_updates` output with row counts, reusable by merges and reloads in place of the feed."""

    rows: DataFrame
    sizes: MonthSizes

    @classmethod
    def of(cls, updates: DataFrame, rules: RuleSet = DOCUMENTED_RULES) -> Self:
        with short_scans(updates.sparkSession):
            resolved_df = materialize(resolve_updates(updates, rules), "decisions")
        return cls(resolved_df, MonthSizes.of(resolved_df))


def merge_updates(
    layer: Layer,
    updates: DataFrame | ResolvedUpdates,
    rules: RuleSet = DOCUMENTED_RULES,
) -> set[str]:
    """Apply each ride's latest correction, rewriting only the affected month partitions, and return those partitions.

    A valid upsert replaces or inserts the ride; a delete, or an upsert that fails the rules, removes it.
    The merge is idempotent. The layer keeps no tombstones, so `updates` must include the latest correction
    to date for every ride it references, as the full feed does.

    Stored rides are scanned once. If the corrections can be broadcast, unaffected rides are copied without a shuffle.
    """
    decisions = (
        updates
        if isinstance(updates, ResolvedUpdates)
        else ResolvedUpdates.of(updates, rules)
    )

    def merge_superseded(superseded: DataFrame) -> DataFrame:
        return to_processed_schema(
            apply_decisions(
                superseded.select(*RIDE_KEY, "origin"), decisions.rows, decisions.sizes
            )
        )

    def merge_all(stored: DataFrame, resolved_df: DataFrame) -> DataFrame:
        return apply_decisions(
            stored,
            resolved_df,
            decisions.sizes + _get_stored_month_sizes(layer, decisions.sizes.rows),
        )

    with short_scans(layer.spark):
        if fits_broadcast(decisions.rows, sum(decisions.sizes.rows.values())):
            return layer.upsert(
                decisions.rows,
                _flag_superseded,
                rebalance=False,
                revise=merge_superseded,
            )
        return layer.upsert(decisions.rows, merge_all, rebalance=False)


def resolve_updates(updates: DataFrame, rules: RuleSet = DOCUMENTED_RULES) -> DataFrame:
    """Return one row per corrected ride in the processed schema, with `origin` set to 'upserted' or 'removed'."""
    merge_action = F.when(~F.col("is_deleted") & rules.passes(), "upserted").otherwise(
        "removed"
    )
    latest_updates = latest_per_ride(updates.where(F.isnotnull("pickup_ts")))
    return to_processed_schema(
        latest_updates.select("update_id", *RIDE_COLUMNS, merge_action.alias("origin"))
    )


def uncorrected(records: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the landed `records` that are not superseded by a correction in `latest_updates`."""
    corrected_keys = latest_updates.select(*RIDE_KEY, "update_id")
    joined = join_lookup(
        records,
        corrected_keys,
        RIDE_KEY,
        "left",
        spread_by=FILE_POSITION_SCHEMA.fieldNames(),
    )
    return joined.where(F.isnull("update_id")).drop("update_id")


def _flag_superseded(stored: DataFrame, decisions: DataFrame) -> DataFrame:
    corrected_keys = decisions.select(*RIDE_KEY, F.lit(True).alias("is_outdated"))
    return join_null_safe(stored, F.broadcast(corrected_keys), RIDE_KEY, "left")


def _get_stored_month_sizes(layer: Layer, month_nos: Collection[int]) -> MonthSizes:
    """Return stored row counts for the given months. The layer is deduplicated, so no scan for hot keys is needed."""
    counts = layer.row_counts().selectExpr(
        "pickup_year * 12 + pickup_month AS month_no", "count"
    )
    return MonthSizes(
        dict(counts.where(F.col("month_no").isin(*month_nos)).collect()), busiest_ride=1
    )


def apply_decisions(
    rides: DataFrame, decisions: DataFrame, sizes: MonthSizes, order: Sequence[str] = ()
) -> DataFrame:
    """Apply the resolved updates in `decisions` to `rides`, reusing the shuffle by month instead of a join.

    `sizes` must cover both inputs. If `rides` has duplicates, the same shuffle keeps the first row per key by `order`.
    Derived columns missing from `rides` are not shuffled; `to_processed_schema` adds them afterwards.
    """
    columns = [
        name
        for name in decisions.columns
        if name in {*rides.columns, *RIDE_COLUMNS, "origin", "update_id"}
    ]
    rides = sizes.thin_out(rides, order) if order else rides
    combined = (
        sizes.deal_out(
            decisions.select(*columns).unionByName(rides, allowMissingColumns=True)
        )
        .fillna({"origin": "original"})
        .withColumn("is_ride", ~F.col("origin").isin("upserted", "removed"))
    )
    return _apply_resolved_updates(
        deduplicate_by_key(combined, [*SALTED_RIDE_KEY, "is_ride"], order)
        if order
        else combined
    ).select(*columns)


def _apply_resolved_updates(combined: DataFrame) -> DataFrame:
    """Apply each update to its ride. A key has at most one of each, so window partitions never exceed two rows."""
    origin = F.col("origin")
    update_first_window = Window.partitionBy(*SALTED_RIDE_KEY).orderBy("is_ride")
    # A ride inserted by an earlier merge stays 'inserted'.
    upsert_origin = F.when(F.col("replaced") != "inserted", "updated").otherwise(
        "inserted"
    )
    return (
        combined.withColumn("place", F.row_number().over(update_first_window))
        .withColumn("replaced", F.lead(origin).over(update_first_window))
        .where((F.col("place") == 1) & (origin != "removed"))
        .withColumn(
            "origin", F.when(origin == "upserted", upsert_origin).otherwise(origin)
        )
    )
