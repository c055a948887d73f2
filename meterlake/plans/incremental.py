"""Incremental loads into a ride layer. The layer itself tracks which rides are already loaded."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meterlake.cleaning.rules import DOCUMENTED_RULES, RuleSet
from meterlake.cleaning.transform import FILE_ORDER, LOAD_ORDER, to_processed_schema
from meterlake.functions.clock import pickup_calendar
from meterlake.operators.by_month import (
    MonthSizes,
    count_pickups,
    first_per_ride_by_month,
    pickup_month_no,
)
from meterlake.operators.joins import prefilter_by_keys
from meterlake.schema import PICKUP_CALENDAR_SCHEMA, PICKUP_MONTH_COLUMNS, RIDE_KEY
from meterlake.sources.layer import Layer
from meterlake.sources.scratch import materialize

# An interrupted backfill loses the work on at most this many monthly files.
FILES_PER_PASS = 3


@dataclass(frozen=True)
class Footprint:
    """The pickup dates in a batch of rides, its row counts per month, and each partition's `month_no`.

    Duplicates of a ride share its pickup time, so stored rows outside these dates cannot match the batch.
    """

    days: frozenset[str]
    sizes: MonthSizes
    partitions: Mapping[str, int]

    @classmethod
    def of(cls, rides: DataFrame, layer: Layer) -> Self:
        return cls.from_counts(_count_rows_by_day(rides, layer).collect())

    @classmethod
    def from_counts(cls, daily_counts: Sequence[Row]) -> Self:
        partitions = {row.partition: row.month_no for row in daily_counts}
        return cls(
            frozenset(row.pickup_date for row in daily_counts),
            MonthSizes.from_counts(daily_counts),
            partitions,
        )

    def covers(self) -> Column:
        """Return a `pickup_date` predicate that lets the scan skip the row groups and pages of other dates."""
        literals = ", ".join(f"DATE '{day}'" for day in sorted(self.days))
        return F.expr(f"pickup_date IN ({literals})") if self.days else F.lit(False)

    def read(self, layer: Layer) -> DataFrame:
        return layer.read(self.partitions).where(self.covers())


def _count_rows_by_day(rides: DataFrame, layer: Layer, *group_cols: str) -> DataFrame:
    counts = count_pickups(
        rides.withColumns(pickup_calendar()),
        *group_cols,
        *PICKUP_CALENDAR_SCHEMA.fieldNames(),
    )
    return counts.withColumns(
        {
            "partition": layer.partition_name(),
            "pickup_date": F.col("pickup_date").cast("string"),
        }
    )


def find_new_rides(
    batch: DataFrame, extent: Footprint, layer: Layer, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row by `order_by` for each ride not in `layer`, partitioned to append without rebalancing.

    Stored keys are prefiltered to those in the batch, usually a tiny fraction. They are then unioned with
    the batch and always rank first, so one shuffle of full rows removes both duplicates within the batch
    and rides that are already stored.
    """
    candidates = batch.withColumn("_is_new", F.lit(True))
    overlapping_months = sorted(
        extent.partitions[name]
        for name in layer.partitions() & extent.partitions.keys()
    )
    if overlapping_months:
        existing_keys = prefilter_by_keys(
            extent.read(layer).select(*RIDE_KEY, F.lit(False).alias("_is_new")),
            batch.where(pickup_month_no().isin(overlapping_months)),
            RIDE_KEY,
            wanted_rows=sum(
                extent.sizes.rows[month_no] for month_no in overlapping_months
            ),
        )
        candidates = candidates.unionByName(existing_keys, allowMissingColumns=True)
    return (
        first_per_ride_by_month(candidates, ["_is_new", *order_by], extent.sizes)
        .where("_is_new")
        .drop("_is_new")
    )


def load_increment(
    layer: Layer, raw: DataFrame, rules: RuleSet = DOCUMENTED_RULES
) -> None:
    """Clean and enrich incoming raw rows, then append the new rides to their pickup month partitions.

    Stored rides are never updated, so replaying all or part of a load is idempotent.
    """
    valid_rows = raw.where(rules.keeps())
    extent = Footprint.of(valid_rows, layer)
    if extent.days:
        layer.append(
            to_processed_schema(find_new_rides(valid_rows, extent, layer, LOAD_ORDER)),
            rebalance=False,
        )


def load_monthly_files(
    layer: Layer,
    raw: DataFrame,
    rules: RuleSet = DOCUMENTED_RULES,
    files_per_pass: int = FILES_PER_PASS,
) -> DataFrame:
    """Backfill `layer` by appending each monthly file in `raw` as a separate load, oldest first.

    The layer goes through the same states as with one `load_increment` per file. To reduce scans of the stored
    keys, `files_per_pass` loads are prepared together, with the earlier file taking precedence for duplicates.
    Returns the added rides, added revenue and skipped valid rows per file and pickup month.
    """
    valid_rows = raw.where(rules.keeps())
    input_counts = materialize(
        _count_rows_by_day(valid_rows, layer, "file_month"), "footprints"
    )
    daily_counts = input_counts.collect()
    group_cols = ["file_month", *PICKUP_MONTH_COLUMNS]
    metrics = [
        input_counts.select(
            *group_cols,
            "rows",
            F.lit(0).alias("rides"),
            F.lit(None).cast("double").alias("revenue"),
        )
    ]

    def record_load_metrics(staged: DataFrame) -> None:
        added = staged.groupBy(*group_cols).agg(
            F.count("*").alias("rides"), F.sum("total_amount").alias("revenue")
        )
        metrics.append(
            materialize(added, "added").select(
                *group_cols, F.lit(0), "rides", "revenue"
            )
        )

    for months in batched(
        sorted({row.file_month for row in daily_counts}), files_per_pass
    ):
        extent = Footprint.from_counts(
            [row for row in daily_counts if row.file_month in months]
        )
        rides = find_new_rides(
            valid_rows.where(F.col("file_month").isin(*months)),
            extent,
            layer,
            FILE_ORDER,
        )
        layer.append_each(
            to_processed_schema(rides),
            "file_month",
            rebalance=False,
            inspect=record_load_metrics,
        )

    return (
        reduce(DataFrame.union, metrics)
        .groupBy(*group_cols)
        .agg(
            F.sum("rides").alias("added_rides"),
            (F.sum("rows") - F.sum("rides")).alias("skipped_rows"),
            F.sum("revenue").alias("added_revenue"),
        )
    )


def merge_increment(
    layer: Layer,
    raw: DataFrame,
    rules: RuleSet = DOCUMENTED_RULES,
    order_by: Sequence[str] = LOAD_ORDER,
) -> set[str]:
    """Upsert new `raw` rows into `layer`, matching the result of a full rebuild. Returns the rewritten partitions.

    Unlike in `load_increment`, a new row that ranks first by `order_by` replaces the stored ride, so the
    result does not depend on arrival order. Only the months of the new rows are read and written.
    """
    incoming = to_processed_schema(raw.where(rules.keeps()))
    return layer.upsert(
        incoming,
        lambda existing, new: first_per_ride_by_month(
            existing.unionByName(new), order_by
        ),
        rebalance=False,
    )
