"""Diff and reload reissued monthly files, each of which fully replaces the original file."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meterlake.cleaning.rules import DOCUMENTED_RULES, RuleSet
from meterlake.cleaning.transform import FILE_ORDER, process_by_month
from meterlake.corrections.merge import ResolvedUpdates, apply_decisions
from meterlake.functions.columns import concat_matching_names
from meterlake.operators.by_month import (
    MonthSizes,
    first_per_ride_by_month,
    in_pickup_months,
)
from meterlake.plans.incremental import Footprint
from meterlake.schema import RIDE_NON_KEY_COLUMNS, RIDE_KEY
from meterlake.sources.layer import Layer

logger = logging.getLogger(__name__)


def _collect_file_months(reissued: DataFrame) -> list[date]:
    return sorted(
        month for (month,) in reissued.select("file_month").distinct().collect()
    )


def diff_reissued_files(raw: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the rides added, removed or changed by each reissued file, comparing the first row per ride on each side.

    One aggregation deduplicates and aligns the original and reissued rows in a single shuffle.
    """

    def get_first_version(side_filter: Column) -> Column:
        return F.min_by(
            F.when(side_filter, F.struct(*RIDE_NON_KEY_COLUMNS)),
            F.when(side_filter, F.col("row_id")),
        )

    originals = raw.where(F.col("file_month").isin(_collect_file_months(reissued)))
    old, new = F.col("old"), F.col("new")
    changed_columns = concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in RIDE_NON_KEY_COLUMNS}
    )
    diff_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    return (
        originals.withColumn("is_new", F.lit(False))
        .unionByName(reissued.withColumn("is_new", F.lit(True)))
        .groupBy("file_month", *RIDE_KEY)
        .agg(
            get_first_version(~F.col("is_new")).alias("old"),
            get_first_version(F.col("is_new")).alias("new"),
        )
        .withColumn("diff_type", diff_type)
        .where(F.isnotnull("diff_type"))
        .select(
            "file_month",
            *RIDE_KEY,
            "diff_type",
            F.when(F.col("diff_type") == "changed", changed_columns).alias(
                "changed_columns"
            ),
            old["total_amount"].alias("old_total"),
            new["total_amount"].alias("new_total"),
        )
    )


def reload_months(
    layer: Layer,
    raw: DataFrame,
    reissued: DataFrame,
    rules: RuleSet = DOCUMENTED_RULES,
    updates: DataFrame | ResolvedUpdates | None = None,
    raw_counts: Sequence[Row] | None = None,
) -> set[str]:
    """Update a processed layer to match a full rebuild with the reissued files, and return the rebuilt partitions.

    A partition is affected only if it contains a ride from a superseded file or a reissued file has a valid
    row for it, including late-arriving and out-of-period rides. Only those partitions are rebuilt. The rebuild
    starts from raw rows because a duplicate in another file may replace a row from a superseded file.
    Pass all previously merged corrections as `updates`: they are reapplied in the same commit, so readers
    never see a correction reverted.

    Pass a precomputed `count_by_file(raw, rules)` as `raw_counts` to avoid a scan of `raw`.
    """
    reissued_months = _collect_file_months(reissued)
    is_superseded = F.col("file_month").isin(reissued_months)
    incoming_extent = Footprint.of(reissued.where(rules.keeps()), layer)
    other_rides = layer.read(layer.partitions().difference(incoming_extent.partitions))
    affected = {
        **incoming_extent.partitions,
        **Footprint.of(other_rides.where(is_superseded), layer).partitions,
    }
    if affected:
        months = set(affected.values())
        in_affected_months = in_pickup_months(months)
        retained_raw = raw.where(~is_superseded)
        if raw_counts is None:
            sizes = incoming_extent.sizes + MonthSizes.of(
                retained_raw.where(in_affected_months & rules.keeps())
            )
        else:
            counts = [
                row
                for row in raw_counts
                if row.month_no in months and row.file_month not in reissued_months
            ]
            sizes = incoming_extent.sizes + MonthSizes.from_counts(counts)
        deduplicate = first_per_ride_by_month
        if updates is not None:
            decisions = (
                updates
                if isinstance(updates, ResolvedUpdates)
                else ResolvedUpdates.of(updates.where(in_affected_months), rules)
            )
            deduplicate = partial(
                apply_decisions, decisions=decisions.rows.where(in_affected_months)
            )
            sizes += decisions.sizes.only(months)
        current_raw = retained_raw.unionByName(reissued).where(in_affected_months)
        layer.replace(
            process_by_month(current_raw, rules, FILE_ORDER, sizes, deduplicate),
            affected,
            rebalance=False,
        )
    logger.info("rebuilt partitions: %s", ", ".join(sorted(affected)))
    return set(affected)
