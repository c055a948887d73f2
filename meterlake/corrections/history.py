"""Change history of corrected rides and of monthly revenue totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.cleaning.rules import DOCUMENTED_RULES, RuleSet
from meterlake.cleaning.transform import clean
from meterlake.corrections.updates import latest_per_ride, filter_known_changes
from meterlake.functions.clock import date_of, in_year
from meterlake.functions.columns import coalesce_zero
from meterlake.functions.money import cents_or_zero
from meterlake.operators.dedup import RIDE_KEY_BY_TIME, first_per_ride
from meterlake.operators.joins import join_lookup, join_null_safe
from meterlake.operators.ranking import with_row_number
from meterlake.schema import DEFAULT_YEAR, RIDE_KEY
from meterlake.sources.scratch import materialize

_AMOUNT_COLUMNS = ("fare_amount", "tip_amount", "total_amount")


def build_version_history(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per version of each corrected ride, with its validity interval (SCD Type 2).

    Version 0 is the ride's first raw row, if any. `valid_to` comes from a join on the next version number
    rather than a window, so a ride with a very large number of corrections is spread across tasks.
    """
    change_events = filter_known_changes(updates).select(
        *RIDE_KEY,
        "update_id",
        F.col("issued_at").alias("valid_from"),
        "is_deleted",
        *(
            F.when(~F.col("is_deleted"), F.col(name)).alias(name)
            for name in _AMOUNT_COLUMNS
        ),
    )
    corrections = materialize(
        with_row_number(
            change_events.distinct(),
            "version_no",
            RIDE_KEY,
            ["valid_from", "update_id"],
        ),
        "corrections",
    )
    version_no = F.col("version_no")

    corrected_keys = corrections.where(version_no == 1).select(*RIDE_KEY)
    originals = first_per_ride(join_lookup(raw, corrected_keys, RIDE_KEY)).select(
        *RIDE_KEY,
        *_AMOUNT_COLUMNS,
        F.lit(0).alias("version_no"),
        F.lit(False).alias("is_deleted"),
    )
    versions = corrections.unionByName(originals, allowMissingColumns=True)
    end_times = corrections.select(
        *RIDE_KEY,
        (version_no - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return join_null_safe(
        versions, end_times, [*RIDE_KEY, "version_no"], "left"
    ).select(
        *RIDE_KEY,
        version_no.cast("int"),
        "update_id",
        "valid_from",
        "valid_to",
        "is_deleted",
        *_AMOUNT_COLUMNS,
    )


def build_revenue_history(
    raw: DataFrame,
    updates: DataFrame,
    year: int = DEFAULT_YEAR,
    rules: RuleSet = DOCUMENTED_RULES,
) -> DataFrame:
    """Return the monthly totals for `year` at baseline (null `issued_month`) and after each month of corrections.

    Each row counts the rides inserted, removed and repriced since the previous row and includes the running
    totals. Only a ride's latest correction per month is kept, which bounds the size of its window partition.
    """
    in_scope = in_year("pickup_ts", year)
    billed_cents = cents_or_zero("total_amount")
    is_valid_upsert = ~F.col("is_deleted") & rules.passes()
    updates_with_month = updates.where(in_scope).withColumn(
        "issued_month", F.trunc(date_of("issued_at"), "month")
    )
    corrections = latest_per_ride(updates_with_month, "issued_month").select(
        *RIDE_KEY, "issued_month", F.when(is_valid_upsert, billed_cents).alias("cents")
    )
    baseline = clean(raw.where(in_scope), rules).select(
        *RIDE_KEY, billed_cents.alias("cents")
    )

    # A null amount means the ride is absent from that version.
    old_cents = F.col("old_cents")
    new_cents = F.col("cents")
    cumulative_window = Window.partitionBy("pickup_month").orderBy("issued_month")
    return (
        corrections.unionByName(baseline, allowMissingColumns=True)
        .withColumn(
            "old_cents",
            F.lag(new_cents).over(
                Window.partitionBy(*RIDE_KEY_BY_TIME).orderBy("issued_month")
            ),
        )
        .groupBy(F.month("pickup_ts").alias("pickup_month"), "issued_month")
        .agg(
            F.count_if(old_cents.isNull() & new_cents.isNotNull()).alias("inserted"),
            F.count_if(old_cents.isNotNull() & new_cents.isNull()).alias("removed"),
            F.count_if(old_cents != new_cents).alias("repriced"),
            F.sum(coalesce_zero(new_cents) - coalesce_zero(old_cents)).alias(
                "cents_change"
            ),
        )
        .withColumn(
            "total_rides",
            F.sum(F.col("inserted") - F.col("removed")).over(cumulative_window),
        )
        .withColumn("total_cents", F.sum("cents_change").over(cumulative_window))
    )
