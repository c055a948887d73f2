"""Audits and reconciliation of the rows and revenue removed by cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.cleaning.rules import AS_CODED_RULES, DOCUMENTED_RULES, RuleSet
from meterlake.cleaning.transform import clean
from meterlake.functions.clock import pickup_calendar
from meterlake.functions.columns import any_of, coalesce_zero
from meterlake.functions.money import cents_or_zero
from meterlake.schema import PICKUP_MONTH_COLUMNS, RIDE_KEY
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import short_scans

_UNITS = ("rows", "cents")
_OUTCOMES = ("rejected", "duplicate", "processed")


class ReconciliationError(RuntimeError):
    """The processed layer and the removed rows do not add up to the raw layer."""


def removal_audit(raw: DataFrame, rules: RuleSet = DOCUMENTED_RULES) -> DataFrame:
    """Return one row of input, per-rule failure, removal and output counts from one scan. Failures may overlap."""
    counts = raw.agg(
        F.count("*").alias("input_rows"),
        *(
            F.count_if(failed).alias(f"failed_{name}")
            for name, failed in rules.failures().items()
        ),
        F.count_if(~rules.passes()).alias("removed_by_rules"),
        F.count_distinct(F.when(rules.passes(), F.struct(*RIDE_KEY))).alias(
            "output_rows"
        ),
    )
    duplicate_count = (
        F.col("input_rows") - F.col("removed_by_rules") - F.col("output_rows")
    )
    return counts.select(
        *counts.columns[:-1],
        duplicate_count.alias("removed_as_duplicates"),
        "output_rows",
    )


def count_outcomes_by_file(
    records: DataFrame, rules: RuleSet = DOCUMENTED_RULES
) -> DataFrame:
    """Count rejected rows, within-file duplicates, cross-file duplicates and kept rows per landed file.

    As in the lake, deduplication keeps the row from the first file by name. A file with no kept rows is
    redundant, so this also detects re-exports that are not byte-identical.
    """
    input_counts = (
        records.groupBy("file_name", *RIDE_KEY)
        .agg(F.count("*").alias("rows"), F.count_if(rules.passes()).alias("passing"))
        .groupBy("file_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("passing").alias("passing"),
            F.count_if(F.col("passing") > 0).alias("rides"),
        )
    )
    kept_counts = clean(records, rules, ["file_name"]).groupBy("file_name").count()
    return input_counts.join(kept_counts, "file_name", "left").select(
        "file_name",
        "row_count",
        (F.col("row_count") - F.col("passing")).alias("rejected_rows"),
        (F.col("passing") - F.col("rides")).alias("repeated_rows"),
        (F.col("rides") - coalesce_zero("count")).alias("overruled_rows"),
        coalesce_zero("count").alias("kept_rows"),
    )


def reconcile(
    raw: DataFrame, processed: DataFrame, rules: RuleSet = DOCUMENTED_RULES
) -> DataFrame:
    """Reconcile raw row counts and billed cents with rejected, duplicate and processed totals per pickup month.

    Expected removals are computed only from `raw` and kept totals only from `processed`, so missing or
    duplicated files are detected. Raises `ReconciliationError` if the totals differ for any month.
    """
    processed_metrics = processed.select(
        *PICKUP_MONTH_COLUMNS,
        F.lit(1).alias("processed_rows"),
        cents_or_zero("total_amount").alias("processed_cents"),
    )
    metric_columns = [
        f"{category}_{unit}" for unit in _UNITS for category in ("raw", *_OUTCOMES)
    ]
    totals = (
        _count_removals_per_ride(raw, rules)
        .unionByName(processed_metrics, allowMissingColumns=True)
        .groupBy(*PICKUP_MONTH_COLUMNS)
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in metric_columns))
    )
    with short_scans(raw.sparkSession):
        monthly_totals = materialize(totals, "reconciliation")
    has_mismatch = any_of(
        F.col(f"raw_{unit}") != sum(F.col(f"{outcome}_{unit}") for outcome in _OUTCOMES)
        for unit in _UNITS
    )
    mismatched_months = (
        monthly_totals.where(has_mismatch).select(*PICKUP_MONTH_COLUMNS).collect()
    )
    if mismatched_months:
        month_labels = sorted(f"{year}-{month}" for year, month in mismatched_months)
        raise ReconciliationError(
            f"raw and processed layers disagree in {', '.join(month_labels)}"
        )
    return monthly_totals


def _count_removals_per_ride(raw: DataFrame, rules: RuleSet) -> DataFrame:
    is_valid = F.col("passes")
    billed_cents = F.col("billed")
    kept_cents = F.min_by(billed_cents, F.when(is_valid, F.col("row_id")))
    return (
        raw.withColumns(
            {"passes": rules.passes(), "billed": cents_or_zero("total_amount")}
        )
        .groupBy(*RIDE_KEY)
        .agg(
            F.count("*").alias("raw_rows"),
            F.sum(billed_cents).alias("raw_cents"),
            F.count_if(~is_valid).alias("rejected_rows"),
            F.sum(F.when(~is_valid, billed_cents)).alias("rejected_cents"),
            F.greatest(F.count_if(is_valid) - 1, F.lit(0)).alias("duplicate_rows"),
            (F.sum(F.when(is_valid, billed_cents)) - kept_cents).alias(
                "duplicate_cents"
            ),
        )
        .withColumns(pickup_calendar())
    )


def rule_preset_impact(raw: DataFrame) -> DataFrame:
    """Compare rides and revenue under both presets per pickup month, with the stricter one's rejections by reason.

    Every row that passes the stricter preset also passes the default, so one shuffle deduplicates for both.
    """
    passes_strict = AS_CODED_RULES.passes()
    rejection_reasons = {
        "lost_null_passengers": F.isnull("passenger_count"),
        "lost_zero_fare": F.col("fare_amount") == 0,
        "lost_zero_duration": F.col("dropoff_ts") == F.col("pickup_ts"),
    }

    def first_by_row_id(value: Column | str, condition: Column | None = None) -> Column:
        return F.min_by(
            value,
            (
                F.col("row_id")
                if condition is None
                else F.when(condition, F.col("row_id"))
            ),
        )

    return (
        raw.where(DOCUMENTED_RULES.keeps())
        .groupBy(*RIDE_KEY)
        .agg(
            F.bool_or(passes_strict).alias("coded"),
            first_by_row_id("total_amount").alias("documented_total"),
            first_by_row_id("total_amount", condition=passes_strict).alias(
                "coded_total"
            ),
            *(
                first_by_row_id(predicate).alias(name)
                for name, predicate in rejection_reasons.items()
            ),
        )
        .withColumns(pickup_calendar())
        .groupBy(*PICKUP_MONTH_COLUMNS)
        .agg(
            F.count("*").alias("documented_rides"),
            F.count_if("coded").alias("coded_rides"),
            F.sum("documented_total").alias("documented_revenue"),
            F.sum("coded_total").alias("coded_revenue"),
            *(
                F.count_if(~F.col("coded") & F.col(name)).alias(name)
                for name in rejection_reasons
            ),
        )
    )


def ride_key_impact(raw: DataFrame, rules: RuleSet = DOCUMENTED_RULES) -> DataFrame:
    """Return the rides and cents per pickup month that would be removed if the ride key excluded the vendor.

    These come from trips reported by multiple vendors. A trip is identified by the ride key without
    `vendor_id`, and deduplication would keep its first record.
    """
    trip_key = [name for name in RIDE_KEY if name != "vendor_id"]
    return (
        clean(raw, rules)
        .withColumn("billed", cents_or_zero("total_amount"))
        .groupBy(*trip_key)
        .agg(
            F.count("*").alias("reports"),
            F.sum("billed").alias("cents"),
            F.min_by("billed", "row_id").alias("first"),
        )
        .withColumns(pickup_calendar())
        .groupBy(*PICKUP_MONTH_COLUMNS)
        .agg(
            F.sum("reports").alias("total_rides"),
            F.count_if(F.col("reports") > 1).alias("shared_trips"),
            F.sum(F.col("reports") - 1).alias("surplus_rides"),
            F.sum(F.col("cents") - F.col("first")).alias("surplus_cents"),
        )
    )
