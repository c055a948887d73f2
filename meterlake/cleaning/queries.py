"""Run the cleaning jobs and their individual stages on a data directory. Layers are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.cleaning import accounting, quarantine
from meterlake.cleaning.rules import AS_CODED_RULES, DOCUMENTED_RULES, RuleSet
from meterlake.cleaning.transform import (
    clean,
    enrich,
    process_by_month,
    processed_layer,
    transform,
)
from meterlake.functions.clock import in_year
from meterlake.operators.dedup import first_per_ride
from meterlake.schema import DEFAULT_YEAR, PICKUP_MONTH_COLUMNS, RIDE_COLUMNS
from meterlake.sources.layer import Layer
from meterlake.sources.scratch import scratch_path
from meterlake.sources.tables import read_rides


def clean_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated, enriched rides as a lazy DataFrame, so column pruning applies."""
    return enrich(clean(read_rides(spark, data_dir)))


def clean_rides_of_year(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return clean rides picked up in `year`, using a timestamp range filter that is pushed down to the raw scan."""
    return clean_rides(spark, data_dir).where(in_year("pickup_ts", year))


def written_layer(spark: SparkSession, data_dir: str) -> Layer:
    """Write the clean rides to a new processed layer and return it."""
    layer = processed_layer(spark, scratch_path(spark, "processed"))
    layer.overwrite(process_by_month(read_rides(spark, data_dir)), rebalance=False)
    return layer


def transform_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed layer with the default rules and read it back."""
    return _transformed(spark, data_dir, DOCUMENTED_RULES)


def transform_rides_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed layer with the stricter rules and read it back."""
    return _transformed(spark, data_dir, AS_CODED_RULES)


def _transformed(spark: SparkSession, data_dir: str, rules: RuleSet) -> DataFrame:
    layer = processed_layer(spark, scratch_path(spark, "processed"))
    transform(read_rides(spark, data_dir), layer, rules)
    return layer.read().select(
        "row_id", *RIDE_COLUMNS, "trip_minutes", "day_part", *PICKUP_MONTH_COLUMNS
    )


def removal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows rejected by each rule, removed as duplicates, and kept."""
    return accounting.removal_audit(read_rides(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed layer and reconcile it with the raw layer by month."""
    return accounting.reconcile(
        read_rides(spark, data_dir), written_layer(spark, data_dir).read()
    )


def rule_preset_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rides and revenue excluded by the stricter rules in each month."""
    return accounting.rule_preset_impact(read_rides(spark, data_dir))


def ride_key_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rides and revenue double-counted in each month because multiple vendors reported the same trip."""
    return accounting.ride_key_impact(read_rides(spark, data_dir))


def quarantine_rejected_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write kept and quarantined rows to separate partitions, and return the quarantined rows with their reasons."""
    layer = quarantine.triage_layer(spark, scratch_path(spark, "triage"))
    quarantine.write_triage(read_rides(spark, data_dir), layer)
    quarantined_rows = layer.read().where(F.col("outcome") == "quarantined")
    return quarantined_rows.select("row_id", "file_month", "reasons", "kept_row_id")


def file_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly files whose failure rate is within the threshold and quarantine the rest."""
    published_layer = quarantine.monthly_files_layer(
        spark, scratch_path(spark, "published")
    )
    held_layer = quarantine.monthly_files_layer(spark, scratch_path(spark, "held"))
    return quarantine.apply_quality_gate(
        read_rides(spark, data_dir), published_layer, held_layer
    )


def rule_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a positive distance."""
    return read_rides(spark, data_dir).where(DOCUMENTED_RULES.only("distance").keeps())


def rule_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a non-negative fare, which excludes refunds."""
    return read_rides(spark, data_dir).where(DOCUMENTED_RULES.only("fare").keeps())


def rule_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows whose drop-off is at or after their pickup."""
    return read_rides(spark, data_dir).where(
        DOCUMENTED_RULES.only("time_order").keeps()
    )


def rule_passenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a null or non-zero passenger count."""
    return read_rides(spark, data_dir).where(
        DOCUMENTED_RULES.only("passengers").keeps()
    )


def clean_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that pass all default rules, including duplicates."""
    return read_rides(spark, data_dir).where(DOCUMENTED_RULES.keeps())


def clean_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that pass all stricter rules, including duplicates."""
    return read_rides(spark, data_dir).where(AS_CODED_RULES.keeps())


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw row of each ride, valid or not."""
    return first_per_ride(read_rides(spark, data_dir))


def enrich_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip duration in minutes for every raw row."""
    return enrich(read_rides(spark, data_dir)).select("row_id", "trip_minutes")


def enrich_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup day part (quarter of the day) for every raw row."""
    return enrich(read_rides(spark, data_dir)).select("row_id", "day_part")


def enrich_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup date, year and month for every raw row."""
    return enrich(read_rides(spark, data_dir)).select(
        "row_id", "pickup_date", *PICKUP_MONTH_COLUMNS
    )
