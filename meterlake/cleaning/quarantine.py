"""Quarantine bad rows or entire monthly files instead of dropping them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from meterlake.cleaning.rules import DOCUMENTED_RULES, RuleSet
from meterlake.functions.columns import concat_matching_names, coalesce_zero
from meterlake.operators.joins import join_lookup
from meterlake.schema import RAW_RIDES_SCHEMA, RIDE_KEY, build_schema
from meterlake.sources.layer import Layer
from meterlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

MAX_FAILED_PERCENT = 8


def triage_layer(spark: SparkSession, path: str) -> Layer:
    """Home of `triage`'s rows, in the folders 'outcome=kept' and 'outcome=quarantined'. One write fills both."""
    schema = build_schema(
        RAW_RIDES_SCHEMA,
        reasons=StringType(),
        kept_row_id=LongType(),
        outcome=StringType(),
    )
    return Layer(spark, path, schema, ["outcome"], sort_columns=["file_month"])


def triage(raw: DataFrame, rules: RuleSet = DOCUMENTED_RULES) -> DataFrame:
    """Label every raw row with an `outcome` of 'kept' or 'quarantined', preserving all its columns.

    Quarantined rows get `reasons`, the failed rules or 'duplicate'; duplicates also get `kept_row_id`,
    the ID of the row kept for that ride. Only duplicate keys (a few percent) are joined back, and only
    to valid rows.
    """
    valid_rows = raw.where(rules.keeps())
    duplicate_keys = materialize(
        valid_rows.groupBy(*RIDE_KEY)
        .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1),
        "repeated-keys",
    )
    is_duplicate = F.col("row_id") > F.col("first_row_id")
    annotated_rows = join_lookup(
        valid_rows, duplicate_keys, RIDE_KEY, "left", rows_per_key="copies"
    ).select(
        *raw.columns,
        F.when(is_duplicate, "duplicate").alias("reasons"),
        F.when(is_duplicate, F.col("first_row_id")).alias("kept_row_id"),
    )
    rejected_rows = raw.where(~rules.passes()).withColumn(
        "reasons", concat_matching_names(rules.failures())
    )
    outcome = F.when(F.isnull("reasons"), "kept").otherwise("quarantined")
    return annotated_rows.unionByName(
        rejected_rows, allowMissingColumns=True
    ).withColumn("outcome", outcome)


def write_triage(
    raw: DataFrame, layer: Layer, rules: RuleSet = DOCUMENTED_RULES
) -> None:
    """Overwrite `layer` with the triaged rows. Each task writes at most two partitions, so no rebalance is needed."""
    layer.overwrite(triage(raw, rules), rebalance=False)


def monthly_files_layer(spark: SparkSession, path: str) -> Layer:
    """Return a layer of raw rows partitioned by `file_month`."""
    return Layer(spark, path, RAW_RIDES_SCHEMA, ["file_month"])


def evaluate_file_quality(
    raw: DataFrame,
    rules: RuleSet = DOCUMENTED_RULES,
    max_failed_percent: int = MAX_FAILED_PERCENT,
) -> DataFrame:
    """Count invalid and duplicate rows per monthly file and assign a `verdict` of 'publish' or 'hold'."""
    exceeds_threshold = (
        F.col("failed_rows") * 100 > F.col("row_count") * max_failed_percent
    )
    return (
        raw.groupBy("file_month", *RIDE_KEY)
        .agg(F.count("*").alias("copies"), F.count_if(~rules.passes()).alias("failed"))
        .groupBy("file_month")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("failed").alias("failed_rows"),
            (F.sum("failed") / F.sum("copies")).alias("failed_share"),
            F.sum(F.col("copies") - 1).alias("duplicate_rows"),
        )
        .withColumn("verdict", F.when(exceeds_threshold, "hold").otherwise("publish"))
    )


def apply_quality_gate(
    raw: DataFrame,
    published_layer: Layer,
    held_layer: Layer,
    rules: RuleSet = DOCUMENTED_RULES,
    max_failed_percent: int = MAX_FAILED_PERCENT,
) -> DataFrame:
    """Route each monthly file of `raw`, unchanged, to `published_layer` or `held_layer`, and return the verdicts.

    If a month's verdict changes, its partition is removed from the previous layer. Other months are untouched.
    Raw rows are already grouped by file, so they are copied without a shuffle.
    """
    verdicts = materialize(
        evaluate_file_quality(raw, rules, max_failed_percent), "verdicts"
    )
    verdict_rows = verdicts.select(
        "file_month", "verdict", published_layer.partition_name().alias("partition")
    ).collect()
    held_months = sorted(
        row.file_month for row in verdict_rows if row.verdict == "hold"
    )
    if held_months:
        logger.warning(
            "files held back: %s", ", ".join(f"{month:%Y-%m}" for month in held_months)
        )

    partitions = {row.partition for row in verdict_rows}
    is_held = F.col("file_month").isin(held_months)
    held_layer.replace(raw.where(is_held), partitions, rebalance=False)
    published_layer.replace(raw.where(~is_held), partitions, rebalance=False)

    published_counts = published_layer.read(partitions).groupBy("file_month").count()
    return (
        verdicts.join(published_counts, "file_month", "left")
        .withColumn("published_rows", coalesce_zero("count"))
        .drop("count")
    )
