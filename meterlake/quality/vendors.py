"""Data quality metrics per meter vendor, for tracing issues to their source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.cleaning.rules import DOCUMENTED_RULES, RuleSet
from meterlake.functions.clock import months_late, pickup_calendar
from meterlake.functions.columns import explode_rows
from meterlake.functions.money import billing_gap_cents
from meterlake.schema import KNOWN_CODES, PICKUP_MONTH_COLUMNS, RIDE_KEY


def vendor_scorecard(raw: DataFrame, rules: RuleSet = DOCUMENTED_RULES) -> DataFrame:
    """Count raw rows, clean rides and rows with each quality issue, per vendor and pickup month.

    Each row is either rejected, a duplicate or a clean ride. Late and misbilled rows overlap these categories.
    """
    issue_conditions = {
        "rejected_rows": ~rules.passes(),
        "late_rows": months_late() > 0,
        "misbilled_rows": billing_gap_cents() != 0,
    }
    row_count = F.sum("rows")
    clean_count = F.count_if(F.col("rows") > F.col("rejected_rows"))
    return (
        raw.groupBy(*RIDE_KEY)
        .agg(
            F.count("*").alias("rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
        .withColumns(pickup_calendar())
        .groupBy("vendor_id", *PICKUP_MONTH_COLUMNS)
        .agg(
            row_count.alias("row_count"),
            clean_count.alias("clean_rides"),
            (row_count - F.sum("rejected_rows") - clean_count).alias("duplicate_rows"),
            *(F.sum(name).alias(name) for name in issue_conditions),
            (clean_count / row_count).alias("usable_share"),
        )
    )


def code_value_audit(raw: DataFrame) -> DataFrame:
    """Profile each vendor's values in the coded columns, which the cleaning rules do not validate.

    `finding` is 'known' for an exact match, 'missing' for null, 'untidy' for a code that matches only when
    case and surrounding spaces are ignored, and 'unknown' otherwise.
    """
    value = F.col("stored_value")
    finding = (
        F.when(value.isNull(), "missing")
        .when(F.array_contains("codes", value), "known")
        .when(
            F.regexp_like(
                value, F.format_string(r"(?i)^ *(%s) *\z", F.array_join("codes", "|"))
            ),
            "untidy",
        )
        .otherwise("unknown")
    )
    code_rows = (
        {
            "column_name": name,
            "stored_value": F.col(name).cast("string"),
            "codes": F.lit(list(codes)),
        }
        for name, codes in KNOWN_CODES.items()
    )
    vendor_row_count = F.sum("row_count").over(
        Window.partitionBy("vendor_id", "column_name")
    )
    return (
        raw.groupBy("vendor_id", "file_month", *KNOWN_CODES)
        .count()
        .select("vendor_id", "file_month", "count", explode_rows(*code_rows))
        .groupBy("vendor_id", "column_name", value, finding.alias("finding"))
        .agg(
            F.sum("count").alias("row_count"),
            F.min("file_month").alias("first_file"),
            F.max("file_month").alias("last_file"),
        )
        .withColumn("vendor_share", F.col("row_count") / vendor_row_count)
    )
