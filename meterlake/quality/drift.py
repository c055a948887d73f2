"""Distribution drift between consecutive monthly files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.bands import DISTANCE_BOUNDS
from meterlake.functions.columns import explode_rows


def monthly_distribution_drift(raw: DataFrame) -> DataFrame:
    """Compute each monthly file's population stability index for distance, payment type, passengers and pickup hour.

    Add-one smoothing is applied to bins present in either month, so the PSI stays finite when a bin is empty in one.
    """
    bins = raw.select(
        "file_month",
        explode_rows(
            *(
                {"feature": name, "bin": value}
                for name, value in _build_feature_bins().items()
            )
        ),
    )
    counts = (
        bins.groupBy("feature", "file_month", "bin")
        .count()
        .withColumn(
            "month_no",
            F.dense_rank().over(Window.partitionBy("feature").orderBy("file_month")),
        )
    )
    # Each count is used in two comparisons: as the current month, and as the baseline for the next month.
    month = F.col("file_month")
    count = F.col("count")
    null_month = F.lit(None).cast("date")
    comparison_rows = explode_rows(
        {
            "comparison": F.col("month_no"),
            "new_month": month,
            "old_month": null_month,
            "new": count,
            "old": 0,
        },
        {
            "comparison": F.col("month_no") + 1,
            "new_month": null_month,
            "old_month": month,
            "new": 0,
            "old": count,
        },
    )
    comparison_window = Window.partitionBy("feature", "comparison")
    p, q = F.col("p"), F.col("q")
    return (
        counts.select("feature", "bin", comparison_rows)
        .groupBy("feature", "comparison", "bin")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("new_month", "old_month", "new", "old")
            )
        )
        .withColumn(
            "p", (F.col("new") + 1) / F.sum(F.col("new") + 1).over(comparison_window)
        )
        .withColumn(
            "q", (F.col("old") + 1) / F.sum(F.col("old") + 1).over(comparison_window)
        )
        .groupBy("feature", "comparison")
        .agg(
            F.max("new_month").alias("file_month"),
            F.max("old_month").alias("previous_month"),
            F.count("*").alias("bins"),
            F.sum((p - q) * F.log(p / q)).alias("psi"),
        )
        .dropna(subset=["file_month", "previous_month"])
        .select("file_month", "feature", "previous_month", "bins", "psi")
    )


def _build_feature_bins() -> dict[str, Column]:
    """Return the bin index expression for each feature. Nulls form a separate bin."""
    distance = F.col("trip_distance")
    bound_checks = [
        distance > 0,
        *(distance >= bound for bound in DISTANCE_BOUNDS.values()),
    ]
    return {
        "trip_distance": sum(check.cast("long") for check in bound_checks),
        "payment_type": F.col("payment_type"),
        "passenger_count": F.col("passenger_count"),
        "pickup_hour": F.hour("pickup_ts").cast("long"),
    }
