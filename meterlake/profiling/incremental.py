"""Incremental profiling based on one small persisted summary per monthly file."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from meterlake.functions.columns import coalesce_zero
from meterlake.profiling.exact import null_count, aggregate_per_column
from meterlake.schema import MEASURE_COLUMNS, build_schema
from meterlake.sources.layer import Layer

_SUMMARY_SCHEMA = build_schema(
    column_name=StringType(),
    null_count=LongType(),
    value_count=LongType(),
    value_sum=DoubleType(),
    squared_deviations=DoubleType(),
    min_value=DoubleType(),
    max_value=DoubleType(),
    file_month=DateType(),
)


def filter_unprofiled_months(summaries: Layer, raw: DataFrame) -> DataFrame:
    """Return the raw rows of monthly files that have no summary yet. The filter is pushed down to the scan."""
    profiled_months = [
        date.fromisoformat(name.removeprefix("file_month="))
        for name in sorted(summaries.partitions())
    ]
    return raw.where(~F.col("file_month").isin(profiled_months))


class IncrementalProfile:
    """Null counts and statistics of the numeric ride columns, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.summaries = Layer(spark, path, _SUMMARY_SCHEMA, ["file_month"])

    def take_in(self, raw: DataFrame) -> None:
        """Compute and append summaries for the unprofiled monthly files in `raw`, in one pass."""
        metric_exprs = {name: _build_summary_exprs(name) for name in MEASURE_COLUMNS}
        self.summaries.append(
            aggregate_per_column(
                filter_unprofiled_months(self.summaries, raw),
                metric_exprs,
                by=["file_month"],
            )
        )

    def figures(self) -> DataFrame:
        """Return cumulative statistics per monthly file and column, using only the stored summaries.

        Squared deviations are merged with the pairwise formula of Chan, Golub and LeVeque, which, unlike
        a naive sum of squares, is numerically stable when the mean is large.
        """
        running_window = Window.partitionBy("column_name").orderBy("file_month")
        prior_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
        current_count = F.col("value_count").cast("double")
        prior_count = F.sum("value_count").over(prior_window)
        mean_delta = F.try_divide("value_sum", current_count) - F.try_divide(
            F.sum("value_sum").over(prior_window), prior_count
        )
        correction_term = (
            mean_delta
            * mean_delta
            * F.try_divide(current_count * prior_count, current_count + prior_count)
        )

        running_count = F.sum("value_count").over(running_window)
        return (
            self.summaries.read()
            .withColumn(
                "added_deviations",
                coalesce_zero("squared_deviations") + coalesce_zero(correction_term),
            )
            .select(
                "file_month",
                "column_name",
                F.sum("null_count").over(running_window).alias("null_count"),
                running_count.alias("value_count"),
                F.try_divide(
                    F.sum("value_sum").over(running_window), running_count
                ).alias("mean_value"),
                F.when(
                    running_count > 1,
                    F.sqrt(
                        F.sum("added_deviations").over(running_window)
                        / (running_count - 1)
                    ),
                ).alias("stddev_value"),
                F.min("min_value").over(running_window).alias("min_value"),
                F.max("max_value").over(running_window).alias("max_value"),
            )
        )


def _build_summary_exprs(name: str) -> dict[str, str]:
    return {
        "null_count": null_count(name),
        "value_count": f"count({name})",
        "value_sum": f"sum(double({name}))",
        "squared_deviations": f"var_pop({name}) * count({name})",
        "min_value": f"min(double({name}))",
        "max_value": f"max(double({name}))",
    }
