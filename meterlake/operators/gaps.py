"""Gap filling for hours, days and months with no data."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.columns import coalesce_zero


def steps(start: int | date, end: int | date) -> Column:
    """Return an array of all integers or dates from `start` to `end`, inclusive."""
    return F.sequence(F.lit(start), F.lit(end))


def build_date_spine(spark: SparkSession, year: int, col_name: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.explode(steps(date(year, 1, 1), date(year, 12, 31))).alias(col_name)
    )


def fill_gaps(
    counts: DataFrame, key_col: str, axis_col: str, axis_values: Column
) -> DataFrame:
    """Return one row per key for each of the `axis_values`, filling missing measures with zero.

    `counts` has at most one row per key and axis value, so the entries collected per key are bounded by the axis length.
    """
    measures = [name for name in counts.columns if name not in (key_col, axis_col)]
    measures_by_axis = F.map_from_entries(
        F.collect_list(F.struct(axis_col, F.struct(*measures)))
    )
    entry = F.try_element_at("_known", F.col(axis_col))
    return (
        counts.groupBy(key_col)
        .agg(measures_by_axis.alias("_known"))
        .withColumn(axis_col, F.explode(axis_values))
        .select(
            key_col,
            axis_col,
            *(coalesce_zero(entry[name]).alias(name) for name in measures)
        )
    )
