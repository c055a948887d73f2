"""Running totals and row numbers within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import coalesce_zero
from meterlake.operators.joins import join_null_safe
from meterlake.sources.scratch import materialize


def sum_before(
    value: Column | str, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> Column:
    """Return the window sum of `value` over a group's preceding rows. Use only for groups of bounded size."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce_zero(F.sum(value).over(preceding))


def with_running_total(
    rows: DataFrame,
    col_name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add `col_name`, the running total of `value` within each group, including the current row.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned evenly and
    summed within each partition; a group that continues from earlier partitions is then offset by its total
    in them. Only the first group in a partition can need an offset, which bounds the broadcast to one row
    per partition.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumns(
            {"_range": F.spark_partition_id(), "_value": value}
        ),
        "ranges",
    )
    partition_keys = [*keys, "_range"]
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum("_value").alias("_value"))
        .select(
            *partition_keys, sum_before("_value", keys, ["_range"]).alias("_carried")
        )
        .where(F.col("_carried") != 0)
    )
    local_total = sum_before("_value", partition_keys, order) + F.col("_value")
    return (
        join_null_safe(partitioned, F.broadcast(offsets), partition_keys, "left")
        .withColumn(col_name, coalesce_zero("_carried") + local_total)
        .drop("_range", "_value", "_carried")
    )


def with_row_number(
    rows: DataFrame, col_name: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `col_name`, the 1-based row number within each group, sorted by `order`."""
    return with_running_total(rows, col_name, F.lit(1), keys, order)
