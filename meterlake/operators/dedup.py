"""Deduplication with an explicit ordering that determines which row is kept."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.schema import RIDE_KEY

# Spark sorts fastest when the leading sort column has high cardinality.
RIDE_KEY_BY_TIME = ("pickup_ts", *(name for name in RIDE_KEY if name != "pickup_ts"))


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row by `order` for each key, treating nulls as equal.

    Spark optimizes this filter into a window group limit before the shuffle, so each input task emits at
    most one row per key, however many duplicates there are.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def first_per_ride(
    rows: DataFrame, order: Sequence[Column | str] = ("row_id",)
) -> DataFrame:
    """Deduplicate on the ride key, keeping the first row by `order`."""
    return deduplicate_by_key(rows, RIDE_KEY_BY_TIME, order)
