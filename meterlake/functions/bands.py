"""Bucket values into labelled ranges: day parts and distance bands."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map each label to its exclusive upper bound (pickup hour and miles, respectively).
DAY_PART_BOUNDS = {"night": 6, "morning": 12, "afternoon": 18}
DISTANCE_BOUNDS = {"0-1 miles": 1, "1-3 miles": 3, "3-6 miles": 6, "6-10 miles": 10}


def band(value: Column, upper_bounds: Mapping[str, float], rest: str) -> Column:
    """Return the first label whose upper bound exceeds `value`, defaulting to `rest`. Null input returns null."""
    label = F.when(value.isNull(), F.lit(None).cast("string"))
    for name, bound in upper_bounds.items():
        label = label.when(value < bound, name)
    return label.otherwise(rest)


def day_part() -> Column:
    return band(F.hour("pickup_ts"), DAY_PART_BOUNDS, rest="evening")


def distance_range() -> Column:
    return band(F.col("trip_distance"), DISTANCE_BOUNDS, rest="10+ miles")
