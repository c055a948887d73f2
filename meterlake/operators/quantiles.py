"""Exact quantiles and ranks per group, without collecting a group's rows in one task.

Rows are first reduced to a histogram: one row per group and distinct `value`, with its count in `copies`.
Cumulative counts are then added: `below`, the number of smaller values in the group, and `total`, the group's size.
The quantile aggregates are computed from these counts:

    with_cumulative_counts(histogram(rows, keys, value), keys).groupBy(*keys).agg(interpolated(0.5))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import any_of
from meterlake.operators.joins import join_null_safe
from meterlake.operators.ranking import sum_before

# Log-scale buckets per factor of e, giving each bucket a relative width of 0.4%.
_BUCKETS_PER_LOG_UNIT = 256


def histogram(
    rows: DataFrame, keys: Sequence[str], value: Column, *aggregates: Column
) -> DataFrame:
    """Count rows per group and `value`, along with any additional `aggregates`. `value` must not be null."""
    return rows.groupBy(*keys, value.alias("value")).agg(
        F.count("*").alias("copies"), *aggregates
    )


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order: str = "value"
) -> DataFrame:
    """Add cumulative counts to a histogram of discrete values, such as cents or seconds.

    Each window partition has one row per distinct value, regardless of the number of rides.
    """
    return counts.withColumns(
        {
            "below": sum_before("copies", keys, [order]),
            "total": F.sum("copies").over(Window.partitionBy(*keys)),
        }
    )


def with_bucketed_cumulative_counts(
    counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add cumulative counts to a histogram of high-cardinality values, such as ratios.

    Values are split into narrow buckets, so that one window covers a group's bucket totals and another
    covers the values within a single bucket.
    """
    bucketed = counts.withColumn("_slice", _slice())
    bucket_keys = [*keys, "_slice"]
    buckets = with_cumulative_counts(
        bucketed.groupBy(*bucket_keys).agg(F.sum("copies").alias("copies")),
        keys,
        "_slice",
    )
    return _accumulate_within_buckets(
        join_null_safe(bucketed, buckets.drop("copies"), bucket_keys), bucket_keys
    )


def build_quantile_histogram(
    rows: DataFrame, keys: Sequence[str], value: Column, quantiles: Sequence[float]
) -> DataFrame:
    """Build a histogram with cumulative counts for only the buckets that contain the given `quantiles`.

    Rows are counted per bucket, and only the values in the target buckets (about 1%) are shuffled.
    At most two buckets per group and quantile are broadcast, so `keys` must have low, bounded cardinality.
    """
    bucketed = rows.select(*keys, value.alias("value")).withColumn("_slice", _slice())
    bucket_keys = [*keys, "_slice"]
    buckets = with_cumulative_counts(
        bucketed.groupBy(*bucket_keys).agg(F.count("*").alias("copies")), keys, "_slice"
    )
    target_buckets = buckets.where(
        any_of(
            _contains_position(round_fn(_quantile_position(q)))
            for q in quantiles
            for round_fn in (F.floor, F.ceil)
        )
    )
    candidates = join_null_safe(
        bucketed, F.broadcast(target_buckets.drop("copies")), bucket_keys
    )
    return _accumulate_within_buckets(
        histogram(candidates, [*bucket_keys, "below", "total"], F.col("value")),
        bucket_keys,
    )


def interpolated(quantile: float) -> Column:
    """Return an aggregate for the linearly interpolated value at position `quantile * (total - 1)`."""
    position = _quantile_position(quantile)
    lower = _value_at(F.floor(position))
    upper = _value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def nearest_rank(quantile: float) -> Column:
    """Return an aggregate for the smallest value whose cumulative share of the group is at least `quantile`."""
    return _value_at(F.greatest(F.ceil(F.col("total") * quantile) - 1, F.lit(0)))


def centred_rank() -> Column:
    """Return a value's rank, averaged over ties, minus the mean rank of its group."""
    return F.col("below") + (F.col("copies") - F.col("total")) / 2


def _slice() -> Column:
    return F.floor(F.signum("value") * F.log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT)


def _accumulate_within_buckets(
    counts: DataFrame, bucket_keys: Sequence[str]
) -> DataFrame:
    """Convert `below` from a per-bucket offset to a per-value count by adding the running count within the bucket."""
    return counts.withColumn(
        "below", F.col("below") + sum_before("copies", bucket_keys, ["value"])
    ).drop("_slice")


def _quantile_position(quantile: float) -> Column:
    return (F.col("total") - 1) * float(quantile)


def _contains_position(position: Column) -> Column:
    return (F.col("below") <= position) & (position < F.col("below") + F.col("copies"))


def _value_at(position: Column) -> Column:
    return F.max(F.when(_contains_position(position), F.col("value")))
