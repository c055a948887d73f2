"""Exact percentiles and correlations of distance, duration and fare."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.bands import distance_range
from meterlake.functions.columns import explode_rows
from meterlake.operators.joins import join_lookup
from meterlake.operators.quantiles import (
    centred_rank,
    histogram,
    interpolated,
    build_quantile_histogram,
    with_bucketed_cumulative_counts,
)
from meterlake.schema import RIDE_KEY
from meterlake.sources.scratch import materialize

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}
CORRELATION_COLUMNS = ("trip_distance", "trip_minutes", "fare_amount")


def fare_percentiles_by_band(rides: DataFrame) -> DataFrame:
    """Compute exact percentiles of fare, duration and fare per mile for each distance band."""
    measures = {
        "fare_amount": F.col("fare_amount"),
        "trip_minutes": F.col("trip_minutes"),
        "fare_per_mile": F.col("fare_amount") / F.col("trip_distance"),
    }
    group_columns = ["distance_range", "measure"]
    unpivoted = rides.select(
        distance_range().alias("distance_range"), _unpivot_measures(measures)
    )
    return (
        build_quantile_histogram(
            unpivoted, group_columns, F.col("value"), list(PERCENTILES.values())
        )
        .groupBy(*group_columns)
        .agg(
            F.max("total").alias("total_rides"),
            *(interpolated(q).alias(name) for name, q in PERCENTILES.items()),
        )
    )


def correlations(rides: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of distance, duration and fare.

    To avoid sorting the rides, ranks are computed on distinct values and joined back. Skewed values
    are salted with a hash of the ride key to spread them across tasks.
    """
    ride_measures = materialize(
        rides.select(F.hash(*RIDE_KEY).alias("ride"), *CORRELATION_COLUMNS), "measures"
    )
    unpivoted = ride_measures.select(
        _unpivot_measures({name: F.col(name) for name in CORRELATION_COLUMNS})
    )
    cumulative_counts = with_bucketed_cumulative_counts(
        histogram(unpivoted, ["measure"], F.col("value")), ["measure"]
    )
    ranks = materialize(
        cumulative_counts.select("measure", "value", centred_rank().alias("rank")),
        "ranks",
    )

    ranked = ride_measures
    for name in CORRELATION_COLUMNS:
        rank_lookup = (
            ranks.where(F.col("measure") == name)
            .drop("measure")
            .toDF(name, f"{name}_rank")
        )
        ranked = join_lookup(ranked, rank_lookup, [name], spread_by=["ride"])

    pairs = (
        F.struct(
            F.lit(first).alias("first_column"),
            F.lit(second).alias("second_column"),
            F.count("*").alias("total_rides"),
            _safe_corr(first, second).alias("pearson"),
            _safe_corr(f"{first}_rank", f"{second}_rank").alias("spearman"),
        )
        for first, second in combinations(CORRELATION_COLUMNS, 2)
    )
    return ranked.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


def _unpivot_measures(measures: dict[str, Column]) -> Column:
    return explode_rows(
        *({"measure": name, "value": value} for name, value in measures.items())
    )


def _safe_corr(first: str, second: str) -> Column:
    """Return the Pearson correlation, or null for a constant column, where `corr` would raise or return noise."""
    both_vary = (F.min(first) < F.max(first)) & (F.min(second) < F.max(second))
    return F.when(
        both_vary,
        F.try_divide(
            F.covar_pop(first, second), F.stddev_pop(first) * F.stddev_pop(second)
        ),
    )
