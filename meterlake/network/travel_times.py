"""All-pairs shortest travel times between zones, over the routes that have enough rides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import trip_seconds
from meterlake.operators.quantiles import (
    histogram,
    nearest_rank,
    with_cumulative_counts,
)
from meterlake.schema import ROUTE_KEY
from meterlake.sources.scratch import materialize

_ZONE_PAIR_KEY = ["from_location_id", "to_location_id"]


def zone_travel_times(rides: DataFrame, min_rides: int = 3) -> DataFrame:
    """Return the shortest travel time, the fewest legs achieving it and the direct time per reachable zone pair.

    A leg is a route with at least `min_rides` rides of positive duration, weighted by their median duration.
    """
    valid_rides = rides.where(
        (F.col("pu_location_id") != F.col("do_location_id")) & (trip_seconds() > 0)
    )
    medians = (
        with_cumulative_counts(
            histogram(valid_rides, ROUTE_KEY, trip_seconds()), ROUTE_KEY
        )
        .where(F.col("total") >= min_rides)
        .groupBy(*ROUTE_KEY)
        .agg(nearest_rank(0.5))
    )
    legs = materialize(medians.toDF(*_ZONE_PAIR_KEY, "direct_seconds"), "legs")
    return _run_bellman_ford(legs).join(legs, _ZONE_PAIR_KEY, "left")


def _run_bellman_ford(legs: DataFrame) -> DataFrame:
    """Run Bellman-Ford from all origins at once. Each iteration extends the paths improved by the previous one."""
    next_legs = legs.toDF("via", "to_location_id", "seconds")
    paths = legs.withColumnRenamed("direct_seconds", "best_seconds").withColumn(
        "legs", F.lit(1)
    )
    hops = 1
    while not (frontier := paths.where(F.col("legs") == hops)).isEmpty():
        hops += 1
        extended = (
            frontier.withColumnRenamed("to_location_id", "via")
            .join(next_legs, "via")
            .where(F.col("from_location_id") != F.col("to_location_id"))
            .select(
                *_ZONE_PAIR_KEY,
                (F.col("best_seconds") + F.col("seconds")).alias("best_seconds"),
                F.lit(hops).alias("legs"),
            )
        )
        shortest = (
            paths.unionByName(extended)
            .groupBy(*_ZONE_PAIR_KEY)
            .agg(F.min(F.struct("best_seconds", "legs")).alias("best"))
        )
        paths = materialize(shortest.select(*_ZONE_PAIR_KEY, "best.*"), "chains")
    return paths
