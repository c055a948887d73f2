"""Route reports: ride traffic between pickup and dropoff zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.quantiles import (
    histogram,
    interpolated,
    with_cumulative_counts,
)
from meterlake.schema import ROUTE_KEY


def filter_known_routes(rides: DataFrame) -> DataFrame:
    """Return rides with non-null pickup and dropoff zones."""
    return rides.where(F.isnotnull("pu_location_id") & F.isnotnull("do_location_id"))


def route_matrix(rides: DataFrame) -> DataFrame:
    """Compute each route's ride count, mean fare, exact median duration and reverse-direction ride count."""
    duration_histogram = histogram(
        filter_known_routes(rides),
        ROUTE_KEY,
        F.col("trip_minutes"),
        F.sum("fare_amount").alias("fares"),
    )
    bidirectional_count = F.sum("total_rides").over(
        Window.partitionBy(F.least(*ROUTE_KEY), F.greatest(*ROUTE_KEY))
    )
    is_same_zone = F.col("pu_location_id") == F.col("do_location_id")
    return (
        with_cumulative_counts(duration_histogram, ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum("copies").alias("total_rides"),
            (F.sum("fares") / F.sum("copies")).alias("avg_fare"),
            interpolated(0.5).alias("median_minutes"),
        )
        .withColumn(
            "return_rides",
            bidirectional_count
            - F.when(is_same_zone, 0).otherwise(F.col("total_rides")),
        )
    )


def top_destinations_per_zone(rides: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` destinations per pickup zone and day part, with their share of rides."""
    origin_window = Window.partitionBy("pu_location_id", "day_part")
    return (
        filter_known_routes(rides)
        .groupBy("pu_location_id", "day_part", "do_location_id")
        .agg(F.count("*").alias("total_rides"))
        .select(
            "pu_location_id",
            "day_part",
            F.row_number()
            .over(origin_window.orderBy(F.desc("total_rides"), "do_location_id"))
            .alias("place"),
            "do_location_id",
            "total_rides",
            (F.col("total_rides") / F.sum("total_rides").over(origin_window)).alias(
                "share"
            ),
        )
        .where(F.col("place") <= top_n)
    )
