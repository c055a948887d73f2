"""Demand reports by zone and time. Rides are aggregated first, so window functions run only on the counts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    SECONDS_PER_HOUR,
    is_weekend,
    iso_weekday,
    trip_seconds,
)
from meterlake.functions.columns import explode_rows, coalesce_zero
from meterlake.operators.gaps import build_date_spine, fill_gaps, steps
from meterlake.operators.quantiles import interpolated, build_quantile_histogram
from meterlake.schema import DEFAULT_YEAR


def borough_demand_rollup(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up rides and revenue by pickup zone, borough and grand total. The lookup is joined after aggregation."""
    zone_totals = rides.groupBy("pu_location_id").agg(
        F.count("*").alias("rides"), F.sum("total_amount").alias("billed")
    )
    enriched = zone_totals.join(
        zones, F.col("pu_location_id") == F.col("location_id"), "left"
    ).fillna({"borough": "Unknown"})
    zone_columns = ["borough", "pu_location_id", "zone_name"]
    level = (
        F.when(F.grouping("borough") == 1, "total")
        .when(F.grouping("zone_name") == 1, "borough")
        .otherwise("zone")
    )
    return (
        enriched.groupingSets([zone_columns, ["borough"], []], *zone_columns)
        .agg(
            level.alias("level"),
            F.sum("rides").alias("total_rides"),
            F.sum("billed").alias("revenue"),
        )
        .where(F.col("total_rides") > 0)
        .select("level", *zone_columns, "total_rides", "revenue")
    )


def zone_peak_hours(rides: DataFrame) -> DataFrame:
    """Find each zone's peak pickup hour for weekdays and weekends, breaking ties by earliest hour."""
    day_type = F.when(is_weekend("pickup_ts"), "weekend").otherwise("weekday")
    return (
        rides.where(F.isnotnull("pu_location_id"))
        .groupBy(
            "pu_location_id",
            day_type.alias("day_type"),
            F.hour("pickup_ts").alias("hour"),
        )
        .count()
        .groupBy("pu_location_id", "day_type")
        .agg(
            F.sum("count").alias("total_rides"),
            F.max_by("hour", F.struct("count", -F.col("hour"))).alias("peak_hour"),
            F.max("count").alias("peak_rides"),
            (F.max("count") / F.sum("count")).alias("peak_share"),
        )
    )


def weekday_hour_demand(rides: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute rides per calendar day and exact median speed for all 168 hours of the week in `year`."""
    slot_columns = ["weekday", "pickup_hour"]
    year_rides = rides.where(F.col("pickup_year") == year).withColumns(
        {
            "weekday": iso_weekday(F.col("pickup_date")),
            "pickup_hour": F.hour("pickup_ts"),
            "seconds": trip_seconds(),
        }
    )
    # Zero-duration rides have no speed but still count towards demand, so they are grouped separately.
    group_columns = [*slot_columns, "has_speed"]
    speed = coalesce_zero(
        F.try_divide("trip_distance", F.col("seconds") / SECONDS_PER_HOUR)
    )
    slot_stats = (
        build_quantile_histogram(
            year_rides.withColumn("has_speed", F.col("seconds") > 0),
            group_columns,
            speed,
            [0.5],
        )
        .groupBy(*group_columns)
        .agg(F.max("total").alias("rides"), interpolated(0.5).alias("median"))
    )
    hourly_spine = build_date_spine(rides.sparkSession, year, "day").select(
        iso_weekday(F.col("day")).alias("weekday"),
        F.explode(steps(0, 23)).alias("pickup_hour"),
        "day",
    )
    total_rides = coalesce_zero(F.sum("rides"))
    return (
        hourly_spine.unionByName(slot_stats, allowMissingColumns=True)
        .groupBy(*slot_columns)
        .agg(
            total_rides.alias("total_rides"),
            (total_rides / F.count("day")).alias("rides_per_day"),
            F.max(F.when(F.col("has_speed"), F.col("median"))).alias("median_mph"),
        )
    )


def zone_monthly_growth(rides: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute each zone's monthly pickups and demand rank in `year`, with month-over-month changes."""
    counts = (
        rides.where((F.col("pickup_year") == year) & F.isnotnull("pu_location_id"))
        .groupBy("pu_location_id", "pickup_month")
        .agg(F.count("*").alias("total_pickups"))
    )
    rank_window = Window.partitionBy("pickup_month").orderBy(F.desc("total_pickups"))
    zone_window = Window.partitionBy("pu_location_id").orderBy("pickup_month")
    return (
        fill_gaps(counts, "pu_location_id", "pickup_month", steps(1, 12))
        .withColumn("demand_rank", F.rank().over(rank_window))
        .withColumns(
            {
                "rank_gain": F.lag("demand_rank").over(zone_window)
                - F.col("demand_rank"),
                "growth_ratio": F.try_divide(
                    "total_pickups", F.lag("total_pickups").over(zone_window)
                ),
            }
        )
    )


def zone_hourly_net_flow(rides: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per zone and hour of day, with a running total from midnight."""
    endpoints = rides.select(
        explode_rows(
            {
                "location_id": F.col("pu_location_id"),
                "hour_of_day": F.hour("pickup_ts"),
                "arrives": False,
            },
            {
                "location_id": F.col("do_location_id"),
                "hour_of_day": F.hour("dropoff_ts"),
                "arrives": True,
            },
        )
    )
    counts = (
        endpoints.where(F.isnotnull("location_id"))
        .groupBy("location_id", "hour_of_day")
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
    )
    return (
        fill_gaps(counts, "location_id", "hour_of_day", steps(0, 23))
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
        .withColumn(
            "running_net",
            F.sum("net_flow").over(
                Window.partitionBy("location_id").orderBy("hour_of_day")
            ),
        )
    )


def zone_demand_spikes(
    rides: DataFrame,
    year: int = DEFAULT_YEAR,
    lookback_weeks: int = 4,
    spike_factor: float = 3,
    min_pickups: int = 5,
) -> DataFrame:
    """Find days when a zone's pickups exceed `spike_factor` times its same-weekday mean over `lookback_weeks`."""
    epoch_day = F.unix_date("pickup_date")
    baseline_window = (
        Window.partitionBy("pu_location_id", F.weekday("pickup_date"))
        .orderBy(epoch_day)
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    pickups = F.col("total_pickups")
    return (
        rides.where((F.col("pickup_year") == year) & F.isnotnull("pu_location_id"))
        .groupBy("pu_location_id", "pickup_date")
        .agg(F.count("*").alias("total_pickups"))
        .withColumn(
            "baseline",
            coalesce_zero(F.sum(pickups).over(baseline_window)) / lookback_weeks,
        )
        .where(
            F.col("pickup_date") >= date(year, 1, 1) + timedelta(weeks=lookback_weeks)
        )
        .where((pickups >= min_pickups) & (pickups > F.col("baseline") * spike_factor))
        .withColumn("spike_ratio", F.try_divide(pickups, "baseline"))
    )


def passenger_volume_estimate(
    rides: DataFrame, year: int = DEFAULT_YEAR, min_samples: int = 5
) -> DataFrame:
    """Estimate monthly passengers, imputing missing counts with the mean for the pickup zone and hour.

    Falls back to the yearly mean when a zone and hour has fewer than `min_samples` non-null counts.
    """
    zone_hour_window = Window.partitionBy("pu_location_id", "hour")
    sample_count = F.sum("reports").over(zone_hour_window)
    zone_hour_mean = F.when(
        sample_count >= min_samples,
        F.try_divide(F.sum("passengers").over(zone_hour_window), sample_count),
    )
    monthly_totals = (
        rides.where(F.col("pickup_year") == year)
        .groupBy(
            "pickup_year",
            "pickup_month",
            "pu_location_id",
            F.hour("pickup_ts").alias("hour"),
        )
        .agg(
            F.count("passenger_count").alias("reports"),
            F.count_if(F.isnull("passenger_count")).alias("gaps"),
            coalesce_zero(F.sum("passenger_count")).alias("passengers"),
        )
        .withColumn("cell_mean", zone_hour_mean)
        .groupBy("pickup_year", "pickup_month")
        .agg(
            F.sum("reports").alias("reports"),
            F.sum("gaps").alias("gaps"),
            F.sum("passengers").alias("passengers"),
            F.sum(F.col("gaps") * coalesce_zero("cell_mean")).alias("filled_locally"),
            F.sum(F.when(F.isnull("cell_mean"), F.col("gaps")).otherwise(0)).alias(
                "open_gaps"
            ),
        )
    )
    year_window = Window.partitionBy("pickup_year")
    year_mean = F.try_divide(
        F.sum("passengers").over(year_window), F.sum("reports").over(year_window)
    )
    return monthly_totals.select(
        "pickup_month",
        (F.col("reports") + F.col("gaps")).alias("total_rides"),
        F.col("gaps").alias("filled_rides"),
        F.col("passengers").alias("reported_passengers"),
        (
            F.col("passengers")
            + F.col("filled_locally")
            + F.col("open_gaps") * year_mean
        ).alias("estimated_passengers"),
    )
