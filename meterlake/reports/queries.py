"""Report entry points for a data directory. Reports that do not use the catalog table clean rides on the fly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from meterlake.cleaning.queries import clean_rides, clean_rides_of_year, written_layer
from meterlake.reports import demand, distributions, fleet, revenue, routes, standard
from meterlake.schema import (
    DEFAULT_YEAR,
    PICKUP_MONTH_COLUMNS,
    RIDE_COLUMNS,
    VIEW_COLUMN_NAMES,
)
from meterlake.sources.catalog import ExternalTable
from meterlake.sources.scratch import scratch_path
from meterlake.sources.tables import read_zones


def scratch_table_name() -> str:
    return f"scratch_rides_{uuid4().hex}"


def registered_table(spark: SparkSession, data_dir: str) -> ExternalTable:
    """Write a new processed layer and register it as a uniquely named external table."""
    table = ExternalTable(scratch_table_name(), written_layer(spark, data_dir))
    table.register()
    return table


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all processed rides from the catalog table."""
    rides = registered_table(spark, data_dir).read()
    return rides.select(
        "row_id", *RIDE_COLUMNS, "trip_minutes", "day_part", *PICKUP_MONTH_COLUMNS
    )


def published_view_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all processed rides through a view that keeps the publisher's column names for existing SQL queries."""
    table = registered_table(spark, data_dir)
    view_name = scratch_table_name()
    table.register_view(view_name, VIEW_COLUMN_NAMES)
    return spark.table(view_name)


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five standard reports from the catalog table and return their rows in order."""
    rides = registered_table(spark, data_dir).read()
    return standard.report_overview(
        standard.write_reports(rides, scratch_path(spark, "reports"))
    )


def pruned_month_read(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, month: int = 3
) -> DataFrame:
    """Compute one month's daily revenue from the catalog table, using partition pruning."""
    return revenue.daily_revenue_for_month(
        registered_table(spark, data_dir).read(), year, month
    )


def demand_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride count, mean fare and mean distance per day part."""
    return standard.demand_by_day_part(clean_rides(spark, data_dir)).in_order()


def rides_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per hour of day."""
    return standard.rides_by_hour(clean_rides(spark, data_dir)).in_order()


def pickup_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pickup zones by demand."""
    return standard.pickup_zone_demand(clean_rides(spark, data_dir)).in_order()


def fare_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean duration, fare and fare per mile by distance band."""
    return standard.fare_by_distance_band(clean_rides(spark, data_dir)).in_order()


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride count, revenue and mean total amount per month."""
    return standard.monthly_revenue(clean_rides_of_year(spark, data_dir)).in_order()


def borough_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up demand and revenue by zone, with zone names, borough subtotals and a grand total."""
    return demand.borough_demand_rollup(
        clean_rides(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's peak hour for weekdays and weekends."""
    return demand.zone_peak_hours(clean_rides(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rides per day and median speed for each hour of the week."""
    return demand.weekday_hour_demand(clean_rides_of_year(spark, data_dir))


def zone_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month demand growth per zone."""
    return demand.zone_monthly_growth(clean_rides_of_year(spark, data_dir))


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrivals minus departures per zone and hour of day."""
    return demand.zone_hourly_net_flow(clean_rides(spark, data_dir))


def zone_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a zone's demand spiked above its trailing same-weekday baseline."""
    return demand.zone_demand_spikes(clean_rides_of_year(spark, data_dir))


def passenger_volume_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly passengers, imputing missing counts."""
    return demand.passenger_volume_estimate(clean_rides_of_year(spark, data_dir))


def peak_rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent rides per day."""
    return fleet.peak_rides_in_progress(clean_rides(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue with its 7-day moving average and year-to-date total."""
    return revenue.daily_revenue_trend(clean_rides_of_year(spark, data_dir))


def revenue_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue into fares, tips, tolls, taxes and surcharges."""
    return revenue.revenue_components(clean_rides_of_year(spark, data_dir))


def revenue_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's ride and revenue completeness as of its own file and each later file."""
    return revenue.revenue_maturity(clean_rides_of_year(spark, data_dir))


def tipping_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tipping metrics by payment type and day part."""
    return revenue.tipping_by_payment_type(clean_rides(spark, data_dir))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, fare, typical duration and reverse-direction traffic per route."""
    return routes.route_matrix(clean_rides(spark, data_dir))


def top_destinations_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three destinations per zone and day part."""
    return routes.top_destinations_per_zone(clean_rides(spark, data_dir))


def fare_percentiles_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of fare, duration and fare per mile by distance band."""
    return distributions.fare_percentiles_by_band(clean_rides(spark, data_dir))


def distance_duration_fare_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of distance, duration and fare."""
    return distributions.correlations(clean_rides(spark, data_dir))
