"""The five standard reports and the job that writes them."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.bands import distance_range
from meterlake.schema import DEFAULT_YEAR


@dataclass(frozen=True)
class ReportSpec:
    """A report with one row per group, whose first two columns are the group key and the ride count.

    Rows are sorted by group key, or by descending ride count if `busiest_first` is set.
    """

    lines: DataFrame
    busiest_first: bool = False

    def in_order(self) -> DataFrame:
        return self.lines.orderBy(*self._order())

    def numbered(self) -> DataFrame:
        """Add a `line_no` column. An unpartitioned window is safe because the largest report has one row per zone."""
        return self.lines.withColumn(
            "line_no", F.row_number().over(Window.orderBy(*self._order()))
        )

    def _order(self) -> list[Column]:
        group_column, count_column = self.lines.columns[:2]
        return (
            [F.desc(count_column), F.asc(group_column)]
            if self.busiest_first
            else [F.asc(group_column)]
        )


def demand_by_day_part(rides: DataFrame) -> ReportSpec:
    """Compute the ride count, mean fare and mean distance per day part."""
    report_df = rides.groupBy("day_part").agg(
        F.count("*").alias("total_rides"),
        _stable_mean("fare_amount").alias("avg_amount"),
        _stable_mean("trip_distance").alias("avg_distance"),
    )
    return ReportSpec(report_df, busiest_first=True)


def rides_by_hour(rides: DataFrame) -> ReportSpec:
    """Count rides per pickup hour."""
    return ReportSpec(
        rides.groupBy(F.hour("pickup_ts").alias("pickup_hour")).agg(
            F.count("*").alias("total_rides")
        )
    )


def pickup_zone_demand(rides: DataFrame) -> ReportSpec:
    """Count pickups per zone."""
    return ReportSpec(
        rides.groupBy("pu_location_id").agg(F.count("*").alias("total_pickups")),
        busiest_first=True,
    )


def fare_by_distance_band(rides: DataFrame) -> ReportSpec:
    """Compute mean duration, fare and fare per mile by distance band. Fare per mile is the mean of per-ride ratios."""
    report_df = rides.groupBy(distance_range().alias("distance_range")).agg(
        F.count("*").alias("total_rides"),
        _stable_mean("trip_minutes").alias("avg_trip_duration"),
        _stable_mean("fare_amount").alias("avg_amount"),
        _stable_mean(F.try_divide("fare_amount", "trip_distance")).alias(
            "avg_amount_by_mile"
        ),
    )
    return ReportSpec(report_df, busiest_first=True)


def monthly_revenue(rides: DataFrame, year: int = DEFAULT_YEAR) -> ReportSpec:
    """Compute the ride count, revenue and mean total amount for each month of `year`.

    On a stored layer, partition pruning limits the scan to that year.
    """
    return ReportSpec(
        rides.where(F.col("pickup_year") == year)
        .groupBy("pickup_month")
        .agg(
            F.count("*").alias("total_rides"),
            F.round(F.sum("total_amount"), 2).alias("total_amount"),
            _stable_mean("total_amount").alias("avg_amount"),
        )
    )


def _stable_mean(column: Column | str) -> Column:
    """Return the mean to two decimals, removing floating-point error first so ties round up under any partitioning."""
    return F.round(F.round(F.avg(column), 9), 2)


def write_reports(
    rides: DataFrame, output_dir: str, year: int = DEFAULT_YEAR
) -> dict[str, DataFrame]:
    """Write all five reports concurrently to a new `output_dir`, then read them back and return them by name.

    Each report scans only the columns it needs. Files do not preserve row order, so every row includes a `line_no`.
    """
    spark = rides.sparkSession
    reports = {
        "day_part": demand_by_day_part(rides),
        "hour": rides_by_hour(rides),
        "zone": pickup_zone_demand(rides),
        "distance": fare_by_distance_band(rides),
        "month": monthly_revenue(rides, year),
    }

    def write_report(name: str) -> DataFrame:
        report_df = reports[name].numbered()
        report_df.write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(report_df.schema).parquet(f"{output_dir}/{name}")

    with ThreadPoolExecutor(len(reports)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write_report), name)
            for name in reports
        }
        return {name: future.result() for name, future in futures.items()}


def report_overview(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the group keys and ride counts of the written reports into one DataFrame."""
    overviews = (
        report_df.select(
            F.lit(name).alias("report"),
            "line_no",
            F.col(report_df.columns[0]).cast("string").alias("group_key"),
            F.col(report_df.columns[1]).alias("total_rides"),
        )
        for name, report_df in reports.items()
    )
    return reduce(DataFrame.unionByName, overviews).orderBy("report", "line_no")
