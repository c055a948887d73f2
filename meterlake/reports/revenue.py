"""Revenue and tipping reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import months_late
from meterlake.functions.columns import explode_rows
from meterlake.functions.money import cents_or_zero
from meterlake.operators.gaps import build_date_spine
from meterlake.schema import CHARGE_COLUMNS, DEFAULT_YEAR


def daily_revenue_for_month(rides: DataFrame, year: int, month: int) -> DataFrame:
    """Compute daily rides, revenue and distinct pickup zones for one month. A stored layer is partition-pruned."""
    return (
        rides.where((F.col("pickup_year") == year) & (F.col("pickup_month") == month))
        .groupBy("pickup_date")
        .agg(
            F.count("*").alias("total_rides"),
            F.sum("total_amount").alias("revenue"),
            F.count_distinct("pu_location_id").alias("pickup_zones"),
        )
    )


def daily_revenue_trend(rides: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute revenue, 7-day moving average, year-to-date total and week-over-week ratio for every day of `year`."""
    daily_totals = (
        rides.where(F.col("pickup_year") == year)
        .groupBy("pickup_date")
        .agg(
            F.count("*").alias("total_rides"),
            F.sum(cents_or_zero("total_amount")).alias("revenue_cents"),
        )
    )
    all_days = (
        build_date_spine(rides.sparkSession, year, "pickup_date")
        .join(daily_totals, "pickup_date", "left")
        .fillna(0)
    )
    ytd_window = Window.partitionBy(F.year("pickup_date")).orderBy("pickup_date")
    rolling_7d_window = ytd_window.rowsBetween(-6, 0)
    return all_days.withColumns(
        {
            "avg_7d_cents": F.when(
                F.dayofyear("pickup_date") >= 7,
                F.avg("revenue_cents").over(rolling_7d_window),
            ),
            "ytd_cents": F.sum("revenue_cents").over(ytd_window),
            "week_ratio": F.try_divide(
                "revenue_cents", F.lag("revenue_cents", 7).over(ytd_window)
            ),
        }
    )


def revenue_components(rides: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Break down monthly revenue into the nine charges. Columns are unpivoted only after aggregation."""
    charge_aggs = (
        F.struct(
            F.sum(cents_or_zero(charge)).alias("amount_cents"),
            F.count_if(F.col(charge) > 0).alias("charged_rides"),
            F.count_if(F.isnull(charge)).alias("unreported_rides"),
        ).alias(charge)
        for charge in CHARGE_COLUMNS
    )
    month_total = F.sum("amount_cents").over(Window.partitionBy("pickup_month"))
    return (
        rides.where(F.col("pickup_year") == year)
        .groupBy("pickup_month")
        .agg(*charge_aggs)
        .select(
            "pickup_month",
            explode_rows(
                *(
                    {"component": charge, "sums": F.col(charge)}
                    for charge in CHARGE_COLUMNS
                )
            ),
        )
        .select("pickup_month", "component", "sums.*")
        .withColumn("share", F.try_divide("amount_cents", month_total))
    )


def revenue_maturity(rides: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Track the completeness of each month of `year` as late rides arrive, to help decide when to close a month.

    Returns one row per pickup month and `months_late` value that added rides, with the cumulative share of
    the final ride count and revenue. Rides delivered in an earlier month's file count as on time.
    """
    month_window = Window.partitionBy("pickup_month")

    def cumulative_share(metric: str) -> Column:
        return F.try_divide(
            F.sum(metric).over(month_window.orderBy("months_late")),
            F.sum(metric).over(month_window),
        )

    return (
        rides.where(F.col("pickup_year") == year)
        .groupBy(
            "pickup_month", F.greatest(months_late(), F.lit(0)).alias("months_late")
        )
        .agg(
            F.count("*").alias("added_rides"),
            F.sum(cents_or_zero("total_amount")).alias("added_cents"),
        )
        .withColumns(
            {
                "rides_known": cumulative_share("added_rides"),
                "revenue_known": cumulative_share("added_cents"),
            }
        )
    )


def tipping_by_payment_type(rides: DataFrame) -> DataFrame:
    """Compute tipped ride counts and tip rate by payment type and day part."""
    fare_where_tip_known = F.when(F.isnotnull("tip_amount"), F.col("fare_amount"))
    payment_share = F.col("total_rides") / F.sum("total_rides").over(
        Window.partitionBy("day_part")
    )
    return (
        rides.groupBy("payment_type", "day_part")
        .agg(
            F.count("*").alias("total_rides"),
            F.count_if(F.col("tip_amount") > 0).alias("tipped_rides"),
            F.try_divide(F.sum("tip_amount"), F.sum(fare_where_tip_known)).alias(
                "tip_rate"
            ),
        )
        .select(
            "payment_type",
            "day_part",
            "total_rides",
            "tipped_rides",
            payment_share.alias("payment_share"),
            "tip_rate",
        )
    )
