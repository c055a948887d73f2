"""Billing audits: total reconciliation, refund matching and fare outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import any_of
from meterlake.functions.money import billing_gap_cents, cents, cents_or_zero
from meterlake.operators.dedup import RIDE_KEY_BY_TIME
from meterlake.operators.joins import join_lookup
from meterlake.operators.quantiles import (
    histogram,
    nearest_rank,
    with_cumulative_counts,
)
from meterlake.operators.ranking import with_row_number
from meterlake.reports.routes import filter_known_routes
from meterlake.schema import CHARGE_COLUMNS, DEFAULT_YEAR, RIDE_KEY, ROUTE_KEY
from meterlake.sources.scratch import materialize


def total_amount_check(raw: DataFrame) -> DataFrame:
    """Count rows by vendor and by the difference in cents between the billed total and the sum of the charges."""
    return raw.groupBy("vendor_id", billing_gap_cents().alias("gap_cents")).agg(
        F.count("*").alias("row_count"),
        F.count_if(any_of(map(F.isnull, CHARGE_COLUMNS))).alias(
            "rows_with_null_charge"
        ),
        F.min("row_id").alias("first_row_id"),
    )


def match_refunds(raw: DataFrame) -> DataFrame:
    """Match each refund to the charge it reverses, if any.

    For each ride and amount, the nth refund matches the nth charge. Matching on row number avoids
    a many-to-many fan-out when a ride has many duplicates.
    """
    match_key = [*RIDE_KEY_BY_TIME, "refund_cents"]
    payments = raw.where(F.col("fare_amount") != 0).select(
        *RIDE_KEY,
        F.abs(cents("fare_amount")).alias("refund_cents"),
        (F.col("fare_amount") < 0).alias("is_refund"),
        "row_id",
        "file_month",
    )
    is_refund = F.col("is_refund")
    refund_keys = materialize(
        payments.where(is_refund).select(*match_key).distinct(), "refunded"
    )
    candidates = materialize(join_lookup(payments, refund_keys, match_key), "payments")
    ranked_payments = with_row_number(
        candidates, "turn", [*match_key, "is_refund"], ["row_id"]
    )
    return (
        ranked_payments.groupBy(*match_key, "turn")
        .agg(
            F.max(F.when(is_refund, F.col("row_id"))).alias("refund_row_id"),
            F.max(F.when(~is_refund, F.col("row_id"))).alias("charge_row_id"),
            F.when(F.count("*") == 2, F.min("file_month") == F.max("file_month")).alias(
                "same_file"
            ),
        )
        .where(F.isnotnull("refund_row_id"))
        .select("refund_row_id", "charge_row_id", "refund_cents", "same_file")
    )


def revenue_net_of_refunds(
    rides: DataFrame, raw: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return billed, refunded and net revenue of the clean `rides` per month of `year`, using the refunds in `raw`.

    Cleaning drops refunds but keeps their charges, so the standard report overstates revenue by the refunded amount.
    """
    reversed_charges = (
        match_refunds(raw)
        .select(F.col("charge_row_id").alias("row_id"), "refund_row_id")
        .dropna()
    )
    billed_cents = cents_or_zero("total_amount")
    is_refunded = F.isnotnull("refund_row_id")
    return (
        rides.where(F.col("pickup_year") == year)
        .join(reversed_charges, "row_id", "left")
        .groupBy("pickup_month")
        .agg(
            F.count("*").alias("total_rides"),
            F.count_if(is_refunded).alias("refunded_rides"),
            F.sum(billed_cents).alias("billed_cents"),
            F.sum(F.when(is_refunded, billed_cents).otherwise(0)).alias(
                "refunded_cents"
            ),
        )
        .withColumn("net_cents", F.col("billed_cents") - F.col("refunded_cents"))
    )


def route_fare_outliers(
    rides: DataFrame,
    min_rides: int = 10,
    iqr_multiplier: int = 3,
    min_iqr_cents: int = 100,
) -> DataFrame:
    """Return rides whose fare is more than `iqr_multiplier` interquartile ranges outside their route's quartiles."""
    route_fares = filter_known_routes(rides).select(
        "row_id", *ROUTE_KEY, cents("fare_amount").alias("fare_cents")
    )
    fares = materialize(route_fares, "fares")
    fare = F.col("fare_cents")
    q1 = F.col("q1_cents")
    q3 = F.col("q3_cents")
    quartiles = (
        with_cumulative_counts(histogram(fares, ROUTE_KEY, fare), ROUTE_KEY)
        .where(F.col("total") >= min_rides)
        .groupBy(*ROUTE_KEY)
        .agg(nearest_rank(0.25).alias("q1_cents"), nearest_rank(0.75).alias("q3_cents"))
    )
    margin = F.greatest(q3 - q1, F.lit(min_iqr_cents)) * iqr_multiplier
    direction = F.when(fare > q3 + margin, "high").when(fare < q1 - margin, "low")
    return (
        join_lookup(fares, materialize(quartiles, "quartiles"), ROUTE_KEY)
        .withColumn("direction", direction)
        .where(F.isnotnull("direction"))
    )
