"""Estimates of the base fare, price per mile and price per minute for each rate code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_MILES = 100
MAX_MINUTES = 180
MAX_FARE = 500

# Distance and duration are treated as collinear unless 1 - r^2 exceeds this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_fares(rides: DataFrame, min_rides: int = 30) -> DataFrame:
    """Fit least squares of fare on distance and duration per `rate_code_id`; estimates are null if not unique.

    One aggregation computes each rate code's central moments, and the normal equations are solved in closed form.
    """
    miles = F.col("trip_distance")
    minutes = F.col("trip_minutes")
    fare = F.col("fare_amount")
    moments = (
        rides.where(
            (miles <= MAX_MILES) & (minutes <= MAX_MINUTES) & (fare <= MAX_FARE)
        )
        .groupBy("rate_code_id")
        .agg(
            F.count("*").alias("training_rides"),
            ((F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))).alias(
                "both_vary"
            ),
            F.avg(miles).alias("mean_miles"),
            F.avg(minutes).alias("mean_minutes"),
            F.avg(fare).alias("mean_fare"),
            F.var_pop(miles).alias("dd"),
            F.var_pop(minutes).alias("tt"),
            F.var_pop(fare).alias("ff"),
            F.covar_pop(miles, minutes).alias("dt"),
            F.covar_pop(miles, fare).alias("df"),
            F.covar_pop(minutes, fare).alias("tf"),
        )
        .where(F.col("training_rides") >= min_rides)
    )
    # Variances and covariances of distance (d), time (t) and fare (f).
    var_d, var_t, var_f, cov_dt, cov_df, cov_tf = map(
        F.col, ("dd", "tt", "ff", "dt", "df", "tf")
    )
    determinant = F.when(
        F.col("both_vary")
        & (var_d * var_t - cov_dt * cov_dt > var_d * var_t * _COLLINEARITY_TOLERANCE),
        var_d * var_t - cov_dt * cov_dt,
    )
    per_mile = (cov_df * var_t - cov_tf * cov_dt) / determinant
    per_minute = (cov_tf * var_d - cov_df * cov_dt) / determinant
    return moments.select(
        "rate_code_id",
        "training_rides",
        (
            F.col("mean_fare")
            - per_mile * F.col("mean_miles")
            - per_minute * F.col("mean_minutes")
        ).alias("base_fare"),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.sqrt(F.abs(var_f - per_mile * cov_df - per_minute * cov_tf)).alias("rmse"),
    )
