"""Month-ahead forecast of daily pickups per zone."""

import calendar
import logging
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import coalesce_zero
from meterlake.models.holdout import Evaluation
from meterlake.operators.gaps import steps
from meterlake.schema import DEFAULT_YEAR
from meterlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Ride count at which a zone's own weekly seasonality and the citywide seasonality are weighted equally.
_PRIOR_RIDES = 500


def forecast_month(
    rides: DataFrame, year: int = DEFAULT_YEAR, month: int = 12
) -> Evaluation:
    """Forecast each day of `month` from the earlier months of `year`, for every zone with a ride in that period.

    The baseline is the zone's mean for that weekday. The forecast shrinks it towards the citywide weekly
    seasonality, more strongly for zones with few rides, and scales it by the forecast citywide level. The
    metrics are the RMSE of the forecast and of the baseline.
    """
    if not 2 <= month <= 12:
        raise ValueError("the month must have at least one month of the year before it")
    first_day = date(year, month, 1)
    last_day = date(year, month, calendar.monthrange(year, month)[1])
    day = F.col("pickup_date")
    weekday = F.weekday("pickup_date")
    pickups = F.col("pickups")
    daily_pickups = materialize(
        rides.where((F.col("pickup_year") == year) & F.isnotnull("pu_location_id"))
        .groupBy("pu_location_id", "pickup_date")
        .agg(F.count("*").alias("pickups")),
        "daily-pickups",
    )
    train_df = daily_pickups.where(day < first_day)
    citywide_pickups = _collect_citywide_series(
        train_df, date(year, 1, 1), first_day - timedelta(days=1)
    )
    by_weekday = citywide_pickups.groupby(citywide_pickups.index.weekday)

    def lookup_by_weekday(values: pd.Series) -> Column:
        return F.lit(values.fillna(1).astype(float).tolist())[weekday]

    zone_totals = train_df.groupBy("pu_location_id").agg(
        F.sum(pickups).alias("total"),
        F.array(
            *(coalesce_zero(F.sum(F.when(weekday == i, pickups))) for i in range(7))
        ).alias("per_weekday"),
    )
    baseline = F.col("per_weekday")[weekday] / lookup_by_weekday(by_weekday.size())
    citywide_prior = (
        F.col("total")
        / len(citywide_pickups)
        * lookup_by_weekday(by_weekday.mean() / citywide_pickups.mean())
    )
    zone_weight = F.col("total") / (F.col("total") + _PRIOR_RIDES)
    forecast = (
        zone_totals.withColumn("pickup_date", F.explode(steps(first_day, last_day)))
        .join(
            daily_pickups.where(day >= first_day),
            ["pu_location_id", "pickup_date"],
            "left",
        )
        .select(
            "pu_location_id",
            "pickup_date",
            coalesce_zero(pickups).alias("actual_pickups"),
            baseline.alias("baseline_pickups"),
            (
                (zone_weight * baseline + (1 - zone_weight) * citywide_prior)
                * _forecast_level(citywide_pickups)
            ).alias("forecast_pickups"),
        )
    )
    errors = forecast.agg(
        _rmse("forecast_pickups").alias("model_rmse"),
        _rmse("baseline_pickups").alias("baseline_rmse"),
    )
    metrics = errors.first().asDict()
    logger.info("demand forecast errors in pickups per day: %s", metrics)
    return Evaluation(forecast, metrics)


def _collect_citywide_series(
    daily_pickups: DataFrame, first_day: date, last_day: date
) -> pd.Series:
    """Collect total daily pickups from `first_day` to `last_day` to the driver (at most 365 values)."""
    totals = dict(daily_pickups.groupBy("pickup_date").agg(F.sum("pickups")).collect())
    days = pd.date_range(first_day, last_day)
    return pd.Series(
        [totals.get(day.date(), 0) for day in days], index=days, dtype=float
    )


def _forecast_level(citywide_pickups: pd.Series) -> float:
    """Forecast next month's ratio to the mean from the last month's deviation, damped by lag-1 autocorrelation."""
    deviations = (
        (
            citywide_pickups.groupby(citywide_pickups.index.month).mean()
            / citywide_pickups.mean()
            - 1
        )
        .fillna(0)
        .to_numpy()
    )
    sum_squares = deviations @ deviations
    autocorrelation = (
        np.clip(deviations[:-1] @ deviations[1:] / sum_squares, 0, 1)
        if sum_squares
        else 0
    )
    return float(1 + autocorrelation * deviations[-1])


def _rmse(prediction_col: str) -> Column:
    return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("actual_pickups"), 2)))
