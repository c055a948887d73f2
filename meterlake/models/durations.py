"""Trip duration prediction from features known at pickup."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import is_weekend
from meterlake.functions.columns import coalesce_zero
from meterlake.models.additive import Factor, fit_additive
from meterlake.models.fares import MAX_MILES, MAX_MINUTES
from meterlake.models.holdout import DEFAULT_CUTOFF, Evaluation, split_train_test
from meterlake.operators.joins import join_lookup
from meterlake.schema import ROUTE_KEY
from meterlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

MIN_MINUTES = 1
# Fallback pace, in minutes per mile, when the training set is empty.
_DEFAULT_PACE = 5.0
# Ride count at which a route's offset is shrunk halfway towards zero.
_PRIOR_RIDES = 50


def predict_durations(rides: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> Evaluation:
    """Train on plausible rides before `cutoff` and compute `predicted_minutes` for the held-out ones.

    Traffic has a multiplicative effect on duration, so the target is log pace (minutes per mile), with effects
    for trip distance, hour of day (separately for weekdays and weekends) and route.
    The metrics are the MAE of this model and of a baseline linear regression on distance.
    """
    is_plausible = F.col("trip_minutes").between(MIN_MINUTES, MAX_MINUTES) & (
        F.col("trip_distance") <= MAX_MILES
    )
    plausible_rides = rides.where(is_plausible).select(
        "row_id", "pickup_ts", *ROUTE_KEY, "trip_distance", "trip_minutes"
    )
    train_df, test_df = split_train_test(plausible_rides, cutoff)
    train_count, intercept, slope = train_df.agg(
        F.count("*"),
        F.regr_intercept("trip_minutes", "trip_distance"),
        F.regr_slope("trip_minutes", "trip_distance"),
    ).first()

    with_pace = (
        _with_predicted_pace(test_df, train_df, train_count)
        if train_count
        else test_df.withColumn("pace", F.lit(_DEFAULT_PACE))
    )
    minutes = F.least(
        F.greatest(F.col("pace") * F.col("trip_distance"), F.lit(MIN_MINUTES)),
        F.lit(MAX_MINUTES),
    )
    predictions = with_pace.withColumn("predicted_minutes", minutes)

    baseline = F.lit(intercept).cast("double") + F.lit(slope).cast("double") * F.col(
        "trip_distance"
    )
    errors = predictions.agg(
        F.avg(F.abs(F.col("predicted_minutes") - F.col("trip_minutes"))).alias(
            "model_mae"
        ),
        F.avg(F.abs(baseline - F.col("trip_minutes"))).alias("baseline_mae"),
    )
    metrics = errors.first().asDict()
    logger.info("trip duration errors in minutes: %s", metrics)
    return Evaluation(
        predictions.select("row_id", "trip_minutes", "predicted_minutes"), metrics
    )


def _with_predicted_pace(
    rides: DataFrame, train_df: DataFrame, train_count: int
) -> DataFrame:
    """Add the predicted `pace` in minutes per mile. Training takes two passes: factor effects, then route offsets."""
    factors = [
        Factor.steps(F.log1p("trip_distance") * 10, levels=40),
        Factor.steps(
            F.hour("pickup_ts") + is_weekend("pickup_ts").cast("int") * 24, levels=48
        ),
    ]
    log_pace = F.log(F.col("trip_minutes") / F.col("trip_distance"))
    base_log_pace = fit_additive(train_df, train_count, log_pace, factors, "gaussian")
    offsets = train_df.groupBy(*ROUTE_KEY).agg(
        (F.sum(log_pace - base_log_pace) / (F.count("*") + _PRIOR_RIDES)).alias(
            "offset"
        )
    )
    with_offsets = join_lookup(
        rides, materialize(offsets, "route-offsets"), ROUTE_KEY, "left"
    )
    return with_offsets.withColumn(
        "pace", F.exp(base_log_pace + coalesce_zero("offset"))
    )
