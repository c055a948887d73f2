"""Classifier for whether a card-paid ride tips at least 20% of the fare."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import coalesce_zero
from meterlake.functions.money import cents
from meterlake.models.additive import Factor, fit_additive
from meterlake.models.holdout import DEFAULT_CUTOFF, Evaluation, split_train_test
from meterlake.operators.joins import join_lookup
from meterlake.operators.quantiles import (
    centred_rank,
    histogram,
    with_bucketed_cumulative_counts,
)
from meterlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

_CARD_PAYMENT_TYPE = 1
# Model inputs. The tip and the total, which includes it, are excluded to avoid target leakage.
_INPUT_COLUMNS = (
    "pickup_ts",
    "pu_location_id",
    "rate_code_id",
    "trip_distance",
    "fare_amount",
)
# Prior variance of the per-zone offsets, on the log-odds scale.
_ZONE_VARIANCE = 0.25


def predict_generous_tips(
    rides: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> Evaluation:
    """Train on card-paid rides before `cutoff` and predict the `probability` that each held-out one is `generous`.

    Only card tips are recorded. The model is a logistic regression on hour, rate code, distance and fare, with
    an offset for the pickup zone. The metric is the area under the ROC curve.
    """
    is_eligible = (
        (F.col("payment_type") == _CARD_PAYMENT_TYPE)
        & (F.col("fare_amount") > 0)
        & F.isnotnull("tip_amount")
    )
    is_generous = cents("tip_amount") * 5 >= cents("fare_amount")
    train_df, test_df = split_train_test(
        rides.where(is_eligible).select(
            "row_id", *_INPUT_COLUMNS, is_generous.alias("generous")
        ),
        cutoff,
    )
    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("generous")
    ).first()

    if 0 < positive_count < train_count:
        scored = _with_probability(test_df, train_df, train_count)
    else:
        scored = test_df.withColumn(
            "probability", F.lit((positive_count + 0.5) / (train_count + 1))
        )

    predictions = scored.select("row_id", "generous", "probability")
    metrics = {"auc": area_under_roc(predictions, "probability", "generous")}
    logger.info("generous tip model: %s", metrics)
    return Evaluation(predictions, metrics)


def area_under_roc(
    predictions: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Compute the exact ROC AUC from the rank sum of the positives. Return None unless both classes are present."""
    score_counts = histogram(
        predictions, [], F.col(score_col), F.count_if(label_col).alias("positives")
    )
    positives = F.sum("positives").cast("double")
    negatives = F.sum(F.col("copies") - F.col("positives"))
    auc = 0.5 + F.try_divide(
        F.sum(centred_rank() * F.col("positives")), positives * negatives
    )
    return with_bucketed_cumulative_counts(score_counts, []).agg(auc).first()[0]


def _with_probability(
    rides: DataFrame, train_df: DataFrame, train_count: int
) -> DataFrame:
    """Add the predicted `probability`. Training takes two passes: factor effects, then one Newton step per zone offset."""
    factors = [
        Factor.steps(F.hour("pickup_ts"), levels=24),
        Factor.codes("rate_code_id", levels=11),
        Factor.steps(F.log1p("trip_distance") * 3, levels=12),
        Factor.steps(F.log1p("fare_amount") * 4, levels=22),
    ]
    label = F.col("generous").cast("double")
    log_odds = fit_additive(train_df, train_count, label, factors, "binomial")
    expected = F.col("expected")
    offsets = (
        train_df.withColumn("expected", _logistic(log_odds))
        .groupBy("pu_location_id")
        .agg(
            (
                F.sum(label - expected)
                / (F.sum(expected * (1 - expected)) + 1 / _ZONE_VARIANCE)
            ).alias("offset")
        )
    )
    with_offsets = join_lookup(
        rides, materialize(offsets, "zone-offsets"), ["pu_location_id"], "left"
    )
    return with_offsets.withColumn(
        "probability", _logistic(log_odds + coalesce_zero("offset"))
    )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
