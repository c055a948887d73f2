"""Test the models against NumPy reference results, and check holdout accuracy and data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterlake import plain_sql
from meterlake.cleaning.queries import clean_rides
from meterlake.cleaning.transform import enrich
from meterlake.models import queries
from meterlake.models.anomalies import score_anomalies
from meterlake.models.demand_forecast import forecast_month
from meterlake.models.durations import predict_durations
from meterlake.models.fares import fit_fares
from meterlake.models.tips import predict_generous_tips
from meterlake.models.zone_profiles import cluster_zone_profiles
from tests.builders import NOON, make_df, ride
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows

DECEMBER = datetime(2025, 12, 2, 8)
HOLDOUT_FILTER = "pickup_ts >= TIMESTAMP '2025-11-01'"
PLAUSIBLE_TRIP_FILTER = "trip_minutes BETWEEN 1 AND 180 AND trip_distance <= 100"


def fetch_clean_rows(data_dir, columns, condition="true"):
    return fetch_sql_rows(
        data_dir,
        f"SELECT {columns} FROM ({plain_sql.statement('clean_rides')}) WHERE {condition}",
    )


def test_fare_model_matches_least_squares_fit(spark, data_dir):
    rows_by_rate_code = defaultdict(list)
    expected = []
    range_filter = "trip_distance <= 100 AND trip_minutes <= 180 AND fare_amount <= 500"
    for rate_code, *values in fetch_clean_rows(
        data_dir,
        "rate_code_id, 1, trip_distance, trip_minutes, fare_amount",
        range_filter,
    ):
        rows_by_rate_code[rate_code].append(values)
    for rate_code, rows in rows_by_rate_code.items():
        if len(rows) >= 30:
            coefficients, rss, _, _ = np.linalg.lstsq(
                np.array(rows)[:, :3], np.array(rows)[:, 3]
            )
            expected.append(
                (rate_code, len(rows), *coefficients, math.sqrt(rss[0] / len(rows)))
            )
    assert_same_rows(queries.fare_model(spark, data_dir), expected)


def test_fare_model_is_null_for_collinear_features(spark):
    rows = [
        ride(rate_code_id=1, trip_distance=0.1, seconds=60 * n) for n in range(1, 31)
    ]
    rows += [
        ride(rate_code_id=2, trip_distance=0.3 * n, seconds=60 * n + 6)
        for n in range(1, 31)
    ]
    rows += [
        ride(
            rate_code_id=3, trip_distance=1.0 + n % 7, seconds=60 * n, fare_amount=58.0
        )
        for n in range(1, 31)
    ]
    assert_same_rows(
        fit_fares(enrich(make_df(spark, rows))),
        [
            (1, 30, None, None, None, None),
            (2, 30, None, None, None, None),
            (3, 30, 58.0, 0.0, 0.0, 0.0),
        ],
    )


def test_duration_model_scores_every_holdout_ride(spark, data_dir):
    result = queries.trip_duration_model(spark, data_dir).collect()
    expected = fetch_clean_rows(
        data_dir,
        "row_id, trip_minutes",
        f"{PLAUSIBLE_TRIP_FILTER} AND {HOLDOUT_FILTER}",
    )
    assert_same_rows([row[:2] for row in result], expected)
    assert all(0 < row.predicted_minutes < math.inf for row in result)


def test_duration_model_beats_linear_baseline_without_leakage(spark, sample_dir):
    rides = clean_rides(spark, sample_dir)
    predictions, metrics = predict_durations(rides)
    baseline_fit = np.polyfit(
        *zip(
            *fetch_clean_rows(
                sample_dir,
                "trip_distance, trip_minutes",
                f"{PLAUSIBLE_TRIP_FILTER} AND NOT {HOLDOUT_FILTER}",
            )
        ),
        1,
    )
    miles, minutes = np.array(
        fetch_clean_rows(
            sample_dir,
            "trip_distance, trip_minutes",
            f"{PLAUSIBLE_TRIP_FILTER} AND {HOLDOUT_FILTER}",
        )
    ).T
    model_mae = np.mean(
        [abs(actual - predicted) for _, actual, predicted in collect_rows(predictions)]
    )
    baseline_mae = np.abs(np.polyval(baseline_fit, miles) - minutes).mean()
    assert metrics == pytest.approx(
        {"model_mae": model_mae, "baseline_mae": baseline_mae}
    )
    assert metrics["model_mae"] <= 0.8 * metrics["baseline_mae"]

    perturbed_minutes = F.when(
        F.col("pickup_date") >= date(2025, 11, 1), 181 - F.col("trip_minutes")
    )
    perturbed_predictions = predict_durations(
        rides.withColumn("trip_minutes", F.coalesce(perturbed_minutes, "trip_minutes"))
    ).predictions
    assert_same_rows(
        perturbed_predictions.drop("trip_minutes"),
        collect_rows(predictions.drop("trip_minutes")),
    )


def test_tip_model_scores_every_holdout_card_ride(spark, data_dir):
    result = queries.generous_tip_model(spark, data_dir).collect()
    card_filter = f"payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL AND {HOLDOUT_FILTER}"
    labels = fetch_clean_rows(
        data_dir,
        "row_id, 5 * round(tip_amount * 100) >= round(fare_amount * 100)",
        card_filter,
    )
    assert_same_rows([row[:2] for row in result], labels)
    assert all(0 <= row.probability <= 1 for row in result)


def test_tip_model_meets_auc_and_calibration_thresholds_without_leakage(
    spark, sample_dir
):
    rides = clean_rides(spark, sample_dir)
    predictions, metrics = predict_generous_tips(rides)
    _, is_generous, probability = map(np.array, zip(*collect_rows(predictions)))
    concordance = np.sign(probability[is_generous][:, None] - probability[~is_generous])
    assert metrics["auc"] == pytest.approx((concordance.mean() + 1) / 2)
    assert metrics["auc"] >= 0.65
    assert abs(probability.mean() - is_generous.mean()) <= 0.05

    perturbed_tips = F.col("tip_amount") * (
        F.col("pickup_date") < date(2025, 11, 1)
    ).cast("int")
    perturbed_predictions = predict_generous_tips(
        rides.withColumn("tip_amount", perturbed_tips).drop("total_amount")
    ).predictions
    assert_same_rows(
        perturbed_predictions.drop("generous"),
        collect_rows(predictions.drop("generous")),
    )


@pytest.mark.parametrize(
    "earlier", [[], [ride(1)], [ride(1), ride(2, seconds=900, tip_amount=9.0)]]
)
def test_models_predict_with_little_or_no_training_data(spark, earlier):
    rides = enrich(
        make_df(
            spark, [*earlier, ride(3, DECEMBER, pu_location_id=None, rate_code_id=-4)]
        )
    )
    assert 1 <= predict_durations(rides).predictions.first().predicted_minutes <= 180
    assert 0 < predict_generous_tips(rides).predictions.first().probability < 1


def test_forecast_reports_actual_counts_and_baseline(spark, data_dir):
    counts = Counter(
        fetch_clean_rows(
            data_dir, "pu_location_id, pickup_ts::DATE", "pu_location_id IS NOT NULL"
        )
    )
    train_days = pd.date_range("2025-01-01", "2025-11-30").date
    holdout_days = pd.date_range("2025-12-01", "2025-12-31").date
    days_by_weekday = {
        weekday: [day for day in train_days if day.weekday() == weekday]
        for weekday in range(7)
    }
    expected = [
        (
            zone,
            day,
            counts[zone, day],
            float(
                np.mean(
                    [
                        counts[zone, train_day]
                        for train_day in days_by_weekday[day.weekday()]
                    ]
                )
            ),
        )
        for zone in {
            zone for zone, day in counts if train_days[0] <= day <= train_days[-1]
        }
        for day in holdout_days
    ]
    result = queries.zone_demand_forecast(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in result], expected)
    assert all(0 <= row.forecast_pickups < math.inf for row in result)


def test_forecast_rmse_is_within_baseline_tolerance_without_leakage(spark, sample_dir):
    rides = clean_rides(spark, sample_dir)
    forecast, metrics = forecast_month(rides)
    actual, baseline, predicted = np.array(
        [row[2:] for row in collect_rows(forecast)]
    ).T
    errors = {"model_rmse": predicted - actual, "baseline_rmse": baseline - actual}
    assert metrics == pytest.approx(
        {name: math.sqrt((error**2).mean()) for name, error in errors.items()}
    )
    assert metrics["model_rmse"] <= 1.1 * metrics["baseline_rmse"]

    forecast_without_holdout = forecast_month(
        rides.where(F.col("pickup_month") < 12)
    ).predictions
    assert_same_rows(
        forecast_without_holdout.drop("actual_pickups"),
        collect_rows(forecast.drop("actual_pickups")),
    )


def test_every_zone_is_assigned_to_nearest_centroid(spark, data_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for zone, hour in fetch_clean_rows(
        data_dir, "pu_location_id, hour(pickup_ts)", "pu_location_id IS NOT NULL"
    ):
        hourly_counts[zone][hour] += 1
    rows = sorted(queries.zone_profile_clusters(spark, data_dir).collect())
    busy_zones = sorted(
        (zone, counts.sum())
        for zone, counts in hourly_counts.items()
        if counts.sum() >= 50
    )
    assert [row[:2] for row in rows] == busy_zones
    if not rows:
        return

    zones, totals, labels, actual_distances = map(np.array, zip(*rows))
    profiles = np.array([hourly_counts[zone] for zone in zones]) / totals[:, None]
    distances = {
        label: ((profiles - profiles[labels == label].mean(axis=0)) ** 2).sum(axis=1)
        for label in set(labels)
    }
    assert len(distances) == min(4, len(np.unique(profiles, axis=0)))
    assert all(label == zones[labels == label].min() for label in distances)
    assert actual_distances == pytest.approx(
        [distances[label][index] for index, label in enumerate(labels)]
    )
    assert all(
        (actual_distances <= distance + 1e-9).all() for distance in distances.values()
    )
    assert (
        len(zones) < 50
        or actual_distances.sum() <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2
    )


def test_identical_profiles_share_a_cluster_with_fewer_than_k_profiles(spark):
    hour_by_zone = {5: 8, 3: 8, 9: 23}
    rows = [
        ride(at=NOON.replace(hour=hour), pu_location_id=zone)
        for zone, hour in hour_by_zone.items()
        for _ in range(50)
    ]
    assert_same_rows(
        cluster_zone_profiles(make_df(spark, rows)),
        [(3, 50, 3, 0.0), (5, 50, 3, 0.0), (9, 50, 9, 0.0)],
    )


def test_every_clean_ride_gets_an_anomaly_score(spark, data_dir):
    scores = dict(
        collect_rows(
            queries.ride_anomaly_scores(spark, data_dir).select(
                "row_id", "anomaly_score"
            )
        )
    )
    assert_same_rows(zip(scores), fetch_clean_rows(data_dir, "row_id"))
    assert all(0 <= score < math.inf for score in scores.values())


def test_only_injected_anomalies_are_flagged_for_review(spark):
    rng = random.Random(9)

    def make_typical_ride(row_id, route, **overrides):
        miles = route * 2 * rng.uniform(0.85, 1.15)
        minutes = miles * 5 * rng.uniform(0.8, 1.25)
        defaults = {
            "seconds": minutes * 60,
            "trip_distance": miles,
            "fare_amount": 3 + 2 * miles + 0.4 * minutes,
        }
        return ride(
            row_id,
            NOON + timedelta(days=row_id % 20),
            do_location_id=route,
            **defaults | overrides,
        )

    rows = [make_typical_ride(row_id, 1 + row_id % 5) for row_id in range(1000)]
    rows += [
        make_typical_ride(-1, 2, fare_amount=400.0),
        make_typical_ride(-2, 3, seconds=5),
        make_typical_ride(-3, 5) | {"do_location_id": 1},
    ]
    rows += [make_typical_ride(-4, 2) | {"do_location_id": None}]
    flagged_df = score_anomalies(enrich(make_df(spark, rows))).where("needs_review")
    assert_same_rows(
        flagged_df.select("row_id", "main_reason"),
        [(-1, "fare"), (-2, "duration"), (-3, "distance")],
    )
