"""Queries that fit each model to the clean rides in a data directory. Evaluation metrics are logged."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.cleaning.queries import clean_rides
from meterlake.models.anomalies import score_anomalies
from meterlake.models.demand_forecast import forecast_month
from meterlake.models.durations import predict_durations
from meterlake.models.fares import fit_fares
from meterlake.models.tips import predict_generous_tips
from meterlake.models.zone_profiles import cluster_zone_profiles


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare, price per mile and price per minute for each rate code."""
    return fit_fares(clean_rides(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual durations for rides from November onwards."""
    return predict_durations(clean_rides(spark, data_dir)).predictions


def generous_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a generous tip for card-paid rides from November onwards."""
    return predict_generous_tips(clean_rides(spark, data_dir)).predictions


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast December's daily pickups per zone from the rest of the year."""
    return forecast_month(clean_rides(spark, data_dir)).predictions


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup zones by hourly demand profile, such as office, nightlife and residential areas."""
    return cluster_zone_profiles(clean_rides(spark, data_dir))


def ride_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean ride for anomalous combinations of route, distance, duration and fare."""
    return score_anomalies(clean_rides(spark, data_dir))
