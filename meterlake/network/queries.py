"""Entry points that run the zone graph analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.cleaning.queries import clean_rides
from meterlake.network import communities, flow_rank, travel_times


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank, i.e. how often a cab taking consecutive fares would end up in each."""
    return flow_rank.zone_flow_rank(clean_rides(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel times between all zones, including pairs with too few direct rides."""
    return travel_times.zone_travel_times(clean_rides(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into communities that most rides stay within."""
    return communities.zone_communities(clean_rides(spark, data_dir))
