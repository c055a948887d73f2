"""Test the graph algorithms against dense-matrix reference implementations."""

import random
from collections import defaultdict
from statistics import median_low

import numpy as np
import pytest

from meterlake import plain_sql
from meterlake.network import queries
from meterlake.network.communities import zone_communities
from meterlake.network.flow_rank import zone_flow_rank
from meterlake.network.travel_times import zone_travel_times
from tests.builders import make_df, ride
from tests.compare import assert_same_rows, fetch_sql_rows

TRIPS_SQL = f"""
    SELECT pu_location_id, do_location_id, {plain_sql.statement("trip_seconds")}
    FROM ({plain_sql.statement("clean_rides")})
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL"""


def as_rides(spark, trips):
    rides = [
        ride(seconds=seconds, pu_location_id=src, do_location_id=dst)
        for src, dst, seconds in trips
    ]
    return make_df(spark, rides)


def build_trip_count_matrix(trips):
    zones = sorted({zone for src, dst, _ in trips for zone in (src, dst)})
    zone_index = {zone: index for index, zone in enumerate(zones)}
    counts = np.zeros((len(zones), len(zones)), int)
    for src, dst, _ in trips:
        counts[zone_index[src], zone_index[dst]] += 1
    return zones, counts


def compute_pagerank(trips, damping=0.85):
    zones, counts = build_trip_count_matrix(trips)
    if not zones:
        return []
    departures = counts.sum(axis=1, keepdims=True)
    transition = np.where(
        departures > 0, counts / np.maximum(departures, 1), 1 / len(zones)
    )
    ranks = np.linalg.solve(
        np.eye(len(zones)) - damping * transition.T,
        np.full(len(zones), (1 - damping) / len(zones)),
    )
    return zip(
        zones, counts.sum(axis=1).tolist(), counts.sum(axis=0).tolist(), ranks.tolist()
    )


def compute_shortest_paths(trips):
    """Run Floyd-Warshall, minimizing travel time in seconds and breaking ties by hop count."""
    durations = defaultdict(list)
    for src, dst, seconds in trips:
        if src != dst and seconds > 0:
            durations[src, dst].append(seconds)
    edges = {
        pair: median_low(samples)
        for pair, samples in durations.items()
        if len(samples) >= 3
    }
    zones = sorted({zone for pair in edges for zone in pair})
    cost = np.array(
        [[edges.get((src, dst), np.inf) * 1000 + 1 for dst in zones] for src in zones]
    )
    for via in range(len(zones)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    return [
        (src, dst, *divmod(int(cost[row, column]), 1000), edges.get((src, dst)))
        for row, src in enumerate(zones)
        for column, dst in enumerate(zones)
        if src != dst and np.isfinite(cost[row, column])
    ]


def assert_locally_optimal(result, trips, slack):
    """Verify the reported metrics and return the modularity.

    Also assert that no single-zone move or community merge improves modularity by more than `slack`.
    """
    zones, counts = build_trip_count_matrix(
        [trip for trip in trips if trip[0] != trip[1]]
    )
    rows = sorted(result.collect())
    assert [row[:2] for row in rows] == list(
        zip(zones, (counts + counts.T).sum(axis=1).tolist())
    )
    if not zones:
        return None
    weights = (counts + counts.T) / (2 * counts.sum())
    modularity_matrix = weights - np.outer(weights.sum(axis=0), weights.sum(axis=0))

    def compute_modularity(labels):
        return modularity_matrix[labels[:, None] == labels].sum()

    labels = np.array([row.community_id for row in rows])
    modularity = compute_modularity(labels)
    assert all(row.modularity == pytest.approx(modularity, abs=1e-9) for row in rows)
    assert all(label == np.array(zones)[labels == label].min() for label in set(labels))
    for target in {*labels, max(zones) + 1}:
        masks = [np.arange(len(zones)) == i for i in range(len(zones))] + [
            labels == label for label in set(labels)
        ]
        assert all(
            compute_modularity(np.where(mask, target, labels)) <= modularity + slack
            for mask in masks
        )
    return modularity


def test_flow_rank(spark, data_dir):
    assert_same_rows(
        queries.zone_flow_rank(spark, data_dir),
        compute_pagerank(fetch_sql_rows(data_dir, TRIPS_SQL)),
    )


def test_flow_rank_with_dangling_nodes_and_custom_damping(spark):
    rng = random.Random(8)
    trips = [(rng.randrange(12), rng.randrange(2, 15), 60) for _ in range(80)]
    result = zone_flow_rank(as_rides(spark, trips), damping=0.5, tolerance=1e-10)
    assert_same_rows(result, compute_pagerank(trips, damping=0.5))


def test_travel_times(spark, data_dir):
    assert_same_rows(
        queries.zone_travel_times(spark, data_dir),
        compute_shortest_paths(fetch_sql_rows(data_dir, TRIPS_SQL)),
    )


def test_travel_times_break_ties_by_fewest_hops(spark):
    edges = [
        (1, 2, 60),
        (2, 3, 60),
        (1, 3, 120),
        (3, 4, 60),
        (1, 4, 900),
        (4, 5, 60),
        (5, 1, 60),
        (8, 9, 5),
    ]
    trips = edges * 3 + [(5, 8, 60)] * 2 + [(5, 8, 0)]
    result = zone_travel_times(as_rides(spark, trips))
    assert (1, 4, 180, 2, 900) in compute_shortest_paths(trips)
    assert_same_rows(result, compute_shortest_paths(trips))


def test_travel_times_do_not_collect_edges_to_driver(spark, monkeypatch):
    trips = [(zone, zone + 1, 60) for zone in range(5)] * 3
    rides_df = as_rides(spark, trips)
    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(
                type(rides_df), name, lambda *_: pytest.fail("a table was collected")
            )
        result = zone_travel_times(rides_df)
    assert_same_rows(result, compute_shortest_paths(trips))


def test_communities(spark, data_dir):
    trips = fetch_sql_rows(data_dir, TRIPS_SQL)
    modularity = assert_locally_optimal(
        queries.zone_communities(spark, data_dir), trips, slack=1e-9
    )
    assert len(trips) < 20_000 or modularity >= 0.2


def test_detects_known_communities(spark):
    clusters = [range(100, 130), range(200, 230), range(300, 330)]
    trips = [
        (cluster[0], zone, 60)
        for cluster in clusters
        for zone in [cluster[1]] * 20 + list(cluster[2:])
    ]
    trips += [(100, 200, 60), (7, 8, 60)]
    result = zone_communities(as_rides(spark, trips))
    assert_locally_optimal(result, trips, slack=1e-9)
    expected = [
        (zone, cluster[0]) for cluster in [*clusters, [7, 8]] for zone in cluster
    ]
    assert_same_rows(result.select("location_id", "community_id"), expected)
