"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from meterlake.quality.near_duplicates import near_duplicate_clusters
from tests.builders import make_df, ride
from tests.compare import assert_same_rows

START = datetime(2025, 3, 8, 23, 50)
MINUTE = timedelta(seconds=60)


def shifted(row_id, pickup_seconds, dropoff_seconds, **overrides):
    dropoff = START + timedelta(hours=2, seconds=dropoff_seconds)
    return ride(
        row_id,
        START + timedelta(seconds=pickup_seconds),
        dropoff_ts=dropoff,
        **overrides,
    )


def brute_force_clusters(rides):
    cluster_by_row_id = {row["row_id"]: {row["row_id"]} for row in rides}
    for a, b in combinations(rides, 2):
        if a["vendor_id"] == b["vendor_id"] and all(
            abs(a[ts] - b[ts]) <= MINUTE for ts in ("pickup_ts", "dropoff_ts")
        ):
            merged = cluster_by_row_id[a["row_id"]] | cluster_by_row_id[b["row_id"]]
            cluster_by_row_id.update(dict.fromkeys(merged, merged))
    return [
        (row_id, min(members), len(members))
        for row_id, members in cluster_by_row_id.items()
        if len(members) > 1
    ]


@pytest.mark.parametrize("resolution", [10, 0.000001])
def test_clusters_match_brute_force_on_random_rides(spark, resolution):
    rng = random.Random(5)

    def sample_offset():
        return rng.randrange(int(1300 / resolution)) * resolution

    rides = [
        shifted(
            row_id, sample_offset(), sample_offset(), vendor_id=rng.choice([1, 2, None])
        )
        for row_id in range(900)
    ]
    expected = brute_force_clusters(rides)
    assert 50 < len({cluster_id for _, cluster_id, _ in expected}) < 300
    assert_same_rows(near_duplicate_clusters(make_df(spark, rides)), expected)


def test_tolerance_boundary_has_microsecond_precision_in_every_direction(spark):
    offsets = [
        (dx, dy)
        for dx in (0, 60, 60.000001)
        for dy in (-60.000001, -60, 0, 60, 60.000001)
        if dx or dy
    ]
    rides = []
    for vendor, (dx, dy) in enumerate(offsets):
        rides += [shifted(2 * vendor, 570.5, 30.5, vendor_id=vendor)]
        rides += [shifted(2 * vendor + 1, 570.5 + dx, 30.5 + dy, vendor_id=vendor)]
    assert len(brute_force_clusters(rides)) == 10
    assert_same_rows(
        near_duplicate_clusters(make_df(spark, rides)), brute_force_clusters(rides)
    )


def test_transitive_matches_across_days_form_one_cluster(spark):
    row_ids = random.Random(6).sample(range(10_000), 5000)
    rides = [
        shifted(row_id, index * 59, index * 59) for index, row_id in enumerate(row_ids)
    ]
    assert_same_rows(
        near_duplicate_clusters(make_df(spark, rides)),
        [(row_id, min(row_ids), 5000) for row_id in row_ids],
    )
