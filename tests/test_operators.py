"""Test the generic operators against brute-force results, with skewed keys, null keys and multiple partitions."""

import random
from collections import Counter, defaultdict
from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.operators import components, joins
from meterlake.operators.components import connected_components
from meterlake.operators.quantiles import (
    histogram,
    interpolated,
    nearest_rank,
    build_quantile_histogram,
    with_cumulative_counts,
    with_bucketed_cumulative_counts,
)
from meterlake.operators.ranking import with_running_total
from meterlake.sources.scratch import materialize
from tests.compare import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_without_losing_rows(
    spark, monkeypatch, configure, many_tasks, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(20_000).selectExpr(
        "id AS row_id", "IF(id % 2 = 1, id, NULL) AS key"
    )
    labels = {None: -1} | {key: key * 10 for key in range(1, 10_000)}
    lookup_df = materialize(
        spark.createDataFrame(labels.items(), "key long, label long"), "labels"
    )

    joined = (
        joins.join_lookup(df, lookup_df, ["key"], how)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    expected = [
        (*row, labels.get(row.key))
        for row in df.collect()
        if how == "left" or row.key in labels
    ]
    assert_same_rows([row[:3] for row in joined], expected)
    assert (
        max(Counter(row.task for row in joined if row.key is None).values())
        < 10_000 / 3
    )


def test_running_total_accumulates_across_partitions(spark, many_tasks):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, None, None, 1, 2, position]), position, rng.randint(-3, 3))
        for position in range(3000)
    ]
    totals, expected = Counter(), []
    for key, position, amount in rows:
        totals[key] += amount
        expected.append((key, position, amount, totals[key]))
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key long, place long, amount long"
    )
    assert_same_rows(
        with_running_total(df, "total", F.col("amount"), ["key"], ["place"]), expected
    )


@pytest.mark.parametrize("way", ["plain", "sliced", "around"])
def test_quantiles_are_exact(spark, way):
    rng = random.Random(2)
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 9) for _ in range(500)],
        "tied": [rng.choice([0.0, 0.0, 5.0]) for _ in range(100)],
        "close": [1 + rng.random() / 1e6 for _ in range(40)],
        None: [7.0],
    }
    df = spark.createDataFrame(
        [(key, x) for key, sample in groups.items() for x in sample],
        "key string, x double",
    )
    probabilities = [0, 0.25, 0.5, 0.99, 1]
    counts_df = histogram(df, ["key"], F.col("x"))
    cumulative_df = {
        "plain": with_cumulative_counts(counts_df, ["key"]),
        "sliced": with_bucketed_cumulative_counts(counts_df, ["key"]),
        "around": build_quantile_histogram(df, ["key"], F.col("x"), probabilities),
    }[way]
    assert_same_rows(
        cumulative_df.groupBy("key")
        .agg(*map(interpolated, probabilities), *map(nearest_rank, probabilities))
        .collect(),
        [
            (
                key,
                *np.quantile(sample, probabilities),
                *np.quantile(sample, probabilities, method="inverted_cdf"),
            )
            for key, sample in groups.items()
        ],
    )


@pytest.mark.parametrize("edges_per_task", [10_000, 150])
def test_connected_components_of_chains_stars_and_pairs(spark, edges_per_task):
    chain = random.Random(3).sample(range(2**61, 2**62), 600)
    edges = list(zip(chain, chain[1:]))
    edges += [(-1, leaf) for leaf in range(1000, 1300)]
    edges += [(node, node + 1) for node in range(0, 40, 2)] * 2 + [(77, 77)]
    expected = [
        set(chain),
        {-1, *range(1000, 1300)},
        {77},
        *({node, node + 1} for node in range(0, 40, 2)),
    ]

    members = defaultdict(list)
    edges_df = spark.createDataFrame(edges, "a long, b long")
    for node, component in connected_components(edges_df, edges_per_task).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in members.items())


def test_edge_contraction_is_parallelized_for_small_graphs(
    spark, monkeypatch, tmp_path
):
    original_contract = components._contract

    def contract_and_record_size(batches):
        batches = list(batches)
        (tmp_path / uuid4().hex).write_text(str(sum(map(len, batches))))
        yield from original_contract(iter(batches))

    monkeypatch.setattr(components, "_contract", contract_and_record_size)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    chain_df = spark.range(2_000).select(
        F.col("id").alias("a"), (F.col("id") + 1).alias("b")
    )
    assert [
        row["count"]
        for row in connected_components(chain_df).groupBy("component").count().collect()
    ] == [2_001]
    assert max(int(path.read_text()) for path in tmp_path.iterdir()) < 1_000
