"""Test forest-based embedding deduplication against a brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from meterlake.llm import queries
from meterlake.llm.embedding_dedup import ForestConfig, cluster_embeddings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import compute_component_minimums, table, with_clashing_columns


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        table(
            spark,
            rows,
            vec_id=pa.int64(),
            embedding=pa.list_(pa.float64()),
            label=pa.int32(),
        )
    )


def brute_force_dedup(rows):
    def normalize(vector, label):
        is_valid = (
            label is not None
            and vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    ids = [row[0] for row in rows]
    vectors = [normalize(*row[1:]) for row in rows]
    valid_indices = [i for i, vector in enumerate(vectors) if vector is not None]
    candidate_pairs = (
        (a, b)
        for a in valid_indices
        for b in valid_indices
        if a < b and rows[a][2] == rows[b][2]
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if len(vectors[a]) == len(vectors[b]) and vectors[a] @ vectors[b] >= 0.93
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    components = compute_component_minimums(ids, edges)
    return [
        (vec_id, degree, min_id, vec_id is not None and vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, degrees, components)
    ]


def make_vector_with_similarity(rng, vector, cosine):
    vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    result = queries.embedding_near_dedup(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_same_rows(result, brute_force_dedup(rows))


def test_handles_edge_cases_transitive_matches_and_multi_tile_cluster(
    spark, many_tasks
):
    rng = np.random.default_rng(1)
    centre = rng.standard_normal(16)
    rows = [
        (i, make_vector_with_similarity(rng, centre, 0.995).tolist(), 1)
        for i in range(90)
    ]
    rows += [
        (100 + step, [math.cos(0.25 * step), math.sin(0.25 * step)], 1)
        for step in range(6)
    ]
    rows += [
        rows[5],
        (None, rows[5][1], 1),
        (200, rows[5][1], 2),
        (201, rows[5][1], None),
        (202, rows[5][1], None),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows += [(300 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(400, [1e200, 0.0], 1), (None, [0.0, -1.0], 1), (None, None, None)]
    assert_same_rows(
        cluster_embeddings(make_embeddings_df(spark, rows), ForestConfig(leaf_rows=16)),
        brute_force_dedup(rows),
    )


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng, rows = np.random.default_rng(2), []
    for pair in range(1500):
        vector = rng.standard_normal(32)
        neighbour = make_vector_with_similarity(
            rng, vector, 0.9301 if pair < 1000 else 0.9299
        )
        rows += [(2 * pair, vector.tolist(), 0), (2 * pair + 1, neighbour.tolist(), 0)]
    degrees = dict(
        collect_rows(
            cluster_embeddings(
                make_embeddings_df(spark, rows), ForestConfig(leaf_rows=32)
            ).select("vec_id", "n_links")
        )
    )
    assert sum(degrees[vec_id] == 1 for vec_id in range(2000)) / 2000 >= 0.99
    assert not any(degrees[vec_id] for vec_id in range(2000, 3000))


def test_forest_scales_with_row_count_to_maintain_recall():
    rng = np.random.default_rng(3)
    forest = ForestConfig()
    row_count = 10**9
    anchors = [
        make_vector_with_similarity(rng, rng.standard_normal(64), 1.0)
        for _ in range(300)
    ]
    neighbours = [make_vector_with_similarity(rng, vector, 0.93) for vector in anchors]
    leaf_assignments = [
        set(zip(*forest.leaves(np.array(vectors), row_count)))
        for vectors in (anchors, neighbours)
    ]
    assert forest.shape(row_count)[0] > forest.min_trees
    assert (
        len({row for row, _ in leaf_assignments[0] & leaf_assignments[1]}) / 300 >= 0.99
    )


def test_multi_pass_result_matches_single_pass(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(4).tolist(), i % 2) for i in range(300)]
    single_pass, multi_pass = (
        collect_rows(
            cluster_embeddings(
                make_embeddings_df(spark, rows),
                ForestConfig(leaf_rows=64, leaves_per_pass=leaves),
            )
        )
        for leaves in (1_000, 2)
    )
    assert any(n_links for _, n_links, _, _ in single_pass)
    assert_same_rows(multi_pass, single_pass)


def test_empty_input(spark):
    assert cluster_embeddings(make_embeddings_df(spark, [])).isEmpty()
