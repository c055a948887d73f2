"""Test SimHash against bit-by-bit reference fingerprints and a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from meterlake.llm import queries
from meterlake.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    shard_positions,
    cluster_by_simhash,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    compute_component_minimums,
    make_edge_case_documents,
    generate_text,
    table,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bits = zip(
        *(
            f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
            for shingle in shingles
        )
    )
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(shingles)] for column in bits), 2
    )


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def brute_force_dedup(rows):
    ids = [row[0] for row in rows]
    fingerprints = [fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            compute_component_minimums(ids, find_near_duplicate_pairs(fingerprints)),
        )
    )


def make_near_duplicate_docs():
    words = generate_text("original", 600).split()
    variants = [
        (i, " ".join(words[: 9 * i] + ["CHANGED"] + words[9 * i + 1 :]))
        for i in range(30)
    ]
    return (
        variants
        + [(100 + i, generate_text(i, 50)) for i in range(20)]
        + [(None, " ".join(words).upper())]
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    result = queries.simhash_near_dedup(spark, sample_dir)
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert_same_rows(result, brute_force_dedup(rows))


def test_handles_edge_cases_and_large_duplicate_cluster(spark, many_tasks):
    rows = (
        make_edge_case_documents()
        + make_near_duplicate_docs()
        + [(1000 + i, "the same two") for i in range(300)]
    )
    assert_same_rows(
        cluster_by_simhash(documents(spark, rows), part_rows=3), brute_force_dedup(rows)
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = documents(
        spark,
        make_edge_case_documents()
        + [(7, "A b c d"), (3, "a  B c d"), (None, "a b c d")],
    )
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    expected = [
        (doc_id, "the caller's own")
        for doc_id in (9000, 9003, 9004, 9005, 9005, None, -1, 3)
    ]
    assert_same_rows(deduped_docs.select("doc_id", "key"), expected)


def test_partial_dedup_runs_before_single_text_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(1, "the same row")] * 500 + [
        (i, generate_text(i, 30)) for i in range(2, 9)
    ]
    deduped_docs = drop_near_duplicates(documents(spark, rows).select("doc_id", "text"))
    plan = deduped_docs._jdf.queryExecution().executedPlan().toString()
    text_branch = plan[: plan.index("LocalTableScan")]
    assert re.findall(r"Exchange|Partial", text_branch) == ["Exchange", "Partial"]
    assert_same_rows(deduped_docs, set(rows))


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_edges_yield_same_components_as_brute_force(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(20):
        value = rng.getrandbits(64)
        for _ in range(15):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
            )
            fingerprints.add(value)
    fingerprints = sorted(fingerprints)
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    edges = collect_rows(
        build_fingerprint_edges(
            table(spark, zip(signed), node=pa.int64()), distance, part_rows=4
        )
    )
    components = compute_component_minimums(
        fingerprints, [(signed.index(a), signed.index(b)) for a, b in edges]
    )
    assert components == compute_component_minimums(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("matches", range(1, 9))
def test_matching_bytes_always_cover_a_shard_plus_one_byte(matches):
    shards = [set(positions) for positions in shard_positions(matches)]
    assert all(
        any(shard < set(matching_bytes) for shard in shards)
        for matching_bytes in combinations(range(8), matches)
    )


def test_empty_input(spark):
    assert cluster_by_simhash(documents(spark, [])).isEmpty()
