"""Test source mixing against iteratively redistributed targets, and document order against the schedules."""

import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from meterlake.llm import mixing, queries
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_documents


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_redistributed_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            [5, 2, 1] * len(sizes),
        )
    )
    capped = {}
    while True:
        remaining_budget, uncapped_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(result, rows):
    assert_same_rows(
        [(row.doc_id, row.size, row.source) for row in result],
        [(i, count_words(t), s) for i, t, s in rows],
    )
    by_source = defaultdict(list)
    for row in result:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = {row.taken / row.size for row in source_rows if row.size}
        assert (
            epochs <= {0, 1, 2, 3}
            and max(epochs, default=0) - min(epochs, default=0) <= 1
        )


def test_sample_documents_meet_targets_without_python_udfs(spark, sample_dir, capsys):
    sample_table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    result = queries.source_mixing(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    assert_meets_targets(
        result.collect(), [tuple(row.values()) for row in sample_table.to_pylist()]
    )
    result.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_handles_edge_cases_source_skew_and_cascading_caps(spark, tmp_path, many_tasks):
    rng = random.Random(4)
    sources = (
        ["B"] * 300
        + ["a"] * 2
        + ["é"] * 14
        + ["😀"] * 40
        + ["�"] * 9
        + [""] * 30
        + [None] * 5
    )
    rows = [(i, "w " * rng.randint(1, 300), source) for i, source in enumerate(sources)]
    rows += [(*row, "B") for row in make_edge_case_documents()] + [
        (8000, None, "no words")
    ]
    results = []
    for partitions in (1, 7):
        documents(spark, rows).repartition(partitions).write.parquet(
            f"{tmp_path}/{partitions}/documents.parquet"
        )
        results.append(
            queries.source_mixing(spark, f"{tmp_path}/{partitions}").collect()
        )
    assert_meets_targets(results[0], rows)
    assert_same_rows(*results)


def test_sampling_rate_follows_source_schedule(spark):
    rows = [
        (i, f"word {i}", ("rising", "paused", "flat", "unlisted")[i % 4])
        for i in range(1600)
    ]
    schedule_rows = [
        ("rising", [0.0, 2.0]),
        ("paused", [3.0, 0.0, 0.0, 3.0]),
        ("flat", [2.0]),
    ]
    docs = documents(spark, rows)
    schedules = spark.createDataFrame(
        schedule_rows, "source string, schedule array<double>"
    )
    sizes = mixing.document_sizes(docs)
    mixed_docs = mixing.apply_mix_plan(
        docs,
        mixing.plan_mix(sizes, mixing.compute_source_targets(sizes, schedules)),
        "at",
    )
    assert mixed_docs.columns == [*docs.columns, "at"]

    mixed_rows = collect_rows(mixed_docs.select("at", "source", "doc_id"))
    assert [position for position, _, _ in mixed_rows] == sorted(
        position for position, _, _ in mixed_rows
    )
    for cutoff, paused_count in [(1 / 6, 150), (0.4, 200), (0.6, 200), (1.0, 400)]:
        expected = {
            "rising": 400 * cutoff**2,
            "paused": paused_count,
            "flat": 800 * cutoff,
        }
        assert Counter(
            source for position, source, _ in mixed_rows if position <= cutoff
        ) == pytest.approx(expected, abs=1)
    flat_doc_ids = [doc_id for _, source, doc_id in mixed_rows if source == "flat"]
    assert len(set(flat_doc_ids[:400])) == 400


def test_each_epoch_reads_entire_source_in_different_order(spark):
    docs = documents(spark, [(i, f"word {i}", "web") for i in range(60)])
    sizes = mixing.document_sizes(docs)
    plan = mixing.plan_mix(
        sizes,
        mixing.compute_source_targets(
            sizes, mixing.assign_rotating_schedules(sizes), budget=3
        ),
    )
    doc_ids = [row.doc_id for row in mixing.apply_mix_plan(docs, plan).collect()]
    epochs = {
        tuple(doc_ids[start : start + 60]) for start in range(0, len(doc_ids), 60)
    }
    assert len(epochs) == 3 and all(
        sorted(epoch) == list(range(60)) for epoch in epochs
    )


def test_plan_merges_sources_into_contiguous_stream(spark, many_tasks):
    docs = documents(
        spark, [(i, "w " * (i % 9), ("a", "b", "b", None)[i % 4]) for i in range(200)]
    )
    plan = mixing.plan_rotating_mix(docs)
    starts, offset = defaultdict(list), 0
    for row in mixing.apply_mix_plan(docs, plan).collect():
        starts[row.doc_id].append(offset)
        offset += count_words(row.text)
    assert {row.key.doc_id: row.starts for row in plan.collect()} == {
        doc_id: starts[doc_id] for doc_id in range(200)
    }


def test_rejects_negative_weight(spark):
    sizes = mixing.document_sizes(documents(spark, [(1, "a", "web")]))
    with pytest.raises(Exception, match="not negative"):
        mixing.compute_source_targets(
            sizes, mixing.assign_rotating_schedules(sizes, [(1.0, -1.0)])
        )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert mixing.apply_mix_plan(docs, mixing.plan_rotating_mix(docs)).isEmpty()
