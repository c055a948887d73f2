"""Test each corpus pipeline stage against known cases. The toxic text and benchmark data are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from meterlake.llm.token_store import TokenStore
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.llm.test_decontamination import benchmark, surround_with_text
from tests.llm.test_toxicity import generate_toxic_text, labels

BENCHMARK_ITEM = generate_text("benchmark item", 30)
CLEAN_DOCS = [
    (index, generate_text(index, 100), "abc"[index % 3]) for index in range(150)
]
TOXIC_DOCS = [(200 + index, generate_toxic_text(index), "a") for index in range(50)]
DUPLICATE_DOCS = [(300, CLEAN_DOCS[0][1], "b"), (301, CLEAN_DOCS[1][1].upper(), None)]
CONTAMINATED_DOCS = [(400, surround_with_text(1, BENCHMARK_ITEM), "a")]


def write_input_tables(spark, data_dir, rows, label_rows, benchmark_rows):
    tables = {
        "documents": documents(spark, rows),
        "labels": labels(spark, label_rows),
        "benchmark": benchmark(spark, benchmark_rows),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each stage."""
    rows = (
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + make_edge_case_documents()
    )
    label_rows = [(row[0], 0) for row in CLEAN_DOCS[:120]] + [
        (row[0], 1) for row in TOXIC_DOCS[:40]
    ]
    data_dir = write_input_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        rows,
        label_rows,
        [(1, BENCHMARK_ITEM)],
    )
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    return stage_dfs


def test_each_filter_removes_only_expected_documents(outputs):
    id_counts = [
        Counter(doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id")))
        for docs_df in outputs[:4]
    ]
    assert id_counts[0] - id_counts[1] == Counter(row[0] for row in TOXIC_DOCS)
    assert id_counts[1] - id_counts[2] == Counter([300, 301, 9001, 9002, 9005, None])
    assert id_counts[2] - id_counts[3] == Counter([400])
    assert all(docs_df.dtypes == outputs[0].dtypes for docs_df in outputs[:-1])


def test_tokenization_preserves_mix_order_and_upsampled_rows(outputs):
    file_ordered_df = outputs[-2].orderBy("_metadata.file_name", "_metadata.row_index")
    mixed_ids = collect_rows(file_ordered_df.select("doc_id"))
    assert max(Counter(mixed_ids).values()) == 3 and mixed_ids != sorted(
        mixed_ids, key=str
    )
    assert collect_rows(outputs[-1].orderBy("start").select("doc_id")) == mixed_ids


def test_full_run_matches_stage_by_stage_output(spark, outputs):
    data_dir = outputs[0].inputFiles()[0].partition("/documents.parquet")[0]
    assert_same_rows(corpus_pipeline.run(spark, data_dir), collect_rows(outputs[-1]))


def test_empty_input_produces_empty_token_store(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark,
        write_input_tables(spark, tmp_path, [], [], []),
        output=str(tmp_path / "tokens"),
    )
    assert_same_rows(result_df, [])
    assert TokenStore(spark, str(tmp_path / "tokens")).index().isEmpty()
