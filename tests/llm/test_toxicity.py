"""Toxicity classifier accuracy on held-out data. The insults are made up for the tests."""

import random
import zlib

import pyarrow as pa
import pytest

from meterlake.llm import queries
from meterlake.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from meterlake.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_clashing_columns,
)

INSULTS = "grumpf blorch snivvet wazzock".split()


def generate_toxic_text(seed):
    return " ".join(
        f"{generate_text((seed, part), 30)} {random.Random(3 * seed + part).choice(INSULTS)}"
        for part in range(3)
    )


def labels(spark, rows):
    return with_clashing_columns(
        table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 90) if doc_id % 5 else generate_toxic_text(doc_id),
        )
        for doc_id in range(400)
    ] + make_edge_case_documents()
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 0),
        (3, 7),
        (9000, 0),
        (9005, 0),
        (-1, 0),
        (12345, 1),
    ]
    return fit_toxicity_model(
        documents(spark, rows), labels(spark, label_rows + edge_case_labels)
    )


def test_held_out_accuracy_on_sample_data(spark, tables_dir):
    data_dir = str(tables_dir / "sf0.1")
    result = queries.toxicity_scores(spark, data_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    rows = result.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    toxic_predictions, clean_predictions = (
        [row.predicted for row in rows if row.held_out and row.toxic == label]
        for label in (1, 0)
    )
    assert (
        sum(toxic_predictions) / len(toxic_predictions) >= 0.9
        and sum(clean_predictions) / len(clean_predictions) <= 0.01
    )


def test_edge_cases_are_not_toxic_and_trailing_insults_are_detected(spark, model):
    clean_rows = make_edge_case_documents() + [(1, generate_text("unseen", 200))]
    toxic_rows = [
        (2, generate_toxic_text(999).upper()),
        (3, f"{generate_text('calm', 3_000)} {' '.join(INSULTS)}!"),
    ]
    docs = documents(spark, clean_rows + toxic_rows)

    scored_rows = score_toxicity(docs, model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len(scored_rows) == len(clean_rows + toxic_rows) and {
        row.doc_id for row in scored_rows if row.predicted
    } == {2, 3}
    assert drop_toxic(docs, model).columns == docs.columns
    assert_same_rows(drop_toxic(docs, model).select("doc_id", "text"), clean_rows)
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "marks, predicted", [([], {0}), ([(1, 0)], {0}), ([(1, 1)], {1})]
)
def test_predictions_are_constant_with_fewer_than_two_classes(spark, marks, predicted):
    docs = documents(spark, [(1, "one text"), (2, None)])
    scored_df = score_toxicity(docs, fit_toxicity_model(docs, labels(spark, marks)))
    assert {row.predicted for row in scored_df.collect()} == predicted


def test_scores_are_valid_when_training_texts_share_no_words(spark):
    docs = documents(spark, [(1, None), (2, "alone")])
    scored_df = score_toxicity(
        docs, fit_toxicity_model(docs, labels(spark, [(1, 0), (2, 1)]))
    )
    assert all(0 <= score <= 1 for _, score, _ in collect_rows(scored_df))
