"""Test the language classifier with held-out accuracy and gradient checks. The two toy languages are synthetic."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from meterlake.llm import queries
from meterlake.llm.language_id import (
    WINDOW_BYTES,
    fit_language_model,
    compute_gradients,
    identify_languages,
)
from meterlake.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text

SYLLABLES_BY_LANGUAGE = {
    "northern": "skj øy fj ån kv".split(),
    "southern": "lla ñi que zo ue".split(),
}
TRAINING_DOCS = [
    (i, generate_text(i, 40, SYLLABLES_BY_LANGUAGE[lang]), None, lang)
    for i, lang in enumerate([*SYLLABLES_BY_LANGUAGE] * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (100, None, None, "northern"),
        (101, "123", None, "digits"),
        (102, "no language"),
    ]
    return fit_language_model(documents(spark, TRAINING_DOCS + invalid_rows), steps=60)


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    result = queries.language_identification(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "boolean",
        "string",
        "double",
    ]
    rows = result.join(
        read_table(spark, sample_dir, "documents").select("doc_id", "lang"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_prediction_uses_full_text_and_handles_edge_cases(spark, model):
    mostly_southern = f"{generate_text(1, 2_000, SYLLABLES_BY_LANGUAGE['northern'])} {generate_text(2, 20_000, SYLLABLES_BY_LANGUAGE['southern'])}"
    rows = make_edge_case_documents() + [
        (1, mostly_southern, None, "northern"),
        (2, "skjøy"),
        (3, "12 + 3 = 😀"),
    ]
    result = identify_languages(documents(spark, rows), model).collect()
    predictions = {row.doc_id: row.lang_pred for row in result}

    assert len(result) == len(rows) and model.languages == tuple(SYLLABLES_BY_LANGUAGE)
    assert [predictions[doc_id] for doc_id in (1, 2, 3, 9000, 9001, 9002)] == [
        "southern",
        "northern",
    ] + ["und"] * 4
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in result
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_model_is_independent_of_row_order(spark, model):
    refitted_model = fit_language_model(
        documents(spark, TRAINING_DOCS[::-1]).repartition(5), steps=60
    )
    assert np.array_equal(refitted_model.filters, model.filters)


def test_small_sample_includes_rare_language(spark):
    rows = [(i, "text", None, "rare" if i < 5 else "common") for i in range(3_000)]
    assert fit_language_model(
        documents(spark, rows), sample_docs=20, steps=1
    ).languages == ("common", "rare")


@pytest.mark.parametrize(
    "lang, expected", [(None, (1, "und", 0.0)), ("only", (1, "only", 1.0))]
)
def test_handles_zero_or_one_training_language(spark, lang, expected):
    docs = documents(spark, [(1, "some text", None, lang)])
    assert_same_rows(identify_languages(docs, fit_language_model(docs)), [expected])


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    windows = rng.integers(256, size=(4, WINDOW_BYTES), dtype=np.uint8)
    labels = np.array([0, 1, 1, 0])
    float64_model = replace(model, embedding=model.embedding.astype(np.float64))

    def compute_loss(**overrides):
        perturbed_model = replace(float64_model, **overrides)
        return -perturbed_model.classify(perturbed_model.convolve(windows)[1].max(0))[
            1
        ][np.arange(4), labels].mean()

    for name, gradient in compute_gradients(float64_model, windows, labels).items():
        step = 1e-7 * gradient
        weights = getattr(float64_model, name).astype(np.float64)
        loss_delta = compute_loss(**{name: weights + step}) - compute_loss(
            **{name: weights - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-3)
