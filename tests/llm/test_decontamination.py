"""Retrieval against planted leaks, a search of all pairs and NumPy's SVD. The benchmark is made up for the tests."""

import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.llm import decontamination, latent_index, queries
from meterlake.llm.arrays import as_packed_texts
from meterlake.llm.decontamination import (
    RetrievalConfig,
    common_subsequence_weight,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from meterlake.llm.latent_index import (
    TermSpace,
    split_passages,
    compute_idf,
    randomised_svd,
)
from meterlake.llm.words import hash_words
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_clashing_columns,
)


def benchmark(spark, rows):
    return with_clashing_columns(
        table(spark, rows, item_id=pa.int64(), text=pa.string(), answer=pa.string())
    )


def surround_with_text(seed, passage):
    return f"{generate_text((seed, 'before'), 30 + seed % 50)}. {passage} {generate_text((seed, 'after'), 40)}"


def replace_every_nth_word(text, n):
    return " ".join(
        "otherwise" if i % n == 1 else word for i, word in enumerate(text.split())
    )


def test_sample_documents_match_brute_force_search(spark, sample_dir):
    def read_normalized(name):
        rows = pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        return [
            (
                next(iter(row.values())),
                " ".join(re.findall(r"[^\W_]+", row["text"].lower())),
            )
            for row in rows
        ]

    items = [text for _, text in read_normalized("benchmark")]
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalized("documents")
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(
        queries.benchmark_decontamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_recall_when_item_count_far_exceeds_rank(spark):
    items = [(i, generate_text(("item", i), 15 + i % 60)) for i in range(400)]
    rows = [
        (
            i,
            surround_with_text(
                i, text.upper() if i % 2 else replace_every_nth_word(text, 6)
            ),
        )
        for i, text in items
    ]
    rows += [(1000 + i, generate_text(i, 300)) for i in range(200)]
    leaks = find_leaks(
        documents(spark, rows),
        benchmark(spark, items).drop("answer"),
        RetrievalConfig(rank=128),
    )
    matches = set(collect_rows(leaks.select("key.doc_id", "item_id")))
    assert {(i, i) for i in range(1, 400, 2)} <= matches <= {(i, i) for i in range(400)}
    assert len(matches) / 400 >= 0.97


def test_handles_answers_word_order_and_edge_cases_across_two_blocks(spark):
    question = generate_text("question", 30, ["xa", "yo", "zu", "wi", "vo", "qe"])
    answer = "forty two exactly"
    long_item = generate_text("long item", 400)
    shuffled = random.Random(0).sample(question.split(), 30)
    items = [
        (1, question, answer),
        (1, question, answer),
        (None, long_item),
        (3, None),
        (4, ""),
        (5, "the of and"),
    ]
    rows = make_edge_case_documents() + [
        (
            1,
            surround_with_text(
                1, f"{replace_every_nth_word(question, 2)} It is: Forty-two, exactly!"
            ),
        ),
        (2, surround_with_text(2, replace_every_nth_word(question, 2))),
        (3, surround_with_text(3, " ".join([*shuffled, answer]))),
        (4, f"{generate_text('very long', 30_000)} {question}"),
        (4, "the same id, but clean"),
        (None, surround_with_text(5, " ".join(long_item.split()[200:280]))),
    ]
    docs = documents(spark, rows + rows[-1:])
    leaks = find_leaks(docs, benchmark(spark, items), RetrievalConfig(block_bytes=200))

    report = contamination_report(docs, leaks)
    assert report.count() == len(rows) + 1
    assert_same_rows(
        report.where("contaminated").select("doc_id", "item_id"),
        [(1, 1), (4, 1), *[(None, None)] * 2],
    )
    clean_docs = drop_contaminated(docs, leaks)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text"),
        [*make_edge_case_documents(), rows[-5], rows[-4], rows[-2]],
    )


def test_detects_partial_verbatim_quotes(spark):
    items = [(i, generate_text(("item", i), 30 + i)) for i in range(90)]

    def make_excerpt(i, words):
        return " ".join(
            [words[: len(words) // 2], words[len(words) // 2 :], words[i // 3 :][:16]][
                i % 3
            ]
        )

    rows = [
        (i, surround_with_text(i, make_excerpt(i, text.upper().split())))
        for i, text in items
    ]
    rows += [(1000 + i, generate_text(i, 300)) for i in range(100)]
    leaks = find_leaks(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(leaks.select("key.doc_id", "item_id"), [(i, i) for i, _ in items])


def test_verbatim_match_must_be_long_informative_and_within_one_document(spark):
    boilerplate = generate_text("stock phrase", 14)
    rare_words = generate_text("rare", 13, ["xa", "yo", "zu", "wi"]).split()
    items = [
        (
            i,
            f"{boilerplate} {generate_text(('item', i), 40)} {' '.join(rare_words)} {generate_text(i, 40)}",
        )
        for i in (1, 2)
    ]
    rows = [
        (1, " ".join(rare_words)),
        (2, " ".join(rare_words[:12])),
        (3, " ".join(rare_words[12:])),
    ]
    rows += [(i, surround_with_text(i, boilerplate)) for i in range(100, 300)]
    leaks = find_leaks(documents(spark, rows).coalesce(1), benchmark(spark, items))
    assert_same_rows(leaks.select("key.doc_id", "item_id"), [(1, 1), (1, 2)])


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, generate_text(1, 20))]), ([(1, generate_text(1, 20))], [])],
)
def test_empty_corpus_or_benchmark(spark, rows, items):
    docs = documents(spark, rows)
    assert drop_contaminated(
        docs, find_leaks(docs, benchmark(spark, items))
    ).count() == len(rows)


def test_distributed_svd_matches_dense_svd(spark, many_tasks):
    texts = [
        f"{generate_text(i % 5, 36)} {generate_text(('noise', i), 6)}"
        for i in range(150)
    ]
    passages = split_passages(hash_words(as_packed_texts(pa.array(texts))))
    space = TermSpace.around(passages, compute_idf(documents(spark, enumerate(texts))))
    texts_df = table(
        spark,
        [(text.encode(), 1.0) for text in texts],
        text=pa.binary(),
        emphasis=pa.float64(),
    )

    values, vectors = randomised_svd(texts_df.repartition(3), space, rank=5)
    _, dense_values, dense_vectors = np.linalg.svd(
        space.project(passages, space.weighted(np.eye(space.width)))
    )
    assert values == pytest.approx(dense_values[:5], rel=1e-3)
    assert np.linalg.svd(
        dense_vectors[:5] @ vectors, compute_uv=False
    ) == pytest.approx(1, abs=1e-3)


def test_latent_space_is_fitted_without_sampling_or_truncation(spark, monkeypatch):
    texts = [generate_text(i, 6) for i in range(2_100)] + [generate_text("long", 3_000)]
    item = generate_text("item", 20)
    fitted_texts = []

    def svd_spy(rows, space, rank):
        fitted_texts.extend(
            row.text.decode() for row in rows.where("emphasis > 0").collect()
        )
        return randomised_svd(rows, space, rank)

    monkeypatch.setattr(decontamination, "randomised_svd", svd_spy)
    find_leaks(documents(spark, enumerate(texts)), benchmark(spark, [(1, item)]))
    assert sorted(fitted_texts) == sorted([*texts, item])


def test_svd_keeps_all_term_pairs_beyond_in_memory_aggregation_limit(spark):
    rng = random.Random(0)
    topics = [[f"t{topic}w{word}" for word in range(40)] for topic in range(75)]
    texts = [
        " ".join(rng.sample(words + rng.choice(topics)[:8], 48))
        for words in topics + topics[:20]
    ]
    weights = np.array([rng.uniform(0.5, 2) for _ in texts])
    passages = split_passages(hash_words(as_packed_texts(pa.array(texts))))
    space = TermSpace.around(passages, compute_idf(documents(spark, enumerate(texts))))
    assert space.width**2 > 2 * latent_index._SUMMED_CELLS
    texts_df = table(
        spark,
        list(zip(map(str.encode, texts), weights)),
        text=pa.binary(),
        emphasis=pa.float64(),
    )

    values, _ = randomised_svd(texts_df.repartition(3), space, rank=len(texts))
    matrix = (
        space.project(passages, space.weighted(np.eye(space.width)))
        * np.sqrt(weights)[:, None]
    )
    assert values == pytest.approx(np.linalg.svd(matrix, compute_uv=False), rel=1e-3)


def test_common_subsequence_weight_matches_recursive_definition():
    rng = np.random.default_rng(0)
    for _ in range(100):
        query, weights = rng.integers(5, size=8), rng.random(8)
        text = rng.integers(6, size=rng.integers(12))

        @cache
        def lcs_weight(i, j):
            if not i or not j:
                return 0
            match_weight = lcs_weight(i - 1, j - 1) + weights[i - 1] * (
                query[i - 1] == text[j - 1]
            )
            return max(lcs_weight(i - 1, j), lcs_weight(i, j - 1), match_weight)

        assert common_subsequence_weight(query, weights, text) == pytest.approx(
            lcs_weight(len(query), len(text))
        )
