"""Token store tests against the reference tokenizer, and Re-Pair compression round trips."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlake.llm import queries
from meterlake.llm.repair import Grammar, compress
from meterlake.llm.token_store import TokenStore, stored_order, resolve_tokenizer_path
from meterlake.llm.tokenizing import Encoder, supports_wordwise_encoding
from meterlake.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text

EDGE_CASE_FRAGMENTS = [
    *"aAzZ09 \t\n\r\x0b\x0c\x1c\x85  .,!?;:')(\"#$%&*<|>-_éÉßİΣς́̌J漢😀\0",
    *("'s", "'LL", "the", "The", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"),
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_token_output_matches_tokenizer_on_sample_documents(spark, sample_dir, ids_of):
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    ids_per_doc = [ids_of(row["text"]) for row in rows]
    expected = [
        (row["doc_id"], start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for row, token_ids, start in zip(
            rows, ids_per_doc, accumulate(map(len, ids_per_doc), initial=0)
        )
    ]
    assert_same_rows(queries.token_output(spark, sample_dir), expected)


def test_sharded_store_handles_edge_cases_and_random_access(
    spark, tmp_path, tokenizer_path, ids_of
):
    rows = make_edge_case_documents() + [
        (doc_id, generate_text(doc_id, 150)) for doc_id in range(60, 0, -1)
    ]
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, rows), tokenizer_path, 2, shard_bytes=2_000)
    actual = store.documents(with_ids=True).orderBy("start").collect()

    assert store.index().count() > 15
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    assert_same_rows(
        [(row.doc_id, row.ids) for row in actual],
        [(doc_id, ids_of(text)) for doc_id, text in rows],
    )
    token_stream = [token for row in actual for token in row.ids]
    for start, end in [
        (0, 1),
        (50_000, 50_300),
        (len(token_stream) - 5_000, len(token_stream) + 9),
        (7, 7),
    ]:
        assert (
            sum(
                (ids for _, ids in sorted(collect_rows(store.ids_between(start, end)))),
                [],
            )
            == token_stream[start:end]
        )


def test_write_can_preserve_stored_order(spark, tmp_path, tokenizer_path, many_tasks):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 5 * doc_id)) for doc_id in range(50)]
    )
    sorted_df = materialize(docs.orderBy("doc_id", ascending=False), "documents")
    store = TokenStore(spark, str(tmp_path / "store")).write(
        sorted_df, tokenizer_path, 2, order=stored_order()
    )
    assert [row.doc_id for row in store.documents().orderBy("start").collect()] == list(
        range(49, -1, -1)
    )


def test_empty_input_produces_empty_store(spark, tmp_path, tokenizer_path):
    store = TokenStore(spark, str(tmp_path / "store")).write(
        documents(spark, []), tokenizer_path, 2
    )
    assert store.documents().isEmpty() and store.ids_between(0, 5).isEmpty()


@pytest.mark.parametrize(
    "name, word_by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_cached_word_encoding_matches_full_text_encoding(
    name, word_by_word, monkeypatch
):
    monkeypatch.setattr("meterlake.llm.tokenizing.REMEMBERED_WORDS", 3_000)
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    rng = random.Random(0)
    assert supports_wordwise_encoding(tokenizer_json) == word_by_word
    encoder = Encoder(tokenizer_json, word_by_word)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for max_fragments in (0, 3, 6, 12, 12, 12):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))
            for _ in range(3_000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.integers(0, 40),
    st.sampled_from([4, 100_000]),
    st.data(),
)
def test_grammar_round_trips_ids_and_extracts_any_range(
    phrase, repeats, num_terminals, data
):
    ids = np.array(phrase * repeats + phrase[::-1], np.uint32) + (num_terminals - 4)
    grammar = Grammar.from_fields(compress(ids, num_terminals).to_fields())
    start = data.draw(st.integers(0, len(ids)))
    count = data.draw(st.integers(0, len(ids) - start))
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.extract(start, count).tolist() == ids[start : start + count].tolist()


def test_nested_rules_compress_repeated_sequence_to_few_symbols():
    grammar = compress(
        np.tile(np.random.default_rng(0).permutation(100), 64), terminals=100
    )
    assert len(grammar.sequence) <= 64 and grammar.lengths.max() >= 100
