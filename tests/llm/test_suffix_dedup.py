"""Test duplicate substring removal against a brute-force count of every sliding window."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from meterlake.llm import queries
from meterlake.llm.suffix_dedup import ShardingConfig, remove_duplicate_substrings
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text


def brute_force_dedup(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    window_hashes = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for row, text, doc_hashes in zip(rows, texts, window_hashes):
        duplicate_mask = bytearray(len(text))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        yield row[0], len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in brute_force_dedup(rows, 400)
    ]
    result = queries.suffix_array_dedup(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + ["string"]
    assert_same_rows(result, expected)


def test_handles_edge_cases_and_duplicates_at_length_threshold(spark):
    passage = generate_text("a", 99)[:400]
    short_passage = generate_text("b", 99)[:399]
    split_passage = generate_text("c", 200)[:600]
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        f"<{short_passage}>",
        f"[{short_passage}]",
        split_passage,
        split_passage[:300],
        split_passage[300:],
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "z" * 5000,
        "é" * 201,
        "abc" * 700 + generate_text("d", 99),
        generate_text("e", 99) * 2,
    ]
    rows = list(enumerate(texts)) + make_edge_case_documents()
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        brute_force_dedup(rows, 400),
    )


def test_handles_adjacent_spans_one_byte_gaps_and_split_characters(spark):
    # Synthetic texts: in UTF-8, "é" and "ĩ" share their last byte, and "é" and "è" share their first.
    first, second, third = (generate_text(seed, 99)[:400] for seed in "fgh")
    rows = list(
        enumerate(
            [
                first,
                second,
                first + second,
                f"{second}|{first}",
                f"<é{third}é>",
                f"[ĩ{third}è]",
            ]
        )
    )
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        brute_force_dedup(rows, 400),
    )


def test_passage_repeated_in_many_contexts_is_split_and_sorted_on_disk(
    spark, many_tasks
):
    passage = generate_text("everywhere", 20)
    rows = [
        (i, f"{generate_text(i, 12)} {passage[i % 7 :]} {generate_text(-i - 1, 12)}")
        for i in range(120)
    ]
    low_memory_config = ShardingConfig(
        shard_bytes=4_000, memory_bytes=1 << 16, crowded_segments=5
    )
    assert_same_rows(
        remove_duplicate_substrings(
            documents(spark, rows + rows[:3]), 60, low_memory_config
        ),
        brute_force_dedup(rows + rows[:3], 60),
    )


def test_removes_multi_megabyte_duplicate_across_documents(spark):
    shared_text = random.Random(0).randbytes(1_500_000).hex()
    result = remove_duplicate_substrings(
        documents(spark, [(1, f"one {shared_text}!"), (2, f"{shared_text} two")])
    )
    spans = [[{"start": start, "end": start + len(shared_text)}] for start in (4, 0)]
    assert_same_rows(
        result.select("doc_id", "removed", "kept"),
        zip((1, 2), spans, (b"one !", b" two")),
    )


@pytest.mark.parametrize("length", [1, 13])
def test_short_windows_over_a_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [(i, "".join(rng.choices("ab", k=rng.randrange(90)))) for i in range(40)] + [
        (40, "aqb")
    ]
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows), length),
        brute_force_dedup(rows, length),
    )


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
