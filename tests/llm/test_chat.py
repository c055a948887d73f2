"""Test conversation snapshot deduplication against a brute-force pairwise comparison. The turns here are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.llm import queries
from meterlake.llm.chat import ChatTemplate, format_conversations
from tests.compare import assert_same_rows
from tests.llm.corpus import table, with_clashing_columns


def turns(spark, rows):
    column_types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return with_clashing_columns(table(spark, rows, **column_types))


def brute_force_dedup(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        conversations[conv_id].append(f"<|im_start|>{role}\n{text}<|im_end|>\n")
    for conv_id, messages in conversations.items():
        duplicate_ids = [
            other_id for other_id, other in conversations.items() if other == messages
        ]
        if conv_id == min(duplicate_ids) and not any(
            other[: len(messages)] == messages != other
            for other in conversations.values()
        ):
            yield conv_id, len(messages), len(duplicate_ids), "".join(messages)


def reassemble_conversations(result_df):
    parts_by_conv_id = defaultdict(list)
    for row in sorted(result_df.collect()):
        parts_by_conv_id[row.conv_id].append(row)
    for conv_id, parts in parts_by_conv_id.items():
        assert [row.part for row in parts] == list(range(len(parts)))
        yield conv_id, sum(row.n_turns for row in parts), parts[0].copies, "".join(
            row.text for row in parts
        )


def test_sample_conversations_match_brute_force(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    ]
    assert_same_rows(
        reassemble_conversations(queries.chat_formatting(spark, sample_dir)),
        brute_force_dedup(rows),
    )


@pytest.mark.parametrize("turns_per_part", [3, 4096])
def test_handles_snapshots_branches_and_duplicates_with_any_turn_numbering(
    spark, many_tasks, turns_per_part
):
    rng, rows = random.Random(5), []
    for conv_id in range(150):
        turn_numbers = sorted(rng.sample(range(-2, 12), rng.randint(1, 7)))
        rows += [
            (conv_id, turn, role, rng.choice("aab"))
            for turn, role in zip(turn_numbers, ["user", "assistant"] * 4)
        ]
    rng.shuffle(rows)
    expected = list(brute_force_dedup(rows))
    assert 10 < len(expected) < 75 and any(copies > 1 for _, _, copies, _ in expected)
    result_df = format_conversations(turns(spark, rows), turns_per_part=turns_per_part)
    assert_same_rows(reassemble_conversations(result_df), expected)


def test_formats_edge_case_rows_and_marks_training_spans(spark):
    long_answer = "😀" * 200_000
    rows = [(1, 0, "user", "é?")] * 2 + [
        (1, 1, "bot", long_answer),
        (1, None, None, None),
        (1, 2, "bot", ""),
    ]
    rows += [
        (2, 7, None, ""),
        (None, 0, "user", "lost"),
        (3, 0, "a", "bc"),
        (4, 0, "ab", "c"),
    ]
    rows += [(5, 0, "x", "1"), (5, 0, "x", "2"), (6, 4, "x", "2"), (6, 4, "x", "1")]
    formatted_df = format_conversations(
        turns(spark, rows), ChatTemplate("[", "]", ";", "bot")
    )
    result = {row.conv_id: row for row in formatted_df.collect()}

    assert {conv_id: row.copies for conv_id, row in result.items()} == {
        1: 1,
        3: 1,
        4: 1,
        5: 2,
    }
    assert result[1].text == f"[unknown];[user]é?;[bot]{long_answer};[bot];"
    assert [result[1].text[start:end] for start, end in result[1].trained_spans] == [
        f"{long_answer};",
        ";",
    ]


@pytest.mark.parametrize("number", [7, None])
def test_splits_turns_with_same_turn_number_into_parts(spark, many_tasks, number):
    rows = [
        (conv_id, number, "user", f"say {index}")
        for conv_id in (1, 2)
        for index in range(95)
    ]
    turns_df = turns(spark, rows + [(3, number, "user", "again")] * 100)
    parts_df = format_conversations(turns_df, turns_per_part=10).cache()
    expected = [(1, part, 10, 2) for part in range(9)] + [(1, 9, 5, 2), (3, 0, 1, 1)]
    assert_same_rows(parts_df.select("conv_id", "part", "n_turns", "copies"), expected)
    assert_same_rows(
        reassemble_conversations(parts_df),
        reassemble_conversations(format_conversations(turns_df)),
    )


def test_sparse_turn_numbers_stay_in_one_part(spark):
    rows = [
        (1, -(2**63), "user", "a"),
        (1, 1_700_000_000, "assistant", "b"),
        (1, 2**63 - 1, "user", "c"),
    ]
    assert_same_rows(
        format_conversations(turns(spark, rows)).select("part", "n_turns"), [(0, 3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(turns(spark, [])).isEmpty()
