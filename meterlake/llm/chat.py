"""Format chat logs as training text, dropping conversations that are a prefix of a longer one.

A service that logs the full history with every request stores one snapshot of a conversation per turn. Each turn
gets a rolling hash of the conversation up to that point. A conversation whose final hash matches a non-final hash
of another is such a snapshot, and an anti-join removes it. Only hashes are shuffled until the remaining
conversations are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import floor_div, coalesce_zero
from meterlake.operators.joins import join_lookup, join_null_safe
from meterlake.operators.ranking import with_row_number
from meterlake.sources.scratch import materialize, release_shuffles

TURNS_PER_PART = 4_096
UNKNOWN_ROLE = "unknown"

_TURN_KEY = ("conv_id", "turn", "digest")
_PART_KEY = ("conv_id", "part")
_HASH_HALVES = ("high", "low")
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `before_role`, role, `after_role`, text, `after_text`. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations in `turns` (`conv_id`, `turn`, `role`, `text`) that are not a prefix of a longer one.

    Returns `conv_id`, `part`, `n_turns`, `copies` (the number of identical logged conversations), `text`, and
    `trained_spans`: the end-exclusive code point ranges of the trained role's messages and their closing markers.
    Each conversation is one row (part 0) unless it has more than `turns_per_part` turns, in which case
    concatenating its parts in order gives the full text.

    Turns are ordered by turn number, nulls first, with ties broken by a hash of role and text. Duplicate rows count
    once. A null text is treated as empty and a null role as `unknown`. Rows with a null `conv_id` are dropped.
    Identical conversations are deduplicated, keeping the smallest id. Other columns are ignored.
    """
    turns = _normalise_turns(turns)
    prefixes = materialize(
        _compute_prefix_hashes(turns, turns_per_part), "turn-prefixes"
    )
    release_shuffles(turns.sparkSession)
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "digest", "role", "text"))
    )
    parts = (
        _with_parts(turns, prefixes, turns_per_part)
        .join(_find_maximal_parts(prefixes), [*_PART_KEY])
        .groupBy(*_PART_KEY, "copies")
        .agg(sorted_turns.alias("turns"))
    )
    return parts.select(
        *_PART_KEY,
        F.size("turns").cast("long").alias("n_turns"),
        "copies",
        F.array_join(
            F.transform("turns", lambda turn: F.concat(*_render_turn(turn, template))),
            "",
        ).alias("text"),
        _loss_mask_spans(F.col("turns"), template).alias("trained_spans"),
    )


def _normalise_turns(turns: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit(UNKNOWN_ROLE))
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
    return turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.substring(digest, 1, _DIGEST_BYTES).alias("digest"),
    )


def _compute_prefix_hashes(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Compute each turn's `part`, prefix `length` and 128-bit prefix hash, with `whole` flagging the final turn.

    The prefix hash is the XOR of one hash per (position, turn), so it can be carried across parts. A very long
    conversation is therefore pre-aggregated per part before being combined in a single task.
    """
    hashed_turns = (
        with_row_number(
            turns.select(*_TURN_KEY).distinct(),
            "length",
            ["conv_id"],
            ["turn", "digest"],
        )
        .withColumn("part", floor_div(F.col("length") - 1, turns_per_part).cast("int"))
        .withColumns(
            {half: F.xxhash64(F.lit(half), "length", "digest") for half in _HASH_HALVES}
        )
    )
    conv_window = Window.partitionBy("conv_id")
    part_window = Window.partitionBy(*_PART_KEY).orderBy("length")
    preceding_parts = conv_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    part_prefixes = (
        hashed_turns.groupBy(*_PART_KEY)
        .agg(
            F.count("*").alias("turns"),
            *(F.bit_xor(half).alias(half) for half in _HASH_HALVES),
        )
        .select(
            *_PART_KEY,
            F.sum("turns").over(conv_window).alias("turns_in_all"),
            *(
                coalesce_zero(F.bit_xor(half).over(preceding_parts)).alias(
                    f"{half}_before"
                )
                for half in _HASH_HALVES
            ),
        )
    )
    return hashed_turns.join(part_prefixes, [*_PART_KEY]).select(
        *_TURN_KEY,
        "part",
        "length",
        *(
            F.bit_xor(half)
            .over(part_window)
            .bitwiseXOR(F.col(f"{half}_before"))
            .alias(half)
            for half in _HASH_HALVES
        ),
        (F.col("length") == F.col("turns_in_all")).alias("whole"),
    )


def _find_maximal_parts(prefixes: DataFrame) -> DataFrame:
    """Return the parts and `copies` count of each distinct conversation that is not a prefix of a longer one."""
    prefix_key = ["length", *_HASH_HALVES]
    proper_prefixes = prefixes.where(~F.col("whole")).select(*prefix_key).distinct()
    grouped_by_hash = prefixes.where("whole").groupBy(*prefix_key)
    deduplicated = grouped_by_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    maximal = deduplicated.join(proper_prefixes, prefix_key, "left_anti").select(
        "conv_id", "copies"
    )
    return prefixes.select(*_PART_KEY).distinct().join(maximal, "conv_id")


def _with_parts(
    turns: DataFrame, prefixes: DataFrame, turns_per_part: int
) -> DataFrame:
    """Add each turn's `part`. Only conversations with more than `turns_per_part` rows are shuffled for the lookup."""
    row_counts = turns.groupBy("conv_id").agg(F.count("*").alias("rows"))
    long_conversations = materialize(
        row_counts.where(F.col("rows") > turns_per_part), "long-conversations"
    )
    short_conv_turns, long_conv_turns = (
        join_lookup(
            turns,
            long_conversations,
            ["conv_id"],
            how,
            spread_by=_TURN_KEY,
            rows_per_key="rows",
        )
        for how in ("left_anti", "left_semi")
    )
    turns_with_part = join_null_safe(
        long_conv_turns.distinct(), prefixes.select(*_TURN_KEY, "part"), _TURN_KEY
    )
    return short_conv_turns.withColumn("part", F.lit(0)).unionByName(turns_with_part)


def _render_turn(turn: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Render a turn as its role header and its body."""
    header = F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.after_role)
    )
    return header, F.concat(turn["text"], F.lit(template.after_text))


def _loss_mask_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        header, body = _render_turn(turn, template)
        start = acc["written"] + F.length(header)
        end = start + F.length(body)
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("written"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    initial_state = F.struct(
        F.lit(0).cast("long").alias("written"), empty_spans.alias("spans")
    )
    return F.aggregate(turns, initial_state, accumulate_spans)["spans"]
