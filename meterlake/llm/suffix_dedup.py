"""Exact substring deduplication of a corpus using sharded suffix arrays.

A window is a substring of `min_bytes` bytes. Its anchor (minimizer) is the minimum hash of its short n-grams, so
identical windows have the same anchor and adjacent windows usually do too. Texts are split into segments, which
are runs of windows with the same anchor, and segments are sharded by anchor. All occurrences of a duplicate
window therefore land in one shard, where they appear as adjacent suffixes with a long common prefix.

Segments are first shuffled as digests. Those whose anchor occurs only once in the corpus cannot contain a
duplicate. Identical segments are sent to their shard once, with an occurrence count, and consecutive segments of
one text are merged there on their overlap. A skewed anchor with many distinct segments, such as a line of
boilerplate, is split by re-segmenting with longer n-grams.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import floor_div
from meterlake.llm.arrays import (
    as_packed_texts,
    sliding_uint64,
    lengths_to_offsets,
    segment_ids,
    ranges,
    releasing_memory,
    small_batches,
    small_reads,
    run_start_mask,
    iter_text_slices,
    encode_utf8,
)
from meterlake.llm.copies import aggregate_duplicates, document_key, expand, salt
from meterlake.llm.induced_sort import COMMON, POSITION, sorted_suffixes
from meterlake.llm.spill import PagedArray, Spill, scatter
from meterlake.sources.paths import StoragePath
from meterlake.sources.scratch import materialize, release_shuffles, scratch_path

MIN_BYTES = 400

_WINDOWS_PER_SEGMENT = 1_024
_STRETCH_BYTES = 8_192
_MAX_UNSALTED_VARIANTS = 16
_WINDOWS_PER_CHUNK = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Never occurs in valid UTF-8, so it terminates any run of a repeated byte at the segment boundary.
_SEPARATOR = b"\xff"


@dataclass(frozen=True)
class ShardingConfig:
    """Performance settings for sharding; they do not affect the result.

    A shard is filled with whole anchors until it reaches `shard_bytes`, and is sorted with a page cache of
    `memory_bytes`. An anchor with more than `crowded_segments` distinct segments is treated as skewed and split.
    """

    shard_bytes: int = 2 << 20
    memory_bytes: int = 64 << 20
    crowded_segments: int = 2_000


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` byte spans and the `kept` bytes for each row of `docs`.

    A byte of the UTF-8 text is removed if it is part of a `min_bytes`-long substring that also occurs elsewhere, in
    the same document or another. Every occurrence is removed, including the first. Spans are maximal, sorted and
    end-exclusive. They may split a multi-byte character, which is why `kept` is binary. Null text is treated as
    empty, repeated rows count as duplicates of each other, and IDs may be null. Other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.select(
        document_key().alias("key"),
        encode_utf8("text").alias("data"),
        F.lit(1).cast("long").alias("weight"),
    )
    ngram_sizes = sorted(
        {max(1, min_bytes // 6), min_bytes - min_bytes // 12, min_bytes}
    )
    byte_span = F.struct(
        F.col("first").alias("start"),
        (F.col("first") + F.col("windows") + min_bytes - 1).alias("end"),
    )
    spark = docs.sparkSession
    with small_batches(spark), small_reads(spark):
        runs_by_text = _find_duplicate_windows(
            texts, min_bytes, ngram_sizes, sharding
        ).groupBy("key")
        raw_spans = materialize(
            runs_by_text.agg(F.sort_array(F.collect_set(byte_span)).alias("covered")),
            "repeats",
        )
    release_shuffles(spark)

    # The rest is evaluated lazily with the caller's batch sizes, so it avoids sending text to Python workers.
    spans = raw_spans.select("key", _merge_spans(F.col("covered")).alias("removed"))
    removed = F.coalesce("removed", F.array().cast(spans.schema["removed"].dataType))
    return texts.join(spans, "key", "left").select(
        F.col("key.doc_id").alias("doc_id"),
        F.length("data").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        F.when(F.isnull("removed"), F.col("data"))
        .otherwise(_remove_spans(F.col("data"), F.col("removed")))
        .alias("kept"),
    )


def _find_duplicate_windows(
    texts: DataFrame, length: int, ngram_sizes: Sequence[int], sharding: ShardingConfig
) -> DataFrame:
    """Return runs (`key`, `first`, `windows`) of duplicate windows in `data`, counting each row `weight` times."""
    spark = texts.sparkSession
    schema = f"key {texts.schema['key'].dataType.simpleString()}, weight long, first long, windows long, "
    schema += "anchor long, periodic boolean, digest binary"
    segments = materialize(
        texts.mapInArrow(
            partial(_cut_segments, length=length, gram=ngram_sizes[0]), schema
        ),
        "segments",
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(F.col("weight") + F.col("periodic").cast("int")).alias("uses")
    )
    # With both sides materialized, Spark can split the join on a skewed anchor across many tasks.
    shared_anchors = materialize(
        anchor_counts.where(F.col("uses") > 1).select("anchor"), "shared-anchors"
    )
    candidates = segments.join(shared_anchors, "anchor", "left_semi").withColumn(
        "salt", salt("key", "first")
    )
    # The join leaves few rows per task. Repartition to avoid small files: local storage may spawn processes per file.
    candidates = materialize(
        candidates.repartition("digest", "salt"), "suspect-segments"
    )
    distinct_segments = materialize(
        _deduplicate_segments(texts, candidates, length), "distinct-segments"
    )
    release_shuffles(spark)

    is_skewed = F.col("variants") > sharding.crowded_segments
    skewed_segments = distinct_segments.where(is_skewed).select("key", "data", "weight")
    if len(ngram_sizes) == 1 or skewed_segments.isEmpty():
        runs = _search_shards(distinct_segments, length, sharding)
    else:
        skewed_runs = _find_duplicate_windows(
            skewed_segments, length, ngram_sizes[1:], sharding
        )
        runs = _search_shards(
            distinct_segments.where(~is_skewed), length, sharding
        ).unionByName(skewed_runs)

    runs_with_salts = runs.join(distinct_segments.select("key", "salts"), "key")
    runs_by_digest = runs_with_salts.withColumnsRenamed(
        {"key": "digest", "first": "offset"}
    )
    occurrences = expand(
        candidates.select("digest", "salt", "key", "first"), runs_by_digest, "digest"
    )
    return occurrences.select(
        "key", (F.col("first") + F.col("offset")).alias("first"), "windows"
    )


def _deduplicate_segments(
    texts: DataFrame, segments: DataFrame, length: int
) -> DataFrame:
    """Return one row per distinct segment, with its digest as `key`, its `weight`, `salts` and `data`.

    `data` is read from offset `first` of the text `source`. `variants` counts the anchor's distinct segments, and
    `home` is the anchor's shard key. Most anchors are keyed by the text block where they first occur, so that
    adjacent segments are colocated and sorted as one.
    """
    first_occurrence = F.min(F.struct("key", "first", "windows", "anchor")).alias(
        "place"
    )
    distinct = aggregate_duplicates(
        segments, "digest", F.sum("weight").alias("weight"), first_occurrence
    )
    distinct = materialize(
        distinct.select("digest", "weight", "salts", "place.*"), "distinct-digests"
    )
    block_hash = F.xxhash64(
        F.min(F.struct("key", floor_div(F.col("first"), _STRETCH_BYTES)))
    )
    shard_key = F.when(
        F.count("*") > _MAX_UNSALTED_VARIANTS, F.col("anchor")
    ).otherwise(block_hash)
    anchors = distinct.groupBy("anchor").agg(
        F.count("*").alias("variants"), shard_key.alias("home")
    )
    segment_specs = F.collect_list(
        F.struct("digest", "weight", "salts", "variants", "home", "first", "windows")
    )
    specs_by_text = (
        distinct.join(materialize(anchors, "anchors"), "anchor")
        .groupBy("key")
        .agg(segment_specs.alias("wanted"))
    )

    def extract_segments(data: Column) -> Column:
        def with_data(segment: Column) -> Column:
            start = (segment["first"] + 1).cast("int")
            size = (segment["windows"] + length - 1).cast("int")
            return segment.withField("data", F.substring(data, start, size)).dropFields(
                "windows"
            )

        return F.transform("wanted", with_data)

    source_texts = (
        texts.select("key", "data").join(specs_by_text, "key").dropDuplicates(["key"])
    )
    # Spark copies a binary column on every reference. Bind the text to a lambda variable to copy it only once.
    extracted = source_texts.select(
        F.xxhash64("key").alias("source"),
        F.inline(F.transform(F.array("data"), extract_segments)[0]),
    )
    return extracted.withColumnRenamed("digest", "key")


def _search_shards(
    segments: DataFrame, length: int, sharding: ShardingConfig
) -> DataFrame:
    spark = segments.sparkSession
    spill_uri = StoragePath(spark, scratch_path(spark, "suffix-queues")).uri()
    search = partial(
        _search_partition, length=length, sharding=sharding, spill_uri=spill_uri
    )
    return (
        segments.select(
            "home",
            "source",
            "first",
            "key",
            "weight",
            F.concat("data", F.lit(_SEPARATOR)).alias("data"),
        )
        .repartition("home")
        .sortWithinPartitions("home", "source", "first")
        .mapInArrow(search, "key binary, first long, windows long")
    )


@releasing_memory
def _cut_segments(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, (data, offsets) in iter_text_slices(batch["data"], 1 << 20):
            if len(data) < length:
                continue
            starts, anchors, periodic = _find_anchor_runs(data, offsets, length, gram)
            n_windows = np.diff(starts, append=len(data) - length + 1)
            text_ids = np.searchsorted(offsets, starts, "right") - 1
            n_segments = np.where(
                starts + length <= offsets[text_ids + 1],
                -(-n_windows // _WINDOWS_PER_SEGMENT),
                0,
            )
            run_ids, run_offsets = segment_ids(
                n_segments
            ), _WINDOWS_PER_SEGMENT * ranges(0, n_segments)
            starts = starts[run_ids] + run_offsets
            n_windows = np.minimum(
                n_windows[run_ids] - run_offsets, _WINDOWS_PER_SEGMENT
            )

            spans, view = zip(
                starts.tolist(), (starts + n_windows + length - 1).tolist()
            ), memoryview(data)
            digests = [
                hashlib.sha256(view[start:end]).digest()[:16] for start, end in spans
            ]
            columns = {
                name: batch[name][rows].take(text_ids[run_ids])
                for name in ("key", "weight")
            }
            columns |= {
                "first": starts - offsets[text_ids[run_ids]],
                "windows": n_windows,
                "anchor": anchors[run_ids].view(np.int64),
            }
            yield pa.record_batch(
                columns
                | {
                    "periodic": periodic[run_ids],
                    "digest": pa.array(digests, pa.binary()),
                }
            )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the start, anchor and periodic flag of each run of windows that share an anchor.

    Runs are also split where windows start or stop crossing a text boundary. A run is `periodic` if its anchor's
    n-gram occurs in it more than once. Only then can two of its own windows be equal.
    """
    n_windows = len(data) - length + 1
    anchors = np.empty(n_windows, np.uint64)
    anchor_at_start = np.empty(n_windows, bool)
    for start in range(0, n_windows, _WINDOWS_PER_CHUNK):
        chunk = slice(start, start + _WINDOWS_PER_CHUNK)
        hashes = _hash_ngrams(data[start : chunk.stop + length - 1], gram)
        anchors[chunk] = min_hashes = _sliding_reduce(
            np.minimum, hashes, 1, length - gram + 1
        )
        anchor_at_start[chunk] = min_hashes == hashes[: len(min_hashes)]

    is_run_start = run_start_mask(anchors)
    boundaries = np.concatenate([offsets, offsets - length + 1])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < n_windows)]] = True
    starts = np.flatnonzero(is_run_start)
    anchor_repeats = np.flatnonzero(anchor_at_start[:-1] & ~is_run_start[1:])
    periodic = np.zeros(len(starts), bool)
    periodic[np.searchsorted(starts, anchor_repeats, "right") - 1] = True
    return starts, anchors[starts], periodic


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left ^ (left >> 29)) + right) * _HASH_MULTIPLIER

    prefix_bytes = min(gram, 8)
    prefixes = sliding_uint64(data)[: len(data) - prefix_bytes + 1] << np.uint64(
        64 - 8 * prefix_bytes
    )
    return _sliding_reduce(
        combine_hashes, prefixes * _HASH_MULTIPLIER, prefix_bytes, gram
    )


def _sliding_reduce(
    combine, values: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Widen sliding-window aggregates from `width` to `target_width` positions by repeated doubling."""
    while width < target_width:
        shift = min(width, target_width - width)
        values = combine(values[:-shift], values[shift:])
        width = width + shift
    return values


@releasing_memory
def _search_partition(
    batches: Iterator[pa.RecordBatch],
    length: int,
    sharding: ShardingConfig,
    spill_uri: str,
) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in groupby(
        _assign_shard_ids(batches, sharding.shard_bytes), key=lambda item: item[0]
    ):
        with Spill(spill_uri, sharding.memory_bytes) as spill:
            yield from _search_shard(
                (batch for _, batch in shard_batches), length, spill
            )


def _assign_shard_ids(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (shard ID, batch slice) pairs for a partition, keeping rows with the same `home` in one shard."""
    bytes_seen, last_shard_id, last_key = 0, 0, None
    for batch in filter(len, batches):
        shard_keys = batch["home"].to_numpy()
        offsets = bytes_seen + as_packed_texts(batch["data"]).offsets
        is_new_key = run_start_mask(shard_keys)
        is_new_key[0] = shard_keys[0] != last_key
        shard_ids = np.maximum.accumulate(
            np.where(is_new_key, offsets[:-1] // shard_bytes, last_shard_id)
        )
        starts = np.flatnonzero(run_start_mask(shard_ids))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield shard_ids[start], batch[start:end]
        bytes_seen = offsets[-1]
        last_shard_id = shard_ids[-1]
        last_key = shard_keys[-1]


def _search_shard(
    batches: Iterator[pa.RecordBatch], length: int, spill: Spill
) -> Iterator[pa.RecordBatch]:
    """Concatenate a shard's segments, sort the suffixes, and yield each segment's runs of duplicate windows."""
    text = PagedArray(spill, np.uint8)
    weights = PagedArray(spill, np.uint8)
    batch_handles = []
    for batch in batches:
        data, offsets = as_packed_texts(batch["data"])
        source, start, weight = (
            batch[name].to_numpy() for name in ("source", "first", "weight")
        )
        # None of a segment's windows start in its last `length` bytes (separator included). Skip those bytes
        # when the next segment is contiguous and already covers the overlap.
        n_windows = np.diff(offsets) - length
        is_contiguous = (source[1:] == source[:-1]) & (
            start[1:] == (start + n_windows)[:-1]
        )
        tail_bytes = length * ~np.append(is_contiguous, False)

        digests = as_packed_texts(batch["key"]).data.reshape(len(batch), -1)
        batch_handles.append(
            (
                spill.put(digests.copy()),
                spill.put(text.size + lengths_to_offsets(n_windows + tail_bytes)),
            )
        )
        text.append(
            data[
                _interleave_runs(
                    True, n_windows + tail_bytes, False, length - tail_bytes
                )
            ]
        )
        weights.append(
            _interleave_runs(
                np.minimum(weight, 2).astype(np.uint8),
                n_windows,
                np.uint8(0),
                tail_bytes,
            )
        )

    duplicate_starts = _find_duplicate_starts(
        sorted_suffixes(spill, text, length), weights, length
    )
    is_duplicate = scatter(
        spill,
        text.size,
        bool,
        ((starts, np.ones_like(starts)) for starts in duplicate_starts),
    )
    for handles in batch_handles:
        digests, offsets = map(spill.pop, handles)
        mask = is_duplicate[np.arange(offsets[0], offsets[-1])]
        offsets = offsets - offsets[0]
        boundaries = np.union1d(np.flatnonzero(run_start_mask(mask)), offsets)
        run_starts = boundaries[:-1][mask[boundaries[:-1]]]
        run_lengths = np.diff(boundaries)[mask[boundaries[:-1]]]
        segment_indices = np.searchsorted(offsets, run_starts, "right") - 1
        keys = pa.array(map(bytes, digests[segment_indices]), pa.binary())
        yield pa.record_batch(
            {
                "key": keys,
                "first": run_starts - offsets[segment_indices],
                "windows": run_lengths,
            }
        )


def _interleave_runs(
    left: ArrayLike, left_counts: np.ndarray, right: ArrayLike, right_counts: np.ndarray
) -> np.ndarray:
    """Return alternating runs of `left` and `right` with the given run lengths."""
    values = np.stack(
        [np.broadcast_to(value, len(left_counts)) for value in (left, right)], axis=1
    )
    return np.repeat(
        values.ravel(), np.stack([left_counts, right_counts], axis=1).ravel()
    )


def _find_duplicate_starts(
    suffixes: Iterator[np.ndarray], weights: PagedArray, length: int
) -> Iterator[np.ndarray]:
    """Yield the start positions of duplicate windows.

    Two windows are equal if every longest common prefix (LCP) between them in the suffix array is at least `length`.
    """
    last_group_id = 0
    starts = np.zeros(0, np.int32)
    window_groups = np.zeros(0, np.int64)
    for chunk in suffixes:
        chunk_weights = weights[chunk[:, POSITION]]
        group_ids = last_group_id + np.cumsum(chunk[:, COMMON] < length)
        rows = np.flatnonzero(chunk_weights)
        last_group_id = group_ids[-1]
        # Carry over the last window seen, since it may match the first window of this chunk.
        is_duplicate = np.append(
            np.zeros(len(starts[-1:]), bool), chunk_weights[rows] > 1
        )
        starts = np.append(starts[-1:], chunk[:, POSITION][rows])
        window_groups = np.append(window_groups[-1:], group_ids[rows])
        matches_next = window_groups[1:] == window_groups[:-1]
        is_duplicate[1:] |= matches_next
        is_duplicate[:-1] |= matches_next
        yield starts[is_duplicate]


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or touch. They cover disjoint runs of windows, so their ends are sorted too."""

    def has_gap_before(index: Column) -> Column:
        return F.coalesce(
            F.get(spans, index - 1)["end"] < F.get(spans, index)["start"], F.lit(True)
        )

    first_spans = F.filter(spans, lambda _, index: has_gap_before(index))
    last_spans = F.filter(spans, lambda _, index: has_gap_before(index + 1))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the sorted, disjoint byte `spans` from `data`."""

    def extract_gaps(text: Column) -> Column:
        def extract_gap_before(index: Column) -> Column:
            start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(spans, index)["start"], F.length(text))
            return F.substring(
                text, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        return F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap_before)

    # Only strings can be concatenated in one pass. The casts preserve every byte, even in a split character.
    return F.concat_ws("", F.transform(F.array(data), extract_gaps)[0]).cast("binary")
