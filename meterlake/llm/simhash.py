"""SimHash near-duplicate detection, using an inverted index on fingerprint bytes.

Fingerprints within Hamming distance `d` match in at least `8 - d` of their eight bytes. The index holds a posting
list of fingerprints for each (position, byte). Scanning the posting lists counts the matching bytes of each pair;
pairs that reach the guaranteed minimum are verified by exact Hamming distance.

A single posting list would hold 1/256 of all fingerprints, so the index is sharded. A shard is the intersection of
three posting lists, with position triples chosen so that every qualifying pair shares at least one shard. Pairs in
a shard start with a match count of three, and the posting lists of the other five positions are scanned within it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import explode_rows
from meterlake.llm.arrays import (
    iter_bounded_slices,
    segment_ids,
    ranges,
    small_batches,
    encode_utf8,
)
from meterlake.llm.copies import (
    aggregate_duplicates,
    document_key,
    expand,
    salt,
    unique_column_name,
)
from meterlake.llm.tiles import (
    BOTH_SIDES,
    partition_into_tiles,
    find_local_roots,
    rebatch_by_tile,
    with_component_min,
)
from meterlake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
PART_ROWS = 256

_BYTES = 8
_SHARD_KEY = ("positions", "shared")
_SHARD_BYTES = 3
_ROWS_PER_CHUNK = 2048
_SHINGLES_PER_CHUNK = 1 << 15


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return each input row's `doc_id`, hex `fingerprint` and `component_id`, the smallest id in its connected component.

    Null and blank texts have fingerprint zero and are matched like any other. Duplicate rows are preserved.
    A row with a null id can connect other rows, but never supplies the component id. Other columns are ignored.
    """
    fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, part_rows
    )
    return expand(
        fingerprints, clusters.select("node", "salts", "keeper"), "node"
    ).select(
        F.col("key.doc_id").alias("doc_id"),
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("keeper.key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `cluster_by_simhash` cluster: the one with the smallest id, with all its columns.

    Each task deduplicates rows with the same id and text map-side, so the single shuffle of the texts has no hot key.
    """
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance, PART_ROWS)
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "place")
    canonical_keys = clusters.where(F.col("first") == F.col("keeper")).select(
        F.col("keeper.key").alias(key_col)
    )
    tiebreak_cols = [docs[f"`{name}`"] for name in docs.columns if name != "text"]
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct(*tiebreak_cols))
    )
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .where(F.col(row_number_col) == 1)
        .join(canonical_keys, key_col)
        .drop(key_col, row_number_col)
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: a bit is set if it is set in more than half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(encode_utf8(text))


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, part_rows: int = PART_ROWS
) -> DataFrame:
    """Build edges (`a`, `b`) between the distinct fingerprints in `node`.

    The edges give the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {_BYTES - 1}, so that a shared byte is guaranteed"
        )
    masks = [
        F.lit(_byte_mask(positions)).cast("long")
        for positions in shard_positions(_BYTES - max_distance)
    ]
    shards = explode_rows(
        *(
            {"positions": mask, "shared": F.col("node").bitwiseAND(mask)}
            for mask in masks
        )
    )
    tiles = partition_into_tiles(
        nodes.select("node", shards), _SHARD_KEY, "node", part_rows
    )
    return tiles.mapInArrow(
        partial(_find_tile_edges, max_distance=max_distance), "a long, b long"
    )


def shard_positions(min_matches: int) -> list[tuple[int, ...]]:
    """Return a small list of byte position sets such that any `min_matches` positions contain one of them.

    By the pigeonhole principle, if the positions are split into `k` groups, some group holds at least
    `ceil(min_matches / k)` of the matches.
    """
    width = min(_SHARD_BYTES, min_matches - 1)
    if width < 2:
        return list(combinations(range(_BYTES - min_matches + 1), width))
    num_groups = (min_matches - 1) // (width - 1)
    return [
        positions
        for group in range(num_groups)
        for positions in combinations(range(group, _BYTES, num_groups), width)
    ]


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, part_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints (`node`) and their cluster assignments.

    The assignments hold each distinct fingerprint with its `first` row and its cluster's canonical row, `keeper`.
    """
    fingerprints = docs.select(
        document_key().alias("key"),
        simhash("text", shingle_words).alias("node"),
        salt("doc_id"),
    )
    with small_batches(docs.sparkSession):
        fingerprints = materialize(fingerprints, "fingerprints")
    null_ids_last = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    nodes = materialize(
        aggregate_duplicates(fingerprints, "node", F.min(null_ids_last).alias("first")),
        "distinct-fingerprints",
    )
    edges = build_fingerprint_edges(nodes, max_distance, part_rows)
    return fingerprints, with_component_min(nodes, edges, F.col("first"), "keeper")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, num_shingles, _SHINGLES_PER_CHUNK):
        shifted_words = (
            words[start + offset : start + offset + _SHINGLES_PER_CHUNK]
            for offset in range(width)
        )
        hashes = np.array(
            [
                digest(shingle, HASH_SEED)
                for shingle in map(b" ".join, zip(*shifted_words))
            ],
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _byte_mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes(
        [0xFF * (position in positions) for position in range(_BYTES)],
        "little",
        signed=True,
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_tile(batches, _SHARD_KEY):
        for chunk in iter_bounded_slices(offsets, _ROWS_PER_CHUNK):
            rows = batch[offsets[chunk.start] : offsets[chunk.stop]]
            fingerprints, masks = (
                rows[name].to_numpy().view(np.uint64) for name in ("node", "positions")
            )
            tile_ids = segment_ids(np.diff(offsets[chunk.start : chunk.stop + 1]))
            a, b, match_counts = _count_shared_bytes(
                fingerprints, masks, tile_ids, rows["side"].to_numpy()
            )

            is_candidate = match_counts >= _BYTES - max_distance
            a, b = a[is_candidate], b[is_candidate]
            is_match = (
                np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
            )
            roots = find_local_roots(len(rows), a[is_match], b[is_match])
            non_roots = np.flatnonzero(roots != np.arange(len(rows)))
            yield pa.record_batch(
                {
                    "a": rows["node"].take(roots[non_roots]),
                    "b": rows["node"].take(non_roots),
                }
            )


def _count_shared_bytes(
    fingerprints: np.ndarray, masks: np.ndarray, tile_ids: np.ndarray, sides: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs that share a posting list within their tile, with each pair's number of matching bytes."""
    row_idx, byte_idx = np.nonzero(masks.view(np.uint8).reshape(-1, _BYTES) == 0)
    posting_keys = (tile_ids[row_idx] * _BYTES + byte_idx) * 256 + fingerprints.view(
        np.uint8
    ).reshape(-1, _BYTES)[row_idx, byte_idx]
    order = np.argsort(posting_keys, kind="stable")
    row_idx = row_idx[order]
    posting_keys = posting_keys[order]

    next_idx = np.arange(1, len(row_idx) + 1)
    remaining_in_list = np.searchsorted(posting_keys, posting_keys, "right") - next_idx
    a = np.repeat(row_idx, remaining_in_list)
    b = row_idx[ranges(next_idx, remaining_in_list)]
    in_tile = sides[a] + sides[b] == BOTH_SIDES
    pairs, match_counts = np.unique(
        a[in_tile] * len(fingerprints) + b[in_tile], return_counts=True
    )
    a, b = np.divmod(pairs, len(fingerprints))
    return a, b, match_counts + np.bitwise_count(masks[a]) // 8
