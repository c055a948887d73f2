"""Latent semantic indexing of passages: corpus-wide TF-IDF weights, reduced by a randomised SVD.

Each text is split into blocks of `BLOCK_WORDS` words, and every two adjacent blocks form a passage. A term's weight
in a passage is its IDF over all blocks in the corpus, counted once per block that contains it. Terms are words
hashed into `NUM_TERMS` buckets, so every in-memory table has a fixed size regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    segment_ids,
    ranges,
    releasing_memory,
    run_start_mask,
    iter_text_slices,
    encode_utf8,
)
from meterlake.llm.words import WordHashes, hash_words
from meterlake.sources.scratch import (
    LARGE_ROW_WRITE_OPTIONS,
    materialize,
    scratch_scope,
)

BLOCK_WORDS = 24
PASSAGE_WORDS = 2 * BLOCK_WORDS
TERM_BITS = 20
NUM_TERMS = 1 << TERM_BITS
MAX_COLUMNS = 1 << 14

# Padding value for unused slots in a block; its weight is 0.
_NO_TERM = NUM_TERMS
_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_ROWS_PER_STEP = 256
_TERMS_PER_STEP = 8_192
# Maximum number of Gram matrix cells that a task accumulates in memory.
_SUMMED_CELLS = 1 << 22
_GRAM_PARTS_SCHEMA = pa.schema(
    {
        "first_row": pa.int32(),
        "values": pa.binary(),
        "sizes": pa.binary(),
        "columns": pa.binary(),
    }
)


class Passages(NamedTuple):
    """Passage `i` consists of rows `first[i]` and `second[i]` of `blocks`, and starts at word `start[i]` of `text[i]`."""

    blocks: np.ndarray
    first: np.ndarray
    second: np.ndarray
    text: np.ndarray
    start: np.ndarray

    def total(self, block_values: np.ndarray) -> np.ndarray:
        return block_values.take(self.first, axis=0) + block_values.take(
            self.second, axis=0
        )


def split_passages(words: WordHashes) -> Passages:
    """Split texts into passages of two blocks, each block being a row of distinct terms.

    A single-block text is paired with the empty last row.
    """
    word_counts = np.diff(words.offsets)
    block_counts = -(-word_counts // BLOCK_WORDS)
    block_offsets = lengths_to_offsets(block_counts)
    terms = np.full((block_offsets[-1] + 1) * BLOCK_WORDS, _NO_TERM, np.int32)
    terms[ranges(block_offsets[:-1] * BLOCK_WORDS, word_counts)] = (
        words.hashes >> 64 - TERM_BITS
    )
    blocks = terms.reshape(-1, BLOCK_WORDS)
    blocks.sort()
    is_first_occurrence = run_start_mask(terms)
    is_first_occurrence[::BLOCK_WORDS] = True
    terms[~is_first_occurrence] = _NO_TERM

    passage_counts = block_counts - (block_counts > 1)
    text_idx = segment_ids(passage_counts)
    passage_idx = ranges(0, passage_counts)
    first = block_offsets[text_idx] + passage_idx
    return Passages(
        blocks,
        first,
        np.where(block_counts[text_idx] > 1, first + 1, block_offsets[-1]),
        text_idx,
        passage_idx * BLOCK_WORDS,
    )


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each term's IDF over all blocks in the corpus. The last entry is for padding and is 0."""
    term_counts = (
        docs.select(encode_utf8("text").alias("text"))
        .mapInArrow(_count_terms, "term int, blocks long")
        .groupBy("term")
        .agg(F.sum("blocks").alias("blocks"))
        .toArrow()
    )
    block_counts = np.zeros(NUM_TERMS + 1)
    block_counts[term_counts["term"].to_numpy()] = term_counts["blocks"].to_numpy()
    idf = np.log((block_counts[_NO_TERM] + 2) / (block_counts + 1)).astype(np.float32)
    idf[_NO_TERM] = 0
    return idf


@releasing_memory
def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the blocks containing each term in one partition. The total block count is stored under `_NO_TERM`."""
    counts = np.zeros(NUM_TERMS + 1, np.int64)
    total_blocks = 0
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            blocks = split_passages(hash_words(texts)).blocks
            np.add.at(counts, blocks.ravel().astype(np.intp), 1)
            total_blocks += len(blocks) - 1
    counts[_NO_TERM] = total_blocks
    terms = np.flatnonzero(counts)
    yield pa.record_batch({"term": terms.astype(np.int32), "blocks": counts[terms]})


@dataclass(frozen=True)
class TermSpace:
    """The `weights` of all terms and the matrix `columns` of query terms. All other terms share the last column."""

    weights: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def around(cls, queries: Passages, weights: np.ndarray) -> "TermSpace":
        """Build a term space from the vocabulary of `queries`.

        Terms absent from all queries only affect the denominator of the cosine similarity, so they need no column.
        If there are more than `MAX_COLUMNS` terms, those with similar weights share a column.
        """
        terms = np.setdiff1d(queries.blocks, [_NO_TERM])
        terms = terms[np.argsort(weights[terms], kind="stable")]
        width = min(len(terms), MAX_COLUMNS)
        columns = np.full(NUM_TERMS + 1, width, np.uint16)
        columns[terms] = np.arange(len(terms)) * width // len(terms)
        return cls(weights, columns, width)

    def norms(self, passages: Passages) -> np.ndarray:
        """Return each passage's L2 norm over all terms, treating its two blocks as orthogonal."""
        return np.sqrt(
            passages.total(np.square(self.weights.take(passages.blocks)).sum(1))
        )

    def weighted(self, basis: np.ndarray) -> np.ndarray:
        """Scale each row of `basis` by its term weight, and append a zero row for out-of-vocabulary terms."""
        column_weights = np.zeros(self.width + 1, np.float32)
        column_weights[self.columns] = self.weights
        return np.pad(basis, [(0, 1), (0, 0)]) * column_weights[:, None]

    def project(self, passages: Passages, weighted_basis: np.ndarray) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors onto the basis."""
        columns = np.sort(self.columns.take(passages.blocks).astype(np.int32))
        term_counts = (columns < self.width).sum(1)
        order = np.argsort(term_counts)
        block_sums = np.empty((len(columns), weighted_basis.shape[1]), np.float32)
        for rows in np.split(order, range(32, len(order), 32)):
            block_sums[rows] = weighted_basis.take(
                columns[rows, : term_counts[rows[-1]]].T, axis=0
            ).sum(0)
        return passages.total(block_sums) / self.norms(passages)[:, None]


def randomised_svd(
    texts: DataFrame, space: TermSpace, rank: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top singular values and right singular vectors of the passage matrix `A` without building it.

    The rows of `A` are the unit TF-IDF vectors of the passages in `texts` (`text`, `emphasis`), each counted
    `emphasis` times. The texts are scanned once, and each partition materializes its partial Gram matrix of `A`,
    which takes several megabytes even for a small partition. Starting from random directions, each power iteration
    multiplies them by the partial matrices in Spark; only matrices with one row per column of `A` are collected
    to the driver (Halko, Martinsson and Tropp, 2011).
    """
    sketch = np.random.default_rng(seed).standard_normal(
        (space.width, min(space.width, rank + _OVERSAMPLING))
    )
    schema = "first_row int, values binary, sizes binary, columns binary"
    with scratch_scope():
        gram_parts = materialize(
            texts.mapInArrow(partial(_compute_gram_parts, space=space), schema),
            "gram-parts",
            LARGE_ROW_WRITE_OPTIONS,
        )
        for _ in range(_POWER_ITERATIONS + 1):
            directions = np.linalg.qr(sketch)[0].astype(np.float32)
            sketch = space.weighted(
                _multiply_gram(gram_parts, space.weighted(directions)[:-1])
            )[:-1]
    eigenvalues, eigenvectors = np.linalg.eigh(directions.T @ sketch)
    top_idx = np.argsort(-eigenvalues)[:rank]
    return np.sqrt(np.maximum(eigenvalues[top_idx], 0)), (
        directions @ eigenvectors[:, top_idx]
    ).astype(np.float32)


@releasing_memory
def _compute_gram_parts(
    batches: Iterator[pa.RecordBatch], space: TermSpace
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial Gram matrix, without column weights, as dense and sparse records.

    Columns are ordered from frequent to rare terms. Pairs that include a frequent term are summed and emitted as
    dense bands of the upper triangle starting at `first_row`, with the diagonal halved. Pairs of two rare terms
    seldom repeat, so they are emitted in sparse form: each passage's rare `columns`, their count in `sizes`, and
    the passage's scale factor in `values`.
    """
    num_frequent = min(space.width, _SUMMED_CELLS // space.width)
    gram = np.zeros((num_frequent + 1, space.width))
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            passages = split_passages(hash_words(texts))
            scales = batch["emphasis"][rows].to_numpy()[passages.text] / np.square(
                space.norms(passages)
            )
            block_columns = space.columns.take(passages.blocks).astype(np.int32)
            columns = np.sort(
                np.hstack(
                    [block_columns[passages.first], block_columns[passages.second]]
                )
            )
            _add_pairs(gram, columns, scales)
            is_rare = (columns >= num_frequent) & (columns < space.width)
            if (sizes := is_rare.sum(1, dtype=np.uint8)).any():
                sparse_fields = {
                    "sizes": sizes[sizes > 0].tobytes(),
                    "columns": columns[is_rare].astype(np.uint16).tobytes(),
                }
                yield _to_gram_batch(scales[sizes > 0], **sparse_fields)
    for first_row in range(0, num_frequent, _ROWS_PER_STEP):
        if (
            band := gram[first_row : min(first_row + _ROWS_PER_STEP, num_frequent)]
        ).any():
            yield _to_gram_batch(band[:, first_row:], first_row=first_row)


def _to_gram_batch(values: np.ndarray, **fields: int | bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [fields | {"values": values.astype(np.float32).tobytes()}], _GRAM_PARTS_SCHEMA
    )


def _add_pairs(gram: np.ndarray, columns: np.ndarray, scales: np.ndarray) -> None:
    """Add each passage's scale to `gram` for every pair of its sorted `columns`.

    The last row of `gram` is an overflow row for pairs whose row index is out of range.
    """
    overflow_row, width = len(gram) - 1, gram.shape[1]
    term_counts, (right_idx, left_idx) = (columns < width).sum(1), np.tril_indices(
        PASSAGE_WORDS, -1
    )
    for count in np.unique(term_counts).tolist():
        group_cols = columns[term_counts == count, :count].T.astype(np.intp, order="C")
        group_scales = scales[term_counts == count]
        row_starts = np.minimum(group_cols, overflow_row) * width
        num_pairs = count * (count - 1) // 2
        np.add.at(
            gram.ravel(),
            (
                row_starts[left_idx[:num_pairs]] + group_cols[right_idx[:num_pairs]]
            ).ravel(),
            np.tile(group_scales, num_pairs),
        )
        np.add.at(
            gram.ravel(),
            (row_starts + group_cols).ravel(),
            np.tile(group_scales / 2, count),
        )


def _multiply_gram(gram_parts: DataFrame, directions: np.ndarray) -> np.ndarray:
    schema = "band int, values array<float>"
    bands = (
        gram_parts.mapInArrow(
            partial(_compute_partial_product, directions=directions), schema
        )
        .groupBy("band")
        .applyInArrow(_sum_partial_products, schema)
        .toArrow()
        .sort_by("band")
    )
    return (
        bands["values"].combine_chunks().flatten().to_numpy().reshape(directions.shape)
    )


@releasing_memory
def _compute_partial_product(
    batches: Iterator[pa.RecordBatch], directions: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Multiply one partition's Gram parts by `directions` and yield the result in bands of rows."""
    product = np.zeros_like(directions)
    for part in (part for batch in batches for part in batch.to_pylist()):
        first_row = part["first_row"]
        values = np.frombuffer(part["values"], np.float32)
        if first_row is None:
            sizes = np.frombuffer(part["sizes"], np.uint8)
            columns = np.frombuffer(part["columns"], np.uint16)
            _add_sparse_product(
                product, directions, columns, sizes.astype(np.int64), values
            )
        else:
            band = values.reshape(-1, len(directions) - first_row)
            product[first_row : first_row + len(band)] += band @ directions[first_row:]
            product[first_row:] += (
                band.T @ directions[first_row : first_row + len(band)]
            )
    bands = [
        band.ravel()
        for band in np.split(
            product, range(_ROWS_PER_STEP, len(product), _ROWS_PER_STEP)
        )
    ]
    yield pa.record_batch(
        {"band": np.arange(len(bands), dtype=np.int32), "values": bands}
    )


def _add_sparse_product(
    product: np.ndarray,
    directions: np.ndarray,
    columns: np.ndarray,
    sizes: np.ndarray,
    scales: np.ndarray,
) -> None:
    """For each passage, sum the rows of `directions` at its `columns` and add the scaled sum to those rows of `product`."""
    offsets = lengths_to_offsets(sizes)
    for chunk in iter_bounded_slices(offsets, _TERMS_PER_STEP):
        chunk_cols = columns[offsets[chunk.start] : offsets[chunk.stop]]
        passage_sums = (
            _sum_row_groups(directions, chunk_cols, sizes[chunk]) * scales[chunk, None]
        )
        unique_cols, counts = np.unique(chunk_cols, return_counts=True)
        product[unique_cols] += _sum_row_groups(
            passage_sums,
            segment_ids(sizes[chunk])[np.argsort(chunk_cols, kind="stable")],
            counts,
        )


def _sum_row_groups(
    matrix: np.ndarray, rows: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum each group of `rows` of `matrix`. Batching groups of equal size is much faster than `reduceat`."""
    sums = np.empty((len(sizes), matrix.shape[1]), matrix.dtype)
    starts = lengths_to_offsets(sizes)[:-1]
    for size in np.unique(sizes).tolist():
        group_idx = np.flatnonzero(sizes == size)
        sums[group_idx] = matrix.take(
            rows[starts[group_idx] + np.arange(size)[:, None]], axis=0
        ).sum(0)
    return sums


def _sum_partial_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum one band's partial products incrementally, since their number grows with the corpus."""
    total = 0
    for batch in batches:
        total = sum((part.values.to_numpy() for part in batch["values"]), total)
    yield pa.record_batch({"band": batch["band"][:1], "values": [total]})
