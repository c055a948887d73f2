"""NumPy views of Arrow batches, and array utilities shared by the operators' tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays are several times the size of the input text, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 18
BATCH_BYTES = 2 << 20
READ_ROWS = 64
# Masks that keep the first 0 to 8 bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class PackedTexts(NamedTuple):
    """Texts stored in one contiguous buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to `BATCH_BYTES`.

    Several copies of a batch are held in the JVM and in Python, and a worker retains that memory for later tasks.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Parquet reader's batch size to at most `READ_ROWS` rows.

    By default it decodes thousands of rows, regardless of text length, into one buffer that grows by doubling.
    """
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, min(READ_ROWS, int(previous_value)))
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def release_memory() -> None:
    """Return freed memory to the OS. The Arrow allocator and glibc's (used by NumPy) would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def releasing_memory(
    task: Callable[..., Iterator[pa.RecordBatch]],
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Decorate a task to release unused memory before and after it runs, since workers are reused across tasks."""

    @wraps(task)
    def wrapper(*args, **kwargs) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from task(*args, **kwargs)
        release_memory()

    return wrapper


def as_packed_texts(column: pa.Array) -> PackedTexts:
    """Return a `PackedTexts` view of a binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return PackedTexts(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, PackedTexts]]:
    """Yield (row slice, texts) chunks of about `slice_bytes` from a binary column, without splitting any text."""
    data, offsets = as_packed_texts(column)
    for row_slice in iter_bounded_slices(offsets, slice_bytes):
        bounds = offsets[row_slice.start : row_slice.stop + 1]
        yield row_slice, PackedTexts(data[bounds[0] : bounds[-1]], bounds - bounds[0])


def iter_bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most `max_size`. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a flattened array, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return an array whose element `i` is bytes `i` to `i + 7` as a little-endian integer, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans. Most fit one 64-bit load; longer ones add a hash of each extra 8-byte chunk and its offset."""
    windows = sliding_uint64(data)
    hashes = windows[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        extra_chunks = (lengths[long_idx] - 1) // 8
        offsets = 8 * ranges(1, extra_chunks)
        remaining = np.repeat(lengths[long_idx], extra_chunks) - offsets
        chunks = (
            windows[np.repeat(starts[long_idx], extra_chunks) + offsets]
            & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        chunk_hashes = mix64(mix64(chunks) + offsets.astype(np.uint64))
        hashes[long_idx] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
    return mix64(hashes)
