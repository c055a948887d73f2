"""Executor-side operations on a single landed file that Spark's readers and writers do not support.

Files are streamed in batches, so memory use does not grow with file size. Output is renamed to its final
name only when complete, so tasks are safe to retry.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql.pandas.types import to_arrow_schema

from meterlake.schema import SOURCE_COLUMN_NAMES, RIDE_SCHEMA

TARGET_CODEC = "snappy"

# Maps Arrow codec names to Parquet codec names where they differ.
_CODEC_NAMES = {"LZ4": "lz4_raw", "UNKNOWN": "lz4"}
_TYPE_NAMES = {
    "int32": "int",
    "int64": "bigint",
    "double": "double",
    "string": "string",
    "large_string": "string",
}
_DECLARED_TYPES = {
    SOURCE_COLUMN_NAMES[field.name].lower(): field.type
    for field in to_arrow_schema(RIDE_SCHEMA)
}
# Codecs that every Spark installation can decompress.
_SPARK_COMPATIBLE_CODECS = {"uncompressed", "snappy", "gzip", "zstd"}
_HASH_CHUNK_BYTES = 8 << 20
_BATCH_RECORDS = 1 << 18


class UnusableFileError(Exception):
    """Raised when a file's content is invalid. Affects only that file and does not fail the job."""


class StorageError(Exception):
    """Raised when a file system read fails. Fails the task so that Spark retries it."""


class _StoredBytes:
    """File wrapper that distinguishes read errors from corruption, which Arrow also reports as a bare `OSError`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.seek = file.seek
        self.tell = file.tell
        self.close = file.close

    @property
    def closed(self) -> bool:
        return self._file.closed

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size)
        except (OSError, pa.ArrowException) as error:
            raise StorageError(str(error)) from error


@contextmanager
def _translate_read_errors() -> Iterator[None]:
    """Convert the various errors Arrow raises for corrupt Parquet to `UnusableFileError`.

    System errors, identified by an errno or an `OSError` subclass, propagate unchanged.
    """
    try:
        yield
    except MemoryError:
        raise
    except (pa.ArrowException, OSError, UnicodeDecodeError) as error:
        if isinstance(error, OSError) and (error.errno or type(error) is not OSError):
            raise
        raise UnusableFileError(str(error).strip()) from error


def resolve_filesystem(folder_uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder_uri))


def file_size(folder_uri: str, name: str) -> int | None:
    """Return the file size in bytes, or None if the file does not exist."""
    fs, folder = resolve_filesystem(folder_uri)
    return fs.get_file_info(f"{folder}/{name}").size


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    fs, folder = resolve_filesystem(folder_uri)
    try:
        return pa.PythonFile(
            _StoredBytes(fs.open_input_file(f"{folder}/{name}")), mode="r"
        )
    except FileNotFoundError as error:
        raise UnusableFileError("it has gone since it was listed") from error


def read_footer(source: pa.NativeFile) -> pq.ParquetFile:
    with _translate_read_errors():
        return pq.ParquetFile(source, page_checksum_verification=True, pre_buffer=False)


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, renaming it on success and deleting it on failure."""
    if "/" in name or name in ("", ".", ".."):
        raise ValueError(f"not a plain file name: {name!r}")
    fs, folder = resolve_filesystem(folder_uri)
    temp_path = f"{folder}/.{uuid4().hex}.unfinished"
    sink = fs.open_output_stream(temp_path, compression=None)
    try:
        with sink:
            yield sink
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{folder}/{name}")


def list_codecs(file: pq.ParquetFile) -> list[str]:
    """Return the codec of every column chunk in file order, skipping empty row groups."""
    row_groups = map(file.metadata.row_group, _non_empty_row_groups(file))
    codecs = (
        group.column(index).compression
        for group in row_groups
        for index in range(group.num_columns)
    )
    return [_CODEC_NAMES.get(codec, codec.lower()) for codec in codecs]


def get_footer_stats(file: pq.ParquetFile) -> dict:
    """Return counts, columns and codecs. `is_plain` means Spark can read the file's codecs and timestamps as is."""
    schema = file.schema_arrow
    codecs = list_codecs(file)
    ride_fields = _match_ride_fields(schema)
    timestamps_compatible = all(
        source.type == target_type
        for source, target_type in ride_fields
        if source and pa.types.is_timestamp(target_type)
    )
    return {
        "row_count": file.metadata.num_rows,
        "row_groups": len(_non_empty_row_groups(file)),
        "first_codec": codecs[0] if codecs else None,
        "codecs": sorted(set(codecs)),
        "stored_columns": [
            {"name": field.name, "type": _type_name(field.type)} for field in schema
        ],
        "type_conflict": _describe_type_conflicts(ride_fields),
        "is_plain": timestamps_compatible and set(codecs) <= _SPARK_COMPATIBLE_CODECS,
    }


def check_ride_types(file: pq.ParquetFile) -> None:
    """Raise `UnusableFileError` if a ride column's stored type cannot be widened to its declared type."""
    if conflict := _describe_type_conflicts(_match_ride_fields(file.schema_arrow)):
        raise UnusableFileError(conflict)


def compute_content_stats(file: pq.ParquetFile, part: int, parts: int) -> dict:
    """Decode the row groups assigned to `part` and return control totals. Raises on a corrupt page."""
    pickup_bounds, fare_cents = [], 0
    for batch in _iter_batches(file, _non_empty_row_groups(file)[part::parts]):
        columns = {
            name.lower(): column
            for name, column in zip(batch.schema.names, batch.columns)
        }
        pickup = columns.get(SOURCE_COLUMN_NAMES["pickup_ts"])
        if pickup is not None and pa.types.is_timestamp(pickup.type):
            micros = pickup.cast(pa.timestamp("us"), safe=False).cast(pa.int64())
            pickup_bounds += [
                bound
                for bound in pc.min_max(micros).as_py().values()
                if bound is not None
            ]
        fare = columns.get(SOURCE_COLUMN_NAMES["fare_amount"])
        if fare is not None and pa.types.is_float64(fare.type):
            fare_cents += _total_cents(fare.filter(pc.is_finite(fare)).to_numpy())
    return {
        "first_pickup": min(pickup_bounds, default=None),
        "last_pickup": max(pickup_bounds, default=None),
        "fare_cents": fare_cents,
    }


def digest(source: pa.NativeFile, part: int, parts: int) -> str:
    """Return the SHA-256 digest of the byte ranges assigned to `part`."""
    hasher = hashlib.sha256()
    for offset in range(
        part * _HASH_CHUNK_BYTES, source.size(), parts * _HASH_CHUNK_BYTES
    ):
        hasher.update(
            source.read_at(min(_HASH_CHUNK_BYTES, source.size() - offset), offset)
        )
    return hasher.hexdigest()


def write_recompressed(file: pq.ParquetFile, sink: pa.NativeFile) -> None:
    """Copy `file` using the target codec, preserving its schema, records and row order."""
    uses_int96 = any(
        file.schema.column(index).physical_type == "INT96"
        for index in range(len(file.schema))
    )
    with pq.ParquetWriter(
        sink,
        file.schema_arrow,
        compression=TARGET_CODEC,
        use_deprecated_int96_timestamps=uses_int96,
    ) as writer:
        for batch in _iter_batches(file, _non_empty_row_groups(file)):
            writer.write_batch(batch)


def write_with_declared_schema(file: pq.ParquetFile, sink: pa.NativeFile) -> None:
    """Copy the ride columns of `file` using their declared types and the target codec, preserving records and order."""
    ride_fields = _match_ride_fields(file.schema_arrow)
    schema = pa.schema(_DECLARED_TYPES)
    with pq.ParquetWriter(sink, schema, compression=TARGET_CODEC) as writer:
        for batch in _iter_batches(file, _non_empty_row_groups(file)):
            writer.write_batch(
                pa.record_batch(
                    [
                        _cast_to_declared_type(batch, source, target_type)
                        for source, target_type in ride_fields
                    ],
                    schema,
                )
            )


def _total_cents(amounts: np.ndarray) -> int:
    """Sum the amounts in cents, rounding each the same way as `functions.money.cents`."""
    whole_cents = np.floor(np.abs(amounts) * 100)
    return int(
        (
            np.sign(amounts)
            * (whole_cents + (np.abs(amounts) >= (whole_cents + 0.5) / 100))
        ).sum()
    )


def _non_empty_row_groups(file: pq.ParquetFile) -> list[int]:
    metadata = file.metadata
    return [
        index
        for index in range(metadata.num_row_groups)
        if metadata.row_group(index).num_rows
    ]


def _iter_batches(
    file: pq.ParquetFile, row_groups: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    with _translate_read_errors():
        for index in row_groups:
            yield from file.iter_batches(
                _BATCH_RECORDS, row_groups=[index], use_threads=False
            )


def _match_ride_fields(schema: pa.Schema) -> list[tuple[pa.Field | None, pa.DataType]]:
    """Return the matching source field (or None) and the declared type for each ride column."""
    fields_by_name = {field.name.lower(): field for field in schema}
    return [
        (fields_by_name.get(name), target_type)
        for name, target_type in _DECLARED_TYPES.items()
    ]


def _describe_type_conflicts(
    ride_fields: Sequence[tuple[pa.Field | None, pa.DataType]],
) -> str | None:
    conflicts = [
        f"{source.name} {source.type}"
        for source, target_type in ride_fields
        if source and not _can_widen(source.type, target_type)
    ]
    return f"unexpected column types: {', '.join(conflicts)}" if conflicts else None


def _can_widen(source_type: pa.DataType, target_type: pa.DataType) -> bool:
    if source_type == target_type:
        return True
    type_names = _type_name(source_type), _type_name(target_type)
    return type_names[0] == type_names[1] or type_names == ("int", "bigint")


def _cast_to_declared_type(
    batch: pa.RecordBatch, source: pa.Field | None, target_type: pa.DataType
) -> pa.Array:
    if source is None:
        return pa.nulls(len(batch), target_type)
    column = batch.column(source.name)
    return (
        column if column.type == target_type else column.cast(target_type, safe=False)
    )


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_dictionary(data_type):
        return _type_name(data_type.value_type)
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else _TYPE_NAMES.get(str(data_type), "other")
    )
