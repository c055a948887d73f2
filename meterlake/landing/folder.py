"""List the landing folder as a DataFrame with one row per file, and distribute the files across tasks."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from typing import NamedTuple, Self

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from meterlake.landing.parquet_files import file_size, resolve_filesystem, new_file
from meterlake.schema import build_schema
from meterlake.sources.paths import StoragePath, is_hidden
from meterlake.sources.scratch import materialize

LISTING_SCHEMA = build_schema(
    file_name=StringType(),
    landed_at=TimestampNTZType(),
    size_bytes=LongType(),
    folder=StringType(),
)

MIN_BYTES_PER_TASK = 8 << 20
MAX_BYTES_PER_TASK = 256 << 20
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 64 << 10
_ENTRIES_PER_CHUNK = 10_000


def is_data_file() -> Column:
    """Match data files by extension, excluding the partial downloads and logs in the same folder."""
    return F.col("file_name").endswith(".parquet")


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return a materialized `LISTING_SCHEMA` DataFrame with one row per file in `path`.

    Includes zero-byte files, which Spark's file sources omit. Listing a folder cannot be parallelized, so a single
    task does it and emits the rows in batches. All jobs accept a listing, so an inventory table can be used instead.
    """
    landing_path = StoragePath(spark, path)
    if not landing_path.exists():
        raise FileNotFoundError(path)
    uri = landing_path.uri()

    def list_in_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = resolve_filesystem(uri)
        for entries in batched(
            fs.get_file_info(FileSelector(folder)), _ENTRIES_PER_CHUNK
        ):
            yield _to_listing_batch(entries, uri)

    return materialize(
        spark.range(1, numPartitions=1).mapInArrow(list_in_batches, LISTING_SCHEMA),
        "listing",
    )


def look_up_files(names_df: DataFrame, path: str) -> DataFrame:
    """Return a `LISTING_SCHEMA` row for each `file_name` in `names_df` found in `path`, without listing the folder."""
    uri = StoragePath(names_df.sparkSession, path).uri()

    def fetch_file_info(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = resolve_filesystem(uri)
        for batch in batches:
            yield _to_listing_batch(
                fs.get_file_info([f"{folder}/{name}" for name in batch[0].to_pylist()]),
                uri,
            )

    return (
        names_df.select("file_name")
        .distinct()
        .mapInArrow(fetch_file_info, LISTING_SCHEMA)
    )


def _to_listing_batch(entries: Iterable[FileInfo], uri: str) -> pa.RecordBatch:
    rows = [
        {
            "file_name": entry.base_name,
            "landed_at": entry.mtime,
            "size_bytes": entry.size,
            "folder": uri,
        }
        for entry in entries
        if entry.is_file and not is_hidden(entry.base_name)
    ]
    return pa.RecordBatch.from_pylist(rows, to_arrow_schema(LISTING_SCHEMA))


def write_missing_files(files_df: DataFrame, path: str) -> DataFrame:
    """Write each row's `file_data` to `path` as `file_name` unless it exists. Return the listing of all input files."""
    folder = StoragePath(files_df.sparkSession, path)
    folder.make_folder()
    uri = folder.uri()

    def write_if_missing(row: dict) -> dict:
        size = file_size(uri, row["file_name"])
        if size is None:
            with new_file(uri, row["file_name"]) as sink:
                size = sink.write(row["file_data"])
        return {"size_bytes": size, "folder": uri}

    result_schema = build_schema(size_bytes=LongType(), folder=StringType())
    return materialize(
        map_files(ensure_parallelism(files_df), write_if_missing, result_schema).select(
            *LISTING_SCHEMA.fieldNames()
        ),
        "listing",
    )


def map_files(
    files_df: DataFrame, func: Callable[[dict], dict], result_schema: StructType
) -> DataFrame:
    """Apply `func` to each row on the executors, append the `result_schema` columns it returns and drop `file_data`."""
    passthrough_schema = files_df.drop("file_data").schema
    columns = passthrough_schema.fieldNames()
    added_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = pa.RecordBatch.from_pylist(
                [func(row) for row in batch.to_pylist()], added_schema
            )
            yield pa.RecordBatch.from_arrays(
                batch.select(columns).columns + added.columns,
                columns + added.schema.names,
            )

    return files_df.mapInArrow(
        map_batches, build_schema(passthrough_schema, result_schema)
    )


class Workload(NamedTuple):
    """Size statistics for a listing, used to distribute its files across tasks."""

    files: int
    total_bytes: int
    largest_bytes: int

    @classmethod
    def of(cls, listing_df: DataFrame) -> Self:
        stats = listing_df.agg(
            F.count("*"), F.sum("size_bytes"), F.max("size_bytes")
        ).first()
        return cls(*(value or 0 for value in stats))

    def tasks(self, spark: SparkSession) -> int:
        """Return a task count that keeps tasks short and all cores busy. Several per core reduce large-file skew."""
        cores = spark.sparkContext.defaultParallelism
        tasks_by_size = math.ceil(
            (self.total_bytes + self.files * _OPEN_COST_BYTES) / MAX_BYTES_PER_TASK
        )
        return max(
            1,
            min(self.files, cores),
            min(self.total_bytes // MIN_BYTES_PER_TASK, 4 * cores),
            tasks_by_size,
        )

    def part_bytes(self, spark: SparkSession) -> int:
        """Return the default split size: half the bytes per task."""
        return max(self.total_bytes // self.tasks(spark), MIN_BYTES_PER_TASK) // 2

    def in_parts(
        self, listing_df: DataFrame, part_bytes: int | None = None
    ) -> DataFrame:
        """Distribute the listed files across tasks, with one row per file split (`part` of `parts`).

        Files larger than `part_bytes` (default: half the bytes per task) are split by row group.
        """
        num_tasks = self.tasks(listing_df.sparkSession)
        part_bytes = part_bytes or self.part_bytes(listing_df.sparkSession)
        return _distribute_file_parts(
            listing_df,
            num_tasks,
            F.floor(F.col("size_bytes") / part_bytes).cast("int") + 1,
        )


def distribute_whole_files(listing_df: DataFrame, num_tasks: int) -> DataFrame:
    """Distribute files across tasks like `Workload.in_parts`, but without splitting them."""
    return _distribute_file_parts(listing_df, num_tasks, F.lit(1))


def _distribute_file_parts(
    listing_df: DataFrame, num_tasks: int, parts: Column
) -> DataFrame:
    return (
        listing_df.select(*LISTING_SCHEMA.fieldNames(), parts.alias("parts"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .repartitionById(
            num_tasks, F.pmod(F.hash("file_name"), F.lit(num_tasks)) + F.col("part")
        )
    )


def ensure_parallelism(files_df: DataFrame) -> DataFrame:
    """Repartition file contents across all cores, skipping the shuffle if there are already enough partitions."""
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df
        if files_df.rdd.getNumPartitions() >= cores
        else files_df.repartition(cores, "file_name")
    )
