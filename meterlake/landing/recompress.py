"""Recompress landed files to snappy for readers that do not support the publisher's codec."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from meterlake.landing import parquet_files
from meterlake.landing.folder import (
    LISTING_SCHEMA,
    MIN_BYTES_PER_TASK,
    Workload,
    is_data_file,
    map_files,
)
from meterlake.schema import build_schema
from meterlake.sources.paths import StoragePath
from meterlake.sources.scratch import materialize

_RESULT_SCHEMA = build_schema(
    action=StringType(), new_size=LongType(), row_count=LongType(), error=StringType()
)


def recompress(
    listing_df: DataFrame, target_path: str, check_types: bool = False
) -> DataFrame:
    """Write a snappy copy of each listed data file that needs one to `target_path`, unless the copy already exists.

    Source files are never modified, so a failure cannot corrupt them. Returns the updated listing of the
    data files, each pointing at its snappy copy if it has one, with an `action` ('rewritten', 'skipped' or
    'failed') and any `error`. With `check_types`, files incompatible with the ride schema also fail, so that
    a stale copy cannot shadow a corrected download later, and decoded files get a `row_count`, which lets
    the ingest skip validating them.
    """
    folder = StoragePath(listing_df.sparkSession, target_path)
    folder.make_folder()
    target_uri = folder.uri()

    def recompress_file(row: dict) -> dict:
        name = row["file_name"]
        existing_size = parquet_files.file_size(target_uri, name)
        try:
            with parquet_files.open_file(
                row["folder"] if existing_size is None else target_uri, name
            ) as source:
                file = parquet_files.read_footer(source)
                if check_types:
                    parquet_files.check_ride_types(file)
                stats = parquet_files.get_footer_stats(file)
                row_count = (
                    stats["row_count"] if check_types and stats["is_plain"] else None
                )
                if set(stats["codecs"]) <= {parquet_files.TARGET_CODEC}:
                    # Defer validation of large files to the ingest, which splits it across tasks.
                    if row_count is None or source.size() > MIN_BYTES_PER_TASK:
                        return {"action": "skipped", "new_size": existing_size}
                    parquet_files.compute_content_stats(file, part=0, parts=1)
                    return {
                        "action": "skipped",
                        "new_size": existing_size,
                        "row_count": row_count,
                    }
                if existing_size is not None:
                    raise parquet_files.UnusableFileError(
                        "the target folder holds another file of that name"
                    )
                with parquet_files.new_file(target_uri, name) as sink:
                    parquet_files.write_recompressed(file, sink)
                    return {
                        "action": "rewritten",
                        "new_size": sink.tell(),
                        "row_count": row_count,
                    }
        except parquet_files.UnusableFileError as error:
            return {"action": "failed", "error": str(error)}

    files_df = listing_df.where(is_data_file()).select(*LISTING_SCHEMA.fieldNames())
    num_tasks = Workload.of(files_df).tasks(listing_df.sparkSession)
    # A rewrite cannot be split across tasks, so assign whole files round-robin, largest first.
    partition_id = F.pmod(
        F.monotonically_increasing_id() + F.hash(F.spark_partition_id()),
        F.lit(num_tasks),
    ).cast("int")
    assigned_df = files_df.sortWithinPartitions(
        F.desc("size_bytes"), "file_name"
    ).withColumn("turn", partition_id)
    result_df = map_files(
        assigned_df.repartitionById(num_tasks, "turn").drop("turn"),
        recompress_file,
        _RESULT_SCHEMA,
    )
    return materialize(_use_recompressed_paths(result_df, target_uri), "recompressed")


def _use_recompressed_paths(files_df: DataFrame, target_uri: str) -> DataFrame:
    folder = F.when(F.isnotnull("new_size"), target_uri).otherwise(F.col("folder"))
    return files_df.withColumns(
        {"folder": folder, "size_bytes": F.coalesce("new_size", "size_bytes")}
    ).drop("new_size")
