"""Streaming ingestion from the landing directory."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from meterlake.landing.audits import log_failures
from meterlake.landing.folder import LISTING_SCHEMA, list_folder, look_up_files
from meterlake.landing.ingest import FILES_PER_LOAD, load_files
from meterlake.landing.raw_layer import RawLayer
from meterlake.schema import build_schema
from meterlake.session import clone_session
from meterlake.sources.layer import Layer
from meterlake.sources.scratch import materialize, scratch_scope
from meterlake.streaming.feeds import NO_FILE_AGE_LIMIT_OPTIONS, StreamConfig

SWEEP_SECONDS = 3_600

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_VERSION_KEY = ["file_name", "size_bytes", "landed_at"]
_SKIPPED_FILES_SCHEMA = build_schema(
    **{name: LISTING_SCHEMA[name].dataType for name in _FILE_VERSION_KEY},
    error=StringType(),
    status=StringType(),
)


def skipped_files_layer(spark: SparkSession, path: str) -> Layer:
    """Return the layer that tracks landed files that produced no rows, partitioned by `status`: 'failed' or 'empty'."""
    return Layer(spark, path, _SKIPPED_FILES_SCHEMA, ["status"])


def watch_landing(
    landing_dir: str, raw_layer: RawLayer, skipped_layer: Layer, config: StreamConfig
) -> StreamingQuery:
    """Append the records of each data file that arrives in `landing_dir` to `raw_layer`, exactly once.

    The stream carries only file names, so a bad file is recorded in `skipped_layer` instead of failing the query.
    It is retried on the next batch or restart once its size or timestamp changes, e.g. when its download completes.

    Spark's file source skips zero-byte files. The directory is swept for them at startup, on an empty batch,
    and on the first batch after `SWEEP_SECONDS` have elapsed; no other batch lists the directory.
    """
    last_sweep_time = 0.0

    def find_unloaded_files() -> DataFrame:
        nonlocal last_sweep_time
        last_sweep_time = time.monotonic()
        return raw_layer.lacking(list_folder(raw_layer.spark, landing_dir))

    def ingest_files(file_names_df: DataFrame) -> None:
        skipped_df = skipped_layer.read()
        listing_df = look_up_files(
            skipped_df.select("file_name").union(file_names_df), landing_dir
        )
        pending_df = materialize(
            listing_df.join(skipped_df, _FILE_VERSION_KEY, "left_anti"), "arrivals"
        )
        if pending_df.isEmpty():
            return
        report_df = load_files(pending_df, raw_layer)
        log_failures(report_df)
        newly_skipped_df = report_df.where(
            F.col("status").isin("failed", "empty")
        ).select(*skipped_df.columns)
        if skipped_df.join(pending_df, "file_name", "left_semi").isEmpty():
            skipped_layer.append(newly_skipped_df)
        else:
            skipped_layer.overwrite(
                skipped_df.join(pending_df, "file_name", "left_anti").union(
                    newly_skipped_df
                )
            )

    def process_batch(batch_df: DataFrame) -> None:
        should_sweep = (
            time.monotonic() - last_sweep_time > SWEEP_SECONDS or batch_df.isEmpty()
        )
        ingest_files(
            batch_df.union(find_unloaded_files().select("file_name"))
            if should_sweep
            else batch_df
        )

    with scratch_scope():
        ingest_files(
            find_unloaded_files().where(F.col("size_bytes") == 0).select("file_name")
        )

    # By default, the source launches one listing task per new file and one scan task per 32 files just to read names.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": raw_layer.spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": 16 << 10,
    }
    file_name_stream = (
        clone_session(raw_layer.spark, listing_conf)
        .readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            pathGlobFilter="*.parquet",
            maxFilesPerTrigger=FILES_PER_LOAD,
            **NO_FILE_AGE_LIMIT_OPTIONS,
        )
        .load(landing_dir)
        .select(F.substring_index("path", "/", -1).alias("file_name"))
    )
    return config.start(file_name_stream, process_batch)
