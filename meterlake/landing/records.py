"""Validate landed files and read the valid ones with Spark's Parquet source.

On a corrupt file, Spark either fails the job or silently skips the corrupt data. Every file is therefore decoded
once on an executor first, and only valid files are read. If a validated file still fails to read, the job fails.
"""

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterlake.landing import parquet_files
from meterlake.landing.folder import LISTING_SCHEMA, map_files
from meterlake.landing.inspection import InspectionDepth, inspect_listing, is_readable
from meterlake.schema import (
    LANDED_RECORDS_SCHEMA,
    SOURCE_COLUMN_NAMES,
    RIDE_SCHEMA,
    build_schema,
)
from meterlake.session import clone_session
from meterlake.sources.paths import StoragePath
from meterlake.sources.scratch import scratch_path
from meterlake.sources.tables import create_empty_df

_SOURCE_SCHEMA = build_schema(
    **{SOURCE_COLUMN_NAMES[field.name]: field.dataType for field in RIDE_SCHEMA}
)
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
_READ_OPTIONS = {
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
    # Downloads have no Hadoop checksum files, and the checksum lookup fails on local file names containing a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def check_files(listing_df: DataFrame, part_bytes: int | None = None) -> DataFrame:
    """Validate the listed files, adding `row_count` or `error`, and `is_plain`. Callers should materialize the result."""
    stats_df = inspect_listing(
        listing_df, InspectionDepth.PAGES, part_bytes
    ).withColumn("error", F.coalesce("error", "type_conflict"))
    row_count = F.when(is_readable(), F.col("row_count")).alias("row_count")
    return stats_df.select(*LISTING_SCHEMA.fieldNames(), row_count, "error", "is_plain")


def prepare_readable_paths(checked_df: DataFrame) -> list[str]:
    """Return the paths to scan for the valid, non-empty files in `checked_df`.

    Files that Spark cannot read directly, e.g. those with nanosecond timestamps, are copied to a compatible format.
    """
    valid_df = checked_df.where(F.col("row_count") > 0).select(
        "folder", "file_name", "is_plain"
    )
    files = valid_df.collect()
    compatible_files = [file for file in files if file.is_plain]
    copies = (
        _write_compatible_copies(valid_df.where(~F.col("is_plain"))).collect()
        if len(compatible_files) < len(files)
        else []
    )
    return [
        f"{unquote(file.folder)}/{file.file_name}" for file in compatible_files + copies
    ]


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return a Parquet scan of the files at `paths`, conforming to `LANDED_RECORDS_SCHEMA`.

    Spark's reader matches column names case-insensitively, widens integers and fills missing columns with nulls.
    """
    # Cap the listing parallelism; by default Spark launches one listing task per file.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    session = clone_session(spark, listing_conf)

    # Hadoop cannot escape glob characters in a name with a colon, and Spark can disable globbing only for a single path.
    unescapable_paths = {
        path
        for path in paths
        if _GLOB_CHARACTER.search(path) and ":" in path.rpartition("/")[2]
    }
    scans = [
        _scan(session, [path], __globPaths__="false")
        for path in sorted(unescapable_paths)
    ]
    if escaped_paths := [
        _GLOB_CHARACTER.sub(r"\\\g<0>", path)
        for path in paths
        if path not in unescapable_paths
    ]:
        scans.append(_scan(session, escaped_paths))
    return reduce(DataFrame.union, scans, create_empty_df(spark, LANDED_RECORDS_SCHEMA))


def _scan(spark: SparkSession, paths: list[str], **options: str) -> DataFrame:
    encoded_name = F.col("_metadata.file_name")
    decoded_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    source_df = (
        spark.read.schema(_SOURCE_SCHEMA)
        .options(**_READ_OPTIONS, **options)
        .parquet(*paths)
    )
    return source_df.select(
        F.when(encoded_name.contains("%"), decoded_name)
        .otherwise(encoded_name)
        .alias("file_name"),
        F.col("_metadata.row_index").alias("record_no"),
        *(
            F.col(source_name).alias(name)
            for name, source_name in SOURCE_COLUMN_NAMES.items()
        ),
    )


def _write_compatible_copies(files_df: DataFrame) -> DataFrame:
    spark = files_df.sparkSession
    target_path = StoragePath(spark, scratch_path(spark, "plain-copies"))
    target_path.make_folder()
    target_uri = target_path.uri()

    def convert_file(row: dict) -> dict:
        with (
            parquet_files.open_file(row["source"], row["file_name"]) as source,
            parquet_files.new_file(target_uri, row["file_name"]) as sink,
        ):
            parquet_files.write_with_declared_schema(
                parquet_files.read_footer(source), sink
            )
        return {"folder": target_uri}

    repartitioned_df = files_df.withColumnRenamed("folder", "source").repartition(
        spark.sparkContext.defaultParallelism
    )
    return map_files(repartitioned_df, convert_file, build_schema(folder=StringType()))
