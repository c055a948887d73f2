"""Collect one row of statistics per landed file in parallel. Invalid files get an `error` and never fail the job."""

from enum import IntEnum

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from meterlake.landing import parquet_files
from meterlake.landing.folder import (
    LISTING_SCHEMA,
    Workload,
    map_files,
    ensure_parallelism,
    distribute_whole_files,
)
from meterlake.schema import build_schema
from meterlake.sources.tables import create_empty_df

_FOOTER_STATS_SCHEMA = build_schema(
    row_count=LongType(),
    row_groups=IntegerType(),
    first_codec=StringType(),
    codecs=ArrayType(StringType()),
    stored_columns=ArrayType(build_schema(name=StringType(), type=StringType())),
    type_conflict=StringType(),
    is_plain=BooleanType(),
)
# For a file that is not valid Parquet, `error` is set and all other fields are null.
FILE_STATS_SCHEMA = build_schema(
    _FOOTER_STATS_SCHEMA,
    first_pickup=TimestampNTZType(),
    last_pickup=TimestampNTZType(),
    fare_cents=LongType(),
    digest=StringType(),
    error=StringType(),
)


class InspectionDepth(IntEnum):
    """How much of each file to read. Statistics that require a deeper inspection are null."""

    FOOTER = 1  # Reads counts, codecs and columns from a few kilobytes; does not detect corrupt pages.
    PAGES = (
        2  # Also decodes every page and computes the pickup time range and fare total.
    )
    BYTES = 3  # Also hashes the file.


def is_readable() -> Column:
    return F.isnull("error")


def inspect_contents(
    files_df: DataFrame, depth: InspectionDepth = InspectionDepth.PAGES
) -> DataFrame:
    """Collect statistics for files whose contents are in the binary column `file_data`."""

    def collect_stats(row: dict) -> dict:
        try:
            return _inspect_file(
                pa.BufferReader(row["file_data"]), depth, part=0, parts=1
            )
        except parquet_files.UnusableFileError as error:
            return {"error": str(error)}

    with_size_df = ensure_parallelism(files_df).withColumn(
        "size_bytes", F.length("file_data").cast("long")
    )
    return map_files(with_size_df, collect_stats, FILE_STATS_SCHEMA)


def inspect_listing(
    listing_df: DataFrame,
    depth: InspectionDepth = InspectionDepth.PAGES,
    part_bytes: int | None = None,
) -> DataFrame:
    """Collect statistics for the listed files. Large files are split across tasks by row group."""

    def collect_stats(row: dict) -> dict:
        try:
            with parquet_files.open_file(row["folder"], row["file_name"]) as source:
                if source.size() != row["size_bytes"]:
                    raise parquet_files.UnusableFileError(
                        "it has changed since it was listed"
                    )
                return _inspect_file(source, depth, row["part"], row["parts"])
        except parquet_files.UnusableFileError as error:
            return {"error": str(error)}

    spark = listing_df.sparkSession
    workload = Workload.of(listing_df)
    if not workload.files:
        return create_empty_df(spark, build_schema(LISTING_SCHEMA, FILE_STATS_SCHEMA))
    if depth is InspectionDepth.FOOTER or workload.largest_bytes < (
        part_bytes or workload.part_bytes(spark)
    ):
        return map_files(
            distribute_whole_files(listing_df, workload.tasks(spark)),
            collect_stats,
            FILE_STATS_SCHEMA,
        ).drop("part", "parts")

    part_digests = F.sort_array(F.collect_list(F.struct("part", "digest")))["digest"]
    file_aggregations = {
        **{name: F.first(name) for name in _FOOTER_STATS_SCHEMA.fieldNames()},
        "first_pickup": F.min("first_pickup"),
        "last_pickup": F.max("last_pickup"),
        "fare_cents": F.sum("fare_cents"),
        "digest": F.nullif(F.array_join(part_digests, ""), F.lit("")),
    }
    return (
        map_files(
            workload.in_parts(listing_df, part_bytes), collect_stats, FILE_STATS_SCHEMA
        )
        .groupBy(*LISTING_SCHEMA.fieldNames())
        .agg(
            *(
                F.when(F.count("error") == 0, expr).alias(name)
                for name, expr in file_aggregations.items()
            ),
            F.min("error").alias("error"),
        )
    )


def _inspect_file(
    source: pa.NativeFile, depth: InspectionDepth, part: int, parts: int
) -> dict:
    file = parquet_files.read_footer(source)
    stats = parquet_files.get_footer_stats(file)
    if depth >= InspectionDepth.PAGES:
        stats |= parquet_files.compute_content_stats(file, part, parts)
    if depth >= InspectionDepth.BYTES:
        stats["digest"] = parquet_files.digest(source, part, parts)
    return stats
