"""Readers for input tables, each stored in the data directory as a `<name>.parquet` file or directory."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.schema import (
    LANDING_FILES_SCHEMA,
    RAW_RIDES_SCHEMA,
    RIDE_UPDATES_SCHEMA,
    ZONES_SCHEMA,
)

# About one million stored rides, which need ten times this size in memory when sorted.
SHORT_SCAN_BYTES = 32 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw layer: all rows of the monthly files, uncleaned and numbered in load order by `row_id`."""
    return read_table(spark, data_dir, "rides", RAW_RIDES_SCHEMA)


def read_reissued_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rides from the monthly files that the publisher reissued."""
    return read_table(spark, data_dir, "reissued_rides", RAW_RIDES_SCHEMA)


def read_ride_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read corrections to individual rides, which are delivered at least once and may be out of order."""
    return read_table(spark, data_dir, "ride_updates", RIDE_UPDATES_SCHEMA)


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read downloaded files with their binary content, one row per file."""
    return read_table(spark, data_dir, "landing_files", LANDING_FILES_SCHEMA)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table of zone names and boroughs."""
    return read_table(spark, data_dir, "zones", ZONES_SCHEMA)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap each task's input split at about `SHORT_SCAN_BYTES`, or one row group if that is larger.

    Use for jobs that sort or group their input with no preceding shuffle, where split size determines task memory.
    """
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(conf_key)
    size, unit = re.match(r"(\d+)([kmgtp]?)", original_value.strip().lower()).groups()
    spark.conf.set(
        conf_key, min(SHORT_SCAN_BYTES, int(size) * 1024 ** "bkmgtp".index(unit))
    )
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)
