"""Audit of conflicting values among duplicate rides, which deduplication discards."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import concat_matching_names
from meterlake.operators.by_month import MonthSizes
from meterlake.operators.dedup import RIDE_KEY_BY_TIME
from meterlake.schema import RIDE_NON_KEY_COLUMNS, RIDE_KEY

# Each task sorts its rows (about 220 bytes each), then sorts the duplicates again to find distinct versions.
ROWS_PER_TASK = 200_000


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return one row per duplicate ride key with its row, file and version counts and its conflicting columns.

    Full rows are scanned once, after a key count that sizes the partitions. Only duplicates are compared.
    They are first reduced to distinct versions, which distributes a key with many versions across all tasks.
    """
    candidates = _find_duplicate_candidates(raw)
    versions = candidates.groupBy(*RIDE_KEY_BY_TIME, *RIDE_NON_KEY_COLUMNS).agg(
        F.count("*").alias("rows"),
        F.min("row_id").alias("row_id"),
        F.collect_set("file_month").alias("months"),
    )
    is_first_version_row = F.col("month_no") == 0
    return (
        versions.select(
            "*", F.posexplode_outer("months").alias("month_no", "file_month")
        )
        .fillna({"month_no": 0})
        .groupBy(*RIDE_KEY_BY_TIME)
        .agg(
            F.sum(F.when(is_first_version_row, F.col("rows"))).alias("copies"),
            F.min("row_id").alias("first_row_id"),
            F.size(F.collect_set("file_month")).cast("long").alias("files"),
            F.count_if(is_first_version_row).alias("versions"),
            concat_matching_names(
                {name: _has_multiple_values(name) for name in RIDE_NON_KEY_COLUMNS}
            ).alias("differing_columns"),
        )
        .where(F.col("copies") > 1)
        .select(
            *RIDE_KEY,
            "copies",
            "first_row_id",
            "files",
            "versions",
            "differing_columns",
        )
    )


def _find_duplicate_candidates(raw: DataFrame) -> DataFrame:
    """Return all rows with a duplicate ride key, plus rare hash collisions, in partitions of bounded size.

    Hot keys are kept without counting, so their rows are spread across all partitions to avoid skew.
    """
    month_sizes = MonthSizes.of(raw)
    num_partitions = max(
        raw.sparkSession.sparkContext.defaultParallelism,
        math.ceil(sum(month_sizes.rows.values()) / ROWS_PER_TASK),
    )
    is_hot_key = month_sizes.is_frequent()
    return (
        raw.withColumn(
            "_group",
            F.when(is_hot_key, F.col("row_id")).otherwise(F.xxhash64(*RIDE_KEY)),
        )
        .repartition(num_partitions, "_group")
        .withColumn("_rows", F.count("*").over(Window.partitionBy("_group")))
        .where((F.col("_rows") > 1) | is_hot_key)
        .drop("_group", "_rows")
    )


def _has_multiple_values(name: str) -> Column:
    """Return an aggregate that checks whether a column has multiple distinct values, counting null as a value."""
    return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
