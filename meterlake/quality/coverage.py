"""Completeness checks on the raw layer: null fields, reporting gaps, late records and unmatched zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    date_of,
    epoch_micros,
    epoch_seconds,
    in_year,
    months_late,
)
from meterlake.functions.columns import (
    explode_rows,
    floor_div,
    concat_matching_names,
    coalesce_zero,
)
from meterlake.schema import DEFAULT_YEAR, RIDE_COLUMNS

_LOCATION_COLUMNS = {"pickup": "pu_location_id", "dropoff": "do_location_id"}


def null_patterns(raw: DataFrame) -> DataFrame:
    """Count rows per vendor and combination of null columns, grouping by a bitmask that is then decoded to names."""
    null_mask = sum(
        F.isnull(name).cast("int") * (1 << bit) for bit, name in enumerate(RIDE_COLUMNS)
    )
    null_columns = concat_matching_names(
        {
            name: F.bit_get("mask", F.lit(bit)) == 1
            for bit, name in enumerate(RIDE_COLUMNS)
        }
    )
    return (
        raw.groupBy("vendor_id", null_mask.alias("mask"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("passenger_count") == 0).alias("zero_passenger_rows"),
        )
        .select(
            "vendor_id",
            null_columns.alias("null_columns"),
            "row_count",
            (
                F.col("row_count")
                / F.sum("row_count").over(Window.partitionBy("vendor_id"))
            ).alias("vendor_share"),
            "zero_passenger_rows",
        )
    )


def late_and_stray_rides(raw: DataFrame, max_months_late: int = 12) -> DataFrame:
    """Count rows per file and pickup month. A negative lag or one above `max_months_late` indicates a clock error."""
    lag_months = F.col("months_late")
    timing = (
        F.when(lag_months.isNull(), "unknown")
        .when(lag_months == 0, "on_time")
        .when(lag_months.between(1, max_months_late), "late")
        .otherwise("stray")
    )
    return (
        raw.groupBy(
            "file_month", F.trunc(date_of("pickup_ts"), "month").alias("pickup_period")
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn("months_late", months_late("pickup_period"))
        .select(
            "file_month",
            "pickup_period",
            "months_late",
            timing.alias("timing"),
            "row_count",
            (
                F.col("row_count")
                / F.sum("row_count").over(Window.partitionBy("file_month"))
            ).alias("file_share"),
        )
    )


def vendor_silent_spells(
    raw: DataFrame, year: int = DEFAULT_YEAR, min_hours: int = 6
) -> DataFrame:
    """Find gaps of at least `min_hours` between a vendor's consecutive pickups in `year`.

    Such a gap cannot fit inside a time bucket of `min_hours`, so only each bucket's first and last pickup
    are needed. This limits a vendor's window partition to a few rows per day, regardless of ride volume.
    """
    time_bucket = floor_div(epoch_seconds("pickup_ts"), min_hours * SECONDS_PER_HOUR)
    gap_micros = epoch_micros("silent_until") - epoch_micros("silent_from")
    return (
        raw.where(F.isnotnull("vendor_id") & in_year("pickup_ts", year))
        .groupBy("vendor_id", time_bucket.alias("block"))
        .agg(F.min("pickup_ts").alias("first"), F.max("pickup_ts").alias("last"))
        .select(
            "vendor_id",
            F.lag("last")
            .over(Window.partitionBy("vendor_id").orderBy("block"))
            .alias("silent_from"),
            F.col("first").alias("silent_until"),
        )
        .withColumn("silent_hours", gap_micros / (SECONDS_PER_HOUR * MICROS_PER_SECOND))
        .where(F.col("silent_hours") >= min_hours)
    )


def unknown_zone_audit(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Find pickup and drop-off zone IDs that are null, missing from the lookup, unused or without a borough."""
    endpoints = explode_rows(
        *(
            {"side": side, "location_id": F.col(name)}
            for side, name in _LOCATION_COLUMNS.items()
        )
    )
    file_range = F.min("file_month").alias("first_file"), F.max("file_month").alias(
        "last_file"
    )
    zone_usage = (
        raw.select("file_month", endpoints)
        .groupBy("side", "location_id")
        .agg(F.count("*").alias("rows"), *file_range)
    )
    sides = F.explode(F.lit(list(_LOCATION_COLUMNS))).alias("side")
    zone_lookup = zones.select(
        sides, "location_id", "borough", F.lit(True).alias("known")
    )
    finding = (
        F.when(F.isnull("location_id"), "null_id")
        .when(F.isnull("known"), "not_in_lookup")
        .when(F.isnull("rows"), "unused")
        .when(F.isnull("borough"), "no_borough")
    )
    return (
        zone_usage.join(zone_lookup, ["side", "location_id"], "full")
        .withColumns({"finding": finding, "row_count": coalesce_zero("rows")})
        .select(
            "side", "location_id", "finding", "row_count", "first_file", "last_file"
        )
        .where(F.isnotnull("finding"))
    )
