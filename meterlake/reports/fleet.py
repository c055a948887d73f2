"""Fleet activity, measured as the number of concurrent rides."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import date_of, midnight, minute_of_day
from meterlake.functions.columns import explode_rows
from meterlake.operators.gaps import build_date_spine
from meterlake.operators.ranking import sum_before
from meterlake.schema import DEFAULT_YEAR


def peak_rides_in_progress(rides: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute peak concurrent rides, the time of the peak and the count at midnight for each day of `year`.

    The running sum over pickup and drop-off events is computed in stages, so no window partition sorts more than a
    minute of events: timestamps roll up into minutes, minutes into days, and only days are summed across the year.
    """
    timestamp_deltas = (
        _build_delta_events(rides, year)
        .groupBy("at")
        .agg(F.sum("change").alias("net"))
        .select(
            date_of("at").alias("ride_date"),
            minute_of_day("at").alias("minute"),
            "net",
            F.col("net").alias("peak"),
            F.col("net").alias("opening"),
            F.col("at").alias("peak_at"),
        )
    )
    daily_spans = _roll_up_spans(
        _roll_up_spans(timestamp_deltas, ["ride_date", "minute"]), ["ride_date"]
    )
    carryover = sum_before("net", [F.year("ride_date")], ["ride_date"])
    peak = carryover + F.col("peak")
    return daily_spans.select(
        "ride_date",
        peak.alias("peak_rides"),
        F.when(peak > 0, F.col("peak_at")).alias("peak_at"),
        (carryover + F.col("opening")).alias("in_progress_at_start"),
    )


def _build_delta_events(rides: DataFrame, year: int) -> DataFrame:
    """Emit +1 per pickup, -1 per drop-off and 0 at each midnight. Pickups before `year` are clamped to its start."""
    start = midnight(date(year, 1, 1))
    end = midnight(date(year + 1, 1, 1))
    ride_events = (
        rides.where((F.col("pickup_ts") < end) & (F.col("dropoff_ts") > start))
        .select(
            explode_rows(
                {"at": F.greatest("pickup_ts", start), "change": 1},
                {"at": F.col("dropoff_ts"), "change": -1},
            )
        )
        .where(F.col("at") < end)
    )
    midnight_events = build_date_spine(rides.sparkSession, year, "day").select(
        F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change")
    )
    return ride_events.unionByName(midnight_events)


def _roll_up_spans(spans: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Roll up consecutive time spans into one span per group.

    Values are relative to the count before the span: `net` at its end, `opening` after its first timestamp,
    and `peak`, first reached at `peak_at`. Spans do not overlap, so `peak_at` also serves as the sort key.
    """
    return (
        spans.withColumn(
            "peak", F.col("peak") + sum_before("net", group_columns, ["peak_at"])
        )
        .withColumn("highest", F.max("peak").over(Window.partitionBy(*group_columns)))
        .groupBy(*group_columns)
        .agg(
            F.sum("net").alias("net"),
            F.max("peak").alias("peak"),
            F.min_by("opening", "peak_at").alias("opening"),
            F.min(F.when(F.col("peak") == F.col("highest"), F.col("peak_at"))).alias(
                "peak_at"
            ),
        )
    )
