"""Arithmetic on wall-clock (`TIMESTAMP_NTZ`) timestamps.

`date_trunc` and `timestampdiff` convert through the session time zone, which shifts timestamps around
DST transitions. The expressions here are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def midnight(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def date_of(ts: str) -> Column:
    return F.col(ts).cast("date")


def in_year(ts: str, year: int) -> Column:
    return (F.col(ts) >= midnight(date(year, 1, 1))) & (
        F.col(ts) < midnight(date(year + 1, 1, 1))
    )


def epoch_micros(ts: str) -> Column:
    return F.expr(f"({ts} - {_EPOCH}) DIV INTERVAL '0.000001' SECOND")


def epoch_seconds(ts: str) -> Column:
    """Return seconds since the Unix epoch, rounded down. `unix_timestamp` alone rounds pre-epoch timestamps up."""
    return F.expr(
        f"unix_timestamp({ts}) - IF({ts} < {_EPOCH} AND extract(SECOND FROM {ts}) % 1 > 0, 1, 0)"
    )


def minute_of_day(ts: str) -> Column:
    return (F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY)) / 60).cast("int")


def slot_start(ts: str, slot_minutes: int) -> Column:
    """Floor `ts` to the start of its time slot. Slots are `slot_minutes` long and aligned to midnight."""
    minute = minute_of_day(ts)
    return F.timestamp_add(
        "MINUTE", minute - minute % slot_minutes, date_of(ts).cast("timestamp_ntz")
    )


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(ts: str) -> Column:
    return iso_weekday(date_of(ts)) >= 6


def trip_seconds() -> Column:
    """Return the ride duration in seconds, flooring both timestamps to whole seconds first."""
    return epoch_seconds("dropoff_ts") - epoch_seconds("pickup_ts")


def trip_minutes() -> Column:
    """Return the ride duration in minutes, rounded to two decimal places.

    Whole seconds never fall halfway between two hundredths of a minute, so `rint` matches `round`
    while avoiding a per-row decimal conversion.
    """
    return F.rint(trip_seconds() * 100 / 60) / 100


def pickup_calendar() -> dict[str, Column]:
    """Return the date columns used to partition and cluster stored rides."""
    pickup_date = date_of("pickup_ts")
    return {
        "pickup_date": pickup_date,
        "pickup_year": F.year(pickup_date),
        "pickup_month": F.month(pickup_date),
    }


def months_late(pickup_col: str = "pickup_ts") -> Column:
    """Return the number of calendar months from pickup to `file_month`; negative if the pickup is in a later month."""
    return F.expr(
        f"(year(file_month) - year({pickup_col})) * 12 + month(file_month) - month({pickup_col})"
    )
