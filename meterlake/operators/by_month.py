"""Deduplicate rides and partition them by pickup month in a single shuffle.

Shuffling by ride key scatters every month across all tasks, so writing month partitions would need a second
shuffle of full rows. Instead, rows are first counted using only their key columns. Each month gets a contiguous
range of offsets, the offsets are split into equal-sized tasks, and a hash of the ride key assigns each row an
offset in its month's range. Duplicates of a ride are therefore co-located in one task, a large month spans many
tasks, and a small month stays in one.
"""

import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import cycle
from typing import Self

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import any_of
from meterlake.operators.dedup import (
    RIDE_KEY_BY_TIME,
    deduplicate_by_key,
    first_per_ride,
)
from meterlake.schema import RIDE_KEY

MIN_ROWS_PER_TASK = 20_000
# A task buffers its rides in two sorts at once (by key and by day), using about 550 bytes per ride in total.
MAX_ROWS_PER_TASK = 500_000
# Fraction of rows sampled to detect hot keys: rides with too many duplicates for one task.
SAMPLED_SHARE = 0.001

# After `MonthSizes.deal_out`, a window partitioned by these columns covers one ride's rows and needs no shuffle.
SALTED_RIDE_KEY = (*RIDE_KEY_BY_TIME, "_task")

_MONTH_NO = "coalesce(year(pickup_ts) * 12 + month(pickup_ts), 0)"
_RIDE_HASH = f"xxhash64({', '.join(RIDE_KEY)})"


def pickup_month_no() -> Column:
    """Encode the pickup year and month as a single integer, or 0 if the pickup time is null."""
    return F.expr(_MONTH_NO)


def in_pickup_months(month_nos: Collection[int]) -> Column:
    """Build a filter for these months as `pickup_ts` ranges, which unlike a derived month push down to Parquet."""

    def month_start(month_no: int) -> Column:
        year, month = divmod(month_no - 1, 12)
        return F.expr(f"make_timestamp_ntz({year}, {month + 1}, 1, 0, 0, 0)")

    months = set(month_nos) - {0}
    starts = sorted(month_no for month_no in months if month_no - 1 not in months)
    ends = sorted(month_no + 1 for month_no in months if month_no + 1 not in months)
    pickup = F.col("pickup_ts")
    ranges = [
        (pickup >= month_start(start)) & (pickup < month_start(end))
        for start, end in zip(starts, ends)
    ]
    return any_of([*ranges, pickup.isNull()] if 0 in month_nos else ranges)


def count_pickups(
    rides: DataFrame, *group_cols: str, across_groups: bool = False
) -> DataFrame:
    """Count `rows` per `month_no` and `group_cols`, and estimate the largest duplicate count as `busiest_ride`.

    `frequent_rides` lists the key hashes of rides whose duplicates would fill over half of the smallest task.
    With `across_groups`, a ride's duplicates are counted across all groups.
    """
    sampled_key = f"IF(rand(0) < {SAMPLED_SHARE}, {_RIDE_HASH}, NULL) AS ride"
    sampled_count = (
        F.sum("count").over(Window.partitionBy("month_no", "ride"))
        if across_groups
        else F.col("count")
    )
    estimated_count = F.expr("IF(ride IS NULL, 0, sampled)") / SAMPLED_SHARE
    is_frequent = estimated_count > min(MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK) / 2
    return (
        rides.selectExpr(*group_cols, f"{_MONTH_NO} AS month_no", sampled_key)
        .groupBy(*group_cols, "month_no", "ride")
        .count()
        .withColumn("sampled", sampled_count)
        .groupBy(*group_cols, "month_no")
        .agg(
            F.sum("count").alias("rows"),
            F.max(estimated_count).alias("busiest_ride"),
            F.collect_list(F.when(is_frequent, F.col("ride"))).alias("frequent_rides"),
        )
    )


@dataclass(frozen=True)
class MonthSizes:
    """Row counts per pickup month, keyed by `month_no`. They only affect partitioning, never results."""

    rows: Mapping[int, int]
    busiest_ride: float
    frequent_rides: frozenset[int] = frozenset()

    @classmethod
    def of(cls, rides: DataFrame) -> Self:
        return cls.from_counts(count_pickups(rides).collect())

    @classmethod
    def from_counts(cls, counts: Sequence[Row]) -> Self:
        """Aggregate the collected output of `count_pickups`."""
        rows_by_month = Counter()
        for row in counts:
            rows_by_month[row.month_no] += row.rows
        frequent_rides = frozenset(
            ride_hash for row in counts for ride_hash in row.frequent_rides
        )
        return cls(
            rows_by_month,
            max((row.busiest_ride for row in counts), default=0),
            frequent_rides,
        )

    def __add__(self, other: Self) -> Self:
        """Combine the sizes of two tables. `busiest_ride` is summed because both may refer to the same ride."""
        rows_by_month = Counter(self.rows) + Counter(other.rows)
        return MonthSizes(
            rows_by_month,
            self.busiest_ride + other.busiest_ride,
            self.frequent_rides | other.frequent_rides,
        )

    def only(self, month_nos: Collection[int]) -> Self:
        return replace(
            self,
            rows={
                month_no: size
                for month_no, size in self.rows.items()
                if month_no in month_nos
            },
        )

    def thin_out(self, rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
        """Deduplicate the frequent rides, keeping the first row by `order`, if any of them could overload a task."""
        _, rows_per_task = self.tasks(rows.sparkSession.sparkContext.defaultParallelism)
        if not self.frequent_rides or self.busiest_ride <= rows_per_task / 2:
            return rows
        # `first_per_ride` drops duplicates before the shuffle, but its task size grows with its input, so apply
        # it only to the frequent rides.
        return rows.where(~self.is_frequent()).unionByName(
            first_per_ride(rows.where(self.is_frequent()), order)
        )

    def is_frequent(self) -> Column:
        """Return whether a row's ride key hash is in `frequent_rides`."""
        hashes = ", ".join(f"{ride_hash}L" for ride_hash in sorted(self.frequent_rides))
        return F.expr(f"{_RIDE_HASH} IN ({hashes})") if hashes else F.lit(False)

    def deal_out(self, rides: DataFrame) -> DataFrame:
        """Repartition `rides` so that a ride's rows share one `_task` and each task covers few months."""
        num_tasks, rows_per_task = self.tasks(
            rides.sparkSession.sparkContext.defaultParallelism
        )
        range_entries = []
        start = 0
        small_month_tasks = cycle(reversed(range(num_tasks)))
        for month_no, size in sorted(
            self.rows.items(), key=lambda item: (-item[1], item[0])
        ):
            if size > rows_per_task / 4:
                range_entries.append(f"{month_no}, array({start}L, {size}L)")
                start += size
            else:
                range_entries.append(
                    f"{month_no}, array({next(small_month_tasks) * rows_per_task}L, 1L)"
                )
        range_lookup = (
            f"try_element_at(map({', '.join(range_entries)}), {_MONTH_NO})"
            if range_entries
            else "NULL"
        )
        month_range = F.expr(
            f"coalesce({range_lookup}, array(0L, {num_tasks * rows_per_task}L))"
        )
        offset = month_range[0] + F.pmod(F.xxhash64(*RIDE_KEY), month_range[1])
        return rides.withColumn(
            "_task", (offset / rows_per_task).cast("int")
        ).repartitionById(num_tasks, "_task")

    def tasks(self, cores: int) -> tuple[int, int]:
        """Return the number of tasks and the number of rows per task."""
        total = sum(self.rows.values())
        num_tasks = max(
            1,
            math.ceil(total / MAX_ROWS_PER_TASK),
            min(cores, total // MIN_ROWS_PER_TASK + len(self.rows)),
        )
        return num_tasks, min(
            MAX_ROWS_PER_TASK, max(MIN_ROWS_PER_TASK, math.ceil(total / num_tasks))
        )


def first_per_ride_by_month(
    rows: DataFrame, order: Sequence[Column | str], sizes: MonthSizes | None = None
) -> DataFrame:
    """Deduplicate like `first_per_ride`, partitioning the result so that writing by month needs no further shuffle.

    Pass `sizes` if they are already known, or can be computed from a table that is cheaper to scan than `rows`.
    """
    sizes = sizes or MonthSizes.of(rows)
    return deduplicate_by_key(
        sizes.deal_out(sizes.thin_out(rows, order)), SALTED_RIDE_KEY, order
    ).drop("_task")
