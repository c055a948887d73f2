"""A persisted monthly revenue summary that is adjusted for corrections without re-aggregating all rides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from meterlake.cleaning.rules import DOCUMENTED_RULES, RuleSet
from meterlake.cleaning.transform import process_by_month
from meterlake.corrections.updates import latest_per_ride
from meterlake.functions.clock import pickup_calendar
from meterlake.functions.columns import coalesce_zero
from meterlake.functions.money import cents_or_zero
from meterlake.operators.joins import join_null_safe, prefilter_by_keys
from meterlake.plans.incremental import Footprint
from meterlake.schema import (
    PICKUP_CALENDAR_SCHEMA,
    PICKUP_MONTH_COLUMNS,
    RIDE_SCHEMA,
    RIDE_KEY,
    build_schema,
)
from meterlake.sources.layer import Layer
from meterlake.sources.scratch import materialize

_BASELINE_COLUMNS = ("rides_before", "cents_before")
_ADJUSTMENT_COLUMNS = ("inserted", "removed", "cents_change")
_SUMMARY_SCHEMA = build_schema(
    pickup_month=IntegerType(),
    **dict.fromkeys(_BASELINE_COLUMNS + _ADJUSTMENT_COLUMNS, LongType()),
    pickup_year=IntegerType(),
)
_LEDGER_SCHEMA = build_schema(
    PICKUP_CALENDAR_SCHEMA,
    **{name: RIDE_SCHEMA[name].dataType for name in RIDE_KEY},
    old_cents=LongType(),
)


class RevenueSummary:
    """Ride counts and billed cents per pickup month, stored under `path`.

    Baseline totals and adjustments are stored in separate columns. A restatement overwrites the adjustments
    instead of accumulating them, so it is idempotent. A ledger, partitioned by month and sorted by day, records
    each ride's baseline amount, so a restatement reads only the affected days.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: RuleSet = DOCUMENTED_RULES
    ):
        self.layer = Layer(spark, f"{path}/summary", _SUMMARY_SCHEMA, ["pickup_year"])
        self.ledger = Layer(
            spark,
            f"{path}/ledger",
            _LEDGER_SCHEMA,
            PICKUP_MONTH_COLUMNS,
            sort_columns=["pickup_date"],
        )
        self.rules = rules

    def build(self, raw: DataFrame) -> None:
        """Write the ledger and baseline totals for the clean rides in `raw`."""
        rides = process_by_month(raw, self.rules).withColumn(
            "old_cents", cents_or_zero("total_amount")
        )
        self.ledger.overwrite(rides, rebalance=False)
        self.layer.overwrite(
            self.ledger.read()
            .groupBy(*PICKUP_MONTH_COLUMNS)
            .agg(
                F.count("*").alias("rides_before"),
                F.sum("old_cents").alias("cents_before"),
            )
            .withColumns(dict.fromkeys(_ADJUSTMENT_COLUMNS, F.lit(0).cast("long")))
        )

    def restate(self, updates: DataFrame) -> None:
        """Recompute the adjustments from `updates`, which must include all corrections since `build`."""
        baseline = self.layer.read().select(*PICKUP_MONTH_COLUMNS, *_BASELINE_COLUMNS)
        self.layer.overwrite(
            baseline.unionByName(self._effects(updates), allowMissingColumns=True)
            .groupBy(*PICKUP_MONTH_COLUMNS)
            .agg(
                *(
                    coalesce_zero(F.sum(name)).alias(name)
                    for name in _BASELINE_COLUMNS + _ADJUSTMENT_COLUMNS
                )
            )
        )

    def statement(self, year: int) -> DataFrame:
        """Return the totals before and after corrections for each month of `year` that has rides."""
        return (
            self.layer.read()
            .where(
                (F.col("pickup_year") == year)
                & (F.col("rides_before") + F.col("inserted") > 0)
            )
            .select(
                "pickup_month",
                "rides_before",
                "inserted",
                "removed",
                (F.col("rides_before") + F.col("inserted") - F.col("removed")).alias(
                    "rides_after"
                ),
                "cents_before",
                (F.col("cents_before") + F.col("cents_change")).alias("cents_after"),
            )
        )

    def _effects(self, updates: DataFrame) -> DataFrame:
        """Return each corrected ride's adjustment to its monthly totals. A null amount means the ride is absent."""
        billed_cents = cents_or_zero("total_amount")
        old_cents = F.col("old_cents")
        new_cents = F.col("new_cents")
        is_valid_upsert = ~F.col("is_deleted") & self.rules.passes()
        latest_updates = latest_per_ride(updates.where(F.isnotnull("pickup_ts")))
        new_amounts = materialize(
            latest_updates.select(
                *RIDE_KEY, F.when(is_valid_upsert, billed_cents).alias("new_cents")
            ),
            "decisions",
        )
        extent = Footprint.of(new_amounts, self.ledger)
        old_amounts = prefilter_by_keys(
            extent.read(self.ledger),
            new_amounts,
            RIDE_KEY,
            sum(extent.sizes.rows.values()),
        )
        return (
            join_null_safe(
                new_amounts, old_amounts.select(*RIDE_KEY, old_cents), RIDE_KEY, "left"
            )
            .withColumns(pickup_calendar())
            .select(
                *PICKUP_MONTH_COLUMNS,
                (old_cents.isNull() & new_cents.isNotNull())
                .cast("long")
                .alias("inserted"),
                (old_cents.isNotNull() & new_cents.isNull())
                .cast("long")
                .alias("removed"),
                (coalesce_zero(new_cents) - coalesce_zero(old_cents)).alias(
                    "cents_change"
                ),
            )
        )
