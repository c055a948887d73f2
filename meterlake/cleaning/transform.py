"""The transformation job: clean, deduplicate, enrich and write rides partitioned by pickup month."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from meterlake.cleaning.rules import DOCUMENTED_RULES, RuleSet
from meterlake.functions.bands import day_part
from meterlake.functions.clock import pickup_calendar, trip_minutes
from meterlake.operators.by_month import (
    MonthSizes,
    count_pickups,
    first_per_ride_by_month,
)
from meterlake.operators.dedup import first_per_ride
from meterlake.schema import (
    LINEAGE_SCHEMA,
    PICKUP_MONTH_COLUMNS,
    PROCESSED_RIDES_SCHEMA,
)
from meterlake.sources.layer import MAX_ROWS_PER_FILE, Layer

logger = logging.getLogger(__name__)

LOAD_ORDER = ("row_id",)
# Use when monthly files are loaded or issued independently, so row_id only orders rows within a file.
FILE_ORDER = ("file_month", "row_id")


@dataclass(frozen=True)
class TransformCounts:
    rows_read: int
    rows_kept: int

    @property
    def rows_removed(self) -> int:
        return self.rows_read - self.rows_kept

    def __str__(self) -> str:
        return f"{self.rows_read} rows read, {self.rows_kept} kept, {self.rows_removed} removed"


def processed_layer(
    spark: SparkSession, path: str, max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> Layer:
    """Return the processed layer, partitioned by pickup year and month, with each file sorted by pickup date."""
    return Layer(
        spark,
        path,
        PROCESSED_RIDES_SCHEMA,
        PICKUP_MONTH_COLUMNS,
        ["pickup_date"],
        max_rows_per_file,
    )


def clean(
    raw: DataFrame, rules: RuleSet = DOCUMENTED_RULES, order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the first valid row per ride. Filtering runs first, so an invalid row never displaces a valid one."""
    return first_per_ride(raw.where(rules.keeps()), order)


def enrich(rides: DataFrame) -> DataFrame:
    """Add the trip duration, day part, and pickup date, year and month."""
    return rides.withColumns(
        {"trip_minutes": trip_minutes(), "day_part": day_part(), **pickup_calendar()}
    )


def to_processed_schema(rides: DataFrame) -> DataFrame:
    """Enrich clean rides and select exactly the columns of the processed schema."""
    defaults = {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
        for field in LINEAGE_SCHEMA
    }
    exprs = defaults | {"origin": "'original'"} | {name: name for name in rides.columns}
    return enrich(rides).selectExpr(
        *(
            f"{exprs.get(name, name)} AS {name}"
            for name in PROCESSED_RIDES_SCHEMA.fieldNames()
        )
    )


def process(
    raw: DataFrame, rules: RuleSet = DOCUMENTED_RULES, order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the processed rows as a lazy DataFrame."""
    return to_processed_schema(clean(raw, rules, order))


def process_by_month(
    raw: DataFrame,
    rules: RuleSet = DOCUMENTED_RULES,
    order: Sequence[str] = LOAD_ORDER,
    sizes: MonthSizes | None = None,
    deduplicate: Callable[..., DataFrame] = first_per_ride_by_month,
) -> DataFrame:
    """Like `process`, but partition by pickup month in the deduplication shuffle. Write the result without rebalancing.

    Pass precomputed `sizes` of the valid rows to save a scan, or a custom `deduplicate` to do more in that shuffle.
    """
    return to_processed_schema(
        deduplicate(raw.where(rules.keeps()), order=order, sizes=sizes)
    )


def count_by_file(raw: DataFrame, rules: RuleSet = DOCUMENTED_RULES) -> list[Row]:
    """Count valid rows per monthly file and pickup month, to derive `MonthSizes` for any subset of files."""
    return count_pickups(
        raw.where(rules.keeps()), "file_month", across_groups=True
    ).collect()


def transform(
    raw: DataFrame,
    layer: Layer,
    rules: RuleSet = DOCUMENTED_RULES,
    order: Sequence[str] = LOAD_ORDER,
) -> TransformCounts:
    """Process `raw` and overwrite all of `layer` with the result.

    Full rows are scanned once and shuffled once. Both counts come from Parquet metadata, so retried tasks
    cannot inflate them.
    """
    layer.overwrite(process_by_month(raw, rules, order), rebalance=False)
    counts = TransformCounts(rows_read=raw.count(), rows_kept=layer.read().count())
    logger.info("wrote %s: %s", layer.root, counts)
    logger.info("schema of the processed layer: %s", layer.schema.simpleString())
    return counts
