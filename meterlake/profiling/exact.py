"""Exact profiling for any table. Statistics and checks that reference missing columns are skipped."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import coalesce_zero
from meterlake.schema import MEASURE_COLUMNS, SOURCE_COLUMN_NAMES, RIDE_KEY

logger = logging.getLogger(__name__)

ALL_COLUMNS = "*"


class QualityCheck(NamedTuple):
    """A SQL predicate that flags suspect rows, and its required columns. A null result is not a violation."""

    violation: str
    columns: tuple[str, ...]


RIDE_CHECKS = {
    "invalid_distance": QualityCheck("trip_distance <= 0", ("trip_distance",)),
    "negative_fare": QualityCheck("fare_amount < 0", ("fare_amount",)),
    "no_passengers": QualityCheck(
        "passenger_count IS NULL OR passenger_count = 0", ("passenger_count",)
    ),
    "dropoff_before_pickup": QualityCheck(
        "dropoff_ts < pickup_ts", ("pickup_ts", "dropoff_ts")
    ),
}


def profile_rides(raw: DataFrame) -> DataFrame:
    """Profile the ride columns, matched case-insensitively by their canonical or source names.

    The output uses the input's column names.
    """
    columns = {column.lower(): column for column in raw.columns}
    resolved = {
        name: columns.get(name) or columns.get(source.lower())
        for name, source in SOURCE_COLUMN_NAMES.items()
    }
    resolved = {name: column for name, column in resolved.items() if column}
    logger.info(
        "ride columns read: %s", raw.select(*resolved.values()).schema.simpleString()
    )
    metrics = profile(
        raw.select(*resolved.values()).toDF(*resolved),
        MEASURE_COLUMNS,
        RIDE_KEY,
        RIDE_CHECKS,
    )
    renames = {name: column for name, column in resolved.items() if name != column}
    return metrics.replace(renames, subset=["column_name"]) if renames else metrics


def profile(
    df: DataFrame,
    numeric: Sequence[str] = (),
    key: Sequence[str] = (),
    checks: Mapping[str, QualityCheck] | None = None,
) -> DataFrame:
    """Compute statistics and row, null, violation and duplicate counts, one row per `metric` and `column_name`.

    The duplicate count reads only the key columns. All other metrics share one scan that shuffles no input rows.
    """
    logger.info("profiling %s", df.schema.simpleString())
    metric_exprs = {("rows", ALL_COLUMNS): "count(*)"}
    metric_exprs |= {("nulls", name): null_count(name) for name in df.columns}
    for name in _get_existing_columns(df, numeric):
        metric_exprs |= {
            (metric, name): expr for metric, expr in _build_stat_exprs(name).items()
        }
    metric_exprs |= {
        (name, ALL_COLUMNS): expr
        for name, expr in _build_violation_exprs(df, checks or {}).items()
    }

    metrics = _aggregate_and_unpivot(df, metric_exprs)
    if _get_existing_columns(df, key):
        metrics = metrics.unionByName(
            _aggregate_and_unpivot(
                duplicate_count(df, key), {("duplicates", ALL_COLUMNS): "duplicates"}
            )
        )
    return metrics


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count and null fraction of each column."""
    metric_exprs = {
        name: {
            "null_count": null_count(name),
            "null_share": f"try_divide({null_count(name)}, count(*))",
        }
        for name in df.columns
    }
    return aggregate_per_column(df, metric_exprs)


def numeric_summary(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, minimum and maximum per column, to two decimals."""
    return aggregate_per_column(
        df,
        {name: _build_stat_exprs(name) for name in _get_existing_columns(df, numeric)},
    )


def violation_counts(df: DataFrame, checks: Mapping[str, QualityCheck]) -> list[Column]:
    """Return an aliased violation count expression for each check whose required columns are in `df`."""
    return [
        F.expr(expr).alias(name)
        for name, expr in _build_violation_exprs(df, checks).items()
    ]


def duplicate_count(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row with the row, distinct key and duplicate counts. Nulls in the key compare as equal."""
    key_counts = df.groupBy(
        *map(_quote_identifier, _get_existing_columns(df, key))
    ).agg(F.count("*").alias("_copies"))
    row_count = coalesce_zero(F.sum("_copies"))
    return key_counts.agg(
        row_count.alias("row_count"),
        F.count("*").alias("distinct_keys"),
        (row_count - F.count("*")).alias("duplicates"),
    )


def aggregate_per_column(
    df: DataFrame, metric_exprs: Mapping[str, Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute named SQL aggregates for multiple columns in one pass, returning one row per group and `column_name`."""
    if not metric_exprs:
        raise ValueError(f"none of the columns asked for is among {df.columns}")
    column_structs = (
        F.struct(
            F.lit(column).alias("column_name"),
            *(F.expr(f"{expr} AS {name}") for name, expr in exprs.items()),
        )
        for column, exprs in metric_exprs.items()
    )
    return (
        df.groupBy(*by)
        .agg(F.array(*column_structs).alias("_lines"))
        .select(*by, F.inline("_lines"))
    )


def null_count(name: str) -> str:
    return f"count(*) - count({_quote_identifier(name)})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _get_existing_columns(df: DataFrame, requested_cols: Iterable[str]) -> list[str]:
    columns = set(df.columns)
    return [name for name in requested_cols if name in columns]


def _build_stat_exprs(name: str) -> dict[str, str]:
    count_expr = f"count({_quote_identifier(name)})"
    value_expr = f"double({_quote_identifier(name)})"
    return {
        "count": count_expr,
        "mean": f"round(try_divide(sum({value_expr}), {count_expr}), 2)",
        "stddev": f"round(stddev_samp({value_expr}), 2)",
        "min": f"round(min({value_expr}), 2)",
        "max": f"round(max({value_expr}), 2)",
    }


def _build_violation_exprs(
    df: DataFrame, checks: Mapping[str, QualityCheck]
) -> dict[str, str]:
    columns = set(df.columns)
    return {
        name: f"count_if({check.violation})"
        for name, check in checks.items()
        if columns.issuperset(check.columns)
    }


def _aggregate_and_unpivot(
    df: DataFrame, metric_exprs: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Evaluate the SQL expressions as one wide row, then unpivot it to one row per (metric, column name)."""
    aliased_exprs = (
        f"double({expr}) AS {_quote_identifier(':'.join(label))}"
        for label, expr in metric_exprs.items()
    )
    label_parts = F.split("label", ":", 2)
    return (
        df.selectExpr(*aliased_exprs)
        .unpivot([], None, "label", "value")
        .select(
            label_parts[0].alias("metric"), label_parts[1].alias("column_name"), "value"
        )
    )
