"""Helpers for comparing Spark results with DuckDB results or plain Python rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Maps DuckDB type names to Spark type names.
SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring row order unless `ordered` is set."""
    actual = (
        collect_rows(actual)
        if isinstance(actual, DataFrame)
        else [tuple(row) for row in actual]
    )
    expected = [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for got, wanted in zip(actual, expected):
        assert (
            got == wanted
            or len(got) == len(wanted)
            and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that `result_df` has the same column names, types and rows as the DuckDB result of `sql`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} != {expected_dtypes}"
        assert_same_rows(result_df, expected.fetchall(), ordered)


def _sort_key(row: tuple) -> list:
    """Build a sort key with non-float values first, so that rounding errors cannot misalign the compared rows."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return [exact_values, [value for value in row if isinstance(value, float)]]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
