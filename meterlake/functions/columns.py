"""Small general-purpose column builders."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round down, including for negative values. Exact over the full bigint range."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in input order, or '' if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def explode_rows(*rows: Mapping[str, Column | str | int]) -> Column:
    """Return a generator expression that explodes each input row into `rows`. Non-Column values become literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    )
    return F.inline(F.array(*structs))


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash of `columns`. Unlike plain `xxhash64`, it distinguishes (null, 7) from (7, null)."""
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))
