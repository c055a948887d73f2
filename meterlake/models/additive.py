"""Generalised linear models over a few low-cardinality factors, fitted to cell means instead of individual rides.

Rides with the same factor levels are interchangeable for such a model. One aggregation therefore reduces
them to weighted cells, making the cost of each solver iteration independent of the ride count.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.sources.scratch import materialize

# Regularisation strength, roughly in rides. Shrinks coefficients towards zero and keeps unused levels well defined.
_PRIOR_RIDES = 5


class Factor(NamedTuple):
    """A categorical feature whose `level` is never null and ranges from 0 to `levels` - 1."""

    level: Column
    levels: int

    @classmethod
    def steps(cls, value: Column, levels: int) -> "Factor":
        """Bucket `value` into unit-width bins. Out-of-range values are clamped and nulls go to the first bin."""
        return cls(
            F.least(F.greatest(F.floor(value), F.lit(0)), F.lit(levels - 1)).cast(
                "int"
            ),
            levels,
        )

    @classmethod
    def codes(cls, col_name: str, levels: int) -> "Factor":
        """Map each small integer code to its own level and null to the last level. Larger codes wrap around."""
        return cls(
            F.coalesce(F.pmod(col_name, F.lit(levels - 1)), F.lit(levels - 1)).cast(
                "int"
            ),
            levels,
        )


def fit_additive(
    df: DataFrame, row_count: int, label: Column, factors: Sequence[Factor], family: str
) -> Column:
    """Fit a GLM for `label` on the `row_count` rows of `df` and return the linear predictor as a column expression."""
    factor_cols = [f"factor_{i}" for i in range(len(factors))]
    cells = df.groupBy(
        *(factor.level.alias(name) for name, factor in zip(factor_cols, factors))
    ).agg(F.avg(label).alias("label"), F.count("*").alias("weight"))
    features = F.concat(
        *(
            _one_hot(F.col(name), factor.levels)
            for name, factor in zip(factor_cols, factors)
        )
    )
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_PRIOR_RIDES / row_count, tol=1e-2
    )
    model = regression.fit(
        materialize(cells, "cells").withColumn("features", array_to_vector(features))
    )

    coefficients = model.coefficients.toArray().tolist()
    end_offsets = accumulate(factor.levels for factor in factors)
    terms = (
        F.lit(coefficients[end - levels : end])[level]
        for (level, levels), end in zip(factors, end_offsets)
    )
    return model.intercept + sum(terms)


def _one_hot(level: Column, levels: int) -> Column:
    zero = F.lit(0.0)
    return F.concat(
        F.array_repeat(zero, level),
        F.array(F.lit(1.0)),
        F.array_repeat(zero, levels - 1 - level),
    )
