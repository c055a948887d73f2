"""Monetary amounts as integer cents, so sums do not depend on aggregation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.schema import CHARGE_COLUMNS


def cents(amount: str) -> Column:
    """Convert `amount` to integer cents, rounding half away from zero. Nulls are preserved.

    Matches `round` without a per-row decimal conversion, even for midpoints such as 1.005 whose floating-point
    representation is slightly too low: the division yields exactly the double that represents the midpoint.
    """
    truncated_cents = f"bigint(abs({amount}) * 100)"
    return F.expr(
        f"bigint(signum({amount})) * ({truncated_cents} + int(abs({amount}) >= ({truncated_cents} + 0.5D) / 100))"
    )


def cents_or_zero(amount: str) -> Column:
    return F.coalesce(cents(amount), F.lit(0))


def billing_gap_cents() -> Column:
    """Return the billed total minus the sum of the charges, in cents; null if the total is null."""
    return cents("total_amount") - sum(
        cents_or_zero(charge) for charge in CHARGE_COLUMNS
    )
