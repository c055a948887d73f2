"""The cleaning rules. Filters, audits and quarantine reasons are all built from these definitions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.columns import all_of


@dataclass(frozen=True)
class RuleSet:
    """Named SQL conditions that must all hold for a valid row. A null result counts as a failure."""

    conditions: Mapping[str, str]

    def keeps(self) -> Column:
        """Return the filter for valid rows, built from plain comparisons to allow Parquet predicate pushdown."""
        return all_of(F.expr(condition) for condition in self.conditions.values())

    def passes(self) -> Column:
        """Return `keeps` with null coalesced to false."""
        return F.coalesce(self.keeps(), F.lit(False))

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a column that is true when a row fails that rule."""
        return {name: ~self.only(name).passes() for name in self.conditions}

    def only(self, *names: str) -> "RuleSet":
        return RuleSet({name: self.conditions[name] for name in names})


# Default preset. The passenger count is optional and missing in nearly a quarter of all rows, so only an
# explicit zero is an error.
DOCUMENTED_RULES = RuleSet(
    {
        "distance": "trip_distance > 0",
        "fare": "fare_amount >= 0",
        "time_order": "dropoff_ts >= pickup_ts",
        "passengers": "passenger_count IS NULL OR passenger_count != 0",
    }
)

# Preset for reproducing results computed with stricter rules: also rejects rides with a zero fare,
# zero duration or null passenger count.
AS_CODED_RULES = RuleSet(
    {
        "distance": "trip_distance > 0",
        "fare": "fare_amount > 0",
        "time_order": "dropoff_ts > pickup_ts",
        "passengers": "passenger_count != 0",
    }
)

RULE_PRESETS = {"documented": DOCUMENTED_RULES, "as_coded": AS_CODED_RULES}
