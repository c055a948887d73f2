"""Time-based train/test splitting of rides."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import midnight
from meterlake.schema import DEFAULT_YEAR
from meterlake.sources.scratch import materialize


def get_holdout_cutoff(year: int) -> date:
    """Return the cutoff date that holds out the last two months of `year`."""
    return date(year, 11, 1)


DEFAULT_CUTOFF = get_holdout_cutoff(DEFAULT_YEAR)


class Evaluation(NamedTuple):
    """Holdout predictions and their evaluation metrics. Undefined metrics are None."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def split_train_test(rides: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split rides into pickups before `cutoff` and the rest, materialising first as fitting reads them repeatedly."""
    rides = materialize(rides, "examples")
    is_train = F.col("pickup_ts") < midnight(cutoff)
    return rides.where(is_train), rides.where(~is_train)
