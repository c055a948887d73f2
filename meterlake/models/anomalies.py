"""Anomaly scores for rides that pass the cleaning rules but look implausible.

Each ride is compared with its peer group on three signals:

- distance: its miles, among rides on the same route;
- duration: its minutes per mile, among rides of similar distance that start in the same hour;
- fare: its fare per mile, among rides of similar distance with the same rate code.

Signals are log-transformed, so half and double are equally anomalous. Peer groups are summarised by their
quartiles, which are robust to outliers.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import explode_rows, fingerprint
from meterlake.operators.joins import join_lookup
from meterlake.operators.quantiles import (
    histogram,
    interpolated,
    with_cumulative_counts,
)
from meterlake.schema import ROUTE_KEY
from meterlake.sources.scratch import materialize

REVIEW_SCORE = 6.0
MIN_PEERS = 10

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Flat fares have zero variance; this floor keeps a difference of about 10% within one standard deviation.
_MIN_STDDEV = 0.1
# Quartiles are computed from signals rounded to two decimals, which bounds the size of each histogram.
_BINS_PER_UNIT = 100
_OUTPUT_COLUMNS = ("row_id", *ROUTE_KEY, "trip_distance", "trip_minutes", "fare_amount")


def score_anomalies(rides: DataFrame) -> DataFrame:
    """Return every ride with a robust z-score for each signal, relative to its peer group.

    `anomaly_score` is the L2 norm of the three z-scores, `main_reason` names the largest in magnitude, and
    `needs_review` flags scores of at least `REVIEW_SCORE`. Rides with too few peers fall back to global statistics.
    """
    signals = _build_signals()
    signals_df = materialize(
        rides.select(
            *_OUTPUT_COLUMNS,
            *(value.alias(f"{name}_value") for name, (value, _) in signals.items()),
            *(
                peer_key.alias(f"{name}_peers")
                for name, (_, peer_key) in signals.items()
            ),
        ),
        "signals",
    )
    peer_stats = _compute_peer_stats(signals_df, list(signals))
    global_stats = {
        row.signal: row for row in peer_stats.where(F.isnull("peers")).collect()
    }

    def add_score(df: DataFrame, name: str) -> DataFrame:
        signal_stats = peer_stats.where(
            (F.col("signal") == name)
            & F.isnotnull("peers")
            & (F.col("rides") >= MIN_PEERS)
        )
        signal_stats = signal_stats.select(
            F.col("peers").alias(f"{name}_peers"), "median", "deviation"
        )
        median, stddev = (
            F.coalesce(stat, F.lit(global_stats[name][stat] if global_stats else None))
            for stat in ("median", "deviation")
        )
        return (
            join_lookup(df, signal_stats, [f"{name}_peers"], "left")
            .withColumn(f"{name}_score", (F.col(f"{name}_value") - median) / stddev)
            .drop("median", "deviation")
        )

    scores = {name: F.col(f"{name}_score") for name in signals}
    anomaly_score = F.sqrt(sum(score * score for score in scores.values()))
    top_signal = F.greatest(
        *(
            F.struct(F.abs(score), F.lit(name).alias("name"))
            for name, score in scores.items()
        )
    )
    return reduce(add_score, signals, signals_df).select(
        *_OUTPUT_COLUMNS,
        *scores.values(),
        anomaly_score.alias("anomaly_score"),
        top_signal["name"].alias("main_reason"),
        (anomaly_score >= REVIEW_SCORE).alias("needs_review"),
    )


def _build_signals() -> dict[str, tuple[Column, Column]]:
    """Return the value expression and peer group key for each signal."""
    log_miles = F.log1p("trip_distance")
    distance_bucket = F.floor(log_miles * 4)
    return {
        "distance": (log_miles, fingerprint(*ROUTE_KEY)),
        "duration": (
            F.log1p("trip_minutes") - log_miles,
            F.xxhash64(distance_bucket, F.hour("pickup_ts")),
        ),
        "fare": (
            F.log1p("fare_amount") - log_miles,
            F.xxhash64(distance_bucket, "rate_code_id"),
        ),
    }


def _compute_peer_stats(signals_df: DataFrame, signal_names: list[str]) -> DataFrame:
    """Compute the median and robust standard deviation per signal and peer group. Null `peers` marks global rows."""
    group_cols = ["signal", "peers"]
    unpivoted = signals_df.select(
        explode_rows(
            *(
                {
                    "signal": name,
                    "peers": F.col(f"{name}_peers"),
                    "value": F.col(f"{name}_value"),
                }
                for name in signal_names
            )
        )
    )
    counts = (
        histogram(
            unpivoted,
            group_cols,
            F.rint(F.col("value") * _BINS_PER_UNIT) / _BINS_PER_UNIT,
        )
        .groupingSets(
            [[*group_cols, "value"], ["signal", "value"]], *group_cols, "value"
        )
        .agg(F.sum("copies").alias("copies"))
    )
    stddev = F.greatest(
        (interpolated(0.75) - interpolated(0.25)) / _IQR_PER_STDDEV, F.lit(_MIN_STDDEV)
    )
    peer_stats = (
        with_cumulative_counts(counts, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.max("total").alias("rides"),
            interpolated(0.5).alias("median"),
            stddev.alias("deviation"),
        )
    )
    return materialize(peer_stats, "norms")
