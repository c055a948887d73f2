"""Joins on nullable and heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import all_of
from meterlake.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 500_000
# Hot keys are detected from a sample sized to contain this many rows per salt bucket.
_SAMPLED_ROWS_PER_SALT = 100


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def fits_broadcast(table: DataFrame, rows: int | None = None) -> bool:
    """Return whether a narrow projection of a stored table can be broadcast. Runs a count unless `rows` is given."""
    return (table.count() if rows is None else rows) <= MAX_BROADCAST_ROWS


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("row_id",),
    rows_per_key: str | None = None,
) -> DataFrame:
    """Join `rows`, which may be skewed on any key, with a narrow `lookup` that has at most a few rows per key.

    The lookup is counted, and broadcast if it is small. Otherwise both sides are shuffled and each hot key is
    salted using the `spread_by` columns, which should vary within the key. Both inputs are read more than once,
    so pass materialized tables rather than expensive plans. Hot keys are detected by sampling `rows`, unless
    `rows_per_key` names a lookup column that already holds the per-key row counts.
    """
    if fits_broadcast(lookup):
        return join_null_safe(rows, F.broadcast(lookup), keys, how)

    counts = (
        lookup.select(*keys, F.col(rows_per_key).alias("_rows"))
        if rows_per_key
        else _estimate_key_counts(rows, keys)
    )
    hot_keys = F.broadcast(_find_hot_keys(counts))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = join_null_safe(rows, hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), num_salts)
    )
    replicated = join_null_safe(lookup, hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return join_null_safe(
        salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"], how
    ).drop("_salt")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], wanted_rows: int
) -> DataFrame:
    """Semi-join `rows`, which are unique by `keys`, to `keys_df` by key hash. Collisions cause rare false positives.

    Only the key hashes of `keys_df` are transferred. If its row count, `wanted_rows`, is small, they are
    broadcast to avoid shuffling `rows`.
    """
    hashes = keys_df.select(F.xxhash64(*keys).alias("_key_hash"))
    hashes = (
        F.broadcast(hashes) if wanted_rows <= MAX_BROADCAST_ROWS else hashes.distinct()
    )
    return rows.join(hashes, F.xxhash64(*keys) == F.col("_key_hash"), "left_semi")


def _estimate_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    return (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("_rows"))
    )


def _find_hot_keys(counts: DataFrame) -> DataFrame:
    """Return the hottest keys and the number of salts each needs. This only affects partitioning, never results."""
    salt_counts = counts.withColumn(
        "_salts", F.ceil(F.col("_rows") / ROWS_PER_SALT)
    ).drop("_rows")
    hot_keys = (
        salt_counts.where(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_BROADCAST_ROWS)
    )
    return materialize(hot_keys, "hot-keys")
