"""Process one row per group of duplicates, then join the result back to every duplicate.

Groups can be heavily skewed. Each row has a salt and each group records the salts of its rows, so results
are joined back on key and salt: a unique row needs one lookup row, and a hot key is spread over
`NUM_SALTS` tasks. Nothing is broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 1024


def salt(*columns: Column | str) -> Column:
    """Build the `salt` column for `aggregate_duplicates` and `expand` from columns that differ among duplicates."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALTS)).cast("short").alias("salt")


def aggregate_duplicates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return one row per `key` with its row count (`copies`), distinct `salts` and the given `aggregates`."""
    return df.groupBy(key).agg(
        F.count("*").alias("copies"), F.collect_set("salt").alias("salts"), *aggregates
    )


def expand(df: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join `groups`, which was aggregated from `df`, back to `df` on `key` and salt."""
    lookup = groups.withColumn("salt", F.explode("salts")).drop("salts")
    return df.join(lookup, [key, "salt"], how).drop("salt")


def document_key() -> Column:
    """Build a key that identifies a document even if ids are null or not unique. Rows that share it are duplicates.

    Its type exactly matches that of a stored key, which avoids an extra shuffle after joining on it.
    """
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
