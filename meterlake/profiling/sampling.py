"""Deterministic stratified sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.joins import join_lookup
from meterlake.operators.quantiles import histogram, with_cumulative_counts
from meterlake.sources.scratch import materialize

# Number of bins spanning the range of hash scores expected to be sampled.
_SELECTION_BINS = 1024


def stratified_sample(
    df: DataFrame, stratum_col: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) of each stratum's n rows and add their sampling `weight`.

    Each row is scored by hashing its `row_id`, and the lowest scores in each stratum are selected. To avoid
    sorting whole strata, scores are counted in narrow bins, and only the cutoff bin, where the sample size is
    reached, needs ranking. Scores far above the cutoff of a large stratum share one overflow bin.
    """
    hash_score = F.shiftrightunsigned(F.xxhash64("row_id", F.lit(seed)), 11) / float(
        1 << 53
    )
    bin_index = F.least(
        F.floor(hash_score * one_in * _SELECTION_BINS), F.lit(2 * _SELECTION_BINS)
    )
    df = materialize(df, "population")

    sample_size = F.ceil(F.col("total") / one_in)
    cutoff_bins = (
        with_cumulative_counts(histogram(df, [stratum_col], bin_index), [stratum_col])
        .where(
            (F.col("below") < sample_size)
            & (sample_size <= F.col("below") + F.col("copies"))
        )
        .select(
            stratum_col,
            F.col("value").alias("_last_bin"),
            (sample_size - F.col("below")).alias("_places_left"),
            (F.col("total") / sample_size).alias("weight"),
        )
    )
    rank_in_bin = F.row_number().over(
        Window.partitionBy(stratum_col, bin_index).orderBy(hash_score, "row_id")
    )
    return (
        join_lookup(df, materialize(cutoff_bins, "quotas"), [stratum_col])
        .where(bin_index <= F.col("_last_bin"))
        .withColumn("_place", rank_in_bin)
        .where(
            (bin_index < F.col("_last_bin"))
            | (F.col("_place") <= F.col("_places_left"))
        )
        .select(*df.columns, "weight")
    )
