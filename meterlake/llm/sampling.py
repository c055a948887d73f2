"""Bounded, deterministic sampling for model fitting, and fold assignment for holdout splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.joins import join_lookup
from meterlake.sources.scratch import materialize

_HASH_BUCKETS = 1 << 40


def assign_fold(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a decimal string, modulo `num_folds`. Null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def sample_per_label(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows (`doc_id`, `label`, `label_rows`), roughly balanced across labels with enough rows.

    Each row's sort key is a hash of its id scaled by its label's row count, and the smallest keys are selected.
    This runs as a top-k, so no label is shuffled to a single task. Rows with a null id or label are dropped.
    """
    labelled = labelled.select("doc_id", "label").dropna()
    label_counts = materialize(
        labelled.groupBy("label").agg(F.count("*").alias("label_rows")), "label-sizes"
    )
    sort_key = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_BUCKETS)).cast(
        "double"
    ) * F.col("label_rows")
    with_counts = join_lookup(labelled, label_counts, ["label"], spread_by=["doc_id"])
    return with_counts.orderBy(sort_key, "doc_id", "label").limit(max_rows).distinct()
