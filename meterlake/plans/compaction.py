"""Compaction of the small files created by appends."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import fingerprint
from meterlake.operators.joins import join_lookup
from meterlake.operators.ranking import sum_before
from meterlake.schema import RIDE_KEY
from meterlake.sources.layer import Layer
from meterlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Leave headroom below the row limit so that uneven hashing does not overflow a few rows into an extra file.
_TARGET_FILL_RATIO = 0.9


def file_statistics(layer: Layer) -> DataFrame:
    """Return `rows`, `files` and the row count of the `largest_file` per partition, without reading data columns."""
    if not layer.partitions():
        return layer.read().select(
            *layer.partition_columns,
            *(
                F.lit(0).cast("long").alias(name)
                for name in ("rows", "files", "largest_file")
            )
        )
    return (
        layer.read()
        .groupBy(*layer.partition_columns, F.col("_metadata.file_name"))
        .count()
        .groupBy(*layer.partition_columns)
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("files"),
            F.max("count").alias("largest_file"),
        )
    )


def compact(layer: Layer) -> DataFrame:
    """Rewrite the partitions of a rides layer that have too many files or an oversized file.

    Each output file gets its own task, so large months are written in parallel. Partitions are swapped through
    `Layer.replace`, so an interruption cannot lose or duplicate rides. Returns the pre-compaction file statistics.
    """
    layer.finish_pending_change()
    stats = materialize(file_statistics(layer), "file-statistics")
    to_compact = stats.withColumn(
        "files_wanted",
        F.ceil(F.col("rows") / (layer.max_rows_per_file * _TARGET_FILL_RATIO)),
    ).where(
        (F.col("files") > F.col("files_wanted"))
        | (F.col("largest_file") > layer.max_rows_per_file)
    )
    target_file_counts = dict(
        to_compact.select(layer.partition_name(), "files_wanted").collect()
    )
    if target_file_counts:
        # The global window is safe here because it has only one row per table partition.
        file_offsets = to_compact.withColumn(
            "first_file", sum_before("files_wanted", [], layer.partition_columns)
        )
        rows = join_lookup(
            layer.read(target_file_counts),
            file_offsets,
            layer.partition_columns,
            spread_by=RIDE_KEY,
        )
        file_id = F.col("first_file") + F.pmod(
            fingerprint(*RIDE_KEY), F.col("files_wanted")
        )
        repartitioned = rows.repartitionById(
            sum(target_file_counts.values()), file_id.cast("int")
        )
        layer.replace(repartitioned, target_file_counts, rebalance=False)
    logger.info("compacted %d partitions of %s", len(target_file_counts), layer.root)
    return stats
