"""Streaming file sources and helpers for running a stream with a `foreachBatch` handler."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterlake.sources.paths import StoragePath
from meterlake.sources.scratch import scratch_path, scratch_scope

# By default, the file source ignores files more than a week older than the newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    schema: StructType,
    max_batch_bytes: int = 256 << 30,
) -> DataFrame:
    """Stream Parquet files from `feed_dir` recursively, splitting a backlog into batches by `max_batch_bytes`.

    File names must not contain glob characters such as '[', which cause Spark to re-read sibling files.
    """
    return (
        spark.readStream.schema(schema)
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=max_batch_bytes,
            **NO_FILE_AGE_LIMIT_OPTIONS
        )
        .parquet(feed_dir)
    )


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an `interval` such as '5 minutes', the query processes all available input and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of `stream` to `handler`, which must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope():
                handler(batch_df)

        return (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def replay_in_batches(
    df: DataFrame, feed_dir: str, hash_column: str, num_batches: int = 2
) -> Iterator[None]:
    """Replay `df` into `feed_dir` in batches, yielding after each one.

    Rows are assigned to batches by hashing `hash_column`, so arrival order is unrelated to event time or load order.
    """
    spark = df.sparkSession
    staging_dir = StoragePath(spark, scratch_path(spark, "replay"))
    feed_path = StoragePath(spark, feed_dir)
    df.withColumn(
        "part", F.pmod(F.xxhash64(hash_column), F.lit(num_batches))
    ).write.partitionBy("part").parquet(str(staging_dir))
    feed_path.make_folder()
    for name in staging_dir.names():
        (staging_dir / name).move_to(feed_path / name.replace("=", "-"))
        yield
