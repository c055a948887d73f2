"""Streaming jobs that maintain the processed layer and the latest update for each ride."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterlake.cleaning.rules import DOCUMENTED_RULES, RuleSet
from meterlake.corrections.updates import (
    upsert_latest_updates,
    quarantine_unknown_changes,
)
from meterlake.plans.incremental import load_increment
from meterlake.sources.layer import Layer
from meterlake.sources.live_layer import MergeOnReadLayer
from meterlake.streaming.feeds import StreamConfig


def transform_stream(
    raw_df: DataFrame,
    layer: Layer,
    stream_config: StreamConfig,
    rules: RuleSet = DOCUMENTED_RULES,
) -> StreamingQuery:
    """Clean, deduplicate and enrich incoming rows into `layer`, keeping the first valid row received for each ride."""
    return stream_config.start(
        raw_df.where(rules.keeps()),
        lambda batch_df: load_increment(layer, batch_df, rules),
    )


def track_latest_updates(
    updates_df: DataFrame,
    latest_layer: MergeOnReadLayer,
    quarantine_layer: Layer,
    stream_config: StreamConfig,
) -> StreamingQuery:
    """Upsert incoming updates into `latest_layer` and route unknown change types to `quarantine_layer`."""

    def process_batch(batch_df: DataFrame) -> None:
        quarantine_unknown_changes(batch_df, quarantine_layer)
        upsert_latest_updates(batch_df, latest_layer)

    return stream_config.start(updates_df, process_batch)
