"""A merge-on-read layer for tables that receive frequent, small streaming updates."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.sources.layer import Layer

# Compaction threshold: a partition may have this many files, plus one per `BYTES_PER_FILE` of data. This keeps
# the amortized compaction cost at a few megabytes per appended file, regardless of partition size.
MAX_EXTRA_FILES = 32
BYTES_PER_FILE = 4 << 20


class MergeOnReadLayer(Layer):
    """A layer that appends updates as new row versions and merges them with `settle` at read time.

    Each micro-batch therefore writes only its own rows. Partitions that accumulate too many files are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_columns: Sequence[str],
        sort_columns: Sequence[str] = (),
        settle: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(spark, path, schema, partition_columns, sort_columns)
        self._settle = settle
        self._own_files: dict[str, set[str]] = defaultdict(set)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self._settle(super().read(partitions))

    def add(self, updates_df: DataFrame, rebalance: bool = True) -> set[str]:
        """Append `updates_df` as new row versions, compact if needed, and return the affected partitions."""
        staging_dir = self._write_draft(updates_df, rebalance)
        self.finish_pending_change()
        files_before_commit = {
            name: self._files(name)
            for name in self._partitions_under(staging_dir / "new")
        }
        self._publish(staging_dir, replaced=())
        partitions_to_compact = set()
        for name, previous_files in files_before_commit.items():
            files = self._files(name)
            self._own_files[name] |= files - previous_files
            excess_file_count = len(files) - MAX_EXTRA_FILES
            if (
                excess_file_count > 0
                and excess_file_count * BYTES_PER_FILE
                > (self.root / name).total_bytes()
            ):
                partitions_to_compact.add(name)
        if partitions_to_compact:
            self._merge_files(partitions_to_compact)
        return set(files_before_commit)

    def _merge_files(self, partitions: set[str]) -> None:
        """Compact `partitions`. Replaced files written by this instance are deleted; the rest are archived as usual."""
        archive_dir = self._publish(
            self._write_draft(self.read(partitions), rebalance=True), partitions
        )
        for name in partitions:
            for file in self._own_files[name]:
                (archive_dir / name / file).remove()
            self._own_files[name] = self._files(name)

    def _files(self, partition: str) -> set[str]:
        return set((self.root / partition).names())
