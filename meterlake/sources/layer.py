"""A partitioned Parquet dataset with crash-safe writes.

Spark's built-in overwrite deletes before it writes, and its append can pick up files left by a killed
job. Here a change is fully staged in `<path>.work`, committed with a single rename, and then moved
into place. If a job fails before that rename, the layer is unchanged. If it fails afterwards, readers already
see the change and the next writer completes the pending commit; reads never modify anything. Replaced
partitions remain in `<path>.work/done-*` until the owner's retention policy deletes them.

A layer supports only one writer at a time and requires a file system with atomic renames, such as HDFS.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.session import clone_session
from meterlake.sources.paths import StoragePath, unique_name
from meterlake.sources.tables import SHORT_SCAN_BYTES, create_empty_df

# About 250 MB of ride data.
MAX_ROWS_PER_FILE = 10_000_000

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARALLEL_RENAMES = 16
# Only the V2 Parquet source can push counts down to the file footers, returning one row per file.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class Layer:
    """A Parquet dataset with an explicit schema and one directory per partition.

    Partitions are named by relative path, such as 'pickup_year=2025/pickup_month=3'. Files are sorted
    by `sort_columns` so that filters on those columns skip most of each file.

    By default, a write rebalances the data so each small partition goes to one task and large ones are split.
    Pass `rebalance=False` to skip that shuffle when the data is already distributed that way. If it is read
    directly from a layer, write it inside `short_scans`; a layer's row groups are small enough for those splits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_columns: Sequence[str],
        sort_columns: Sequence[str] = (),
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ):
        self.spark = spark
        self.root = StoragePath(spark, path)
        self.schema = schema
        self.partition_columns = tuple(partition_columns)
        self.max_rows_per_file = max_rows_per_file
        self._sort_columns = tuple(sort_columns)
        self._work = StoragePath(spark, f"{self.root}.work")
        self._pending = self._work / "pending"
        self._listeners: list[Callable[[], None]] = []

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        path_segments = (
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name in self.partition_columns
        )
        return F.concat_ws("/", *path_segments)

    def partitions(self) -> set[str]:
        """Return the names of all stored partitions."""
        return {name for _, names in self._contents() for name in names}

    def has_pending_change(self) -> bool:
        return self._pending.exists()

    def when_changed(self, listener: Callable[[], None]) -> None:
        """Register `listener` to run once a commit's files are in place. The commit stays pending until it returns."""
        self._listeners.append(listener)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that `rows` would be written to."""
        names_df = (
            rows.select(*self.partition_columns)
            .distinct()
            .select(self.partition_name())
        )
        return {name for (name,) in names_df.collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only those in `partitions` without listing the files of any other partition.

        A layer that has never been written returns an empty DataFrame.
        """
        scans = [
            self._scan(base_dir, stored, partitions)
            for base_dir, stored in self._contents()
        ]
        return reduce(DataFrame.union, scans)

    def row_counts(self) -> DataFrame:
        """Return the partition columns and row `count` per partition, from Parquet footers rather than a data scan."""
        session = clone_session(self.spark, _AGGREGATE_PUSHDOWN_CONF)
        stored_df = Layer(
            session, str(self.root), self.schema, self.partition_columns
        ).read()
        return stored_df.groupBy(*self.partition_columns).count()

    def append(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Append `rows` as new files."""
        self._publish(self._write_draft(rows, rebalance), replaced=())

    def append_each(
        self,
        rows: DataFrame,
        batch_column: str,
        rebalance: bool = True,
        inspect: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Commit one append per value of `batch_column`, in lexicographic order. All batches are staged in one pass.

        If given, `inspect` is called with the staged rows before the first commit.
        """
        staging_dir = self._write_draft(rows, rebalance, batch_column)
        batches_dir = staging_dir / "new"
        if inspect:
            inspect(self.spark.read.schema(self.schema).parquet(str(batches_dir)))
        for name in batches_dir.names():
            batch_staging_dir = self._work / unique_name("draft")
            (batches_dir / name).move_to(batch_staging_dir / "new")
            self._publish(batch_staging_dir, replaced=())
        staging_dir.remove()

    def overwrite(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the entire layer with `rows`."""
        self._publish(self._write_draft(rows, rebalance), replaced=self.partitions())

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        rebalance: bool = True,
        revise: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite `partitions` with `rows`, dropping any that end up empty. Other partitions are unchanged.

        `rows` may be derived from the layer itself. If `revise` is given, rows where `is_outdated` is true are
        staged separately and replaced by `revise(outdated_rows)`; the remaining rows are written unchanged.
        """
        staging_dir = (
            self._write_revised_draft(rows, rebalance, revise)
            if revise
            else self._write_draft(rows, rebalance)
        )
        unexpected_partitions = self._partitions_under(staging_dir / "new") - set(
            partitions
        )
        if unexpected_partitions:
            raise ValueError(
                f"rows lie outside the partitions to replace: {sorted(unexpected_partitions)}"
            )
        self._publish(staging_dir, replaced=partitions)

    def upsert(
        self,
        rows: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
        rebalance: bool = True,
        revise: Callable[[DataFrame], DataFrame] | None = None,
    ) -> set[str]:
        """Overwrite the partitions affected by `rows` with `merge(existing_rows, rows)` and return their names."""
        affected_partitions = self.partitions_of(rows)
        if affected_partitions:
            self.replace(
                merge(self.read(affected_partitions), rows),
                affected_partitions,
                rebalance,
                revise,
            )
        return affected_partitions

    def finish_pending_change(self) -> StoragePath | None:
        """Complete the pending commit, if any, and return its `done-*` directory. Every step is safe to retry."""
        if not self._pending.exists():
            return None
        manifest = self._pending / "to_retire.txt"
        if manifest.exists():
            for name in manifest.read_text().splitlines():
                partition_dir = self.root / name
                if partition_dir.exists():
                    partition_dir.move_to(self._pending / f"old/{name}")
            manifest.move_to(self._pending / "retired.txt")
        new_data_dir = self._pending / "new"
        if new_data_dir.exists():
            _merge_directory(new_data_dir, self.root)
        for listener in self._listeners:
            listener()
        done_dir = self._work / unique_name("done")
        self._pending.move_to(done_dir)
        return done_dir

    def _contents(self) -> list[tuple[StoragePath, set[str]]]:
        """Return (base directory, active partitions) pairs for the root and any pending commit."""
        stored = self._partitions_under(self.root)
        if not self._pending.exists():
            return [(self.root, stored)]
        manifest = self._pending / "to_retire.txt"
        new_data_dir = self._pending / "new"
        replaced_dirs = (
            set(manifest.read_text().splitlines()) if manifest.exists() else set()
        )
        retained = {
            name for name in stored if not replaced_dirs & {name, name.split("/")[0]}
        }
        return [
            (self.root, retained),
            (new_data_dir, self._partitions_under(new_data_dir)),
        ]

    def _scan(
        self, base_dir: StoragePath, stored: set[str], requested: Collection[str] | None
    ) -> DataFrame:
        selected = stored if requested is None else stored.intersection(requested)
        if not selected:
            return create_empty_df(self.spark, self.schema)
        is_full_scan = selected == stored and not self._pending.exists()
        paths = (
            [str(base_dir)]
            if is_full_scan
            else [f"{base_dir}/{name}" for name in sorted(selected)]
        )
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", str(base_dir))
            .parquet(*paths)
            .to(self.schema)
        )

    def _write_draft(
        self, rows: DataFrame, rebalance: bool, batch_column: str | None = None
    ) -> StoragePath:
        """Write `rows` under `new` in a fresh staging directory, partitioned first by `batch_column` if given."""
        staging_dir = self._work / unique_name("draft")
        if rebalance:
            rows = rows.hint("rebalance", *self.partition_columns)
        columns = self.schema.fieldNames()
        partition_columns = self.partition_columns
        if batch_column:
            columns = [*columns, F.col(batch_column).alias("batch")]
            partition_columns = ("batch", *partition_columns)
        (
            rows.select(*columns)
            .sortWithinPartitions(*partition_columns, *self._sort_columns)
            .write.option("maxRecordsPerFile", self.max_rows_per_file)
            .option("parquet.block.size", SHORT_SCAN_BYTES)
            .partitionBy(*partition_columns)
            .parquet(f"{staging_dir}/new")
        )
        return staging_dir

    def _write_revised_draft(
        self, rows: DataFrame, rebalance: bool, revise: Callable[[DataFrame], DataFrame]
    ) -> StoragePath:
        """Stage `rows`, applying `revise` to the outdated ones.

        A single write partitioned by `is_outdated` avoids the two scans that separate filters would need.
        """
        flagged_df = rows.withColumn(
            "is_outdated", F.col("is_outdated").eqNullSafe(True)
        )
        split_dir = self._write_draft(flagged_df, rebalance, "is_outdated")
        unchanged_dir = split_dir / "new/batch=false"
        outdated_dir = split_dir / "new/batch=true"
        revised_dir = self._write_draft(
            revise(
                self._scan(outdated_dir, self._partitions_under(outdated_dir), None)
            ),
            rebalance,
        )
        staging_dir = self._work / unique_name("draft")
        for source_dir in (unchanged_dir, revised_dir / "new"):
            if source_dir.exists():
                _merge_directory(source_dir, staging_dir / "new")
        split_dir.remove()
        revised_dir.remove()
        return staging_dir

    def _publish(
        self, staging_dir: StoragePath, replaced: Collection[str]
    ) -> StoragePath:
        """Commit `staging_dir` and return the directory that holds the replaced partitions, if there are any."""
        self.finish_pending_change()
        if replaced:
            (staging_dir / "to_retire.txt").write_text(
                "\n".join(self._folders_to_retire(replaced))
            )
        staging_dir.move_to(self._pending)
        done_dir = self.finish_pending_change()
        if not replaced:
            # Safe to delete: this is the staging directory just committed, and its data files have been moved out.
            done_dir.remove()
        return done_dir / "old"

    def _folders_to_retire(self, replaced: Collection[str]) -> list[str]:
        """Return the directories to archive, using the top-level one (e.g. a year) when all of it is replaced."""
        retained_parents = {
            name.split("/")[0] for name in self.partitions() - set(replaced)
        }
        return sorted(
            {
                name if name.split("/")[0] in retained_parents else name.split("/")[0]
                for name in replaced
            }
        )

    def _partitions_under(self, base_dir: StoragePath) -> set[str]:
        partition_paths = [""]
        for column in self.partition_columns:
            partition_paths = [
                f"{parent}{name}/"
                for parent in partition_paths
                for name in (base_dir / parent).names()
                if name.startswith(f"{column}=")
            ]
        return {name.removesuffix("/") for name in partition_paths}


def _merge_directory(source: StoragePath, target: StoragePath) -> None:
    """Merge the directory tree `source` into `target` using parallel renames."""
    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        for future in [
            pool.submit(src.move_to, dst) for src, dst in _plan_renames(source, target)
        ]:
            future.result()


def _plan_renames(
    source: StoragePath, target: StoragePath
) -> Iterator[tuple[StoragePath, StoragePath]]:
    """Yield the fewest renames needed to merge `source` into `target` without overwriting any file.

    A directory that is missing from `target` is moved in a single rename.
    """
    if not target.exists():
        yield source, target
        return
    for name in source.names():
        if "=" in name:
            yield from _plan_renames(source / name, target / name)
        else:
            yield source / name, target / f"{unique_name('part')}.parquet"
