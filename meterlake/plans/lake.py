"""The end-to-end lake pipeline, from the landing folder to the five reports.

Steps keep no state beyond what they persist, so an interrupted run can be resumed by rerunning it.
"""

import json
import logging
import time
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.cleaning.rules import DOCUMENTED_RULES, RuleSet
from meterlake.cleaning.transform import processed_layer, transform
from meterlake.corrections.merge import merge_updates, uncorrected
from meterlake.corrections.updates import (
    upsert_latest_updates,
    latest_updates_layer,
    dead_letter_layer,
    quarantine_unknown_changes,
)
from meterlake.landing.audits import MONTH_IN_NAME_PATTERN, completeness, log_failures
from meterlake.landing.folder import list_folder
from meterlake.landing.ingest import load_files
from meterlake.landing.raw_layer import RawLayer
from meterlake.landing.recompress import recompress
from meterlake.plans.incremental import merge_increment
from meterlake.reports.standard import write_reports
from meterlake.schema import DEFAULT_YEAR, FILE_POSITION_SCHEMA, VIEW_COLUMN_NAMES
from meterlake.sources.catalog import ExternalTable
from meterlake.sources.paths import StoragePath, unique_name
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import read_zones

logger = logging.getLogger(__name__)

DEFAULT_TABLE = "processed_rides"

# Rank landed rows by file name and position, regardless of which run ingested them.
_LANDED_ORDER = FILE_POSITION_SCHEMA.fieldNames()


class StepFailedError(RuntimeError):
    """Raised when a pipeline step fails. Downstream steps are not run."""

    def __init__(self, step: str):
        super().__init__(f"the lake run stopped at the step '{step}'")
        self.step = step


@contextmanager
def _log_step(name: str) -> Iterator[None]:
    logger.info("step '%s' started", name)
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        logger.error("step '%s' failed: %s", name, error)
        raise StepFailedError(name) from error
    logger.info("step '%s' done in %.1f s", name, time.monotonic() - start_time)


class _TransformLog:
    """Numbered checkpoints of the processed raw loads and the rules applied. Only the latest is read."""

    def __init__(self, folder: StoragePath, rules: RuleSet):
        self._folder = folder
        self._rules = dict(rules.conditions)

    def loads(self) -> set[str]:
        """Return the checkpointed loads, or an empty set if the layer was built with different rules."""
        checkpoints = self._folder.names()
        latest = (
            json.loads((self._folder / checkpoints[-1]).read_text())
            if checkpoints
            else {}
        )
        return set(latest["loads"]) if latest.get("rules") == self._rules else set()

    def note(self, loads: Collection[str]) -> None:
        temp_path = self._folder / unique_name("_draft")
        temp_path.write_text(json.dumps({"rules": self._rules, "loads": sorted(loads)}))
        temp_path.move_to(self._folder / f"{len(self._folder.names()):08}.json")


class Lake:
    """A data lake with `snappy`, `raw`, `corrections`, `processed` and `reports` folders under `root`.

    `processed` is registered as an external table. A view, named `<table_name>_published` by default,
    exposes it with the publisher's column names.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table_name: str = DEFAULT_TABLE,
        year: int = DEFAULT_YEAR,
        rules: RuleSet = DOCUMENTED_RULES,
        month_in_name: str = MONTH_IN_NAME_PATTERN,
        view_name: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.year = year
        self.rules = rules
        self.month_in_name = month_in_name
        self.raw = RawLayer(spark, f"{root}/raw")
        self.processed = processed_layer(spark, f"{root}/processed")
        self.corrections = latest_updates_layer(spark, f"{root}/corrections")
        self.unknown_updates = dead_letter_layer(spark, f"{root}/unknown_updates")
        self.table = ExternalTable(table_name, self.processed)
        self.view_name = view_name or f"{table_name}_published"
        self._transformed = _TransformLog(
            StoragePath(spark, f"{root}/progress/transform"), rules
        )

    def run(self, landing_dir: str) -> dict[str, DataFrame]:
        """Run every step and return the written reports. Raises `StepFailedError` at the first step that fails."""
        self.take_in(landing_dir)
        self.refresh()
        self.register()
        return self.report()

    def take_in(self, landing_dir: str) -> DataFrame:
        """Recompress and ingest files not yet in the raw layer. Returns the ingestion status of every data file.

        Unusable files and incomplete months are logged and do not fail the run.
        """
        with _log_step("check landing"):
            listing = list_folder(self.spark, landing_dir)
        with _log_step("recompress"):
            new_files = recompress(
                self.raw.lacking(listing), f"{self.root}/snappy", check_types=True
            )
        with _log_step("ingest"):
            known_files = listing.join(self.raw.files(), "file_name", "left_semi")
            file_statuses = load_files(
                known_files.unionByName(new_files, allowMissingColumns=True), self.raw
            )
            log_failures(file_statuses)
            month_statuses = completeness(file_statuses, self.year, self.month_in_name)
            for month in sorted(
                month_statuses.where(F.col("status") != "complete").collect()
            ):
                logger.warning(
                    "month %s is %s", f"{month.file_month:%Y-%m}", month.status
                )
        return file_statuses

    def transform(self) -> None:
        """Rebuild the processed layer from the whole raw layer and the recorded corrections."""
        with _log_step("transform"):
            self._rebuild()

    def refresh(self) -> set[str]:
        """Incrementally refresh the processed layer, rewriting only the months affected by new loads.

        Does a full rebuild on the first run and whenever the rules change. Returns the partitions written.
        """
        with _log_step("transform"):
            self.processed.finish_pending_change()
            raw_loads = set(self.raw.loads())
            processed_loads = self._transformed.loads()
            if not (
                processed_loads
                and processed_loads <= raw_loads
                and self.processed.partitions()
            ):
                self._rebuild()
                return self.processed.partitions()
            incoming = self.raw.records(raw_loads - processed_loads)
            if raw_loads != processed_loads and self.corrections.partitions():
                incoming = materialize(
                    uncorrected(incoming, self.corrections.read()), "uncorrected"
                )
            rewritten = merge_increment(
                self.processed, incoming, self.rules, _LANDED_ORDER
            )
            self._transformed.note(raw_loads)
            logger.info(
                "took in %d new loads by rewriting %d partitions",
                len(raw_loads - processed_loads),
                len(rewritten),
            )
            return rewritten

    def correct(self, updates: DataFrame) -> set[str]:
        """Record corrections and merge them into the processed layer. Returns the rewritten partitions.

        Corrections may arrive out of order and in any number of batches. The latest one per ride is
        persisted, so neither a rebuild nor a duplicate of the ride in a later file reverts it.
        """
        with _log_step("correct"):
            quarantine_unknown_changes(updates, self.unknown_updates)
            affected_partitions = upsert_latest_updates(updates, self.corrections)
            return merge_updates(
                self.processed, self.corrections.read(affected_partitions), self.rules
            )

    def register(self) -> None:
        """Register the table, its partitions and the view in the catalog."""
        with _log_step("register"):
            self.table.register()
            self.table.register_view(self.view_name, VIEW_COLUMN_NAMES)
            partition_specs = sorted(
                row.partition_spec for row in self.table.listed_partitions().collect()
            )
            logger.info(
                "partitions of %s: %s", self.table.name, ", ".join(partition_specs)
            )

    def report(self) -> dict[str, DataFrame]:
        """Write the five standard reports from the registered table to a new folder under `reports`."""
        with _log_step("report"):
            output_dir = f"{self.root}/reports/{unique_name('run')}"
            logger.info("writing the reports to %s", output_dir)
            return write_reports(self.table.read(), output_dir, self.year)

    def numbered_rides(self) -> DataFrame:
        """Return the processed rides with the `row_id` of their raw row, or `-1 - update_id` for corrected rides."""
        rides = self.raw.numbered(self.processed.read(), self.month_in_name)
        return rides.withColumn("row_id", F.coalesce("row_id", -1 - F.col("update_id")))

    def zones(self) -> DataFrame:
        """Read the zone name lookup table, which the lake's owner provides as `zones.parquet` under `root`."""
        return read_zones(self.spark, self.root)

    def _rebuild(self) -> None:
        raw_loads = self.raw.loads()
        # Reset the checkpoint first, so the next run also rebuilds if this one is interrupted.
        self._transformed.note([])
        transform(
            self.raw.records(raw_loads), self.processed, self.rules, _LANDED_ORDER
        )
        if self.corrections.partitions():
            merge_updates(self.processed, self.corrections.read(), self.rules)
        self._transformed.note(raw_loads)
