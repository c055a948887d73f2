"""Exactly-once ingestion of landed files into the raw layer. Files are identified by exact name."""

import logging
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from meterlake.functions.columns import coalesce_zero
from meterlake.landing.audits import failures, log_failures
from meterlake.landing.folder import LISTING_SCHEMA, Workload, is_data_file
from meterlake.landing.inspection import is_readable
from meterlake.landing.raw_layer import RawLayer
from meterlake.landing.records import check_files, read_records, prepare_readable_paths
from meterlake.operators.ranking import with_running_total
from meterlake.schema import build_schema
from meterlake.sources.paths import unique_name
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

# Split a large backlog into several loads to limit the files per query plan and the work lost if a run is interrupted.
FILES_PER_LOAD = 50_000
BYTES_PER_LOAD = 4 << 40

_MAX_NAMES_IN_MESSAGE = 50
_CHECKED_LISTING_SCHEMA = build_schema(
    LISTING_SCHEMA, row_count=LongType(), error=StringType()
)


class IncompleteIngestError(RuntimeError):
    """Raised when `count` files could not be ingested. All other files were ingested.

    `failures` lists each failed file with its error and is persisted as a Parquet table at `location`. `report`
    holds the status of every file.
    """

    def __init__(self, count: int, location: str, report: DataFrame):
        self.count = count
        self.location = location
        self.report = report
        self.failures = report.sparkSession.read.schema(
            failures(report).schema
        ).parquet(location)
        names = [
            row.file_name
            for row in self.failures.orderBy("file_name").take(_MAX_NAMES_IN_MESSAGE)
        ]
        suffix = f" and {count - len(names)} more" if count > len(names) else ""
        super().__init__(
            f"{count} files not ingested, all listed in {location}: {', '.join(names)}{suffix}"
        )


def ingest(listing_df: DataFrame, raw: RawLayer) -> DataFrame:
    """Run `load_files`, then raise `IncompleteIngestError` if any file failed."""
    report = load_files(listing_df, raw)
    if failure_count := log_failures(report):
        location = f"{raw.root}.failures/{unique_name('run')}"
        failures(report).write.parquet(location)
        raise IncompleteIngestError(failure_count, location, report)
    return report


def load_files(
    listing_df: DataFrame,
    raw: RawLayer,
    files_per_load: int = FILES_PER_LOAD,
    part_bytes: int | None = None,
) -> DataFrame:
    """Validate and load the listed data files that are not yet in `raw`. An invalid file does not block the others.

    Files already listed with a `row_count` or an `error`, e.g. by `recompress`, are not validated again.
    Returns the listed data files with their `row_count` in `raw`, any `error`, and their `status`: 'skipped'
    if the file was already in `raw` (it is not opened), otherwise 'ingested', 'empty' or 'failed'.
    """
    files_df = (
        create_empty_df(raw.spark, _CHECKED_LISTING_SCHEMA)
        .unionByName(listing_df, allowMissingColumns=True)
        .where(is_data_file())
    )
    new_df = raw.lacking(files_df).select(
        *_CHECKED_LISTING_SCHEMA.fieldNames(), F.lit(True).alias("is_plain")
    )
    is_unchecked = F.isnull("row_count") & is_readable()
    checked_df = check_files(new_df.where(is_unchecked), part_bytes).unionByName(
        new_df.where(~is_unchecked)
    )
    status = (
        F.when(~is_readable(), "failed")
        .when(F.col("row_count") > 0, "ingested")
        .otherwise("empty")
    )
    status_df = materialize(
        checked_df.withColumns(
            {"status": status, "row_count": coalesce_zero("row_count")}
        ),
        "checked-files",
    )
    skipped_df = files_df.select(
        *LISTING_SCHEMA.fieldNames(), F.lit("skipped").alias("status")
    ).join(raw.files(), "file_name")

    for load_df in split_into_loads(
        status_df.where(F.col("row_count") > 0), files_per_load
    ):
        file_count, record_count = raw.add_load(
            read_records(raw.spark, prepare_readable_paths(load_df)), load_df
        )
        logger.info(
            "ingested %d files with %d records into %s",
            file_count,
            record_count,
            raw.root,
        )
    return status_df.drop("is_plain").unionByName(skipped_df, allowMissingColumns=True)


def split_into_loads(files_df: DataFrame, files_per_load: int) -> Iterator[DataFrame]:
    """Split a listing, in file name order, into loads limited by `files_per_load` and `BYTES_PER_LOAD`."""
    backlog = Workload.of(files_df)
    if backlog.files > files_per_load or backlog.total_bytes > BYTES_PER_LOAD:
        weight = F.greatest(
            "size_bytes", F.lit(math.ceil(BYTES_PER_LOAD / files_per_load))
        )
        cumulative_df = with_running_total(
            files_df, "weight_so_far", weight, keys=[], order=["file_name"]
        )
        load_no = F.floor((F.col("weight_so_far") - weight) / BYTES_PER_LOAD)
        loads_df = materialize(cumulative_df.withColumn("load_no", load_no), "loads")
        for (load_index,) in sorted(loads_df.select("load_no").distinct().collect()):
            yield loads_df.where(F.col("load_no") == load_index)
    elif backlog.files:
        yield files_df
