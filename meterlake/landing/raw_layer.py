"""The raw layer stores every landed record unchanged, with a common schema and its source file name."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from meterlake.landing.audits import MONTH_IN_NAME_PATTERN, file_month
from meterlake.landing.parquet_files import TARGET_CODEC
from meterlake.operators.joins import join_lookup
from meterlake.operators.ranking import with_running_total
from meterlake.schema import LANDED_RECORDS_SCHEMA, RIDE_COLUMNS, build_schema
from meterlake.sources.layer import MAX_ROWS_PER_FILE
from meterlake.sources.paths import StoragePath, unique_name
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import create_empty_df

_MANIFEST_SCHEMA = build_schema(file_name=StringType(), row_count=LongType())


class RawLayer:
    """A folder of loads. Each load holds `records` and a `files` manifest, and is committed by a single rename.

    This keeps the manifest consistent with the records, and checking what has been ingested reads one row per file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = StoragePath(spark, path)

    def loads(self) -> list[str]:
        """Return the names of the committed loads."""
        return [name for name in self.root.names() if name.startswith("load-")]

    def records(self, loads: Collection[str] | None = None) -> DataFrame:
        """Return all records, or only those in `loads`."""
        return self._read(
            "records", LANDED_RECORDS_SCHEMA, self.loads() if loads is None else loads
        )

    def files(self, loads: Collection[str] | None = None) -> DataFrame:
        """Return the `file_name` and `row_count` of all ingested files, or only those in `loads`."""
        return self._read(
            "files", _MANIFEST_SCHEMA, self.loads() if loads is None else loads
        )

    def lacking(self, listing_df: DataFrame) -> DataFrame:
        """Return the listed files that have not been ingested at the time of the call."""
        return listing_df.join(self.files(), "file_name", "left_anti")

    def as_rides(self, pattern: str = MONTH_IN_NAME_PATTERN) -> DataFrame:
        """Return the records as audits expect them: with `file_month` and a `row_id` ordered by file name and position."""
        return self.numbered(self.records(), pattern).select(
            "row_id", "file_month", *RIDE_COLUMNS
        )

    def numbered(
        self, df: DataFrame, pattern: str = MONTH_IN_NAME_PATTERN
    ) -> DataFrame:
        """Derive `row_id` and `file_month` from `file_name` and `record_no`; both are null without a source file."""
        end_offsets_df = with_running_total(
            self.files(), "end", F.col("row_count"), keys=[], order=["file_name"]
        )
        start_offsets_df = materialize(
            end_offsets_df.select(
                "file_name", (F.col("end") - F.col("row_count")).alias("start")
            ),
            "files",
        )
        return (
            join_lookup(
                df,
                start_offsets_df,
                ["file_name"],
                "left",
                spread_by=["record_no", "pickup_ts"],
            )
            .withColumns(
                {
                    "row_id": F.col("start") + F.col("record_no"),
                    "file_month": file_month(pattern),
                }
            )
            .drop("start")
        )

    def add_load(self, records_df: DataFrame, files_df: DataFrame) -> tuple[int, int]:
        """Commit `records_df`, read from the files in `files_df`, as one load. Return the file and record counts.

        The manifest is computed from the written data. The load is not committed unless the manifest matches each
        file's `row_count`. A mismatch can occur if a file was replaced after validation.
        """
        name = unique_name("load")
        staging_path = StoragePath(self.spark, f"{self.root}.work/{name}")
        records_df.write.options(
            compression=TARGET_CODEC, maxRecordsPerFile=MAX_ROWS_PER_FILE
        ).parquet(f"{staging_path}/records")
        staged_df = self.spark.read.schema(LANDED_RECORDS_SCHEMA).parquet(
            f"{staging_path}/records"
        )
        staged_df.groupBy("file_name").agg(
            F.count("*").alias("row_count")
        ).write.parquet(f"{staging_path}/files")

        manifest_df = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{staging_path}/files"
        )
        counts_df = files_df.select(
            "file_name", F.col("row_count").alias("expected")
        ).join(manifest_df, "file_name", "left")
        mismatched_name = F.when(
            ~F.col("expected").eqNullSafe(F.col("row_count")), F.col("file_name")
        )
        file_count, record_count, changed_file = counts_df.agg(
            F.count("*"), F.sum("row_count"), F.min(mismatched_name)
        ).first()
        if changed_file:
            raise RuntimeError(
                f"{changed_file} changed while it was being ingested; run the ingest again"
            )
        staging_path.move_to(self.root / name)
        return file_count, record_count

    def _read(
        self, subfolder: str, schema: StructType, loads: Collection[str]
    ) -> DataFrame:
        if not loads:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{load}/{subfolder}" for load in sorted(loads))
        )
