"""Read the landing folder as one DataFrame without ingesting it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.landing.audits import log_failures
from meterlake.landing.folder import is_data_file, list_folder
from meterlake.landing.ingest import FILES_PER_LOAD, split_into_loads
from meterlake.landing.records import check_files, read_records, prepare_readable_paths
from meterlake.schema import LANDED_RECORDS_SCHEMA
from meterlake.sources.paths import StoragePath
from meterlake.sources.scratch import materialize, scratch_path


def scan_folder(
    spark: SparkSession, path: str, files_per_load: int = FILES_PER_LOAD
) -> DataFrame:
    """Return the records of all valid data files in `path`. Invalid files are logged by name and skipped.

    Files are copied to a scratch table one load at a time, so no query plan references more than `files_per_load` files.
    The result is a plain Parquet scan of that table, which supports column pruning and predicate pushdown.
    """
    checked_df = materialize(
        check_files(list_folder(spark, path).where(is_data_file())), "checked-files"
    )
    log_failures(checked_df)
    table_path = scratch_path(spark, "landed-records")
    StoragePath(spark, table_path).make_folder()
    for load_df in split_into_loads(
        checked_df.where(F.col("row_count") > 0), files_per_load
    ):
        read_records(spark, prepare_readable_paths(load_df)).write.mode(
            "append"
        ).parquet(table_path)
    return spark.read.schema(LANDED_RECORDS_SCHEMA).parquet(table_path)
