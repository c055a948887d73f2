"""Scratch storage shared by all executors, so that intermediate results survive executor loss."""

import gc
import re
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.paths import StoragePath, unique_name

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Parquet options for rows that hold megabytes of packed numbers. By default a page holds at least 100 rows,
# and writers, readers and their codecs each buffer an entire page.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_RUN_FOLDER = f"meterlake-{uuid4().hex}"
_scoped_paths: ContextVar[list[StoragePath]] = ContextVar("scoped_paths")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted when the application exits."""
    run_dir = StoragePath(spark, f"{_get_scratch_root(spark)}/{_RUN_FOLDER}")
    run_dir.make_temporary_folder()
    path = run_dir / unique_name(prefix)
    _scoped_paths.get([]).append(path)
    return str(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch paths allocated in this context on exit, so they do not accumulate in long-running streams."""
    paths: list[StoragePath] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            path.remove()


def materialize(
    df: DataFrame, prefix: str, options: Mapping[str, str | int] | None = None
) -> DataFrame:
    """Write `df` to scratch storage with the given Parquet `options` and read it back.

    This truncates the lineage and gives the planner an accurate size when it chooses a join strategy.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of completed jobs' shuffle files to free disk space before the next large shuffle.

    Spark removes them only after garbage collection, which it otherwise triggers every 30 minutes.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
