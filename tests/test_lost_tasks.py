"""Test that write jobs produce the same output when every task fails once, simulating executor loss."""

from datetime import timedelta

import pyarrow.parquet as pq
from pyspark import TaskContext

from meterlake.cleaning.transform import process, processed_layer, transform
from meterlake.landing import folder, ingest, recompress
from meterlake.landing.raw_layer import RawLayer
from meterlake.schema import LANDING_FILES_SCHEMA
from tests.builders import NOON, make_df, to_parquet_bytes, published, ride
from tests.compare import assert_same_rows

RIDES = [ride(row_id, NOON + timedelta(days=row_id // 2 * 20)) for row_id in range(10)]
FILE_NAMES = [f"{name}.parquet" for name in "abc"]


def fail_first_task_attempt(df):
    """Return the same rows, failing each task's first attempt after it has yielded all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this loss of an executor is made up for the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def inject_task_failure(monkeypatch, module, func_name):
    original_func = getattr(module, func_name)
    monkeypatch.setattr(
        module, func_name, lambda *args: fail_first_task_attempt(original_func(*args))
    )


def test_files_are_written_recompressed_and_ingested_exactly_once(
    spark, tmp_path, monkeypatch
):
    inject_task_failure(monkeypatch, folder, "map_files")
    inject_task_failure(monkeypatch, recompress, "map_files")
    inject_task_failure(monkeypatch, ingest, "read_records")
    files = [
        {
            "file_name": name,
            "landed_at": NOON,
            "file_data": to_parquet_bytes(published(RIDES)),
        }
        for name in FILE_NAMES
    ]
    raw = RawLayer(spark, str(tmp_path / "raw"))

    listing = folder.write_missing_files(
        make_df(spark, files, LANDING_FILES_SCHEMA), str(tmp_path / "landing")
    )
    ingest.ingest(recompress.recompress(listing, str(tmp_path / "snappy")), raw)

    for directory in (tmp_path / "landing", tmp_path / "snappy"):
        assert sorted(path.name for path in directory.iterdir()) == FILE_NAMES
        assert all(
            pq.read_table(directory / name).equals(published(RIDES))
            for name in FILE_NAMES
        )
    assert_same_rows(raw.files(), [(name, 10) for name in FILE_NAMES])
    assert_same_rows(
        raw.records().select("file_name", "record_no"),
        [(name, n) for name in FILE_NAMES for n in range(10)],
    )


def test_rides_are_written_and_counted_exactly_once(spark, tmp_path):
    rebuilt_layer, appended_layer = (
        processed_layer(spark, str(tmp_path / name)) for name in ("rebuilt", "appended")
    )

    counts = transform(fail_first_task_attempt(make_df(spark, RIDES)), rebuilt_layer)
    appended_layer.append(
        fail_first_task_attempt(process(make_df(spark, RIDES))), rebalance=False
    )

    assert (counts.rows_read, counts.rows_kept) == (10, 5)
    for layer in (rebuilt_layer, appended_layer):
        assert_same_rows(
            layer.read().select("row_id"), [(row_id,) for row_id in range(0, 10, 2)]
        )
