"""Fault injection helpers that simulate a job crash at a chosen rename or a transient read failure."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from meterlake.landing import parquet_files
from meterlake.sources.paths import StoragePath


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_move(
    move_index: int = 0, among: Callable[[str], bool] = bool
) -> Iterator[None]:
    """Fail rename `move_index` (zero-based) with `SimulatedJobFailure`, counting only targets that match `among`."""
    original_move = StoragePath.move_to
    move_counter = count()

    def move_or_fail(source: StoragePath, target: StoragePath) -> None:
        if among(str(target)) and next(move_counter) == move_index:
            raise SimulatedJobFailure(str(target))
        original_move(source, target)

    with patch.object(StoragePath, "move_to", move_or_fail):
        yield


@contextmanager
def one_failed_read(marker_path: Path) -> Iterator[None]:
    """Fail the first landing file read across all tasks with a plain `OSError`, as Arrow also does for corrupt data."""
    original_stored_bytes = parquet_files._StoredBytes

    class FlakyFile:
        def __init__(self, file):
            self._file = file

        def __getattr__(self, name):
            return getattr(self._file, name)

        def read(self, size):
            if not marker_path.exists():
                marker_path.touch()
                raise OSError("this timeout is made up for the test")
            return self._file.read(size)

    with patch.object(
        parquet_files,
        "_StoredBytes",
        lambda file: original_stored_bytes(FlakyFile(file)),
    ):
        yield
    assert marker_path.exists()
