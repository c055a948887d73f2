"""Path utilities for any file system Spark is configured to use, such as HDFS."""

from __future__ import annotations

from copy import copy
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Generate a unique directory name. Names with the same prefix sort by creation time."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


class StoragePath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._java_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._java_path(path)
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._text = self._fs.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> StoragePath:
        path = copy(self)
        path._text = f"{self._text.rstrip('/')}/{child}".rstrip("/")
        return path

    @property
    def _path(self):
        return self._java_path(self._text)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. A missing directory gives an empty list."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not is_hidden(name))

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths the caller created during the current run."""
        self._fs.delete(self._path, True)

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self}")

    def move_to(self, target: StoragePath) -> None:
        """Rename to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_temporary_folder(self) -> None:
        """If this directory does not exist, create it and mark it for deletion when the application exits."""
        if not self.exists():
            self.make_folder()
            self._fs.deleteOnExit(self._path)


def is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))
