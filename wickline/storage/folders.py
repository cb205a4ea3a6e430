"""File system operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they support any location that Spark can write to.
"""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Writer options for large Parquet files. Raw messages compress to about half the size they do with the default codec.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}


class SharedDirectory:
    """A directory on a file system shared by all executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._jvm_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._jvm_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _entry(self, name: str) -> Any:
        return self._jvm_path(self / name)

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._entry(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this directory or ``subdir``, or an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._entry(subdir))
        )
        # Join the paths in the JVM to fetch the listing in one Py4J call instead of several per entry.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rsplit("/", 1)[1] for path in listing.split("\n") if path)

    def make(self, name: str) -> None:
        """Create a subdirectory."""
        self._files.mkdirs(self._entry(name))

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        self._files.deleteOnExit(self._entry(name))
        return self / name

    @contextmanager
    def marked(self, name: str) -> Iterator[None]:
        """Create an empty marker directory for the duration of a ``with`` block. It remains if the block raises."""
        self.make(name)
        yield
        self._files.delete(self._entry(name), False)

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Callers must only pass directories they created in this process."""
        self._files.delete(self._entry(name), True)

    def age_seconds(self, name: str) -> float:
        """Return the number of seconds since a file was last modified."""
        return (
            time.time()
            - self._files.getFileStatus(self._entry(name)).getModificationTime() / 1_000
        )

    def stamp(self, name: str, modified_ms: int) -> None:
        """Set the modification time of a file."""
        self._files.setTimes(self._entry(name), modified_ms, -1)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory."""
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not move {self / name} to {self / new_name}")
