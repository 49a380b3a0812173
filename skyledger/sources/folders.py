"""File system helpers for any storage that Spark can access through the Hadoop FileSystem API."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.calendar import utc_now

_PARALLEL_LOOKUPS = 8


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{utc_now():%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:8]}"


class Folder:
    """A local, HDFS or object-store path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, as reported by Spark's file sources."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def names(self) -> list[str]:
        """List the sorted child names of a small directory, or an empty list if it does not exist."""
        fs, path = self._resolve()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def existing(self, relative_paths: Sequence[str]) -> list[str]:
        """Return the ``relative_paths`` that exist, without listing the directory."""
        fs, _ = self._resolve()
        path_class = _hadoop_path_class(self.spark)

        def exists(name: str) -> bool:
            return fs.exists(path_class((self / name).path))

        with ThreadPoolExecutor(_PARALLEL_LOOKUPS) as pool:
            results = (
                pool.map(exists, relative_paths)
                if len(relative_paths) > _PARALLEL_LOOKUPS**2
                else map(exists, relative_paths)
            )
            return [
                name
                for name, path_exists in zip(relative_paths, results)
                if path_exists
            ]

    def parents_of(self, pattern: str) -> list[Folder]:
        """Return the parent directory of each path matching the relative glob ``pattern``."""
        fs, path = (self / pattern)._resolve()
        return [
            Folder(self.spark, status.getPath().getParent().toString())
            for status in fs.globStatus(path) or []
        ]

    def read_text(self) -> str:
        """Read the small file at this path as text."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Parse the small JSON file at this path. Return None if it is missing or truncated by a partial write."""
        try:
            return json.loads(self.read_text()) if self.exists() else None
        except json.JSONDecodeError:
            return None

    def write_json(self, value: Any) -> None:
        """Write ``value`` to this path as JSON, overwriting any existing file."""
        fs, path = self._resolve()
        stream = fs.create(path)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def settle(self, default: Any) -> Any:
        """Return the JSON value stored at this path, initializing it to ``default`` if there is none."""
        if (stored := self.read_json()) is not None:
            return stored
        self.write_json(default)
        return default

    def create(self) -> Folder:
        """Create the directory and any missing parents."""
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def mark(self, marker: str) -> None:
        """Create an empty marker file in the directory."""
        fs, path = (self / marker)._resolve()
        fs.create(path).close()

    def has(self, marker: str) -> bool:
        """Return whether the directory contains the marker file."""
        return (self / marker).exists()

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as Parquet and return a DataFrame that reads them back. The path must not exist."""
        rows.write.parquet(self.path)
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def new_session_folder(self) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = (self / unique_name()).create()
        fs, path = folder._resolve()
        fs.deleteOnExit(path)
        return folder

    @contextmanager
    def new_work_folder(self, prefix: str = "") -> Iterator[Folder]:
        """Yield a uniquely named temporary subdirectory. It is deleted on success and kept on failure."""
        folder = (self / f"{prefix}{unique_name()}").create()
        yield folder
        fs, path = folder._resolve()
        fs.delete(path, True)

    def _resolve(self):
        path = _hadoop_path_class(self.spark)(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def _hadoop_path_class(spark: SparkSession):
    # Looking up the fully qualified class name takes one Py4J call instead of one per package.
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
