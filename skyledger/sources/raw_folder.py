"""The raw zone: unmodified payloads, partitioned by year, month and day.

Jobs read it as rows of ``(file_path, landed_at, body)``. Two storage layouts are available.
:class:`BundledRawFolder` packs each day's payloads into large JSON Lines files and is recommended for a
large station network: millions of 2 KB files cost more to list and open than to parse. :class:`LooseRawFolder`
stores one file per payload, for landing directories that external tools write to or read from.
"""

import datetime as dt
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import Protocol
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, TimestampType

from skyledger.functions import raw_paths
from skyledger.functions.calendar import timestamp_ntz_literal
from skyledger.schemas import LONG, RAW_FILES, STRING, build_schema
from skyledger.sources.folders import Folder
from skyledger.sources.literals import create_literal_df
from skyledger.sources.scratch import materialize
from skyledger.sources.table import Table

BUNDLE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
_UNDATED_PARTITION = "undated"
_EXPIRY_FILE = "_raw_expiry.json"
_BINARY_FILE_SCHEMA = build_schema(
    path=STRING, modificationTime=TimestampType(), length=LONG, content=BinaryType()
)


class RawFolder(Protocol):
    """Storage interface for the raw zone."""

    def read(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """Read the files directly under the partitions for ``dates``, or all files. Missing partitions are skipped."""

    def put(self, files_df: DataFrame) -> None:
        """Upsert ``files_df`` by file path."""

    def expire(self, cutoff: dt.datetime) -> None:
        """Expire the files that landed before ``cutoff`` (UTC)."""


class BundledRawFolder:
    """Raw zone at ``<root>/raw/``, stored as daily JSON Lines files with one line per payload."""

    def __init__(self, root: Folder):
        self._table = Table(
            root / raw_paths.RAW_FOLDER,
            build_schema(RAW_FILES, year=STRING, month=STRING, day=STRING),
            partition_by=("year", "month", "day"),
            sort_by=("file_path",),
            file_format="json",
            options=BUNDLE_OPTIONS,
        )

    def read(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """Read the files directly under the partitions for ``dates``, or all files. Other partitions are not listed."""
        partition_dirs = (
            [""]
            if dates is None
            else [raw_paths.day_folder(date).partition("/")[2] for date in dates]
        )
        return (
            self._table.read_folders(partition_dirs)
            .dropna(subset="file_path")
            .select(*RAW_FILES.names)
        )

    def put(self, files_df: DataFrame) -> None:
        """Upsert ``files_df`` by file path."""
        self._table.replace(_with_partition_columns(files_df), by=["file_path"])

    def expire(self, cutoff: dt.datetime) -> None:
        """Delete the files that landed before ``cutoff`` (UTC) by rewriting the affected partitions."""
        is_expired = F.col("landed_at") < timestamp_ntz_literal(cutoff)
        self._table.recover()
        affected_df = materialize(
            self._table.read()
            .filter(is_expired)
            .select(*self._table.partition_by)
            .distinct()
        )
        retained_df = self._table.read_beside(affected_df).filter(~is_expired)
        # Dynamic overwrite only replaces partitions that receive rows, so fully expired ones get a placeholder row.
        placeholders_df = affected_df.join(
            retained_df.select(*affected_df.columns).distinct(),
            affected_df.columns,
            "left_anti",
        )
        self._table.overwrite_partitions(
            retained_df.unionByName(placeholders_df, allowMissingColumns=True)
        )


class LooseRawFolder:
    """Raw zone at ``<root>/raw/``, stored as one file per payload.

    Names starting with a dot or an underscore are ignored. External tools own these files, so expired files
    are filtered out on read and left for those tools to delete.
    """

    def __init__(self, root: Folder):
        self._root = root

    def read(self, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """Read the files directly under the partitions for ``dates``, or all files. Other partitions are not listed."""
        dirs = self._root.existing(
            [raw_paths.RAW_FOLDER]
            if dates is None
            else list(map(raw_paths.day_folder, dates))
        )
        if not dirs:
            return create_literal_df(self._root.spark, [], RAW_FILES)
        paths = [(self._root / name).path for name in dirs]
        files_df = self._as_raw_files(
            self._root.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        )
        files_df = files_df.unionByName(self._empty_files(dirs))
        if cutoff := (self._root / _EXPIRY_FILE).read_json():
            files_df = files_df.filter(
                F.col("landed_at")
                >= timestamp_ntz_literal(dt.datetime.fromisoformat(cutoff))
            )
        return (
            files_df
            if dates is None
            else files_df.filter(raw_paths.extract_partition_date().isNotNull())
        )

    def stream(self) -> DataFrame:
        """Stream non-empty files as they arrive. Each path is processed once, so a correction needs a new name."""
        folder = (self._root / raw_paths.RAW_FOLDER).create()
        reader = self._root.spark.readStream.option("recursiveFileLookup", True)
        return self._as_raw_files(
            reader.load(
                folder.path, "binaryFile", _BINARY_FILE_SCHEMA, maxFileAge="36500d"
            )
        )

    def put(self, files_df: DataFrame) -> None:
        """Write ``files_df`` from the executors. Each file is written atomically, so task retries are safe."""
        root_uri = self._root.uri()

        def write_partition(rows: Iterable[Row]) -> None:
            fs, base_path = FileSystem.from_uri(quote(root_uri, safe=":/@"))
            for file_path, body in rows:
                if ".." in file_path.split("/"):
                    raise ValueError(f"{file_path!r} points outside the raw folder")
                parent_dir, _, file_name = f"{base_path}/{file_path}".rpartition("/")
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
                fs.create_dir(parent_dir)
                with fs.open_output_stream(temp_path, compression=None) as output:
                    output.write(body.encode())
                fs.move(temp_path, f"{parent_dir}/{file_name}")

        files_df.select("file_path", "body").foreachPartition(write_partition)

    def expire(self, cutoff: dt.datetime) -> None:
        """Record ``cutoff`` (UTC) so that later reads skip files written before it."""
        (self._root / _EXPIRY_FILE).write_json(cutoff.isoformat())

    def _empty_files(self, dirs: Sequence[str]) -> DataFrame:
        """List the zero-byte files under ``dirs`` on the executors, because Spark's file sources skip them."""
        root_uri = self._root.uri()

        def list_empty_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, base_path = FileSystem.from_uri(quote(root_uri, safe=":/@"))
            for name in (
                name for batch in batches for name in batch["name"].to_pylist()
            ):
                for file_info in fs.get_file_info(
                    FileSelector(f"{base_path}/{name}", recursive=True)
                ):
                    path = file_info.path.removeprefix(f"{base_path}/")
                    if file_info.size == 0 and not re.search(r"/[._]", path):
                        modified_at = file_info.mtime.astimezone(
                            dt.timezone.utc
                        ).replace(tzinfo=None)
                        yield pa.record_batch(
                            [[path], [modified_at], [""]], RAW_FILES.names
                        )

        return create_literal_df(
            self._root.spark, zip(dirs), build_schema(name=STRING)
        ).mapInArrow(list_empty_files, RAW_FILES)

    def _as_raw_files(self, binary_df: DataFrame) -> DataFrame:
        modified_at = F.convert_timezone(None, F.lit("UTC"), F.col("modificationTime"))
        return binary_df.select(
            F.substr("path", F.lit(len(self._root.uri()) + 2)).alias("file_path"),
            modified_at.alias("landed_at"),
            F.col("content").cast("string").alias("body"),
        )


def _with_partition_columns(files_df: DataFrame) -> DataFrame:
    partition_values = raw_paths.extract_partition_values().items()
    return files_df.withColumns(
        {
            name: F.when(value == "", _UNDATED_PARTITION).otherwise(value)
            for name, value in partition_values
        }
    )
