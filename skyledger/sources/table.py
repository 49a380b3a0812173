"""A partitioned, file-based table with a fixed schema that supports upserts and partition overwrites."""

import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.joins import join_evenly
from skyledger.schemas import INT, build_schema
from skyledger.session import limit_listing_parallelism, get_shuffle_partitions
from skyledger.sources import small_files
from skyledger.sources.folders import Folder
from skyledger.sources.literals import create_literal_df
from skyledger.sources.scratch import batch_scratch

# Partition columns derived from ``city`` and ``date``, respectively.
BUCKET, PERIOD = "bucket", "period"

_LAYOUT = "_layout.json"
_ROW_COUNTS = "_row_counts.json"
_LOST = "_lost_partitions.json"
# Spark stages a completed write here while it commits the partitions one at a time.
_FINISHED_WRITES = ".spark-staging-*/_SUCCESS"
_APPLIED = "_APPLIED"
_FEW_FOLDERS = 32
# On local file systems Hadoop would write a .crc file for every small file. Parquet pages already have checksums.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Sharding(NamedTuple):
    """The number of city hash buckets and the number of days per period."""

    buckets: int = 1
    days: int = 1


def choose_bucket_count(cities: int) -> int:
    """Choose a bucket count so that both the buckets and the cities per bucket grow sublinearly with ``cities``."""
    return max(1, math.ceil(math.sqrt(cities) / 8))


def read_partition_columns(folder: Folder) -> tuple[str, ...] | None:
    """Return the partition columns of the table in ``folder``, or None if there is no table."""
    layout = (folder / _LAYOUT).read_json()
    return layout and tuple(layout["partition_by"])


@dataclass(frozen=True)
class Table:
    """A file-based table. Concurrent writers are not supported.

    The first write fixes the layout: after that, different partition columns are rejected and a different ``sharding``
    is ignored. Rows are shuffled before writing, using range partitioning if ``sort_by`` is set. This colocates
    each partition's rows while still splitting partitions that are too large for one task.
    """

    folder: Folder
    schema: StructType
    partition_by: Sequence[str]
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    sharding: Sharding = Sharding()

    def read(self) -> DataFrame:
        """Read the current rows. Return an empty DataFrame if the directory is empty or missing."""
        return self.read_folders([""])

    def read_beside(self, rows: DataFrame, levels: int | None = None) -> DataFrame:
        """Read the partitions that ``rows`` belong to (see :meth:`folders_of`) without listing any others."""
        return self.read_folders(
            self.folders_of(rows, levels) if self.folder.exists() else []
        )

    def read_folders(self, names: Iterable[str]) -> DataFrame:
        """The rows below those folders of the table, such as ``year=2024/month=4``. Missing ones are skipped.

        Partitions that a stopped write has not swapped in yet are read from where it left them.
        """
        names = list(names)
        df = self._load(self.folder, self.folder.existing(names))
        for staging_dir in self._stopped_writes():
            staged_df = self._load(staging_dir, staging_dir.existing(names))
            staged_partitions_df = (
                self.placed(staged_df).select(*self.partition_by).distinct()
            )
            unaffected_df = self.placed(df).join(
                staged_partitions_df, list(self.partition_by), "left_anti"
            )
            df = unaffected_df.select(*self.schema.names).unionByName(staged_df)
        return df

    def has_rows(self) -> bool:
        """Return whether the table contains any rows."""
        return self.folder.exists() and not self.read().isEmpty()

    def row_count(self) -> int:
        """Return the row count. Counts are cached per partition; only those written since the last call are scanned."""
        if not self.folder.exists():
            return 0
        cached_counts = (self.folder / _ROW_COUNTS).read_json()
        stale_dirs = (
            [""]
            if cached_counts is None
            else [name for name, count in cached_counts.items() if count is None]
        )
        fresh_counts = (
            self.placed(self.read_folders(stale_dirs))
            .groupBy(*self.partition_by)
            .count()
            .collect()
        )
        counts = {
            name: count
            for name, count in (cached_counts or {}).items()
            if count is not None
        }
        counts |= {
            self.folder_name(partition): count for *partition, count in fresh_counts
        }
        (self.folder / _ROW_COUNTS).write_json(counts)
        return sum(counts.values())

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the table's derived partition columns to ``rows``."""
        if not self._own_columns:
            return rows
        layout = (self.folder / _LAYOUT).read_json()
        buckets, days = layout["sharding"] if layout else self.sharding
        expressions = {
            BUCKET: f"pmod(hash(city), {buckets})",
            PERIOD: f"int(floor(unix_date(date) / {days}))",
        }
        return rows.withColumns(
            {name: F.expr(expressions[name]) for name in self._own_columns}
        )

    def folders_of(self, rows: DataFrame, levels: int | None = None) -> list[str]:
        """Return the partition directories that ``rows`` belong to, up to ``levels`` deep.

        This collects no more partitions to the driver than writing ``rows`` would commit.
        """
        partitions_df = self.placed(rows).select(*self.partition_by[:levels]).distinct()
        return sorted(map(self.folder_name, partitions_df.collect()))

    def folder_name(self, partition_values: Sequence[object]) -> str:
        """Return the directory that Spark uses for ``partition_values``, relative to the table root."""

        def format_segment(column: str, value: str) -> str:
            if re.fullmatch(r"[\w.-]+", value):
                return f"{column}={value}"
            catalog = self.folder.spark._jvm.org.apache.spark.sql.catalyst.catalog
            return catalog.ExternalCatalogUtils.getPartitionPathString(column, value)

        return "/".join(
            map(
                format_segment,
                self.partition_by,
                ("" if value is None else str(value) for value in partition_values),
            )
        )

    def overwrite_partitions(self, rows: DataFrame, shuffle: bool = True) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others unchanged.

        ``shuffle`` can be disabled if each task's rows already span only a few partitions.
        """
        is_new = self._prepare()
        if self.folder.has(_ROW_COUNTS):
            self._forget_counts(self.folders_of(rows))
        self._write(self._arrange(rows, shuffle), swap=not is_new)

    def rewrite(self, names: Sequence[str], df: DataFrame, **options: str) -> None:
        """Rewrite the named partitions from ``df``, keeping its Spark partitioning and sort order.

        ``df`` must already include the derived partition columns (see :meth:`placed`).
        """
        self._prepare()
        self._swap(df, names, **options)

    def replace(self, rows: DataFrame, by: Sequence[str]) -> None:
        """Upsert ``rows``, replacing existing rows in the affected partitions that match on the ``by`` columns.

        Only the affected partitions are listed and read, and their rows are written once, in their final layout.
        """
        if self._prepare():
            self._write(self._arrange(rows), swap=False)
            return
        updates_df = rows.select(*self.schema.names).persist()
        try:
            affected_dirs = self.folders_of(updates_df)
            self._forget_counts(affected_dirs)
            if existing_dirs := self.folder.existing(affected_dirs):
                with self._opened_once(existing_dirs) as existing_df:
                    retained_df = join_evenly(
                        existing_df, updates_df.select(*by).distinct(), by, "left_anti"
                    )
                    self._swap(
                        self._arrange(updates_df.unionByName(retained_df)),
                        existing_dirs,
                    )
            else:
                self._write(self._arrange(updates_df), swap=False)
        finally:
            updates_df.unpersist()

    def recover(self) -> None:
        """Complete any write that was interrupted while committing its partitions."""
        for staging_dir in self._stopped_writes():
            self._write(self._arrange(self._load(staging_dir, [""])), swap=True)
            staging_dir.mark(_APPLIED)

    @property
    def _own_columns(self) -> list[str]:
        return [name for name in self.partition_by if name not in self.schema.names]

    @property
    def _order(self) -> list[str]:
        return list(dict.fromkeys([*self.partition_by, *self.sort_by]))

    @property
    def _has_many_folders(self) -> bool:
        return not {"city", "date"}.isdisjoint(self.partition_by)

    def _prepare(self) -> bool:
        """Validate the layout, recover interrupted writes, and return whether the table is new."""
        is_new = not self.folder.exists()
        layout = (self.folder / _LAYOUT).settle(
            {"partition_by": self.partition_by, "sharding": self.sharding}
        )
        if list(layout["partition_by"]) != list(self.partition_by):
            raise ValueError(
                f"{self.folder} is partitioned by {', '.join(layout['partition_by'])}"
            )
        self.recover()
        return is_new

    def _stopped_writes(self) -> list[Folder]:
        if self.folder.has(_LOST):
            raise RuntimeError(
                f"a write lost the partitions in {self.folder / _LOST}; remove it and load them again"
            )
        return [
            staging_dir
            for staging_dir in self.folder.parents_of(_FINISHED_WRITES)
            if not staging_dir.has(_APPLIED)
        ]

    def _forget_counts(self, names: Sequence[str]) -> None:
        if (cached_counts := (self.folder / _ROW_COUNTS).read_json()) is not None:
            (self.folder / _ROW_COUNTS).write_json(cached_counts | dict.fromkeys(names))

    def _swap(
        self, df: DataFrame, existing_dirs: Sequence[str], **options: str
    ) -> None:
        try:
            self._write(df, swap=True, **options)
        except Exception:
            # If storage fails between a partition's delete and rename, Spark discards the staged data too. A retry
            # would then silently drop the rows meant to be retained, so record the loss to block further use.
            if lost_dirs := sorted(
                set(existing_dirs).difference(self.folder.existing(existing_dirs))
            ):
                (self.folder / _LOST).write_json(lost_dirs)
            raise

    @contextmanager
    def _opened_once(self, names: Sequence[str]) -> Iterator[DataFrame]:
        """Yield the named partitions for repeated scans. Many small per-city files are compacted into scratch first."""
        df = self._load(self.folder, names)
        if "city" not in self.partition_by or len(names) <= _FEW_FOLDERS:
            yield df
            return
        with batch_scratch(self.folder.spark) as materialize:
            yield materialize(df.coalesce(get_shuffle_partitions(self.folder.spark)))

    def _load(self, base: Folder, names: Sequence[str]) -> DataFrame:
        if not names:
            return create_literal_df(base.spark, [], self.schema)
        # Spark treats paths as globs, and "}" is the only glob character it leaves unescaped in partition names.
        paths = [(base / name.replace("}", r"\}")).path for name in names]
        storage_schema = build_schema(
            self.schema, **dict.fromkeys(self._own_columns, INT)
        )
        limit_listing_parallelism(base.spark)
        reader = base.spark.read.option("parquet.page.verify-checksum.enabled", True)
        df = reader.load(
            paths, self.file_format, storage_schema, basePath=base.path, **self.options
        )
        if "city" in self.partition_by:
            # Spark stores an empty partition value as null.
            df = df.withColumn("city", F.coalesce("city", F.lit("")))
        return df.select(*self.schema.names)

    def _write(self, df: DataFrame, swap: bool, **options: str) -> None:
        is_plain_append = self.file_format == "parquet" and not (
            swap or self.options or options
        )
        if (
            is_plain_append
            and self._has_many_folders
            and small_files.can_append(self.folder)
        ):
            small_files.append(
                df.sortWithinPartitions(*self._order), self.folder, self.partition_by
            )
            return
        writer = df.write.partitionBy(*self.partition_by)
        writer = writer.options(
            partitionOverwriteMode="dynamic", **self.options, **options
        )
        if "city" in self.partition_by and self.file_format == "parquet":
            writer = writer.options(**_NO_CHECKSUM_FILES)
        # Append when there is nothing to overwrite: a single commit is much faster than one per partition.
        writer.save(
            self.folder.path, self.file_format, "overwrite" if swap else "append"
        )

    def _arrange(self, rows: DataFrame, shuffle: bool = True) -> DataFrame:
        rows = self.placed(rows.select(*self.schema.names).to(self.schema))
        sort_columns = self._order
        if not shuffle:
            return rows.sortWithinPartitions(*sort_columns)
        if not self.sort_by:
            return rows.hint("rebalance", *self.partition_by)
        if not self._has_many_folders:
            return rows.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        # With a partition per city or date, file creation dominates, so use full parallelism even for small inputs.
        return rows.repartitionByRange(
            get_shuffle_partitions(self.folder.spark), *sort_columns
        ).sortWithinPartitions(*sort_columns)
