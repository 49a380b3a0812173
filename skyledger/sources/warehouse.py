"""The warehouse directory layout and the dimension tables used by its jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.schemas import (
    DAILY_TABLE,
    HOURLY_TABLE,
    RUN_DETAILS,
    RUN_RECORDS,
    STRING,
    build_schema,
)
from skyledger.sources.folders import Folder, unique_name
from skyledger.sources.literals import create_literal_df
from skyledger.sources.raw_folder import BundledRawFolder, LooseRawFolder, RawFolder
from skyledger.sources.table import (
    BUCKET,
    Sharding,
    Table,
    choose_bucket_count,
    read_partition_columns,
)

BY_CITY_AND_MONTH = ("city", "year", "month")
BY_MONTH = ("year", "month")
BY_DATE = ("year", "month", "date", BUCKET)

HOURLY, DAILY = "weather_hourly", "daily_summary"


@dataclass(frozen=True)
class Warehouse:
    """Raw zone, fact tables, run records and reports under one root directory.

    ``partition_by`` trades partition pruning against file size. ``BY_CITY_AND_MONTH`` lets a single-city query
    scan only that city's partitions. ``BY_MONTH`` keeps files large and partitions few regardless of the number of
    cities; rows are sorted by city, so Parquet statistics still skip most files. ``BY_DATE`` partitions by
    date and city bucket, so a correction rewrites only one bucket of one date. The first load fixes the layout
    and the number of ``buckets``. A new warehouse defaults to ``BY_CITY_AND_MONTH`` and to a bucket count
    derived from the number of stations.

    ``hourly_schema`` may omit columns of the hourly table; omitted columns are not computed.
    """

    root: Folder
    stations: DataFrame
    weather_codes: DataFrame
    partition_by: Sequence[str] | None = None
    hourly_schema: StructType = HOURLY_TABLE
    loose_files: bool = False
    buckets: int | None = None

    @property
    def spark(self) -> SparkSession:
        """The Spark session used by the jobs."""
        return self.root.spark

    @property
    def raw(self) -> RawFolder:
        """The raw zone of unmodified payloads."""
        return (
            LooseRawFolder(self.root)
            if self.loose_files
            else BundledRawFolder(self.root)
        )

    @property
    def hourly(self) -> Table:
        """The hourly fact table, with one row per city and timestamp."""
        return self._facts(HOURLY, self.hourly_schema, ("city", "ts"))

    @property
    def daily(self) -> Table:
        """The daily fact table, with one row per city and date."""
        return self._facts(DAILY, DAILY_TABLE, ("city", "date"))

    @property
    def runs(self) -> Table:
        """One row per run of a date, with its steps and metrics. Runs launched together share a partition."""
        return Table(self.root / "job_runs", RUN_RECORDS, ("launch",))

    @property
    def run_details(self) -> Table:
        """Per-step run details: failed cities and written partitions."""
        return Table(
            self.root / "job_run_details", RUN_DETAILS, ("run_id", "step_name")
        )

    @cached_property
    def sharding(self) -> Sharding:
        """The bucketing configuration for new tables in this warehouse."""
        return Sharding(self.buckets or choose_bucket_count(self.stations.count()))

    def cities(self, city_keys: Sequence[str] | None = None) -> DataFrame:
        """Return the distinct ``city_keys``, even those without a station, or all station cities if none are given."""
        if not city_keys:
            return self.stations.select("city")
        return create_literal_df(
            self.spark, [(city,) for city in set(city_keys)], build_schema(city=STRING)
        )

    def save_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new directory under ``reports/<name>/`` and return a DataFrame that reads it back."""
        return (self.root / "reports" / name / unique_name()).save(df)

    def _facts(self, name: str, schema: StructType, sort_by: Sequence[str]) -> Table:
        existing_layout = read_partition_columns(
            self.root / DAILY
        ) or read_partition_columns(self.root / HOURLY)
        layout = tuple(self.partition_by or existing_layout or BY_CITY_AND_MONTH)
        if existing_layout and existing_layout != layout:
            raise ValueError(
                f"the tables in {self.root} are partitioned by {', '.join(existing_layout)}"
            )
        sharding = self.sharding if BUCKET in layout else Sharding()
        return Table(self.root / name, schema, layout, sort_by, sharding=sharding)
