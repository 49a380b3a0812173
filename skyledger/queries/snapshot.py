"""Access to a snapshot directory's input tables and the fact tables derived from them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.functions.calendar import date_partition_columns, date_of
from skyledger.operators.days import (
    aggregate_daily_measures,
    daily_summary,
    build_daily_summary_with_feels_like,
)
from skyledger.operators.hours import (
    clean_hours,
    pooled_hours,
    with_derived,
    with_station_location,
    with_weather_description,
)
from skyledger.session import limit_task_sizes
from skyledger.sources.scratch import new_output_folder
from skyledger.sources.warehouse import Warehouse


def _table(name: str, schema: StructType) -> cached_property:
    def read(snapshot: "Snapshot") -> DataFrame:
        return snapshot.spark.read.schema(schema).parquet(
            f"{snapshot.folder}/{name}.parquet"
        )

    return cached_property(read)


class Snapshot:
    """Reads each input table from ``<folder>/<table>.parquet`` lazily, on first access.

    The fact tables are not materialized, so predicate pushdown and column pruning apply to the readings scan.
    """

    readings = _table("readings", schemas.READINGS)
    recent_readings = _table("recent_readings", schemas.RECENT_READINGS)
    raw_files = _table("raw_files", schemas.RAW_FILES)
    fetch_responses = _table("fetch_responses", schemas.FETCH_RESPONSES)
    stations = _table("stations", schemas.STATIONS)
    weather_codes = _table("weather_codes", schemas.WEATHER_CODES)
    selections = _table("selections", schemas.SELECTIONS)
    job_runs = _table("job_runs", schemas.JOB_RUNS)

    def __init__(self, spark: SparkSession, folder: str):
        limit_task_sizes(spark)
        self.spark = spark
        self.folder = folder

    @cached_property
    def city_count(self) -> int:
        """The approximate number of distinct cities with readings."""
        return self.readings.agg(F.approx_count_distinct("city")).first()[0]

    @cached_property
    def reading_dates(self) -> DataFrame:
        """The city and date of every reading, for queries that are unaffected by duplicates."""
        return self.readings.withColumns(date_partition_columns(date_of("ts"))).select(
            "city", "date", "year", "month"
        )

    @cached_property
    def measured_hours(self) -> DataFrame:
        """The hourly fact columns derived from the readings alone, without lookup joins."""
        return with_derived(clean_hours(self.readings))

    @cached_property
    def hours(self) -> DataFrame:
        """:attr:`measured_hours` enriched with the weather description and category."""
        return with_weather_description(self.measured_hours, self.weather_codes)

    @cached_property
    def hourly_fact(self) -> DataFrame:
        """The full hourly fact table, including the station's country and coordinates."""
        return with_station_location(self.hours, self.stations).select(
            *schemas.HOURLY_FACT.names
        )

    @cached_property
    def measured_days(self) -> DataFrame:
        """The daily fact table without the dominant weather, which requires an extra join and shuffle."""
        return aggregate_daily_measures(self.measured_hours)

    @cached_property
    def days(self) -> DataFrame:
        """The full daily fact table."""
        return daily_summary(self.hours)

    @cached_property
    def days_with_feels_like(self) -> DataFrame:
        """:attr:`days` with the feels-like totals, computed in the same pass over the readings."""
        return build_daily_summary_with_feels_like(self.hours)

    @cached_property
    def pooled_hours(self) -> DataFrame:
        """The cleaned hourly rows from the historical and recent readings combined."""
        return pooled_hours(self.readings, self.recent_readings)

    def empty_warehouse(self, **layout) -> Warehouse:
        """Create an empty warehouse in the shared scratch space, with this snapshot's stations and weather codes."""
        return Warehouse(
            new_output_folder(self.spark, "warehouse"),
            self.stations,
            self.weather_codes,
            **layout,
        )

    def landed_warehouse(self, **layout) -> Warehouse:
        """Create a warehouse and populate its raw zone with this snapshot's raw files."""
        warehouse = self.empty_warehouse(**layout)
        warehouse.raw.put(self.raw_files)
        return warehouse
