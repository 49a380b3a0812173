"""Queries that rebuild the hourly and daily fact tables from historical readings."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import hours, payloads
from skyledger.operators.temperature_context import (
    hours_with_anomaly,
    hours_with_context,
)
from skyledger.plans.publishing import publish_regular_hours
from skyledger.queries.snapshot import Snapshot
from skyledger.schemas import MEASUREMENTS
from skyledger.sources.scratch import new_output_folder


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each parseable raw file into one typed row per valid timestamp."""
    return payloads.flatten_payloads(Snapshot(spark, data_dir).raw_files)


def clean_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by city and timestamp, keeping the first, and set out-of-range measures to null."""
    cleaned_df = hours.clean_hours(Snapshot(spark, data_dir).readings)
    return cleaned_df.select("city", "ts", "reading_id", *MEASUREMENTS.names)


def hourly_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned hourly readings enriched with calendar, location, weather, wind and extreme-event columns."""
    return Snapshot(spark, data_dir).hourly_fact


def temp_rolling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's rolling mean temperature over its city's last 24 readings."""
    hourly_df = hours_with_context(
        _read_temperatures(spark, data_dir), hours.HISTORY_ORDER
    )
    return hourly_df.select("city", "ts", "temperature_c", "temp_rolling_avg_24h")


def temp_day_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's temperature minus the mean for its city and date."""
    return hours_with_anomaly(
        _read_temperatures(spark, data_dir), hours.HISTORY_ORDER
    ).drop(*hours.HISTORY_ORDER)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per city and date, including the dominant weather."""
    return Snapshot(spark, data_dir).days


def regular_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the history to exactly 24 rows per city-day, interpolating short gaps."""
    return publish_regular_hours(
        new_output_folder(spark, "series"), Snapshot(spark, data_dir).measured_hours
    )


def _read_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).readings.select(
        "city", "ts", "temperature_c", *hours.HISTORY_ORDER
    )
