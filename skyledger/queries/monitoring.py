"""Monitoring queries for data quality and the health of the daily job."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.weather import MEASURES
from skyledger.queries.parameters import FRESHNESS_DATE, LAST_HISTORY_DATE
from skyledger.queries.snapshot import Snapshot
from skyledger.reports import quality, runs, sensors
from skyledger.sources.scratch import materialize


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per measure, the out-of-range values that the range check sets to null."""
    return quality.range_violations(Snapshot(spark, data_dir).readings)


def unknown_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city keys in readings, requests or saved filters that are missing from the stations table."""
    snapshot = Snapshot(spark, data_dir)
    return quality.unknown_cities(
        snapshot.stations,
        snapshot.readings,
        snapshot.fetch_responses,
        snapshot.selections,
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's consecutive missing or incomplete days as date ranges to backfill."""
    snapshot = Snapshot(spark, data_dir)
    return quality.coverage_gaps(
        snapshot.readings, snapshot.stations, LAST_HISTORY_DATE
    )


def data_quality_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input, output and late row counts, missing and nulled values, and a quality score per city and month."""
    snapshot = Snapshot(spark, data_dir)
    return quality.monthly_quality(snapshot.readings, snapshot.weather_codes)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours where dropped duplicates conflict with the retained reading."""
    return quality.duplicate_conflicts(Snapshot(spark, data_dir).readings)


def source_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much archive temperatures differ from forecast temperatures for each city."""
    return quality.source_revisions(Snapshot(spark, data_dir).fetch_responses)


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of cities and city-hours per month, per year and overall."""
    return quality.distinct_coverage(Snapshot(spark, data_dir).readings)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more hours in which a measure stays constant."""
    return sensors.find_stuck_runs(
        materialize(
            Snapshot(spark, data_dir).pooled_hours.select("city", "ts", *MEASURES)
        )
    )


def station_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each station's latest reading lags behind ``FRESHNESS_DATE``."""
    snapshot = Snapshot(spark, data_dir)
    return sensors.station_freshness(
        snapshot.pooled_hours, snapshot.stations, FRESHNESS_DATE
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and monitoring metrics of each daily run."""
    return runs.run_metrics(Snapshot(spark, data_dir).job_runs)


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success rate, mean duration, retry count and alarm status per run start date."""
    return runs.daily_health(Snapshot(spark, data_dir).job_runs)


def rerun_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-days that need to be rerun."""
    return runs.rerun_plan(Snapshot(spark, data_dir).job_runs)


def step_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each step of the daily job fails or is retried, and with which error."""
    return runs.step_reliability(Snapshot(spark, data_dir).job_runs)


def fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-days that never received a usable API response, with the last error."""
    return runs.fetch_failures(Snapshot(spark, data_dir).fetch_responses)
