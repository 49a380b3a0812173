"""Streaming queries. Each replays a full table through a job in arrival order and returns the job's output."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries.parameters import ALERTS_SINCE, REPLAY_PERIOD_DAYS
from skyledger.queries.snapshot import Snapshot
from skyledger.schemas import HOURLY_WITH_CONTEXT
from skyledger.sources.scratch import new_output_folder
from skyledger.sources.table import Sharding, choose_bucket_count
from skyledger.sources.warehouse import BY_DATE
from skyledger.streaming.alerts import AnomalyAlertStream
from skyledger.streaming.daily import DailySummaryStream
from skyledger.streaming.episodes import EpisodeStream
from skyledger.streaming.inbox import Inbox
from skyledger.streaming.job import StreamJob
from skyledger.streaming.latest import LatestConditionsStream
from skyledger.streaming.loading import LoadStream
from skyledger.streaming.validation import ValidationStream


def stream_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw files incrementally as they arrive and return the hourly table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse(
        partition_by=BY_DATE, hourly_schema=HOURLY_WITH_CONTEXT
    )
    sharding = warehouse.sharding._replace(days=REPLAY_PERIOD_DAYS)
    return _replay_raw_files(
        snapshot, LoadStream(warehouse.root / "streams" / "load", warehouse, sharding)
    )


def stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of files that pass and fail validation, per landing day."""
    job = ValidationStream(new_output_folder(spark, "validation_stream"))
    return _replay_raw_files(Snapshot(spark, data_dir), job)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily summary incrementally, handling late and duplicate readings."""
    snapshot = Snapshot(spark, data_dir)
    job = DailySummaryStream(
        new_output_folder(spark, "daily_stream"),
        snapshot.weather_codes,
        _build_sharding(snapshot),
    )
    return _replay_readings(snapshot, job)


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest conditions for each city. Late readings do not overwrite newer ones."""
    snapshot = Snapshot(spark, data_dir)
    job = LatestConditionsStream(
        new_output_folder(spark, "conditions_stream"),
        snapshot.weather_codes,
        _build_sharding(snapshot),
    )
    return _replay_readings(snapshot, job)


def stream_extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extreme weather episodes per city. Late readings can extend or merge episodes."""
    snapshot = Snapshot(spark, data_dir)
    return _replay_readings(
        snapshot,
        EpisodeStream(
            new_output_folder(spark, "episode_stream"), _build_sharding(snapshot)
        ),
    )


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this year's readings that are at least ten degrees from the baseline for their city, month and hour."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = new_output_folder(spark, "alert_stream")
    job = AnomalyAlertStream(
        output_dir,
        snapshot.measured_hours,
        ALERTS_SINCE,
        sharding=_build_sharding(snapshot),
    )
    return _replay_readings(snapshot, job)


def _build_sharding(snapshot: Snapshot) -> Sharding:
    return Sharding(choose_bucket_count(snapshot.city_count), REPLAY_PERIOD_DAYS)


def _replay_readings(snapshot: Snapshot, job: StreamJob) -> DataFrame:
    return Inbox.of_readings(job.folder / "inbox").replay(snapshot.readings, job)


def _replay_raw_files(snapshot: Snapshot, job: StreamJob) -> DataFrame:
    return Inbox.of_raw_files(job.folder / "inbox").replay(snapshot.raw_files, job)
