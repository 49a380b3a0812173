"""Batch jobs. Each runs in an isolated warehouse and returns a result based on the output it wrote.

Jobs that build whole tables use the default partitioning by city, year and month. Incremental jobs partition
by date, which avoids creating a directory per city or rewriting the rest of the month.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import Period
from skyledger.operators.hours import HISTORY_ORDER, PAYLOAD_ORDER
from skyledger.operators.payloads import flatten_payloads
from skyledger.plans import housekeeping, loading
from skyledger.plans.backfill import backfill, import_runs, recover
from skyledger.plans.bootstrap import bootstrap
from skyledger.plans.daily_run import summarize_city_outcomes, run_daily, run_period
from skyledger.plans.landing import land_payloads
from skyledger.plans.rolling_repair import RollingMeanStore
from skyledger.plans.screening import ScreeningStore
from skyledger.plans.validation import validate_raw_files
from skyledger.queries.parameters import (
    AS_OF,
    AUDITED_PERIOD,
    LANDING_PERIOD,
    RELOAD_PERIOD,
    RETENTION_TIME,
)
from skyledger.queries.snapshot import Snapshot
from skyledger.reports.runs import audit_trail
from skyledger.schemas import HOURLY_FACT
from skyledger.sources.catalog import refresh_catalog
from skyledger.sources.raw_folder import BundledRawFolder
from skyledger.sources.scratch import materialize, new_output_folder
from skyledger.sources.service import RecordedResponses
from skyledger.sources.table import Sharding, choose_bucket_count
from skyledger.sources.warehouse import BY_DATE


def ingest_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all recorded responses into the raw zone and return the status of each requested city and date."""
    snapshot = Snapshot(spark, data_dir)
    bound_exprs = [
        F.coalesce(agg_fn("target_date"), F.lit(AS_OF)) for agg_fn in (F.min, F.max)
    ]
    period = Period(*snapshot.fetch_responses.agg(*bound_exprs).first())
    return land_payloads(
        snapshot.empty_warehouse(), RecordedResponses(snapshot.fetch_responses), period
    ).requests


def validate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each station has a well-formed file with enough hours for each date."""
    return validate_raw_files(
        Snapshot(spark, data_dir).landed_warehouse(), LANDING_PERIOD
    ).verdicts


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate decision for each date, with counts of failed stations by reason."""
    return validate_raw_files(
        Snapshot(spark, data_dir).landed_warehouse(), LANDING_PERIOD
    ).gate


def etl_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entire raw zone and return the hourly table."""
    warehouse = Snapshot(spark, data_dir).landed_warehouse()
    loading.load(warehouse)
    return warehouse.hourly.read()


def etl_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entire raw zone into the daily table and return that table."""
    warehouse = Snapshot(spark, data_dir).landed_warehouse(hourly_schema=HOURLY_FACT)
    loading.load(warehouse, daily_only=True)
    return warehouse.daily.read()


def etl_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one week of raw partitions in a single batch and count files, readings, hours and days per city."""
    return loading.load(
        Snapshot(spark, data_dir).landed_warehouse(partition_by=BY_DATE), RELOAD_PERIOD
    ).cities


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on an empty warehouse and return each station's outcome."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse(partition_by=BY_DATE)
    return summarize_city_outcomes(
        warehouse,
        run_daily(warehouse, RecordedResponses(snapshot.fetch_responses), AS_OF),
    )


def backfill_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 30 days from landed files and return each date's outcome."""
    return backfill(
        Snapshot(spark, data_dir).landed_warehouse(partition_by=BY_DATE), LANDING_PERIOD
    )


def recovery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the failed and interrupted dates in the run history and return each city-day's outcome."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.landed_warehouse(partition_by=BY_DATE)
    import_runs(warehouse, snapshot.job_runs)
    return recover(warehouse, RecordedResponses(snapshot.fetch_responses))


def run_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for five weeks of dates and build a per-step audit trail from the run log."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse(partition_by=BY_DATE)
    run_period(warehouse, RecordedResponses(snapshot.fetch_responses), AUDITED_PERIOD)
    return audit_trail(warehouse.runs.read())


def sensor_screening_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stuck and drifting values and return the daily summary computed without them."""
    snapshot = Snapshot(spark, data_dir)
    return ScreeningStore(snapshot.empty_warehouse()).run(
        snapshot.pooled_hours, in_time_order=True
    )


def bootstrap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the last 30 days into the existing raw zone, run a full load and return a summary per city."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.landed_warehouse(partition_by=BY_DATE)
    return bootstrap(
        warehouse, RecordedResponses(snapshot.fetch_responses), LANDING_PERIOD.end
    )


def reload_days_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw files into tables built from historical readings and return each day's outcome."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.landed_warehouse(hourly_schema=HOURLY_FACT)
    loading.import_history(warehouse, snapshot.readings)
    return loading.reload_days(warehouse)


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both fact tables, register the warehouse directories as catalog tables and summarize each one."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.empty_warehouse(hourly_schema=HOURLY_FACT)
    loading.import_history(warehouse, snapshot.readings)
    return refresh_catalog(warehouse)


def late_day_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving raw files into the historical rolling means and return the other hours whose mean changes."""
    snapshot = Snapshot(spark, data_dir)
    store = RollingMeanStore(
        new_output_folder(spark, "rolling_means"),
        Sharding(choose_bucket_count(snapshot.city_count)),
    )
    store.build(snapshot.readings, HISTORY_ORDER)
    return store.repair(
        materialize(flatten_payloads(snapshot.raw_files)), PAYLOAD_ORDER
    )


def raw_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw files that a load skips or only partially reads."""
    return housekeeping.quarantine(
        Snapshot(spark, data_dir).raw_files, new_output_folder(spark, "quarantine")
    )


def raw_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the raw file retention policy and report what is deleted and retained in each directory."""
    folder = new_output_folder(spark, "retention")
    raw_folder = BundledRawFolder(folder)
    raw_folder.put(Snapshot(spark, data_dir).raw_files)
    return housekeeping.apply_retention(raw_folder, folder, RETENTION_TIME)
