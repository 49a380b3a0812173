"""Multi-date jobs: backfill a date range and rerun failed or interrupted runs."""

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import Period, date_partition_columns, in_period
from skyledger.operators.days import DAY_KEY
from skyledger.plans.daily_run import DailyJob, run_period
from skyledger.plans.launch import RunLauncher, RunRecord
from skyledger.reports.runs import LOAD, VALIDATE, rerun_plan
from skyledger.schemas import DATE, LONG, RUN_RECORDS, STRING, build_schema
from skyledger.sources.catalog import HOURLY_VIEW, refresh_catalog
from skyledger.sources.literals import create_literal_df
from skyledger.sources.scratch import materialize
from skyledger.sources.service import ResponseSource
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse

# Number of dates processed per batch. An interruption loses at most one batch of work.
DATES_PER_LAUNCH = 62

OUTCOME_SCHEMA = build_schema(
    processing_date=DATE,
    status=STRING,
    valid_cities=LONG,
    rows_in=LONG,
    rows_out=LONG,
    daily_rows=LONG,
)


def backfill(
    warehouse: Warehouse,
    period: Period,
    cities: Sequence[str] | None = None,
    source: ResponseSource | None = None,
    resume: bool = False,
    dates_per_launch: int = DATES_PER_LAUNCH,
) -> DataFrame:
    """Run the daily job for every date in ``period`` and return each date's outcome and stored hourly row count.

    Payloads are ingested first if ``source`` is given. A failed date does not block the others, and every date gets
    a run record. ``resume`` continues from the first date in this period with no checkpointed outcome. Restarting
    from the beginning is equally safe, but slower.
    """
    checkpoint = Table(
        warehouse.root / "backfills" / f"{period.start}_{period.end}",
        OUTCOME_SCHEMA,
        ("processing_date",),
    )
    start_date = _first_unprocessed_date(checkpoint, period) if resume else period.start
    for batch_period in (
        Period(start_date, period.end).split(dates_per_launch) if start_date else []
    ):
        runs = run_period(warehouse, source, batch_period, cities).runs
        checkpoint.overwrite_partitions(
            create_literal_df(
                warehouse.spark, map(_build_outcome_row, runs), OUTCOME_SCHEMA
            )
        )

    refresh_catalog(warehouse)
    by_date = (
        warehouse.spark.table(HOURLY_VIEW)
        .filter(in_period(period))
        .groupBy(F.col("date").alias("processing_date"))
    )
    return (
        checkpoint.read()
        .join(
            by_date.agg(F.count("*").alias("stored_hours")), "processing_date", "left"
        )
        .fillna(0)
    )


def import_runs(warehouse: Warehouse, job_runs: DataFrame) -> None:
    """Upsert external run records into the run history by ``run_id``. The import is idempotent."""
    warehouse.runs.replace(
        job_runs.withColumn("launch", F.lit(0)).to(RUN_RECORDS), by=["run_id"]
    )


def recover(
    warehouse: Warehouse,
    source: ResponseSource,
    dates_per_launch: int = DATES_PER_LAUNCH,
) -> DataFrame:
    """Rerun each date in the rerun plan once, for the cities listed for that date.

    Returns the outcome of each planned city-day and whether it still needs a rerun given the updated run history.
    """

    def read_rerun_plan() -> DataFrame:
        return rerun_plan(warehouse.runs.read()).select(
            "city", F.col("processing_date").alias("date"), "skip_ingest"
        )

    plan_df = materialize(read_rerun_plan())
    skip_ingest_by_date = dict(
        sorted(plan_df.groupBy("date").agg(F.bool_and("skip_ingest")).collect())
    )
    outcome_dfs = []
    for offset in range(0, len(skip_ingest_by_date) or 1, dates_per_launch):
        dates = list(skip_ingest_by_date)[offset : offset + dates_per_launch]
        job = DailyJob(
            _create_launch_after_history(
                warehouse, plan_df.filter(F.col("date").isin(dates)), dates
            ),
            source,
        )
        outcome_dfs.append(
            job.execute(
                [date for date in dates if not skip_ingest_by_date[date]]
            ).outcomes()
        )

    hourly_df = warehouse.hourly.read_beside(
        plan_df.withColumns(date_partition_columns(F.col("date")))
    )
    return (
        reduce(DataFrame.unionByName, outcome_dfs)
        .join(
            hourly_df.groupBy(*DAY_KEY).agg(F.count("*").alias("stored_hours")),
            DAY_KEY,
            "left",
        )
        .join(
            read_rerun_plan().withColumn("still_planned", F.lit(True)), DAY_KEY, "left"
        )
        .withColumnRenamed("date", "processing_date")
        .select(
            "city",
            "processing_date",
            "run_status",
            "landed",
            "valid",
            "stored_hours",
            "still_planned",
        )
        .fillna({"stored_hours": 0, "still_planned": False})
    )


def _create_launch_after_history(
    warehouse: Warehouse, plan_df: DataFrame, dates: Sequence[dt.date]
) -> RunLauncher:
    """Create a launcher whose runs sort after all recorded runs, even those with future start times from clock skew."""
    max_started_at, max_run_id = (
        warehouse.runs.read().agg(F.max("started_at"), F.max("run_id")).first()
    )
    return RunLauncher(
        warehouse,
        plan_df,
        dates,
        follows=(max_started_at or dt.datetime.min, max_run_id or 0),
    )


def _build_outcome_row(run: RunRecord) -> tuple:
    load_counts = (
        run.output(LOAD).get(name, 0)
        for name in ("rows_in", "hourly_rows", "daily_rows")
    )
    return (
        run.processing_date,
        run.status,
        run.output(VALIDATE).get("ok_cities", 0),
        *load_counts,
    )


def _first_unprocessed_date(checkpoint: Table, period: Period) -> dt.date | None:
    processed_dates = {
        row.processing_date
        for row in checkpoint.read().select("processing_date").collect()
    }
    return next((date for date in period if date not in processed_dates), None)
