"""The daily job: ingest, validate, load, publish, and record the run.

Multiple dates can be processed together with the same result as running them sequentially, which backfill and
recovery rely on. Only the folders for the dates being processed are listed, read and written.
"""

import datetime as dt
import logging
from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import raw_paths
from skyledger.functions.calendar import Period, in_period, explode_dates, yesterday
from skyledger.operators.days import DAY_KEY
from skyledger.operators.hours import PAYLOAD_ORDER
from skyledger.operators.joins import join_evenly
from skyledger.operators.payloads import parse_files, explode_payloads, extract_readings
from skyledger.operators.validation import validate_expected_files
from skyledger.plans.concurrency import run_concurrently
from skyledger.plans.landing import LANDED, land_payloads
from skyledger.plans.launch import Counts, RunLauncher, RunRecord
from skyledger.plans.loading import build_hours, count_rows, store_days
from skyledger.reports.runs import INGEST, LOAD, REFRESH_CATALOG, VALIDATE
from skyledger.schemas import BOOLEAN, DATE, INT, STRING, build_schema
from skyledger.sources.catalog import refresh_catalog
from skyledger.sources.literals import create_literal_df
from skyledger.sources.scratch import materialize
from skyledger.sources.service import ResponseSource
from skyledger.sources.warehouse import DAILY, HOURLY, Warehouse

log = logging.getLogger(__name__)

_BATCH = "folder_date"
_CITY_DAYS = build_schema(city=STRING, date=DATE)
_TABLE_ROWS = ("hourly_rows", "daily_rows")


class DailyJob:
    """Runs the four pipeline steps for a launch. The launch plan must include a ``skip_ingest`` flag per city-day.

    After execution, ``landed`` holds the ingested city-days and ``verdicts`` holds the validation results.
    """

    def __init__(self, launch: RunLauncher, source: ResponseSource | None):
        self.launch = launch
        self._warehouse = launch.warehouse
        self._source = source
        self.landed = create_literal_df(launch.warehouse.spark, [], _CITY_DAYS)
        self.verdicts = create_literal_df(
            launch.warehouse.spark,
            [],
            build_schema(_CITY_DAYS, valid=BOOLEAN, records=INT),
        )
        self._parsed: dict[dt.date, DataFrame] = {}
        self._growth: dict[dt.date, Counts] = {}

    @property
    def runs(self) -> list[RunRecord]:
        """The run records, in date order."""
        return list(self.launch.runs.values())

    def execute(self, ingest_dates: Collection[dt.date]) -> "DailyJob":
        """Run all dates, ingesting only ``ingest_dates``. A date is loaded if at least one city is valid."""
        launch = self.launch
        skipped_dates = [date for date in launch.runs if date not in ingest_dates]
        launch.skip(INGEST, skipped_dates)
        landed_dates = launch.step(
            INGEST, [date for date in launch.runs if date in ingest_dates], self._ingest
        )
        validated_dates = launch.step(
            VALIDATE, sorted(skipped_dates + landed_dates), self._validate
        )
        loadable_dates = [
            date
            for date in validated_dates
            if launch.runs[date].output(VALIDATE)["ok_cities"]
        ]
        launch.step(
            REFRESH_CATALOG,
            launch.step(LOAD, loadable_dates, self._load),
            self._publish,
        )
        launch.finish()
        for run in self.runs:
            log.info("run for %s %s: %s", run.processing_date, run.status, run.metrics)
        return self

    def outcomes(self) -> DataFrame:
        """Return each planned city-day with its ``run_status`` and its ``landed`` and ``valid`` flags."""
        statuses = [(run.processing_date, run.status) for run in self.runs]
        return (
            self.launch.plan.select(*DAY_KEY)
            .join(
                create_literal_df(
                    self._warehouse.spark,
                    statuses,
                    build_schema(date=DATE, run_status=STRING),
                ),
                "date",
            )
            .join(self.landed.withColumn("landed", F.lit(True)), DAY_KEY, "left")
            .join(self.verdicts, DAY_KEY, "left")
            .fillna({"landed": False, "valid": False, "records": 0})
        )

    def _ingest(self, dates: Sequence[dt.date]) -> dict[dt.date, Counts]:
        requests_df = (
            self._planned(dates)
            .filter(~F.col("skip_ingest"))
            .select("city", F.col("date").alias("target_date"))
        )
        landing = land_payloads(
            self._warehouse,
            self._source,
            Period(dates[0], dates[-1]),
            None,
            requests_df,
        )
        error = F.nullif(
            F.coalesce("last_error", "status", F.lit("no response")), F.lit(LANDED)
        )
        outcomes_df = requests_df.join(
            landing.requests, requests_df.columns, "left"
        ).join(landing.failures, requests_df.columns, "left")
        outcomes_df = materialize(
            outcomes_df.select(
                "city", F.col("target_date").alias("date"), error.alias("error")
            )
        )
        counts = self._report_cities(INGEST, outcomes_df, dates)
        self.landed = self.landed.unionByName(
            outcomes_df.filter(F.col("error").isNull()).select(*DAY_KEY)
        )
        return counts

    def _validate(self, dates: Sequence[dt.date]) -> dict[dt.date, Counts]:
        parsed_df = materialize(
            parse_files(self._warehouse.raw.read(dates)).withColumn(
                _BATCH, raw_paths.extract_partition_date()
            )
        )
        validation_df = self._warehouse.save_report(
            "validation", validate_expected_files(parsed_df, self._planned(dates))
        )
        counts = self._report_cities(
            VALIDATE,
            validation_df.withColumn("error", F.nullif("errors", F.lit(""))),
            dates,
        )
        self._parsed |= dict.fromkeys(dates, parsed_df)
        self.verdicts = self.verdicts.unionByName(validation_df.drop("errors"))
        return counts

    def _load(self, dates: Sequence[dt.date]) -> dict[dt.date, Counts]:
        """Load each raw date partition as a separate batch, keeping the latest batch for each city-day."""
        warehouse = self._warehouse
        parsed_df = reduce(
            DataFrame.unionByName, {self._parsed[date] for date in dates}
        )
        readings_df = extract_readings(
            explode_payloads(parsed_df.filter(F.col(_BATCH).isin(dates)), _BATCH),
            _BATCH,
        )
        hours = latest_df = materialize(
            build_hours(warehouse, readings_df, PAYLOAD_ORDER, batch_by=[_BATCH])
        )
        if len(self.runs) > 1:
            self._growth = (
                _collect_counts_by_date(_growth(warehouse, hours), dates) | self._growth
            )
            latest_batches_df = materialize(
                hours.groupBy(*DAY_KEY).agg(F.max(_BATCH).alias(_BATCH))
            )
            latest_df = join_evenly(
                hours, latest_batches_df, [*DAY_KEY, _BATCH], "left_semi"
            )
        counts = count_rows(readings_df, hours, _BATCH).withColumnRenamed(
            "rows_out", "hourly_rows"
        )
        jobs = {
            "tables": partial(store_days, warehouse, latest_df),
            "partitions": partial(
                self.launch.note, LOAD, _target_partitions(warehouse, hours)
            ),
            "counts": partial(_collect_counts_by_date, counts, dates),
        }
        return run_concurrently(warehouse.spark, jobs)["counts"]

    def _publish(self, dates: Sequence[dt.date]) -> dict[dt.date, Counts]:
        """Publish the tables and return row counts as of each date: current totals minus rows added by later dates."""
        warehouse = self._warehouse
        refresh_catalog(warehouse)
        totals = run_concurrently(
            warehouse.spark,
            dict(
                zip(
                    _TABLE_ROWS, (warehouse.hourly.row_count, warehouse.daily.row_count)
                )
            ),
        )
        row_deltas = {
            date: delta
            for date, delta in self._growth.items()
            if self.launch.runs[date].output(LOAD)
        }
        return {
            date: {
                name: totals[name]
                - sum(
                    row_deltas[load_date][name]
                    for load_date in row_deltas
                    if load_date > date
                )
                for name in totals
            }
            for date in dates
        }

    def _planned(self, dates: Sequence[dt.date]) -> DataFrame:
        return self.launch.plan.filter(F.col("date").isin(dates))

    def _report_cities(
        self, step_name: str, outcomes_df: DataFrame, dates: Sequence[dt.date]
    ) -> dict[dt.date, Counts]:
        """Record the cities with an ``error`` and return the number of successful and failed cities per date."""
        failed_df = outcomes_df.dropna(subset="error").withColumns(
            {"subject": F.lit("city"), "name": F.col("city")}
        )
        counts = outcomes_df.groupBy("date").agg(
            F.count_if(F.col("error").isNull()).alias("ok_cities"),
            F.count("error").alias("failed_cities"),
        )
        jobs = {
            "failed": partial(self.launch.note, step_name, failed_df),
            "counts": partial(_collect_counts_by_date, counts, dates),
        }
        return run_concurrently(self._warehouse.spark, jobs)["counts"]


def run_period(
    warehouse: Warehouse,
    source: ResponseSource | None,
    period: Period,
    cities: Sequence[str] | None = None,
    initial_backoff_seconds: float = 2.0,
) -> DailyJob:
    """Run every date in ``period`` for ``cities`` (default: all stations). Ingestion is skipped without a source."""
    plan_df = warehouse.cities(cities).withColumns(
        {"date": explode_dates(period), "skip_ingest": F.lit(source is None)}
    )
    launch = RunLauncher(warehouse, plan_df, period.dates(), initial_backoff_seconds)
    return DailyJob(launch, source).execute(period.dates() if source else [])


def run_daily(
    warehouse: Warehouse,
    source: ResponseSource | None,
    date: dt.date | None = None,
    cities: Sequence[str] | None = None,
    skip_ingest: bool = False,
    initial_backoff_seconds: float = 2.0,
) -> DailyJob:
    """Process ``date`` (default: yesterday). Nothing is loaded unless at least one city is valid."""
    if source is None and not skip_ingest:
        raise ValueError("a run needs a source of responses unless it skips the ingest")
    period = Period.ending(date or yesterday())
    return run_period(
        warehouse,
        None if skip_ingest else source,
        period,
        cities,
        initial_backoff_seconds,
    )


def summarize_city_outcomes(warehouse: Warehouse, job: DailyJob) -> DataFrame:
    """Return each city's outcome for a single-date run, with its total hourly row count and that date's summary."""
    [run] = job.runs
    hourly_counts_df = (
        warehouse.hourly.read().groupBy("city").agg(F.count("*").alias("hourly_rows"))
    )
    daily_df = warehouse.daily.read().filter(
        in_period(Period.ending(run.processing_date))
    )
    return (
        job.outcomes()
        .join(hourly_counts_df, "city", "left")
        .join(daily_df, DAY_KEY, "left")
        .select(
            "city",
            "run_status",
            "landed",
            "valid",
            "records",
            "hourly_rows",
            "avg_temp",
            "dominant_weather",
        )
        .fillna({"hourly_rows": 0})
    )


def _collect_counts_by_date(
    counts: DataFrame, dates: Sequence[dt.date]
) -> dict[dt.date, Counts]:
    """Collect ``(date, *counts)`` rows into a dict keyed by date, filling in zeros for missing ``dates``."""
    count_cols = counts.columns[1:]
    counts_by_date = {
        date: dict(zip(count_cols, values)) for date, *values in counts.collect()
    }
    return {
        date: counts_by_date.get(date, dict.fromkeys(count_cols, 0)) for date in dates
    }


def _growth(warehouse: Warehouse, hours: DataFrame) -> DataFrame:
    """Return the hourly and daily row count deltas for each batch of ``hours``, assuming batches apply in order."""
    incoming_counts_df = hours.groupBy(*DAY_KEY, _BATCH).count()
    existing_counts_df = warehouse.hourly.read_beside(hours).groupBy(*DAY_KEY).count()
    prev_count = F.lag("count").over(Window.partitionBy(*DAY_KEY).orderBy(_BATCH))
    delta_cols = {
        "hourly_rows": F.col("count") - F.coalesce(prev_count, F.lit(0)),
        "daily_rows": prev_count.isNull().cast("int"),
    }
    deltas_df = incoming_counts_df.unionByName(
        existing_counts_df, allowMissingColumns=True
    ).withColumns(delta_cols)
    return deltas_df.groupBy(_BATCH).agg(
        *(F.sum(name).alias(name) for name in _TABLE_ROWS)
    )


def _target_partitions(warehouse: Warehouse, hours: DataFrame) -> DataFrame:
    """Return the partitions that each batch of ``hours`` writes to, listed for both the hourly and daily tables."""
    table = warehouse.daily
    path_segments = [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
        for name in table.partition_by
    ]
    partitions_df = table.placed(hours).select(
        F.col(_BATCH).alias("date"), F.concat_ws("/", *path_segments).alias("name")
    )
    return partitions_df.distinct().withColumns(
        {"subject": F.explode(F.lit([HOURLY, DAILY])), "error": F.lit(None)}
    )
