"""Step execution, retries and run records for a batch of processing dates."""

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from time import monotonic, sleep
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import utc_now
from skyledger.plans.concurrency import alongside
from skyledger.reports.runs import FAILED, REFRESH_CATALOG, RUNNING, SKIPPED, SUCCEEDED
from skyledger.schemas import RUN_RECORDS
from skyledger.sources.literals import create_literal_df
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ATTEMPTS = 3

Counts = Mapping[str, int]
# Executes one step for the given dates and returns the counts for each date.
StepAction = Callable[[Sequence[dt.date]], Mapping[dt.date, Counts]]


class StepRecord(NamedTuple):
    """The result of a single step in a run."""

    step_name: str
    status: str
    attempts: int
    duration_seconds: float
    error_text: str | None = None
    output: Counts | None = None


@dataclass
class RunRecord:
    """The run for one processing date, with its completed steps."""

    run_id: int
    processing_date: dt.date
    steps: list[StepRecord] = field(default_factory=list)

    def output(self, step_name: str) -> Counts:
        """Return the step's output counts, or an empty dict if it has not succeeded."""
        return (
            next(
                (step.output for step in self.steps if step.step_name == step_name),
                None,
            )
            or {}
        )

    @property
    def status(self) -> str:
        """``SUCCEEDED`` once the tables are published, else ``FAILED``."""
        return SUCCEEDED if self.output(REFRESH_CATALOG) else FAILED

    @property
    def metrics(self) -> dict[str, float]:
        """Monitoring metrics, matching those of :func:`skyledger.reports.runs.run_metrics`."""
        return {
            "success": int(self.status == SUCCEEDED),
            "failure": int(self.status == FAILED),
            "steps_run": len(self.steps),
            "steps_failed": sum(step.status == FAILED for step in self.steps),
            "duration_seconds": round(
                sum(step.duration_seconds for step in self.steps), 2
            ),
        }


class RunLauncher:
    """Manages one run per date, covering the cities listed in the ``(city, date)`` rows of ``plan_df``.

    ``follows`` holds the maximum start time and run ID of earlier runs. New runs take their start time and IDs from
    the current time, advanced past ``follows`` if necessary.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        plan_df: DataFrame,
        dates: Sequence[dt.date],
        initial_backoff_seconds: float = 2.0,
        follows: tuple[dt.datetime, int] = (dt.datetime.min, 0),
    ):
        now, (max_started_at, max_run_id) = utc_now(), follows
        self.warehouse = warehouse
        self.plan = plan_df
        self._first_wait_seconds = initial_backoff_seconds
        self._started_at = max(
            now.replace(tzinfo=None), max_started_at + dt.timedelta(microseconds=1)
        )
        self._first_id = max(round(now.timestamp() * 1_000_000), max_run_id + 1)
        self.runs = {
            date: RunRecord(self._first_id + offset, date)
            for offset, date in enumerate(dates)
        }

    def skip(self, name: str, dates: Sequence[dt.date]) -> None:
        """Mark a step as skipped for ``dates``."""
        for date in dates:
            self.runs[date].steps.append(StepRecord(name, SKIPPED, 0, 0.0))

    def step(
        self, name: str, dates: Sequence[dt.date], action: StepAction
    ) -> list[dt.date]:
        """Execute a step and return the dates for which it succeeded.

        The first attempt covers all dates at once. On failure, dates are retried individually and in order with
        exponential backoff, so one bad date does not fail the others. Run records are persisted as the step
        starts, so an interrupted run retains its completed steps.
        """
        if dates:
            save_progress = partial(
                self.warehouse.runs.overwrite_partitions, self._records(finished=False)
            )
            with alongside(self.warehouse.spark, save_progress):
                self._attempt(name, dates, action, 1, monotonic())
        return [date for date in dates if self.runs[date].steps[-1].status == SUCCEEDED]

    def note(self, name: str, details_df: DataFrame) -> None:
        """Write a step's ``(date, subject, name, error)`` detail rows, tagged with their run IDs."""
        run_offset = F.array_position(F.lit(list(self.runs)), F.col("date")) - 1
        run_details_df = details_df.withColumns(
            {"run_id": self._first_id + run_offset, "step_name": F.lit(name)}
        )
        self.warehouse.run_details.overwrite_partitions(run_details_df)

    def finish(self) -> None:
        """Record the runs as finished, with their status and metrics."""
        self.warehouse.runs.overwrite_partitions(self._records(finished=True))

    def _records(self, finished: bool) -> DataFrame:
        finished_at = (
            max(utc_now().replace(tzinfo=None), self._started_at) if finished else None
        )
        records = []
        for date, run in self.runs.items():
            outcome = (run.status, run.metrics) if finished else (RUNNING, None)
            records.append(
                (
                    run.run_id,
                    date,
                    None,
                    self._started_at,
                    finished_at,
                    run.steps,
                    *outcome,
                    self._first_id,
                )
            )
        city_lists_df = self.plan.groupBy(F.col("date").alias("processing_date")).agg(
            F.sort_array(F.collect_set("city")).alias("city_list")
        )
        records_df = create_literal_df(self.warehouse.spark, records, RUN_RECORDS).drop(
            "city_list"
        )
        records_df = records_df.join(city_lists_df, "processing_date", "left")
        return records_df.withColumn("city_list", F.coalesce("city_list", F.array()))

    def _attempt(
        self,
        name: str,
        dates: Sequence[dt.date],
        action: StepAction,
        attempt: int,
        start_time: float,
    ) -> None:
        outputs, error_text = {}, None
        try:
            outputs = action(dates)
        except Exception as error:
            log.warning(
                "%s failed on attempt %d of %d", name, attempt, ATTEMPTS, exc_info=True
            )
            error_text = f"{type(error).__name__}: {error}"
        if error_text and attempt < ATTEMPTS:
            sleep(self._first_wait_seconds * 2 ** (attempt - 1))
            elapsed = monotonic() - start_time
            for date in dates:
                self._attempt(name, [date], action, attempt + 1, monotonic() - elapsed)
            return
        status = FAILED if error_text else SUCCEEDED
        duration = round(monotonic() - start_time, 2)
        for date in dates:
            self.runs[date].steps.append(
                StepRecord(
                    name, status, attempt, duration, error_text, outputs.get(date)
                )
            )
