"""Monitoring reports for the daily job, built from its run records and API responses."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import exact
from skyledger.functions.calendar import date_of
from skyledger.functions.payload import is_json_object
from skyledger.operators.days import most_frequent
from skyledger.operators.responses import REQUEST_KEY

INGEST = "Ingest"
VALIDATE = "Validate"
LOAD = "ETL"
REFRESH_CATALOG = "RefreshCatalog"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
RUNNING = "RUNNING"
STEP_COUNT_COLUMNS = (
    "ok_cities",
    "failed_cities",
    "rows_in",
    "hourly_rows",
    "daily_rows",
)


def run_metrics(runs: DataFrame) -> DataFrame:
    """Return the status and monitoring metrics of each run."""
    status = F.col("status")
    return _with_outcome(runs).select(
        "run_id",
        "processing_date",
        "status",
        (status == SUCCEEDED).cast("int").alias("success"),
        (status == FAILED).cast("int").alias("failure"),
        F.array_size("steps").alias("steps_run"),
        F.array_size(F.filter("steps", lambda step: step["status"] == FAILED)).alias(
            "steps_failed"
        ),
        "duration_seconds",
    )


def daily_health(runs: DataFrame) -> DataFrame:
    """Aggregate runs by start date into status counts, success rate, mean duration, retries and an alarm flag."""
    status = F.col("status")
    success_count = F.count_if(status == SUCCEEDED)
    failure_count = F.count_if(status == FAILED)
    retries = F.aggregate(
        "steps",
        F.lit(0).cast("long"),
        lambda acc, step: acc + F.greatest(step["attempts"], F.lit(1)) - 1,
    )
    return (
        _with_outcome(runs)
        .groupBy(date_of("started_at").alias("run_date"))
        .agg(
            success_count.alias("succeeded"),
            failure_count.alias("failed"),
            F.count_if(status == RUNNING).alias("unfinished"),
            F.try_divide(success_count, success_count + failure_count).alias(
                "success_rate"
            ),
            exact.mean(F.when(status != RUNNING, F.col("duration_seconds"))).alias(
                "mean_duration"
            ),
            F.sum(retries).alias("retries"),
            (failure_count > 0).alias("alarm"),
        )
    )


def rerun_plan(runs: DataFrame) -> DataFrame:
    """Return the city-days whose latest run failed or did not finish.

    If that run reached the load step, its raw files have already landed and the rerun can skip ingestion.
    """
    reached_load = _any_step_matches(lambda step: step["step_name"] == LOAD).alias(
        "reached_load"
    )
    return (
        _with_outcome(runs)
        .withColumn("run", F.struct("started_at", "run_id", "status", reached_load))
        .select(
            "processing_date",
            "run",
            F.explode(F.array_distinct(F.array_compact("city_list"))).alias("city"),
        )
        .groupBy("city", "processing_date")
        .agg(F.max("run").alias("latest"), F.count("*").alias("runs"))
        .filter(F.col("latest.status") != SUCCEEDED)
        .select(
            "city",
            "processing_date",
            F.col("latest.run_id").alias("last_run_id"),
            F.col("latest.status").alias("last_status"),
            "runs",
            F.col("latest.reached_load").alias("skip_ingest"),
        )
    )


def audit_trail(records: DataFrame) -> DataFrame:
    """Return one row per executed step in the warehouse's run records, with the step's output counts."""
    steps = records.select(
        "processing_date",
        "run_id",
        F.col("status").alias("run_status"),
        F.inline("steps"),
    )
    count_columns = (F.col("output")[name].alias(name) for name in STEP_COUNT_COLUMNS)
    return steps.filter(F.col("status") != SKIPPED).select(
        "processing_date",
        "step_name",
        "run_id",
        "run_status",
        "attempts",
        *count_columns,
    )


def step_reliability(runs: DataFrame) -> DataFrame:
    """Return each step's failure and retry counts, mean duration and most common error, ignoring skipped steps.

    Errors are grouped by exception name, which is the error text up to the first colon.
    """
    stats_by_error = (
        runs.select(F.inline("steps"))
        .filter(F.col("status").isin(SUCCEEDED, FAILED))
        .groupBy(
            "step_name", F.substring_index("error_text", ":", 1).alias("error_kind")
        )
        .agg(
            F.count("*").alias("executions"),
            F.count_if(F.col("status") == FAILED).alias("failures"),
            F.count_if(F.col("attempts") > 1).alias("retried"),
            F.count("error_text").alias("errors"),
            exact.fixed_point_sum("duration_seconds").alias("duration"),
            F.count("duration_seconds").alias("timed"),
        )
    )
    return stats_by_error.groupBy("step_name").agg(
        *(F.sum(name).alias(name) for name in ("executions", "failures", "retried")),
        exact.divide_fixed_point(F.sum("duration"), F.sum("timed")).alias(
            "mean_duration"
        ),
        most_frequent("error_kind", "errors").alias("usual_error"),
    )


def fetch_failures(responses: DataFrame) -> DataFrame:
    """Return the city-days for which no request got a valid response, with the error from the last attempt."""
    status = F.col("http_status")
    error = (
        F.when(status.isNull(), "no answer")
        .when(status != 200, F.format_string("HTTP %d", status))
        .when(~is_json_object(F.col("body")), "not a JSON object")
    )
    return (
        responses.withColumn("error", error)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count_distinct("fetch_id").alias("attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            F.max_by("error", F.struct("fetched_at", "fetch_id")).alias("last_error"),
            F.bool_and(F.col("error").isNotNull()).alias("all_failed"),
        )
        .filter("all_failed")
        .drop("all_failed")
    )


def _with_outcome(runs: DataFrame) -> DataFrame:
    """Add ``status`` and ``duration_seconds``. A run succeeds only if its final step, the catalog refresh, does."""
    is_published = _any_step_matches(
        lambda step: (step["step_name"] == REFRESH_CATALOG)
        & (step["status"] == SUCCEEDED)
    )
    duration = F.aggregate(
        F.array_compact("steps.duration_seconds"),
        F.lit(0.0),
        lambda acc, seconds: acc + exact.to_fixed_point(seconds),
    )
    return runs.withColumns(
        {
            "steps": F.array_compact("steps"),
            "status": F.when(F.col("finished_at").isNull(), RUNNING)
            .when(is_published, SUCCEEDED)
            .otherwise(FAILED),
            "duration_seconds": exact.divide_half_up(duration, places=2),
        }
    )


def _any_step_matches(predicate: Callable[[Column], Column]) -> Column:
    return F.coalesce(F.exists("steps", predicate), F.lit(False))
