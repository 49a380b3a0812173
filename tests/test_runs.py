"""Tests for the daily job, backfill and recovery. API responses and all failures are simulated."""

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pytest

from skyledger.functions.calendar import Period
from skyledger.plans import daily_run, launch
from skyledger.plans.backfill import backfill, import_runs, recover
from skyledger.plans.daily_run import summarize_city_outcomes, run_daily
from skyledger.queries import jobs
from skyledger.reports.runs import audit_trail, rerun_plan, run_metrics
from skyledger.schemas import FETCH_RESPONSES, JOB_RUNS
from skyledger.sources.literals import create_literal_df
from skyledger.sources.service import RecordedResponses
from skyledger.sources.warehouse import BY_DATE
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    raw_file_path,
    make_payload,
    raw_files,
    corrupt_data_files,
    run_reference_sql,
)


@pytest.fixture(autouse=True)
def waits(monkeypatch):
    delays = []
    monkeypatch.setattr(launch, "sleep", delays.append)
    return delays


def make_recorded_responses(spark, bodies, date=day(1)):
    rows = [
        (index, city, date, timestamp_at(9, 6), 200, body)
        for index, (city, body) in enumerate(bodies.items())
    ]
    return RecordedResponses(create_literal_df(spark, rows, FETCH_RESPONSES))


def get_rerun_plan(warehouse, *columns):
    return rerun_plan(warehouse.runs.read()).select("city", *columns)


@pytest.mark.parametrize("loose_files", [False, True])
def test_daily_run_is_idempotent_and_persists_metrics_and_outputs(
    spark, warehouse, loose_files
):
    warehouse = replace(warehouse, loose_files=loose_files)
    source = make_recorded_responses(
        spark,
        {
            "cluj": make_payload(day(1)),
            "brasov": make_payload(day(1), [1.0]),
            "bucharest": "{cut off",
        },
    )
    [first_run] = run_daily(
        warehouse, source, day(1), ["cluj", "brasov", "bucharest", "atlantis"]
    ).runs
    [second_run] = run_daily(warehouse, None, day(1), skip_ingest=True).runs

    assert (
        first_run.output("RefreshCatalog")
        == second_run.output("RefreshCatalog")
        == {"hourly_rows": 25, "daily_rows": 2}
    )
    assert [step.status for step in second_run.steps] == ["SKIPPED"] + ["SUCCEEDED"] * 3
    runs_df = warehouse.runs.read()
    assert_same_rows(
        run_metrics(runs_df).select(*first_run.metrics),
        [run.metrics.values() for run in (first_run, second_run)],
    )
    assert dict(runs_df.select("run_id", "metrics").collect()) == {
        run.run_id: run.metrics for run in (first_run, second_run)
    }
    table_names = ("weather_hourly", "daily_summary")
    assert_same_rows(
        warehouse.run_details.read()
        .filter(f"run_id = {first_run.run_id}")
        .drop("run_id"),
        [
            ("Ingest", "city", "bucharest", "not a JSON object"),
            ("Ingest", "city", "atlantis", "no response"),
            ("Validate", "city", "brasov", "too few records: 1 < 20"),
            *(
                ("Validate", "city", city, "file not found")
                for city in ("bucharest", "atlantis")
            ),
            *(
                ("ETL", name, f"city={city}/year=2024/month=4", None)
                for name in table_names
                for city in ("cluj", "brasov")
            ),
        ],
    )


def test_all_stations_run_clears_earlier_single_city_failure(spark, warehouse):
    job = run_daily(
        warehouse,
        make_recorded_responses(spark, {"cluj": make_payload(day(1), [1.0])}),
        day(1),
        ["cluj"],
    )
    assert job.runs[0].metrics["failure"] == 1 and not warehouse.hourly.has_rows()
    assert_same_rows(
        summarize_city_outcomes(warehouse, job),
        [("cluj", "FAILED", True, False, 1, 0, None, None)],
    )
    assert_same_rows(get_rerun_plan(warehouse, "last_status"), [("cluj", "FAILED")])

    run_daily(
        warehouse,
        make_recorded_responses(spark, {"cluj": make_payload(day(1))}),
        day(1),
    )
    assert get_rerun_plan(warehouse).isEmpty()


def test_interrupted_run_records_completed_steps_and_cities(
    spark, warehouse, monkeypatch
):
    def raise_system_exit(*args):
        raise SystemExit

    monkeypatch.setattr(daily_run, "refresh_catalog", raise_system_exit)
    with pytest.raises(SystemExit):
        run_daily(
            warehouse,
            make_recorded_responses(spark, {"cluj": make_payload(day(1))}),
            day(1),
        )
    expected = [
        (station.city, "RUNNING", True) for station in warehouse.stations.collect()
    ]
    assert_same_rows(get_rerun_plan(warehouse, "last_status", "skip_ingest"), expected)


def test_daily_run_does_not_read_other_date_partitions(spark, warehouse):
    warehouse = replace(warehouse, partition_by=BY_DATE)
    run_daily(
        warehouse,
        make_recorded_responses(spark, {"cluj": make_payload(day(1))}),
        day(1),
    )
    for name in ("raw", "weather_hourly", "daily_summary"):
        corrupt_data_files(Path(warehouse.root.path, name))
    [run] = run_daily(
        warehouse,
        make_recorded_responses(spark, {"cluj": make_payload(day(2))}, day(2)),
        day(2),
    ).runs
    assert run.output("RefreshCatalog") == {"hourly_rows": 48, "daily_rows": 2}


def test_backfill_attempts_steps_three_times_and_isolates_failed_date(
    spark, warehouse, monkeypatch, waits
):
    warehouse.raw.put(
        raw_files(
            spark, {raw_file_path("cluj", day(n)): make_payload(day(n)) for n in (1, 2)}
        )
    )
    original_store_days = daily_run.store_days
    errors = [OSError("no route")] * 4

    def flaky_store_days(*args):
        if errors:
            raise errors.pop()
        original_store_days(*args)

    monkeypatch.setattr(daily_run, "store_days", flaky_store_days)
    outcomes_df = backfill(warehouse, Period(day(1), day(2)), ["cluj"])

    assert waits == [2.0, 4.0, 4.0]
    assert_same_rows(
        outcomes_df.select("status", "stored_hours"), [("FAILED", 0), ("SUCCEEDED", 24)]
    )
    etl_steps_df = (
        warehouse.runs.read().selectExpr("inline(steps)").filter("step_name = 'ETL'")
    )
    expected = [("FAILED", 3, "OSError: no route"), ("SUCCEEDED", 3, None)]
    assert_same_rows(etl_steps_df.select("status", "attempts", "error_text"), expected)
    assert_same_rows(get_rerun_plan(warehouse, "processing_date"), [("cluj", day(1))])
    backfill(warehouse, Period.ending(day(1)))
    assert get_rerun_plan(warehouse).isEmpty()


def test_recovery_supersedes_future_dated_run_without_deleting_it(spark, warehouse):
    source = make_recorded_responses(spark, {"cluj": make_payload(day(1))})
    assert recover(warehouse, source).isEmpty()
    interrupted_run_df = create_literal_df(
        spark,
        [(2**62, day(1), ["cluj", "brasov"], dt.datetime(2200, 1, 1), None, [])],
        JOB_RUNS,
    )
    import_runs(warehouse, interrupted_run_df)
    outcomes_df = recover(warehouse, source).drop("processing_date", "run_status")
    assert_same_rows(
        outcomes_df,
        [("cluj", True, True, 24, False), ("brasov", False, False, 0, False)],
    )
    assert_same_rows(warehouse.runs.read().select("run_id"), [(2**62,), (2**62 + 1,)])


def test_audit_trail_matches_reference_sql(spark, data_dir):
    audit_df = jobs.run_audit_trail(spark, data_dir)
    assert_same_rows(
        audit_df.drop("run_id", "attempts"), run_reference_sql("step_counts", data_dir)
    )
    runs = audit_df.select("run_id", "processing_date").distinct().collect()
    assert len(runs) == len(dict(runs)) == 38
