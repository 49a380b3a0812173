"""Tests that queries return the same rows as their reference SQL statements."""

import inspect

import pytest

from skyledger.operators import joins
from skyledger.queries import (
    analyses,
    dashboard,
    facts,
    jobs,
    monitoring,
    named_reports,
    statements,
    streams,
)
from tests.support import assert_same_rows, run_reference_sql

QUERIES = {
    name: query
    for module in (facts, jobs, named_reports, dashboard, monitoring, analyses, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and statements.exists(name)
}

QUERIES_WITH_ROWS_ON_EMPTY_INPUT = [
    "backfill_run",
    "catalog_refresh",
    "column_means_daily",
    "column_means_hourly",
    "dashboard_refresh",
    "date_bounds",
    "named_reports_run",
    "overview_kpis",
    "range_violations",
    "validation_gate",
]


@pytest.mark.parametrize(
    "name",
    [
        "hourly_enriched",
        "unknown_cities",
        "wind_polar",
        "stream_anomaly_alerts",
        "late_day_repair",
    ],
)
def test_skew_joins_without_broadcast_match_reference_sql(
    spark, awkward_dir, configure, monkeypatch, name
):
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 30)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_reference_sql(name, awkward_dir)
    )


def test_batch_load_matches_stream_except_for_audit_columns(spark, data_dir):
    hourly_df = jobs.etl_hourly_table(spark, data_dir)
    assert_same_rows(
        hourly_df.drop("ingestion_timestamp", "job_version"),
        run_reference_sql("stream_etl", data_dir),
    )
    [(ingested_at, version)] = (
        hourly_df.select("ingestion_timestamp", "job_version").distinct().collect()
    )
    assert ingested_at is not None and version == "1.0-local"
