"""Tests for the catalog, SQL access, named reports and dashboard datasets."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.functions.calendar import Period
from skyledger.plans import publishing
from skyledger.queries import dashboard as dashboard_queries
from skyledger.queries.snapshot import Snapshot
from skyledger.reports import overview
from skyledger.reports.filters import Selection
from skyledger.reports.registry import find_report, report_names
from skyledger.sources.catalog import register_views, run_select
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    make_reading,
    readings,
    run_reference_sql,
    write_snapshot,
)


@pytest.fixture
def published(spark, tmp_path):
    rows = [
        make_reading(
            0,
            timestamp_at(1, 0),
            temperature_c=10.0,
            humidity_pct=50.0,
            precipitation_mm=1.0,
        ),
        *(
            make_reading(
                n,
                timestamp_at(2, n),
                temperature_c=11.25,
                humidity_pct=48.0,
                precipitation_mm=0.5,
            )
            for n in (1, 2, 10)
        ),
        make_reading(20, timestamp_at(2, 0), "brasov", wind_speed_kmh=90.0),
    ]
    snapshot = Snapshot(spark, write_snapshot(tmp_path, readings=rows))
    register_views(snapshot.hours, snapshot.days)
    return snapshot


def test_parameter_binding_prevents_sql_injection(spark, published):
    sql = "/* drop table */ SELECT count(*) FROM weather_hourly WHERE city = ? AND date >= ?;"
    assert run_select(spark, sql, ["cluj", day(2)]).first()[0] == 3
    # Synthetic SQL injection attempt.
    malicious_city = "cluj' OR '1' = '1"
    assert run_select(spark, sql, [malicious_city, day(2)]).first()[0] == 0
    assert (
        find_report("full_export")
        .run(spark, {"city": malicious_city, "year": 2024})
        .isEmpty()
    )


@pytest.mark.parametrize(
    "text",
    [
        "DROP VIEW daily_summary",
        "CREATE OR REPLACE TEMP VIEW daily_summary AS SELECT 1",
        "WITH days AS (SELECT * FROM daily_summary) INSERT INTO daily_summary SELECT * FROM days",
        "FROM daily_summary INSERT OVERWRITE daily_summary SELECT *",
        "SELECT 1; DROP VIEW daily_summary",
        "EXECUTE IMMEDIATE 'DROP VIEW daily_summary'",
        "SET spark.sql.ansi.enabled = false",
        "SELECT * FROM (SELECT TRANSFORM(city) USING 'cat' FROM daily_summary)",
    ],
)
def test_run_select_rejects_statements_with_side_effects(spark, published, text):
    with pytest.raises(ValueError, match="read-only"):
        run_select(spark, text)


def test_reports_accept_string_parameters(spark, published):
    params = {"as_of": "2024-04-02", "cities": "cluj,brasov"}
    assert_same_rows(
        find_report("city_comparison").run(spark, params),
        [(day(1), 10.0, None), (day(2), 11.25, None)],
    )
    assert len(report_names()) == 10 and report_names() == sorted(report_names())


@pytest.mark.parametrize(
    ("name", "values", "message"),
    [
        ("sunshine", {}, "unknown report"),
        ("full_export", {"city": "cluj"}, "needs a value for year"),
        ("extreme_events", {"colour": "red"}, "no parameter colour"),
    ],
)
def test_invalid_report_request_writes_no_output(
    published, folder, name, values, message
):
    with pytest.raises(ValueError, match=message):
        publishing.run_reports(folder, {"temperature_trend": {}, name: values})
    assert not folder.exists()


def test_export_preserves_report_row_order(published, folder):
    export = publishing.export_report(
        folder, "full_export", "csv", {"city": "cluj", "year": "2024", "limit": "3"}
    )
    assert [row.hour for row in export.rows.collect()] == ["0:00", "10:00", "1:00"]


def test_loads_custom_report_from_sql_file(spark, published, folder):
    reports_dir = (folder / "reports").create()
    sql_file = Path(reports_dir.path, "warm.sql")
    sql_file.write_text(
        "-- :no\nSELECT ':neither' AS note, avg_temp::int FROM daily_summary WHERE avg_temp > :least;"
    )
    Path(reports_dir.path, "notes.txt").touch()
    assert report_names(reports_dir) == sorted([*report_names(), "warm"])
    export = publishing.export_report(
        folder, "warm", "csv", {"least": "10.5"}, reports_dir
    )
    assert_same_rows(export.rows, [(":neither", 11)])
    for params, message in (
        ({}, "needs a value for least"),
        ({"least": 1, "most": 2}, "no parameter most"),
    ):
        with pytest.raises(ValueError, match=message):
            find_report("warm", reports_dir).run(spark, params)

    sql_file.write_text("DROP VIEW daily_summary")
    for name, message in (("warm", "read-only"), ("../reports/warm", "unknown report")):
        with pytest.raises(ValueError, match=message):
            find_report(name, reports_dir).run(spark, {})


def test_dashboard_datasets_match_reference_sql(
    spark, awkward_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(
        "skyledger.queries.snapshot.new_output_folder", lambda *args: warehouse.root
    )
    for name, _ in dashboard_queries.dashboard_refresh(spark, awkward_dir).collect():
        assert_same_rows(
            publishing.Dashboard(warehouse).read(name),
            run_reference_sql(name, awkward_dir),
        )


def test_kpi_cards(published):
    kpis_df = overview.kpis(
        published.days_with_feels_like, Selection(Period.ending(day(2)), ["cluj"])
    )
    expected = [
        ("avg_temp", "11.3 °C", "+1.3 °C"),
        ("avg_feels_like", "—", None),
        ("total_precip", "2 mm", None),
        ("avg_wind", "—", None),
        ("avg_humidity", "48%", "-2 p.p."),
        ("extreme_days", "0", None),
        ("dominant_weather", "Unknown", None),
    ]
    assert_same_rows(overview.kpi_cards(kpis_df), expected)


def test_selection_filters(published):
    period = Period(day(1), day(2))
    assert Selection(period, []).days(published.days).isEmpty()
    assert Selection(period, season="Winter").days_in_season(published.days).isEmpty()
    assert_same_rows(
        overview.wind_share(published.hours, Selection(period), "Calm"),
        [("Storm", 5, 1, 1, 0)],
    )
    with pytest.raises(ValueError, match="unknown season"):
        Selection(period, season="Monsoon")


def test_dashboard_refresh_is_atomic(published, warehouse, monkeypatch):
    dashboard = publishing.Dashboard(warehouse)
    period = Period(day(1), day(2))
    dashboard.refresh(Selection(period), history=published.readings)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            publishing.activities,
            "scores",
            lambda daily_df: daily_df.filter(F.raise_error("stopped").isNull()),
        )
        dashboard.refresh(Selection(period, ["brasov"]))
    assert dashboard.read("temperature_series").count() == 3

    dashboard.refresh(Selection(period, ["brasov"]))
    assert dashboard.read("temperature_series").count() == 1
