"""Queries that build the datasets for the dashboard pages."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.days import DAY_KEY
from skyledger.plans.publishing import Dashboard, export_explorer_rows
from skyledger.queries.parameters import (
    DASHBOARD_PERIOD,
    FOCUSED_WEATHER,
    HOURLY_PERIOD,
    INDICATOR_PERIOD,
    SEASON,
)
from skyledger.queries.snapshot import Snapshot
from skyledger.reports import (
    activities,
    calendar,
    explorer,
    filters,
    overview,
    selections,
)
from skyledger.reports.filters import Selection
from skyledger.schemas import HOURLY_FACT
from skyledger.sources.scratch import new_output_folder
from skyledger.sources.warehouse import BY_MONTH


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last date with data and the day count, for the period picker."""
    return filters.date_bounds(
        Snapshot(spark, data_dir).reading_dates.select(*DAY_KEY).distinct()
    )


def available_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that have data, for the month picker."""
    return filters.available_months(Snapshot(spark, data_dir).reading_dates)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven KPIs across stations for the last 30 days and the previous 30 days, with their deltas."""
    snapshot = Snapshot(spark, data_dir)
    return overview.kpis(
        snapshot.days_with_feels_like, Selection(INDICATOR_PERIOD, snapshot.stations)
    )


def overview_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the seven KPIs and their deltas for the overview page."""
    return overview.kpi_cards(overview_kpis(spark, data_dir))


def city_period_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's change in mean temperature from the previous 30 days."""
    snapshot = Snapshot(spark, data_dir)
    return overview.city_deltas(
        snapshot.measured_days, snapshot.stations, INDICATOR_PERIOD
    )


def temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily mean temperatures for one season, ordered by date."""
    snapshot = Snapshot(spark, data_dir)
    selection = Selection(DASHBOARD_PERIOD, snapshot.stations, SEASON)
    return overview.temperature_series(
        snapshot.measured_days, snapshot.stations, selection
    )


def weather_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count city-days by dominant weather, with the total and a highlighted category."""
    snapshot = Snapshot(spark, data_dir)
    return overview.weather_share(
        snapshot.days, Selection(DASHBOARD_PERIOD, snapshot.stations), FOCUSED_WEATHER
    )


def precip_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total precipitation and the rainy day count per station, wettest first."""
    snapshot = Snapshot(spark, data_dir)
    selection = Selection(DASHBOARD_PERIOD, snapshot.stations)
    return overview.precipitation_per_city(
        snapshot.measured_days, snapshot.stations, selection
    )


def avg_temp_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average of the daily mean temperatures per station, warmest first."""
    snapshot = Snapshot(spark, data_dir)
    selection = Selection(DASHBOARD_PERIOD, snapshot.stations)
    return overview.temperature_per_city(
        snapshot.measured_days, snapshot.stations, selection
    )


def wind_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours by wind category, with the total."""
    snapshot = Snapshot(spark, data_dir)
    return overview.wind_share(
        snapshot.measured_hours, Selection(DASHBOARD_PERIOD, snapshot.stations)
    )


def weather_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days by station and dominant weather, most frequent first."""
    snapshot = Snapshot(spark, data_dir)
    return overview.weather_distribution(
        snapshot.days, Selection(DASHBOARD_PERIOD, snapshot.stations)
    )


def wind_polar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour count and mean wind speed per station and wind category."""
    snapshot = Snapshot(spark, data_dir)
    return overview.wind_polar(
        snapshot.measured_hours, Selection(DASHBOARD_PERIOD, snapshot.stations)
    )


def top_days_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest, coldest and rainiest station-days of the period, formatted for display."""
    snapshot = Snapshot(spark, data_dir)
    return overview.top_days_table(
        snapshot.days, snapshot.stations, Selection(DASHBOARD_PERIOD, snapshot.stations)
    )


def calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar page's daily rows for every city and month."""
    return calendar.calendar_days(Snapshot(spark, data_dir).days_with_feels_like)


def month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar page's KPIs for every city and month."""
    return calendar.month_kpis(Snapshot(spark, data_dir).measured_days)


def calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build month grids with week numbers and temperature bands, including days without data."""
    return calendar.month_grids(Snapshot(spark, data_dir).days)


def day_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's day details for the latest date with data."""
    snapshot = Snapshot(spark, data_dir)
    return calendar.day_sheets(
        snapshot.days,
        snapshot.hours,
        snapshot.stations,
        calendar.latest_date(snapshot.reading_dates),
    )


def activity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score six activities from 0 to 100 for every city and day."""
    return activities.scores(Snapshot(spark, data_dir).measured_days)


def activity_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-rule breakdown of every activity score."""
    return activities.explain_scores(Snapshot(spark, data_dir).measured_days)


def best_activity_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three cities per country, outdoor activity and date."""
    snapshot = Snapshot(spark, data_dir)
    return activities.best_cities(snapshot.measured_days, snapshot.stations)


def explorer_daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one season's daily rows for all cities as CSV and read them back."""
    snapshot = Snapshot(spark, data_dir)
    daily_df = explorer.daily_rows(
        snapshot.days, snapshot.stations, Selection(DASHBOARD_PERIOD, season=SEASON)
    )
    return export_explorer_rows(
        new_output_folder(spark, "downloads"),
        daily_df,
        "daily",
        DASHBOARD_PERIOD,
        "csv",
    ).rows


def explorer_hourly_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last 90 days of hourly rows for all cities as JSON and read them back."""
    snapshot = Snapshot(spark, data_dir)
    hourly_df = explorer.hourly_rows(
        snapshot.hours, snapshot.stations, Selection(HOURLY_PERIOD)
    )
    return export_explorer_rows(
        new_output_folder(spark, "downloads"),
        hourly_df,
        "hourly",
        HOURLY_PERIOD,
        "json",
    ).rows


def column_means_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of every numeric daily column across stations for one season."""
    snapshot = Snapshot(spark, data_dir)
    return explorer.daily_means(
        snapshot.measured_days, Selection(DASHBOARD_PERIOD, snapshot.stations, SEASON)
    )


def column_means_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of every measure and the percentage of extreme hours in the last 90 days."""
    snapshot = Snapshot(spark, data_dir)
    return explorer.hourly_means(
        snapshot.measured_hours, Selection(HOURLY_PERIOD, snapshot.stations)
    )


def period_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and matching day count for every saved filter set."""
    snapshot = Snapshot(spark, data_dir)
    return selections.day_counts(_resolved_selections(snapshot), snapshot.reading_dates)


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview KPIs for every saved filter set."""
    snapshot = Snapshot(spark, data_dir)
    return selections.kpis(
        _resolved_selections(snapshot), snapshot.days_with_feels_like
    )


def selection_top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest, coldest and rainiest days for every saved filter set."""
    snapshot = Snapshot(spark, data_dir)
    return selections.top_days(_resolved_selections(snapshot), snapshot.measured_days)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both fact tables, rebuild the twelve page datasets from them and return their row counts."""
    snapshot = Snapshot(spark, data_dir)
    dashboard = Dashboard(
        snapshot.empty_warehouse(partition_by=BY_MONTH, hourly_schema=HOURLY_FACT)
    )
    selection = Selection(DASHBOARD_PERIOD, snapshot.stations, SEASON)
    return dashboard.refresh(
        selection, INDICATOR_PERIOD, FOCUSED_WEATHER, history=snapshot.readings
    )


def _resolved_selections(snapshot: Snapshot) -> DataFrame:
    return selections.resolve_periods(snapshot.selections, snapshot.reading_dates)
