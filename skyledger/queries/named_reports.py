"""The ten named reports, their exports and an ad hoc SQL query."""

import datetime as dt
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.days import daily_summary
from skyledger.plans.publishing import export_report, run_reports
from skyledger.queries.parameters import (
    AS_OF,
    DEGREE_DAY_BASE,
    EXPORTED_CITY,
    REPORT_PARAMS,
)
from skyledger.queries.snapshot import Snapshot
from skyledger.reports import named
from skyledger.reports.registry import find_report, report_names
from skyledger.sources.catalog import register_views, run_select
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import materialize, new_output_folder

# Pre-aggregate hourly rows before the join so that a skewed city-day key cannot overload a single task.
WEATHER_OF_WET_DAYS = """
    SELECT city, weather_category,
           sum(hours) AS hours, count(*) AS wet_days, try_divide(sum(temp_sum), sum(temp_count)) AS mean_temp
    FROM (
        SELECT city, date, weather_category,
               count(*) AS hours, sum(temperature_c) AS temp_sum, count(temperature_c) AS temp_count
        FROM weather_hourly
        GROUP BY city, date, weather_category
    ) JOIN daily_summary USING (city, date)
    WHERE date >= ? AND total_precipitation > ?
    GROUP BY city, weather_category
"""


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean, minimum and maximum temperature per city for the last 90 days."""
    return _run_report(named.temperature_trend, Snapshot(spark, data_dir).measured_days)


def precipitation_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total precipitation, rainy day count and daily mean per city and month for three years."""
    return _run_report(
        named.precipitation_monthly, Snapshot(spark, data_dir).measured_days
    )


def calendar_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this year's city-days with calendar fields, temperature, weather and precipitation."""
    return _run_report(named.calendar_heatmap, Snapshot(spark, data_dir).days)


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean temperatures of four cities, pivoted by city."""
    snapshot = Snapshot(spark, data_dir)
    return _run_report(
        named.city_comparison, snapshot.measured_days, snapshot.reading_dates
    )


def weather_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this year's count and percentage of days by city and dominant weather."""
    return _run_report(named.weather_frequency, Snapshot(spark, data_dir).days)


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare this year's daily temperatures with the same calendar day in previous years."""
    return _run_report(
        named.temperature_anomalies, Snapshot(spark, data_dir).measured_days
    )


def hourly_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 10,000 hourly rows for one city and date range."""
    return _run_report(named.hourly_detail, Snapshot(spark, data_dir).hours)


def extreme_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest, coldest and rainiest city-days of all time."""
    return _run_report(named.extreme_events, Snapshot(spark, data_dir).measured_days)


def wind_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour count and the mean and maximum wind speed per city, season and wind category."""
    return _run_report(
        named.wind_distribution, Snapshot(spark, data_dir).measured_hours
    )


def full_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 50,000 hourly rows for one city and year, with human-readable labels."""
    return _run_report(named.full_export, Snapshot(spark, data_dir).hours)


def named_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ten reports by name against the catalog, save them and return their row counts."""
    hourly_df = materialize(Snapshot(spark, data_dir).hourly_fact)
    register_views(hourly_df, materialize(daily_summary(hourly_df)))
    params_by_report = {name: REPORT_PARAMS[name] for name in report_names()}
    return run_reports(new_output_folder(spark, "reports"), params_by_report)


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one year of a city's hourly rows as CSV and read them back."""
    snapshot = Snapshot(spark, data_dir)
    register_views(snapshot.hours, snapshot.days)
    params = {"city": EXPORTED_CITY, "year": AS_OF.year}
    return export_report(
        new_output_folder(spark, "downloads"), "full_export", "csv", params
    ).rows


def export_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the calendar heatmap as JSON records and read it back."""
    snapshot = Snapshot(spark, data_dir)
    register_views(snapshot.hours, snapshot.days)
    params = {"as_of": AS_OF}
    return export_report(
        new_output_folder(spark, "downloads"), "calendar_heatmap", "json", params
    ).rows


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the registered views in SQL for the weather on this year's days with over 10 mm of precipitation."""
    snapshot = Snapshot(spark, data_dir)
    register_views(snapshot.hourly_fact, snapshot.days)
    return run_select(spark, WEATHER_OF_WET_DAYS, [dt.date(AS_OF.year, 1, 1), 10])


def sql_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly heating and cooling degree days from a user-defined SQL report file."""
    snapshot = Snapshot(spark, data_dir)
    register_views(snapshot.hourly_fact, snapshot.days)
    folder = Folder(spark, f"file:{files(__package__)}") / "user_reports"
    return find_report("degree_days", folder).run(spark, {"base": DEGREE_DAY_BASE})


def _run_report(report: Callable[..., DataFrame], *fact_dfs: DataFrame) -> DataFrame:
    return report(*fact_dfs, **REPORT_PARAMS[report.__name__])
