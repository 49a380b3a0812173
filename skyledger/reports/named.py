"""The ten named reports.

Each takes ``days`` or ``hours`` plus keyword parameters. ``as_of`` replaces the current date so that
reports are reproducible. Results are not sorted here: :mod:`skyledger.reports.registry` defines each
report's sort order and applies it only where ordering is preserved, such as in an export.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import exact
from skyledger.functions.calendar import Period, in_period, on_or_after, on_or_before
from skyledger.reports import extremes

# Default stations for the city comparison report.
COMPARED_CITIES = ("bucharest", "cluj", "constanta", "timisoara")

_ROUNDED_MEASURES = (
    "temperature_c",
    "feels_like_c",
    "precipitation_mm",
    "wind_speed_kmh",
    "pressure_hpa",
)


def temperature_trend(
    days: DataFrame, *, as_of: dt.date, days_back: int = 90
) -> DataFrame:
    """Return daily mean, minimum and maximum temperature per city, starting ``days_back`` days before ``as_of``."""
    return days.filter(on_or_after(as_of - dt.timedelta(days_back))).select(
        "city",
        "date",
        F.round("avg_temp", 1).alias("avg_temperature"),
        F.round("min_temp", 1).alias("min_temperature"),
        F.round("max_temp", 1).alias("max_temperature"),
    )


def precipitation_monthly(days: DataFrame, *, as_of: dt.date) -> DataFrame:
    """Compute monthly precipitation, rainy days and daily mean per city for this year and the previous two."""
    precipitation = F.col("total_precipitation")
    return (
        days.filter(on_or_after(dt.date(as_of.year - 2, 1, 1)))
        .groupBy("city", "year", "month")
        .agg(
            exact.divide_half_up(exact.fixed_point_sum(precipitation), places=1).alias(
                "monthly_precipitation_mm"
            ),
            F.count_if(precipitation > 0).alias("rainy_days"),
            exact.rounded_mean(precipitation, 2).alias("avg_daily_precipitation"),
        )
    )


def calendar_heatmap(days: DataFrame, *, as_of: dt.date) -> DataFrame:
    """Return this year's daily rows with calendar fields. Weekdays are numbered from 0 (Sunday)."""
    return days.filter(in_period(Period.of_year(as_of.year))).select(
        "city",
        "date",
        "year",
        "month",
        F.dayofmonth("date").alias("day"),
        (F.dayofweek("date") - 1).alias("day_of_week_num"),
        F.round("avg_temp", 1).alias("avg_temperature"),
        "dominant_weather",
        F.round("total_precipitation", 1).alias("precipitation_mm"),
    )


def city_comparison(
    days: DataFrame,
    dated: DataFrame | None = None,
    *,
    as_of: dt.date,
    cities: Sequence[str] = COMPARED_CITIES,
) -> DataFrame:
    """Pivot the daily mean temperatures of ``cities`` into columns, for each date with data in the last 365 days.

    Other cities contribute only their dates. ``dated`` is an optional source for those, cheaper to scan than ``days``.
    """
    pivot_columns = [
        F.max(F.when(F.col("city") == city, F.col("avg_temp"))).alias(f"{city}_temp")
        for city in dict.fromkeys(cities)
    ]
    is_recent = on_or_after(as_of - dt.timedelta(365))
    dates_df = (
        (days if dated is None else dated).filter(is_recent).select("date").distinct()
    )
    pivoted_df = (
        days.filter(is_recent & F.col("city").isin(*cities))
        .groupBy("date")
        .agg(*pivot_columns)
    )
    return dates_df.join(pivoted_df, "date", "left")


def weather_frequency(days: DataFrame, *, as_of: dt.date) -> DataFrame:
    """Compute the count and percentage of this year's days for each dominant weather type, per city."""
    city_total_days = F.sum("days_count").over(Window.partitionBy("city"))
    return (
        days.filter(in_period(Period.of_year(as_of.year)))
        .groupBy("city", F.col("dominant_weather").alias("weather_type"))
        .agg(F.count("*").alias("days_count"))
        .withColumn(
            "percentage",
            exact.divide_half_up(
                exact.to_fixed_point("days_count") * 100, city_total_days, places=1
            ),
        )
    )


def temperature_anomalies(days: DataFrame, *, as_of: dt.date) -> DataFrame:
    """Compare this year's daily temperatures with the city's mean for the same calendar day in earlier years.

    Each group has at most one row from this year, so conditional aggregation gives both values without a self-join.
    """
    is_current_year = F.col("year") == as_of.year
    return (
        days.filter(on_or_before(dt.date(as_of.year, 12, 31)))
        .groupBy("city", "month", F.dayofmonth("date"))
        .agg(
            F.max(F.when(is_current_year, F.col("date"))).alias("date"),
            F.max(F.when(is_current_year, F.col("avg_temp"))).alias("avg_temp"),
            exact.rounded_mean(F.when(~is_current_year, F.col("avg_temp")), 2).alias(
                "norm"
            ),
            F.bool_or(~is_current_year).alias("has_history"),
        )
        .filter(F.col("date").isNotNull() & F.col("has_history"))
        .select(
            "city",
            "date",
            F.round("avg_temp", 1).alias("current_temp"),
            F.round("norm", 1).alias("historical_avg"),
            F.round(exact.difference("avg_temp", "norm"), 1).alias("anomaly"),
        )
    )


def hourly_detail(
    hours: DataFrame,
    *,
    city: str,
    start_date: dt.date,
    end_date: dt.date,
    limit: int = 10_000,
) -> DataFrame:
    """Return the earliest ``limit`` hourly rows for one city within a date range."""
    selected_df = hours.filter(
        (F.col("city") == city) & in_period(Period(start_date, end_date))
    )
    return _round_measures(selected_df.orderBy("ts").limit(limit)).select(
        "ts",
        "city",
        "temperature_c",
        "feels_like_c",
        "precipitation_mm",
        "wind_speed_kmh",
        "humidity_pct",
        "pressure_hpa",
        "cloud_cover_pct",
        "weather_description",
        "weather_category",
        "wind_category",
        "is_extreme_event",
    )


def extreme_events(days: DataFrame, *, limit: int = 10) -> DataFrame:
    """Return the all-time hottest, coldest and rainiest city-days, up to ``limit`` per category."""
    return extremes.top_days(extremes.unpivot_by_kind(days), limit).select(
        extremes.kind_field("title").alias("category"),
        "city",
        "date",
        F.concat(F.col("value").cast("string"), extremes.kind_field("unit")).alias(
            "value"
        ),
        F.col("value").alias("sort_value"),
    )


def wind_distribution(hours: DataFrame, *, as_of: dt.date) -> DataFrame:
    """Compute hour count and mean and maximum wind speed per city, season and wind category for this year and last."""
    return (
        hours.filter(
            on_or_after(dt.date(as_of.year - 1, 1, 1))
            & F.col("wind_category").isNotNull()
        )
        .groupBy("city", "season", "wind_category")
        .agg(
            F.count("*").alias("hours_count"),
            exact.rounded_mean("wind_speed_kmh", 1).alias("avg_wind_speed"),
            F.round(F.max("wind_speed_kmh"), 1).alias("max_wind_speed"),
        )
    )


def full_export(
    hours: DataFrame, *, city: str, year: int, limit: int = 50_000
) -> DataFrame:
    """Return one city's hourly rows for a year with display labels, by date and hour string (10:00 before 1:00)."""
    selected_df = (
        hours.filter((F.col("city") == city) & in_period(Period.of_year(year)))
        .withColumn("hour", F.format_string("%d:00", "hour"))
        .orderBy("date", "hour", "ts")
        .limit(limit)
    )
    return _round_measures(selected_df).select(
        "date",
        "hour",
        "city",
        "season",
        "day_of_week",
        F.when(F.col("is_daytime"), "Day").otherwise("Night").alias("time_of_day"),
        "temperature_c",
        "feels_like_c",
        "precipitation_mm",
        "wind_speed_kmh",
        "wind_category",
        "humidity_pct",
        "pressure_hpa",
        "cloud_cover_pct",
        "weather_description",
        "weather_category",
        F.when(F.col("is_extreme_event"), "Yes").otherwise("No").alias("extreme_event"),
    )


def _round_measures(hours: DataFrame) -> DataFrame:
    return hours.withColumns(
        {measure: F.round(measure, 1) for measure in _ROUNDED_MEASURES}
    )
