"""Datasets for the calendar and day pages, computed for all cities.

To show one city or month, filter the result; the predicate is pushed down for partition pruning.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import exact
from skyledger.functions.calendar import Period
from skyledger.functions.weather import bucketize
from skyledger.operators.days import with_feels_like
from skyledger.operators.joins import join_evenly
from skyledger.reports.filters import Selection
from skyledger.sources.scratch import materialize

# Colour band boundaries for calendar cells and the day sheet, as daily mean temperatures in °C.
CALENDAR_BANDS = (-5, 5, 12, 20, 26)
DAY_SHEET_BANDS = (0, 10, 20, 28)

_SHEET_HOURLY_COLUMNS = (
    "hour",
    "temperature_c",
    "feels_like_c",
    "precipitation_mm",
    "wind_speed_kmh",
    "humidity_pct",
    "weather_description",
    "weather_category",
)
_SHEET_DAILY_COLUMNS = (
    "avg_temp",
    "total_precipitation",
    "max_wind_speed",
    "avg_humidity",
    "dominant_weather",
)


def calendar_days(days: DataFrame) -> DataFrame:
    """Return daily calendar rows with the mean feels-like temperature. ``days`` must include its sum and count."""
    feels_like = exact.divide_half_up(
        F.col("feels_like_sum"), F.col("feels_like_count"), places=1
    )
    return days.select(
        "city",
        "date",
        "year",
        "month",
        "avg_temp",
        "min_temp",
        "max_temp",
        feels_like.alias("feels_like"),
        "total_precipitation",
        "avg_humidity",
        "avg_wind_speed",
        "max_wind_speed",
        "dominant_weather",
        "extreme_hours",
    )


def month_kpis(days: DataFrame) -> DataFrame:
    """Compute the hottest, coldest, rainiest and windiest day and the monthly aggregates per city and month."""
    return days.groupBy("city", "year", "month").agg(
        F.max("max_temp").alias("hottest_temp"),
        _earliest_date_of_min(-F.col("max_temp")).alias("hottest_date"),
        F.min("min_temp").alias("coldest_temp"),
        _earliest_date_of_min(F.col("min_temp")).alias("coldest_date"),
        F.max("total_precipitation").alias("rainiest_mm"),
        _earliest_date_of_min(-F.col("total_precipitation")).alias("rainiest_date"),
        F.max("max_wind_speed").alias("windiest_kmh"),
        _earliest_date_of_min(-F.col("max_wind_speed")).alias("windiest_date"),
        exact.total("total_precipitation").alias("total_rain"),
        exact.mean("avg_humidity").alias("avg_humidity"),
        F.count_if(F.col("extreme_hours") > 0).alias("extreme_days"),
        F.count("*").alias("days_with_data"),
    )


def month_grids(days: DataFrame) -> DataFrame:
    """Build one calendar cell per date for each month in which a city has data. Weeks start on Monday.

    A month has at most 31 days, so they are collected into one map and missing dates are filled without a join.
    """
    day_struct = F.struct("avg_temp", "total_precipitation", "dominant_weather")
    monthly_df = days.groupBy("city", F.trunc("date", "month").alias("first")).agg(
        F.map_from_entries(F.collect_list(F.struct("date", day_struct))).alias(
            "by_date"
        )
    )
    cells_df = monthly_df.withColumn(
        "date", F.explode(F.sequence("first", F.last_day("first")))
    )
    week_row = F.floor((F.dayofmonth("date") - 1 + F.weekday("first")) / 7) + 1
    return cells_df.withColumn("day", F.try_element_at("by_date", "date")).select(
        "city",
        "date",
        week_row.cast("int").alias("week_row"),
        (F.weekday("date") + 1).alias("weekday"),
        F.weekofyear("date").alias("iso_week"),
        F.col("day").isNotNull().alias("has_data"),
        "day.avg_temp",
        bucketize(F.col("day.avg_temp"), CALENDAR_BANDS).alias("temp_band"),
        "day.total_precipitation",
        "day.dominant_weather",
    )


def latest_date(df: DataFrame) -> dt.date:
    """Return the day page's default date: the latest date with data, or today if there is none."""
    return df.agg(F.coalesce(F.max("date"), F.current_date())).first()[0]


def day_sheets(
    days: DataFrame, hours: DataFrame, stations: DataFrame, date: dt.date
) -> DataFrame:
    """Join each station's hourly rows for ``date`` to its daily summary, feels-like mean and temperature band."""
    day_selection = Selection(Period(date, date))
    hours = day_selection.hours(hours)
    summary_df = (
        with_feels_like(day_selection.days(days), hours)
        .join(stations, "city", "left_semi")
        .select(
            "city",
            *_SHEET_DAILY_COLUMNS,
            exact.divide_fixed_point(
                F.col("feels_like_sum"), F.col("feels_like_count")
            ).alias("feels_like_avg"),
            bucketize(F.col("avg_temp"), DAY_SHEET_BANDS).alias("day_band"),
        )
    )
    return join_evenly(
        hours.select("city", "ts", *_SHEET_HOURLY_COLUMNS),
        materialize(summary_df),
        ["city"],
        "inner",
    )


def _earliest_date_of_min(value: Column) -> Column:
    return F.min_by("date", F.when(value.isNotNull(), F.struct(value, "date")))
