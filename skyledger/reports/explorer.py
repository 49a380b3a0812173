"""Datasets for the data explorer: filtered rows for download and column means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import exact
from skyledger.functions.weather import MEASURES
from skyledger.operators.joins import join_evenly
from skyledger.reports.filters import Selection
from skyledger.reports.overview import with_display_name

DAILY_MEASURES = (
    "avg_temp",
    "min_temp",
    "max_temp",
    "total_precipitation",
    "avg_humidity",
    "avg_wind_speed",
    "max_wind_speed",
    "avg_cloud_cover",
    "extreme_hours",
)


def daily_rows(days: DataFrame, stations: DataFrame, selection: Selection) -> DataFrame:
    """Return the selected daily rows with each city's display name."""
    selected_df = with_display_name(selection.days_in_season(days), stations)
    return selected_df.select(
        "city", "date", "display", "season", *DAILY_MEASURES, "dominant_weather"
    )


def hourly_rows(
    hours: DataFrame, stations: DataFrame, selection: Selection
) -> DataFrame:
    """Return the selected hourly rows with each city's display name."""
    selected_df = join_evenly(
        selection.hours(hours), stations.select("city", "display"), ["city"], "left"
    )
    return selected_df.select(
        "city",
        "ts",
        F.coalesce("display", "city").alias("display"),
        "date",
        "hour",
        "season",
        *MEASURES,
        "wind_category",
        "weather_description",
        "weather_category",
        "is_extreme_event",
    )


def daily_means(days: DataFrame, selection: Selection) -> DataFrame:
    """Compute the mean and non-null count of each daily measure."""
    return _column_means(selection.days_in_season(days), DAILY_MEASURES)


def hourly_means(hours: DataFrame, selection: Selection) -> DataFrame:
    """Compute the mean and non-null count of each hourly measure, and the percentage of extreme hours."""
    extreme_pct = F.col("is_extreme_event").cast("int") * 100
    selected_df = selection.hours(hours).withColumn("is_extreme_event", extreme_pct)
    return _column_means(selected_df, (*MEASURES, "is_extreme_event"))


def _column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    summary_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            exact.decimal_mean(name).alias("mean"),
            F.count(name).alias("value_count"),
        )
        for name in columns
    ]
    return df.agg(F.array(*summary_structs).alias("summaries")).select(
        F.inline("summaries")
    )
