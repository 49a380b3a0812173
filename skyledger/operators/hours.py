"""Build the hourly fact table from raw readings: range validation, deduplication and enrichment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import calendar, weather
from skyledger.functions.caching import built_once
from skyledger.operators.blocks import BLOCK_KEY, with_block, try_with_week_blocks
from skyledger.operators.joins import join_evenly
from skyledger.operators.ranking import first_per_group

DEFAULT_COUNTRY = "Romania"

# Sort keys that determine which duplicate reading of a city and timestamp comes first.
HISTORY_ORDER = ("reading_id",)
PAYLOAD_ORDER = ("file_path", "pos")


def nullify_out_of_range(readings: DataFrame) -> DataFrame:
    """Replace NaN and out-of-range measures with null, without dropping rows."""
    existing_cols = set(readings.columns)
    return readings.withColumns(
        {
            name: weather.checked(name)
            for name in weather.MEASURES
            if name in existing_cols
        }
    )


def deduplicate_readings(
    readings: DataFrame,
    order_by: Sequence[str] = HISTORY_ORDER,
    series: Sequence[str] = ("city",),
) -> DataFrame:
    """Keep the first reading per city and timestamp. Its nulls are not filled from later duplicates."""
    return first_per_group(readings, [*series, "ts"], order_by)


def clean_hours(
    readings: DataFrame,
    order_by: Sequence[str] = HISTORY_ORDER,
    series: Sequence[str] = ("city",),
) -> DataFrame:
    """Return one range-checked reading per city and timestamp.

    Each counts as an hourly row, even if its timestamp is not on the hour.
    """
    return nullify_out_of_range(deduplicate_readings(readings, order_by, series))


def clean_readings_by_week(
    readings: DataFrame, order_by: Sequence[str], series: Sequence[str] = ("city",)
) -> DataFrame:
    """Apply :func:`clean_hours` after repartitioning by city and week, unless any week is skewed.

    Detecting skew costs an extra count of the readings. In return, there is no pre-shuffle sort, and daily totals
    are aggregated within a partition.
    """
    if (blocked_df := try_with_week_blocks(readings, series)) is None:
        return clean_hours(readings, order_by, series)
    partition_keys = [*series, "block"]
    return clean_hours(
        blocked_df.repartition(*partition_keys), order_by, partition_keys
    ).drop("block")


def pooled_hours(preferred_df: DataFrame, fallback_df: DataFrame) -> DataFrame:
    """Union two tables of readings and apply :func:`clean_hours`, keeping ``preferred_df`` rows on conflict.

    The result is range-partitioned by time, and each city's block stays within one partition.
    """
    combined_df = preferred_df.withColumn("table_no", F.lit(0)).unionByName(
        fallback_df.withColumn("table_no", F.lit(1))
    )
    blocked_df = (
        with_block(combined_df).drop("crowded").repartitionByRange("block", "city")
    )
    return clean_hours(blocked_df, ["table_no", *HISTORY_ORDER], BLOCK_KEY).drop(
        "table_no", "block"
    )


def with_derived(hourly_df: DataFrame) -> DataFrame:
    """Add the row-level derived columns: calendar fields, wind category and the extreme event flag."""
    return hourly_df.withColumns(_derived_columns())


def with_weather_description(
    hourly_df: DataFrame, weather_codes: DataFrame
) -> DataFrame:
    """Add the description and category of each row's weather code."""
    lookup_df = weather_codes.select(
        F.col("code").alias("weather_code"),
        F.col("description").alias("weather_description"),
        F.col("category").alias("weather_category"),
    )
    joined_df = join_evenly(hourly_df, lookup_df, ["weather_code"], "left")
    return joined_df.fillna(
        weather.UNKNOWN_WEATHER, ["weather_description", "weather_category"]
    )


def with_station_location(hourly_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the station's country, and fall back to its coordinates where the reported ones are null or 0."""
    locations_df = stations.select("city", "country", "lat", "lon")
    return (
        join_evenly(hourly_df, locations_df, ["city"], "left")
        .withColumns(
            {
                "country": F.coalesce("country", F.lit(DEFAULT_COUNTRY)),
                "latitude": F.when(F.col("latitude") != 0, F.col("latitude")).otherwise(
                    F.col("lat")
                ),
                "longitude": F.when(
                    F.col("longitude") != 0, F.col("longitude")
                ).otherwise(F.col("lon")),
            }
        )
        .drop("lat", "lon")
    )


def enrich_hourly(
    hourly_df: DataFrame, stations: DataFrame, weather_codes: DataFrame
) -> DataFrame:
    """Enrich cleaned readings with all derived and dimension columns of the hourly fact table."""
    return with_station_location(
        with_weather_description(with_derived(hourly_df), weather_codes), stations
    )


@built_once
def _derived_columns() -> dict[str, Column]:
    date, hour = calendar.date_of("ts"), F.hour("ts")
    return {
        **calendar.date_partition_columns(date),
        "hour": hour,
        "day_of_week": F.date_format(date, "EEEE"),
        "season": calendar.season(F.month(date)),
        "is_daytime": hour.between(*calendar.DAYTIME_HOURS),
        "wind_category": weather.wind_category(),
        "is_extreme_event": weather.is_extreme(),
    }
