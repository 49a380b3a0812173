"""Station and weather code dimensions, with built-in defaults that an installation can override."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import STATIONS, WEATHER_CODES
from skyledger.sources.literals import create_literal_df

# Five Romanian cities: key, latitude, longitude, country and display name.
DEFAULT_STATIONS = (
    ("bucharest", 44.43, 26.10, "Romania", "Bucuresti"),
    ("cluj", 46.77, 23.60, "Romania", "Cluj-Napoca"),
    ("constanta", 44.18, 28.65, "Romania", "Constanta"),
    ("timisoara", 45.75, 21.23, "Romania", "Timisoara"),
    ("brasov", 45.66, 25.61, "Romania", "Brasov"),
)

# WMO present-weather codes: code, description and category.
DEFAULT_WEATHER_CODES = (
    (0, "Clear sky", "Clear"),
    (1, "Mainly clear", "Clear"),
    (2, "Partly cloudy", "Cloudy"),
    (3, "Overcast", "Cloudy"),
    (45, "Fog", "Fog"),
    (48, "Icy fog", "Fog"),
    (51, "Light drizzle", "Rain"),
    (53, "Moderate drizzle", "Rain"),
    (55, "Dense drizzle", "Rain"),
    (61, "Slight rain", "Rain"),
    (63, "Moderate rain", "Rain"),
    (65, "Heavy rain", "Rain"),
    (71, "Slight snow", "Snow"),
    (73, "Moderate snow", "Snow"),
    (75, "Heavy snow", "Snow"),
    (77, "Snow grains", "Snow"),
    (80, "Slight showers", "Rain"),
    (81, "Moderate showers", "Rain"),
    (82, "Violent showers", "Rain"),
    (85, "Snow showers", "Snow"),
    (86, "Heavy snow showers", "Snow"),
    (95, "Thunderstorm", "Storm"),
    (96, "Thunderstorm + hail", "Storm"),
    (99, "Thunderstorm + heavy hail", "Storm"),
)


def read_stations(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read stations from the Parquet file or folder at ``path``, or return the defaults if no path is given."""
    if path:
        return spark.read.schema(STATIONS).parquet(path)
    return create_literal_df(spark, DEFAULT_STATIONS, STATIONS)


def read_weather_codes(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read weather codes from the Parquet file or folder at ``path``, or return the defaults if no path is given."""
    if path:
        return spark.read.schema(WEATHER_CODES).parquet(path)
    return create_literal_df(spark, DEFAULT_WEATHER_CODES, WEATHER_CODES)
