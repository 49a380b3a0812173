"""Sessionize each city's extreme readings into episodes: runs of readings less than three hours apart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import date_of
from skyledger.functions.weather import is_extreme
from skyledger.operators.hours import nullify_out_of_range
from skyledger.schemas import DOUBLE, LONG, STRING, WALL_CLOCK, build_schema

EPISODE_GAP_HOURS = 3

_PEAKS_SCHEMA = build_schema(
    min_temp=DOUBLE, max_temp=DOUBLE, max_precipitation=DOUBLE, max_wind=DOUBLE
)
EXTREME_EVENT_SCHEMA = build_schema(
    build_schema(city=STRING, ts=WALL_CLOCK), _PEAKS_SCHEMA
)
EPISODE_SCHEMA = build_schema(
    build_schema(city=STRING, start_ts=WALL_CLOCK, end_ts=WALL_CLOCK, moments=LONG),
    _PEAKS_SCHEMA,
)


def episode_gap() -> Column:
    """Return the minimum gap between events that starts a new episode."""
    return F.make_dt_interval(hours=F.lit(EPISODE_GAP_HOURS))


def find_extreme_events(readings: DataFrame) -> DataFrame:
    """Return the peak values of the extreme readings per city and timestamp. Duplicate readings also contribute."""
    return (
        nullify_out_of_range(readings)
        .filter(is_extreme())
        .groupBy("city", "ts")
        .agg(
            F.min("temperature_c").alias("min_temp"),
            F.max("temperature_c").alias("max_temp"),
            F.max("precipitation_mm").alias("max_precipitation"),
            F.max("wind_speed_kmh").alias("max_wind"),
        )
    )


def sessionize_events(events: DataFrame) -> DataFrame:
    """Group events, which may contain duplicates, into episodes.

    Events in the same three-hour bucket of a day always share an episode, so they are pre-aggregated. Each city's
    window partition then has at most eight rows per date, regardless of how often the city reports.
    """
    buckets_df = events.groupBy(
        "city", date_of("ts").alias("date"), F.floor(F.hour("ts") / EPISODE_GAP_HOURS)
    ).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count_distinct("ts").alias("moments"),
        *_peak_aggregates(),
    )
    city_window = Window.partitionBy("city").orderBy("start_ts")
    is_new_episode = (
        F.col("start_ts") >= F.lag("end_ts").over(city_window) + episode_gap()
    )
    return (
        buckets_df.withColumn("begins", is_new_episode)
        .withColumn("episode", F.count_if("begins").over(city_window))
        .groupBy("city", "episode")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("moments").alias("moments"),
            *_peak_aggregates(),
        )
        .drop("episode")
    )


def _peak_aggregates() -> list[Column]:
    return [
        (F.min if name.startswith("min_") else F.max)(name).alias(name)
        for name in _PEAKS_SCHEMA.names
    ]
