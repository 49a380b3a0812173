"""Time series analyses, spatial analyses and ML model queries."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import (
    day_types,
    feels_like,
    forecasts,
    seasonal_curve,
    weather_category,
)
from skyledger.operators.neighbours import StationGridIndex
from skyledger.queries.parameters import AS_OF, LAST_HISTORY_DATE, MODEL_CUTOFF
from skyledger.queries.snapshot import Snapshot
from skyledger.reports import calendar, climate, extremes, named, regional
from skyledger.sources.scratch import new_output_folder


def anomaly_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find this year's runs of consecutive days well above or below the city's historical mean temperature."""
    daily_df = Snapshot(spark, data_dir).measured_days
    return climate.anomaly_spells(named.temperature_anomalies(daily_df, as_of=AS_OF))


def record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a city broke its own record for heat, cold or precipitation."""
    return extremes.record_days(Snapshot(spark, data_dir).measured_days)


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate low, median and high percentiles of hourly temperature per city and season."""
    return climate.temperature_percentiles(Snapshot(spark, data_dir).measured_hours)


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely sensor faults: city-days whose temperature is an outlier among stations within 50 km."""
    snapshot = Snapshot(spark, data_dir)
    return regional.find_spatial_outliers(
        snapshot.measured_days,
        StationGridIndex(snapshot.stations, regional.REGION_RADIUS_KM),
    )


def extreme_weather_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group extreme city-days within 50 km and one day of each other into weather systems."""
    snapshot = Snapshot(spark, data_dir)
    return regional.find_weather_systems(
        snapshot.measured_days,
        StationGridIndex(snapshot.stations, regional.REGION_RADIUS_KM),
    )


def neighbour_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing days in each station's history from stations within 25 km."""
    snapshot = Snapshot(spark, data_dir)
    grid_index = StationGridIndex(snapshot.stations, regional.VICINITY_RADIUS_KM)
    return regional.fill_gaps(
        snapshot.measured_days,
        grid_index,
        until=calendar.latest_date(snapshot.reading_dates),
    )


def cluster_day_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster city-days into six day types by temperature, humidity, wind and cloud cover."""
    folder = new_output_folder(spark, "day_types")
    return day_types.cluster_days(Snapshot(spark, data_dir).measured_days, folder)


def fit_seasonal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth annual temperature curve per city."""
    return seasonal_curve.fit_seasonal_curves(Snapshot(spark, data_dir).measured_days)


def fill_feels_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the feels-like temperature for each hour where it is missing."""
    folder = new_output_folder(spark, "feels_like")
    return feels_like.impute_feels_like(
        Snapshot(spark, data_dir).measured_hours, folder
    )


def classify_weather_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the weather category from the measures for recent and unlabelled hours."""
    folder = new_output_folder(spark, "weather_category")
    return weather_category.classify_hours(
        Snapshot(spark, data_dir).hours, MODEL_CUTOFF, folder
    ).predictions


def forecast_next_day_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's mean temperature one day ahead."""
    hourly_df = Snapshot(spark, data_dir).measured_hours
    folder = new_output_folder(spark, "temperature_forecast")
    return forecasts.forecast_temperature(hourly_df, MODEL_CUTOFF, folder).predictions


def forecast_next_day_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's probability of rain one day ahead."""
    hourly_df = Snapshot(spark, data_dir).measured_hours
    folder = new_output_folder(spark, "rain_forecast")
    return forecasts.forecast_rain(hourly_df, MODEL_CUTOFF, folder).predictions


def tomorrow_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's mean temperature and rain probability for the day after the history ends.

    Stations that cannot be forecast are returned with the reason.
    """
    snapshot = Snapshot(spark, data_dir)
    folder = new_output_folder(spark, "outlook")
    return forecasts.forecast_next_day(
        snapshot.measured_hours, snapshot.stations, LAST_HISTORY_DATE, folder
    )
