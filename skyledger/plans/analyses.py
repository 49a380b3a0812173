"""Registry of analyses and models that can be run by name on a warehouse's stored tables."""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.models import (
    day_types,
    feels_like,
    forecasts,
    seasonal_curve,
    weather_category,
)
from skyledger.models.evaluation import EvaluationResult
from skyledger.operators.neighbours import StationGridIndex
from skyledger.reports import (
    activities,
    climate,
    extremes,
    named,
    quality,
    regional,
    sensors,
)
from skyledger.sources.folders import Folder, unique_name
from skyledger.sources.warehouse import Warehouse

# Models are evaluated on this many days before the analysis date, and trained on the days before those.
HELD_OUT_DAYS = 14


@dataclass(frozen=True)
class _AnalysisInputs:
    """Inputs available to an analysis. Tables are read lazily, so their files are listed only if used."""

    warehouse: Warehouse
    date: dt.date
    model_folder: Folder

    @property
    def hours(self) -> DataFrame:
        return self.warehouse.hourly.read()

    @property
    def days(self) -> DataFrame:
        return self.warehouse.daily.read()

    @property
    def cutoff(self) -> dt.date:
        return self.date - dt.timedelta(HELD_OUT_DAYS)

    def around(self, radius_km: float) -> StationGridIndex:
        return StationGridIndex(self.warehouse.stations, radius_km)


ANALYSES: dict[str, Callable[[_AnalysisInputs], DataFrame]] = {
    "activity-reasons": lambda inputs: activities.explain_scores(inputs.days),
    "best-cities": lambda inputs: activities.best_cities(
        inputs.days, inputs.warehouse.stations
    ),
    "coverage-gaps": lambda inputs: quality.coverage_gaps(
        inputs.hours, inputs.warehouse.stations, inputs.date
    ),
    "percentiles": lambda inputs: climate.temperature_percentiles(inputs.hours),
    "records": lambda inputs: extremes.record_days(inputs.days),
    "spells": lambda inputs: climate.anomaly_spells(
        named.temperature_anomalies(inputs.days, as_of=inputs.date)
    ),
    "stuck-sensors": lambda inputs: sensors.find_stuck_runs(inputs.hours),
    "freshness": lambda inputs: sensors.station_freshness(
        inputs.hours, inputs.warehouse.stations, inputs.date
    ),
    "suspect-days": lambda inputs: regional.find_spatial_outliers(
        inputs.days, inputs.around(regional.REGION_RADIUS_KM)
    ),
    "weather-systems": lambda inputs: regional.find_weather_systems(
        inputs.days, inputs.around(regional.REGION_RADIUS_KM)
    ),
    "gap-fill": lambda inputs: regional.fill_gaps(
        inputs.days, inputs.around(regional.VICINITY_RADIUS_KM), inputs.date
    ),
    "seasonal-curves": lambda inputs: seasonal_curve.fit_seasonal_curves(inputs.days),
    "day-types": lambda inputs: day_types.cluster_days(
        inputs.days, inputs.model_folder
    ),
    "feels-like": lambda inputs: feels_like.impute_feels_like(
        inputs.hours, inputs.model_folder
    ),
    "weather-categories": lambda inputs: _fit_and_predict(
        weather_category.classify_hours, inputs
    ),
    "temperature-forecast": lambda inputs: _fit_and_predict(
        forecasts.forecast_temperature, inputs
    ),
    "rain-forecast": lambda inputs: _fit_and_predict(forecasts.forecast_rain, inputs),
    "outlook": lambda inputs: forecasts.forecast_next_day(
        inputs.hours, inputs.warehouse.stations, inputs.date, inputs.model_folder
    ),
}


def run_analysis(warehouse: Warehouse, name: str, date: dt.date) -> DataFrame:
    """Run one analysis as of ``date``, saving its output under ``reports/<name>/`` and any model under ``models/<name>/``."""
    if name not in ANALYSES:
        raise ValueError(
            f"unknown analysis {name!r}; choose from {', '.join(ANALYSES)}"
        )
    inputs = _AnalysisInputs(
        warehouse, date, warehouse.root / "models" / name / unique_name()
    )
    return warehouse.save_report(name, ANALYSES[name](inputs))


def _fit_and_predict(
    fit: Callable[[DataFrame, dt.date, Folder], EvaluationResult],
    inputs: _AnalysisInputs,
) -> DataFrame:
    return fit(inputs.hours, inputs.cutoff, inputs.model_folder).predictions
