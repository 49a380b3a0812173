"""Validation of landed raw files, and the quality gate that decides whether to load each date."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.calendar import Period, explode_dates
from skyledger.operators.validation import validate_expected_files, gate, valid_cities
from skyledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ValidationResult:
    """The validation status per city and date, plus the valid cities and quality gate decision per date."""

    verdicts: DataFrame
    valid_cities: DataFrame
    gate: DataFrame


def validate_raw_files(
    warehouse: Warehouse, period: Period, cities: Sequence[str] | None = None
) -> ValidationResult:
    """Validate the raw file for each city and date, and save the reports. ``cities`` defaults to all stations."""
    expected_df = warehouse.cities(cities).withColumn("date", explode_dates(period))
    validated_df = validate_expected_files(warehouse.raw.read(period), expected_df)
    results_df = warehouse.save_report("validation", validated_df)
    valid_cities_df = warehouse.save_report("valid_cities", valid_cities(results_df))
    return ValidationResult(results_df, valid_cities_df, gate(results_df, period))
