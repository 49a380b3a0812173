"""Registry for looking up reports by name and running them against the published tables."""

import datetime as dt
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import utc_now
from skyledger.reports import named
from skyledger.reports.sql_files import SqlReport, file_report_names, read_file_report
from skyledger.sources.catalog import DAILY_VIEW, HOURLY_VIEW
from skyledger.sources.folders import Folder

# Parsers for command-line string values, keyed by the parameter's type annotation.
_PARAM_PARSERS = {
    dt.date: dt.date.fromisoformat,
    int: int,
    str: str,
    Sequence[str]: lambda text: text.split(","),
}


@dataclass(frozen=True)
class Report:
    """A built-in report with its source table and sort order. A ``-`` prefix sorts a column descending."""

    build: Callable[..., DataFrame]
    table: str
    order: Sequence[str] = ()

    @property
    def parameters(self) -> dict[str, inspect.Parameter]:
        """The keyword-only parameters of ``build``, keyed by name."""
        all_params = inspect.signature(self.build).parameters
        return {
            name: param
            for name, param in all_params.items()
            if param.kind is param.KEYWORD_ONLY
        }

    def run(self, spark: SparkSession, values: Mapping[str, object]) -> DataFrame:
        """Run the report without applying ``order``. Values may be typed or strings; ``as_of`` defaults to today."""
        return self.build(spark.table(self.table), **self._bind(values))

    def run_sorted(
        self, spark: SparkSession, values: Mapping[str, object]
    ) -> DataFrame:
        """Call :meth:`run` and sort the result for display. Reports with a row limit do their own sorting."""
        df = self.run(spark, values)
        sort_columns = [
            F.desc(name[1:]) if name.startswith("-") else F.asc(name)
            for name in self.order
        ]
        return df.orderBy(*sort_columns) if sort_columns else df

    def _bind(self, values: Mapping[str, object]) -> dict[str, object]:
        report_name = self.build.__name__
        parameters = self.parameters
        if "as_of" in parameters:
            values = {"as_of": utc_now().date(), **values}
        required = {
            name for name, param in parameters.items() if param.default is param.empty
        }
        if unknown := sorted(values.keys() - parameters.keys()):
            raise ValueError(f"{report_name} has no parameter {', '.join(unknown)}")
        if missing := sorted(required - values.keys()):
            raise ValueError(f"{report_name} needs a value for {', '.join(missing)}")
        return {
            name: (
                _PARAM_PARSERS[parameters[name].annotation](value)
                if isinstance(value, str)
                else value
            )
            for name, value in values.items()
        }


_REPORTS = {
    report.build.__name__: report
    for report in (
        Report(named.temperature_trend, DAILY_VIEW, ("city", "date")),
        Report(named.precipitation_monthly, DAILY_VIEW, ("city", "year", "month")),
        Report(named.calendar_heatmap, DAILY_VIEW, ("city", "date")),
        Report(named.city_comparison, DAILY_VIEW, ("date",)),
        Report(
            named.weather_frequency, DAILY_VIEW, ("city", "-days_count", "weather_type")
        ),
        Report(named.temperature_anomalies, DAILY_VIEW, ("city", "date")),
        Report(named.hourly_detail, HOURLY_VIEW),
        Report(
            named.extreme_events,
            DAILY_VIEW,
            ("category", "-sort_value", "city", "date"),
        ),
        Report(
            named.wind_distribution,
            HOURLY_VIEW,
            ("city", "season", "-hours_count", "wind_category"),
        ),
        Report(named.full_export, HOURLY_VIEW),
    )
}


def report_names(folder: Folder | None = None) -> list[str]:
    """Return the sorted names of the built-in reports and the SQL reports in ``folder``."""
    return sorted({*_REPORTS, *(file_report_names(folder) if folder else [])})


def find_report(name: str, folder: Folder | None = None) -> Report | SqlReport:
    """Look up a report by name. A SQL file in ``folder`` overrides a built-in report with the same name."""
    if folder and name in file_report_names(folder):
        return read_file_report(folder, name)
    if name not in _REPORTS:
        raise ValueError(
            f"unknown report {name!r}; choose from {', '.join(report_names(folder))}"
        )
    return _REPORTS[name]
