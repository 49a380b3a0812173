"""Jobs that build reports, exports and dashboard datasets from the published tables."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from skyledger.functions.calendar import Period, date_partition_columns, date_of
from skyledger.operators.days import with_feels_like
from skyledger.operators.resampling import resample_hourly
from skyledger.plans.concurrency import run_concurrently
from skyledger.plans.loading import import_history
from skyledger.reports import activities, calendar, overview
from skyledger.reports.filters import Selection
from skyledger.reports.registry import find_report
from skyledger.schemas import LONG, REGULAR_HOURS, STRING, build_schema
from skyledger.sources.catalog import DAILY_VIEW, HOURLY_VIEW, refresh_catalog
from skyledger.sources.exports import ExportResult, export_rows
from skyledger.sources.folders import Folder, unique_name
from skyledger.sources.generations import current_generation, new_generation
from skyledger.sources.literals import create_literal_df
from skyledger.sources.scratch import materialize
from skyledger.sources.table import Table
from skyledger.sources.warehouse import BY_MONTH, Warehouse


def run_reports(
    root: Folder,
    params_by_report: Mapping[str, Mapping[str, object]],
    sql_folder: Folder | None = None,
) -> DataFrame:
    """Run each named report with its parameters and write the result to a new folder under ``results/<name>/``.

    All names and parameters are validated before anything is written. Returns each report's row count.
    ``sql_folder`` holds additional reports as SQL files.
    """
    results = {
        name: find_report(name, sql_folder).run(root.spark, params)
        for name, params in params_by_report.items()
    }
    write_jobs = {
        name: partial(_store, root / "results" / name / unique_name(), rows)
        for name, rows in results.items()
    }
    row_counts = run_concurrently(root.spark, write_jobs)
    return create_literal_df(
        root.spark, row_counts.items(), build_schema(report=STRING, row_count=LONG)
    )


def export_report(
    root: Folder,
    name: str,
    file_format: str,
    params: Mapping[str, object],
    sql_folder: Folder | None = None,
) -> ExportResult:
    """Export one named report in its display order."""
    return export_rows(
        find_report(name, sql_folder).run_sorted(root.spark, params),
        root,
        name,
        file_format,
    )


def export_explorer_rows(
    root: Folder, rows: DataFrame, granularity: str, period: Period, file_format: str
) -> ExportResult:
    """Export the explorer's ``daily`` or ``hourly`` rows, naming the export by granularity and period."""
    return export_rows(
        rows, root, f"{granularity}_{period.start}_{period.end}", file_format
    )


def publish_regular_hours(root: Folder, hourly_df: DataFrame) -> DataFrame:
    """Resample cleaned hourly data to 24 rows per city-day, write it to ``regular_hourly/``, and return the table."""
    table = Table(root / "regular_hourly", REGULAR_HOURS, BY_MONTH, ("city", "ts"))
    table.overwrite_partitions(
        materialize(resample_hourly(hourly_df)).withColumns(
            date_partition_columns(date_of("ts"))
        )
    )
    return table.read().drop(*BY_MONTH)


@dataclass(frozen=True)
class Dashboard:
    """Precomputed datasets for the overview, calendar and day pages.

    Each refresh writes a new generation under ``dashboard/`` and marks it complete as the final step.
    Readers use the latest complete generation, so a refresh replaces all datasets atomically.
    """

    warehouse: Warehouse

    def refresh(
        self,
        selection: Selection,
        kpi_period: Period | None = None,
        focus_city: str | None = None,
        history: DataFrame | None = None,
    ) -> DataFrame:
        """Rebuild all datasets and return their row counts. Missing tables are built from ``history``."""
        warehouse = self.warehouse
        spark = self.warehouse.spark
        stations_df = self.warehouse.stations
        if history is not None and not (
            warehouse.hourly.has_rows() and warehouse.daily.has_rows()
        ):
            import_history(warehouse, history)
        refresh_catalog(warehouse)
        # A published table has a fixed file listing, so all datasets read the same snapshot.
        daily_df = spark.table(DAILY_VIEW)
        hourly_df = spark.table(HOURLY_VIEW)
        kpi_selection = replace(selection, period=kpi_period or selection.period)
        dataset_builders = {
            "overview_kpis": lambda: overview.kpis(
                with_feels_like(daily_df, hourly_df), kpi_selection
            ),
            "temperature_series": lambda: overview.temperature_series(
                daily_df, stations_df, selection
            ),
            "weather_share": lambda: overview.weather_share(
                daily_df, selection, focus_city
            ),
            "precip_per_city": lambda: overview.precipitation_per_city(
                daily_df, stations_df, selection
            ),
            "avg_temp_per_city": lambda: overview.temperature_per_city(
                daily_df, stations_df, selection
            ),
            "wind_share": lambda: overview.wind_share(hourly_df, selection),
            "top_days_table": lambda: overview.top_days_table(
                daily_df, stations_df, selection
            ),
            "calendar_month": lambda: calendar.calendar_days(
                with_feels_like(daily_df, hourly_df)
            ),
            "month_kpis": lambda: calendar.month_kpis(daily_df),
            "calendar_grid": lambda: calendar.month_grids(daily_df),
            "day_insights": lambda: calendar.day_sheets(
                daily_df, hourly_df, stations_df, calendar.latest_date(daily_df)
            ),
            "activity_scores": lambda: activities.scores(daily_df),
        }

        def write_dataset(folder: Folder, name: str) -> int:
            return _store(folder / name, dataset_builders[name]())

        with new_generation(self._folder) as generation:
            row_counts = run_concurrently(
                spark,
                {
                    name: partial(write_dataset, generation, name)
                    for name in dataset_builders
                },
            )
        return create_literal_df(
            spark, row_counts.items(), build_schema(dataset=STRING, row_count=LONG)
        )

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset from the current generation."""
        return self.warehouse.spark.read.parquet(
            (current_generation(self._folder) / dataset).path
        )

    @property
    def _folder(self) -> Folder:
        return self.warehouse.root / "dashboard"


def _store(folder: Folder, rows: DataFrame) -> int:
    return folder.save(rows).count()
