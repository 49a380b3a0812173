"""Sensor screening: quarantine values from stuck or drifting sensors and publish the tables without them."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import date_of
from skyledger.functions.weather import MEASURES
from skyledger.operators.days import DAY_KEY, aggregate_daily_measures, daily_summary
from skyledger.operators.hours import enrich_hourly, with_derived
from skyledger.operators.joins import sparse_left_join
from skyledger.operators.neighbours import StationGridIndex
from skyledger.plans.concurrency import run_concurrently
from skyledger.reports.regional import REGION_RADIUS_KM, find_spatial_outliers
from skyledger.reports.sensors import find_stuck_runs
from skyledger.schemas import (
    COORDINATES,
    DAILY_TABLE,
    HOURLY_FACT,
    MEASUREMENTS,
    QUARANTINED_VALUES,
)
from skyledger.sources.folders import Folder
from skyledger.sources.generations import current_generation, new_generation
from skyledger.sources.scratch import materialize
from skyledger.sources.table import Table
from skyledger.sources.warehouse import BY_MONTH, DAILY, HOURLY, Warehouse

STUCK, DRIFTING = "stuck", "drifting"


class ScreenedTables(NamedTuple):
    """The fact tables with faulty values removed, and a quarantine table of those values and their removal reasons."""

    hourly: Table
    daily: Table
    quarantine: Table


@dataclass(frozen=True)
class ScreeningStore:
    """Manages the tables under ``screened/``. A run replaces all three atomically; unscreened tables are unchanged."""

    warehouse: Warehouse

    def run(self, hourly_df: DataFrame, in_time_order: bool = False) -> DataFrame:
        """Screen the cleaned readings in ``hourly_df``, write the screened tables and return :meth:`summary`.

        Both checks run on the input before any value is removed. A value is stuck if it falls within a run from
        :func:`find_stuck_runs`; any other temperature is drifting if its day is an outlier among nearby stations.
        Set ``in_time_order`` if the input partitions are ordered by time, as with ``pooled_hours``, to write the
        hourly table's monthly partitions without a shuffle.
        """
        warehouse = self.warehouse
        hourly_df = materialize(
            hourly_df.select("city", "ts", *COORDINATES.names, *MEASUREMENTS.names)
        )
        faults_df = materialize(_detect_sensor_faults(hourly_df, warehouse.stations))
        flagged_df = sparse_left_join(
            hourly_df.withColumn("date", date_of("ts")), faults_df, DAY_KEY
        )
        reasons = {name: _quarantine_reason(name) for name in MEASURES}
        entries = (
            F.struct(F.lit(name), F.col(name), reason)
            for name, reason in reasons.items()
        )
        removed = F.array(
            *(
                entry.cast("struct<measure: string, value: double, reason: string>")
                for entry in entries
            )
        )
        removed = F.filter(removed, lambda entry: entry["reason"].isNotNull())
        has_fault = F.isnotnull("runs") | F.col("drifts")
        flagged_df = flagged_df.withColumn(
            "removed", F.when(has_fault, removed).otherwise(F.array())
        )
        masked_cols = {
            name: F.when(~F.array_contains("removed.measure", name), F.col(name))
            for name in MEASURES
        }
        screened_df = enrich_hourly(
            flagged_df.withColumns(masked_cols),
            warehouse.stations,
            warehouse.weather_codes,
        )
        screened_df = materialize(screened_df.select(*HOURLY_FACT.names, "removed"))

        with new_generation(self._folder) as generation:
            hourly, daily, quarantine = _build_screened_tables(generation)
            writes = {
                "hourly": partial(
                    hourly.overwrite_partitions, screened_df, shuffle=not in_time_order
                ),
                "daily": partial(
                    daily.overwrite_partitions, daily_summary(screened_df)
                ),
                "quarantine": partial(
                    quarantine.overwrite_partitions,
                    screened_df.select("*", F.inline("removed")),
                ),
            }
            run_concurrently(warehouse.spark, writes)
        return self.summary()

    def tables(self) -> ScreenedTables:
        """Return the tables written by the latest run."""
        return _build_screened_tables(current_generation(self._folder))

    def summary(self) -> DataFrame:
        """Return the screened daily table with counts of the stuck and drifting values removed per city-day."""
        tables = self.tables()
        aggs = {
            f"{reason}_values": F.count_if(F.col("reason") == reason)
            for reason in (STUCK, DRIFTING)
        }
        counts_df = (
            tables.quarantine.read()
            .groupBy(*DAY_KEY)
            .agg(*(count.alias(name) for name, count in aggs.items()))
        )
        return (
            tables.daily.read().join(counts_df, DAY_KEY, "left").fillna(0, list(aggs))
        )

    @property
    def _folder(self) -> Folder:
        return self.warehouse.root / "screened"


def _build_screened_tables(folder: Folder) -> ScreenedTables:
    return ScreenedTables(
        Table(folder / HOURLY, HOURLY_FACT, BY_MONTH, ("city", "ts")),
        Table(folder / DAILY, DAILY_TABLE, BY_MONTH, DAY_KEY),
        Table(folder / "quarantine", QUARANTINED_VALUES, BY_MONTH, ("city", "ts")),
    )


def _detect_sensor_faults(hourly_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return one row per faulty city-day, with a ``drifts`` flag and its stuck ``runs`` (at most five per measure)."""
    runs_df = find_stuck_runs(hourly_df).withColumn(
        "date", F.explode(F.sequence(date_of("start_ts"), date_of("end_ts")))
    )
    stuck_df = runs_df.groupBy(*DAY_KEY).agg(
        F.collect_list(F.struct("measure", "start_ts", "end_ts")).alias("runs")
    )
    outliers_df = find_spatial_outliers(
        aggregate_daily_measures(with_derived(hourly_df)),
        StationGridIndex(stations_df, REGION_RADIUS_KM),
    )
    return stuck_df.join(
        outliers_df.select(*DAY_KEY, F.lit(True).alias("drifts")), DAY_KEY, "full"
    )


def _quarantine_reason(measure: str) -> Column:
    def is_within_run(run: Column) -> Column:
        return (run["measure"] == measure) & F.col("ts").between(
            run["start_ts"], run["end_ts"]
        )

    reason = F.when(F.isnull(measure), None).when(
        F.exists("runs", is_within_run), STUCK
    )
    return (
        reason.when(F.col("drifts"), DRIFTING) if measure == "temperature_c" else reason
    )
