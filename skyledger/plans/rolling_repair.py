"""Incrementally maintained rolling means that handle late-arriving and corrected data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import date_of
from skyledger.operators.blocks import BLOCK_KEY, repartition_by_block
from skyledger.operators.days import DAY_KEY
from skyledger.operators.joins import join_evenly
from skyledger.operators.temperature_context import (
    days_to_recompute,
    reachable_rows,
    with_rolling_means,
)
from skyledger.plans.concurrency import run_concurrently
from skyledger.schemas import DATE, DOUBLE, INT, LONG, STRING, WALL_CLOCK, build_schema
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import materialize
from skyledger.sources.table import BUCKET, Sharding, Table

_MEAN = "temp_rolling_avg_24h"
_INPUT = build_schema(
    city=STRING, date=DATE, ts=WALL_CLOCK, copy_no=INT, temperature_c=DOUBLE
)
_DAY_SIZES = build_schema(city=STRING, date=DATE, rows=LONG)


class RollingMeanStore:
    """Hourly rows with their rolling mean, partitioned by city bucket and date. Each city-day is replaced as a unit.

    Also stores the duplicates included in later windows (``copy_no`` > 0) and an index of row counts per city-day.
    A repair therefore needs only the new readings, and reads only the neighboring dates in the affected buckets.
    """

    def __init__(self, folder: Folder, sharding: Sharding = Sharding()):
        state_schema = build_schema(_INPUT, **{_MEAN: DOUBLE})
        self._hours = Table(
            folder / "hours",
            state_schema,
            (BUCKET, "date"),
            ("city", "ts"),
            sharding=sharding,
        )
        self._day_sizes = Table(
            folder / "day_sizes", _DAY_SIZES, (BUCKET,), DAY_KEY, sharding=sharding
        )

    def read(self) -> DataFrame:
        """Return one row per city and timestamp, excluding duplicates."""
        return (
            self._hours.read()
            .filter(F.col("copy_no") == 0)
            .select("city", "ts", "temperature_c", _MEAN)
        )

    def build(self, readings: DataFrame, order_cols: Sequence[str]) -> None:
        """Compute and store the rolling means for the full history."""
        self._store(
            materialize(_add_rolling_means(_select_window_inputs(readings, order_cols)))
        )

    def repair(self, readings: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        """Upsert ``readings`` by city-day and recompute the subsequent days whose windows overlap them.

        The result is identical to a full rebuild. Returns the hourly rows outside the replaced days whose mean
        changed, with ``old_avg`` and ``new_avg``.
        """
        updates_df = _select_window_inputs(readings, order_cols).withColumn(
            "touched", F.lit(True)
        )
        updated_days_df = _sizes(updates_df).withColumn("touched", F.lit(True))
        existing_days_df = (
            self._day_sizes.read_beside(updates_df)
            .join(updated_days_df, "city", "left_semi")
            .join(updated_days_df, DAY_KEY, "left_anti")
        )
        recompute_days_df = materialize(
            days_to_recompute(
                existing_days_df.withColumn("touched", F.lit(False)).unionByName(
                    updated_days_df
                )
            )
        )

        context_days_df = recompute_days_df.filter(~F.col("touched"))
        context_df = join_evenly(
            self._hours.read_beside(context_days_df),
            context_days_df,
            DAY_KEY,
            "left_semi",
        )
        existing_df = context_df.withColumnRenamed(_MEAN, "old_avg").withColumn(
            "touched", F.lit(False)
        )
        recomputed_df = _add_rolling_means(
            materialize(existing_df).unionByName(updates_df, allowMissingColumns=True)
        )
        repaired_df = join_evenly(
            materialize(recomputed_df),
            recompute_days_df.filter("affected"),
            DAY_KEY,
            "left_semi",
        )
        self._store(repaired_df)

        mean_changed = (
            F.col("is_kept")
            & ~F.col("touched")
            & ~F.col("old_avg").eqNullSafe(F.col(_MEAN))
        )
        return repaired_df.filter(mean_changed).select(
            "city", "ts", "old_avg", F.col(_MEAN).alias("new_avg")
        )

    def _store(self, rows: DataFrame) -> None:
        write_jobs = {
            "hours": partial(self._hours.replace, rows, DAY_KEY),
            "day_sizes": partial(self._day_sizes.replace, _sizes(rows), DAY_KEY),
        }
        run_concurrently(rows.sparkSession, write_jobs)


def _select_window_inputs(readings: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    rows = reachable_rows(
        repartition_by_block(
            readings.select("city", "ts", "temperature_c", *order_cols)
        ),
        order_cols,
        BLOCK_KEY,
    )
    return materialize(rows.withColumn("date", date_of("ts")).select(*_INPUT.names))


def _add_rolling_means(rows: DataFrame) -> DataFrame:
    return with_rolling_means(rows.withColumn("is_kept", F.col("copy_no") == 0))


def _sizes(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DAY_KEY).agg(F.count("*").alias("rows"))
