"""Detection of faults that range validation misses: stuck sensors and stations that have stopped reporting."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import date_of
from skyledger.functions.weather import MEASURES
from skyledger.operators.blocks import BLOCK_KEY, repartition_by_block
from skyledger.sources.scratch import materialize

# Values that can legitimately stay constant for hours: no rain, no wind, saturated air, and a clear or overcast sky.
IDLE_VALUES = {
    "precipitation_mm": (0,),
    "wind_speed_kmh": (0,),
    "humidity_pct": (100,),
    "cloud_cover_pct": (0, 100),
}


def find_stuck_runs(
    hours: DataFrame, min_hours: int = 6, max_gap_hours: int = 2
) -> DataFrame:
    """Find runs of at least ``min_hours`` in which a city's measure is constant, excluding ``IDLE_VALUES``.

    A missing or null value does not end a run if the next value follows within ``max_gap_hours``. Runs are
    detected per block, and only those that are long enough or at a block boundary are merged across blocks.
    ``hours`` is scanned twice, so it should be read from storage.
    """
    meets_min_duration = F.col("end_ts") >= F.col("start_ts") + _hours(min_hours)
    segments = _find_runs_within_blocks(
        repartition_by_block(hours.select("city", "ts", *MEASURES)), max_gap_hours
    )
    runs = _merge_adjacent_runs(
        segments.filter(F.col("joins") | F.col("is_last") | meets_min_duration),
        ["city", "measure"],
        max_gap_hours,
    )
    idle_conditions = [
        (F.col("measure") == name) & F.col("value").isin(*values)
        for name, values in IDLE_VALUES.items()
    ]
    return runs.filter(meets_min_duration & ~F.greatest(*idle_conditions)).select(
        "city",
        "measure",
        "start_ts",
        "end_ts",
        (F.col("value") + 0.0).alias("value"),
        "value_count",
    )


def station_freshness(
    hours: DataFrame, stations: DataFrame, as_of: dt.date, max_lag_days: int = 1
) -> DataFrame:
    """Compute how far each station's latest row and latest non-null value lag the newest date across stations.

    Rows dated after ``as_of`` only count towards ``future_rows``, so that one station's clock skew cannot make
    all the others look stale.
    """
    within_cutoff = date_of("ts") <= as_of
    latest = hours.groupBy("city").agg(
        F.max(F.when(within_cutoff, F.col("ts"))).alias("last_ts"),
        F.max(
            F.when(within_cutoff & F.coalesce(*MEASURES).isNotNull(), F.col("ts"))
        ).alias("last_value_ts"),
        F.count_if(~within_cutoff).alias("future_rows"),
    )
    latest = materialize(
        stations.select("city").join(latest, "city", "left").fillna({"future_rows": 0})
    )
    newest_date = F.lit(latest.agg(F.max(date_of("last_ts"))).first()[0]).cast("date")
    lag, value_lag = (
        F.datediff(newest_date, date_of(name)) for name in ("last_ts", "last_value_ts")
    )
    status = (
        F.when(lag.isNull(), "never")
        .when(lag > max_lag_days, "silent")
        .when(value_lag <= max_lag_days, "fresh")
    )
    return latest.select(
        "city",
        "last_ts",
        "last_value_ts",
        newest_date.alias("newest_date"),
        lag.alias("lag_days"),
        value_lag.alias("value_lag_days"),
        "future_rows",
        status.otherwise("no_values").alias("status"),
    )


def _find_runs_within_blocks(blocks: DataFrame, max_gap_hours: int) -> DataFrame:
    """Find the constant-value runs of each measure within each block.

    ``joins`` flags a measure's first run and ``is_last`` its last, as these may extend into adjacent blocks.
    The measures stay in wide format during the sort, and each run is emitted as one row at its last value.
    """
    running_window = (
        Window.partitionBy(*BLOCK_KEY)
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    marker_columns = {}
    boundary_columns = {}
    run_structs = []
    for name in MEASURES:
        value = F.col(name)
        is_start = F.col(f"starts_{name}")
        position = F.col(f"place_{name}")
        within_max_gap = F.col("ts") <= F.max(
            F.when(value.isNotNull(), F.col("ts"))
        ).over(preceding_window) + _hours(max_gap_hours)
        continues_run = within_max_gap & (
            value == F.last(value, ignorenulls=True).over(preceding_window)
        )
        marker_columns[f"starts_{name}"] = F.when(
            value.isNotNull(), ~continues_run.eqNullSafe(True)
        )
        marker_columns[f"place_{name}"] = F.count(value).over(preceding_window)

        boundary_columns[f"since_{name}"] = F.max(F.when(is_start, F.col("ts"))).over(
            running_window
        )
        boundary_columns[f"first_{name}"] = F.max(F.when(is_start, position)).over(
            running_window
        )
        boundary_columns[f"ends_{name}"] = F.expr(
            f"lead(starts_{name}) IGNORE NULLS OVER (PARTITION BY city, block ORDER BY ts)"
        )
        start_position = F.col(f"first_{name}")
        is_end = F.col(f"ends_{name}")
        run_struct = F.struct(
            F.lit(name).alias("measure"),
            F.col(f"since_{name}").alias("start_ts"),
            F.when(~is_end.eqNullSafe(False), value).alias("value"),
            (position - start_position + 1).alias("value_count"),
            (start_position == 0).alias("joins"),
            is_end.isNull().alias("is_last"),
        )
        run_structs.append(run_struct)
    annotated = blocks.withColumns(marker_columns).withColumns(boundary_columns)
    return annotated.select(
        "city", F.col("ts").alias("end_ts"), F.inline(F.array(*run_structs))
    ).filter(F.isnotnull("value"))


def _merge_adjacent_runs(
    segments: DataFrame, keys: list[str], max_gap_hours: int
) -> DataFrame:
    """Merge segments across block boundaries and number the resulting runs.

    A segment flagged ``joins`` extends the previous one if it has the same value and starts within ``max_gap_hours``.
    """
    window = Window.partitionBy(*keys).orderBy("start_ts")
    within_max_gap = F.col("start_ts") <= F.lag("end_ts").over(window) + _hours(
        max_gap_hours
    )
    continues_run = (
        F.col("joins")
        & within_max_gap
        & (F.col("value") == F.lag("value").over(window))
    )
    return (
        segments.withColumn("starts", F.when(continues_run, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.min("value").alias("value"),
            F.sum("value_count").alias("value_count"),
        )
    )


def _hours(count: int) -> Column:
    return F.make_dt_interval(hours=F.lit(count))
