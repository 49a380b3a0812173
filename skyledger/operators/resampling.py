"""Resample irregular readings to an hourly grid, filling short gaps by linear interpolation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import date_of
from skyledger.functions.weather import MEASURES

# Precipitation is an accumulated amount rather than a state, so it cannot be inferred from neighbouring values.
INTERPOLATED_MEASURES = tuple(name for name in MEASURES if name != "precipitation_mm")

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR
_MICROS_PER_WEEK = 7 * _MICROS_PER_DAY


def resample_hourly(hourly_df: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return 24 rows for each city and date with any reading. ``estimated`` counts each row's interpolated values.

    A measure that is missing on the hour is linearly interpolated between its previous and next non-null values,
    if those are at most ``max_gap_hours`` apart, and rounded half to even to 2 decimals. The input, which must be
    unique per city and timestamp, is shuffled once into weekly partitions padded by ``max_gap_hours`` on each side.
    """
    epoch_hour = F.unix_date(date_of("ts")).cast("long") * 24 + F.hour("ts")
    micros_past_hour = (
        F.minute("ts") * 60 + F.extract(F.lit("second"), "ts")
    ) * 1_000_000
    micros_df = hourly_df.select(
        "city",
        (epoch_hour * _MICROS_PER_HOUR + micros_past_hour.cast("long")).alias("micros"),
        *MEASURES,
    )
    micros = F.col("micros")
    max_gap_micros = max_gap_hours * _MICROS_PER_HOUR
    first_week, last_week = (
        _start(micros + offset, _MICROS_PER_WEEK)
        for offset in (-max_gap_micros, max_gap_micros)
    )
    padded_df = micros_df.withColumn(
        "week", F.explode(F.sequence(first_week, last_week, F.lit(_MICROS_PER_WEEK)))
    )

    week_window = Window.partitionBy("city", "week").orderBy("micros")
    adjacent_times = {
        "previous": F.lag(micros).over(week_window),
        "next": F.lead(micros).over(week_window),
    }
    grid_df = padded_df.withColumns(adjacent_times).withColumn(
        "time", F.explode(_timestamps_to_fill())
    )
    observed_cols = (
        F.when(F.col("time") == micros, F.col(name)).alias(name) for name in MEASURES
    )
    grid_df = grid_df.select(
        "city", "week", F.col("time").alias("micros"), *observed_cols
    )

    point_exprs = {
        name: f"if({name} IS NULL, NULL, named_struct('micros', micros, 'value', {name}))"
        for name in INTERPOLATED_MEASURES
    }
    next_point_template = (
        "lead({}) IGNORE NULLS OVER (PARTITION BY city, week ORDER BY micros)"
    )
    running_window = week_window.rowsBetween(Window.unboundedPreceding, 0)
    bounds_df = grid_df.withColumns(
        {
            f"before_{name}": F.last(F.expr(point), ignorenulls=True).over(
                running_window
            )
            for name, point in point_exprs.items()
        }
        | {
            f"after_{name}": F.expr(next_point_template.format(point))
            for name, point in point_exprs.items()
        }
    )
    estimates = {
        f"estimate_{name}": F.when(
            F.isnull(name), _interpolate_linear(name, micros, max_gap_hours)
        )
        for name in INTERPOLATED_MEASURES
    }
    is_output_row = (micros % _MICROS_PER_HOUR == 0) & (
        _start(micros, _MICROS_PER_WEEK) == F.col("week")
    )
    interpolated_df = bounds_df.filter(is_output_row).withColumns(estimates)
    return interpolated_df.select(
        "city",
        _slot_to_timestamp(F.expr(f"micros DIV {_MICROS_PER_HOUR}")).alias("ts"),
        *(
            (
                F.coalesce(name, f"estimate_{name}").alias(name)
                if name in INTERPOLATED_MEASURES
                else name
            )
            for name in MEASURES
        ),
        sum(F.isnotnull(name).cast("int") for name in estimates).alias("estimated"),
    )


def _slot_to_timestamp(epoch_hour: Column) -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        hours=epoch_hour.cast("int")
    )


def _start(micros: Column, interval_micros: int) -> Column:
    """Truncate ``micros`` to the start of its hour, day or week, as given by ``interval_micros``."""
    return micros - F.pmod(micros, F.lit(interval_micros))


def _timestamps_to_fill() -> Column:
    """Return the row's timestamp plus the missing full hours up to the next reading on the same date.

    For the first row of a date, the missing hours since midnight are also included.
    """
    micros = F.col("micros")
    midnight = _start(micros, _MICROS_PER_DAY)
    next_hour = _start(micros, _MICROS_PER_HOUR) + _MICROS_PER_HOUR
    fill_start = F.when(F.col("previous") >= midnight, next_hour).otherwise(midnight)
    fill_end = F.least("next", midnight + _MICROS_PER_DAY) - 1
    timestamps = F.array_union(
        F.array(micros), F.sequence(fill_start, fill_end, F.lit(_MICROS_PER_HOUR))
    )
    return F.when(fill_start <= fill_end, timestamps).otherwise(F.array(micros))


def _interpolate_linear(measure: str, micros: Column, max_gap_hours: int) -> Column:
    """Interpolate ``measure`` at ``micros``, using decimal arithmetic so that rounding ties are exact."""
    before = F.col(f"before_{measure}")
    after = F.col(f"after_{measure}")

    def duration(start: Column, end: Column) -> Column:
        return (end - start).cast("decimal(12, 0)")

    def weighted_value(point: Column, weight: Column) -> Column:
        return point["value"].cast("decimal(13, 9)") * weight

    weighted_sum = weighted_value(
        before, duration(micros, after["micros"])
    ) + weighted_value(after, duration(before["micros"], micros))
    is_within_max_gap = (
        after["micros"] - before["micros"] <= max_gap_hours * _MICROS_PER_HOUR
    )
    return F.when(
        is_within_max_gap,
        F.bround(weighted_sum / duration(before["micros"], after["micros"]), 2).cast(
            "double"
        ),
    )
