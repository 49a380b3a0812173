"""Aggregate hourly rows into the daily fact table. Every step supports partial aggregation before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import calendar, exact
from skyledger.functions.caching import built_once
from skyledger.schemas import DAILY_TABLE

DAY_KEY = ["city", "date"]

# Daily columns mapped to their source hourly measures.
_MEAN_COLUMNS = {
    "avg_temp": "temperature_c",
    "avg_humidity": "humidity_pct",
    "avg_wind_speed": "wind_speed_kmh",
    "avg_cloud_cover": "cloud_cover_pct",
}
_MIN_MAX_COLUMNS = {
    "min_temp": ("temperature_c", F.min),
    "max_temp": ("temperature_c", F.max),
    "max_wind_speed": ("wind_speed_kmh", F.max),
}
_FEELS_LIKE_COLUMNS = ("feels_like_sum", "feels_like_count")
_SUM_COLUMNS = (
    "hours",
    "extreme_hours",
    "total_precipitation",
    *_FEELS_LIKE_COLUMNS,
    *_MEAN_COLUMNS,
    *(f"{name}_count" for name in _MEAN_COLUMNS),
)
_MEASURE_COLUMNS = [name for name in DAILY_TABLE.names if name != "dominant_weather"]


def aggregate_daily_measures(hourly_df: DataFrame) -> DataFrame:
    """Compute means, minima, maxima and totals per city and date, rounded half to even to 2 decimals."""
    totals_df = (
        hourly_df.withColumns(_partial_aggregate_inputs())
        .groupBy(*DAY_KEY)
        .agg(*_merge_partial_aggregates())
    )
    return totals_df.withColumns(_daily_columns()).select(*_MEASURE_COLUMNS)


def daily_summary(hourly_df: DataFrame) -> DataFrame:
    """Return :func:`aggregate_daily_measures` plus the most frequent weather description.

    Ties go to the first description in code point order.
    """
    return build_daily_summary_with_feels_like(hourly_df).select(*DAILY_TABLE.names)


def build_daily_summary_with_feels_like(hourly_df: DataFrame) -> DataFrame:
    """Return :func:`daily_summary` plus the fixed-point sum and the count of feels-like temperatures."""
    per_weather_df = (
        hourly_df.withColumns(_partial_aggregate_inputs())
        .groupBy(*DAY_KEY, "weather_description")
        .agg(*_merge_partial_aggregates())
    )
    dominant_weather = most_frequent("weather_description", "hours").alias(
        "dominant_weather"
    )
    totals_df = per_weather_df.groupBy(*DAY_KEY).agg(
        *_merge_partial_aggregates(), dominant_weather
    )
    return totals_df.withColumns(_daily_columns()).select(
        *DAILY_TABLE.names, *_FEELS_LIKE_COLUMNS
    )


def with_feels_like(daily_df: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Rebuild the output of :func:`build_daily_summary_with_feels_like` from the stored daily and hourly tables.

    A filter on the result prunes partitions in both tables.
    """
    join_keys = [*DAY_KEY, "year", "month"]
    totals_df = hourly_df.groupBy(*join_keys).agg(
        *(
            F.sum(_partial_aggregate_inputs()[name]).alias(name)
            for name in _FEELS_LIKE_COLUMNS
        )
    )
    return daily_df.join(totals_df, join_keys, "left")


def most_frequent(label_col: str, count_col: str) -> Column:
    """Return an aggregate that selects the label with the highest count. Ties go to the smallest label."""
    return F.min_by(
        label_col, F.when(F.col(count_col) > 0, F.struct(-F.col(count_col), label_col))
    )


@built_once
def _partial_aggregate_inputs() -> dict[str, Column]:
    """Return the per-row input expressions for the daily aggregates."""
    return {
        "hours": F.lit(1),
        "extreme_hours": F.col("is_extreme_event").cast("int"),
        "total_precipitation": F.coalesce(
            exact.to_fixed_point("precipitation_mm"), F.lit(0.0)
        ),
        "feels_like_sum": exact.to_fixed_point("feels_like_c"),
        "feels_like_count": F.isnotnull("feels_like_c").cast("int"),
        **{
            name: exact.to_fixed_point(measure)
            for name, measure in _MEAN_COLUMNS.items()
        },
        **{
            f"{name}_count": F.isnotnull(measure).cast("int")
            for name, measure in _MEAN_COLUMNS.items()
        },
        **{name: F.col(measure) for name, (measure, _) in _MIN_MAX_COLUMNS.items()},
    }


@built_once
def _merge_partial_aggregates() -> tuple[Column, ...]:
    """Return aggregates aliased to their input column names, so that the results can be re-aggregated."""
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return *sums, *(
        agg_func(name).alias(name) for name, (_, agg_func) in _MIN_MAX_COLUMNS.items()
    )


@built_once
def _daily_columns() -> dict[str, Column]:
    return {
        "year": F.year("date"),
        "month": F.month("date"),
        "season": calendar.season(F.month("date")),
        "total_precipitation": exact.divide_half_even(
            F.col("total_precipitation"), places=2
        ),
        **{
            name: exact.divide_half_even(F.col(name), F.col(f"{name}_count"), places=2)
            for name in _MEAN_COLUMNS
        },
        **{name: F.bround(name, 2) for name in _MIN_MAX_COLUMNS},
    }
