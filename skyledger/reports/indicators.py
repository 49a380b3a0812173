"""Overview indicators, defined once from additive terms so they can be aggregated over any set of days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import exact

NO_WEATHER_LABEL = "-"

# Daily source column for each mean indicator, keyed by the prefix of its sum and count terms.
_DAILY_MEAN_COLUMNS = {
    "temp": "avg_temp",
    "wind": "avg_wind_speed",
    "humidity": "avg_humidity",
}

ADDITIVE_TERMS = (
    "days",
    "extreme_count",
    "precip_sum",
    *(
        f"{prefix}_{suffix}"
        for prefix in (*_DAILY_MEAN_COLUMNS, "feels_like")
        for suffix in ("sum", "count")
    ),
)


def terms(days: DataFrame) -> DataFrame:
    """Return each day's dominant weather and :data:`ADDITIVE_TERMS`. ``days`` must include the feels-like totals."""
    return days.select(
        "city",
        "date",
        "dominant_weather",
        F.lit(1).alias("days"),
        (F.col("extreme_hours") > 0).cast("int").alias("extreme_count"),
        exact.to_wide_decimal(exact.to_fixed_point("total_precipitation")).alias(
            "precip_sum"
        ),
        exact.to_wide_decimal(F.col("feels_like_sum")).alias("feels_like_sum"),
        "feels_like_count",
        *(
            exact.to_wide_decimal(exact.to_fixed_point(column)).alias(f"{prefix}_sum")
            for prefix, column in _DAILY_MEAN_COLUMNS.items()
        ),
        *(
            F.isnotnull(column).cast("int").alias(f"{prefix}_count")
            for prefix, column in _DAILY_MEAN_COLUMNS.items()
        ),
    )


def compute_indicators(totals: Column) -> dict[str, Column]:
    """Compute the six numeric indicators from a struct of summed :data:`ADDITIVE_TERMS`; all null for zero days."""

    def mean(prefix: str) -> Column:
        return exact.divide_fixed_point(
            totals[f"{prefix}_sum"], totals[f"{prefix}_count"]
        )

    has_days = totals["days"] > 0
    return {
        "avg_temp": mean("temp"),
        "avg_feels_like": mean("feels_like"),
        "total_precip": F.when(
            has_days, exact.divide_fixed_point(totals["precip_sum"])
        ),
        "avg_wind": mean("wind"),
        "avg_humidity": mean("humidity"),
        "extreme_days": F.when(has_days, totals["extreme_count"]),
    }
