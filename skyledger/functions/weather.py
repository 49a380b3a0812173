"""Valid ranges, category thresholds and classification expressions for weather measures."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.caching import built_once

# Inclusive physical limits of the seven measures. Out-of-range values are sensor or transmission errors.
VALID_RANGES = {
    "temperature_c": (-50.0, 55.0),
    "feels_like_c": (-60.0, 65.0),
    "precipitation_mm": (0.0, 500.0),
    "wind_speed_kmh": (0.0, 300.0),
    "humidity_pct": (0.0, 100.0),
    "pressure_hpa": (870.0, 1084.0),
    "cloud_cover_pct": (0.0, 100.0),
}
MEASURES = tuple(VALID_RANGES)

# Wind categories in order of intensity, and the speeds in km/h at which the next category starts.
WIND_CATEGORIES = ("Calm", "Light", "Moderate", "Strong", "Storm")
WIND_THRESHOLDS = (1, 20, 40, 60)

# Thresholds for an extreme hourly reading: heat and frost in °C, precipitation in mm, wind in km/h.
EXTREME_HEAT = 35
EXTREME_FROST = -15
EXTREME_PRECIPITATION = 20
EXTREME_WIND = 80

# Fallback description and category for a missing or unrecognised weather code.
UNKNOWN_WEATHER = "Unknown"


@built_once
def checked(measure: str) -> Column:
    """Return the measure, or null if out of range. NaN also becomes null, as Spark orders it above all numbers."""
    value = F.col(measure)
    return F.when(value.between(*VALID_RANGES[measure]), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. The service uses both to represent missing values."""
    return F.nanvl(value, F.lit(None).cast("double"))


def bucketize(
    value: Column, thresholds: Sequence[float], labels: Sequence[str] | None = None
) -> Column:
    """Return the label of the first threshold that ``value`` is below, or else the last label. Null stays null.

    Without ``labels``, buckets are numbered from 1.
    """
    bucket_labels = labels or range(1, len(thresholds) + 2)
    result = F.when(value >= thresholds[-1], bucket_labels[-1])
    for threshold, label in zip(thresholds, bucket_labels):
        result = result.when(value < threshold, label)
    return result


def wind_category() -> Column:
    """Return the wind category of a range-checked ``wind_speed_kmh``."""
    return bucketize(F.col("wind_speed_kmh"), WIND_THRESHOLDS, WIND_CATEGORIES)


def is_extreme() -> Column:
    """Check whether a range-checked reading is extreme. Null values do not count as extreme."""
    exceeds_threshold = (
        ~F.col("temperature_c").between(EXTREME_FROST, EXTREME_HEAT)
        | (F.col("precipitation_mm") > EXTREME_PRECIPITATION)
        | (F.col("wind_speed_kmh") > EXTREME_WIND)
    )
    return F.coalesce(exceeds_threshold, F.lit(False))
