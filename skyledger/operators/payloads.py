"""Flatten raw files into readings, with one typed row per element of a payload's parallel arrays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import payload, raw_paths
from skyledger.functions.weather import MEASURES, nan_to_null
from skyledger.schemas import PAYLOAD_READINGS


def with_payload(df: DataFrame) -> DataFrame:
    """Add ``payload``, the parsed ``body``; null if that is not a JSON object.

    The value comes out of a generator because the optimiser does not push filters through one. Through
    a projection it would, and parse the body once more for each.
    """
    return df.withColumn(
        "payload", F.explode(F.array(payload.parse_payload(F.col("body"))))
    )


def parse_files(raw_files: DataFrame) -> DataFrame:
    """Filter ``raw_files`` to payload files and parse them. Already parsed input is returned unchanged."""
    return (
        raw_files
        if "payload" in raw_files.columns
        else with_payload(raw_files.filter(raw_paths.is_payload_file()))
    )


def explode_hourly_arrays(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per position in the payload's hourly arrays, or one row with a null ``pos`` if there are none.

    ``ts`` is null where the time is missing or invalid. A value is null where it is NaN or its array is
    missing or too short.
    """
    hourly = F.col("payload.hourly")
    arrays = [
        F.coalesce(hourly[variable], F.array()).alias(column)
        for variable, column in {"time": "time", **payload.VARIABLES}.items()
    ]
    element = F.col("element")
    return parsed_df.select(
        *passthrough_cols,
        F.posexplode_outer(F.arrays_zip(*arrays)).alias("pos", "element"),
    ).select(
        *passthrough_cols,
        "pos",
        payload.parse_local_time(element["time"]).alias("ts"),
        *(nan_to_null(element[measure]).alias(measure) for measure in MEASURES),
        element["weather_code"].try_cast("long").alias("weather_code"),
    )


def explode_payloads(raw_files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Apply :func:`explode_hourly_arrays` to raw files, adding the city, coordinates and a ``readable`` flag.

    Every payload file yields at least one row, so files and readings can be counted from a single parse.
    """
    metadata_city = F.col("payload._metadata.city")
    file_cols = {
        "readable": F.col("payload").isNotNull(),
        "city": F.when(metadata_city != "", metadata_city).otherwise(
            raw_paths.extract_city()
        ),
        "latitude": nan_to_null(F.col("payload.latitude")),
        "longitude": nan_to_null(F.col("payload.longitude")),
    }
    return explode_hourly_arrays(
        parse_files(raw_files).withColumns(file_cols),
        "file_path",
        *file_cols,
        *passthrough_cols,
    )


def extract_readings(exploded_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the rows with a valid timestamp. Duplicates and out-of-range values are kept."""
    return exploded_df.filter(F.col("ts").isNotNull()).select(
        *PAYLOAD_READINGS.names, *passthrough_cols
    )


def summarize_files(exploded_df: DataFrame) -> DataFrame:
    """Return one row per source file in ``exploded_df``."""
    return exploded_df.filter(F.coalesce("pos", F.lit(0)) == 0).select(
        "file_path", "city", "readable"
    )


def flatten_payloads(raw_files: DataFrame) -> DataFrame:
    """The readings in ``raw_files``. Files that are not a JSON object are skipped whole."""
    return extract_readings(explode_payloads(raw_files))
