"""Validate raw files before loading. The checks only report problems and never filter a load's input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import payload, raw_paths
from skyledger.functions.calendar import Period, explode_dates
from skyledger.operators.payloads import parse_files

# Required payload keys, and the minimum number of hourly records per day.
REQUIRED_KEYS = ("latitude", "longitude", "hourly", "hourly_units")
REQUIRED_HOURLY_KEYS = ("time", "temperature_2m", "precipitation", "wind_speed_10m")
MIN_HOURS_PER_DAY = 20

NOT_FOUND = "file not found"
INVALID_JSON = "invalid JSON"


def validate_files(raw_files: DataFrame) -> DataFrame:
    """Return one validation result per payload file: ``errors`` text, ``records`` count and a flag per error type."""
    parsed = F.col("payload")
    json_map = payload.parse_json_map(F.col("body"))
    hourly_json_map = payload.parse_json_map(json_map["hourly"])
    is_readable = parsed.isNotNull()
    has_hourly = F.col("has_hourly")
    record_count = F.col("records")
    missing_field_errors = [
        F.when(
            is_readable & ~_has_json_key(parsed, json_map, key),
            f"missing top-level field: {key}",
        )
        for key in REQUIRED_KEYS
    ] + [
        F.when(
            has_hourly & ~_has_json_key(parsed["hourly"], hourly_json_map, key),
            f"missing hourly field: {key}",
        )
        for key in REQUIRED_HOURLY_KEYS
    ]
    has_too_few_records = has_hourly & (record_count < MIN_HOURS_PER_DAY)
    errors = F.concat_ws(
        "; ",
        F.when(~is_readable, INVALID_JSON),
        "missing",
        F.when(
            has_too_few_records,
            F.format_string(f"too few records: %d < {MIN_HOURS_PER_DAY}", record_count),
        ),
    )
    return (
        parse_files(raw_files)
        .withColumn(
            "has_hourly", is_readable & _has_json_key(parsed, json_map, "hourly")
        )
        .withColumn("records", payload.length(parsed["hourly"]["time"]))
        .withColumn("missing", F.array_compact(F.array(*missing_field_errors)))
        .select(
            "file_path",
            "landed_at",
            "records",
            errors.alias("errors"),
            (~is_readable).alias("invalid_json"),
            (F.array_size("missing") > 0).alias("missing_fields"),
            has_too_few_records.alias("too_few_records"),
        )
        .withColumn("valid", F.col("errors") == "")
    )


def validate_expected_files(raw_files: DataFrame, city_days: DataFrame) -> DataFrame:
    """Return the validation result of the expected file for each ``(city, date)`` row."""
    expected_df = city_days.select(
        "city",
        "date",
        raw_paths.payload_path(F.col("city"), F.col("date")).alias("file_path"),
    )
    return (
        expected_df.join(validate_files(raw_files), "file_path", "left")
        .select("city", "date", "valid", "records", "errors")
        .fillna({"valid": False, "records": 0, "errors": NOT_FOUND})
    )


def gate(validation_df: DataFrame, period: Period) -> DataFrame:
    """Count validation failures by date and error type. A date has ``passed`` if at least one city is valid."""
    errors = F.col("errors")
    counts_df = validation_df.groupBy("date").agg(
        F.count("*").alias("expected"),
        F.count_if("valid").alias("valid_cities"),
        F.count_if(errors == NOT_FOUND).alias("missing_files"),
        F.count_if(errors == INVALID_JSON).alias("invalid_json"),
        F.count_if(~errors.isin("", NOT_FOUND, INVALID_JSON)).alias("incomplete"),
    )
    dates_df = validation_df.sparkSession.range(1).select(
        explode_dates(period).alias("date")
    )
    return (
        dates_df.join(counts_df, "date", "left")
        .fillna(0)
        .withColumn("passed", F.col("valid_cities") > 0)
    )


def valid_cities(validation_df: DataFrame) -> DataFrame:
    """Return the ``(date, city)`` pairs that passed validation."""
    return validation_df.filter("valid").select("date", "city")


def find_invalid_files(raw_files: DataFrame) -> DataFrame:
    """Return the files that a load skips or only partly reads, with their body and first failure reason."""
    hourly = F.col("payload.hourly")
    time_count = F.col("times")
    array_sizes = F.array(
        *(payload.length(hourly[variable]) for variable in payload.VARIABLES)
    )
    mismatched_sizes = F.filter(
        array_sizes, lambda size: (time_count > 0) & (size > 0) & (size != time_count)
    )
    invalid_times = F.filter(
        hourly["time"], lambda time_str: payload.parse_local_time(time_str).isNull()
    )
    reason = (
        F.when(F.col("payload").isNull(), "invalid_json")
        .when(time_count == 0, "no_times")
        .when(F.col("ragged_lists") > 0, "ragged_lists")
        .when(F.col("bad_times") > 0, "bad_times")
    )
    return (
        parse_files(raw_files)
        .withColumn("times", payload.length(hourly["time"]))
        .withColumns(
            {
                "ragged_lists": payload.length(mismatched_sizes),
                "bad_times": payload.length(invalid_times),
            }
        )
        .withColumns({"reason": reason, "usable_rows": time_count - F.col("bad_times")})
        .filter(F.col("reason").isNotNull())
        .select(
            "file_path", "reason", "ragged_lists", "bad_times", "usable_rows", "body"
        )
    )


def _has_json_key(parsed: Column, json_map: Column, key: str) -> Column:
    """Return whether a JSON object has ``key``. The raw JSON is re-parsed only if the parsed value is null."""
    is_in_raw_json = F.coalesce(F.map_contains_key(json_map, key), F.lit(False))
    return F.when(parsed[key].isNotNull(), True).otherwise(is_in_raw_json)
