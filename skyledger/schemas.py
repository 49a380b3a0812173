"""Explicit schemas for the input and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
WALL_CLOCK = TimestampNTZType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``, all nullable."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


MEASURED_VALUES = build_schema(
    temperature_c=DOUBLE,
    feels_like_c=DOUBLE,
    precipitation_mm=DOUBLE,
    wind_speed_kmh=DOUBLE,
    humidity_pct=DOUBLE,
    pressure_hpa=DOUBLE,
    cloud_cover_pct=DOUBLE,
)

MEASUREMENTS = build_schema(MEASURED_VALUES, weather_code=LONG)

COORDINATES = build_schema(latitude=DOUBLE, longitude=DOUBLE)

READINGS = build_schema(
    build_schema(reading_id=LONG, city=STRING, ts=WALL_CLOCK, fetched_at=WALL_CLOCK),
    COORDINATES,
    MEASUREMENTS,
)

RECENT_READINGS = READINGS

PAYLOAD_READINGS = build_schema(
    build_schema(file_path=STRING, pos=INT, city=STRING, ts=WALL_CLOCK),
    COORDINATES,
    MEASUREMENTS,
)

RAW_FILES = build_schema(file_path=STRING, landed_at=WALL_CLOCK, body=STRING)

FETCH_RESPONSES = build_schema(
    fetch_id=LONG,
    city=STRING,
    target_date=DATE,
    fetched_at=WALL_CLOCK,
    http_status=INT,
    body=STRING,
)

STATIONS = build_schema(
    city=STRING, lat=DOUBLE, lon=DOUBLE, country=STRING, display=STRING
)

WEATHER_CODES = build_schema(code=LONG, description=STRING, category=STRING)

SELECTIONS = build_schema(
    selection_id=LONG,
    city_list=ArrayType(STRING),
    preset=STRING,
    start_date=DATE,
    end_date=DATE,
    season=STRING,
)

_STEP = build_schema(
    step_name=STRING,
    status=STRING,
    attempts=INT,
    duration_seconds=DOUBLE,
    error_text=STRING,
)

_RUN = build_schema(
    run_id=LONG,
    processing_date=DATE,
    city_list=ArrayType(STRING),
    started_at=WALL_CLOCK,
    finished_at=WALL_CLOCK,
)

JOB_RUNS = build_schema(_RUN, steps=ArrayType(_STEP))

# A run as stored in the warehouse, including per-step output counts and run-level metrics.
RUN_RECORDS = build_schema(
    _RUN,
    steps=ArrayType(build_schema(_STEP, output=MapType(STRING, LONG))),
    status=STRING,
    metrics=MapType(STRING, DOUBLE),
    launch=LONG,
)

# ``subject`` is either "city" or a table name; ``name`` is then the city or the table partition, respectively.
RUN_DETAILS = build_schema(
    run_id=LONG, step_name=STRING, subject=STRING, name=STRING, error=STRING
)

HOURLY_FACT = build_schema(
    build_schema(
        city=STRING,
        ts=WALL_CLOCK,
        date=DATE,
        hour=INT,
        year=INT,
        month=INT,
        day_of_week=STRING,
        season=STRING,
        is_daytime=BOOLEAN,
        country=STRING,
    ),
    COORDINATES,
    MEASUREMENTS,
    weather_description=STRING,
    weather_category=STRING,
    wind_category=STRING,
    is_extreme_event=BOOLEAN,
)

HOURLY_WITH_CONTEXT = build_schema(
    HOURLY_FACT, temp_rolling_avg_24h=DOUBLE, temp_anomaly=DOUBLE
)

HOURLY_TABLE = build_schema(
    HOURLY_WITH_CONTEXT, ingestion_timestamp=TimestampType(), job_version=STRING
)

DAILY_TABLE = build_schema(
    city=STRING,
    date=DATE,
    year=INT,
    month=INT,
    season=STRING,
    avg_temp=DOUBLE,
    min_temp=DOUBLE,
    max_temp=DOUBLE,
    total_precipitation=DOUBLE,
    avg_humidity=DOUBLE,
    avg_wind_speed=DOUBLE,
    max_wind_speed=DOUBLE,
    avg_cloud_cover=DOUBLE,
    extreme_hours=LONG,
    dominant_weather=STRING,
)

QUARANTINED_VALUES = build_schema(
    city=STRING,
    ts=WALL_CLOCK,
    date=DATE,
    year=INT,
    month=INT,
    measure=STRING,
    value=DOUBLE,
    reason=STRING,
)

REGULAR_HOURS = build_schema(
    build_schema(city=STRING, ts=WALL_CLOCK),
    MEASURED_VALUES,
    estimated=INT,
    year=INT,
    month=INT,
)
