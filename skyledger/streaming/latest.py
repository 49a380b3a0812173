"""Streaming job that maintains the latest weather conditions for each city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.operators.hours import (
    nullify_out_of_range,
    with_derived,
    with_weather_description,
)
from skyledger.schemas import BOOLEAN, DOUBLE, LONG, STRING, WALL_CLOCK, build_schema
from skyledger.sources.folders import Folder
from skyledger.sources.table import BUCKET, Sharding, Table
from skyledger.streaming.job import StreamJob

_CONDITIONS_SCHEMA = build_schema(
    city=STRING,
    ts=WALL_CLOCK,
    reading_id=LONG,
    temperature_c=DOUBLE,
    precipitation_mm=DOUBLE,
    wind_speed_kmh=DOUBLE,
    weather_description=STRING,
    wind_category=STRING,
    is_extreme_event=BOOLEAN,
)


class LatestConditionsStream(StreamJob):
    """A stateful aggregation that keeps the latest reading per city, breaking ties by the lowest id."""

    def __init__(
        self, folder: Folder, weather_codes: DataFrame, sharding: Sharding = Sharding()
    ):
        super().__init__(folder)
        self._weather_codes = weather_codes
        self._conditions = Table(
            folder / "latest_conditions",
            _CONDITIONS_SCHEMA,
            (BUCKET,),
            sharding=sharding,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the aggregation state and upserts the cities in each micro-batch."""
        reading = F.struct(
            "ts",
            "reading_id",
            "temperature_c",
            "precipitation_mm",
            "wind_speed_kmh",
            "weather_code",
        )
        ordering_key = F.struct("ts", F.bitwise_not("reading_id"))
        latest = stream.groupBy("city").agg(
            F.max_by(reading, ordering_key).alias("reading")
        )
        return (
            latest.select("city", "reading.*")
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def result(self) -> DataFrame:
        """Return the latest conditions, one row per city."""
        return self._conditions.read().drop("bucket")

    def _upsert(self, latest: DataFrame, batch_id: int) -> None:
        enriched = with_weather_description(
            with_derived(nullify_out_of_range(latest)), self._weather_codes
        )
        self._conditions.replace(enriched, by=["city"])
