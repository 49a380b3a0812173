"""Streaming job that maintains the daily summary from readings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.calendar import date_of
from skyledger.operators.blocks import BLOCK_KEY, repartition_by_block
from skyledger.operators.days import DAY_KEY, daily_summary
from skyledger.operators.hours import (
    clean_hours,
    deduplicate_readings,
    with_derived,
    with_weather_description,
)
from skyledger.schemas import (
    DAILY_TABLE,
    LONG,
    MEASUREMENTS,
    STRING,
    WALL_CLOCK,
    build_schema,
)
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import batch_scratch
from skyledger.sources.table import BUCKET, PERIOD, Sharding, Table
from skyledger.streaming.batch_log import ShardedBatchLog
from skyledger.streaming.job import StreamJob

_CANDIDATES = build_schema(
    build_schema(city=STRING, ts=WALL_CLOCK, reading_id=LONG), MEASUREMENTS
)


class DailySummaryStream(StreamJob):
    """Recomputes the summary of each city-day affected by a batch.

    Running sums would be incorrect: a late reading with a lower id supersedes one that was already counted.
    """

    def __init__(
        self, folder: Folder, weather_codes: DataFrame, sharding: Sharding = Sharding()
    ):
        super().__init__(folder)
        self._weather_codes = weather_codes
        self._candidates = ShardedBatchLog(folder / "readings", _CANDIDATES, sharding)
        self._days = Table(
            folder / "daily_summary", DAILY_TABLE, (PERIOD, BUCKET), sharding=sharding
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that calls :meth:`apply` on each micro-batch of readings."""
        return stream.writeStream.foreachBatch(self.apply)

    def apply(self, readings: DataFrame, batch_id: int) -> None:
        """Append the batch to the log and upsert the summaries of the affected city-days."""
        self._candidates.append(
            deduplicate_readings(repartition_by_block(readings), series=BLOCK_KEY),
            batch_id,
        )
        with batch_scratch(self.folder.spark) as materialize:
            affected_days = materialize(
                readings.select("city", date_of("ts").alias("date")).distinct()
            )
            # The join and deduplication share one shuffle by day, which also lets partial aggregation reduce each day.
            candidates = self._candidates.rows_of(affected_days).repartition(*DAY_KEY)
            hourly_df = with_derived(clean_hours(candidates, series=DAY_KEY))
            self._days.replace(
                daily_summary(with_weather_description(hourly_df, self._weather_codes)),
                DAY_KEY,
            )

    def result(self) -> DataFrame:
        """Return the daily summary table."""
        return self._days.read()
