"""Streaming job that incrementally loads raw files into the hourly and daily tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.calendar import date_of
from skyledger.operators.days import DAY_KEY
from skyledger.operators.hours import PAYLOAD_ORDER
from skyledger.operators.joins import join_evenly
from skyledger.operators.payloads import (
    summarize_files,
    explode_payloads,
    extract_readings,
)
from skyledger.operators.temperature_context import Store, days_to_recompute
from skyledger.plans.concurrency import run_concurrently
from skyledger.plans.loading import build_hours, store_days
from skyledger.schemas import PAYLOAD_READINGS, STRING, build_schema
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import batch_scratch
from skyledger.sources.table import BUCKET, Sharding
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.batch_log import BatchLog, ShardedBatchLog, DailyRowCounts
from skyledger.streaming.job import StreamJob


class LoadStream(StreamJob):
    """Incrementally updates the warehouse tables to match a full load of all files processed so far.

    A file affects its own days and the rolling means of the next 23 rows, which may be arbitrarily far away in
    time. Two small row-count indexes, per city-month and per city-day, identify first the months and then the days
    needed, so only those are read back and rewritten.
    """

    def __init__(
        self, folder: Folder, warehouse: Warehouse, sharding: Sharding | None = None
    ):
        super().__init__(folder)
        self._warehouse = warehouse
        sharding = sharding or warehouse.sharding
        self._readings = ShardedBatchLog(
            folder / "readings", PAYLOAD_READINGS, sharding
        )
        self._day_sizes = DailyRowCounts(
            folder / "day_sizes", ("month_no", BUCKET), sharding
        )
        self._month_sizes = DailyRowCounts(folder / "month_sizes", (BUCKET,), sharding)
        self._malformed = BatchLog(
            folder / "malformed_files", build_schema(file_path=STRING)
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that calls :meth:`apply` on each micro-batch of raw files."""
        return stream.writeStream.foreachBatch(self.apply)

    def apply(self, raw_files: DataFrame, batch_id: int) -> None:
        """Append the batch to the log and rebuild the affected days."""
        with batch_scratch(self.folder.spark) as materialize:
            exploded_df = materialize(explode_payloads(raw_files))
            readings_by_day = extract_readings(exploded_df).groupBy(
                "city", date_of("ts").alias("date")
            )
            daily_counts = materialize(readings_by_day.agg(F.count("*").alias("rows")))
            self._log(exploded_df, daily_counts, batch_id)
            days = self._days_to_rebuild(daily_counts, batch_id, materialize)
            readings = self._readings.rows_of(days).select(*PAYLOAD_READINGS.names)
            hourly_df = materialize(
                build_hours(self._warehouse, readings, PAYLOAD_ORDER, store=materialize)
            )
            store_days(
                self._warehouse,
                join_evenly(hourly_df, days.filter("affected"), DAY_KEY, "left_semi"),
            )

    def result(self) -> DataFrame:
        """Return the hourly table."""
        return self._warehouse.hourly.read()

    def malformed_files(self) -> DataFrame:
        """Return the files skipped as malformed, with their ``batch_id``."""
        return self._malformed.read()

    def _log(
        self, exploded_df: DataFrame, daily_counts: DataFrame, batch_id: int
    ) -> None:
        monthly_counts = daily_counts.groupBy(
            "city", F.trunc("date", "month").alias("date")
        ).agg(F.sum("rows").alias("rows"))
        writes = {
            "readings": partial(
                self._readings.append, extract_readings(exploded_df), batch_id
            ),
            "day_sizes": partial(self._day_sizes.add, daily_counts, batch_id),
            "month_sizes": partial(self._month_sizes.add, monthly_counts, batch_id),
            "malformed": partial(
                self._malformed.append,
                summarize_files(exploded_df).filter(~F.col("readable")),
                batch_id,
            ),
        }
        run_concurrently(self.folder.spark, writes)

    def _days_to_rebuild(
        self, daily_counts: DataFrame, batch_id: int, materialize: Store
    ) -> DataFrame:
        def find_dates_to_recompute(totals: DataFrame) -> DataFrame:
            batch_city_totals = totals.join(
                daily_counts.select("city").distinct(), "city", "left_semi"
            )
            return days_to_recompute(
                batch_city_totals.withColumn("touched", F.col("batch_id") == batch_id)
            )

        months = find_dates_to_recompute(self._month_sizes.beside(daily_counts))
        return materialize(find_dates_to_recompute(self._day_sizes.beside(months)))
