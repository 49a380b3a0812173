"""Alerts for temperatures that deviate from the baseline for the city, month and hour."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions import exact
from skyledger.functions.calendar import date_of
from skyledger.operators.hours import nullify_out_of_range
from skyledger.operators.joins import join_evenly
from skyledger.schemas import DOUBLE, INT, LONG, STRING, WALL_CLOCK, build_schema
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import batch_scratch
from skyledger.sources.table import BUCKET, Sharding, Table
from skyledger.streaming.batch_log import ShardedBatchLog
from skyledger.streaming.job import StreamJob

_NORM_KEY = ["city", "month", "hour"]
_NORM_SCHEMA = build_schema(city=STRING, month=INT, hour=INT, norm=DOUBLE)
_ALERT_SCHEMA = build_schema(
    reading_id=LONG,
    city=STRING,
    ts=WALL_CLOCK,
    temperature_c=DOUBLE,
    norm=DOUBLE,
    anomaly=DOUBLE,
)


class AnomalyAlertStream(StreamJob):
    """Compares readings dated ``since`` or later with baselines computed from the cleaned ``hours`` before that date.

    The baselines, ``since`` and the threshold are persisted on the first run and reused on restart. The only other
    state is the alert log: new alerts are deduplicated against their own partition, however late a duplicate arrives.
    """

    def __init__(
        self,
        folder: Folder,
        hours: DataFrame,
        since: dt.date,
        threshold: float = 10.0,
        sharding: Sharding = Sharding(),
    ):
        super().__init__(folder)
        self._norms = Table(
            folder / "norms", _NORM_SCHEMA, ("month", BUCKET), sharding=sharding
        )
        self._alerts = ShardedBatchLog(folder / "alerts", _ALERT_SCHEMA, sharding)
        settings_file = folder / "settings.json"
        if settings_file.read_json() is None:
            history = hours.filter(date_of("ts") < since).withColumns(
                _month_and_hour_columns()
            )
            baselines = history.groupBy(*_NORM_KEY).agg(
                exact.rounded_mean("temperature_c", 2).alias("norm")
            )
            self._norms.overwrite_partitions(baselines.dropna())
        settings = settings_file.settle(
            {"since": since.isoformat(), "threshold": threshold}
        )
        self._since = dt.date.fromisoformat(settings["since"])
        self._threshold = settings["threshold"]

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that calls :meth:`apply` on each micro-batch of readings."""
        return stream.writeStream.foreachBatch(self.apply)

    def apply(self, readings: DataFrame, batch_id: int) -> None:
        """Append the batch's alerts, skipping those already raised by an earlier batch."""
        recent = (
            nullify_out_of_range(readings)
            .filter(date_of("ts") >= self._since)
            .withColumns(_month_and_hour_columns())
        )
        anomalies = (
            join_evenly(recent, self._norms.read_beside(recent), _NORM_KEY, "inner")
            .withColumn("anomaly", exact.difference("temperature_c", "norm"))
            .filter(F.abs("anomaly") >= self._threshold)
        )
        with batch_scratch(self.folder.spark) as materialize:
            alerts = materialize(
                anomalies.select(*_ALERT_SCHEMA.names).dropDuplicates(["reading_id"])
            )
            previous_alerts = self._alerts.beside(alerts).filter(
                F.col("batch_id") < batch_id
            )
            self._alerts.append(
                alerts.join(previous_alerts, "reading_id", "left_anti"), batch_id
            )

    def result(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read().select(*_ALERT_SCHEMA.names)


def _month_and_hour_columns() -> dict[str, Column]:
    return {"month": F.month("ts"), "hour": F.hour("ts")}
