"""Streaming sessionization of extreme weather events into episodes, so that one storm raises one alert."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.calendar import date_of, month_index
from skyledger.operators.episodes import (
    EPISODE_SCHEMA,
    EXTREME_EVENT_SCHEMA,
    sessionize_events,
    find_extreme_events,
    episode_gap,
)
from skyledger.schemas import INT, build_schema
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import batch_scratch
from skyledger.sources.table import BUCKET, Sharding, Table
from skyledger.streaming.batch_log import ShardedBatchLog
from skyledger.streaming.job import StreamJob

_CITY_MONTH_KEY = ["city", "month_no"]


class EpisodeStream(StreamJob):
    """Maintains a table of episodes, including those still open.

    A session window requires a watermark and would drop late readings, which must be able to extend or merge
    episodes of any age. Instead, each batch recomputes the affected time range for each city.
    An episode is stored in every month partition it overlaps, so reading the batch's months is enough to find it.
    """

    def __init__(self, folder: Folder, sharding: Sharding = Sharding()):
        super().__init__(folder)
        self._moments = ShardedBatchLog(
            folder / "moments", EXTREME_EVENT_SCHEMA, sharding
        )
        table_schema = build_schema(EPISODE_SCHEMA, month_no=INT)
        self._episodes = Table(
            folder / "episodes", table_schema, ("month_no", BUCKET), sharding=sharding
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that calls :meth:`apply` on each micro-batch of readings."""
        return stream.writeStream.foreachBatch(self.apply)

    def apply(self, readings: DataFrame, batch_id: int) -> None:
        """Append the batch's extreme events to the log and recompute the affected episodes."""
        with batch_scratch(self.folder.spark) as materialize:
            new_events = materialize(find_extreme_events(readings))
            self._moments.append(new_events, batch_id)
            spans = new_events.groupBy("city").agg(
                F.min("ts").alias("since"), F.max("ts").alias("until")
            )
            lookup_months = _explode_months(
                spans, F.col("since") - episode_gap(), F.col("until") + episode_gap()
            )
            expanded_spans = materialize(
                _expand_spans_to_episodes(
                    spans.join(
                        self._episodes.read_beside(lookup_months), "city", "left"
                    )
                )
            )

            days = expanded_spans.withColumn(
                "date", F.explode(F.sequence(date_of("since"), date_of("until")))
            )
            logged_events = self._moments.rows_of(materialize(days))
            recomputed = sessionize_events(
                logged_events.filter(
                    F.col("ts").between(F.col("since"), F.col("until"))
                )
            )
            months = _explode_months(expanded_spans, F.col("since"), F.col("until"))
            existing = self._episodes.read_beside(months).join(months, _CITY_MONTH_KEY)
            unaffected = existing.filter(
                ~F.col("start_ts").between(F.col("since"), F.col("until"))
            ).drop("since", "until")
            updated = _explode_months(
                recomputed, F.col("start_ts"), F.col("end_ts")
            ).unionByName(unaffected)
            self._episodes.replace(updated, _CITY_MONTH_KEY)

    def result(self) -> DataFrame:
        """Return one row per episode."""
        return (
            self._episodes.read()
            .filter(F.col("month_no") == month_index(date_of("start_ts")))
            .drop("month_no")
        )


def _explode_months(df: DataFrame, start: Column, end: Column) -> DataFrame:
    return df.withColumn(
        "month_no",
        F.explode(F.sequence(*(month_index(ts.cast("date")) for ts in (start, end)))),
    )


def _can_extend_episode() -> Column:
    """Return whether new events between ``since`` and ``until`` can extend a stored episode."""
    return (F.col("end_ts") + episode_gap() > F.col("since")) & (
        F.col("start_ts") < F.col("until") + episode_gap()
    )


def _expand_spans_to_episodes(spans_with_episodes: DataFrame) -> DataFrame:
    """Expand each city's time span to cover the stored episodes that it can extend."""
    return spans_with_episodes.groupBy("city").agg(
        F.min(F.least("since", F.when(_can_extend_episode(), F.col("start_ts")))).alias(
            "since"
        ),
        F.max(
            F.greatest("until", F.when(_can_extend_episode(), F.col("end_ts")))
        ).alias("until"),
    )
