"""Tests for streaming jobs with late data, duplicates and restarts. The malformed payload is synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skyledger.queries.snapshot import Snapshot
from skyledger.schemas import HOURLY_WITH_CONTEXT, LONG, build_schema
from skyledger.sources.dimensions import read_weather_codes
from skyledger.sources.table import Sharding
from skyledger.sources.warehouse import BY_DATE, BY_MONTH
from skyledger.streaming import batch_log
from skyledger.streaming.alerts import AnomalyAlertStream
from skyledger.streaming.daily import DailySummaryStream
from skyledger.streaming.episodes import EpisodeStream
from skyledger.streaming.inbox import Inbox
from skyledger.streaming.latest import LatestConditionsStream
from skyledger.streaming.loading import LoadStream
from skyledger.streaming.validation import ValidationStream
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    raw_file_path,
    make_payload,
    raw_files,
    make_reading,
    readings,
    corrupt_data_files,
    run_reference_sql,
)


def process_batch(job, inbox, df):
    inbox.deliver(df)
    job.catch_up(inbox.stream())


def process_batch_with_restart(job, inbox, df):
    """Fail the query after the batch is applied but before Spark commits it to the checkpoint, then restart."""
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(job, "apply", apply_then_fail)
        process_batch(job, inbox, df)
    job.catch_up(inbox.stream())


def test_load_is_independent_of_file_arrival_order(spark, awkward_dir, folder):
    snapshot = Snapshot(spark, awkward_dir)
    warehouse = snapshot.empty_warehouse(
        partition_by=BY_MONTH, hourly_schema=HOURLY_WITH_CONTEXT
    )
    inbox = Inbox.of_raw_files(warehouse.root / "inbox")
    in_first_batch = F.hash("file_path") % 5 != 0
    process_batch(
        LoadStream(folder / "stream", warehouse),
        inbox,
        snapshot.raw_files.filter(in_first_batch),
    )
    process_batch_with_restart(
        LoadStream(folder / "stream", warehouse),
        inbox,
        snapshot.raw_files.filter(~in_first_batch),
    )

    assert_same_rows(
        warehouse.hourly.read(), run_reference_sql("stream_etl", awkward_dir)
    )
    assert_same_rows(
        warehouse.daily.read(), run_reference_sql("etl_daily_table", awkward_dir)
    )
    validation_results = run_reference_sql("file_verdicts", awkward_dir)
    expected_malformed = validation_results.filter(
        validation_results["invalid_json"]
    ).select(["file_path"])
    assert_same_rows(
        LoadStream(folder / "stream", warehouse).malformed_files().select("file_path"),
        expected_malformed,
    )


def test_late_file_rewrites_only_affected_days(spark, warehouse, folder):
    job = LoadStream(folder / "stream", warehouse)
    inbox = Inbox.of_raw_files(warehouse.root / "inbox")
    process_batch(
        job,
        inbox,
        raw_files(
            spark,
            {raw_file_path("cluj", day(n)): make_payload(day(n)) for n in (1, 50, 51)},
        ),
    )
    first_ingested_at = job.result().first().ingestion_timestamp
    process_batch(
        job,
        inbox,
        raw_files(spark, {raw_file_path("cluj", day(2)): make_payload(day(2), [34.0])}),
    )

    rewritten_df = job.result().filter(F.col("ingestion_timestamp") > first_ingested_at)
    counts_df = rewritten_df.groupBy("date", "temp_rolling_avg_24h").count()
    assert_same_rows(
        counts_df, [(day(2), 11.0, 1), (day(50), 11.0, 23), (day(50), 10.0, 1)]
    )


def test_validation_counts_and_rejects_files_exactly_once(spark, folder):
    job = ValidationStream(folder)
    inbox = Inbox.of_raw_files(folder / "inbox")
    process_batch(job, inbox, raw_files(spark, {"raw/a.json": make_payload(day(1))}))
    process_batch_with_restart(
        job, inbox, raw_files(spark, {"raw/b.json": "{cut off", "raw/c.json.tmp": ""})
    )
    assert_same_rows(job.result(), [(day(9), 2, 1, 1, 0, 0)])
    assert_same_rows(
        job.rejects().select("file_path", "errors"), [("raw/b.json", "invalid JSON")]
    )


def test_late_duplicate_with_lower_id_replaces_aggregated_reading(spark, folder):
    job = DailySummaryStream(folder, read_weather_codes(spark))
    inbox = Inbox.of_readings(folder / "inbox")
    initial_rows = [
        make_reading(reading_id, ts, temperature_c=40.0)
        for reading_id, ts in (
            (5, timestamp_at(1, 0)),
            (6, timestamp_at(1, 1)),
            (7, timestamp_at(2, 0)),
        )
    ]
    process_batch(job, inbox, readings(spark, initial_rows))
    process_batch_with_restart(
        job,
        inbox,
        readings(
            spark,
            [make_reading(1, timestamp_at(1, 0), temperature_c=10.0), initial_rows[1]],
        ),
    )
    assert_same_rows(
        job.result().select("date", "avg_temp", "extreme_hours"),
        [(day(1), 25.0, 1), (day(2), 40.0, 1)],
    )


def test_late_reading_merges_two_episodes(spark, folder):
    job = EpisodeStream(folder)
    inbox = Inbox.of_readings(folder / "inbox")
    process_batch(
        job,
        inbox,
        readings(
            spark,
            [
                make_reading(hour, timestamp_at(1, hour), wind_speed_kmh=90.0)
                for hour in (20, 22, 26, 29)
            ],
        ),
    )
    assert job.result().count() == 3
    late_rows = [
        make_reading(-hour, timestamp_at(1, hour), wind_speed_kmh=99.0)
        for hour in (22, 24)
    ]
    process_batch_with_restart(job, inbox, readings(spark, late_rows))
    assert_same_rows(
        job.result().select("start_ts", "end_ts", "moments", "max_wind"),
        [
            (timestamp_at(1, 20), timestamp_at(1, 26), 4, 99.0),
            (timestamp_at(1, 29), timestamp_at(1, 29), 1, 90.0),
        ],
    )


def test_latest_conditions_persist_across_restart_and_ignore_older_readings(
    spark, folder
):
    inbox = Inbox.of_readings(folder / "inbox")
    weather_codes_df = read_weather_codes(spark)
    initial_rows = [
        make_reading(reading_id, timestamp_at(2, 0), city)
        for reading_id, city in enumerate(["cluj", "brasov", "constanta"], start=5)
    ]
    late_rows = [
        make_reading(1, timestamp_at(1, 0), "cluj"),
        make_reading(2, timestamp_at(2, 0), "brasov"),
    ]
    for rows in (initial_rows, late_rows):
        process_batch(
            LatestConditionsStream(folder, weather_codes_df),
            inbox,
            readings(spark, rows),
        )
    latest_df = (
        LatestConditionsStream(folder, weather_codes_df)
        .result()
        .select("city", "reading_id")
    )
    assert_same_rows(latest_df, [("cluj", 5), ("brasov", 2), ("constanta", 7)])


def test_restart_preserves_baselines_and_does_not_duplicate_alerts(spark, folder):
    inbox = Inbox.of_readings(folder / "inbox")
    history_df = readings(
        spark, [make_reading(0, timestamp_at(1, 12), temperature_c=6.4)]
    )
    at_threshold = make_reading(1, timestamp_at(5, 12), temperature_c=16.4)
    below_threshold = make_reading(2, timestamp_at(6, 12), temperature_c=16.3)
    process_batch(
        AnomalyAlertStream(folder, history_df, day(2)),
        inbox,
        readings(spark, [at_threshold, below_threshold]),
    )

    job = AnomalyAlertStream(folder, history_df.limit(0), day(30), threshold=1.0)
    inbox.deliver(
        readings(
            spark,
            [at_threshold, make_reading(3, timestamp_at(5, 12), temperature_c=-4.0)],
        )
    )
    query = job.start(inbox.stream(max_bytes_per_batch=1), every="1 second")
    query.processAllAvailable()
    query.stop()
    assert_same_rows(
        job.result().select("reading_id", "anomaly"), [(1, 10.0), (3, -10.4)]
    )


def test_late_reading_merges_episodes_across_month_boundary(spark, folder):
    job = EpisodeStream(folder)
    for batch_id, hours in enumerate([(22, 26, 40), (24,)]):
        job.apply(
            readings(
                spark,
                [
                    make_reading(hour, timestamp_at(30, hour), wind_speed_kmh=90.0)
                    for hour in hours
                ],
            ),
            batch_id,
        )
    assert_same_rows(
        job.result().select("start_ts", "end_ts"),
        [
            (timestamp_at(30, 22), timestamp_at(30, 26)),
            (timestamp_at(30, 40), timestamp_at(30, 40)),
        ],
    )


@pytest.mark.parametrize("kind", ["daily", "episodes", "load"])
def test_single_city_batch_does_not_read_other_buckets_or_months(
    spark, warehouse, folder, kind
):
    sharding = Sharding(buckets=64)
    job = {
        "daily": lambda: DailySummaryStream(folder, warehouse.weather_codes, sharding),
        "episodes": lambda: EpisodeStream(folder, sharding),
        "load": lambda: LoadStream(
            folder, replace(warehouse, partition_by=BY_DATE, buckets=64)
        ),
    }[kind]()

    def make_batch(city_days):
        if kind == "load":
            return raw_files(
                spark,
                {
                    raw_file_path(city, day(n)): make_payload(day(n))
                    for city, n in city_days
                },
            )
        return readings(
            spark,
            [
                make_reading(n, timestamp_at(n, 0), city, wind_speed_kmh=90.0)
                for city, n in city_days
            ],
        )

    job.apply(make_batch([("brasov", 100), ("brasov", 101), ("cluj", 1)]), 0)
    target_bucket = spark.sql("SELECT pmod(hash('cluj'), 64)").first()[0]
    initial_partitions = {file.parent for file in Path(folder.path).rglob("part-*")}
    job.apply(make_batch([("cluj", 100)]), 1)
    target_index_partitions = Path(folder.path).glob(
        f"*_sizes/**/bucket={target_bucket}"
    )
    for partition in initial_partitions.difference(target_index_partitions):
        corrupt_data_files(partition)
    job.apply(make_batch([("cluj", 101)]), 2)


def test_batch_log_limits_partition_count_and_overwrites_replayed_batch(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(batch_log, "SLOTS", 2)
    log = batch_log.BatchLog(folder, build_schema(id=LONG))
    for batch_id in (0, 1, 2, 3, 3):
        log.append(spark.range(2), batch_id)
    assert_same_rows(
        log.read(), [(row_id, batch_id) for row_id in range(2) for batch_id in range(4)]
    )
    assert len(list(Path(folder.path).rglob("part-*"))) == 2
