"""Tests for stuck sensor detection, station freshness, screening and hourly resampling on synthetic readings."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.operators import joins
from skyledger.operators.hours import clean_hours
from skyledger.operators.resampling import resample_hourly
from skyledger.plans.screening import ScreeningStore
from skyledger.queries.snapshot import Snapshot
from skyledger.reports.sensors import station_freshness, find_stuck_runs
from skyledger.schemas import READINGS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    make_reading,
    readings,
    run_reference_sql,
    to_sorted_tuples,
    write_snapshot,
)


@pytest.mark.parametrize("crowded_from", [5, joins.HOT_GROUP_ROWS])
def test_stuck_runs_span_short_gaps_and_block_boundaries_but_end_on_value_change(
    spark, monkeypatch, crowded_from
):
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", crowded_from)
    series_by_city = {
        "weeks": {hour: 5.0 for hour in range(0, 500, 2)},
        "holed": {0: 0.0, 1: None, 2: -0.0, 4: 0.0, 5: 9999.0, 6: 0.0},
        "short": {0: 5.0, 2: 5.0, 4: 5.0, 5.9: 5.0},
        "paused": {0: 5.0, 2: 5.0, 4.1: 5.0, 6: 5.0, 8: 5.0},
        "flicker": dict.fromkeys(range(10), 5.0) | {4.5: 5.1},
    }
    rows = [
        make_reading(
            0,
            timestamp_at(3, 20 + hour),
            city,
            temperature_c=value,
            precipitation_mm=0.0,
            cloud_cover_pct=100.0,
        )
        for city, values in series_by_city.items()
        for hour, value in values.items()
    ]
    assert_same_rows(
        find_stuck_runs(clean_hours(readings(spark, rows))).drop("measure"),
        [
            ("weeks", timestamp_at(3, 20), timestamp_at(3, 518), 5.0, 250),
            ("holed", timestamp_at(3, 20), timestamp_at(3, 26), 0.0, 4),
        ],
    )


def test_freshness_ignores_future_rows_and_unlisted_cities(spark, warehouse):
    rows = [
        make_reading(0, timestamp_at(5, 1), "cluj", humidity_pct=50.0),
        make_reading(1, timestamp_at(400, 0), "cluj", humidity_pct=50.0),
        make_reading(2, timestamp_at(3, 23), "brasov", humidity_pct=50.0),
        make_reading(3, timestamp_at(4, 0), "bucharest"),
        make_reading(4, timestamp_at(9, 0), "atlantis"),
    ]
    stations_df = warehouse.cities(["cluj", "brasov", "bucharest", "mute"])
    assert_same_rows(
        station_freshness(readings(spark, rows), stations_df, as_of=day(9)),
        [
            ("cluj", timestamp_at(5, 1), timestamp_at(5, 1), day(5), 0, 0, 1, "fresh"),
            (
                "brasov",
                timestamp_at(3, 23),
                timestamp_at(3, 23),
                day(5),
                2,
                2,
                0,
                "silent",
            ),
            ("bucharest", timestamp_at(4, 0), None, day(5), 1, None, 0, "no_values"),
            ("mute", None, None, day(5), None, None, 0, "never"),
        ],
    )


def test_screening_removes_only_faulty_values(spark, sample_dir, tmp_path):
    snapshot = Snapshot(spark, sample_dir)
    faulty_values = run_reference_sql("faulty_values", sample_dir)
    store = ScreeningStore(snapshot.empty_warehouse())
    store.run(
        readings(
            spark,
            [
                make_reading(hour, timestamp_at(1, hour), temperature_c=1.0)
                for hour in range(9)
            ],
        )
    )
    summary_df = store.run(snapshot.pooled_hours)
    assert set(faulty_values["reason"].to_pylist()) == {"stuck", "drifting"}
    assert_same_rows(
        store.tables().quarantine.read().select(*faulty_values.column_names),
        faulty_values,
    )
    counts = summary_df.groupBy().sum("stuck_values", "drifting_values").first()
    assert list(counts) == [
        faulty_values["reason"].to_pylist().count(reason)
        for reason in ("stuck", "drifting")
    ]

    rows_by_key = {
        (row["city"], row["ts"]): row
        for row in snapshot.pooled_hours.toArrow().to_pylist()
    }
    for city, ts, measure, _, _ in to_sorted_tuples(faulty_values):
        rows_by_key[city, ts][measure] = None
    screened_dir = write_snapshot(
        tmp_path,
        readings=[
            [row[name] for name in READINGS.names] for row in rows_by_key.values()
        ],
        **{
            name: to_sorted_tuples(pq.read_table(Path(sample_dir, f"{name}.parquet")))
            for name in ("stations", "weather_codes")
        },
    )
    assert_same_rows(
        summary_df.drop("stuck_values", "drifting_values"),
        run_reference_sql("daily_summary", screened_dir),
    )
    assert_same_rows(
        store.tables().hourly.read(), run_reference_sql("hourly_enriched", screened_dir)
    )


def test_resampling_interpolates_gaps_up_to_six_hours_across_midnight(spark):
    observed = {21.5: 1.0, 22.5: 1.01, 23: 0.0, 29: 0.3, 36: 5.0}
    rows = [
        make_reading(
            0, timestamp_at(1, hour), temperature_c=value, precipitation_mm=1.0
        )
        for hour, value in observed.items()
    ]
    resampled_df = resample_hourly(readings(spark, rows))
    assert resampled_df.count() == 48
    interpolated = {22: 1.0, 24: 0.05, 25: 0.1, 26: 0.15, 27: 0.2, 28: 0.25}
    assert_same_rows(
        resampled_df.dropna(subset="temperature_c").select(
            "ts", "temperature_c", "precipitation_mm", "estimated"
        ),
        [(timestamp_at(1, hour), observed[hour], 1.0, 0) for hour in (23, 29, 36)]
        + [
            (timestamp_at(1, hour), value, None, 1)
            for hour, value in interpolated.items()
        ],
    )
