"""Tests for the rolling mean across week boundaries, gaps and heavily duplicated timestamps, and its incremental repair."""

import random
from fractions import Fraction

import pytest

from skyledger.operators import joins
from skyledger.operators.hours import HISTORY_ORDER
from skyledger.plans.rolling_repair import RollingMeanStore
from skyledger.queries import facts
from skyledger.sources.table import Sharding
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_reading,
    readings,
    run_reference_sql,
    write_snapshot,
)


def history(seed, days):
    """Generate ``(ts, id, temperature)`` rows with sparse days, complete days and heavily duplicated hours."""
    rng = random.Random(seed)
    timestamps = [
        timestamp_at(day_number, hour)
        for day_number in days
        for hour in rng.sample(range(24), rng.choice([1, 1, 1, 3, 24]))
        for _ in range(rng.choice([1] * 25 + [2, 23, 24, 25, 60]))
    ]
    rng.shuffle(timestamps)
    temperatures = [None] * 40 + [tenths / 10 for tenths in range(-100, 300)]
    return [
        (ts, reading_id, rng.choice(temperatures))
        for reading_id, ts in enumerate(timestamps)
    ]


def make_temperature_df(spark, rows):
    return readings(
        spark,
        [
            make_reading(reading_id, ts, temperature_c=value)
            for ts, reading_id, value in rows
        ],
    )


def reference_rolling_means(rows):
    sorted_rows, means = sorted(rows), {}
    for index, (ts, _, _) in enumerate(sorted_rows):
        window = [
            Fraction(str(row[2]))
            for row in sorted_rows[max(index - 23, 0) : index + 1]
            if row[2] is not None
        ]
        means.setdefault(
            ts, float(round(sum(window) / len(window), 2)) if window else None
        )
    return means


@pytest.mark.parametrize("query", [facts.temp_rolling_avg, facts.temp_day_anomaly])
def test_splitting_skewed_weeks_by_minute_preserves_results(
    spark, awkward_dir, configure, monkeypatch, query
):
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 50)
    configure("spark.sql.shuffle.partitions", "16")
    assert_same_rows(
        query(spark, awkward_dir), run_reference_sql(query.__name__, awkward_dir)
    )


def test_skewed_day_between_normal_days_matches_reference_sql(spark, tmp_path):
    rng = random.Random(4)
    timestamps = [
        timestamp_at(1, rng.uniform(0, 24)) for _ in range(joins.HOT_GROUP_ROWS)
    ]
    timestamps += [timestamp_at(-10, hour) for hour in range(24 * 21)] + timestamps[
        :500
    ]
    rows = [
        make_reading(reading_id, ts, temperature_c=rng.randint(-510, 560) / 10)
        for reading_id, ts in enumerate(timestamps)
    ]
    data_dir = write_snapshot(tmp_path, readings=rows)
    for query in (facts.temp_rolling_avg, facts.temp_day_anomaly, facts.daily_summary):
        assert_same_rows(
            query(spark, data_dir), run_reference_sql(query.__name__, data_dir)
        )


def test_repair_matches_full_rebuild_and_is_idempotent(spark, folder):
    existing_rows = history(2, range(0, 200, 4))
    late_rows = history(3, [-3, 8, 9, 61, 120, 300])
    replaced_dates = {ts.date() for ts, _, _ in late_rows}
    means_before = reference_rolling_means(existing_rows)
    means_after = reference_rolling_means(
        [row for row in existing_rows if row[0].date() not in replaced_dates]
        + late_rows
    )
    expected_changes = [
        ("cluj", ts, mean, means_after[ts])
        for ts, mean in means_before.items()
        if ts.date() not in replaced_dates and mean != means_after[ts]
    ]
    store = RollingMeanStore(folder, Sharding(buckets=2))
    store.build(make_temperature_df(spark, existing_rows), HISTORY_ORDER)

    assert expected_changes
    assert_same_rows(
        store.repair(make_temperature_df(spark, late_rows), HISTORY_ORDER),
        expected_changes,
    )
    assert store.repair(make_temperature_df(spark, late_rows), HISTORY_ORDER).isEmpty()
    assert_same_rows(
        store.read().select("ts", "temp_rolling_avg_24h"), means_after.items()
    )
