"""Tests for reports on small inputs with hand-computed expected values."""

import datetime as dt
import random
from decimal import Decimal

from skyledger.functions import exact
from skyledger.queries import dashboard
from skyledger.reports import activities, calendar, climate, extremes, runs
from skyledger.schemas import (
    DAILY_TABLE,
    DATE,
    DOUBLE,
    FETCH_RESPONSES,
    JOB_RUNS,
    STRING,
    build_schema,
)
from skyledger.sources.literals import create_literal_df
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    make_reading,
    readings,
    write_snapshot,
)


def days(spark, columns, rows):
    """Build a single-city daily DataFrame from rows of a day number followed by values for ``columns``."""
    records = (
        {"city": "cluj", "date": day(day_number), **dict(zip(columns.split(), values))}
        for day_number, *values in rows
    )
    return create_literal_df(
        spark,
        [[record.get(name) for name in DAILY_TABLE.names] for record in records],
        DAILY_TABLE,
    )


def test_activity_scores_at_threshold_boundaries(spark):
    # Map each input row to its expected scores for running, cycling, hiking, picnic, photography and staying at home.
    cases = {
        (1, 18.0, 0.0, 19.99, 84.99, 69.99, 0): (100, 100, 100, 100, 100, 0),
        (2, 22.0, 1.0, 20.0, 85.0, 70.0, 0): (100, 60, 100, 40, 100, 0),
        (3, 25.0, 2.0, 25.0, 50.0, 80.0, 0): (30, 50, 100, 40, 100, 0),
        (4, 5.0, 3.0, 30.0, 50.0, 20.0, 1): (40, 10, 90, 10, 70, 40),
        (5, -5.0, 5.0, 40.0, 90.0, 19.99, 0): (10, 0, 10, 10, 40, 0),
        (6, 32.0, 10.0, 50.0, 90.0, 80.01, 0): (10, 0, 10, 0, 0, 0),
        (7, 32.01, 10.01, 50.01, 90.0, 100.0, 3): (0, 0, 0, 0, 0, 100),
        (8, None, 0.0, None, None, None, 0): (40, 30, 40, 30, 30, 0),
    }
    columns = "avg_temp total_precipitation max_wind_speed avg_humidity avg_cloud_cover extreme_hours"
    activity_names = (
        "running",
        "cycling",
        "hiking",
        "picnic",
        "photography",
        "stay_home",
    )
    assert_same_rows(
        activities.scores(days(spark, columns, cases)).select(
            "date", "activity", "score"
        ),
        [
            (day(values[0]), *activity_score)
            for values, scores in cases.items()
            for activity_score in zip(activity_names, scores)
        ],
    )


def test_month_kpis_break_ties_by_earliest_date(spark):
    rows = [
        (1, 20.0, 1.0, 0.1, None, 50.0, 0),
        (2, 25.0, 1.0, 0.2, None, None, 2),
        (3, 25.0, None, 0.2, None, 61.0, 1),
    ]
    columns = "max_temp min_temp total_precipitation max_wind_speed avg_humidity extreme_hours"
    assert_same_rows(
        calendar.month_kpis(days(spark, columns, rows)).drop("city", "year", "month"),
        [(25.0, day(2), 1.0, day(1), 0.2, day(2), None, None, 0.5, 55.5, 2, 3)],
    )


def test_month_grid_for_december_starting_on_sunday(spark):
    grid_df = calendar.month_grids(days(spark, "avg_temp", [(245, -5.0), (246, None)]))
    cells = {cell.date.day: cell[2:6] + (cell.temp_band,) for cell in grid_df.collect()}
    assert day(245) == dt.date(2024, 12, 1) and len(cells) == 31
    assert [cells[1], cells[2], cells[30]] == [
        (1, 7, 48, True, 2),
        (2, 1, 49, True, None),
        (6, 1, 1, False, None),
    ]


def test_record_days_must_strictly_exceed_previous_record(spark):
    record_days_df = extremes.record_days(
        days(spark, "max_temp", enumerate([None, 10.0, 10.0, None, 11.0, 9.0], start=1))
    )
    assert_same_rows(record_days_df, [("cluj", "hot", day(5), 11.0, 10.0, day(2))])


def test_anomaly_spells_require_three_consecutive_days_with_same_sign(spark):
    anomalies = {
        1: 3.0,
        2: 4.5,
        3: 4.5,
        4: -3.0,
        5: -7.0,
        7: -3.0,
        8: -3.1,
        9: -3.0,
        10: -2.9,
    }
    rows = [
        ("cluj", day(day_number), anomaly) for day_number, anomaly in anomalies.items()
    ]
    assert_same_rows(
        climate.anomaly_spells(
            create_literal_df(
                spark, rows, build_schema(city=STRING, date=DATE, anomaly=DOUBLE)
            )
        ),
        [
            ("cluj", day(1), day(3), "warm", 3, 4.5, day(2)),
            ("cluj", day(7), day(9), "cold", 3, -3.1, day(8)),
        ],
    )


def test_step_reliability_excludes_skipped_steps(spark):
    outcomes = [
        ("SKIPPED", 0, 0.0, None),
        ("SUCCEEDED", 2, 1.0, None),
        ("FAILED", 3, 4.0, "OSError: no route"),
    ]
    rows = [
        (run_id, day(1), [], timestamp_at(2, 0), None, [("Ingest", *outcome)])
        for run_id, outcome in enumerate(outcomes)
    ]
    assert_same_rows(
        runs.step_reliability(create_literal_df(spark, rows, JOB_RUNS)),
        [("Ingest", 2, 1, 2, 2.5, "OSError")],
    )


def test_selection_reports_with_500_weather_codes(spark, tmp_path):
    values = [
        ("a", 1, 2.0, 7),
        ("a", 3, 10.0, 499),
        ("a", 9, 36.0, 300),
        ("b", 9, 20.0, 499),
        ("c", 9, 50.0, 300),
    ]
    data_dir = write_snapshot(
        tmp_path,
        readings=[
            make_reading(
                reading_id,
                timestamp_at(day_number, 12),
                city,
                temperature_c=temp,
                precipitation_mm=1.5,
                weather_code=code,
            )
            for reading_id, (city, day_number, temp, code) in enumerate(values)
        ],
        weather_codes=[(code, f"weather {code}", "Clear") for code in range(500)],
        selections=[
            (1, ["a", "b", "a"], "last_7", None, None, "All"),
            (2, ["a"], "custom", day(9), day(1), "All"),
        ],
    )
    assert_same_rows(
        dashboard.period_presets(spark, data_dir),
        [(1, day(3), day(9), 3, 2), (2, day(9), day(1), 0, 0)],
    )
    assert_same_rows(
        dashboard.selection_kpis(spark, data_dir),
        [
            (1, 22.0, None, 4.5, None, None, 1, "weather 499", 20.0, 3.0, 1),
            (2, *[None] * 6, "-", *[None] * 3),
        ],
    )
    hottest_df = (
        dashboard.selection_top_days(spark, data_dir)
        .filter("kind = 'hot'")
        .select("position", "city", "value")
    )
    assert_same_rows(hottest_df, [(1, "a", 36.0), (2, "b", 20.0), (3, "a", 10.0)])


def test_large_decimal_sum_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(5)
    scaled_values = [rng.randrange(870 * 10**9, 1084 * 10**9) for _ in range(100_000)]
    pressures_df = create_literal_df(
        spark, [(value / 10**9,) for value in scaled_values], build_schema(value=DOUBLE)
    )
    totals = {
        pressures_df.repartition(num_partitions)
        .agg(exact.decimal_sum("value"))
        .first()[0]
        for num_partitions in (1, 7)
    }
    assert totals == {Decimal(sum(scaled_values))} and sum(scaled_values) > 2**53
