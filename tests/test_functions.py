"""Edge-case tests for rounding, calendar, weather classification and text formatting functions."""

import datetime as dt
import math
import random
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.functions import exact, text, weather
from skyledger.functions.calendar import Period, season
from skyledger.reports.activities import ACTIVITIES, VERDICT_LIMITS, VERDICTS
from skyledger.schemas import DOUBLE, INT, build_schema
from skyledger.sources.literals import create_literal_df
from tests.support import timestamp_at, day, make_reading, readings, to_sorted_tuples


def evaluate(spark, expression, column_name, values):
    df = create_literal_df(
        spark, [(value,) for value in values], build_schema(**{column_name: DOUBLE})
    )
    return [row[0] for row in df.select(expression).collect()]


def test_mean_rounding_matches_decimal(spark):
    rng = random.Random(3)
    groups = [
        [rng.randint(-5000, 5500) / 100 for _ in range(rng.choice([2, 4, 24]))]
        for _ in range(2000)
    ]
    rows = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    means_df = (
        create_literal_df(spark, rows, build_schema(number=INT, value=DOUBLE))
        .repartition(7)
        .groupBy("number")
        .agg(
            exact.divide_half_even(
                exact.fixed_point_sum("value"), F.count("value"), places=2
            ),
            exact.rounded_mean("value", 2),
        )
    )

    def decimal_mean(group, rounding):
        return float(
            (sum(Decimal(repr(value)) for value in group) / len(group)).quantize(
                Decimal("0.01"), rounding
            )
        )

    expected = [
        (i, decimal_mean(group, ROUND_HALF_EVEN), decimal_mean(group, ROUND_HALF_UP))
        for i, group in enumerate(groups)
    ]
    assert sum(half_even != half_up for _, half_even, half_up in expected) > 100
    assert to_sorted_tuples(means_df) == to_sorted_tuples(expected)


def test_divide_half_even_avoids_negative_zero_and_returns_null_for_zero_divisor(spark):
    [zero] = evaluate(
        spark,
        exact.divide_half_even(exact.to_fixed_point("value"), places=2),
        "value",
        [-0.001],
    )
    assert math.copysign(1, zero) == 1
    assert evaluate(
        spark,
        exact.divide_half_even(exact.to_fixed_point("value"), 0, places=2),
        "value",
        [1.0],
    ) == [None]


@pytest.mark.parametrize("measure", weather.MEASURES)
def test_valid_ranges_are_inclusive(spark, measure):
    low, high = weather.VALID_RANGES[measure]
    values = [low, high, low - 0.1, high + 0.1, math.nan, math.inf, None]
    assert (
        evaluate(spark, weather.checked(measure), measure, values)
        == [low, high] + [None] * 5
    )


def test_wind_categories(spark):
    speeds = [0.9, 1, 19.9, 20, 39.9, 40, 59.9, 60, None]
    expected = [
        "Calm",
        "Light",
        "Light",
        "Moderate",
        "Moderate",
        "Strong",
        "Strong",
        "Storm",
        None,
    ]
    assert (
        evaluate(spark, weather.wind_category(), "wind_speed_kmh", speeds) == expected
    )


def test_extreme_thresholds_are_exclusive(spark):
    thresholds = [
        ("temperature_c", 35),
        ("temperature_c", -15),
        ("precipitation_mm", 20),
        ("wind_speed_kmh", 80),
    ]
    rows = [
        make_reading(0, timestamp_at(1, 0), **{name: value * factor})
        for name, value in thresholds
        for factor in (1, 1.01)
    ]
    assert [
        row[0] for row in readings(spark, rows).select(weather.is_extreme()).collect()
    ] == [False, True] * 4


def test_seasons(spark):
    expected = (
        ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + ["Autumn"] * 3 + ["Winter"]
    )
    assert evaluate(spark, season(F.col("month")), "month", range(1, 13)) == expected


def test_verdicts(spark):
    verdict_col = weather.bucketize(F.col("score"), VERDICT_LIMITS, VERDICTS)
    verdicts = evaluate(spark, verdict_col, "score", [39, 40, 59, 60, 79, 80])
    assert verdicts == [
        "Nu recomandam",
        "Acceptabil",
        "Acceptabil",
        "Bun",
        "Bun",
        "Excelent",
    ]
    assert {sum(rule.points for rule in rules) for rules in ACTIVITIES.values()} == {
        100
    }


def test_text_formatting(spark):
    value_col = F.col("value")
    quantities = evaluate(
        spark,
        text.format_quantity(value_col, " °C"),
        "value",
        [1.25, -0.04, -21.0, None],
    )
    assert quantities == ["1.3 °C", "0.0 °C", "-21.0 °C", "—"]
    changes = evaluate(
        spark, text.format_change(value_col, " °C"), "value", [0.1, 0.09, -3.95, None]
    )
    assert changes == ["+0.1 °C", None, "-4.0 °C", None]


def test_periods():
    week = Period.ending(day(7), days=7)
    assert week == Period(day(1), day(7))
    assert week.previous() == Period(dt.date(2024, 3, 25), dt.date(2024, 3, 31))
    assert week.split(3) == [
        Period(day(1), day(3)),
        Period(day(4), day(6)),
        Period(day(7), day(7)),
    ]
    with pytest.raises(ValueError, match="after it ends"):
        Period(day(2), day(1))
