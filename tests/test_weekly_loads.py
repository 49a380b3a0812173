"""Tests for loads, which partition readings by city and week unless a group is skewed."""

import re

from skyledger.operators import joins
from skyledger.operators.hours import HISTORY_ORDER, clean_hours, clean_readings_by_week
from skyledger.schemas import HOURLY_FACT
from tests.support import assert_same_rows, timestamp_at, make_reading, readings


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_skewed_input_is_partially_deduplicated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 10)
    readings_df = readings(
        spark,
        [
            make_reading(reading_id, timestamp_at(1, reading_id % 2))
            for reading_id in range(30)
        ],
    )
    cleaned_df = clean_readings_by_week(readings_df, HISTORY_ORDER)
    assert re.search(
        "WindowGroupLimit.*Partial", plan(cleaned_df).partition("Exchange")[2]
    )
    assert_same_rows(cleaned_df, clean_hours(readings_df))
