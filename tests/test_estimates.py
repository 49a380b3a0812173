"""Tests for sketch-based approximate reports against exact counts."""

from collections import defaultdict

from skyledger.queries import analyses, monitoring
from tests.support import run_duckdb_query, run_reference_sql, to_sorted_tuples


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    groups = defaultdict(list)
    hourly_readings = (
        run_reference_sql("hourly_enriched", data_dir)
        .select(["city", "season", "temperature_c"])
        .drop_null()
    )
    for city, season, temperature in to_sorted_tuples(hourly_readings):
        groups[city, season].append(temperature)
        groups[city, "All"].append(temperature)

    rows = analyses.approx_temperature_percentiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in rows:
        values = groups[row.city, row.season]
        assert row.p05 <= row.p50 <= row.p95
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.01) * row.hours + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.01) * row.hours - 1
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    periods = defaultdict(list)
    for city, ts in to_sorted_tuples(
        run_duckdb_query("SELECT city, ts FROM readings", data_dir)
    ):
        for period in ("all", f"{ts:%Y}", f"{ts:%Y-%m}"):
            periods[period].append((city, ts))

    rows = monitoring.approx_distinct_coverage(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (period, len(city_hours)) for period, city_hours in periods.items()
    )
    for row in rows:
        city_hours = set(periods[row.period])
        for estimate, exact in (
            (row.approx_hours, len(city_hours)),
            (row.approx_cities, len(dict(city_hours))),
        ):
            assert abs(estimate - exact) <= max(0.05 * exact, 2)
