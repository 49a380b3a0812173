"""Batch computation of dashboard results for all users' saved filter sets (selections).

Joining every selection to every day it covers would multiply the fact rows by the number of users, and
popular cities would skew the join. Each city's days are therefore pre-aggregated, and the joins between the
aggregates and the selections are salted by selection. An aggregate row is replicated only for the salts that
need it, so rarely selected cities incur no salting overhead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import exact
from skyledger.functions.calendar import ALL_SEASONS, month_index, season
from skyledger.operators.days import most_frequent
from skyledger.operators.joins import with_salt
from skyledger.reports import extremes
from skyledger.reports.indicators import (
    NO_WEATHER_LABEL,
    ADDITIVE_TERMS,
    compute_indicators,
    terms,
)
from skyledger.sources.scratch import materialize

# Lookback length in days for the presets that end at the latest date in the data.
PRESET_DAYS = {"last_7": 7, "last_30": 30}


def resolve_periods(selections: DataFrame, facts: DataFrame) -> DataFrame:
    """Add each selection's ``period_start`` and ``period_end``, and the first and last date in ``facts``.

    A custom range is used only if both of its dates are set. A reversed range selects nothing.
    """
    bounds = facts.agg(F.min("date"), F.max("date")).first()
    first_date, last_date = (F.lit(date).cast("date") for date in bounds)
    is_custom = (
        (F.col("preset") == "custom")
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
    )
    start = F.when(is_custom, F.col("start_date"))
    for preset, days in PRESET_DAYS.items():
        start = start.when(
            F.col("preset") == preset,
            F.greatest(first_date, F.date_sub(last_date, days - 1)),
        )
    return selections.withColumns(
        {
            "period_start": start.otherwise(first_date),
            "period_end": F.when(is_custom, F.col("end_date")).otherwise(last_date),
            "first_date": first_date,
            "last_date": last_date,
        }
    )


def day_counts(periods: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the city-days and distinct dates matched by each resolved selection.

    The dates of each city-month are encoded as a bitmap, so a bitwise ``OR`` gives their union across cities.
    ``facts`` needs only ``city`` and ``date``, and may contain duplicates.
    """
    day_bitmaps = facts.groupBy(
        "city", month_index(F.col("date")).alias("month_no")
    ).agg(F.bit_or(_bit_mask(F.dayofmonth("date"))).alias("present"))
    in_season = (F.col("season") == ALL_SEASONS) | (
        F.col("season") == season(F.col("month_no") % 12 + 1)
    )
    selected_months = _explode_months(_clip_city_ranges(periods)).filter(in_season)
    selected_bits = F.col("present").bitwiseAND(
        _bit_mask(F.col("last_day") + 1) - _bit_mask(F.col("first_day"))
    )
    counts = (
        _salted_join(day_bitmaps, selected_months, ["city", "month_no"])
        .groupBy("selection_id", "month_no")
        .agg(
            F.sum(F.bit_count(selected_bits)).alias("city_days"),
            F.bit_or(selected_bits).alias("dates"),
        )
        .groupBy("selection_id")
        .agg(
            F.sum("city_days").alias("city_days"),
            F.sum(F.bit_count("dates")).alias("unique_days"),
        )
    )
    resolved = periods.select("selection_id", "period_start", "period_end")
    return resolved.join(counts, "selection_id", "left").fillna(0)


def kpis(periods: DataFrame, days: DataFrame) -> DataFrame:
    """Compute the overview KPIs for each resolved selection, with three deltas against the previous period.

    Every KPI is derived from sums, and a sum over a period is the difference of two running totals. Regardless
    of period length, a selection therefore needs three rows per city, plus two for each weather type recorded
    in that city. ``days`` must include the feels-like totals.
    """
    day_terms = materialize(terms(days))
    boundaries = _period_boundaries(periods)

    def sum_terms(period: str) -> Column:
        return F.struct(
            *(
                F.expr(f"sum({name} * {period}_sign) AS {name}")
                for name in ADDITIVE_TERMS
            )
        ).alias(period)

    period_totals = (
        _with_running_totals(boundaries, day_terms, ADDITIVE_TERMS)
        .groupBy("selection_id")
        .agg(sum_terms("current"), sum_terms("previous"))
    )
    dominant_weather = (
        _with_running_totals(
            boundaries.filter(F.col("current_sign") != 0),
            day_terms,
            ["days"],
            "dominant_weather",
        )
        .groupBy("selection_id", "dominant_weather")
        .agg(F.sum(F.col("days") * F.col("current_sign")).alias("days"))
        .groupBy("selection_id")
        .agg(most_frequent("dominant_weather", "days").alias("dominant_weather"))
    )
    current = compute_indicators(F.col("current"))
    previous = compute_indicators(F.col("previous"))
    joined = periods.join(period_totals, "selection_id", "left").join(
        dominant_weather, "selection_id", "left"
    )
    return joined.select(
        "selection_id",
        *(value.alias(name) for name, value in current.items()),
        F.coalesce("dominant_weather", F.lit(NO_WEATHER_LABEL)).alias(
            "dominant_weather"
        ),
        (current["avg_temp"] - previous["avg_temp"]).alias("temp_delta"),
        exact.difference(current["total_precip"], previous["total_precip"]).alias(
            "precip_delta"
        ),
        (current["extreme_days"] - previous["extreme_days"]).alias("extreme_delta"),
    )


def top_days(periods: DataFrame, days: DataFrame, limit: int = 10) -> DataFrame:
    """Return the hottest, coldest and rainiest days for each resolved selection.

    The top N across cities is a subset of the per-city top N rows. These are computed once per distinct city
    and date range (presets keep that number small) and then merged per selection.
    """
    range_key = ["city", "start", "end"]
    selected_ranges = _clip_city_ranges(periods)
    distinct_ranges = with_salt(
        selected_ranges.select(*range_key).distinct(), "start", "end"
    )
    days_with_month = days.withColumn("month_no", month_index(F.col("date")))
    candidates = _salted_join(
        days_with_month, _explode_months(distinct_ranges), ["city", "month_no"]
    ).filter(F.col("date").between(F.col("start"), F.col("end")))
    top_per_city = extremes.top_days(
        extremes.unpivot_by_kind(candidates, "start", "end"), limit, range_key
    )
    merged = extremes.top_days(
        _salted_join(top_per_city, selected_ranges, range_key), limit, ["selection_id"]
    )
    return merged.select(
        "selection_id",
        "kind",
        "position",
        "city",
        "date",
        F.round("value", 1).alias("value"),
    )


def _explode_cities(periods: DataFrame) -> DataFrame:
    """Return one salted row per selection and distinct city."""
    cities = F.explode(F.array_distinct(F.array_compact("city_list")))
    return (
        with_salt(periods, "selection_id").withColumn("city", cities).drop("city_list")
    )


def _clip_city_ranges(periods: DataFrame) -> DataFrame:
    """Clip periods to the data's date range as ``start`` and ``end``, drop empty ones and explode by city."""
    clipped_bounds = {
        "start": F.greatest("period_start", "first_date"),
        "end": F.least("period_end", "last_date"),
    }
    return _explode_cities(
        periods.withColumns(clipped_bounds).filter(F.col("start") <= F.col("end"))
    )


def _explode_months(ranges: DataFrame) -> DataFrame:
    """Return one row per month that a range overlaps, with the first and last day covered in that month."""
    first_month = month_index(F.col("start"))
    last_month = month_index(F.col("end"))
    month = F.col("month_no")
    return ranges.withColumn(
        "month_no", F.explode(F.sequence(first_month, last_month))
    ).withColumns(
        {
            "first_day": F.when(month == first_month, F.dayofmonth("start")).otherwise(
                1
            ),
            "last_day": F.when(month == last_month, F.dayofmonth("end")).otherwise(31),
        }
    )


def _period_boundaries(periods: DataFrame) -> DataFrame:
    """Return the three boundary dates per selection and city, with the signs to apply to their running totals."""
    previous_end = F.date_sub("period_start", 1)
    before_previous_start = F.date_sub(
        previous_end, F.datediff("period_end", previous_end)
    )
    boundaries = [
        F.struct(
            F.greatest(F.least(date, "last_date"), F.date_sub("first_date", 1)).alias(
                "date"
            ),
            F.lit(current_sign).alias("current_sign"),
            F.lit(previous_sign).alias("previous_sign"),
        )
        for date, current_sign, previous_sign in (
            (F.col("period_end"), 1, 0),
            (previous_end, -1, 1),
            (before_previous_start, 0, -1),
        )
    ]
    valid_periods = periods.filter(F.col("period_start") <= F.col("period_end"))
    return _explode_cities(valid_periods).select(
        "selection_id", "city", "salt", F.inline(F.array(*boundaries))
    )


def _with_running_totals(
    boundaries: DataFrame, day_terms: DataFrame, sum_columns: Sequence[str], *by: str
) -> DataFrame:
    """Join each boundary to its city's running totals as of that date, once per value of ``by`` in that city."""
    lookup_dates = boundaries.groupBy("city", "date").agg(
        F.collect_set("salt").alias("salts")
    )
    if by:
        lookup_dates = lookup_dates.join(
            day_terms.select("city", *by).distinct(), "city"
        )
    # Window partitions stay small: each date has at most one row of terms and one row of salts.
    running_window = Window.partitionBy("city", *by).orderBy("date")
    running_totals = (
        day_terms.select("city", "date", *by, *sum_columns)
        .unionByName(lookup_dates, allowMissingColumns=True)
        .select(
            "city",
            "date",
            *by,
            "salts",
            *(F.sum(name).over(running_window).alias(name) for name in sum_columns),
        )
        .withColumn("salt", F.explode("salts"))
    )
    return boundaries.join(running_totals, ["city", "date", "salt"])


def _salted_join(
    lookup_df: DataFrame, salted_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Join ``salted_df`` to ``lookup_df`` on ``keys``, replicating lookup rows per salt in use to spread hot keys."""
    salts = salted_df.select(*keys, "salt").distinct()
    return salted_df.join(lookup_df.join(salts, keys), [*keys, "salt"])


def _bit_mask(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), number)
