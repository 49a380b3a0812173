"""Datasets for the overview page."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import exact, text
from skyledger.functions.calendar import Period, in_period
from skyledger.functions.weather import WIND_CATEGORIES
from skyledger.operators.days import most_frequent
from skyledger.operators.ranking import with_global_row_number
from skyledger.reports import extremes
from skyledger.reports.filters import Selection
from skyledger.reports.indicators import (
    NO_WEATHER_LABEL,
    ADDITIVE_TERMS,
    compute_indicators,
    terms,
)

# Display format for each numeric indicator: (value unit, delta unit, decimal places).
_CARD_FORMATS = {
    "avg_temp": (" °C", " °C", 1),
    "avg_feels_like": (" °C", " °C", 1),
    "total_precip": (" mm", " mm", 0),
    "avg_wind": (" km/h", " km/h", 1),
    "avg_humidity": ("%", " p.p.", 0),
    "extreme_days": ("", "", 0),
}


def with_display_name(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the station's ``display`` name to city or city-day rows, falling back to the city key."""
    joined_df = df.join(stations.select("city", "display"), "city", "left")
    return joined_df.withColumn("display", F.coalesce("display", "city"))


def kpis(days: DataFrame, selection: Selection) -> DataFrame:
    """Compute the seven indicators for the selected period and the preceding one of equal length, plus deltas.

    ``days`` must include the feels-like totals; see :func:`skyledger.operators.days.with_feels_like`.
    """
    period = selection.period
    extended_selection = replace(
        selection, period=Period(period.previous().start, period.end)
    )
    weather_totals_df = (
        terms(extended_selection.days(days))
        .groupBy(
            (F.col("date") >= period.start).alias("is_current"), "dominant_weather"
        )
        .agg(*(F.sum(term).alias(term) for term in ADDITIVE_TERMS))
    )
    totals = F.struct(
        *(F.sum(term).alias(term) for term in ADDITIVE_TERMS),
        most_frequent("dominant_weather", "days").alias("weather")
    )
    period_totals_df = (
        weather_totals_df.groupBy("is_current")
        .agg(totals.alias("totals"))
        .agg(
            F.max(F.when(F.col("is_current"), F.col("totals"))).alias("current"),
            F.max(F.when(~F.col("is_current"), F.col("totals"))).alias("previous"),
        )
    )
    current = compute_indicators(F.col("current"))
    previous = compute_indicators(F.col("previous"))
    kpi_structs = [
        _build_kpi_struct(
            "current", current, F.coalesce("current.weather", F.lit(NO_WEATHER_LABEL))
        ),
        _build_kpi_struct(
            "previous",
            previous,
            F.coalesce("previous.weather", F.lit(NO_WEATHER_LABEL)),
        ),
        _build_kpi_struct(
            "delta",
            {name: current[name] - previous[name] for name in current},
            F.lit(None),
        ),
    ]
    return period_totals_df.select(F.inline(F.array(*kpi_structs)))


def kpi_cards(kpi_df: DataFrame) -> DataFrame:
    """Format :func:`kpis` output as seven cards, each with a value and a delta if it is large enough to display."""

    def get_kpi(period: str, name: str) -> Column:
        return F.max(F.when(F.col("period") == period, F.col(name)))

    def build_card(name: str, value: Column, delta: Column) -> Column:
        return F.struct(
            F.lit(name).alias("indicator"),
            value.alias("value_text"),
            delta.alias("delta_text"),
        )

    cards = [
        build_card(
            name,
            text.format_quantity(get_kpi("current", name), unit, places),
            text.format_change(get_kpi("delta", name), delta_unit, places),
        )
        for name, (unit, delta_unit, places) in _CARD_FORMATS.items()
    ]
    cards.append(
        build_card(
            "dominant_weather", get_kpi("current", "dominant_weather"), F.lit(None)
        )
    )
    return kpi_df.agg(F.array(*cards).alias("cards")).select(F.inline("cards"))


def city_deltas(days: DataFrame, stations: DataFrame, period: Period) -> DataFrame:
    """Compute each station's change in mean temperature from the previous period, as a number and signed text."""
    previous_period = period.previous()
    means_df = (
        days.filter(in_period(Period(previous_period.start, period.end)))
        .groupBy("city")
        .agg(
            exact.rounded_mean(F.when(in_period(period), F.col("avg_temp")), 2).alias(
                "current_temp"
            ),
            exact.rounded_mean(
                F.when(in_period(previous_period), F.col("avg_temp")), 2
            ).alias("previous_temp"),
        )
    )
    return (
        stations.select("city")
        .join(means_df, "city", "left")
        .withColumn("delta", exact.difference("current_temp", "previous_temp"))
        .withColumn("delta_text", text.format_change(F.col("delta"), " °C"))
    )


def temperature_series(
    days: DataFrame, stations: DataFrame, selection: Selection
) -> DataFrame:
    """Return each city's daily mean temperatures for the line chart, numbered in date order."""
    point_no = F.row_number().over(Window.partitionBy("city").orderBy("date"))
    points_df = with_display_name(selection.days_in_season(days), stations)
    return points_df.select(
        "city", "date", "display", point_no.alias("point_no"), "avg_temp"
    )


def weather_share(
    days: DataFrame, selection: Selection, focus: str | None = None
) -> DataFrame:
    """Count city-days per dominant weather for the donut chart, with the grand total and the ``focus`` count."""
    weather = F.col("dominant_weather").alias("weather")
    counts_df = selection.days(days).groupBy(weather).agg(F.count("*").alias("days"))
    focus_count = F.when(F.col("weather") == focus, F.col("days")).otherwise(0)
    return _with_totals(
        counts_df, total_days=F.sum("days"), focus_days=F.sum(focus_count)
    )


def wind_share(
    hours: DataFrame, selection: Selection, focus: str | None = None
) -> DataFrame:
    """Count hours per wind category for the donut chart, with the grand total and, if set, the ``focus`` count."""
    intensity = F.array_position(
        F.lit(list(WIND_CATEGORIES)), F.col("wind_category")
    ).cast("int")
    counts_df = (
        _hours_with_wind(hours, selection)
        .groupBy("wind_category")
        .agg(F.count("*").alias("hours"))
        .select("wind_category", intensity.alias("intensity"), "hours")
    )
    focus_count = F.when(F.col("wind_category") == focus, F.col("hours")).otherwise(0)
    chart_df = _with_totals(
        counts_df, total_hours=F.sum("hours"), focus_hours=F.sum(focus_count)
    )
    return chart_df if focus else chart_df.drop("focus_hours")


def precipitation_per_city(
    days: DataFrame, stations: DataFrame, selection: Selection
) -> DataFrame:
    """Compute total precipitation and rainy days per city for the bar chart, ranked wettest first."""
    precipitation = F.col("total_precipitation")
    totals_df = (
        selection.days(days)
        .groupBy("city")
        .agg(
            exact.divide_half_up(exact.fixed_point_sum(precipitation), places=1).alias(
                "total_mm"
            ),
            F.count_if(precipitation > 0).alias("rainy_days"),
        )
    )
    chart_df = with_display_name(totals_df, stations).select(
        "city", "display", "total_mm", "rainy_days"
    )
    return with_global_row_number(chart_df, [F.desc("total_mm"), "city"])


def temperature_per_city(
    days: DataFrame, stations: DataFrame, selection: Selection
) -> DataFrame:
    """Average the daily mean temperatures per city for the bar chart, ranked warmest first. Nulls rank as 0."""
    means_df = (
        selection.days(days)
        .groupBy("city")
        .agg(exact.rounded_mean("avg_temp", 2).alias("avg_temp"))
    )
    chart_df = with_display_name(means_df, stations).select(
        "city", "display", "avg_temp"
    )
    return with_global_row_number(
        chart_df, [F.coalesce("avg_temp", F.lit(0.0)).desc(), "city"]
    )


def weather_distribution(days: DataFrame, selection: Selection) -> DataFrame:
    """Count days per city and dominant weather, ranked within each city by descending frequency."""
    position = F.row_number().over(
        Window.partitionBy("city").orderBy(F.desc("days"), "weather")
    )
    return (
        selection.days(days)
        .groupBy("city", F.col("dominant_weather").alias("weather"))
        .agg(F.count("*").alias("days"))
        .withColumn("position", position)
    )


def wind_polar(hours: DataFrame, selection: Selection) -> DataFrame:
    """Compute the hour count and mean wind speed per city and wind category for the polar chart."""
    return (
        _hours_with_wind(hours, selection)
        .groupBy("city", "wind_category")
        .agg(
            F.count("*").alias("hours_count"),
            exact.rounded_mean("wind_speed_kmh", 1).alias("avg_wind"),
        )
    )


def top_days_table(
    days: DataFrame, stations: DataFrame, selection: Selection, limit: int = 10
) -> DataFrame:
    """Return the hottest, coldest and rainiest days, formatted for display."""
    top_df = extremes.top_days(
        extremes.unpivot_by_kind(selection.days(days), "dominant_weather"), limit
    )
    unit = F.concat(F.lit(" "), extremes.kind_field("unit"))
    return with_display_name(top_df, stations).select(
        "kind",
        "position",
        "city",
        "date",
        "display",
        text.format_date(F.col("date")).alias("date_text"),
        F.round("value", 1).alias("value"),
        text.format_quantity(F.col("value"), unit).alias("value_text"),
        "dominant_weather",
    )


def _build_kpi_struct(
    period: str, indicators: dict[str, Column], weather: Column
) -> Column:
    fields = [value.alias(name) for name, value in indicators.items()]
    return F.struct(
        F.lit(period).alias("period"), *fields, weather.alias("dominant_weather")
    )


def _hours_with_wind(hours: DataFrame, selection: Selection) -> DataFrame:
    return selection.hours(hours).filter(F.col("wind_category").isNotNull())


def _with_totals(counts_df: DataFrame, **totals: Column) -> DataFrame:
    """Add grand totals to every row. The input has one row per fixed category, so it fits in a single array."""
    aggregated_df = counts_df.agg(
        F.collect_list(F.struct("*")).alias("slices"),
        *(total.alias(name) for name, total in totals.items())
    )
    return aggregated_df.select(F.inline("slices"), *totals)
