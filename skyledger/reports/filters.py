"""Dashboard filters for city, period and season."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import ALL_SEASONS, SEASONS, Period, in_period
from skyledger.operators.joins import join_evenly


@dataclass(frozen=True)
class Selection:
    """A user's filters. ``cities`` is a list of keys, a DataFrame with one row per ``city``, or None for all cities.

    The season filter applies only to the daily tables and the line chart. Indicators and hourly rows ignore it.
    """

    period: Period
    cities: Sequence[str] | DataFrame | None = None
    season: str = ALL_SEASONS

    def __post_init__(self) -> None:
        if self.season not in (ALL_SEASONS, *SEASONS):
            raise ValueError(f"unknown season {self.season!r}")

    def days(self, days: DataFrame) -> DataFrame:
        """Filter daily rows to the selected cities and period."""
        days = days.filter(in_period(self.period))
        if isinstance(self.cities, DataFrame):
            return days.join(self.cities.select("city"), "city", "left_semi")
        return self._listed(days)

    def days_in_season(self, days: DataFrame) -> DataFrame:
        """Apply :meth:`days`, then filter to the selected season."""
        days = self.days(days)
        return (
            days
            if self.season == ALL_SEASONS
            else days.filter(F.col("month").isin(*SEASONS[self.season]))
        )

    def hours(self, hours: DataFrame) -> DataFrame:
        """Filter hourly rows to the selected cities and period."""
        hours = hours.filter(in_period(self.period))
        if isinstance(self.cities, DataFrame):
            return join_evenly(hours, self.cities.select("city"), ["city"], "left_semi")
        return self._listed(hours)

    def _listed(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.cities is None
            else df.filter(F.col("city").isin(list(self.cities)))
        )


def date_bounds(days: DataFrame) -> DataFrame:
    """Return the first and last date with data, and the counts of distinct dates and city-days."""
    date_counts_df = days.groupBy("date").count()
    return date_counts_df.agg(
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count("*").alias("unique_days"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("city_days"),
    )


def available_months(df: DataFrame) -> DataFrame:
    """Return the months with data, ranked newest first. Distinct months are few enough to collect into one array."""
    months_df = df.select("year", "month").distinct()
    sorted_months = F.sort_array(F.collect_list(F.struct("year", "month")), asc=False)
    return (
        months_df.agg(sorted_months.alias("months"))
        .select(F.posexplode("months"))
        .select("col.*", (F.col("pos") + 1).alias("position"))
    )
