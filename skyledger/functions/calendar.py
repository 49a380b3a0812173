"""Periods, seasons and other calendar fields.

Reading timestamps are local wall-clock values (``TIMESTAMP_NTZ``); nothing here depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meteorological seasons and their months.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}
ALL_SEASONS = "All"

# Inclusive range of hours that count as daytime.
DAYTIME_HOURS = (6, 19)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts ({self.start}) after it ends ({self.end})"
            )

    def __iter__(self) -> Iterator[dt.date]:
        return iter(self.dates())

    @classmethod
    def ending(cls, end: dt.date, days: int = 1) -> Period:
        """Return the period of ``days`` days up to and including ``end``."""
        return cls(end - dt.timedelta(days - 1), end)

    @classmethod
    def of_month(cls, date: dt.date) -> Period:
        """Return the calendar month containing ``date``."""
        next_month_start = (date.replace(day=1) + dt.timedelta(31)).replace(day=1)
        return cls(date.replace(day=1), next_month_start - dt.timedelta(1))

    @classmethod
    def of_year(cls, year: int) -> Period:
        """Return the period covering a calendar year."""
        return cls(dt.date(year, 1, 1), dt.date(year, 12, 31))

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.end - self.start).days + 1

    def dates(self) -> list[dt.date]:
        """Return all dates in the period in ascending order."""
        return [self.start + dt.timedelta(offset) for offset in range(self.days)]

    def previous(self) -> Period:
        """Return the period of the same length that ends the day before this one starts."""
        return Period.ending(self.start - dt.timedelta(1), self.days)

    def split(self, days: int) -> list[Period]:
        """Split the period into consecutive chunks of at most ``days`` days."""
        return [
            Period(day, min(day + dt.timedelta(days - 1), self.end))
            for day in self.dates()[::days]
        ]


def utc_now() -> dt.datetime:
    """Return the current time in UTC."""
    return dt.datetime.now(dt.timezone.utc)


def yesterday() -> dt.date:
    """Return the latest complete UTC day, which the daily jobs process by default."""
    return utc_now().date() - dt.timedelta(1)


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Return the wall-clock time of ``timestamp`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def date_of(timestamp: str = "ts") -> Column:
    """Extract the date from a wall-clock timestamp column."""
    return F.col(timestamp).cast("date")


def month_index(date: Column) -> Column:
    """Return a sequential month index that increases by one each month."""
    return F.year(date) * 12 + F.month(date) - 1


def season(month: Column) -> Column:
    """Map a month number to its season."""
    return F.coalesce(
        *(F.when(month.isin(*months), name) for name, months in SEASONS.items())
    )


def date_partition_columns(date: Column) -> dict[str, Column]:
    """Return the ``date`` column together with the ``year`` and ``month`` partition columns."""
    return {"date": date, "year": F.year(date), "month": F.month(date)}


def explode_dates(period: Period) -> Column:
    """Generate one row per date in ``period``."""
    return F.explode(F.sequence(F.lit(period.start), F.lit(period.end)))


def on_or_after(start: dt.date) -> Column:
    """Match rows dated ``start`` or later. The year and month predicate enables partition pruning."""
    return (F.col("date") >= start) & (_year_month() >= start.year * 100 + start.month)


def on_or_before(end: dt.date) -> Column:
    """Match rows dated ``end`` or earlier, with the same partition pruning as :func:`on_or_after`."""
    return (F.col("date") <= end) & (_year_month() <= end.year * 100 + end.month)


def in_period(period: Period) -> Column:
    """Match rows dated within ``period``."""
    return on_or_after(period.start) & on_or_before(period.end)


def _year_month() -> Column:
    return F.col("year") * 100 + F.col("month")
