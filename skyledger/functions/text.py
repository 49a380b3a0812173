"""Number and date formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PLACEHOLDER = "—"


def format_quantity(value: Column, unit: Column | str, places: int = 1) -> Column:
    """Format a value like ``21.4 °C``, or as a dash if null. ``unit`` must include any leading space."""
    text = F.format_string(
        f"%.{places}f%s", F.round(value.cast("double"), places), F.lit(unit)
    )
    return F.when(value.isNull(), NULL_PLACEHOLDER).otherwise(text)


def format_change(change: Column, unit: str, places: int = 1) -> Column:
    """Format a signed change like ``+1.3 °C``; return null if it is null or below the display precision."""
    text = F.format_string(
        f"%+.{places}f%s", F.round(change.cast("double"), places), F.lit(unit)
    )
    return F.when(F.abs(change) >= 1 / 10**places, text)


def format_date(date: Column) -> Column:
    """Format a date like ``05 Oct 2024``."""
    return F.date_format(date, "dd MMM yyyy")
