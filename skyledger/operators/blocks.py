"""Split each city's time series into blocks small enough to use as window partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import date_of
from skyledger.operators.joins import build_hot_key_predicate

BLOCK_KEY = ("city", "block")

_MINUTES_PER_DAY = 24 * 60


def with_block(
    df: DataFrame, series: Sequence[str] = ("city",), sizing_df: DataFrame | None = None
) -> DataFrame:
    """Add ``block``, the start of the row's block in epoch minutes, and ``crowded``, which flags skewed weeks.

    A block spans one week, or one minute in the few weeks that are too large for a single task. Skewed weeks are
    detected from the row counts of ``sizing_df``, which defaults to ``df``.
    """
    day = F.unix_date(date_of("ts")).cast("long")
    week = F.floor(day / 7)
    is_hot = build_hot_key_predicate(
        (df if sizing_df is None else sizing_df).withColumn("week", week),
        [*series, "week"],
    )
    flagged_df = df.withColumn("week", week).withColumn(
        "crowded", F.lit(False) if is_hot is None else is_hot
    )
    minute = day * _MINUTES_PER_DAY + F.hour("ts") * 60 + F.minute("ts")
    block = F.when(F.col("crowded"), minute).otherwise(
        F.col("week") * 7 * _MINUTES_PER_DAY
    )
    return flagged_df.withColumn("block", block).drop("week")


def try_with_week_blocks(
    df: DataFrame, series: Sequence[str] = ("city",)
) -> DataFrame | None:
    """Add the week number as ``block``, or return None if any week is too large for a single task."""
    blocked_df = df.withColumn("block", F.floor(F.unix_date(date_of("ts")) / 7))
    return (
        blocked_df
        if build_hot_key_predicate(blocked_df, [*series, "block"]) is None
        else None
    )


def repartition_by_block(df: DataFrame) -> DataFrame:
    """Apply :func:`with_block` and repartition by city and block.

    Windows and aggregations whose keys include :data:`BLOCK_KEY` then need no pre-shuffle sort and no extra shuffle.
    Adjacent hours are also co-located, which improves compression and partial aggregation of daily totals.
    """
    return with_block(df).drop("crowded").repartition(*BLOCK_KEY)
