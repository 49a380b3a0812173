"""Rankings and records for the hottest, coldest and rainiest days."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.ranking import WINDOW_GROUP_LIMIT_THRESHOLD, top_n_per_group


class ExtremeKind(NamedTuple):
    """A category of weather extreme. ``direction`` is 1 if higher values are more extreme, otherwise -1."""

    column: str
    direction: int
    unit: str
    title: str


EXTREME_KINDS = {
    "hot": ExtremeKind("max_temp", 1, "°C", "Hottest Day"),
    "cold": ExtremeKind("min_temp", -1, "°C", "Coldest Day"),
    "rain": ExtremeKind("total_precipitation", 1, "mm", "Rainiest Day"),
}


def kind_field(field: str) -> Column:
    """Look up ``field`` on the :class:`ExtremeKind` named by the row's ``kind`` column."""
    return F.coalesce(
        *(
            F.when(F.col("kind") == name, getattr(kind, field))
            for name, kind in EXTREME_KINDS.items()
        )
    )


def unpivot_by_kind(days: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each daily row into one row per kind, with its ``value`` and ``severity`` (higher is more extreme)."""
    kind_structs = [
        F.struct(
            F.lit(name).alias("kind"),
            F.col(kind.column).alias("value"),
            (F.col(kind.column) * kind.direction).alias("severity"),
        )
        for name, kind in EXTREME_KINDS.items()
    ]
    return days.select("city", "date", *extra_columns, F.inline(F.array(*kind_structs)))


def severity_order() -> list[Column]:
    """Return the sort keys for :func:`unpivot_by_kind` rows: descending severity (nulls last), then city and date."""
    return [F.desc_nulls_last("severity"), F.asc("city"), F.asc("date")]


def top_days(
    unpivoted_df: DataFrame, limit: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``limit`` most extreme :func:`unpivot_by_kind` rows per kind within each ``group_by`` group."""
    if not group_by and limit > WINDOW_GROUP_LIMIT_THRESHOLD:
        top_dfs = (
            unpivoted_df.filter(F.col("kind") == kind)
            .orderBy(*severity_order())
            .limit(limit)
            for kind in EXTREME_KINDS
        )
        unpivoted_df = reduce(DataFrame.unionByName, top_dfs)
    return top_n_per_group(unpivoted_df, [*group_by, "kind"], severity_order(), limit)


def record_days(days: DataFrame) -> DataFrame:
    """Return the days that set a new record for their city, along with the previous record."""
    # There is one row per city, kind and date, so the number of dates bounds the window partition size.
    preceding_window = (
        Window.partitionBy("city", "kind")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_record = F.max(
        F.struct("severity", -F.unix_date("date"), "value", "date")
    ).over(preceding_window)
    return (
        unpivot_by_kind(days)
        .filter(F.col("value").isNotNull())
        .withColumn("record", previous_record)
        .filter(F.col("severity") > F.col("record.severity"))
        .select(
            "city",
            "kind",
            "date",
            "value",
            F.col("record.value").alias("previous_record"),
            F.col("record.date").alias("previous_date"),
        )
    )
