"""Temporary views over the fact tables, and read-only SQL access to them."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

HOURLY_VIEW = "weather_hourly"
DAILY_VIEW = "daily_summary"


def register_views(hours: DataFrame, days: DataFrame) -> None:
    """Create or replace the hourly and daily temporary views."""
    hours.createOrReplaceTempView(HOURLY_VIEW)
    days.createOrReplaceTempView(DAILY_VIEW)


def refresh_catalog(warehouse: Warehouse) -> DataFrame:
    """Register views over the current warehouse tables and return summary statistics for each."""
    register_views(warehouse.hourly.read(), warehouse.daily.read())
    log.info("the catalog lists %s", ", ".join(list_tables(warehouse.spark)))
    return _summarize_view(warehouse.spark, HOURLY_VIEW).unionByName(
        _summarize_view(warehouse.spark, DAILY_VIEW)
    )


def list_tables(spark: SparkSession) -> list[str]:
    """Return the sorted names of the session's tables and views."""
    return sorted(table.tableName for table in spark.sql("SHOW TABLES").collect())


def run_select(
    spark: SparkSession,
    query: str,
    values: Sequence[object] | Mapping[str, object] = (),
) -> DataFrame:
    """Run a single read-only SQL query, binding ``values`` to its ``?`` or ``:name`` parameter markers.

    Spark's parser validates the statement before execution, so anything but a query is rejected, including an
    ``INSERT`` preceded by a ``WITH`` clause or a comment. This prevents accidental writes; it does not replace
    file permissions for untrusted users.
    """
    query = query.rstrip("; \t\r\n")
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
    except ParseException as error:
        raise ValueError(f"not a single read-only query: {error}") from None
    if any(
        line.lstrip(" :+-'").startswith("ScriptTransformation")
        for line in plan.toString().splitlines()
    ):
        raise ValueError(
            "not a single read-only query: TRANSFORM runs an external program"
        )
    return spark.sql(
        query,
        args=(dict(values) if isinstance(values, Mapping) else list(values)) or None,
    )


def _summarize_view(spark: SparkSession, view: str) -> DataFrame:
    monthly_stats = (
        spark.table(view)
        .groupBy("city", "year", "month")
        .agg(
            F.count("*").alias("rows"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
        )
    )
    return monthly_stats.agg(
        F.lit(view).alias("table_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.count_distinct("city").alias("cities"),
        F.count("*").alias("city_months"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
