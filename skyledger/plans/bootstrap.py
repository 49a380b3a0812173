"""First-time setup of a warehouse."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import exact
from skyledger.functions.calendar import Period, yesterday
from skyledger.plans.landing import land_payloads
from skyledger.plans.loading import load
from skyledger.sources.catalog import DAILY_VIEW, HOURLY_VIEW, refresh_catalog
from skyledger.sources.service import ResponseSource
from skyledger.sources.warehouse import Warehouse


def bootstrap(
    warehouse: Warehouse,
    source: ResponseSource,
    end: dt.date | None = None,
    days: int = 30,
) -> DataFrame:
    """Ingest ``days`` days up to ``end``, load the whole raw zone without a quality gate, and publish the tables.

    Returns per-city summary statistics of the published tables.
    """
    land_payloads(warehouse, source, Period.ending(end or yesterday(), days))
    load(warehouse)
    refresh_catalog(warehouse)

    hourly_stats_df = (
        warehouse.spark.table(HOURLY_VIEW)
        .groupBy("city")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("hourly_rows"),
            exact.decimal_mean("temperature_c").alias("mean_temp"),
        )
    )
    daily_counts_df = (
        warehouse.spark.table(DAILY_VIEW)
        .groupBy("city")
        .agg(F.count("*").alias("daily_rows"))
    )
    columns = [
        "city",
        "first_date",
        "last_date",
        "hourly_rows",
        "daily_rows",
        "mean_temp",
    ]
    return hourly_stats_df.join(daily_counts_df, "city").select(*columns)
