"""Per-city climate statistics: warm and cold spells, and temperature percentiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import ALL_SEASONS

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def anomaly_spells(
    anomalies: DataFrame, threshold: float = 3.0, min_days: int = 3
) -> DataFrame:
    """Find runs of ``min_days`` or more consecutive dates at least ``threshold`` above or below the baseline."""
    anomaly = F.col("anomaly")
    # Gaps and islands: the date minus its row number is constant within a run of consecutive dates.
    spell_key = F.date_sub(
        "date", F.row_number().over(Window.partitionBy("city", "kind").orderBy("date"))
    )
    peak = F.min(F.struct(-F.abs(anomaly), "date", "anomaly"))
    return (
        anomalies.filter(F.abs(anomaly) >= threshold)
        .withColumn("kind", F.when(anomaly > 0, "warm").otherwise("cold"))
        .withColumn("spell", spell_key)
        .groupBy("city", "kind", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            peak["anomaly"].alias("peak_anomaly"),
            peak["date"].alias("peak_date"),
        )
        .filter(F.col("days") >= min_days)
        .select(
            "city",
            "start_date",
            "end_date",
            "kind",
            "days",
            "peak_anomaly",
            "peak_date",
        )
    )


def temperature_percentiles(
    hours: DataFrame, relative_error: float = 0.002
) -> DataFrame:
    """Compute approximate 5th, 50th and 95th hourly temperature percentiles per city, by season and overall."""
    quantiles = F.percentile_approx(
        "temperature_c", list(_QUANTILES.values()), round(1 / relative_error)
    )
    return (
        hours.filter(F.col("temperature_c").isNotNull())
        .withColumn("season", F.explode(F.array("season", F.lit(ALL_SEASONS))))
        .groupBy("city", "season")
        .agg(
            F.count("*").alias("hours"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES))
        )
    )
