"""Land API responses as payload files in the date-partitioned raw zone."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import payload, raw_paths
from skyledger.functions.calendar import Period, utc_now, timestamp_ntz_literal
from skyledger.operators.joins import join_evenly
from skyledger.operators.responses import REQUEST_KEY, get_latest_valid_responses
from skyledger.plans.concurrency import alongside
from skyledger.reports.runs import fetch_failures
from skyledger.sources.scratch import materialize
from skyledger.sources.service import (
    ResponseSource,
    FetchScope,
    is_archive_request,
    source_url,
)
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LANDED = "landed"
FAILED = "failed"
UNKNOWN_CITY = "unknown city"


@dataclass(frozen=True)
class LandingResult:
    """The status of each requested city and date, request counts by status, and failure details."""

    requests: DataFrame
    counts: dict[str, int]
    failures: DataFrame


def land_payloads(
    warehouse: Warehouse,
    source: ResponseSource,
    period: Period,
    cities: Sequence[str] | None = None,
    request_keys_df: DataFrame | None = None,
) -> LandingResult:
    """Land the latest valid response for each station and date, overwriting any existing file with the same name.

    Failed and unknown cities are reported and do not block the others. ``request_keys_df`` further
    restricts the requests to the given ``(city, target_date)`` rows.
    """
    responses_df = source.responses(
        warehouse, FetchScope(period, cities, request_keys_df)
    )
    latest_responses_df = get_latest_valid_responses(responses_df).join(
        warehouse.stations, "city", "left_semi"
    )
    files_df = materialize(_to_raw_files(latest_responses_df, source))
    with alongside(warehouse.spark, partial(warehouse.raw.put, files_df)):
        requests_df = warehouse.save_report(
            "landing", _summarize_outcomes(responses_df, files_df, warehouse.stations)
        )
    status_counts = {LANDED: 0, FAILED: 0, UNKNOWN_CITY: 0} | dict(
        requests_df.groupBy("status").count().collect()
    )
    failures_df = fetch_failures(responses_df.limit(0))
    if status_counts[FAILED]:
        failed_responses_df = join_evenly(
            responses_df,
            requests_df.filter(F.col("status") == FAILED),
            REQUEST_KEY,
            "left_semi",
        )
        failures_df = warehouse.save_report(
            "fetch_failures", fetch_failures(failed_responses_df)
        )
    log.info("landing for %s to %s: %s", period.start, period.end, status_counts)
    return LandingResult(requests_df, status_counts, failures_df)


def _to_raw_files(responses_df: DataFrame, source: ResponseSource) -> DataFrame:
    fetched_at = F.concat(
        F.translate(F.col("fetched_at").cast("string"), " ", "T"), F.lit("+00:00")
    )
    metadata = F.struct(
        "city",
        F.col("target_date").alias("date"),
        fetched_at.alias("fetch_timestamp"),
        source_url(source).alias("source_url"),
    )
    return responses_df.select(
        *REQUEST_KEY,
        "fetch_id",
        raw_paths.payload_path(F.col("city"), F.col("target_date")).alias("file_path"),
        F.when(is_archive_request(), "archive").otherwise("forecast").alias("source"),
        timestamp_ntz_literal(utc_now()).alias("landed_at"),
        payload.append_metadata(F.col("body"), metadata).alias("body"),
    )


def _summarize_outcomes(
    responses_df: DataFrame, files_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    status = F.when(F.col("listed").isNull(), UNKNOWN_CITY).when(
        F.col("file_path").isNull(), FAILED
    )
    return (
        responses_df.groupBy(*REQUEST_KEY)
        .agg(F.count_distinct("fetch_id").alias("attempts"))
        .join(files_df, REQUEST_KEY, "left")
        .join(stations_df.select("city", F.lit(True).alias("listed")), "city", "left")
        .withColumn("status", status.otherwise(LANDED))
        .select(*REQUEST_KEY, "status", "attempts", "fetch_id", "file_path", "source")
    )
