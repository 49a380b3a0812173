"""Response sources: the live weather API, or a replay of recorded responses."""

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from http.client import HTTPException
from typing import NamedTuple, Protocol
from urllib.parse import urlencode

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import (
    Period,
    date_of,
    explode_dates,
    utc_now,
    timestamp_ntz_literal,
)
from skyledger.functions.payload import VARIABLES
from skyledger.operators.joins import join_evenly
from skyledger.operators.responses import REQUEST_KEY
from skyledger.schemas import FETCH_RESPONSES
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse

# The forecast endpoint serves dates up to this many days back; the archive endpoint serves older ones.
FORECAST_LOOKBACK_DAYS = 7


def is_archive_request() -> Column:
    """Return whether a request made at ``fetched_at`` for ``target_date`` uses the archive endpoint."""
    return F.datediff(date_of("fetched_at"), "target_date") > FORECAST_LOOKBACK_DAYS


class FetchScope(NamedTuple):
    """The dates to fetch (``period``), optionally restricted to ``cities`` and to specific city/date ``pairs``."""

    period: Period
    cities: Sequence[str] | None = None
    pairs: DataFrame | None = None

    def among(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows whose city and target date are in scope."""
        df = df.where(F.col("target_date").between(self.period.start, self.period.end))
        df = df.where(F.col("city").isin(*self.cities)) if self.cities else df
        return (
            df
            if self.pairs is None
            else join_evenly(df, self.pairs, REQUEST_KEY, "left_semi")
        )


class ResponseSource(Protocol):
    """Interface for sources that return ``FETCH_RESPONSES`` rows for the requested cities and dates."""

    forecast_url: str
    archive_url: str

    def responses(self, warehouse: Warehouse, scope: FetchScope) -> DataFrame:
        """Return the responses for ``scope``."""


def source_url(source: ResponseSource) -> Column:
    """Return the endpoint URL (archive or forecast) for each row."""
    return F.when(is_archive_request(), source.archive_url).otherwise(
        source.forecast_url
    )


@dataclass(frozen=True)
class RecordedResponses:
    """A source that replays recorded responses, including retries and failures."""

    rows: DataFrame
    forecast_url: str = "recorded:forecast"
    archive_url: str = "recorded:archive"

    def responses(self, warehouse: Warehouse, scope: FetchScope) -> DataFrame:
        """Return the recorded responses for ``scope``."""
        return scope.among(self.rows)


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and response body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")


@dataclass(frozen=True)
class WeatherService:
    """Weather API client that sends one request per station and date from the executors.

    ``connections`` is the maximum number of concurrent requests. Set it to the API's concurrency limit.
    """

    forecast_url: str
    archive_url: str
    time_zone: str = "Europe/Bucharest"
    timeout_seconds: float = 30.0
    connections: int = 8
    get: Callable[[str, float], tuple[int, str]] = http_get

    def requests(
        self, locations_df: DataFrame, period: Period, now: dt.datetime
    ) -> DataFrame:
        """Build one request row per location and date. ``url`` is null for locations without coordinates."""
        date_str = F.col("target_date").cast("string")
        static_query = urlencode(
            {"hourly": ",".join(VARIABLES), "timezone": self.time_zone}
        )
        row_params = {
            "latitude": F.col("lat"),
            "longitude": F.col("lon"),
            "start_date": date_str,
            "end_date": date_str,
        }
        query_parts = [
            F.concat(F.lit(f"&{name}="), value.cast("string"))
            for name, value in row_params.items()
        ]
        return locations_df.withColumns(
            {
                "target_date": explode_dates(period),
                "fetched_at": timestamp_ntz_literal(now),
            }
        ).select(
            F.xxhash64("city", "target_date", "fetched_at").alias("fetch_id"),
            "city",
            "target_date",
            "fetched_at",
            F.concat(source_url(self), F.lit(f"?{static_query}"), *query_parts).alias(
                "url"
            ),
        )

    def responses(self, warehouse: Warehouse, scope: FetchScope) -> DataFrame:
        """Fetch the responses eagerly. A request with no response yields a null status instead of raising."""
        get = self.get
        timeout = self.timeout_seconds
        columns = FETCH_RESPONSES.names

        def fetch(url: str | None) -> tuple[int | None, str | None]:
            try:
                return get(url, timeout) if url else (None, None)
            except (OSError, HTTPException):
                return None, None

        def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                responses_pdf = pd.DataFrame(
                    map(fetch, batch["url"]), batch.index, ["http_status", "body"]
                )
                yield batch.join(responses_pdf.astype({"http_status": "Int32"}))[
                    columns
                ]

        locations_df = warehouse.cities(scope.cities).join(
            warehouse.stations, "city", "left"
        )
        requests_df = scope.among(self.requests(locations_df, scope.period, utc_now()))
        # Materialize so that downstream actions do not repeat the API calls.
        return materialize(
            requests_df.repartition(self.connections, "fetch_id").mapInPandas(
                fetch_batches, FETCH_RESPONSES
            )
        )
