"""Tests for the batch jobs on small warehouses. API responses and malformed files are synthetic."""

import datetime as dt
import io
import json
import os
from dataclasses import replace
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest

from skyledger.functions.calendar import Period
from skyledger.plans import housekeeping
from skyledger.plans.landing import land_payloads
from skyledger.plans.validation import validate_raw_files
from skyledger.sources.service import WeatherService, http_get
from tests.support import (
    assert_same_rows,
    timestamp_at,
    read_data_files,
    day,
    raw_file_path,
    make_payload,
    raw_files,
)


def test_validates_only_requested_cities(spark, warehouse):
    warehouse.raw.put(
        raw_files(
            spark,
            {
                raw_file_path(city, day(1)): make_payload(day(1))
                for city in ("cluj", "brasov")
            },
        )
    )
    validation = validate_raw_files(
        warehouse, Period(day(1), day(2)), ["cluj", "atlantis", "cluj"]
    )
    assert_same_rows(validation.valid_cities, [(day(1), "cluj")])
    assert_same_rows(
        validation.gate, [(day(1), 2, 1, 1, 0, 0, True), (day(2), 2, 0, 2, 0, 0, False)]
    )


def test_dates_older_than_a_week_use_archive_endpoint(warehouse):
    service = WeatherService(
        "https://weather.invalid/forecast", "https://weather.invalid/archive"
    )
    requests_df = service.requests(
        warehouse.stations.filter("city = 'cluj'"),
        Period(day(1), day(2)),
        now=timestamp_at(9, 23),
    )
    older_url, newer_url = (
        urlsplit(row.url) for row in requests_df.orderBy("target_date").collect()
    )
    assert (older_url.path, newer_url.path) == ("/archive", "/forecast")
    params = dict(parse_qsl(older_url.query))
    assert (params["latitude"], params["longitude"], params["timezone"]) == (
        "46.77",
        "23.6",
        "Europe/Bucharest",
    )
    assert (
        params["start_date"] == params["end_date"] == "2024-04-01"
        and len(params["hourly"].split(",")) == 8
    )


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def fake_urlopen(url, timeout):
        if url == "busy":
            raise HTTPError(url, 503, "Service Unavailable", {}, io.BytesIO(b"later"))
        return addinfourl(io.BytesIO("°C".encode()), {}, url, 200)

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert [http_get(url, 1.0) for url in ("fine", "busy")] == [
        (200, "°C"),
        (503, "later"),
    ]


def test_fetch_continues_when_a_city_fails(warehouse):
    body = make_payload(day(1))

    def fake_get(url, timeout):
        if "latitude=46.77" in url:
            raise TimeoutError
        return (503, "busy") if "latitude=45.66" in url else (200, body)

    service = WeatherService(
        "https://weather.invalid/forecast",
        "https://weather.invalid/archive",
        get=fake_get,
    )
    result = land_payloads(
        warehouse,
        service,
        Period.ending(day(1)),
        ["bucharest", "cluj", "brasov", "atlantis"],
    )
    assert result.counts == {"landed": 1, "failed": 2, "unknown city": 1}
    failures_df = warehouse.spark.read.parquet(
        f"{warehouse.root}/reports/fetch_failures/*"
    )
    assert_same_rows(
        failures_df.select("city", "last_error"),
        [("cluj", "no answer"), ("brasov", "HTTP 503")],
    )

    [raw_file] = warehouse.raw.read().collect()
    payload = json.loads(raw_file.body)
    metadata = payload.pop("_metadata")
    assert raw_file.file_path == raw_file_path(
        "bucharest", day(1)
    ) and payload == json.loads(body)
    assert dt.datetime.fromisoformat(metadata.pop("fetch_timestamp")).tzinfo
    assert metadata == {
        "city": "bucharest",
        "date": "2024-04-01",
        "source_url": service.archive_url,
    }


def test_quarantine_preserves_raw_body(spark, folder):
    housekeeping.quarantine(
        raw_files(
            spark, {"raw/a.json": "<html>\n", "raw/b.json": make_payload(day(1))}
        ),
        folder,
    )
    quarantined_df = spark.read.parquet(folder.path).select(
        "file_path", "reason", "body"
    )
    assert_same_rows(quarantined_df, [("raw/a.json", "invalid_json", "<html>\n")])


@pytest.mark.parametrize("loose_files", [False, True])
def test_retention_deletes_only_expired_files_and_leaves_other_folders_unchanged(
    spark, warehouse, folder, loose_files
):
    raw_store = replace(warehouse, loose_files=loose_files).raw
    cutoff = timestamp_at(9, 6)
    retained = {
        raw_file_path("cluj", day(2)): "on the deadline",
        raw_file_path("cluj", day(3)): "in another folder",
    }
    expired = dict.fromkeys(
        [
            raw_file_path("cluj", day(1)),
            raw_file_path("brasov", day(2)),
            "raw/manual/old.json",
        ],
        "expired",
    )
    expired_df = raw_files(spark, expired).selectExpr(
        "file_path", "landed_at - INTERVAL 1 SECOND", "body"
    )
    raw_store.put(raw_files(spark, retained).union(expired_df))
    for path in [*retained, *expired] if loose_files else []:
        mtime = cutoff.replace(tzinfo=dt.timezone.utc).timestamp() - (path in expired)
        os.utime(Path(folder.path, path), (mtime, mtime))
    other_folder = Path(folder.path, raw_file_path("cluj", day(3))).parent
    files_before = read_data_files(other_folder)

    for run_name, expected_paths in (("first", expired), ("again", [])):
        housekeeping.apply_retention(
            raw_store, folder / run_name, now=cutoff + dt.timedelta(90)
        )
        assert_same_rows(
            spark.read.parquet((folder / run_name / "expired_paths").path),
            zip(expected_paths),
        )
        assert_same_rows(raw_store.read(), raw_files(spark, retained))
    assert read_data_files(other_folder) == files_before
    assert not any(
        b"expired" in content
        for content in read_data_files((folder / "raw").path).values()
    )
