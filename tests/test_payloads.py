"""Tests for payload flattening and validation. The malformed payloads are synthetic."""

import json

from pyspark.sql import functions as F

from skyledger.functions.payload import append_metadata
from skyledger.operators.payloads import flatten_payloads
from skyledger.operators.validation import validate_files, find_invalid_files
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    make_payload,
    raw_files,
    to_sorted_tuples,
)


def test_payload_must_be_single_well_formed_json_object(spark):
    valid = make_payload(day(1))
    malformed = [
        "",
        "null",
        "3",
        f"[{valid}]",
        valid[:-1],
        valid + "}",
        valid + "]",
        f"{valid},{valid}",
        "{'a': 1}",
    ]
    malformed += [
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": [1,,2]}',
        '{"a": "\\q"}',
        '{"a": "tab\there"}',
    ]
    malformed += [
        '{}],"x":[1',
        '{}],"values":[{},{}',
        '{},{"_seal":"0"}]}',
        "{},",
        ",{}",
    ]
    files_df = raw_files(
        spark, {f"raw/{i}.json": body for i, body in enumerate(malformed)}
    )
    assert flatten_payloads(files_df).isEmpty()
    assert to_sorted_tuples(validate_files(files_df).select("errors")) == [
        ("invalid JSON",)
    ] * len(malformed)


def test_type_mismatch_nulls_only_affected_value(spark):
    body = make_payload(
        day(1), [1.5, "warm", [2], 4], precipitation=7, cloud_cover={"a": 1}
    )
    files_df = raw_files(spark, {"raw/cluj.json": body})
    flattened_df = flatten_payloads(files_df).select(
        "city", "pos", "temperature_c", "precipitation_mm", "wind_speed_kmh"
    )
    assert_same_rows(
        flattened_df,
        [
            ("cluj", pos, value, None, 5.0)
            for pos, value in enumerate([1.5, None, None, 4.0])
        ],
    )
    assert validate_files(files_df).first().errors == "too few records: 4 < 20"


def test_ragged_arrays_and_invalid_timestamps(spark):
    timestamps = [
        "2024-04-01T00:00",
        "2024-04-01T24:00",
        "2024-04-01T02:00:00",
        "2024-04-01T03:00\n",
        4,
    ]
    files_df = raw_files(
        spark,
        {
            "raw/sun_vale_1.json": make_payload(
                day(1), [1.0], time=timestamps, weather_code=[3.9] * 9
            )
        },
    )
    flattened_df = flatten_payloads(files_df).select(
        "city", "pos", "ts", "temperature_c", "weather_code"
    )
    assert_same_rows(
        flattened_df,
        [
            ("sun", 0, timestamp_at(1, 0), 1.0, 3),
            ("sun", 2, timestamp_at(1, 2), None, 3),
        ],
    )
    assert_same_rows(
        find_invalid_files(files_df).drop("file_path", "body"),
        [("ragged_lists", 4, 3, 2)],
    )


def test_null_valued_key_counts_as_present(spark):
    body = '{"latitude": null, "Longitude": NaN, "hourly": {"time": null, "precipitation": [NaN]}}'
    assert validate_files(raw_files(spark, {"raw/a.json": body})).first().errors.split(
        "; "
    ) == [
        "missing top-level field: longitude",
        "missing top-level field: hourly_units",
        "missing hourly field: temperature_2m",
        "missing hourly field: wind_speed_10m",
        "too few records: 0 < 20",
    ]


def test_append_metadata_preserves_original_content(spark):
    files_df = raw_files(spark, {"a": " { \n} ", "b": '{"n": 1.50, "nested": {}}\n'})
    body_with_metadata = append_metadata(
        F.col("body"), F.struct(F.lit('a"$1\\').alias("city"))
    )
    empty, non_empty = (row[0] for row in files_df.select(body_with_metadata).collect())
    assert json.loads(empty) == {"_metadata": {"city": 'a"$1\\'}}
    assert non_empty.startswith('{"n": 1.50, "nested": {}, ') and list(
        json.loads(non_empty)
    ) == ["n", "nested", "_metadata"]
