"""Test helpers for building small inputs, running SQL statements in DuckDB and comparing results."""

import datetime as dt
import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger import schemas
from skyledger.queries.statements import load_statement
from skyledger.sources.literals import create_literal_df

TABLES = "readings recent_readings raw_files fetch_responses stations weather_codes selections job_runs".split()

Rows = DataFrame | pa.Table | Iterable[Sequence]


def day(day_number: int) -> dt.date:
    """Return the date for a day number, where day 1 is 1 April 2024."""
    return dt.date(2024, 3, 31) + dt.timedelta(day_number)


def timestamp_at(day_number: int, hour: float) -> dt.datetime:
    """Return the timestamp ``hour`` hours after midnight on the given :func:`day`."""
    return dt.datetime.combine(day(day_number), dt.time()) + dt.timedelta(hours=hour)


def make_reading(
    reading_id: int, ts: dt.datetime, city: str = "cluj", **values: object
) -> tuple:
    """Build a row of the readings table, with unspecified columns set to null."""
    record = {"reading_id": reading_id, "ts": ts, "city": city, **values}
    return tuple(record.get(name) for name in schemas.READINGS.names)


def readings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows built by :func:`make_reading`."""
    return create_literal_df(spark, rows, schemas.READINGS)


def raw_file_path(city: str, date: dt.date) -> str:
    """Return the partitioned path of the raw payload for a city and date."""
    return f"raw/year={date:%Y}/month={date:%m}/day={date:%d}/{city}_{date:%Y%m%d}.json"


def make_payload(
    date: dt.date,
    temperatures: Sequence[float | None] = (10.0,) * 24,
    **overrides: list,
) -> str:
    """Build a valid JSON payload with one hourly entry per temperature."""
    hours = range(len(temperatures))
    hourly = {
        "time": [f"{date}T{hour:02}:00" for hour in hours],
        "temperature_2m": list(temperatures),
        "precipitation": [0.0 for _ in hours],
        "wind_speed_10m": [5.0 for _ in hours],
        "weather_code": [0 for _ in hours],
    }
    return json.dumps(
        {
            "latitude": 45.0,
            "longitude": 25.0,
            "hourly_units": {},
            "hourly": hourly | overrides,
        }
    )


def raw_files(spark: SparkSession, bodies: dict[str, str]) -> DataFrame:
    """Create a raw files DataFrame from a mapping of path to file contents."""
    return create_literal_df(
        spark,
        [(path, timestamp_at(9, 6), body) for path, body in bodies.items()],
        schemas.RAW_FILES,
    )


def write_snapshot(directory: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``directory`` as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        schema = to_arrow_schema(getattr(schemas, name.upper()))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def read_data_files(directory: Path | str) -> dict[Path, bytes]:
    """Return the contents of every data file under ``directory``, keyed by path."""
    return {file: file.read_bytes() for file in Path(directory).rglob("part-*")}


def corrupt_data_files(directory: Path) -> None:
    """Corrupt the data files under ``directory`` so that any job reading one fails or returns incorrect results."""
    for file in read_data_files(directory):
        file.write_bytes(b"not what it was")


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the library's named SQL statement against a snapshot."""
    return run_duckdb_query(load_statement(name), data_dir)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables of a snapshot."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(rows: Rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order. Floats come last in the sort key, as they may differ slightly."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            repr(None if isinstance(value, float) else (value,)) for value in row
        ]
        return non_float_keys, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, with a 1e-9 float tolerance. Also compare schemas if both inputs have one."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        actual_fields, expected_fields = (
            [(field.name, field.type) for field in rows.schema]
            for rows in (actual, expected)
        )
        assert (
            actual_fields == expected_fields
        ), f"columns differ: {set(actual_fields) ^ set(expected_fields) or 'in order'}"
    actual, expected = to_sorted_tuples(actual), to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
