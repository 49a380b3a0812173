"""Tests for writing new data files to tables with many small partitions, such as one per city."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.schemas import DATE, DOUBLE, INT, STRING, WALL_CLOCK, build_schema
from skyledger.sources.literals import create_literal_df
from skyledger.sources.table import BUCKET, Sharding, Table
from tests.support import assert_same_rows, read_data_files

SCHEMA = build_schema(city=STRING, month=INT, ts=WALL_CLOCK, date=DATE, value=DOUBLE)
SERIAL_SCHEMA = build_schema(city=STRING, month=INT, serial=INT)


def partitions(folder):
    return sorted(
        str(file.parent.relative_to(folder.path))
        for file in read_data_files(folder.path)
    )


def test_arrow_writer_matches_spark_partition_paths_and_values(spark, folder):
    cities = [f"a{chr(code)}" for code in range(1, 128) if not chr(code).isalnum()] + [
        "",
        "A",
        "Țărm",
        "%41",
        "..",
    ]
    timestamps = (dt.datetime(2024, 3, 31, 3, 30), dt.datetime(1500, 1, 1))
    rows = [(city, 3, ts, ts.date(), 0.5) for city in cities for ts in timestamps] + [
        ("A", None, None, None, None)
    ]
    df = create_literal_df(spark, rows, SCHEMA)
    table = Table(folder / "a table", SCHEMA, ("city", "month"), ("ts",))
    table.replace(df, by=["city"])
    df.coalesce(1).write.partitionBy("city", "month").parquet((folder / "plain").path)

    assert sorted(set(partitions(table.folder))) == partitions(folder / "plain")
    assert all(
        "arrow" in pq.read_metadata(file).created_by
        for file in read_data_files(table.folder.path)
    )
    assert table.read().exceptAll(df).isEmpty() and table.read().count() == len(rows)
    assert not list(Path(table.folder.path).glob(".incoming-*"))


def test_partition_can_span_multiple_tasks_and_arrow_batches(spark, folder, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    df = spark.range(300, numPartitions=3).selectExpr(
        "'a' AS city", "int(id % 2) AS month", "int(id) AS serial"
    )
    table = Table(folder, SERIAL_SCHEMA, ("city", "month"))
    table.overwrite_partitions(df, shuffle=False)
    assert partitions(folder) == ["city=a/month=0"] * 3 + ["city=a/month=1"] * 3
    assert_same_rows(table.read(), df)


def test_failed_write_adds_no_rows(spark, folder):
    failing_col = F.when(
        F.col("id") == 39, F.raise_error(F.lit("disk full"))
    ).otherwise(F.col("id").cast("int"))
    df = spark.range(40, numPartitions=8).selectExpr(
        "string(id) AS city", "1 AS month", "id"
    )
    table = Table(folder, SERIAL_SCHEMA, ("city", "month"))
    with pytest.raises(Exception, match="disk full"):
        table.overwrite_partitions(df.withColumn("serial", failing_col), shuffle=False)
    assert table.read().isEmpty()
    table.replace(df.withColumn("serial", F.lit(0)), by=["city"])
    assert table.read().count() == 40


def test_predicate_pushdown_does_not_skip_nan(spark, folder):
    table = Table(folder, SCHEMA, ("city", "month"))
    rows = [("a", 1, None, None, value) for value in (1.0, float("nan"))]
    table.overwrite_partitions(create_literal_df(spark, rows, SCHEMA))
    assert table.read().filter("value > 2").count() == 1


def test_date_partitions_use_arrow_writer_and_support_replace(spark, folder):
    table = Table(
        folder,
        SCHEMA,
        ("month", "date", BUCKET),
        ("city",),
        sharding=Sharding(buckets=2),
    )
    rows = [
        (city, 4, None, dt.date(2024, 4, day_number), 1.0)
        for day_number in (1, 2)
        for city in "abcdef"
    ]
    table.replace(create_literal_df(spark, rows, SCHEMA), by=["city", "date"])
    assert all(
        "arrow" in pq.read_metadata(file).created_by
        for file in read_data_files(folder.path)
    )
    assert sorted(set(partitions(folder))) == table.folders_of(table.read())

    updated_rows = [(*rows[0][:-1], 2.0)]
    table.replace(create_literal_df(spark, updated_rows, SCHEMA), by=["city", "date"])
    assert_same_rows(table.read(), updated_rows + rows[1:])
