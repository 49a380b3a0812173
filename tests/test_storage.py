"""Tests for tables, raw folders, exports and scratch storage."""

import datetime as dt
import json
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from skyledger.functions.calendar import Period
from skyledger.operators.joins import join_evenly
from skyledger.plans.compaction import compact
from skyledger.schemas import DOUBLE, INT, STRING, WALL_CLOCK, build_schema
from skyledger.sources import table as tables
from skyledger.sources.exports import FORMATS, export_rows
from skyledger.sources.folders import Folder
from skyledger.sources.literals import create_literal_df
from skyledger.sources.raw_folder import BundledRawFolder, LooseRawFolder
from skyledger.sources.scratch import batch_scratch, materialize, get_scratch_root
from skyledger.sources.table import Table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    read_data_files,
    day,
    raw_file_path,
    raw_files,
    corrupt_data_files,
)

SCHEMA = build_schema(city=STRING, month=INT, day=INT, value=STRING)
EXISTING_ROWS = [
    ("a", 1, 1, "old"),
    ("a", 1, 1, "old too"),
    ("a", 1, 2, "stays"),
    ("a", 2, 1, "stays"),
    ("", 1, 1, "stays"),
]


@pytest.fixture(params=[("city", "month"), ("month",)], ids=["by city", "by month"])
def table(spark, folder, request):
    table = Table(folder, SCHEMA, request.param, sort_by=("city", "day"))
    assert table.read().isEmpty() and not table.has_rows()
    table.replace(create_literal_df(spark, EXISTING_ROWS, SCHEMA), by=["city", "day"])
    return table


def test_replace_overwrites_only_rows_with_matching_keys(spark, table):
    new_rows = [("a", 1, 1, "new"), ("A", 1, 1, "new"), ("", 1, 2, "new")]
    for _ in range(2):
        table.replace(create_literal_df(spark, new_rows, SCHEMA), by=["city", "day"])
        assert_same_rows(table.read(), EXISTING_ROWS[2:] + new_rows)


def test_replace_reads_only_affected_partitions_and_maintains_row_count(spark, table):
    assert table.row_count() == len(EXISTING_ROWS)
    corrupt_data_files(next(Path(table.folder.path).rglob("month=2")))
    new_rows = [(city, 1, 1, "new") for city in ("a", "b/{c}=%*", "é ")]
    for _ in range(2):
        table.replace(create_literal_df(spark, new_rows, SCHEMA), by=["city", "day"])
        assert table.row_count() == len(EXISTING_ROWS) + 1


def test_reads_and_writes_tolerate_interrupted_partition_overwrite(spark, table):
    # Simulate a write killed after Spark deleted a partition but before it moved the staged replacement into place.
    root = Path(table.folder.path)
    partition = table.folder_name(("a", 1)[-len(table.partition_by) :])
    staged_path = root / ".spark-staging-1" / partition
    staged_path.parent.mkdir(parents=True)
    (root / partition).rename(staged_path)
    (root / ".spark-staging-1" / "_SUCCESS").touch()
    assert_same_rows(table.read(), EXISTING_ROWS)

    new_rows = [("a", 1, 1, "later")]
    table.replace(create_literal_df(spark, new_rows, SCHEMA), by=["city", "day"])
    table.recover()
    assert_same_rows(table.read(), EXISTING_ROWS[2:] + new_rows)


def test_read_raises_after_partition_is_lost_to_storage_error(
    spark, table, tmp_path, monkeypatch
):
    def lose_partition(*args, **kwargs):
        next(Path(table.folder.path).rglob("month=2")).rename(tmp_path / "lost")
        raise OSError("rename failed")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_write", lose_partition)
        table.replace(
            create_literal_df(spark, [("a", 2, 2, "new")], SCHEMA), by=["city", "day"]
        )
    with pytest.raises(RuntimeError, match="lost the partitions"):
        table.read()


def test_compaction_merges_only_closed_months_and_is_idempotent(spark, folder):
    table = Table(
        folder,
        build_schema(year=INT, month=INT, serial=INT),
        ("year", "month"),
        sort_by=("serial",),
    )
    rows = [
        (2024, month, serial)
        for month, row_count in ((1, 10), (2, 25), (3, 10))
        for serial in range(row_count)
    ]
    writer = create_literal_df(spark, rows, table.schema).write.option(
        "maxRecordsPerFile", 2
    )
    writer.partitionBy(*table.partition_by).parquet(folder.path)
    month_dirs = [Path(folder.path, f"year=2024/month={month}") for month in (1, 2, 3)]
    open_month_files = read_data_files(month_dirs[2])

    compact(table, dt.date(2024, 3, 31), rows_per_file=10)
    assert (
        len(read_data_files(month_dirs[0])) == 1
        and 3 <= len(read_data_files(month_dirs[1])) <= 6
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in read_data_files(folder.path))
        <= 10
    )
    assert read_data_files(month_dirs[2]) == open_month_files
    assert_same_rows(table.read(), rows)
    compacted_files = read_data_files(folder.path)
    compact(table, dt.date(2024, 3, 31), rows_per_file=10)
    assert read_data_files(folder.path) == compacted_files


@pytest.mark.parametrize("layout", [BundledRawFolder, LooseRawFolder])
def test_raw_folder_upserts_files_and_filters_by_period(spark, tmp_path, layout):
    raw_folder = layout(Folder(spark, tmp_path / "a b"))
    first_path = raw_file_path("cluj", day(1))
    second_path = raw_file_path("cluj", day(3))
    bodies = {
        first_path: "old",
        raw_file_path("Cluj é", day(1)): 'two\n"lines" °C',
        second_path: "3",
        "raw/manual/x.json": "4",
    }
    assert raw_folder.read().isEmpty()

    raw_folder.put(raw_files(spark, bodies))
    raw_folder.put(raw_files(spark, {first_path: "new"}))
    assert_same_rows(
        raw_folder.read().dropna().drop("landed_at"),
        (bodies | {first_path: "new"}).items(),
    )
    assert_same_rows(
        raw_folder.read(Period(day(2), day(5))).select("file_path"), [(second_path,)]
    )
    assert raw_folder.read(Period.ending(day(2))).isEmpty()
    assert (tmp_path / "a b" / first_path).parent.is_dir()
    assert (tmp_path / "a b" / first_path).is_file() == (layout is LooseRawFolder)


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip_preserves_rows(spark, folder, file_format):
    rows = [
        (text, 0.1, timestamp_at(1, 3))
        for text in ('Țărm, "Old"', " padded ", "two\nlines", "back\\slash", "", "#1")
    ]
    rows += [(None, None, dt.datetime(2024, 3, 31, 3, 30, 0, 123456))]
    df = create_literal_df(
        spark, rows, build_schema(name=STRING, value=DOUBLE, ts=WALL_CLOCK)
    )
    export_rows(df, folder, "names", file_format)
    export = export_rows(df, folder, "names", file_format)
    assert_same_rows(export.rows, rows)
    assert export.row_count == len(rows)
    assert re.search(
        rf"/exports/\d{{4}}/\d\d/\d\d/names_\d{{8}}_\w+\.{file_format}$", export.path
    )


def test_export_preserves_row_order_across_part_files(spark, folder, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = (
        spark.range(1000)
        .selectExpr("999 - id AS number", "'°C' AS unit")
        .orderBy("number")
    )
    part_files = sorted(
        Path(export_rows(df, folder, "numbers", "json").path).glob("part-*")
    )
    lines = [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]
    assert len(part_files) > 1 and "°C" in lines[0]
    assert [json.loads(line)["number"] for line in lines] == list(range(1000))


def test_export_rejects_unknown_format(spark, folder):
    with pytest.raises(ValueError, match="unknown export format"):
        export_rows(spark.range(1), folder, "numbers", "pdf")


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    with batch_scratch(spark) as materialize_batch:
        file = Folder(spark, materialize_batch(spark.range(3)).inputFiles()[0])
        assert checkpoint_dir in file.path and file.exists()
    assert not file.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_replace_scans_many_city_partitions_only_once(spark, folder, monkeypatch):
    table = Table(folder, SCHEMA, ("city", "month"), sort_by=("city", "day"))
    old_rows = [
        (f"city{index}", 1, day_number, "old")
        for index in range(33)
        for day_number in (1, 2)
    ]
    new_rows = [(*row[:3], "new") for row in old_rows[::2]]
    table.replace(create_literal_df(spark, old_rows, SCHEMA), by=["city", "day"])

    def corrupt_files_then_join(*args):
        corrupt_data_files(Path(folder.path))
        return join_evenly(*args)

    monkeypatch.setattr(tables, "join_evenly", corrupt_files_then_join)
    table.replace(create_literal_df(spark, new_rows, SCHEMA), by=["city", "day"])
    assert_same_rows(table.read(), old_rows[1::2] + new_rows)


def test_city_month_partition_has_one_file_and_no_checksum_file(spark, folder):
    checksum_fs_options = {
        "fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    table = Table(folder, SCHEMA, ("city", "month"), options=checksum_fs_options)
    table.overwrite_partitions(create_literal_df(spark, EXISTING_ROWS, SCHEMA))
    assert len(list(Path(folder.path, "city=a/month=1").iterdir())) == 1
    assert_same_rows(table.read(), EXISTING_ROWS)
