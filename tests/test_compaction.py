"""Tests for how compaction distributes work across Spark tasks."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq

from skyledger.plans import compaction
from skyledger.schemas import INT, build_schema
from skyledger.sources.literals import create_literal_df
from skyledger.sources.table import Table
from tests.support import assert_same_rows, read_data_files

AS_OF = dt.date(2025, 1, 1)


def make_fragmented_table(spark, folder, partition_sizes):
    table = Table(
        folder,
        build_schema(year=INT, month=INT, serial=INT),
        ("year", "month"),
        sort_by=("serial",),
    )
    rows = [
        (2024, month, -serial)
        for month, size in enumerate(partition_sizes, 1)
        for serial in range(size)
    ]
    writer = create_literal_df(spark, rows, table.schema).write.option(
        "maxRecordsPerFile", 2
    )
    writer.partitionBy(*table.partition_by).parquet(folder.path)
    return table, rows


def test_compacts_partitions_in_parallel_without_a_shuffle(spark, folder, monkeypatch):
    table, rows = make_fragmented_table(spark, folder, [6] * 5)
    original_write, write_calls = Table._write, []

    def spy_write(self, df, **options):
        plan = df._jdf.queryExecution().executedPlan().toString()
        write_calls.append(("Exchange" in plan, df.rdd.getNumPartitions()))
        original_write(self, df, **options)

    monkeypatch.setattr(Table, "_write", spy_write)
    compaction.compact(table, AS_OF)
    assert write_calls == [(False, 5)]
    assert len({file.name.split("-")[1] for file in read_data_files(folder.path)}) == 5
    assert_same_rows(table.read(), rows)


def test_compacts_partitions_beyond_the_in_place_merge_limit(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(compaction, "_MERGED_IN_PLACE", 1)
    table, rows = make_fragmented_table(spark, folder, [6, 25, 15])
    compaction.compact(table, AS_OF, rows_per_file=10)
    for month, max_files in ((1, 1), (2, 6), (3, 4)):
        files = read_data_files(Path(folder.path, f"year=2024/month={month}"))
        serials_per_file = [
            pq.ParquetFile(file).read()["serial"].to_pylist() for file in files
        ]
        assert len(files) <= max_files and all(
            len(serials) <= 10 and serials == sorted(serials)
            for serials in serials_per_file
        )
    assert_same_rows(table.read(), rows)
