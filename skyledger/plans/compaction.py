"""Small-file compaction for the partitions of closed months."""

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions import exact
from skyledger.operators.joins import join_evenly
from skyledger.session import get_shuffle_partitions
from skyledger.sources.literals import create_literal_df
from skyledger.sources.scratch import materialize
from skyledger.sources.table import Table

ROWS_PER_FILE = 1_000_000

_MONTH = ["year", "month"]
# Limit the partitions coalesced without a shuffle, because each adds a separate scan to the query plan.
_MERGED_IN_PLACE = 128


def compact(
    table: Table, as_of: dt.date, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the partitions of months that ended before ``as_of``, leaving the data unchanged.

    A partition is skipped if no file exceeds ``rows_per_file`` and it has a single file when one is enough, or else
    at most twice the target file count. This makes compaction idempotent. Returns ``files_before`` for each month.

    The largest partitions are coalesced without a shuffle, using one task per target file. The rest share one shuffle.
    """
    table.recover()
    partition_cols = list(table.partition_by)
    file_stats_df = materialize(_count_rows_per_file(table))
    target_files = F.ceil(F.sum("rows") / rows_per_file)
    needs_compaction = (F.max("rows") > rows_per_file) | (
        F.count("*") > F.when(target_files == 1, 1).otherwise(2 * target_files)
    )
    agg_exprs = (
        F.sum("rows").alias("size"),
        target_files.alias("parts"),
        needs_compaction.alias("is_untidy"),
    )
    to_compact_df = materialize(
        file_stats_df.filter(_is_month_closed(as_of))
        .groupBy(*partition_cols)
        .agg(*agg_exprs)
        .filter("is_untidy")
    )
    if (
        partitions := to_compact_df.orderBy(F.desc("size"), *partition_cols)
        .select(*partition_cols, "parts")
        .collect()
    ):
        to_coalesce = partitions[:_MERGED_IN_PLACE]
        to_shuffle = partitions[_MERGED_IN_PLACE:]
        compacted_dfs = [
            _read_partitions(table, [partition]).coalesce(partition.parts)
            for partition in to_coalesce
        ]
        if to_shuffle:
            target_files_df = create_literal_df(
                to_compact_df.sparkSession,
                to_shuffle,
                to_compact_df.select(*partition_cols, "parts").schema,
            )
            compacted_dfs.append(
                _repartition_by_part(
                    table, _read_partitions(table, to_shuffle), target_files_df
                )
            )
        sorted_df = _union_preserving_partitions(compacted_dfs).sortWithinPartitions(
            *partition_cols, *table.sort_by
        )
        table.rewrite(
            _partition_folders(table, partitions),
            sorted_df,
            maxRecordsPerFile=str(rows_per_file),
        )
    return file_stats_df.groupBy(*_MONTH).agg(F.count("*").alias("files_before"))


def compact_and_report(
    name: str,
    table: Table,
    temperature_col: str,
    as_of: dt.date,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Run :func:`compact`, then re-read the table and return monthly statistics with file counts before and after."""
    files_before_df = compact(table, as_of, rows_per_file)
    files_after_df = (
        _count_rows_per_file(table)
        .groupBy(*_MONTH)
        .agg(F.count("*").alias("files_after"))
    )
    monthly_stats_df = (
        table.read()
        .groupBy(*_MONTH)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("city").alias("cities"),
            F.size(F.collect_set("date")).cast("long").alias("dates"),
            exact.decimal_mean(temperature_col).alias("mean_temp"),
        )
    )
    return (
        monthly_stats_df.join(files_before_df, _MONTH)
        .join(files_after_df, _MONTH)
        .withColumns({"table_name": F.lit(name), "closed": _is_month_closed(as_of)})
        .select(
            "table_name",
            *_MONTH,
            "closed",
            *monthly_stats_df.columns[2:],
            "files_before",
            "files_after",
        )
    )


def _partition_folders(table: Table, partitions: Sequence[Row]) -> list[str]:
    return [
        table.folder_name([partition[key] for key in table.partition_by])
        for partition in partitions
    ]


def _read_partitions(table: Table, partitions: Sequence[Row]) -> DataFrame:
    return table.placed(table.read_folders(_partition_folders(table, partitions)))


def _repartition_by_part(
    table: Table, rows: DataFrame, target_files_df: DataFrame
) -> DataFrame:
    """Hash-repartition rows so each target file goes to one task. The writer splits any file left oversized by skew."""
    partition_cols = list(table.partition_by)
    file_index = F.pmod(F.xxhash64(*table.sort_by), "parts")
    repartitioned_df = join_evenly(
        rows, target_files_df, partition_cols, "inner"
    ).repartition(
        get_shuffle_partitions(rows.sparkSession), *partition_cols, file_index
    )
    return repartitioned_df.drop("parts")


def _union_preserving_partitions(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames while preserving the Spark partitions of each input."""
    # Spark runs a union of only single-partition inputs as one task. Adding a zero-partition input prevents that.
    empty_df = dfs[0].sparkSession.range(0).select()
    return reduce(DataFrame.unionByName, dfs).unionByName(
        empty_df, allowMissingColumns=True
    )


def _count_rows_per_file(table: Table) -> DataFrame:
    """Return the partition values and row count (``rows``) of each data file."""
    with_file_df = table.placed(table.read().withColumn("file", F.input_file_name()))
    return with_file_df.groupBy(*table.partition_by, "file").agg(
        F.count("*").alias("rows")
    )


def _is_month_closed(as_of: dt.date) -> Column:
    return F.last_day(F.make_date("year", "month", F.lit(1))) < as_of
