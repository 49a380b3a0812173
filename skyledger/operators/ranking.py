"""Top-N per group and global row numbering, without shuffling a whole group into one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schemas import INT, LONG, build_schema
from skyledger.sources.literals import create_literal_df
from skyledger.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# The largest window rank limit that Spark applies both before and after the shuffle.
WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in a ``position`` column.

    Spark also applies limits of up to 1,000 before the shuffle (``WindowGroupLimit``), so each task
    shuffles at most ``limit`` rows per group, regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group, with all of its columns."""
    return top_n_per_group(df, keys, order_by, 1).drop("position")


def with_global_row_number(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a global 1-based row number as ``position``. ``order_by`` must have no ties.

    The rows are range-partitioned and sorted in parallel. A row's position is its index within its partition plus
    the sizes of all preceding partitions, so only one count per shuffle partition is collected and broadcast.
    """
    id_cols = {
        "range_no": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted(
        sorted_df.groupBy("range_no").agg(F.count("*"), F.max("serial")).collect()
    )
    cumulative_counts = accumulate(row_count for _, row_count, _ in partition_stats)
    offsets = [
        (partition_id, end_position - max_id)
        for (partition_id, _, max_id), end_position in zip(
            partition_stats, cumulative_counts
        )
    ]
    offsets_df = F.broadcast(
        create_literal_df(
            df.sparkSession, offsets, build_schema(range_no=INT, shift=LONG)
        )
    )
    position = (F.col("serial") + F.col("shift")).alias("position")
    return sorted_df.join(offsets_df, "range_no").select(*df.columns, position)
