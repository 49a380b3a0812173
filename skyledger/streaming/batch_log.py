"""Table-backed state for streams that accept arbitrarily late data.

Without a watermark, Spark's state store would have to retain every reading indefinitely. Tables store them more
cheaply, and each batch lists and reads only the period and city-bucket partitions that it touches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.calendar import date_of, month_index
from skyledger.operators.days import DAY_KEY
from skyledger.operators.joins import join_evenly
from skyledger.schemas import DATE, INT, LONG, STRING, build_schema
from skyledger.sources.folders import Folder
from skyledger.sources.table import BUCKET, PERIOD, Sharding, Table

SLOTS = 32


class BatchLog:
    """A log of micro-batches, assigned round-robin to :data:`SLOTS` partitions. Each write compacts its partition.

    This bounds the file count however long the stream runs, and each batch rewrites only a small part of the log.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partition_by: Sequence[str] = (),
        sharding: Sharding = Sharding(),
    ):
        table_schema = build_schema(schema, batch_id=LONG, slot=INT)
        self._table = Table(
            folder, table_schema, (*partition_by, "slot"), sharding=sharding
        )

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, replacing any earlier attempt with the same ``batch_id``."""
        batch_df = rows.withColumns(
            {"batch_id": F.lit(batch_id).cast("long"), "slot": F.lit(batch_id % SLOTS)}
        )
        self._table.replace(batch_df, by=["batch_id"])

    def read(self) -> DataFrame:
        """Return all logged rows with their ``batch_id``."""
        return self._table.read().drop("slot")


class ShardedBatchLog(BatchLog):
    """A batch log for rows with ``city`` and ``ts`` columns, partitioned by period, city bucket and slot."""

    def __init__(self, folder: Folder, schema: StructType, sharding: Sharding):
        super().__init__(
            folder, build_schema(schema, date=DATE), (PERIOD, BUCKET), sharding
        )

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, replacing any earlier attempt with the same ``batch_id``."""
        super().append(rows.withColumn("date", date_of("ts")), batch_id)

    def beside(self, rows: DataFrame) -> DataFrame:
        """Return all logged rows in the period and bucket partitions that ``rows`` map to."""
        return self._table.read_beside(rows.withColumn("date", date_of("ts")), levels=2)

    def rows_of(self, days: DataFrame) -> DataFrame:
        """Inner-join the logged rows to ``days``, which must be unique by city and date."""
        return join_evenly(
            self._table.read_beside(days, levels=2), days, DAY_KEY, "inner"
        )


class DailyRowCounts:
    """Running row counts per city and date. ``month_no`` is also available as a partition column."""

    def __init__(self, folder: Folder, partition_by: Sequence[str], sharding: Sharding):
        schema = build_schema(
            city=STRING, date=DATE, rows=LONG, batch_id=LONG, month_no=INT
        )
        self._table = Table(folder, schema, partition_by, sharding=sharding)

    def beside(self, days: DataFrame) -> DataFrame:
        """Return the totals in the partitions that ``days`` map to, each with the last batch that updated it."""
        return self._table.read_beside(_with_month_index(days))

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Add ``counts`` (one row per city and date) to the totals, skipping totals this batch already updated."""
        existing = self.beside(counts).withColumnRenamed("rows", "total")
        new_total = F.coalesce("total", F.lit(0)) + F.when(
            F.col("batch_id") == batch_id, 0
        ).otherwise(F.col("rows"))
        totals = counts.join(existing, DAY_KEY, "left").withColumns(
            {"rows": new_total, "batch_id": F.lit(batch_id)}
        )
        self._table.replace(_with_month_index(totals), DAY_KEY)


def _with_month_index(days: DataFrame) -> DataFrame:
    return days.withColumn("month_no", month_index(F.col("date")))
