"""Streaming job that validates raw files as they land."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.calendar import date_of, month_index
from skyledger.operators.validation import validate_files
from skyledger.schemas import DATE, INT, LONG, STRING, WALL_CLOCK, build_schema
from skyledger.sources.folders import Folder
from skyledger.streaming.batch_log import BatchLog
from skyledger.streaming.job import StreamJob

_FLAG_COLUMNS = ("valid", "invalid_json", "missing_fields", "too_few_records")
_COUNTS_SCHEMA = build_schema(
    landed_date=DATE, files=LONG, **dict.fromkeys(_FLAG_COLUMNS, LONG)
)
_REJECTS_SCHEMA = build_schema(file_path=STRING, landed_at=WALL_CLOCK, errors=STRING)


class ValidationStream(StreamJob):
    """Counts valid and invalid files per landing date and records the rejected files.

    Both outputs are batch logs, so rerunning a batch is idempotent.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._counts = BatchLog(folder / "counts", _COUNTS_SCHEMA)
        self._rejects = BatchLog(
            folder / "rejects",
            build_schema(_REJECTS_SCHEMA, month_no=INT),
            ["month_no"],
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that validates each file and calls :meth:`apply` on each micro-batch of results."""
        return validate_files(stream).writeStream.foreachBatch(self.apply)

    def apply(self, validated_df: DataFrame, batch_id: int) -> None:
        """Write the counts and rejected files for one batch."""
        validated_df = validated_df.withColumn(
            "month_no", month_index(date_of("landed_at"))
        ).persist()
        try:
            counts = validated_df.groupBy(
                date_of("landed_at").alias("landed_date")
            ).agg(
                F.count("*").alias("files"),
                *(F.count_if(flag).alias(flag) for flag in _FLAG_COLUMNS)
            )
            self._counts.append(counts, batch_id)
            self._rejects.append(validated_df.filter(~F.col("valid")), batch_id)
        finally:
            validated_df.unpersist()

    def result(self) -> DataFrame:
        """Return the running counts per landing date."""
        totals = [F.sum(name).alias(name) for name in ("files", *_FLAG_COLUMNS)]
        return self._counts.read().groupBy("landed_date").agg(*totals)

    def rejects(self) -> DataFrame:
        """Return one row per rejected file, with its validation errors."""
        return self._rejects.read().drop("month_no")
