"""Append-only input directories for file streams, with support for replaying a stored table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.schemas import RAW_FILES, READINGS
from skyledger.sources.folders import Folder
from skyledger.sources.raw_folder import BUNDLE_OPTIONS
from skyledger.streaming.job import StreamJob


@dataclass(frozen=True)
class Inbox:
    """A directory to which producers append files of one schema. ``arrival`` names the arrival timestamp column."""

    folder: Folder
    schema: StructType
    arrival: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of_readings(cls, folder: Folder) -> Inbox:
        """Create an inbox for Parquet files of flattened readings."""
        return cls(folder, READINGS, "fetched_at")

    @classmethod
    def of_raw_files(cls, folder: Folder) -> Inbox:
        """Create an inbox for JSON Lines bundles of raw files."""
        return cls(folder, RAW_FILES, "landed_at", "json", BUNDLE_OPTIONS)

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the inbox as new files."""
        df.write.save(self.folder.path, self.file_format, "append", **self.options)

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the files in the inbox."""
        rate_limit = (
            {"maxBytesPerTrigger": max_bytes_per_batch} if max_bytes_per_batch else {}
        )
        path = self.folder.create().path
        return self.folder.spark.readStream.load(
            path, self.file_format, self.schema, **self.options, **rate_limit
        )

    def replay(self, df: DataFrame, job: StreamJob, num_chunks: int = 3) -> DataFrame:
        """Replay ``df`` through ``job`` in arrival order, nulls first, and return the job's result.

        The rows are split into ``num_chunks`` chunks of roughly equal size. The job stops after each chunk and
        resumes from its checkpoint for the next, like a scheduled stream.
        """
        arrival = F.col(self.arrival)
        quantiles = [chunk / num_chunks for chunk in range(1, num_chunks + 1)]
        cutoffs = (
            df.agg(
                F.percentile_approx(arrival, quantiles, 100).cast("array<string>")
            ).first()[0]
            or []
        )
        after_cutoff = [
            F.when(arrival > F.lit(cutoff).cast("timestamp_ntz"), 1).otherwise(0)
            for cutoff in cutoffs[:-1]
        ]
        for chunk in range(len(after_cutoff) + 1):
            self.deliver(df.filter(sum(after_cutoff, F.lit(0)) == chunk))
            job.catch_up(self.stream())
        return job.result()
