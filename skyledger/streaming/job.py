"""Base class for streaming jobs: checkpoint location, and processing-time and available-now triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.session import limit_task_sizes
from skyledger.sources.folders import Folder


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder``. Reusing the folder resumes the job.

    Spark may rerun the last batch after a restart, so batch processing must be idempotent. A job's
    ``sharding`` is persisted with its tables on the first batch and is fixed from then on.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return the job's writer for ``stream`` without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query with ``every`` as its trigger interval."""
        return self._start(self.writer(stream).trigger(processingTime=every))

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(self.writer(stream).trigger(availableNow=True)).awaitTermination()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        limit_task_sizes(self.folder.spark)
        return writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        ).start()
