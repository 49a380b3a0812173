"""Registry of a warehouse's streaming jobs and their input sources, keyed by name."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.functions.calendar import utc_now
from skyledger.sources.folders import Folder
from skyledger.sources.raw_folder import LooseRawFolder
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.alerts import AnomalyAlertStream
from skyledger.streaming.daily import DailySummaryStream
from skyledger.streaming.episodes import EpisodeStream
from skyledger.streaming.inbox import Inbox
from skyledger.streaming.job import StreamJob
from skyledger.streaming.latest import LatestConditionsStream
from skyledger.streaming.loading import LoadStream
from skyledger.streaming.validation import ValidationStream

_StreamFactory = Callable[[Warehouse, Folder], StreamJob]

_RAW_FILE_STREAMS: dict[str, _StreamFactory] = {
    "load": lambda warehouse, folder: LoadStream(folder, warehouse),
    "validation": lambda warehouse, folder: ValidationStream(folder),
}
_READING_STREAMS: dict[str, _StreamFactory] = {
    "daily-summary": lambda warehouse, folder: DailySummaryStream(
        folder, warehouse.weather_codes, warehouse.sharding
    ),
    "latest-conditions": lambda warehouse, folder: LatestConditionsStream(
        folder, warehouse.weather_codes, warehouse.sharding
    ),
    "episodes": lambda warehouse, folder: EpisodeStream(folder, warehouse.sharding),
    "alerts": lambda warehouse, folder: AnomalyAlertStream(
        folder,
        warehouse.hourly.read(),
        _current_year_start(),
        sharding=warehouse.sharding,
    ),
}
STREAM_NAMES = (*_RAW_FILE_STREAMS, *_READING_STREAMS)


def open_stream(warehouse: Warehouse, name: str) -> tuple[StreamJob, DataFrame]:
    """Return the job stored under ``streams/<name>/`` and its input stream.

    Readings come from ``inbox/readings/``. Raw files come from the raw zone if it stores individual files, and
    otherwise from bundles in ``inbox/raw_files/``.
    """
    if name not in STREAM_NAMES:
        raise ValueError(
            f"unknown stream {name!r}; choose from {', '.join(STREAM_NAMES)}"
        )
    root = warehouse.root
    job = (_RAW_FILE_STREAMS | _READING_STREAMS)[name](
        warehouse, root / "streams" / name
    )
    if name in _READING_STREAMS:
        return job, Inbox.of_readings(root / "inbox" / "readings").stream()
    if warehouse.loose_files:
        return job, LooseRawFolder(root).stream()
    return job, Inbox.of_raw_files(root / "inbox" / "raw_files").stream()


def _current_year_start() -> dt.date:
    return dt.date(utc_now().year, 1, 1)
