"""CSV and JSON exports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.calendar import utc_now
from skyledger.sources.folders import Folder, unique_name

log = logging.getLogger(__name__)

_ISO_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    **_ISO_TIMESTAMP_OPTIONS,
}

_WRITE_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {**_ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
}
_READ_OPTIONS = {
    # Use a null sentinel that never occurs in the data, so quoted empty strings stay distinct from empty (null) fields.
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\0"},
    "json": _ISO_TIMESTAMP_OPTIONS,
}
FORMATS = tuple(_WRITE_OPTIONS)


@dataclass(frozen=True)
class ExportResult:
    """An export's output path, its row count, and a DataFrame that reads the exported files."""

    path: str
    row_count: int
    rows: DataFrame


def export_rows(
    df: DataFrame, root: Folder, name: str, file_format: str
) -> ExportResult:
    """Write ``df`` to a new directory ``exports/YYYY/MM/DD/<name>_<time>.<format>`` under ``root``.

    Tasks write in parallel. Reading the part files in name order preserves the input row order.
    CSV output has a header in each file; JSON output has one record per line.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown export format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    path = (
        root
        / "exports"
        / f"{utc_now():%Y/%m/%d}"
        / f"{name}_{unique_name()}.{file_format}"
    ).path
    df.write.save(path, file_format, **_WRITE_OPTIONS[file_format])
    exported_df = root.spark.read.load(
        path, file_format, df.schema, **_READ_OPTIONS[file_format]
    )
    result = ExportResult(path, exported_df.count(), exported_df)
    log.info("exported %d rows to %s", result.row_count, path)
    return result
