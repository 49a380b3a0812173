"""Path helpers for raw files, laid out as ``raw/year=YYYY/month=MM/day=DD/<city>_YYYYMMDD.json``."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_FOLDER = "raw"
_DAY_PARTITION_PATTERN = (
    "^" + RAW_FOLDER + r"/year=(\d{4})/month=(\d{2})/day=(\d{2})/[^/]*\z"
)


def day_folder(date: dt.date) -> str:
    """Return the partition folder for the payloads of ``date``."""
    return f"{RAW_FOLDER}/year={date.year:04}/month={date.month:02}/day={date.day:02}"


def payload_path(city: Column, date: Column) -> Column:
    """Build the payload file path for a city and date."""
    folder = F.date_format(date, f"'{RAW_FOLDER}/year='yyyy'/month='MM'/day='dd'/'")
    return F.concat(folder, city, F.date_format(date, "'_'yyyyMMdd'.json'"))


def is_payload_file() -> Column:
    """Check whether ``file_path`` is a payload rather than, for example, a temp file from an interrupted write."""
    return F.col("file_path").endswith(".json")


def extract_partition_values() -> dict[str, Column]:
    """Extract ``year``, ``month`` and ``day`` from ``file_path`` as strings, empty outside the date partitions."""
    capture_groups = enumerate(("year", "month", "day"), start=1)
    return {
        name: F.regexp_extract("file_path", _DAY_PARTITION_PATTERN, group)
        for group, name in capture_groups
    }


def extract_partition_date() -> Column:
    """Return the date of the partition that directly contains ``file_path``, or null if there is none."""
    return F.concat_ws("-", *extract_partition_values().values()).try_cast("date")


def parent_folder() -> Column:
    """Return the parent folder of ``file_path``, or an empty string if the path has no slash."""
    return F.regexp_extract("file_path", r"(?s)^(.*)/", 1)


def extract_city() -> Column:
    """Extract the city key from ``file_path``: the file stem up to the first underscore."""
    stem = F.regexp_replace(F.substring_index("file_path", "/", -1), r"\.json\z", "")
    return F.substring_index(stem, "_", 1)
