"""Quarantine and retention of raw files."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import raw_paths
from skyledger.functions.calendar import timestamp_ntz_literal
from skyledger.operators.validation import find_invalid_files
from skyledger.sources.folders import Folder
from skyledger.sources.raw_folder import RawFolder


def quarantine(raw_files_df: DataFrame, output_folder: Folder) -> DataFrame:
    """Write each invalid file's path, failure reason and original body to a new folder, and return the reasons."""
    return output_folder.save(find_invalid_files(raw_files_df)).drop("body")


def apply_retention(
    raw_zone: RawFolder,
    report_folder: Folder,
    now: dt.datetime,
    retention_days: int = 90,
) -> DataFrame:
    """Remove files from the raw zone that landed more than ``retention_days`` days before ``now`` (UTC).

    First writes two reports to the new ``report_folder``: ``expired_paths`` and ``folders`` (expired and retained file
    counts and bytes per raw folder). Returns the latter. Folders with no expired files are left untouched.
    """
    raw_files_df = raw_zone.read()
    cutoff = now - dt.timedelta(retention_days)
    is_expired = F.col("landed_at") < timestamp_ntz_literal(cutoff)
    (report_folder / "expired_paths").save(
        raw_files_df.filter(is_expired).select("file_path")
    )

    def sum_bytes_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.octet_length("body")).otherwise(0))

    folder_stats_df = raw_files_df.groupBy(
        raw_paths.parent_folder().alias("folder")
    ).agg(
        F.count_if(is_expired).alias("expired_files"),
        sum_bytes_if(is_expired).alias("expired_bytes"),
        F.count_if(~is_expired).alias("kept_files"),
        sum_bytes_if(~is_expired).alias("kept_bytes"),
    )
    report_df = (report_folder / "folders").save(folder_stats_df)
    raw_zone.expire(cutoff)
    return report_df
