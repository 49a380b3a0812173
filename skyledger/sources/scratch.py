"""Shared scratch storage for intermediate results that are reused and must survive executor loss."""

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.folders import Folder, unique_name

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> Folder:
    """Return the scratch root under the checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / "skyledger"


def new_output_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique output directory for a job that has none configured. It is not deleted on exit."""
    folder = get_scratch_root(spark) / f"{label}_{unique_name()}"
    log.info("writing to %s", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, truncating its lineage.

    Unlike an RDD checkpoint, Parquet supports column pruning and gives the optimizer accurate size
    statistics. The files are deleted when the application exits.
    """
    folder = (get_scratch_root(df.sparkSession) / "intermediate").new_session_folder()
    return (folder / "rows").save(df)


@contextmanager
def batch_scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` variant for long-running streams. Its files are deleted when the block succeeds."""
    with (get_scratch_root(spark) / "intermediate").new_work_folder() as folder:
        yield lambda df: (folder / unique_name()).save(df)
