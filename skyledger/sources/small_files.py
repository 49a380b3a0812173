"""Fast appends of many small Parquet files to a partitioned directory on a local or mounted file system.

Without its native library, Hadoop forks a ``chmod`` process for every file and directory it creates there, which
costs far more than writing a city/month partition. Here Spark shuffles and sorts the rows, and tasks write with Arrow.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from skyledger.sources.folders import Folder

_LOCAL_SCHEME = "file:"
_CODEC = "spark.sql.parquet.compression.codec"
_SHARED_CODECS = ("snappy", "gzip", "zstd")
_BATCHES_PER_ROW_GROUP = 16
# Match Spark's escaping of partition values in directory names.
_ESCAPED, _NO_VALUE = (
    re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""),
    "__HIVE_DEFAULT_PARTITION__",
)


def can_append(folder: Folder) -> bool:
    """Return whether ``folder`` is a ``file:`` path and Arrow supports the session's compression codec."""
    return (
        folder.uri().startswith(_LOCAL_SCHEME)
        and folder.spark.conf.get(_CODEC).lower() in _SHARED_CODECS
    )


def append(df: DataFrame, folder: Folder, partition_by: Sequence[str]) -> None:
    """Append ``df`` as one file per task and partition. Each task's rows must be sorted by ``partition_by``.

    Each task attempt writes to its own hidden staging directory. Files from successful attempts are committed
    only after all tasks succeed, so failed or retried tasks leave no partial or duplicate output.
    """
    sc = folder.spark.sparkContext
    codec = folder.spark.conf.get(_CODEC).lower()
    with folder.new_work_folder(prefix=".incoming-") as staging_folder:
        table_path, staging_path = (
            location.uri().removeprefix(_LOCAL_SCHEME)
            for location in (folder, staging_folder)
        )

        def write_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            attempt_id = uuid.uuid4().hex
            for partition_dir, slices in groupby(
                _split_by_partition(batches, partition_by), itemgetter(0)
            ):
                os.makedirs(
                    output_dir := f"{staging_path}/{attempt_id}/{partition_dir}"
                )
                _write_file(
                    f"{output_dir}/part-{attempt_id}.{codec}.parquet",
                    map(itemgetter(1), slices),
                    codec,
                )
            if os.path.exists(f"{staging_path}/{attempt_id}"):
                yield pa.record_batch([[f"{staging_path}/{attempt_id}"]], ["path"])

        if attempt_dirs := [
            row.path for row in df.mapInArrow(write_batches, "path string").collect()
        ]:
            attempts_rdd = sc.parallelize(
                attempt_dirs, min(len(attempt_dirs), sc.defaultParallelism)
            )
            attempts_rdd.foreach(
                lambda attempt_dir: _merge_directory(attempt_dir, table_path)
            )
    folder.mark("_SUCCESS")


def _split_by_partition(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield the partition directory and non-partition columns for each run of rows with equal ``keys``."""
    for batch in batches:
        run_ends = {
            end
            for key in keys
            for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
        }
        data = batch.drop_columns(list(keys))
        for start, end in pairwise([0, *sorted(run_ends)]):
            yield "/".join(
                _partition_dir_name(key, batch[key][start].as_py()) for key in keys
            ), data.slice(start, end - start)


def _partition_dir_name(column: str, value: object) -> str:
    escaped = (
        ""
        if value is None
        else _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
    )
    return f"{column}={escaped or _NO_VALUE}"


def _write_file(path: str, batches: Iterator[pa.RecordBatch], codec: str) -> None:
    row_group = list(islice(batches, _BATCHES_PER_ROW_GROUP))
    schema = row_group[0].schema
    # Skip statistics for floats: Arrow excludes NaN from min/max, but Spark's filters treat it as the largest value.
    stats_columns = [
        field.name for field in schema if not pa.types.is_floating(field.type)
    ]
    options = {
        "compression": codec,
        "write_statistics": stats_columns,
        "write_page_checksum": True,
        "store_schema": False,
    }
    with pa.output_stream(path, None, 1 << 16) as file, pq.ParquetWriter(
        file, schema, **options
    ) as writer:
        while row_group:
            writer.write_table(pa.Table.from_batches(row_group))
            row_group = list(islice(batches, _BATCHES_PER_ROW_GROUP))


def _merge_directory(source: str, target: str) -> None:
    """Merge ``source`` into ``target``, moving whole directories where possible. Safe under concurrency and retries."""
    for name in os.listdir(source):
        try:
            os.rename(f"{source}/{name}", f"{target}/{name}")
        except OSError:
            if not os.path.isdir(f"{target}/{name}"):
                raise
            _merge_directory(f"{source}/{name}", f"{target}/{name}")
