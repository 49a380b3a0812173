"""Utilities for applying NumPy code to a DataFrame's text column in size-bounded Arrow batches."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.llm.documents import text_or_empty

# Keep slices small: intermediate arrays can be tens of times larger than the input slice.
MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 4096

BATCH_SETTING, BATCH_BYTES = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    2 * MAX_SLICE_BYTES,
)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = MAX_SLICE_BYTES,
    max_rows: int = MAX_SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``max_bytes`` of ``text`` and at most ``max_rows`` rows, never splitting a text."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        slice_starts = np.flatnonzero(
            np.diff(
                byte_offsets // max_bytes + np.arange(len(byte_offsets)) // max_rows,
                prepend=-1,
            )
        )
        for start, stop in pairwise([*slice_starts.tolist(), batch.num_rows]):
            yield batch.slice(start, stop - start)


def iter_slice_groups(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group consecutive slices from :func:`iter_text_slices` into about ``max_bytes`` and at most ``max_rows`` rows.

    Consume each group before advancing to the next.
    """
    group_id = group_bytes = group_rows = 0

    def assign_group(text_slice: pa.RecordBatch) -> int:
        nonlocal group_id, group_bytes, group_rows
        if group_bytes >= max_bytes or group_rows + text_slice.num_rows > max_rows:
            group_id, group_bytes, group_rows = group_id + 1, 0, 0
        group_bytes, group_rows = (
            group_bytes + text_slice["text"].nbytes,
            group_rows + text_slice.num_rows,
        )
        return group_id

    slices = iter_text_slices(
        batches, min(max_bytes, MAX_SLICE_BYTES), min(max_rows, MAX_SLICE_ROWS)
    )
    return (group for _, group in groupby(slices, assign_group))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` while limiting use of the off-heap memory shared by the JVM and its Python workers.

    Both hold buffers several times the batch size, so batches are capped at :data:`BATCH_BYTES` unless the
    session already sets a limit. Workers are reused, so each task also releases its freed memory to the OS.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    func: Callable[[list[str]], Sequence],
    result_schema: str | StructType,
    keep_text: bool = False,
) -> DataFrame:
    """Apply ``func`` to the ``text`` column, returning one row per input row.

    ``func`` takes a list of texts and returns one array per field of ``result_schema``. The output contains
    ``passthrough_cols``, then :func:`sanitized_text` if ``keep_text`` is set, then the result columns.
    """
    input_df = df.select(*passthrough_cols, sanitized_text())
    result_fields = (
        StructType.fromDDL(result_schema)
        if isinstance(result_schema, str)
        else result_schema
    )
    retained_cols = slice(None if keep_text else -1)
    schema = StructType([*input_df.schema.fields[retained_cols], *result_fields])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for text_slice in iter_text_slices(batches):
            yield pa.record_batch(
                [
                    *text_slice.columns[retained_cols],
                    *func(text_slice["text"].to_pylist()),
                ],
                arrow_schema,
            )

    return map_batches(input_df, process_partition, schema)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair into one array."""
    ends = np.cumsum(sizes, dtype=np.int64)
    positions = np.repeat(starts - ends + sizes, sizes)
    positions += np.arange(len(positions))
    return positions


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
