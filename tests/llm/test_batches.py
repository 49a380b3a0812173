"""Tests for the batch size limits that bound worker memory."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    BATCH_BYTES,
    BATCH_SETTING,
    map_batches,
    iter_text_slices,
)


@pytest.mark.parametrize("own_limit", [None, 100_000])
def test_batch_size_uses_default_limit_unless_set_in_session(spark, own_limit):
    session, text_bytes = spark.newSession(), 10_000
    if own_limit:
        session.conf.set(BATCH_SETTING, own_limit)

    def count_rows(batches):
        return (pa.record_batch({"rows": [batch.num_rows]}) for batch in batches)

    texts = session.range(1000, numPartitions=1).select(
        F.repeat(F.lit("a"), text_bytes).alias("text")
    )
    batch_sizes = [
        row.rows for row in map_batches(texts, count_rows, "rows long").collect()
    ]
    assert sum(batch_sizes) == 1000
    assert max(batch_sizes) * text_bytes == pytest.approx(
        own_limit or BATCH_BYTES, abs=2 * text_bytes
    )


def test_slices_end_after_text_that_reaches_byte_limit():
    batch = pa.record_batch({"text": ["a" * size for size in (4, 4, 4, 35, 0, 3, 1)]})
    assert [
        chunk.num_rows
        for chunk in iter_text_slices([batch.slice(0, 0), batch], max_bytes=10)
    ] == [3, 1, 2, 1]
