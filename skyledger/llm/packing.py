"""Hierarchical packing of tokenised documents into training sequences of several lengths.

Attention cost is quadratic in a piece's length, so short documents are trained in short context windows, and each
optimiser step gets sequences of similar cost; see Yao et al., "Hierarchical balance packing", 2025.
Tokens are packed in the task that reads them, one bounded pool at a time, and are never shuffled. To form the steps,
only one narrow metadata row per sequence is sorted globally.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    map_batches,
    iter_slice_groups,
    sanitized_text,
    to_struct_array,
)
from skyledger.llm.documents import repartition_small_input
from skyledger.llm.tokenizing import encode
from skyledger.llm.windows import Piece, fill_windows
from skyledger.operators.ranking import with_global_row_number
from skyledger.sources.scratch import materialize

_SEQUENCES = """
    tier int, cost long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""
_SEQUENCES_AT_ONCE = 512


@dataclass(frozen=True)
class PackingConfig:
    """Context window sizes, the end-of-document token id, and the batch shape of a training step.

    In each step, each of the ``ranks`` devices gets ``rank_tokens`` tokens in sequences of a single tier.
    ``pool_bytes`` and ``pool_documents`` limit how much a task packs at a time.
    """

    tiers: Sequence[int] = (128, 512, 2048)
    end_id: int = 1
    ranks: int = 8
    rank_tokens: int = 8192
    pool_bytes: int = 40 << 20
    pool_documents: int = 200_000


class PackedDataset(NamedTuple):
    """Packed sequences and their training schedule, each with one row per ``sequence_id``.

    ``sequences`` holds the ``tier``, the attention ``cost``, the ``pieces`` and the unpadded token ``ids`` as
    little-endian uint32. ``schedule`` holds the training ``step`` and device ``rank`` assigned to the sequence.
    """

    sequences: DataFrame
    schedule: DataFrame


def pack_documents(
    docs: DataFrame, tokenizer_file: str, layout: PackingConfig = PackingConfig()
) -> PackedDataset:
    """Tokenise and pack ``docs`` into sequences, so that every token belongs to exactly one piece.

    At most one sequence per pool is shorter than its tier. Pools are consecutive rows in storage order, which also
    breaks ties in length, so the same input files produce the same sequences. An empty text is encoded as just the
    end-of-document token. Duplicate rows are packed once per occurrence; ``doc_id`` is passed through and may
    be null. ``tokenizer_file`` is read once, on the driver.
    Null text is treated as empty, and text is never truncated. Other columns are ignored; empty input returns no rows.
    """
    sequences = materialize(fill_sequences(docs, tokenizer_file, layout))
    return PackedDataset(sequences, balance_steps(sequences, layout))


def fill_sequences(
    docs: DataFrame, tokenizer_file: str, layout: PackingConfig = PackingConfig()
) -> DataFrame:
    """Build the ``sequences`` table of :func:`pack_documents`.

    Materialize the result before use, because a retried task may assign different sequence ids.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_file).to_str()
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in iter_slice_groups(
            batches, layout.pool_bytes, layout.pool_documents
        ):
            yield from _pack_pool(
                pool, Tokenizer.from_str(tokenizer_json.value), layout
            )

    texts = repartition_small_input(docs).select(
        F.col("doc_id").cast("long"), sanitized_text()
    )
    return map_batches(texts, pack_partition, _SEQUENCES).withColumn(
        "sequence_id", F.monotonically_increasing_id()
    )


def balance_steps(
    sequences: DataFrame, layout: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return the ``(sequence_id, step, rank)`` schedule for materialized ``(sequence_id, tier, cost)`` rows.

    Each tier is sorted by descending cost, then id, and split into steps; only its last step may be partial. Within
    a step, sequences are assigned to ranks in snake order. Steps are numbered by tier and cost, so shuffle their
    order for training.
    """
    tier_counts = dict(sequences.groupBy("tier").count().collect())
    ordered = with_global_row_number(
        sequences.select("sequence_id", "tier", "cost"),
        ["tier", F.desc("cost"), "sequence_id"],
    )
    assignments = []
    sequence_offset = 0
    step_offset = 0
    for tier in sorted(set(layout.tiers)):
        sequences_per_step = layout.ranks * max(1, layout.rank_tokens // tier)
        index_in_tier = F.col("position") - 1 - sequence_offset
        step = (
            F.call_function("div", index_in_tier, F.lit(sequences_per_step))
            + step_offset
        )
        snake_index = index_in_tier % sequences_per_step % (2 * layout.ranks)
        rank = F.least(snake_index, 2 * layout.ranks - 1 - snake_index).cast("int")
        assignments.append(
            F.when(
                F.col("tier") == tier, F.struct(step.alias("step"), rank.alias("rank"))
            )
        )
        sequence_offset += tier_counts.get(tier, 0)
        step_offset += -(-tier_counts.get(tier, 0) // sequences_per_step)
    return ordered.select(
        "sequence_id", F.coalesce(*assignments).alias("place")
    ).select("sequence_id", "place.*")


def build_piece_manifest(packed: PackedDataset) -> DataFrame:
    """Return one row per piece with its source span, the CRC-32 of its stored ids, and its sequence, step and rank."""

    def with_checksum(piece: Column) -> Column:
        byte_offset, byte_length = (
            (4 * piece[field]).cast("int") for field in ("offset", "length")
        )
        return piece.withField(
            "ids_crc32", F.crc32(F.substring("ids", byte_offset + 1, byte_length))
        )

    pieces = packed.sequences.select(
        "sequence_id", "tier", F.inline(F.transform("pieces", with_checksum))
    )
    return pieces.join(packed.schedule, "sequence_id").select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step",
        "rank",
    )


def _pack_pool(
    pool: Iterable[pa.RecordBatch], tokenizer: Tokenizer, layout: PackingConfig
) -> Iterator[pa.RecordBatch]:
    doc_ids = []

    def iter_texts() -> Iterator[pa.StringArray]:
        for batch in pool:
            doc_ids.extend(batch["doc_id"].to_pylist())
            yield batch["text"]

    ids, doc_lengths = encode(tokenizer, iter_texts(), layout.end_id)
    windows = list(fill_windows(doc_lengths.tolist(), layout.tiers))
    doc_id_array = pa.array(doc_ids, pa.int64())
    for start in range(0, len(windows), _SEQUENCES_AT_ONCE):
        yield _build_sequence_batch(
            windows[start : start + _SEQUENCES_AT_ONCE], doc_id_array, ids, doc_lengths
        )


def _build_sequence_batch(
    windows: Sequence[tuple[int, list[Piece]]],
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_lengths: np.ndarray,
) -> pa.RecordBatch:
    tiers, window_pieces = zip(*windows)
    doc_index, start, length = np.array(
        [piece for pieces in window_pieces for piece in pieces]
    ).T.copy()
    piece_offsets = sizes_to_offsets(list(map(len, window_pieces)))
    token_offsets = sizes_to_offsets(length)
    source_offsets = (sizes_to_offsets(doc_lengths)[doc_index] + start).tolist()
    tokens = np.concatenate(
        [ids[begin : begin + size] for begin, size in zip(source_offsets, length)],
        dtype="<u4",
    )
    offset = token_offsets[:-1] - np.repeat(
        token_offsets[piece_offsets[:-1]], np.diff(piece_offsets)
    )
    pieces = to_struct_array(
        doc_id=doc_ids.take(doc_index),
        start=start,
        length=length,
        doc_tokens=doc_lengths[doc_index],
        offset=offset,
    )
    return pa.record_batch(
        {
            "tier": pa.array(tiers, pa.int32()),
            "cost": np.add.reduceat(length**2, piece_offsets[:-1]),
            "ids": [
                chunk.tobytes()
                for chunk in np.split(tokens, token_offsets[piece_offsets[1:-1]])
            ],
            "pieces": to_list_array(piece_offsets, pieces),
        }
    )
