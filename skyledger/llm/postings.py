"""Inverted index shards and block-max WAND search within a shard.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes", SIGIR 2011. WAND advances the cursors
of the rarest terms first. The posting lists of frequent terms are non-essential: their scores are bounded by the
maximum of their current block. A document becomes the pivot, and is fully scored, only if its upper bound reaches the
current k-th best score. This implementation vectorises each step over all documents in the shard instead of
advancing one cursor at a time.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from skyledger.llm.batches import sizes_to_offsets, to_list_array, concat_ranges
from skyledger.llm.characters import WORD_CATEGORIES, normalize_texts, split_words

SHARD_SCHEMA = "ids array<long>, lengths array<long>, terms array<long>, sizes array<int>, rows binary, counts binary"
MAX_SHARD_ROWS = 1 << 16

# Round scores to this many decimals before comparing, so that floating-point summation order cannot break ties.
SCORE_DECIMALS = 6
_SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS

# Posting lists that cover more than this fraction of a shard's documents get block maxima and may be non-essential.
_FREQUENT_TERM_RATIO = 1 / 64
_MAX_COUNT_BYTES = 96 << 20
# The sum of this many uint8 block maxima is still exact in float32.
_MAX_NON_ESSENTIAL_LISTS = 1 << 16
# Target block size, in multiples of the mean document length. Short documents share a block; a long one gets its own.
_TEXTS_PER_BLOCK = 1.25
# Reading one posting costs about as much as summing this many block maxima in a matrix product.
_POSTING_COST = 200
_QUERY_BATCH_SIZE = 256
_FIRST_PIVOTS_PER_HIT = 4
_PIVOT_GROWTH = 4
_MAX_PIVOTS = 1024


class Shard(NamedTuple):
    """Posting lists for a set of documents, numbered by length so that each block holds similar-sized documents.

    ``terms`` holds the sorted 64-bit term hashes. Term ``i`` spans the next ``sizes[i]`` entries of ``rows`` (the
    row numbers of the documents that contain it) and ``counts`` (its term frequency in each).
    """

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class BM25:
    """BM25 parameters: term frequency saturation ``k1`` (0 to 10) and length normalisation ``b`` (0 to 1)."""

    k1: float = 1.2
    b: float = 0.75

    def __post_init__(self) -> None:
        if not (0 <= self.k1 <= 10 and 0 <= self.b <= 1):
            raise ValueError(f"{self} is out of range")


def invert(pool: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Build one serialised :class:`Shard` from batches of ``(id, text)`` rows."""
    ids, lengths, terms, rows, counts = [], [], [], [], []
    for batch in pool:
        words = split_words(normalize_texts(batch["text"].to_pylist(), WORD_CATEGORIES))
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)
            ),
            np.uint64,
        )
        posting_keys = (
            words.entries.astype(np.int64) * MAX_SHARD_ROWS
            + words.text_numbers()
            + sum(map(len, ids))
        )
        posting_keys, term_freqs = np.unique(posting_keys, return_counts=True)
        ids.append(batch["id"].to_numpy().copy())
        lengths.append(np.diff(words.bounds))
        terms.append(hashes.view(np.int64)[posting_keys // MAX_SHARD_ROWS])
        rows.append((posting_keys % MAX_SHARD_ROWS).astype(np.uint16))
        counts.append(term_freqs.astype(np.min_scalar_type(term_freqs.max(initial=0))))
    ids, lengths, terms, rows, counts = map(
        np.concatenate, (ids, lengths, terms, rows, counts)
    )

    by_length = np.lexsort((ids, lengths))
    by_term = np.argsort(terms)
    terms, sizes = np.unique(terms, return_counts=True)
    rows = np.argsort(by_length).astype(np.uint16)[rows[by_term]]
    list_arrays = [
        to_list_array([0, len(array)], array)
        for array in (ids[by_length], lengths[by_length], terms, np.int32(sizes))
    ]
    return pa.record_batch(
        [*list_arrays, [rows.tobytes()], [counts[by_term].tobytes()]], Shard._fields
    )


def load_shard(record: pa.StructScalar) -> Shard:
    """Deserialise a shard produced by :func:`invert`."""
    arrays = [record[field].values.to_numpy() for field in Shard._fields[:4]]
    rows = np.frombuffer(record["rows"].as_py(), np.uint16)
    count_bytes = record["counts"].as_py()
    return Shard(
        *arrays,
        rows,
        np.frombuffer(
            count_bytes, f"u{len(count_bytes) // len(rows) if count_bytes else 1}"
        ),
    )


class ShardSearcher:
    """Exact top-k search over one shard, given a weight per term. ``scored`` counts the full document evaluations."""

    def __init__(
        self, shard: Shard, weights: np.ndarray, mean_length: float, bm25: BM25
    ):
        self.ids, self.scored = shard.ids, 0
        length_norms = bm25.k1 * (1 - bm25.b + bm25.b * shard.lengths / mean_length)
        self._damping = np.maximum(length_norms, np.finfo(float).tiny)
        max_scores = weights * (bm25.k1 + 1)
        term_scores = _compute_term_scores(
            np.repeat(max_scores, shard.sizes),
            shard.counts,
            self._damping.take(shard.rows),
        )
        self._postings = _PostingLists(shard, term_scores)

        frequent_terms = np.flatnonzero(
            (shard.sizes > _FREQUENT_TERM_RATIO * len(shard.ids)) & (weights > 0)
        )
        max_lists = min(
            _MAX_NON_ESSENTIAL_LISTS,
            _MAX_COUNT_BYTES // (len(shard.ids) * shard.counts.itemsize),
        )
        frequent_terms = frequent_terms[
            np.argsort(shard.sizes[frequent_terms])[-max_lists:]
        ]
        self._peaks = max_scores[frequent_terms]
        self._column = np.full(len(shard.terms), -1, np.int32)
        self._column[frequent_terms] = np.arange(len(frequent_terms))
        posting_indices = concat_ranges(
            sizes_to_offsets(shard.sizes)[frequent_terms], shard.sizes[frequent_terms]
        )
        rows = shard.rows[posting_indices]
        columns = np.repeat(self._column[frequent_terms], shard.sizes[frequent_terms])
        self._counts = np.zeros(
            (len(shard.ids), len(frequent_terms)), shard.counts.dtype
        )
        self._counts[rows, columns] = shard.counts[posting_indices]
        self._maxima = _BlockMaxScores(
            shard.lengths, rows, columns, term_scores[posting_indices]
        )
        self._savings = np.append(shard.sizes[frequent_terms], 0) * (
            _POSTING_COST / self._maxima.steps.shape[1]
        )

    def search(
        self, queries: Sequence[np.ndarray], k: int, floors: np.ndarray | None = None
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``k`` ids and scores for each query, given as distinct indices into the shard's ``terms``.

        ``floors`` holds a minimum score per query; documents that score below it are excluded.
        """
        floors = np.zeros(len(queries)) if floors is None else floors
        columns = [self._column[term_indices] for term_indices in queries]
        # Batch queries by most frequent term (a proxy for language) and length, as they benefit from the same lists.
        order = sorted(
            range(len(queries)),
            key=lambda i: (columns[i].max(initial=-1), len(queries[i])),
        )
        results = {}
        for start in range(0, len(order), _QUERY_BATCH_SIZE):
            batch = order[start : start + _QUERY_BATCH_SIZE]
            # The last column is a sentinel for all lists without block maxima, which are always essential.
            term_mask = np.zeros((len(batch), len(self._savings)), bool)
            for row, i in zip(term_mask, batch):
                row[columns[i]] = True
            non_essential = term_mask.mean(axis=0) * self._savings > 1
            for i, upper_bounds in zip(
                batch,
                self._maxima.totals(
                    term_mask[:, non_essential], np.flatnonzero(non_essential)
                ),
            ):
                is_non_essential = non_essential[columns[i]]
                essential_terms = queries[i][~is_non_essential]
                threshold = max(floors[i], _SCORE_TOLERANCE)
                results[i] = self._top(
                    essential_terms,
                    columns[i][is_non_essential],
                    upper_bounds,
                    k,
                    threshold,
                )
        return [results[i] for i in range(len(queries))]

    def _top(
        self,
        essential_terms: np.ndarray,
        non_essential_cols: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        partial_scores = np.bincount(*self._postings.of(essential_terms), len(self.ids))
        upper_bounds += partial_scores
        candidates = (upper_bounds > threshold - _SCORE_TOLERANCE).nonzero()[0]
        ids = self.ids[:0]
        scores = np.empty(0)
        batch_size = _FIRST_PIVOTS_PER_HIT * k
        while len(candidates):
            # Score the candidates with the highest upper bounds first to raise the threshold early.
            if len(candidates) > batch_size:
                candidates = candidates[
                    upper_bounds[candidates].argpartition(-batch_size)
                ]
            pivots = candidates[-batch_size:]
            candidates = candidates[:-batch_size]
            self.scored += len(pivots)
            term_freqs = self._counts.take(
                pivots[:, None] * len(self._peaks) + non_essential_cols
            )
            term_scores = _compute_term_scores(
                self._peaks[non_essential_cols], term_freqs, self._damping[pivots, None]
            )
            full_scores = (partial_scores[pivots] + term_scores.sum(axis=1)).round(
                SCORE_DECIMALS
            )
            is_hit = full_scores >= threshold
            ids = np.concatenate([ids, self.ids[pivots[is_hit]]])
            scores = np.concatenate([scores, full_scores[is_hit]])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            threshold = scores[-1] if len(scores) == k else threshold
            candidates = candidates[
                upper_bounds[candidates] > threshold - _SCORE_TOLERANCE
            ]
            batch_size = min(_PIVOT_GROWTH * batch_size, _MAX_PIVOTS)
        return ids, scores


def _compute_term_scores(
    max_scores: np.ndarray, term_freqs: np.ndarray, length_norms: np.ndarray
) -> np.ndarray:
    """Compute BM25 term scores, rounded so that the low mantissa bits are free to store a row number."""
    scores = term_freqs + length_norms
    np.divide(term_freqs, scores, out=scores)
    scores *= max_scores
    bits = scores.view(np.int64)
    bits += MAX_SHARD_ROWS // 2
    bits &= -MAX_SHARD_ROWS
    return scores


class _BlockMaxScores:
    """The maximum term score per non-essential list and document block, quantised to uint8 by rounding up."""

    def __init__(
        self,
        lengths: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        term_scores: np.ndarray,
    ):
        words_per_block = max(1, int(_TEXTS_PER_BLOCK * lengths.mean()))
        blocks, self._block = np.unique(
            sizes_to_offsets(lengths)[:-1] // words_per_block, return_inverse=True
        )
        self._step = term_scores.max(initial=_SCORE_TOLERANCE) / (
            np.iinfo(np.uint8).max - _SCORE_TOLERANCE
        )
        self.steps = np.zeros((columns.max(initial=-1) + 1, len(blocks)), np.uint8)
        flat_indices = columns * len(blocks) + self._block[rows]
        np.maximum.at(
            self.steps.ravel(),
            flat_indices,
            np.ceil(term_scores / self._step).astype(np.uint8),
        )

    def totals(
        self, term_mask: np.ndarray, columns: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each row of ``term_mask``, yield per-document score upper bounds over the ``columns`` it selects."""
        for quantized_bounds in np.float32(term_mask) @ np.float32(self.steps[columns]):
            yield (quantized_bounds * self._step).take(self._block, mode="clip")


class _PostingLists:
    """A shard's posting lists as byte strings, so that concatenating a query's lists only takes memory copies.

    Each posting is 64 bits: its term score as a double, with its row number packed into the low mantissa bits.
    """

    def __init__(self, shard: Shard, term_scores: np.ndarray):
        packed = term_scores.view(np.int64) | shard.rows
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(shard.sizes) * packed.itemsize),
            pa.py_buffer(packed),
        ]
        self._lists = pa.Array.from_buffers(
            pa.large_binary(), len(shard.sizes), buffers
        ).to_numpy(zero_copy_only=False)

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row numbers and term scores of all postings for ``terms``."""
        packed = np.frombuffer(bytearray().join(self._lists[terms].tolist()), np.int64)
        rows = packed & (MAX_SHARD_ROWS - 1)
        packed ^= rows
        return rows, packed.view(np.float64)
