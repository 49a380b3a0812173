"""SimHash near-duplicate detection, with an exact, tiled search for fingerprints within a small Hamming distance.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance. Distinct fingerprints
are therefore bucketed into tiles by popcount, and only tiles whose popcounts are within the radius are compared. The
bound also holds for the summed differences over halves, quarters and bytes, which larger corpora use to prune more.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import map_batches, map_texts
from skyledger.llm.documents import (
    join_decisions,
    document_key,
    key_by_document,
    repartition_small_input,
)
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_evenly
from skyledger.operators.ranking import first_per_group
from skyledger.session import get_shuffle_partitions
from skyledger.sources.scratch import materialize

Edges = tuple[np.ndarray, np.ndarray]

# Fraction of random fingerprints that fall in the largest cell, keyed by the number of popcount segments.
_MAX_CELL_FRACTION = {1: 0.1, 2: 0.02, 4: 0.0015, 8: 0.00003}
_COUNT_BITS = 7

# Compare fingerprints in blocks that fit in a CPU core's cache.
_PATCH_ROWS, _PATCH_COLUMNS = 16, 4096
_SHINGLE_BATCH_SIZE = 65_535


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: shingles have ``shingle_words`` words, and fingerprints match within ``radius`` bits.

    ``tile_size`` limits the fingerprints per tile and ``task_links`` the edges that a task buffers. Neither affects
    the result.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    tile_size: int = 16_384
    task_links: int = 500_000

    def fingerprint(self, text: str) -> int:
        """Return the SimHash of ``text``: the bitwise majority of its shingles' XXH64 hashes, as a signed int64.

        Text is split on ASCII whitespace, and only A-Z are lowercased. A text with too few words forms a single
        shingle, and a text with no words has the fingerprint zero.
        """
        words = text.encode().lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts with no words are matched like any others. Duplicate rows each get the same result. Rows with a null id
    are still matched, and a group with only null ids has a null ``component_id``.
    Null text is treated as empty, and text is never truncated. Other columns are ignored; empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, config)
    members, representatives = _find_components(fingerprints, config)
    labels = materialize(
        join_evenly(members.drop("document"), representatives, ["component"], "inner")
    )
    component_ids = labels.select(
        "fingerprint", F.col("document.doc_id").alias("component_id")
    )
    doc_fingerprints = fingerprints.select("document.doc_id", "fingerprint")
    return join_evenly(
        doc_fingerprints, component_ids, ["fingerprint"], "inner"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group: the one with the smallest id, nulls last."""
    fingerprints = _compute_fingerprints(docs, config)
    _, representatives = _find_components(fingerprints, config)
    key_counts = materialize(fingerprints.groupBy("document").count())
    keys_to_drop = materialize(
        key_counts.join(representatives, "document", "left_anti").select("document")
    )
    keyed_docs = key_by_document(docs)
    if not key_counts.filter(F.col("count") > 1).isEmpty():
        # Rows with the same id and text may differ in other columns, so use those columns to break the tie.
        tiebreaker = F.to_json(F.col("row").dropFields("text"))
        keyed_docs = first_per_group(
            keyed_docs.withColumn("rest", tiebreaker), ["document"], ["rest"]
        )
    return join_decisions(keyed_docs, keys_to_drop, "left_anti").select("row.*")


def find_spanning_edges(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all pairs within the radius.

    ``fingerprints`` must be distinct and materialized. Each task applies star contraction to its edges, so the
    number of edges for a near-duplicate group is linear in its size.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair for batch in batches for pair in zip(batch["left"], batch["right"])
        )
        tiles = (
            (left.values.to_numpy(), right.values.to_numpy()) for left, right in pairs
        )
        edge_chunks = (
            edges
            for left, right in tiles
            for edges in _find_pairs_within_radius(left, right, config.radius)
        )
        for edges in _batch_edges(edge_chunks, config.task_links):
            yield pa.record_batch(list(_local_connected_components(*edges)), ["a", "b"])

    return map_batches(
        _candidate_tile_pairs(fingerprints, config), compare_tiles, "a long, b long"
    )


def _compute_fingerprints(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    def hash_texts(texts: list[str]) -> list[list[int]]:
        return [[config.fingerprint(text) for text in texts]]

    return materialize(
        map_texts(
            repartition_small_input(docs),
            [document_key().alias("document")],
            hash_texts,
            "fingerprint long",
        )
    )


def _find_components(
    fingerprints: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the ``component`` of each distinct fingerprint, and the smallest ``document`` key of each component."""
    min_document = F.min("document").alias("document")
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(min_document))
    labels = connected_components(
        find_spanning_edges(distinct, config),
        _single_task_components,
        config.task_links,
    )
    labelled = distinct.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    return members, materialize(members.groupBy("component").agg(min_document))


def _candidate_tile_pairs(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return one ``(left, right)`` row for each unordered pair of tiles whose popcounts are within the radius."""
    total = fingerprints.count()
    segment_count = next(
        (
            count
            for count, fraction in _MAX_CELL_FRACTION.items()
            if total * fraction <= config.tile_size
        ),
        8,
    )
    bucketed = fingerprints.select(
        "fingerprint", _popcount_cell(F.col("fingerprint"), segment_count).alias("cell")
    )
    cells = materialize(
        bucketed.groupBy("cell").agg(
            F.ceil(F.count("*") / config.tile_size).alias("tiles")
        )
    )
    tile = F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile")
    by_tile = join_evenly(bucketed, cells, ["cell"], "inner").groupBy("cell", tile)
    tiles = materialize(
        by_tile.agg(F.sort_array(F.collect_list("fingerprint")).alias("right"))
    )

    forward_offsets = sorted(
        {
            offset
            for offset in _neighbour_cell_offsets(segment_count, config.radius)
            if offset >= 0
        }
    )
    cell_offset = F.explode(
        F.from_json(F.lit(json.dumps(forward_offsets)), "array<long>")
    ).alias("step")
    probes = tiles.select(
        F.struct("cell", "tile").alias("origin"),
        F.col("right").alias("left"),
        cell_offset,
    )
    probes = probes.withColumn("cell", F.col("origin.cell") + F.col("step")).join(
        cells, "cell"
    )
    probes = probes.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    probes = probes.filter(F.col("origin") <= F.struct("cell", "tile"))
    # The rows are few but expensive to process, so fix the partition count to stop AQE from coalescing by size.
    repartitioned = probes.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "cell", "tile"
    )
    tile_pairs = repartitioned.join(tiles, ["cell", "tile"])
    # Sort so that star contraction is deterministic across task retries.
    return tile_pairs.sortWithinPartitions("cell", "tile", "origin").select(
        "left", "right"
    )


def _popcount_cell(fingerprint: Column, segment_count: int) -> Column:
    """Pack the popcounts of a fingerprint's segments into a single integer cell key."""
    width = 64 // segment_count
    segments = (
        F.shiftrightunsigned(F.shiftleft(fingerprint, i * width), 64 - width)
        for i in range(segment_count)
    )
    return sum(
        F.shiftleft(F.bit_count(segment).cast("long"), i * _COUNT_BITS)
        for i, segment in enumerate(segments)
    )


def _neighbour_cell_offsets(segment_count: int, radius: int) -> Iterator[int]:
    """Yield the offsets that flipping at most ``radius`` bits can add to a :func:`_popcount_cell` key."""
    if not segment_count:
        yield 0
        return
    for delta in range(-radius, radius + 1):
        for higher_offset in _neighbour_cell_offsets(
            segment_count - 1, radius - abs(delta)
        ):
            yield (higher_offset << _COUNT_BITS) + delta


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[Edges]:
    """Yield all fingerprint pairs from two tiles whose Hamming distance is at most ``radius``."""
    left, right = sorted((left, right), key=len)
    block_height = _PATCH_ROWS * max(1, _PATCH_COLUMNS // len(right))
    for column, row in product(
        range(0, len(right), _PATCH_COLUMNS), range(0, len(left), block_height)
    ):
        left_block = left[row : row + block_height]
        right_block = right[column : column + _PATCH_COLUMNS]
        distances = np.bitwise_count(
            (left_block[:, None] ^ right_block).view(np.uint64)
        )
        if distances.min() <= radius:
            left_indices, right_indices = np.divmod(
                np.flatnonzero(distances <= radius), len(right_block)
            )
            yield left_block[left_indices], right_block[right_indices]


def _batch_edges(edge_chunks: Iterable[Edges], batch_size: float) -> Iterator[Edges]:
    """Concatenate ``edge_chunks`` into batches of about ``batch_size`` edges."""
    pending, edge_count = [], 0
    for edges in edge_chunks:
        pending.append(edges)
        edge_count += len(edges[0])
        if edge_count >= batch_size:
            yield tuple(np.concatenate(pending, axis=1))
            pending, edge_count = [], 0
    if pending:
        yield tuple(np.concatenate(pending, axis=1))


def _local_connected_components(src: np.ndarray, dst: np.ndarray) -> Edges:
    """Return every node of the edges ``(src, dst)`` and the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _single_task_components(edges: DataFrame) -> DataFrame:
    """Compute ``(node, component)`` in a single task, for a graph contracted to at most ``task_links`` edges."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edge_batch in _batch_edges(
            ((batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches),
            np.inf,
        ):
            yield pa.record_batch(
                list(_local_connected_components(*edge_batch)), ["node", "component"]
            )

    return map_batches(edges.coalesce(1), label_components, "node long, component long")
