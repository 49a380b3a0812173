"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes the documents it reads, so only vocabularies are shuffled. Queries are also inverted, in blocks,
and every block is cross-joined with every shard directly from storage. All shards use the global document count,
mean length and document frequencies, so merging their top-k lists gives the exact global top k.
A sample of shards is searched first. Each query's k-th best score there is the pruning threshold for the rest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    map_batches,
    iter_slice_groups,
    sanitized_text,
    to_struct_array,
)
from skyledger.llm.documents import repartition_small_input
from skyledger.llm.postings import (
    BM25,
    MAX_SHARD_ROWS,
    SHARD_SCHEMA,
    ShardSearcher,
    Shard,
    invert,
    load_shard,
)
from skyledger.sources.scratch import materialize

# Number of per-shard top-k lists merged at a time.
_FAN_IN = 1024
# Sampling interval and maximum count for the shards that are searched first to set score thresholds.
_SHARDS_PER_SCOUT, _MAX_SCOUTS = 10, 24
_TOP_LISTS = (
    "query_id long, hits array<struct<penalty: double, doc_id: long>>, branch long"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Limits on the text bytes and rows in a document shard or query block. They do not affect the results."""

    max_bytes: int = 40 << 20
    max_rows: int = 16_384


@dataclass(frozen=True)
class InvertedIndex:
    """Materialized index shards, one per row, with corpus-wide statistics."""

    shards: DataFrame
    shard_count: int
    documents: int
    mean_length: float


def build_index(
    docs: DataFrame, sharding: ShardingConfig = ShardingConfig()
) -> InvertedIndex:
    """Build an inverted index over ``docs``. A term is a lowercased run of letters, marks and digits.

    Rows with a null id are dropped, since a match could not identify them. Duplicate rows are counted, and can be
    returned, once per occurrence. An empty text counts as a document but never matches.
    Null text is treated as empty, and text is never truncated. Other columns are ignored; an empty index has no hits.
    """
    shards = _build_shards(
        repartition_small_input(docs).select(
            F.col("doc_id").alias("id"), sanitized_text()
        ),
        sharding,
    )
    word_count = F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    shard_count, doc_count, total_words = shards.agg(
        F.count("*"), F.sum(F.size("ids")), F.sum(word_count)
    ).first()
    return InvertedIndex(
        shards,
        shard_count,
        doc_count or 0,
        total_words / doc_count if total_words else 1.0,
    )


def search_top_k(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    bm25: BM25 = BM25(),
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return the top ``k`` documents for each ``(query_id, text)`` row as ``(query_id, rank, doc_id, score)``.

    Each distinct query term counts once, with the IDF weight ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Scores are
    rounded to six decimals, and ties go to the smaller id. Only documents with a positive score match, so a query
    may return fewer than ``k`` rows, and an empty query returns none. Rows with a null ``query_id`` are skipped;
    duplicate ids are deduplicated by keeping the lexicographically greatest text.
    """
    query_texts = queries.select(F.col("query_id").alias("id"), sanitized_text())
    blocks = _build_query_blocks(
        materialize(query_texts.groupBy("id").agg(F.max("text").alias("text"))),
        index,
        sharding,
    )
    if sample_size := min(index.shard_count // _SHARDS_PER_SCOUT, _MAX_SCOUTS):
        sampled_shards = (
            index.shards.select("number")
            .orderBy(F.xxhash64("number"))
            .take(sample_size)
        )
        is_sampled = F.col("number").isin([shard.number for shard in sampled_shards])
        sample_hits = _search_shards(
            index.shards.filter(is_sampled), blocks, index.mean_length, k, bm25
        )
        sample_hits = materialize(_tree_merge_top_k(sample_hits, sample_size, k))
        remaining_hits = _search_shards(
            index.shards.filter(~is_sampled),
            _with_score_thresholds(blocks, sample_hits, k),
            index.mean_length,
            k,
            bm25,
        )
        hits = remaining_hits.unionByName(sample_hits)
    else:
        hits = _search_shards(index.shards, blocks, index.mean_length, k, bm25)
    ranked = _tree_merge_top_k(hits, index.shard_count, k).select(
        "query_id", F.posexplode("hits").alias("place", "hit")
    )
    return ranked.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.doc_id",
        (-F.col("hit.penalty")).alias("score"),
    )


def _search_shards(
    shards: DataFrame, blocks: DataFrame, mean_length: float, k: int, bm25: BM25
) -> DataFrame:
    """Return each shard's top ``k`` hits per matching query, applying the ``floors`` score thresholds if present."""

    def search_shard(
        shard_record: pa.StructScalar, block_record: pa.StructScalar
    ) -> pa.RecordBatch:
        shard = load_shard(shard_record)
        block = load_shard(block_record)
        query_terms, weights = _map_query_terms(
            block, block_record["weights"].values.to_numpy(), shard
        )
        thresholds = (
            block_record["floors"].values.to_numpy()
            if "floors" in block_record
            else None
        )
        ids, scores = zip(
            *ShardSearcher(shard, weights, mean_length, bm25).search(
                query_terms, k, thresholds
            )
        )
        # The penalty is the negated score, so an ascending sort puts the best hit first.
        hits = to_struct_array(
            penalty=-np.concatenate(scores), doc_id=np.concatenate(ids)
        )
        hit_counts = np.fromiter(map(len, ids), np.int64)
        hits_by_query = to_list_array(sizes_to_offsets(hit_counts), hits)
        branch = pa.repeat(shard_record["number"], len(ids))
        return pa.record_batch(
            {"query_id": block.ids, "hits": hits_by_query, "branch": branch}
        ).filter(pa.array(hit_counts > 0))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(search_shard, batch["shard"], batch["block"])

    replicated_blocks = blocks.select(F.struct("*").alias("block")).hint(
        "shuffle_replicate_nl"
    )
    return map_batches(
        shards.select(F.struct("*").alias("shard")).join(replicated_blocks),
        search_partition,
        _TOP_LISTS,
    )


def _with_score_thresholds(blocks: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """Add a ``floors`` column with each query's k-th best score in ``hits``, or 0 if it has fewer than ``k`` hits."""
    kth_scores = hits.select(
        "query_id", (-F.get("hits", k - 1)["penalty"]).alias("floor")
    )
    block_queries = blocks.select(
        "number", F.posexplode("ids").alias("place", "query_id")
    ).join(kth_scores, "query_id", "left")
    by_position = F.sort_array(
        F.collect_list(
            F.struct("place", F.coalesce("floor", F.lit(0.0)).alias("floor"))
        )
    )
    thresholds = block_queries.groupBy("number").agg(
        by_position["floor"].alias("floors")
    )
    return materialize(blocks.join(thresholds.hint("merge"), "number"))


def _build_shards(texts: DataFrame, sharding: ShardingConfig) -> DataFrame:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            invert,
            iter_slice_groups(
                batches, sharding.max_bytes, min(sharding.max_rows, MAX_SHARD_ROWS)
            ),
        )

    valid_texts = texts.withColumn("id", F.col("id").cast("long")).dropna(subset="id")
    shards = map_batches(valid_texts, index_partition, SHARD_SCHEMA)
    return materialize(shards.withColumn("number", F.monotonically_increasing_id()))


def _build_query_blocks(
    queries: DataFrame, index: InvertedIndex, sharding: ShardingConfig
) -> DataFrame:
    """Invert the queries into as few blocks as the size limits allow, and add their terms' global IDF ``weights``."""
    row_count, total_bytes = queries.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    block_count = math.ceil(
        max(1, row_count / sharding.max_rows, (total_bytes or 0) / sharding.max_bytes)
    )
    blocks = _build_shards(queries.repartition(block_count), sharding)

    shard_terms = index.shards.select(F.inline_outer(F.arrays_zip("terms", "sizes")))
    doc_freqs = shard_terms.groupBy(F.col("terms").alias("term")).agg(
        F.sum("sizes").alias("documents")
    )
    query_terms = blocks.select("number", F.explode("terms").alias("term")).join(
        doc_freqs, "term", "left"
    )
    idf = F.log1p(
        (index.documents - F.col("documents") + 0.5) / (F.col("documents") + 0.5)
    )
    by_term = F.sort_array(
        F.collect_list(F.struct("term", F.coalesce(idf, F.lit(0.0)).alias("weight")))
    )
    weights = query_terms.groupBy("number").agg(by_term["weight"].alias("weights"))
    return materialize(blocks.join(weights.hint("merge"), "number"))


def _map_query_terms(
    block: Shard, weights: np.ndarray, shard: Shard
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each query as indices into the shard's terms, and a weight per shard term (0 if no query uses it)."""
    in_shard = np.isin(block.terms, shard.terms, assume_unique=True)
    term_indices = np.searchsorted(shard.terms, block.terms[in_shard])
    query_rows = block.rows[np.repeat(in_shard, block.sizes)]
    terms_by_query = np.repeat(term_indices, block.sizes[in_shard])[
        np.argsort(query_rows, kind="stable")
    ]
    end_offsets = np.cumsum(np.bincount(query_rows, minlength=len(block.ids)))
    return np.split(terms_by_query, end_offsets[:-1]), np.bincount(
        term_indices, weights[in_shard], len(shard.terms)
    )


def _tree_merge_top_k(hits: DataFrame, branch_count: int, k: int) -> DataFrame:
    """Merge each query's top-k lists by tree aggregation, which bounds how many lists a single task collects."""
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits")
    while branch_count > 1:
        branch_count = math.ceil(branch_count / _FAN_IN)
        hits = hits.groupBy(
            "query_id",
            F.pmod(F.xxhash64("branch"), F.lit(branch_count)).alias("branch"),
        ).agg(top_k)
    return hits
