"""Line-level deduplication of boilerplate shared by many documents, such as menus, notices and copied passages.

Line hashes are shuffled instead of text. They are range-partitioned and sorted by document and position, so a
single pass over each group of equal hashes starts at its first occurrence. The result is a run-length encoded
keep bitmap per document, which can be persisted and applied when the texts are next read. Uses only the
DataFrame API.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.documents import (
    ASCII_WHITESPACE,
    ascii_lower,
    join_decisions,
    document_key,
    key_by_document,
    repartition_small_input,
    text_or_empty,
)
from skyledger.session import get_shuffle_partitions
from skyledger.sources.scratch import materialize

_HASH_COLUMNS = ("hash_high", "hash_low")

# Hot lines (skewed keys) are detected from a 1% sample. Sampling affects only the execution plan, never the result.
_SAMPLE_INTERVAL = 100
_HOT_LINE_MIN_SAMPLES = 4


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for line deduplication.

    A line is boilerplate if its key has at least ``min_chars`` code points and occurs in at least ``min_documents``
    documents. The key is the line with ASCII whitespace trimmed and A-Z lowercased. Boilerplate is removed from all
    but the first document containing it, where every occurrence is kept. The first document is the one with the
    largest id if ``newest_first`` is set, and the smallest id otherwise.
    """

    min_chars: int = 40
    min_documents: int = 5
    newest_first: bool = True


def build_keep_bitmaps(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``(document, flips)`` for each document with lines to drop. Omitted documents keep every line.

    ``flips`` is the run-length encoded keep bitmap: the zero-based line numbers at which it toggles between keep
    and drop, starting from keep. Lines are split on ``\\n``, and an empty text is one empty line.

    Duplicate rows count as one document. Different texts with the same id are separate documents, ordered by text
    hash, and a null id sorts as the largest. Null text is treated as empty, and texts are never truncated.
    Other columns are ignored, and empty input produces empty output.
    """
    lines_df = materialize(_hash_lines(docs, config))
    salted_df = lines_df.join(
        F.broadcast(_find_hot_lines(lines_df, config)), list(_HASH_COLUMNS), "left"
    )
    # Salt hot lines by document to avoid skew. This is safe because their aggregates are precomputed.
    partition_cols = [*_HASH_COLUMNS, "cut"]
    salted_df = salted_df.withColumn(
        "cut", F.when(F.col("hot_holders").isNotNull(), F.xxhash64("document"))
    )
    sort_order = [
        F.desc("document") if config.newest_first else F.asc("document"),
        F.asc("position"),
    ]
    sorted_df = salted_df.repartitionByRange(*partition_cols).sortWithinPartitions(
        *partition_cols, *sort_order
    )

    window = Window.partitionBy(*partition_cols).orderBy(sort_order[0])
    ranked_df = sorted_df.withColumns(
        {
            "first": F.first("document").over(window),
            "holder": F.dense_rank().over(window),
        }
    )
    doc_count = F.coalesce(
        "hot_holders", F.max("holder").over(Window.partitionBy(*partition_cols))
    )
    is_duplicate = (doc_count >= config.min_documents) & (
        F.col("document") != F.coalesce("hot_first", "first")
    )
    duplicates_df = ranked_df.withColumn("repeats", is_duplicate).filter("repeats")
    positions_df = duplicates_df.groupBy("document").agg(
        F.collect_set("position").alias("dropped")
    )
    return materialize(
        positions_df.select(
            "document", _run_length_encode(F.col("dropped")).alias("flips")
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply keep bitmaps, returning ``row`` (the input row as a struct), ``n_lines``, ``n_dropped`` and ``kept_text``."""
    df = join_decisions(key_by_document(repartition_small_input(docs)), bitmaps, "left")
    df = df.withColumn("lines", F.split(F.coalesce("row.text", F.lit("")), "\n"))
    run_boundaries = F.concat(
        F.array(F.lit(0)), F.coalesce("flips", F.array()), F.array(F.size("lines"))
    )
    df = df.withColumn("edges", run_boundaries)

    def slice_kept_lines(boundary_index: Column) -> Column:
        start = F.get("edges", boundary_index)
        stop = F.get("edges", boundary_index + 1)
        return F.slice("lines", start + 1, stop - start)

    kept_lines = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size("edges") - 2, F.lit(2)), slice_kept_lines
        )
    )
    return df.withColumn("kept", kept_lines).select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("kept_text"),
    )


def _hash_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Hash lines that meet the minimum length. Uses 128 bits, since 64 would collide across trillions of lines."""
    keyed_df = repartition_small_input(docs).select(
        document_key().alias("document"), F.split(text_or_empty(), "\n").alias("lines")
    )
    lines_df = keyed_df.select(
        "document", F.posexplode_outer("lines").alias("position", "line")
    )
    lines_df = lines_df.withColumn(
        "line", F.btrim("line", F.lit(ASCII_WHITESPACE))
    ).filter(F.length("line") >= config.min_chars)
    hashes = [F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS]
    return lines_df.withColumn("key", ascii_lower(F.col("line"))).select(
        *hashes, "document", "position"
    )


def _find_hot_lines(lines_df: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Compute the exact first document and document count for the most frequent lines.

    Returns at most two lines per shuffle partition, as any less frequent line fills under half a partition.
    """
    sample_df = lines_df.filter(
        F.pmod(F.xxhash64("document", "position"), F.lit(_SAMPLE_INTERVAL)) == 0
    )
    frequent_df = (
        sample_df.groupBy(*_HASH_COLUMNS)
        .count()
        .filter(F.col("count") >= _HOT_LINE_MIN_SAMPLES)
    )
    hot_keys_df = frequent_df.orderBy(F.desc("count"), *_HASH_COLUMNS).limit(
        2 * get_shuffle_partitions(lines_df.sparkSession)
    )
    line_docs_df = (
        lines_df.join(F.broadcast(hot_keys_df), list(_HASH_COLUMNS), "left_semi")
        .select(*_HASH_COLUMNS, "document")
        .distinct()
    )
    first_document = F.max("document") if config.newest_first else F.min("document")
    return materialize(
        line_docs_df.groupBy(*_HASH_COLUMNS).agg(
            first_document.alias("hot_first"), F.count("*").alias("hot_holders")
        )
    )


def _run_length_encode(positions: Column) -> Column:
    next_positions = F.transform(positions, lambda position: position + 1)
    return F.sort_array(
        F.concat(
            F.array_except(positions, next_positions),
            F.array_except(next_positions, positions),
        )
    )
