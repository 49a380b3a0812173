"""Column expressions and joins shared by the corpus operators. Everything here runs in the JVM."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import estimate_size_bytes, fits_broadcast

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_MIN_TASK_BYTES = 2 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a composite key of id and text hash that identifies a document even with null or duplicate ids.

    Keys are never null, are equal for duplicate rows, and sort by id with nulls last.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("version"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    # For pure ASCII both branches give the same result, and ``lower`` is many times faster.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input smaller than one file split, which would otherwise run as a single task."""
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < split_bytes
        else df
    )


def key_by_document(docs: DataFrame) -> DataFrame:
    """Return ``(document, row)``: the :func:`document_key` and the input row, nested to avoid name collisions."""
    return docs.select(document_key().alias("document"), F.struct("*").alias("row"))


def join_decisions(keyed_df: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join :func:`key_by_document` output to materialised ``decisions``, which has one narrow row per ``document``.

    Uses a broadcast or shuffle hash join to avoid sorting the texts.
    """
    return keyed_df.join(
        decisions.hint("broadcast" if fits_broadcast(decisions) else "shuffle_hash"),
        "document",
        how,
    )
