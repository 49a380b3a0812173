"""Entry points of the form ``query(spark, data_dir)`` that run each corpus operator on the tables in a directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``pages`` (page_id, url), each stored as ``<name>.parquet``. Results contain digests instead of long texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    host_reputation,
    language_id,
    line_dedup,
    mixing,
    packing,
    search,
    simhash,
    toxicity,
)
from skyledger.llm.documents import repartition_small_input
from skyledger.llm.host_reputation import UrlRule
from skyledger.operators.joins import join_evenly
from skyledger.sources.scratch import materialize

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

TOXICITY_THRESHOLD = 0.3
TOKENIZER_NAME = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the packing tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using :data:`URL_RULES`, falling back to host reputation.

    A page whose URL path ends in a document id inherits that document's labels, and is flagged as bad if the
    document is labelled toxic or low quality. Other pages are unlabelled.
    """
    doc_id = F.regexp_extract(
        "url", r"^[^?#]*/([0-9]+)(?:\.html?|/)?(?:[?#]|$)", 1
    ).try_cast("long")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    is_bad = F.greatest(F.col("toxic") == 1, F.col("quality") == 0)
    doc_labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    return host_reputation.classify_urls(
        join_evenly(pages, doc_labels, ["doc_id"], "left"), URL_RULES
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with smoothed source weights, returning one row per draw of a document."""
    docs = repartition_small_input(read_table(spark, data_dir))
    token_counts = materialize(
        docs.select(
            "doc_id", "source", mixing.word_count().cast("long").alias("tokens")
        )
    )
    samples = mixing.sample_mixture(token_counts, tokens=F.col("tokens"))
    return samples.select("row.*", "weight", "exponent", "epoch", "block", "position")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus, querying with each document whose id is divisible by 20."""
    docs = read_table(spark, data_dir)
    queries = docs.filter(F.col("doc_id") % 20 == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search.search_top_k(search.build_index(docs), queries, k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return each piece's position and token checksum."""
    return packing.build_piece_manifest(
        packing.pack_documents(read_table(spark, data_dir), get_tokenizer_path())
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of dropped boilerplate lines, and SHA-256 of the remaining text."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    cleaned = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return cleaned.select(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and number of language switches, holding out a fifth from training."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.filter(~held_out))
    )
    n_switches = F.greatest(F.size("spans") - 1, F.lit(0)).alias("n_switches")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_switches
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
