"""Toxicity scores from a logistic regression on character n-grams, scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and bigrams", ACL 2012. The scaling lowers the regularisation cost of agreeing
with naive Bayes, which helps most when labelled data is scarce.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    map_batches,
    map_texts,
    concat_ranges,
    sanitized_text,
    to_struct_array,
    iter_text_slices,
)
from skyledger.llm.characters import (
    WORD_CATEGORIES,
    normalize_texts,
    split_words,
    hash_char_ngrams,
)
from skyledger.llm.documents import repartition_small_input
from skyledger.sources.scratch import materialize

NGRAM_SIZES = range(4, 8)

_HASH_BITS = 22
# Term-frequency saturation: a feature reaches half its maximum at a count of 1 + text length / _SATURATION_CHARS.
_SATURATION_CHARS = 1000
# The 95th percentile of the G statistic for an n-gram that is independent of the label.
_G_TEST_CRITICAL_VALUE = 3.84
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and regularisation for training.

    Training uses at most ``max_examples`` labelled documents, sampled by lowest id hash, and selects the
    ``max_features`` n-grams most strongly associated with the label. ``penalty`` is the L2 regularisation strength
    relative to the summed loss.
    """

    max_examples: int = 40_000
    max_features: int = 16_384
    penalty: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the selected n-grams, their weights pre-multiplied by the log-count ratios, and the bias."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels``, which has rows of ``(doc_id, toxic)`` with 0 or 1.

    Label rows containing a null are ignored. Identical texts are deduplicated and count as toxic if any of their
    labels is toxic. If no n-gram separates the classes, or a class is missing, the model returns a constant score,
    which is 0.1 when there are no labels.
    """
    examples = materialize(_sample_training_examples(docs, labels, config.max_examples))
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    hashes, ratios = _log_count_ratios(
        examples, n_toxic, n_examples - n_toxic, config.max_features
    )
    if not len(hashes):
        return ToxicityModel(
            hashes, ratios, math.log((n_toxic + 0.1) / (n_examples - n_toxic + 0.9))
        )

    def vectorize(texts: list[str]) -> list[pa.Array]:
        rows, columns, values = extract_ngram_features(texts, hashes)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
        sparse_vectors = to_struct_array(
            type=np.zeros(len(texts), np.int8),
            size=np.full(len(texts), len(hashes), np.int32),
            indices=to_list_array(offsets, columns.astype(np.int32)),
            values=to_list_array(offsets, values * ratios[columns]),
        )
        return [sparse_vectors]

    features_df = materialize(
        map_texts(
            examples, ["label"], vectorize, StructType().add("features", VectorUDT())
        )
    )
    estimator = LogisticRegression(
        regParam=config.penalty / n_examples,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    model = estimator.fit(
        features_df.coalesce(math.ceil(n_examples / _EXAMPLES_PER_TASK))
    )
    return ToxicityModel(hashes, model.coefficients.toArray() * ratios, model.intercept)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for each row, where ``score`` is the probability that the text is toxic.

    The score depends only on the text, so null ids and duplicate rows need no special handling. A text with no
    known n-grams, such as an empty one, is scored from the bias alone.
    Null text is treated as empty, and long texts are not truncated. Other columns are ignored; empty input yields
    empty output.
    """

    def score_batch(texts: list[str]) -> list[np.ndarray]:
        rows, columns, values = extract_ngram_features(texts, model.hashes)
        margins = model.bias + np.bincount(
            rows, values * model.weights[columns], len(texts)
        )
        return [np.exp(-np.logaddexp(0, -margins))]

    return map_texts(
        repartition_small_input(docs), ["doc_id"], score_batch, "score double"
    )


def extract_ngram_features(
    texts: list[str], selected_hashes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' n-gram features as a sparse matrix in COO format, ``(rows, columns, values)``.

    A column is an n-gram hash, or its index in ``selected_hashes`` if given. Values saturate towards 1 as the
    n-gram's count grows, and more slowly in longer texts, so spurious matches in a long clean text do not accumulate.
    """
    normalized = normalize_texts(texts, WORD_CATEGORIES)
    words = split_words(normalized)
    ngrams = list(hash_char_ngrams(words.vocabulary, NGRAM_SIZES, _HASH_BITS))
    vocab_indices, columns = (
        np.concatenate(parts)
        for parts in zip(*((batch.word, batch.hashes) for batch in ngrams))
    )
    if selected_hashes is not None:
        is_selected = np.isin(columns, selected_hashes, kind="table")
        vocab_indices = vocab_indices[is_selected]
        columns = np.searchsorted(selected_hashes, columns[is_selected])
    columns = columns[np.argsort(vocab_indices, kind="stable")]
    ngrams_per_entry = np.bincount(vocab_indices, minlength=len(words.vocabulary))

    ngrams_per_word = ngrams_per_entry[words.entries]
    packed_keys = np.repeat(words.text_numbers() << _HASH_BITS, ngrams_per_word)
    packed_keys |= columns[
        concat_ranges(
            sizes_to_offsets(ngrams_per_entry)[words.entries], ngrams_per_word
        )
    ]
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    rows = packed_keys >> _HASH_BITS
    return (
        rows,
        packed_keys - (rows << _HASH_BITS),
        counts / (counts + 1 + np.diff(normalized.starts)[rows] / _SATURATION_CHARS),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("double").alias("label")
    ).dropna()
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(limit)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return labelled.groupBy(sanitized_text()).agg(F.max("label").alias("label"))


def _log_count_ratios(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the top ``limit`` n-grams by G statistic, and their toxic/clean log-count ratios."""
    if not n_toxic or not n_clean:
        return np.zeros(0, np.uint32), np.zeros(0)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 << _HASH_BITS)
        for batch in iter_text_slices(batches):
            rows, hashes, values = extract_ngram_features(batch["text"].to_pylist())
            np.add.at(
                sums, 2 * hashes + batch["label"].to_numpy().astype(int)[rows], values
            )
        seen_hashes = np.flatnonzero(sums[::2] + sums[1::2])
        yield pa.record_batch(
            {
                "hash": seen_hashes,
                "clean": sums[2 * seen_hashes],
                "toxic": sums[2 * seen_hashes + 1],
            }
        )

    partial_counts = map_batches(
        examples, count_ngrams, "hash long, clean double, toxic double"
    )
    counts = partial_counts.groupBy("hash").agg(
        *(F.round(F.sum(name), 6).alias(name) for name in ("clean", "toxic"))
    )
    significant = counts.withColumn("evidence", _g_statistic(n_toxic, n_clean)).filter(
        F.col("evidence") >= _G_TEST_CRITICAL_VALUE
    )
    # Additive smoothing: one pseudo-count, split by class proportion, shrinks a rare n-gram's log ratio towards zero.
    smoothing = 1 / (n_toxic + n_clean)
    log_ratio = F.log(
        (F.col("toxic") / n_toxic + smoothing) / (F.col("clean") / n_clean + smoothing)
    )
    top_ngrams = sorted(
        significant.orderBy(F.desc("evidence"), "hash")
        .limit(limit)
        .select("hash", log_ratio)
        .collect()
    )
    return np.array([row[0] for row in top_ngrams], np.uint32), np.array(
        [row[1] for row in top_ngrams]
    )


def _g_statistic(n_toxic: int, n_clean: int) -> Column:
    def log_likelihood(hits: Column, total: int) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0.0)
            for count in (hits, total - hits)
        )

    per_class_log_likelihood = log_likelihood(F.col("toxic"), n_toxic) + log_likelihood(
        F.col("clean"), n_clean
    )
    return 2 * (
        per_class_log_likelihood
        - log_likelihood(F.col("toxic") + F.col("clean"), n_toxic + n_clean)
    )
