"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes and suffixes, its character n-grams, and the set of languages whose common-word
lexicon contains it. Learned transition weights model how often the language switches, so an ambiguous word takes
the language of its neighbours. Only document-level labels are available, so code-switched training text is
synthesised by concatenating word sequences from documents in different languages.
"""

import zlib
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    to_list_array,
    map_texts,
    sanitized_text,
    to_struct_array,
)
from skyledger.llm.chain import forward_backward
from skyledger.llm.characters import (
    LETTER_CATEGORIES,
    NormalizedTexts,
    TokenizedTexts,
    normalize_texts,
    split_words,
    hash_char_ngrams,
)
from skyledger.llm.documents import repartition_small_input
from skyledger.operators.ranking import top_n_per_group
from skyledger.sources.scratch import materialize

UNDETERMINED = "und"

_HASH_BITS = 18
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
# Maximum log-odds penalty that a single word can contribute against a language.
_STRONGEST_EVIDENCE = 20

_LEXICON_WORDS = 300
_LEARNING_RATE = 0.3
_TEXTS_PER_STEP = 100
_MEAN_RUNS = 2
_MEAN_RUN_WORDS = 25

_RESULT = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Limits on the training sample, and the number of gradient steps.

    Up to ``documents`` documents are sampled per language, by lowest id hash. Each contributes a passage of at most
    ``passage_chars`` characters from a pseudo-random offset. The model uses 2 MB per language, so ``max_languages``
    guards against a ``lang`` column containing unrelated values; increase it if the corpus has more languages.
    """

    documents: int = 1000
    passage_chars: int = 1000
    steps_per_language: int = 20
    max_languages: int = 256
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF with log-potential parameters. The last state in ``transitions`` is the boundary between texts."""

    languages: Sequence[str]
    lexicon: pa.LargeBinaryArray
    lexicon_features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: Sequence[str]) -> list:
        """Compute the three result columns of :func:`identify_languages` for a batch of texts."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
        normalized = normalize_texts(texts, LETTER_CATEGORIES)
        words = split_words(normalized)
        marginals, _ = self.infer(words, self.features(words.vocabulary))
        text_ids = words.text_numbers()
        word_counts = np.diff(words.bounds)
        shares = np.stack(
            [np.bincount(text_ids, probs, len(texts)) for probs in marginals]
        ) / np.maximum(word_counts, 1)
        names = pa.array([*self.languages, UNDETERMINED])
        predictions = np.where(
            word_counts > 0, shares.argmax(axis=0), len(self.languages)
        )
        return [
            names.take(predictions),
            shares.max(axis=0).round(5),
            _build_language_spans(normalized, words, marginals.argmax(axis=0), names),
        ]

    def features(
        self, vocabulary: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extract features as parallel arrays of vocabulary indices and feature hashes."""
        lexicon_ids = pc.index_in(vocabulary, self.lexicon).fill_null(-1).to_numpy()
        word_ids = [np.flatnonzero(lexicon_ids >= 0)]
        hashes = [self.lexicon_features[lexicon_ids[lexicon_ids >= 0]]]
        for ngrams in hash_char_ngrams(
            vocabulary, range(1, _LONGEST_AFFIX + 2), _HASH_BITS
        ):
            selected = slice(None) if ngrams.size <= _LONGEST_NGRAM else ngrams.is_affix
            word_ids.append(ngrams.word[selected])
            hashes.append(ngrams.hashes[selected])
        return np.concatenate(word_ids), np.concatenate(hashes, dtype=np.intp)

    def infer(
        self, words: TokenizedTexts, features: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``marginals[language, word]`` and the expected transition counts.

        The texts are concatenated into one chain, separated by boundary states.
        """
        word_ids, hashes = features
        scores = np.stack(
            [
                np.bincount(word_ids, lang_weights.take(hashes), len(words.vocabulary))
                for lang_weights in self.weights
            ]
        )
        potentials = np.zeros(
            (len(self.transitions), len(words.vocabulary) + 1), np.float32
        )
        potentials[:-1, :-1] = np.exp(
            np.maximum(scores - scores.max(axis=0), -_STRONGEST_EVIDENCE)
        )
        potentials[-1, -1] = 1
        chain = np.insert(words.entries, words.bounds, -1)
        marginals, transition_counts = forward_backward(
            potentials.take(chain, axis=1), np.exp(self.transitions).astype(np.float32)
        )
        return marginals[:-1].compress(chain >= 0, axis=1), transition_counts


def train(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Fit a model on ``(doc_id, text, lang)`` rows, ignoring rows that contain a null or have no letters.

    Raises ``ValueError`` if ``lang`` has more than ``config.max_languages`` distinct values.
    """
    words_by_language = {
        language: _extract_words(passages)
        for language, passages in sorted(_sample_passages(docs, config).items())
    }
    words_by_language = {
        language: words for language, words in words_by_language.items() if words
    }
    num_states = len(words_by_language) + 1
    model = LanguageModel(
        tuple(words_by_language),
        *_build_lexicon(words_by_language),
        np.zeros((len(words_by_language), 1 << _HASH_BITS)),
        np.zeros((num_states, num_states)),
    )
    rng = np.random.default_rng(config.seed)
    word_lists = list(words_by_language.values())
    parameters = (model.weights, model.transitions)
    adagrad_sums = [np.ones_like(param) for param in parameters]
    for _ in range(config.steps_per_language * len(words_by_language)):
        for param, adagrad_sum, gradient in zip(
            parameters,
            adagrad_sums,
            _compute_gradients(model, *_generate_mixed_texts(word_lists, rng)),
        ):
            adagrad_sum += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(adagrad_sum)
    return model


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Predict each row's language, returning ``passthrough_cols``, ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` is the language with the largest expected share of words, with ties broken alphabetically, and
    ``score`` is that share. ``spans`` lists runs of same-language words as end-exclusive code point offsets.
    The result is ``und`` with score 0 if the text has no letters or the model has no languages. Predictions
    depend only on the text, so null ids and duplicate rows need no special handling.
    """
    return map_texts(
        repartition_small_input(docs), passthrough_cols, model.label, _RESULT
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows in which a single known language accounts for at least ``min_score`` of the words.

    Texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # Avoid sending the text to the worker twice: keep the original in the struct only if sanitising changes it.
    passthrough_row = F.struct("*").withField(
        "text", F.when(~F.is_valid_utf8("text"), F.col("text"))
    )
    scored_df = map_texts(
        repartition_small_input(docs),
        [passthrough_row.alias("row")],
        model.label,
        _RESULT,
        keep_text=True,
    )
    filtered_df = scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return filtered_df.withColumn(
        "row", F.col("row").withField("text", F.coalesce("row.text", "text"))
    ).select("row.*")


def _sample_passages(docs: DataFrame, config: TrainingConfig) -> dict[str, list[str]]:
    labelled_df = docs.select("doc_id", "lang").dropna()
    counts_df = materialize(
        labelled_df.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("size"))
    )
    if counts_df.count() > config.max_languages:
        raise ValueError(f"lang has more than {config.max_languages} values")
    # Pre-filter so that few rows are ranked even for the largest language. The lowest hashes fall well below the cutoff.
    sample_key = F.xxhash64(F.lit(config.seed), "doc_id") / 2.0**64 + 0.5
    candidates_df = labelled_df.join(F.broadcast(counts_df), "lang").filter(
        sample_key * F.col("size") <= 2 * config.documents + 100
    )
    sampled_df = top_n_per_group(
        candidates_df, ["lang"], [sample_key, "doc_id"], config.documents
    )
    texts_df = docs.select("doc_id", "lang", sanitized_text()).join(
        F.broadcast(sampled_df), ["doc_id", "lang"], "left_semi"
    )
    start = F.pmod(
        F.xxhash64("text"),
        F.greatest(F.length("text") - config.passage_chars + 1, F.lit(1)),
    )
    passage = F.substring("text", start.cast("int") + 1, config.passage_chars)
    passages = defaultdict(list)
    for language, _, text in sorted(
        texts_df.groupBy("lang", "doc_id").agg(F.max(passage)).collect()
    ):
        passages[language].append(text)
    return passages


def _extract_words(passages: Sequence[str]) -> list[str]:
    """Deduplicate the passages and return their words in order."""
    words = split_words(
        normalize_texts(list(dict.fromkeys(passages)), LETTER_CATEGORIES)
    )
    vocabulary = [word.decode("utf-32-le") for word in words.vocabulary.to_pylist()]
    return [vocabulary[word_id] for word_id in words.entries.tolist()]


def _build_lexicon(
    words_by_language: Mapping[str, Sequence[str]],
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return the common words of all languages and, for each word, a feature hash of the languages it is common in."""
    languages_by_word = defaultdict(list)
    for language, words in words_by_language.items():
        for word, count in Counter(words).most_common(_LEXICON_WORDS):
            if count > 1:
                languages_by_word[word.encode("utf-32-le")].append(language)
    features = [
        zlib.crc32(" ".join(languages).encode()) >> (32 - _HASH_BITS)
        for languages in languages_by_word.values()
    ]
    return pa.array(list(languages_by_word), pa.large_binary()), np.array(
        features, np.uint32
    )


def _generate_mixed_texts(
    word_lists: Sequence[Sequence[str]], rng: np.random.Generator
) -> tuple[list[str], np.ndarray]:
    """Generate code-switched texts from runs of words in random languages, with a language label per word."""
    texts, labels = [], []
    for num_runs in rng.geometric(1 / _MEAN_RUNS, _TEXTS_PER_STEP):
        words = []
        for language in rng.integers(len(word_lists), size=num_runs):
            start = rng.integers(len(word_lists[language]))
            run = word_lists[language][
                start : start + rng.geometric(1 / _MEAN_RUN_WORDS)
            ]
            words += run
            labels += [language] * len(run)
        texts.append(" ".join(words))
    return texts, np.array(labels)


def _compute_gradients(
    model: LanguageModel, texts: Sequence[str], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-likelihood gradients for the weights and transitions as observed minus expected counts."""
    words = split_words(normalize_texts(texts, LETTER_CATEGORIES))
    word_ids, hashes = features = model.features(words.vocabulary)
    marginals, expected_transitions = model.infer(words, features)
    word_residuals = (
        np.bincount(words.entries, (labels == state) - probs)
        for state, probs in enumerate(marginals)
    )
    weight_gradient = np.stack(
        [
            np.bincount(hashes, residuals[word_ids], 1 << _HASH_BITS)
            for residuals in word_residuals
        ]
    )
    state_path = np.insert(labels, words.bounds, len(model.languages))
    transition_gradient = -expected_transitions.astype(float)
    np.add.at(transition_gradient, (state_path[:-1], state_path[1:]), 1)
    return weight_gradient, transition_gradient


def _build_language_spans(
    normalized: NormalizedTexts,
    words: TokenizedTexts,
    states: np.ndarray,
    names: pa.StringArray,
) -> pa.ListArray:
    text_ids = words.text_numbers()
    boundaries = np.flatnonzero(
        np.diff(text_ids * len(names) + states, prepend=-1, append=-1)
    )
    first_word = boundaries[:-1]
    last_word = boundaries[1:] - 1
    text_starts = normalized.starts[text_ids[first_word]]
    spans = to_struct_array(
        start=words.spans[first_word, 0] - text_starts,
        end=words.spans[last_word, 1] - text_starts,
        lang=names.take(states[first_word]),
    )
    return to_list_array(np.searchsorted(first_word, words.bounds), spans)
