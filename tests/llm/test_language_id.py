"""Tests for the conditional random field language identifier, using synthetic languages and held-out documents."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import language_id, queries
from skyledger.llm.chain import forward_backward
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    load_sample_rows,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model(spark):
    languages = list(SYLLABLES) * 30
    rows = [
        (n, " ok ".join(generate_text((n, m), 9, lang) for m in range(6)), lang)
        for n, lang in enumerate(languages)
    ]
    edge_cases = [
        (100, None, "xa"),
        (101, "123", "digits"),
        (102, "unlabelled", None),
        (None, "no id", "xd"),
        rows[0],
    ]
    return language_id.train(documents(spark, rows + edge_cases))


@pytest.mark.parametrize("length", [2, 4, 5, 8])
def test_forward_backward_equals_summing_over_all_paths(length):
    rng = np.random.default_rng(length)
    emissions = rng.random((3, length))
    transitions = rng.random((3, 3))
    emissions[:2, 0] = 0
    marginals = np.zeros((3, length))
    transition_counts = np.zeros((3, 3))
    for path in product(range(3), repeat=length):
        weight = (
            emissions[path, range(length)].prod()
            * transitions[path[:-1], path[1:]].prod()
        )
        marginals[path, range(length)] += weight
        for transition in pairwise(path):
            transition_counts[transition] += weight
    for actual, expected in zip(
        forward_backward(emissions, transitions), (marginals, transition_counts)
    ):
        assert actual == pytest.approx(expected / marginals[:, 0].sum())


def test_labels_language_spans_in_code_switched_text(spark, model):
    first = f"tarino ok {generate_text('a', 6)}"
    second = f"{generate_text('b', 12, 'xb')} ok {generate_text('c', 11, 'xb')}"
    prediction = language_id.identify_languages(
        documents(spark, [(1, f"😀 {first}, {second.upper()}!")]), model
    ).first()
    switch_offset = len(first) + 4
    assert model.languages == ("xa", "xb", "xc")
    assert (prediction.lang_pred, prediction.score) == (
        "xb",
        pytest.approx(0.75, abs=0.02),
    )
    assert list(map(tuple, prediction.spans)) == [
        (2, switch_offset - 2, "xa"),
        (switch_offset, switch_offset + len(second), "xb"),
    ]


def test_handles_edge_case_and_very_long_texts(spark, model):
    long_text = f"{generate_text(1, 40_000)} {generate_text(2, 160_000, 'xc')}"
    rows = [(None, text) for text in (*EDGE_CASE_TEXTS, long_text, long_text)]
    predictions = language_id.identify_languages(
        documents(spark, rows), model
    ).collect()
    assert [(row.lang_pred, row.score, row.spans) for row in predictions[:4]] == [
        ("und", 0, [])
    ] * 4
    assert all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in predictions[4:]
    )
    assert [(row.lang_pred, round(row.score, 3)) for row in predictions[-2:]] == [
        ("xc", 0.8)
    ] * 2


def test_filter_drops_documents_without_a_dominant_language(spark, model):
    valid_rows = [(1, generate_text(1, 30), "wrong"), (None, generate_text(2, 3, "xc"))]
    mixed_text = " ".join(generate_text(3, 20, language) for language in SYLLABLES)
    docs = documents(spark, [*valid_rows, (3, mixed_text), (4, None), (5, "12 + 3")])
    assert_same_rows(
        language_id.filter_by_language_score(docs, model), documents(spark, valid_rows)
    )


def test_empty_training_set_and_empty_input(spark, model):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "words"), (2, "123")])
    empty_model = language_id.train(empty_df)
    assert_same_rows(
        language_id.identify_languages(docs, empty_model),
        [(1, "und", 0.0, []), (2, "und", 0.0, [])],
    )
    assert [
        row.doc_id
        for row in language_id.filter_by_language_score(docs, empty_model).collect()
    ] == [1]
    assert language_id.identify_languages(empty_df, model).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in load_sample_rows(sample_dir)}
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert len(predictions) == len(true_labels)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_train_raises_when_max_languages_is_exceeded(spark):
    docs = documents(
        spark,
        [(i, generate_text(i, 9, lang), lang) for i, lang in enumerate(SYLLABLES)],
    )
    with pytest.raises(ValueError, match="more than 2 values"):
        language_id.train(docs, language_id.TrainingConfig(max_languages=2))


def test_filter_preserves_text_bytes(spark, model):
    # Deliberately append a byte that is not valid UTF-8.
    invalid_byte = F.when(
        F.col("doc_id") == 1, F.unhex(F.lit("FF")).cast("string")
    ).otherwise("")
    docs = documents(
        spark, [(1, generate_text(1, 30)), (2, generate_text(2, 30, "xb"))]
    ).withColumn("text", F.concat("text", invalid_byte))
    filtered_df = language_id.filter_by_language_score(docs, model)
    assert_same_rows(
        *(df.withColumn("text", F.hex("text")) for df in (filtered_df, docs))
    )
