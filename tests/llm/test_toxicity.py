"""Tests for the toxicity classifier. The "insults" used here are made-up words."""

import pytest

from skyledger.llm import queries, toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    table,
    with_clashing_columns,
)

INSULTS = ("blorkface", "snivelwug", "grubnix")


def labels(spark, rows):
    return with_clashing_columns(table(spark, "doc_id long, toxic int", rows))


def test_trains_on_bounded_sample_and_scores_full_texts(spark):
    toxic_rows = [(i, f"{generate_text(i, 30)} {INSULTS[i % 3]}") for i in range(60)]
    clean_rows = [(i, generate_text(i, 30)) for i in range(60, 300)]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, start=300),
        (None, "blorkface"),
        clean_rows[0],
    ]
    label_rows = [(i, int(i < 60)) for i in range(310)] + [
        (None, 1),
        (70, None),
        (5, 1),
        (999, 1),
    ]
    model = toxicity.train(
        documents(spark, toxic_rows + clean_rows + edge_cases),
        labels(spark, label_rows),
        toxicity.TrainingConfig(250),
    )

    toxic_texts = [
        "You BLORKFACES!",
        generate_text("new", 30) + " grubnix",
        generate_text("long", 50_000) + " snivelwug" * 900,
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text("new", 30),
        generate_text("long", 50_000),
    ]
    rows = [
        *((1, text) for text in toxic_texts),
        *((0, text) for text in clean_texts),
        (None, ""),
        (None, ""),
    ]
    scores = toxicity.score(documents(spark, rows), model).collect()
    assert [row.score >= 0.3 for row in scores] == [doc_id == 1 for doc_id, _ in rows]
    assert all(0 <= row.score <= 1 for row in scores)


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.1), ([(1, 1)], 0.55), ([(1, 1), (2, 0)], 1.1 / 3)]
)
def test_scores_fall_back_to_prior_with_insufficient_training_data(
    spark, marks, expected
):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = toxicity.train(docs, labels(spark, marks))
    assert [
        row.score for row in toxicity.score(docs, model).collect()
    ] == pytest.approx([expected] * 2)


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        toxicity.score(docs, toxicity.train(docs, labels(spark, [(1, 1)]))).collect()
        == []
    )


def test_held_out_f1_score(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in load_sample_rows(sample_dir, "labels")
    }
    scored = queries.toxicity_scores(spark, sample_dir).collect()
    outcomes = [
        (row.predicted, true_labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in true_labels
    ]
    assert len(scored) == len(load_sample_rows(sample_dir))
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) > 0.85
