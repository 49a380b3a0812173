"""Tests for temperature-based source mixing: exponent solving, token budgets and sampling order."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.mixing import (
    MixtureConfig,
    sort_in_training_order,
    sample_mixture,
    solve_exponent,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows

SIZES = np.array([9000.0, 400.0, 100.0])
COUNTS = np.array([1.0, 2.0, 2.0])


def expected_weights(exponent):
    powers = np.repeat(SIZES, COUNTS.astype(int)) ** exponent
    return powers / powers.sum()


def test_exponent_achieves_target_entropy():
    weights = expected_weights(
        solve_exponent(
            SIZES, COUNTS, 10_000, MixtureConfig(entropy=1.5, max_epochs=100)
        )
    )
    assert -(weights @ np.log2(weights)) == pytest.approx(1.5)


def test_max_epochs_overrides_target_entropy():
    weights = expected_weights(
        solve_exponent(SIZES, COUNTS, 10_000, MixtureConfig(entropy=2.3, max_epochs=3))
    )
    assert weights[-1] * 10_000 / 100 == pytest.approx(3)


def test_unreachable_targets():
    assert solve_exponent(SIZES, COUNTS, 10_000, MixtureConfig(entropy=0.1)) == 1
    assert solve_exponent(
        SIZES, COUNTS, 100, MixtureConfig(entropy=9)
    ) == pytest.approx(0, abs=1e-9)
    with pytest.raises(ValueError, match="epochs"):
        solve_exponent(SIZES, COUNTS, 50_000, MixtureConfig())


def test_fills_source_budgets_from_shuffled_blocks(spark, configure):
    sources = ["hot"] * 17 + ["warm"] * 2 + [None]
    rows = [(i, None, None, sources[i % 20], 5 + i % 7) for i in range(2000)]
    docs = documents(spark, rows)
    config = MixtureConfig(block_ids=100, max_epochs=3.5)
    mixture_df = sample_mixture(docs, config, F.col("n_chars"))
    samples = sorted(
        mixture_df.collect(), key=lambda sample: (sample.position, sample.row.doc_id)
    )
    total_chars = sum(row[4] for row in rows)
    by_source = defaultdict(list)
    for sample in samples:
        by_source[sample.row.source].append(sample)

    assert sum(
        source_samples[0].weight for source_samples in by_source.values()
    ) == pytest.approx(1)
    for source, source_samples in by_source.items():
        assert sum(sample.row.n_chars for sample in source_samples) == pytest.approx(
            source_samples[0].weight * total_chars, abs=6
        )
        sample_counts = Counter(sample.row.doc_id for sample in source_samples)
        assert np.ptp([sample_counts[row[0]] for row in rows if row[3] == source]) <= 1
        block_order = [
            key
            for key, _ in groupby(
                source_samples, lambda sample: (sample.epoch, sample.block)
            )
        ]
        assert len(block_order) == len(set(block_order)) and block_order != sorted(
            block_order
        )
        assert [sample.epoch for sample in source_samples] == sorted(
            sample.epoch for sample in source_samples
        )
    assert len(by_source["hot"]) < 1700 and len(by_source[None]) > 300
    assert 0 < samples[0].position and samples[-1].position <= 1

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rerun_df = sample_mixture(docs.repartition(5), config, F.col("n_chars"))
    assert_same_rows(
        *(df.select("row.doc_id", "epoch", "position") for df in (rerun_df, mixture_df))
    )


def test_single_source_samples_each_edge_case_row_once_unchanged(spark):
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "no id"),
            (-9, "word " * 200_000),
            (20, "x"),
            (20, "x"),
        ],
    )
    assert_same_rows(sort_in_training_order(sample_mixture(docs)), docs)


def test_empty_input(spark):
    assert (
        sample_mixture(documents(spark, []), MixtureConfig(budget=1000)).collect() == []
    )


def test_query_token_shares_match_source_weights(spark, sample_dir):
    source_stats_df = (
        queries.source_mixture(spark, sample_dir)
        .groupBy("source", "weight")
        .agg(F.sum("tokens"), F.max("tokens"))
    )
    _, weights, tokens, max_doc_tokens = zip(*source_stats_df.collect())
    assert np.abs(np.array(weights) * sum(tokens) - tokens).max() < max(max_doc_tokens)
