"""Tests for SpotSigs against Python reference signatures and an all-pairs comparison."""

import random
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from skyledger.llm.spot_signatures import (
    SpotSigsConfig,
    compare_texts,
    find_matching_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    uses_python_workers,
    min_id_per_component,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def generate_article(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["the", "of", *[word] * 4])
        for word in generate_text(seed, num_words).split()
    )


def reference_signatures(text, config):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    positions = [
        pos for pos, word in enumerate(words) if word in config.anchors
    ] or range(len(words))
    following = (
        [word for word in words[pos + 1 :] if word not in config.anchors]
        for pos in positions
    )
    return {
        (words[pos], *content[config.spacing - 1 :: config.spacing][: config.chain])
        for pos, content in zip(positions, following)
    }


def reference_jaccard(left, right):
    return len(left & right) / len(left | right) if left | right else 1.0


def reference_groups(rows, config):
    ids = [row[0] for row in rows]
    signatures = [reference_signatures(row[1], config) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if reference_jaccard(signatures[i], signatures[j]) >= config.threshold
    ]
    return list(zip(ids, min_id_per_component(ids, edges)))


@pytest.mark.parametrize(
    "method",
    [
        SpotSigsConfig(),
        SpotSigsConfig(anchors=("the",), chain=2, spacing=2, threshold=0.5),
    ],
)
def test_jaccard_similarity_and_pruned_matching(spark, method):
    texts = [
        *EDGE_CASE_TEXTS,
        "The of THE",
        generate_text(1, 30),
        generate_text(1, 28),
        generate_article(1, 200),
        generate_article(1, 100),
    ]
    texts += [
        replace_random_words(generate_article(1, 200), seed, seed)
        for seed in range(1, 8)
    ]
    compared_df = compare_texts(
        with_clashing_columns(
            table(spark, "text string, b string", combinations(texts, 2))
        ),
        ["b"],
        method,
    )
    same_fingerprint = F.col("fingerprint") == F.col("against.b.fingerprint")
    actual_df = compared_df.select(
        "row.text", "row.b", "against.b.likeness", "against.b.matches", same_fingerprint
    )

    signatures = {text: reference_signatures(text, method) for text in texts}
    similarities = [
        (a, b, reference_jaccard(signatures[a], signatures[b]))
        for a, b in combinations(texts, 2)
    ]
    assert_same_rows(
        actual_df,
        [
            (a, b, jaccard, jaccard >= method.threshold, jaccard == 1)
            for a, b, jaccard in similarities
        ],
    )
    assert not uses_python_workers(actual_df)


def test_very_long_text_is_not_truncated(spark):
    text = " ".join(f"the w{i}" for i in range(100_000))
    assert (
        documents(spark, [(1, text)])
        .select(F.size(SpotSigsConfig().signatures(F.col("text"))))
        .first()[0]
        == 100_000
    )


def test_groups_match_brute_force(spark):
    rows = [
        (
            100 + seed,
            replace_random_words(
                generate_article(seed % 3, 150 - seed % 20), seed, seed % 4
            ),
        )
        for seed in range(75)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_article(0, 150)),
        (None, "on its own"),
        rows[0],
    ]
    assert_same_rows(
        find_matching_groups(documents(spark, rows)),
        reference_groups(rows, SpotSigsConfig()),
    )


def test_splitting_large_buckets_preserves_groups(spark):
    # Sample small sets from few signatures so that every bucket contains many groups and many pairs are exactly at the threshold.
    config = SpotSigsConfig(chain=1, threshold=0.75)
    rng = random.Random(7)
    word_samples = (rng.sample(range(16), rng.randint(6, 9)) for _ in range(150))
    rows = list(
        enumerate(" ".join(f"the w{word}" for word in words) for words in word_samples)
    )
    expected = reference_groups(rows, config)
    assert 20 < len({group for _, group in expected}) < 130
    assert_same_rows(
        find_matching_groups(documents(spark, rows), config, piece_rows=5), expected
    )


def test_empty_input(spark):
    assert find_matching_groups(documents(spark, [])).collect() == []
    assert compare_texts(documents(spark, []), ["source"]).collect() == []
