"""Tests for SimHash near-duplicate grouping against an all-pairs fingerprint comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from skyledger.llm import queries
from skyledger.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    load_sample_rows,
    min_id_per_component,
    table,
)
from tests.support import assert_same_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits)),
        2,
    )


def find_close_pairs(fingerprints, max_distance=4):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if (left ^ right).bit_count() <= max_distance
    ]


def signed(number):
    return number - (number >> 63 << 64)


def reference_simhash_groups(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids, fingerprints, min_id_per_component(ids, find_close_pairs(fingerprints))
        )
    )


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (100 + i, replace_random_words(generate_text(i % 2, 400), i, 1 + i % 3))
        for i in range(60)
    ]
    exact_duplicates = [(900 - i, generate_text("hot", 20)) for i in range(40)]
    edge_cases = [
        (None, generate_text("hot", 20)),
        (None, "only without id"),
        (50, generate_text("long", 70_000)),
        near_duplicates[0],
        (101, "other"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *near_duplicates,
        *exact_duplicates,
        *edge_cases,
    ]


@pytest.mark.parametrize(
    "method", [SimHashConfig(), SimHashConfig(tile_size=4, task_links=20)]
)
def test_groups_match_brute_force(spark, rows, method):
    expected = [
        (doc_id, signed(fingerprint), group)
        for doc_id, fingerprint, group in reference_simhash_groups(rows)
    ]
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows), method), expected
    )


@pytest.mark.parametrize("tile_size", [100, 20, 2, 1])
def test_any_tile_size_preserves_connected_components(spark, tile_size):
    rng, fingerprints = random.Random(1), set()
    for fingerprint in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(18))):
        for _ in range(40):
            fingerprints.add(fingerprint)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(3, 5))
            )
    ids = sorted(map(signed, fingerprints))
    edges = find_spanning_edges(
        table(spark, "fingerprint long", zip(ids)), SimHashConfig(tile_size=tile_size)
    ).collect()
    components = min_id_per_component(
        ids, [(ids.index(a), ids.index(b)) for a, b in edges]
    )
    assert components == min_id_per_component(
        ids, find_close_pairs([value % 2**64 for value in ids])
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text("kept", 300)
    expected_rows = [(1, text), (4, None), (None, "alone"), (6, "twice", "de")]
    duplicate_rows = [
        (2, text.upper()),
        (3, text + " more"),
        (None, text),
        (5, " "),
        (1, text),
        (6, "twice", "en"),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, duplicate_rows + expected_rows)),
        documents(spark, expected_rows),
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = reference_simhash_groups(
        [(row["doc_id"], row["text"]) for row in load_sample_rows(sample_dir)]
    )
    assert_same_rows(
        queries.simhash_groups(spark, sample_dir),
        [(a, f"{b:016x}", c) for a, b, c in expected],
    )
