"""Tests for BM25 search against a brute-force reference that scores every document."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from skyledger.llm import queries, search
from skyledger.llm.postings import BM25, ShardSearcher, invert, load_shard
from skyledger.llm.search import ShardingConfig, build_index, search_top_k
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def tokenize(text):
    return regex.findall(
        r"[\p{L}\p{M}\p{N}]+", "".join(char.lower()[0] for char in text or "")
    )


def reference_search(docs, query_rows, k):
    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if doc_id is not None
    ]
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    idf = {
        term: math.log1p((len(term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = sum(counts.total() for _, counts in term_freqs) / len(term_freqs)
    length_norms = [
        1.2 * (0.25 + 0.75 * counts.total() / mean_length) for _, counts in term_freqs
    ]
    for query_id, text in query_rows:
        query_terms, scored = set(tokenize(text)), []
        for (doc_id, counts), length_norm in zip(term_freqs, length_norms):
            term_scores = [
                idf[term] * counts[term] * 2.2 / (counts[term] + length_norm)
                for term in query_terms & counts.keys()
            ]
            scored.append((-round(math.fsum(term_scores), 6), doc_id))
        for rank, (neg_score, doc_id) in enumerate(sorted(scored)[:k], start=1):
            if neg_score:
                yield query_id, rank, doc_id, -neg_score


def make_queries_df(spark, rows):
    return with_clashing_columns(table(spark, "query_id long, text string", rows))


@pytest.mark.parametrize("sharding", [ShardingConfig(), ShardingConfig(max_rows=16)])
def test_top_k_is_exact_regardless_of_sharding(spark, monkeypatch, sharding):
    monkeypatch.setattr(search, "_FAN_IN", 3)
    docs = [(i, generate_text(i, 3 + i % 60)) for i in range(200)]
    docs += [(900 - i, generate_text("tie", 9)) for i in range(100)]
    docs += [
        *enumerate(EDGE_CASE_TEXTS, start=300),
        (None, "ta ri"),
        docs[7],
        (400, "ta " * 70_000 + "last"),
    ]
    query_rows = [
        *docs[:200:10],
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "ta",
                "LAST unheard",
                "unheard",
                generate_text("tie", 9),
            ],
            start=1000,
        ),
    ]
    index = build_index(documents(spark, docs), sharding)
    results_df = search_top_k(
        index,
        make_queries_df(spark, [*query_rows, query_rows[0], (None, "ta")]),
        k=5,
        sharding=sharding,
    )
    assert_same_rows(results_df, reference_search(docs, query_rows, k=5))


def test_pruning_skips_scoring_most_documents():
    texts = [generate_text(i, 40) for i in range(4000)]
    shard = load_shard(
        invert(
            [pa.record_batch({"id": np.arange(4000), "text": texts})]
        ).to_struct_array()[0]
    )
    searcher = ShardSearcher(
        shard, np.log1p((4000.5 - shard.sizes) / (shard.sizes + 0.5)), 40, BM25()
    )
    terms_by_doc_freq = np.argsort(shard.sizes)
    ((ids, _),) = searcher.search([terms_by_doc_freq[[-1, -2, -100, -200]]], k=10)
    assert len(ids) == 10 and searcher.scored < 200 and shard.sizes.max() > 2000


@pytest.mark.parametrize(
    ("docs", "asked"),
    [([], [(1, "ta")]), ([(1, "ta")], []), ([(1, None)], [(1, "ta")])],
)
def test_empty_index_or_queries_return_no_results(spark, docs, asked):
    assert (
        search_top_k(
            build_index(documents(spark, docs)), make_queries_df(spark, asked)
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in load_sample_rows(sample_dir)]
    expected = reference_search(docs, [doc for doc in docs if doc[0] % 20 == 0], k=10)
    assert_same_rows(queries.similar_documents(spark, sample_dir), expected)


def test_score_threshold_prunes_lower_scoring_documents_and_keeps_ties():
    texts = [generate_text(i % 2000, 40) for i in range(4000)]
    shard = load_shard(
        invert(
            [pa.record_batch({"id": np.arange(4000), "text": texts})]
        ).to_struct_array()[0]
    )
    idf = np.log1p((4000.5 - shard.sizes) / (shard.sizes + 0.5))
    query_terms = np.argsort(shard.sizes)[-400::20]
    baseline, thresholded = (ShardSearcher(shard, idf, 40, BM25()) for _ in range(2))
    ((ids, scores),) = baseline.search([query_terms], k=10)
    ((top_ids, _),) = thresholded.search([query_terms], k=10, floors=scores[:1])
    assert (
        top_ids.tolist() == [ids[0], ids[0] + 2000]
        and thresholded.scored < baseline.scored
    )
