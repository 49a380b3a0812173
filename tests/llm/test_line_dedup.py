"""Tests for line deduplication against Python and SQL reference implementations."""

import re
from collections import defaultdict

import duckdb
import pytest

from skyledger.llm import queries, statements
from skyledger.llm.line_dedup import LineDedupConfig, apply_bitmaps, build_keep_bitmaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_workers,
)
from tests.support import assert_same_rows

NOTICE = "This notice stands below a great many pages."


def reference_line_dedup(rows, config):
    def normalize_line(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[normalize_line(line)].add(
                float("inf") if doc_id is None else doc_id
            )
    canonical_ids = {
        key: (max if config.newest_first else min)(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= config.min_chars and len(ids) >= config.min_documents
    }
    for doc_id, text in rows:
        current_id, lines = float("inf") if doc_id is None else doc_id, (
            text or ""
        ).split("\n")
        kept_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize_line(line), current_id) == current_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupConfig(),
        LineDedupConfig(min_chars=39, min_documents=2, newest_first=False),
    ],
)
def test_matches_brute_force(spark, configure, rule):
    configure(
        "spark.sql.autoBroadcastJoinThreshold", "-1" if rule.newest_first else "10m"
    )
    rows = [
        (i, f"{NOTICE}\n{generate_text(i % 230, 15)}\n\t{NOTICE.upper()} \r\n")
        for i in range(1000)
    ]
    rows += [
        (
            2000 + n,
            "\n".join(["😀" * 39, "é" * 40, "\u00a0" * n + "x" * 40, "Éé"[n % 2] * 45]),
        )
        for n in range(5)
    ]
    rows += [
        (
            3000,
            "\n".join(
                ["one document repeats this line over and over"] * 20_000 + [NOTICE]
            ),
        ),
        rows[999],
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, start=4000),
        (None, generate_text(1, 15)),
        *[(5000, "r" * 50)] * 6,
    ]
    docs = documents(spark, rows)
    deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs, rule))
    assert_same_rows(
        deduped_df.select("row.doc_id", "n_lines", "n_dropped", "kept_text"),
        reference_line_dedup(rows, rule),
    )
    assert not uses_python_workers(deduped_df)


def test_bitmaps_are_run_length_encoded_and_apply_only_to_matching_text(spark):
    rows = [
        (1, "\n".join([NOTICE, NOTICE, "a", "b", NOTICE])),
        (1, "same id\nother text"),
        (2, NOTICE),
    ]
    docs = documents(spark, rows)
    bitmaps = build_keep_bitmaps(docs, LineDedupConfig(min_documents=2))
    assert_same_rows(bitmaps.select("document.doc_id", "flips"), [(1, [0, 2, 4, 5])])
    deduped_df = apply_bitmaps(docs, bitmaps)
    assert_same_rows(
        deduped_df.select("kept_text"), [("a\nb",), (rows[1][1],), (NOTICE,)]
    )
    assert_same_rows(deduped_df.select("row.*"), docs)


def test_empty_input(spark):
    docs = documents(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statements.DEDUPLICATED_LINES_SQL).to_arrow_table()
    assert_same_rows(queries.deduplicated_lines(spark, sample_dir), expected)
