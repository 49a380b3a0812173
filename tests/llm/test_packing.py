"""Tests for sequence packing: token ID round trips, window filling and step load balancing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.packing import (
    PackingConfig,
    balance_steps,
    pack_documents,
    build_piece_manifest,
)
from skyledger.llm.tokenizing import encode
from skyledger.llm.windows import fill_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    table,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.get_tokenizer_path())


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_encode_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(0)
    parts = [
        *" \t\n\r\x0b\x0c\x1c\x85\u00a0\u2028\u0301\u030c\x00aJΣİß1.'\"😀漢",
        "'s",
        "'ll",
        "<|endoftext|>",
        "  ",
    ]
    parts += ["Word", " ÉÀ", " ÿ×", "!,", "<|", "_-"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    ids, sizes = encode(
        tokenizer, [pa.array(texts)[:1000], pa.array(texts)[1000:]], end_id=1
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, sizes.cumsum()[:-1])] == [
        reference_token_ids(tokenizer, t) for t in texts
    ]


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.integers(1, 150), max_size=60),
    st.sets(st.integers(1, 64), min_size=1, max_size=4),
)
def test_windows_are_full_and_contain_every_token_once(lengths, tiers):
    windows = list(fill_windows(lengths, tiers))
    pieces = [piece for _, window_pieces in windows for piece in window_pieces]
    tokens = sorted(
        (piece.document, piece.start + offset)
        for piece in pieces
        for offset in range(piece.length)
    )
    assert tokens == [
        (document, offset)
        for document, length in enumerate(lengths)
        for offset in range(length)
    ]
    padding = [
        tier - sum(piece.length for piece in window_pieces)
        for tier, window_pieces in windows
    ]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1


def test_long_windows_are_filled_from_shorter_tiers():
    windows = [
        (tier, [piece.length for piece in pieces])
        for tier, pieces in fill_windows([29, 3, 2, 2], [4, 16])
    ]
    assert windows == [(16, [16]), (16, [13, 3]), (4, [2, 2])]


def test_edge_case_rows_round_trip_across_multiple_pools(spark, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, generate_text(n, n % 90)) for n in range(10, 200)),
        (None, "no id"),
    ]
    rows += [(500, generate_text("long", 30_000)), rows[40]]
    packed = pack_documents(
        documents(spark, rows),
        queries.get_tokenizer_path(),
        PackingConfig(tiers=(16, 64, 256), pool_documents=30),
    )
    actual = Counter()
    for sequence in packed.sequences.collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert (
            len(ids) == sum(piece.length for piece in sequence.pieces) <= sequence.tier
        )
        for doc_id, start, length, _, offset in sequence.pieces:
            actual.update(
                (doc_id, *token)
                for token in enumerate(ids[offset : offset + length], start)
            )
    expected = [
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(reference_token_ids(tokenizer, text))
    ]
    assert actual == Counter(expected)


def test_steps_use_one_tier_and_balance_cost_across_ranks(spark):
    rng = random.Random(0)
    rows = [(i, (8, 32)[i % 2], rng.randint(100, 1000)) for i in range(1290)]
    config = PackingConfig(tiers=(8, 16, 32), ranks=4, rank_tokens=64)
    steps = defaultdict(lambda: defaultdict(list))
    sequences = table(spark, "sequence_id long, tier int, cost long", rows)
    for sequence_id, step, rank in balance_steps(sequences, config).collect():
        steps[step][rank].append(rows[sequence_id])
    full_steps = [
        list(ranks.values())
        for ranks in steps.values()
        if sum(row[1] for row in sum(ranks.values(), [])) == 256
    ]
    assert sorted(steps) == list(range(len(full_steps) + 2))
    for ranks in full_steps:
        assert (
            len({row[1] for batch in ranks for row in batch}) == 1
            and len({len(batch) for batch in ranks}) == 1
        )
        costs = [sum(row[2] for row in batch) for batch in ranks]
        assert max(costs) < 1.05 * min(costs)


def test_empty_input(spark):
    assert (
        build_piece_manifest(
            pack_documents(documents(spark, []), queries.get_tokenizer_path())
        ).collect()
        == []
    )


def test_query_covers_every_document_without_padding(spark, sample_dir, tokenizer):
    ids = {
        row["doc_id"]: np.array(reference_token_ids(tokenizer, row["text"]), "<u4")
        for row in load_sample_rows(sample_dir)
    }
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in queries.packed_pieces(spark, sample_dir).collect():
        token_ids = ids[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
        by_document[piece.doc_id].append((piece.start, piece.length))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    def get_contiguous_length(pieces):
        starts, lengths = zip(*sorted(pieces))
        assert list(starts) == [0, *accumulate(lengths[:-1])]
        return sum(lengths)

    assert {
        key: get_contiguous_length(pieces) for key, pieces in by_document.items()
    } == {key: len(ids[key]) for key in ids}
    assert (
        sum(
            get_contiguous_length(pieces) not in (128, 512, 2048)
            for pieces in by_sequence.values()
        )
        <= 1
    )
