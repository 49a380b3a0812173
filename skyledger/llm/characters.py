"""Vectorised normalisation, tokenisation and n-gram hashing of texts stored as one code point array."""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import sizes_to_offsets, concat_ranges

# Unicode general category prefixes: L for letters, M for marks, N for numbers.
LETTER_CATEGORIES = "L"
WORD_CATEGORIES = "LMN"

SEPARATOR = 0

# Odd multipliers that mix the bits of the rolling hash.
_ROLL = np.uint32(0x01000193)
_MIX = np.uint32(0x9E3779B1)


class NormalizedTexts(NamedTuple):
    """Lowercased code points, with :data:`SEPARATOR` replacing excluded characters and surrounding each text.

    Text ``i`` begins at ``starts[i]`` and keeps its original length.
    """

    codes: np.ndarray
    starts: np.ndarray


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` covers words ``bounds[i]`` to ``bounds[i + 1]``.

    ``vocabulary`` holds the distinct words in UTF-32. For each word, ``entries`` holds its vocabulary index and
    ``spans`` its start and end offsets in the normalised code points.
    """

    vocabulary: pa.LargeBinaryArray
    entries: np.ndarray
    spans: np.ndarray
    bounds: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class Ngrams(NamedTuple):
    """N-grams of one size, each with its source ``word`` index, its hash and a prefix-or-suffix flag."""

    size: int
    word: np.ndarray
    hashes: np.ndarray
    is_affix: np.ndarray


def normalize_texts(texts: Sequence[str], categories: str) -> NormalizedTexts:
    """Lowercase characters in the given Unicode ``categories`` and replace all others with :data:`SEPARATOR`."""
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    lookup = np.zeros(max(int(code_points.max()) + 1, 128), np.uint32)
    for code in [*range(128), *np.unique(code_points[code_points > 127]).tolist()]:
        if unicodedata.category(chr(code))[0] in categories:
            lookup[code] = ord(chr(code).lower()[0])
    return NormalizedTexts(
        lookup.take(code_points),
        sizes_to_offsets([len(text) + 1 for text in texts]) + 1,
    )


def split_words(normalized: NormalizedTexts) -> TokenizedTexts:
    """Split normalised texts into words on :data:`SEPARATOR`."""
    is_word_char = normalized.codes != SEPARATOR
    spans = (np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1).reshape(-1, 2)
    offsets = sizes_to_offsets(spans[:, 1] - spans[:, 0]) * normalized.codes.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(normalized.codes[is_word_char]),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(spans), buffers
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        spans,
        np.searchsorted(spans[:, 0], normalized.starts),
    )


def hash_char_ngrams(
    vocabulary: pa.LargeBinaryArray, sizes: range, bits: int
) -> Iterator[Ngrams]:
    """Yield the character n-grams of all words for each of ``sizes``, hashed to ``bits`` bits.

    The separators around a word count as characters, which distinguishes prefixes and suffixes from inner n-grams.
    """
    lengths = pc.binary_length(vocabulary).to_numpy() // 4
    starts = sizes_to_offsets(lengths + 1)
    word_ids = np.repeat(np.arange(len(lengths)), lengths + 1)
    codes = np.full(len(word_ids) + sizes.stop, SEPARATOR, np.uint32)
    if len(lengths):
        codes[concat_ranges(starts[:-1] + 1, lengths)] = np.frombuffer(
            vocabulary.buffers()[2], np.uint32, lengths.sum()
        )
    remaining_chars = starts[1:][word_ids] + 1 - np.arange(len(word_ids))
    is_prefix = codes[: len(word_ids)] == SEPARATOR
    rolling_hash = np.ones(len(word_ids), np.uint32)
    for size in range(1, sizes.stop):
        rolling_hash *= _ROLL
        rolling_hash ^= rolling_hash >> np.uint32(15)
        rolling_hash += codes[size - 1 : size - 1 + len(word_ids)]
        if size in sizes:
            in_bounds = remaining_chars >= size
            hashes = (rolling_hash[in_bounds] * _MIX) >> np.uint32(32 - bits)
            yield Ngrams(
                size,
                word_ids[in_bounds],
                hashes,
                (is_prefix | (remaining_chars == size))[in_bounds],
            )
