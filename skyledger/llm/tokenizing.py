"""Batch tokenization that encodes each distinct word only once."""

import string
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.batches import sizes_to_offsets, concat_ranges

_WORDS_AT_ONCE, _JOINING_STEPS = 256, 16
_PROBE_TEXT = "One,  two\n three\tFOUR's 56 .\r\n"

# Most words are Latin letters with optional punctuation. The apostrophe is excluded because it may start a contraction.
_PUNCTUATION = string.punctuation.replace("'", "")
_LETTERS = string.ascii_letters + "".join(
    letter for letter in map(chr, range(0xC0, 0x100)) if letter.isalpha()
)


def encode(
    tokenizer: Tokenizer, slices: Iterable[pa.StringArray], end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token ids, with ``end_id`` appended to each text, and the token count per text.

    The ids match those of ``tokenizer.encode(text, add_special_tokens=False)``.
    """
    dtype = np.min_scalar_type(max(tokenizer.get_vocab_size(), end_id))
    tokenize = (
        _tokenize_by_word if _ignores_whitespace(tokenizer) else _tokenize_by_text
    )
    ids, sizes = [], []
    for flat_ids, offsets in tokenize(tokenizer, slices):
        ids.append(np.insert(flat_ids, offsets[1:], end_id).astype(dtype))
        sizes.append(np.diff(offsets) + 1)
    return np.concatenate(ids), np.concatenate(sizes)


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace is only a delimiter, as with end-of-word markers, rather than part of the tokens."""
    encoding = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
    return (
        encoding.ids
        == tokenizer.encode(
            _PROBE_TEXT.split(), is_pretokenized=True, add_special_tokens=False
        ).ids
    )


def _tokenize_by_text(
    tokenizer: Tokenizer, slices: Iterable[pa.StringArray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for texts in slices:
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        yield np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(
            list(map(len, ids))
        )


def _tokenize_by_word(
    tokenizer: Tokenizer, slices: Iterable[pa.StringArray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words, slice_offsets = [], []
    for texts in slices:
        word_lists = pc.ascii_split_whitespace(texts)
        words.append(word_lists.values.dictionary_encode())
        slice_offsets.append(word_lists.offsets.to_numpy().copy())
    words = pa.chunked_array(words).unify_dictionaries().chunks
    # Arrow's memory pool would otherwise retain its hash table memory, which NumPy and the tokenizer cannot reuse.
    pa.default_memory_pool().release_unused()
    ids, sizes = _encode_vocabulary(tokenizer, words[0].dictionary)
    pa.default_memory_pool().release_unused()
    token_offsets = sizes_to_offsets(sizes)
    for chunk, word_offsets in zip(words, slice_offsets):
        vocab_indices = chunk.indices.to_numpy().astype(np.intp)
        word_sizes = sizes[vocab_indices]
        yield ids[
            concat_ranges(token_offsets[vocab_indices], word_sizes)
        ], sizes_to_offsets(word_sizes)[word_offsets]


def _encode_vocabulary(
    tokenizer: Tokenizer, vocabulary: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of all words and the token count per word.

    Where the tokenizer allows it, the stem shared by "word", "Word," and "WORD!" is encoded only once.
    """
    stem_tokenizer = _build_stem_tokenizer(tokenizer)
    if stem_tokenizer is None:
        return _encode_words(tokenizer, vocabulary)
    stems, suffixes = (
        part.dictionary_encode() for part in _split_stems_and_suffixes(vocabulary)
    )
    encoded = _encode_words(stem_tokenizer, stems.dictionary), _encode_words(
        tokenizer, suffixes.dictionary
    )
    ids, sizes = map(np.concatenate, zip(*encoded))
    part_indices = np.column_stack(
        [stems.indices, suffixes.indices.to_numpy() + len(stems.dictionary)]
    )
    offsets = sizes_to_offsets(sizes)
    id_chunks = [
        ids[concat_ranges(offsets[chunk], sizes[chunk])]
        for chunk in np.array_split(part_indices.ravel(), _JOINING_STEPS)
    ]
    return np.concatenate(id_chunks), sizes[part_indices].sum(axis=1)


def _split_stems_and_suffixes(
    words: pa.StringArray,
) -> tuple[pa.StringArray, pa.StringArray]:
    """Split each word into a lowercase stem of letters and a suffix of trailing punctuation.

    A word that does not fit this pattern gets an empty stem and is returned whole as the suffix.
    """
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    is_splittable = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
    stems = pc.if_else(is_splittable, pc.ascii_rtrim(words, _PUNCTUATION), "")
    return pc.utf8_lower(stems), pc.if_else(is_splittable, suffixes, words)


def _build_stem_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Build a tokenizer that skips the expensive normalisation and splitting, which stems do not need.

    Returns None unless it produces the same ids for every letter followed by every punctuation mark.
    """
    stem_tokenizer = Tokenizer(tokenizer.model)
    stem_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    probe = pa.array(
        [f"a{letter}{letter}{mark}" for letter in _LETTERS for mark in _PUNCTUATION]
    )
    stems, suffixes = _split_stems_and_suffixes(probe)
    (stem_ids, stem_sizes), (suffix_ids, suffix_sizes) = _encode_words(
        stem_tokenizer, stems
    ), _encode_words(tokenizer, suffixes)
    combined_ids = np.insert(
        stem_ids, np.repeat(np.cumsum(stem_sizes), suffix_sizes), suffix_ids
    )
    return (
        stem_tokenizer
        if np.array_equal(combined_ids, _encode_words(tokenizer, probe)[0])
        else None
    )


def _encode_words(
    tokenizer: Tokenizer, words: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    ids, sizes = [], []
    for start in range(0, len(words), _WORDS_AT_ONCE):
        batch = (
            words[start : start + _WORDS_AT_ONCE]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.uint32))
        sizes.append(
            np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(batch))
        )
    return np.concatenate(ids), np.concatenate(sizes)
