"""Tests for the vectorized word splitting and hashing kernels against a Python reference."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.arrays import distinct
from orderlake.llm.batches import chunk_slices
from orderlake.llm.words import Words
from tests.llm import brute_force

TEXTS = st.lists(
    st.text("abAB \t\n\x00\x1c.1éÉß\u00a0\u0301語\U0001f600", max_size=40), max_size=6
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def unpack_words(words):
    flat_words = [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    return [flat_words[a:b] for a, b in zip(words.offsets, words.offsets[1:])]


@hypothesis_settings
@given(TEXTS)
def test_whitespace_split_words_share_hash_iff_equal(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts])[1:])
    assert unpack_words(words) == [brute_force.lower_words(text) for text in texts]
    flat_words = sum(unpack_words(words), [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


@hypothesis_settings
@given(TEXTS)
def test_letter_tokenization_matches_unicode_regex(texts):
    expected = [regex.findall(r"[\p{L}\p{M}]+", text.lower()) for text in texts]
    assert unpack_words(Words.of_letters(pa.array(texts, pa.string()))) == expected


def test_hash_depends_on_every_byte_of_long_word():
    words = ["a" * n + "b" + "a" * (99 - n) for n in range(100)] + [
        "a" * n for n in range(1, 101)
    ]
    assert len(set(Words.between_spaces(pa.array(words)).hashes())) == 200


def test_distinct_separates_hashes_differing_only_in_low_bits():
    hashes = np.random.default_rng(0).integers(0, 300, 5000).astype(np.uint64)
    for actual, expected in zip(
        distinct(hashes), np.unique(hashes, return_inverse=True)
    ):
        assert np.array_equal(actual, expected)


@hypothesis_settings
@given(TEXTS, st.integers(1, 50))
def test_chunk_slices_cover_each_text_once(texts, size):
    assert (
        sum(
            (
                texts[chunk]
                for chunk in chunk_slices(pa.array(texts, pa.string()), size)
            ),
            [],
        )
        == texts
    )
