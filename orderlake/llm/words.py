"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import unicodedata
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.arrays import (
    distinct,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    mix64,
)
from orderlake.llm.batches import flat_bytes

# Sentinel hash that marks a document boundary.
BOUNDARY = np.uint64(0x2545F4914F6CDD1D)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Words stored as byte spans of ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """Lowercase ASCII letters and tokenize on ASCII whitespace."""
        data, text_offsets = _pad_texts(pc.ascii_lower(texts))
        return cls._runs(
            data, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), text_offsets
        )

    @classmethod
    def of_letters(cls, texts: pa.Array) -> Self:
        """Lowercase and tokenize into runs of Unicode letters and combining marks."""
        data, text_offsets = _pad_texts(pc.utf8_lower(texts))
        return cls._runs(data, _letter_byte_mask(data), text_offsets)

    @classmethod
    def _runs(
        cls, data: np.ndarray, word_mask: np.ndarray, text_offsets: np.ndarray
    ) -> Self:
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def vocabulary(self) -> tuple["Vocabulary", np.ndarray]:
        """Return the vocabulary of distinct words and each word's index in it."""
        hashes, inverse = distinct(self.hashes())
        word_idx = np.empty(len(hashes), np.int64)
        word_idx[inverse] = np.arange(len(inverse))
        sizes = self.ends[word_idx] - self.starts[word_idx] + 2
        data = self.data[concat_ranges(self.starts[word_idx] - 1, sizes)]
        byte_offsets = lengths_to_offsets(sizes)
        data[byte_offsets[:-1]] = data[byte_offsets[1:] - 1] = 0x20
        char_starts = character_starts(data)
        return (
            Vocabulary(
                hashes, data, char_starts, np.searchsorted(char_starts, byte_offsets)
            ),
            inverse,
        )


@dataclass(frozen=True)
class Vocabulary:
    """Distinct words, space-padded on both sides. ``offsets`` counts characters, not bytes."""

    hashes: np.ndarray
    data: np.ndarray
    characters: np.ndarray
    offsets: np.ndarray

    def ngrams(self, word_ids: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the character n-gram hashes of the given words and the n-gram count per word.

        Padding spaces mark word boundaries but are not emitted as unigrams.
        """
        margin = int(order == 1)
        counts = np.maximum(np.diff(self.offsets)[word_ids] - 2 * margin - order + 1, 0)
        starts = concat_ranges(self.offsets[word_ids] + margin, counts)
        return self._hash(starts, starts + order, order), counts

    def prefixes(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each word, or the whole word if it is shorter."""
        starts = self.offsets[:-1] + 1
        return self._hash(starts, np.minimum(starts + length, self.offsets[1:]), length)

    def _hash(self, starts: np.ndarray, ends: np.ndarray, salt: int) -> np.ndarray:
        span_hashes = hash_spans(
            self.data, self.characters[starts], self.characters[ends]
        )
        return mix64(span_hashes + np.uint64(salt))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(chunk_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunk = mix64(uint64_view[chunk_starts] & _BYTE_MASKS[np.minimum(remaining, 8)])
        return mix64(chunk + remaining.astype(np.uint64) * _GOLDEN_RATIO)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    offsets = np.repeat(starts[long_spans], extra_chunks) + 8 * concat_ranges(
        np.ones_like(extra_chunks), extra_chunks
    )
    hashes[long_spans] += run_sums(
        hash_chunks(offsets, np.repeat(ends[long_spans], extra_chunks) - offsets),
        lengths_to_offsets(extra_chunks),
    )
    return hashes


def ngram_hashes(
    word_hashes: np.ndarray, word_counts: np.ndarray, order: int
) -> np.ndarray:
    """Hash the n-gram of ``order`` words ending at each word, without crossing documents.

    ``word_counts`` is the number of words per document. Near the start of a document, the n-gram
    consists of the boundary sentinel followed by the words so far.
    """
    doc_starts = lengths_to_offsets(word_counts)[:-1][word_counts > 0]
    hashes = word_hashes
    for _ in range(order - 1):
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[doc_starts] = BOUNDARY
        hashes = mix64(prev_hashes * _GOLDEN_RATIO + word_hashes)
    return hashes


def character_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the end offset."""
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


def _pad_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts to bytes and offsets, space-padding each so that no word spans two texts."""
    return flat_bytes(pc.binary_join_element_wise("", texts.cast(pa.string()), "", " "))


def _letter_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the letter and combining-mark bytes in lowercase UTF-8 data."""
    mask = (data >= ord("a")) & (data <= ord("z"))
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_idx]
    code_points, inverse = distinct(
        np.frombuffer(non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4")
    )
    is_letter = np.array(
        [unicodedata.category(chr(p))[0] in "LM" for p in code_points.tolist()], bool
    )
    mask[non_ascii_idx] = is_letter[inverse][np.cumsum(non_ascii_bytes >= 0xC0) - 1]
    return mask
