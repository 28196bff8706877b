"""Tokenize batches of text into words and n-grams, represented as byte offsets and 64-bit hashes.

Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from arpent.llm.arrays import RaggedArray, splitmix64, ranges

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``j`` starts at word ``offsets[j]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(
            byte_offsets: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            return splitmix64(
                uint64_windows[byte_offsets]
                & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )

        lengths = self.ends - self.starts
        sums = hash_chunks(self.starts, lengths) + lengths.view(np.uint64)
        long_word_indices = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_extra_chunks)
        chunk_offsets = 8 * ranges(1, n_extra_chunks)
        chunk_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        np.add.at(
            sums, word_indices, splitmix64(chunk_hashes + chunk_offsets.view(np.uint64))
        )
        return splitmix64(sums)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of each window of ``size`` words that fits within a single text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))


def split_words(texts: RaggedArray) -> Words:
    data, text_offsets = texts
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_mid_word = np.zeros(len(data) + 1, bool)
    is_mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    is_mid_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def lowercase_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    is_uppercase = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return RaggedArray(texts.values + is_uppercase.view(np.uint8) * 32, texts.offsets)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine word hashes into one hash for each complete n-gram of ``size`` words."""
    n_ngrams = max(len(hashes) - size + 1, 0)
    sums = hashes[:n_ngrams].copy()
    for offset in range(1, size):
        sums *= _HASH_MULTIPLIER
        sums += hashes[offset : offset + n_ngrams]
    return splitmix64(sums)
