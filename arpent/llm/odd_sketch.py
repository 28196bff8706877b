"""Shingle sets, MinHash signatures, and the LSH band keys and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) is a bitmap in which each MinHash sample flips one bit.
Samples shared by two documents cancel in the XOR of their sketches, so every bit measures their difference.
At high similarity, a 64-byte sketch is nearly as accurate as the 1 KB signature it replaces.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from arpent.llm.arrays import (
    RaggedArray,
    gather,
    matrix_to_lists,
    splitmix64,
    lengths_to_offsets,
    batch_slices,
    ranges,
    to_struct_array,
    text_bytes,
)
from arpent.llm.words import lowercase_ascii, hash_ngrams, split_words

SUMMARY_TYPE = (
    "struct<n_shingles: bigint, digest: binary, bands: array<bigint>, sketch: binary>"
)

# Sized so that a batch stays in the CPU cache while all MinHash permutations are applied to it.
_SHINGLES_PER_BATCH = 2**16


@dataclass(frozen=True)
class SketchConfig:
    """MinHash and odd sketch parameters for finding pairs with a Jaccard similarity of at least ``threshold``.

    For a pair exactly at the threshold, LSH banding and the sketch filter each have a false negative rate
    of at most ``miss_rate``. The rate drops sharply as similarity increases.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_samples: int = 256
    sketch_bits: int = 512
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Shingles need a word, the threshold lies in (0, 1], and sketches are whole 64-bit words."
            )
        if self._bands_needed(1) > self.n_samples:
            raise ValueError(
                f"A threshold of {self.threshold} needs at least {self._bands_needed(1)} samples."
            )

    def band_shape(self) -> tuple[int, int]:
        """Return the band count and samples per band, using the largest band size that satisfies ``miss_rate``."""
        band_size = 1
        while (band_size + 1) * self._bands_needed(band_size + 1) <= self.n_samples:
            band_size += 1
        return self._bands_needed(band_size), band_size

    def estimate(self, hamming_distance: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(
            1 - 2 * hamming_distance / self.sketch_bits, np.finfo(float).tiny
        )
        return np.maximum(
            1 + self.sketch_bits / (4 * self.n_samples) * np.log(parity_bias), 0
        )

    def least_estimate(self) -> float:
        """Return the estimate cutoff that rejects a pair at the threshold with probability at most ``miss_rate``."""
        odd_fraction = np.linspace(0, 1, self.sketch_bits + 1)

        def apply_bit_flip(distance_probs: np.ndarray) -> np.ndarray:
            return np.roll(distance_probs * odd_fraction, -1) + np.roll(
                distance_probs * (1 - odd_fraction), 1
            )

        distance_probs = (odd_fraction == 0).astype(float)
        for _ in range(self.n_samples):
            distance_probs = self.threshold * distance_probs + (
                1 - self.threshold
            ) * apply_bit_flip(apply_bit_flip(distance_probs))
        return float(
            self.estimate(
                np.searchsorted(np.cumsum(distance_probs), 1 - self.miss_rate) + 0.5
            )
        )

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted distinct shingle hashes. Short texts are padded to one; blank texts have none."""
        words = split_words(lowercase_ascii(text_bytes(texts)))
        padded_counts = np.where(
            words.counts > 0, np.maximum(words.counts, self.shingle_words), 0
        )
        offsets = lengths_to_offsets(padded_counts)
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        padded_hashes[ranges(offsets[:-1], words.counts)] = words.hashes()
        n_shingles = np.maximum(padded_counts - self.shingle_words + 1, 0)
        shingles = gather(
            hash_ngrams(padded_hashes, self.shingle_words), offsets[:-1], n_shingles
        )
        for row in range(len(texts)):
            shingles.row(row).sort()
        is_new = shingles.values != np.roll(shingles.values, 1)
        is_new[shingles.offsets[:-1][n_shingles > 0]] = True
        return RaggedArray(
            shingles.values[is_new], lengths_to_offsets(is_new)[shingles.offsets]
        )

    def summarize(self, texts: pa.Array) -> pa.Array:
        """Return a ``SUMMARY_TYPE`` struct for each text. Identical shingle sets have the same ``digest``."""
        shingles = self.shingle_sets(texts)
        signatures = self._samples(shingles)
        n_bands, band_size = self.band_shape()
        band_keys = (
            signatures[:, : n_bands * band_size]
            .reshape(-1, n_bands, band_size)
            .sum(axis=2)
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles.row(row)) for row in range(len(texts))],
            pa.binary(),
        )
        return to_struct_array(
            n_shingles=shingles.lengths,
            digest=digests,
            bands=matrix_to_lists(band_keys.view(np.int64)),
            sketch=self._fold(signatures),
        )

    def _bands_needed(self, band_size: int) -> int:
        collision_prob = self.threshold**band_size
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )

    def _samples(self, shingles: RaggedArray) -> np.ndarray:
        """Return each set's MinHash signature, with every minimum hashed together with its permutation id."""
        permutation_ids = np.arange(1, self.n_samples + 1, dtype=np.uint64)
        multipliers = splitmix64(permutation_ids).astype(np.uint32) | 1
        min_hashes = np.zeros((self.n_samples, len(shingles.lengths)), np.uint32)
        non_empty_rows = np.flatnonzero(shingles.lengths)
        for batch in batch_slices(
            shingles.lengths[non_empty_rows], _SHINGLES_PER_BATCH
        ):
            rows = non_empty_rows[batch]
            batch_start = shingles.offsets[rows[0]]
            hashes = shingles.values[
                batch_start : shingles.offsets[rows[-1] + 1]
            ].astype(np.uint32)
            starts = shingles.offsets[rows] - batch_start
            min_hashes[:, rows] = [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ]
        return splitmix64(np.ascontiguousarray(min_hashes.T) | (permutation_ids << 32))

    def _fold(self, signatures: np.ndarray) -> pa.Array:
        n_rows = len(signatures)
        bit_indices = (signatures % self.sketch_bits).view(
            np.int64
        ) + self.sketch_bits * np.arange(n_rows)[:, None]
        parity = np.zeros(n_rows * self.sketch_bits, np.uint8)
        np.add.at(parity, bit_indices.ravel(), np.uint8(1))
        return RaggedArray(
            np.packbits(parity & 1), np.arange(n_rows + 1) * (self.sketch_bits // 8)
        ).to_binary()
