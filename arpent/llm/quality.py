"""Document quality classification with a small byte-level convolutional network.

Convolution filters run over every byte of a document. Their activations are max-pooled within chunks that
overlap by 50%, and a hidden layer computes features for each chunk. Mean and max pooling over all chunks then
yields one probability, so a long document's score reflects both its overall content and its most unusual part.

The filters are too narrow to detect repeated words, so bytes that repeat a sequence from the previous few dozen
are replaced with a special symbol. The network has about 40,000 parameters and is trained on a bounded sample.
Scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arpent.llm.arrays import (
    RaggedArray,
    logistic,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    text_bytes,
)
from arpent.llm.labelled import SampleLimits, binary_labels, collect_sample, draw_sample
from arpent.llm.tasks import make_arrow_udf, text_or_empty
from arpent.plans.stages import spread

FILTER_BYTES = 5
N_FILTERS = 32
N_HIDDEN = 32
# Block size in bytes. A chunk consists of two adjacent blocks.
BLOCK_BYTES = 64

# Sentinel bytes for repeats and padding. Neither occurs in valid UTF-8.
_ECHO, _PADDING = 0xFE, 0xFF
_REPEAT_LOOKBACK_BYTES = 24
_BYTES_PER_BATCH = 2**15
_BLOCKS_PER_BATCH = 48
_TEXTS_PER_STEP = 16
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.01


class ByteConvNet(NamedTuple):
    """Byte-level CNN. ``filters[k, b]`` holds each filter's weight for byte ``b`` at window offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, positive_rate: float, rng: np.random.Generator) -> ByteConvNet:
        """Return a randomly initialized network that predicts ``positive_rate`` for every text."""
        weights = (
            rng.normal(0, 0.1, (FILTER_BYTES, 256, N_FILTERS)),
            rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
            np.zeros(N_HIDDEN),
            np.zeros(2 * N_HIDDEN),
            np.log([positive_rate / (1 - positive_rate)]),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        layout = _ChunkLayout.of(text_bytes(texts))
        block_maxima = np.vstack(
            [self._responses(windows).max(axis=0) for windows in layout.block_bytes()]
        )
        *_, logits = self._combine(block_maxima, layout)
        return pa.array(logistic(logits.astype(np.float64)))

    def gradients(self, texts: RaggedArray, labels: np.ndarray) -> ByteConvNet:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array."""
        layout = _ChunkLayout.of(texts)
        block_maxima, block_argmax_bytes = (
            np.concatenate(parts)
            for parts in zip(*map(self._peaks, layout.block_bytes()))
        )
        pooled, chunk_features, text_features, logits = self._combine(
            block_maxima, layout
        )

        grad_logits = (logistic(logits) - labels) / len(labels)
        text_index = lengths_to_row_indices(layout.n_chunks)
        is_max = chunk_features == text_features[text_index, N_HIDDEN:]
        n_maxima = np.add.reduceat(
            is_max, lengths_to_offsets(layout.n_chunks)[:-1], dtype=np.int64
        )[text_index]
        mean_weights = self.output[:N_HIDDEN] / layout.n_chunks[text_index, None]
        max_weights = self.output[N_HIDDEN:] / n_maxima
        grad_hidden = (
            grad_logits[text_index, None]
            * (mean_weights + is_max * max_weights)
            * (1 - chunk_features**2)
        )

        first_blocks = layout.first_blocks
        filter_indices = np.arange(N_FILTERS)
        chunk_argmax_bytes = block_argmax_bytes[
            first_blocks[:, None]
            + (block_maxima[first_blocks + 1] > block_maxima[first_blocks]),
            filter_indices,
        ]
        grad_filters = np.zeros_like(self.filters)
        grad_pooled = (grad_hidden @ self.hidden.T).astype(grad_filters.dtype)
        np.add.at(
            grad_filters,
            (np.arange(FILTER_BYTES), chunk_argmax_bytes, filter_indices[:, None]),
            grad_pooled[:, :, None],
        )
        return ByteConvNet(
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ text_features,
            grad_logits.sum(),
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution activations, indexed by (position in block, block, filter)."""
        activations = self.filters[0].take(windows[:BLOCK_BYTES], axis=0)
        for offset in range(1, FILTER_BYTES):
            activations += self.filters[offset].take(
                windows[offset : offset + BLOCK_BYTES], axis=0
            )
        return activations

    def _peaks(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation per block and the input bytes that produced it."""
        activations = self._responses(windows)
        positions = activations.argmax(axis=0)[:, :, None] + np.arange(FILTER_BYTES)
        return activations.max(axis=0), windows[
            positions, np.arange(windows.shape[1])[:, None, None]
        ].astype(np.int16)

    def _combine(
        self, block_maxima: np.ndarray, layout: _ChunkLayout
    ) -> tuple[np.ndarray, ...]:
        """Return each chunk's pooled activations and hidden features, and each text's features and logit."""
        pooled = np.maximum(
            block_maxima[layout.first_blocks], block_maxima[layout.first_blocks + 1]
        )
        chunk_features = np.tanh(
            pooled.astype(np.float64) @ self.hidden + self.hidden_bias
        )
        starts = lengths_to_offsets(layout.n_chunks)[:-1]
        means = np.add.reduceat(chunk_features, starts) / layout.n_chunks[:, None]
        text_features = np.hstack([means, np.maximum.reduceat(chunk_features, starts)])
        return (
            pooled,
            chunk_features,
            text_features,
            text_features @ self.output + self.output_bias,
        )


class _ChunkLayout(NamedTuple):
    """Chunk layout for a batch of texts. Each has ``n_chunks + 1`` blocks and at least one chunk, even if empty."""

    texts: RaggedArray
    n_chunks: np.ndarray
    first_blocks: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> _ChunkLayout:
        n_chunks = np.maximum((texts.lengths - 1) // BLOCK_BYTES, 1)
        return cls(
            texts, n_chunks, ranges(lengths_to_offsets(n_chunks + 1)[:-1], n_chunks)
        )

    def block_bytes(self) -> Iterator[np.ndarray]:
        """Yield the convolution input bytes in batches, with one column per block."""
        # An extra padding block stops filter windows from spanning adjacent texts.
        block_offsets = lengths_to_offsets(self.n_chunks + 2)
        symbols = np.full(block_offsets[-1] * BLOCK_BYTES, _PADDING, np.uint8)
        for row, byte_offset in enumerate(block_offsets[:-1] * BLOCK_BYTES):
            text = self.texts.row(row)
            symbols[byte_offset : byte_offset + len(text)] = text
        symbols[_flag_local_repeats(symbols)] = _ECHO
        windows = np.lib.stride_tricks.sliding_window_view(
            symbols, BLOCK_BYTES + FILTER_BYTES - 1
        )[::BLOCK_BYTES]
        block_indices = ranges(block_offsets[:-1], self.n_chunks + 1)
        for start in range(0, len(block_indices), _BLOCKS_PER_BATCH):
            yield windows[block_indices[start : start + _BLOCKS_PER_BATCH]].T.astype(
                np.intp, order="C"
            )


def _flag_local_repeats(symbols: np.ndarray) -> np.ndarray:
    """Flag each position that starts the same 8-byte n-gram as an earlier position in the lookback window."""
    ngrams = np.ndarray(len(symbols) - 7, np.uint64, symbols, strides=(1,))
    is_repeat = np.zeros(len(symbols), bool)
    for start in range(0, len(ngrams), _BYTES_PER_BATCH):
        batch = ngrams[start : start + _BYTES_PER_BATCH + _REPEAT_LOOKBACK_BYTES].copy()
        for distance in range(1, _REPEAT_LOOKBACK_BYTES + 1):
            is_repeat[start + distance : start + len(batch)] |= (
                batch[distance:] == batch[:-distance]
            )
    return is_repeat & (symbols != _PADDING)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    sample_limits: SampleLimits = SampleLimits(),
    n_steps: int = 250,
    seed: int = 0,
) -> ByteConvNet:
    """Train the network with AdamW on a sample of the labelled documents, bounded by ``sample_limits``.

    Null labels and labels with no matching document are ignored. Training is skipped unless both classes are
    present. The model then predicts the smoothed positive rate for every text, which is 0.5 for an empty sample.
    """
    valid_labels = binary_labels(labels, id_col, label_col)
    sample, targets = collect_sample(
        draw_sample(docs, valid_labels, id_col, text_col, sample_limits)
    )
    rng = np.random.default_rng(seed)
    model = ByteConvNet.untrained((targets.sum() + 1) / (len(targets) + 2), rng)
    if len(set(targets)) < 2:
        return model

    texts = text_bytes(sample)
    moments = [np.zeros((2, *weights.shape), weights.dtype) for weights in model]
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(targets), size=_TEXTS_PER_STEP)
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / n_steps))
        gradients = model.gradients(texts.take(batch_indices), targets[batch_indices])
        for weights, gradient, (first_moment, second_moment) in zip(
            model, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            weights -= learning_rate * (direction + _WEIGHT_DECAY * weights)
    return model


def score_quality(
    docs: DataFrame,
    model: ByteConvNet,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add the probability that each full text is high quality. Null and empty texts are scored as one blank chunk."""
    score_udf = make_arrow_udf(docs.sparkSession, model.probabilities, "double")
    return spread(docs).withColumn(score_col, score_udf(text_or_empty(text_col)))
