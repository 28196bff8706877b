"""Train Zstandard dictionaries for toxic and ordinary text, and compare compressed sizes between the two.

Toxic text consists mostly of ordinary words, so dictionaries trained for compression ratio would differ
mostly by noise. These are trained to differ only where the classes do. The toxic dictionary holds *keywords*:
word prefixes that cover the toxic examples and are rare elsewhere. The ordinary dictionary holds the keyword
substrings that also occur in ordinary text, so a benign word that resembles a keyword compresses equally well
with both.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from arpent.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
)

# Below 64 bytes Zstandard stores literals uncompressed, so compressed sizes depend only on matches.
WINDOW_BYTES = 62
MAX_KEYWORD_BYTES = 13
MAX_KEYWORDS = 2048

_WORD_COUNTS_SCHEMA = pa.schema({"word": pa.binary(), "n_texts": pa.int64()})
_WORD_BATCH_SIZE = 2**14
_STRIDE = WINDOW_BYTES - MAX_KEYWORD_BYTES + 1
_MIN_MATCH_BYTES = 4
# Zero padding lets matches extend to the end of a window and prevents it from being stored uncompressed.
_FILLER_BYTES = 18
_WINDOW_BATCH_SIZE = 2**12
# A keyword's gain comes from the examples it covers, each discounted once per keyword that already covers it,
# minus a penalty for each ordinary text that contains it.
_DISCOUNT = 0.3
_FALSE_POSITIVE_COST = 0.25
_MIN_KEYWORD_GAIN = 1.5

# Lowercase ASCII letters and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class DictionaryPair(NamedTuple):
    """The contents of two raw Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def savings(self, texts: RaggedArray) -> RaggedArray:
        """Return the bytes saved by the toxic dictionary over the ordinary one, per sliding window of each text."""
        normalized = np.frombuffer(
            texts.values.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        n_windows = np.maximum(texts.lengths + 2 - MAX_KEYWORD_BYTES, 0) // _STRIDE + 1
        # Pad each text with one leading space, and with trailing spaces up to the end of its last window.
        text_offsets = lengths_to_offsets(n_windows + 1)[:-1] * _STRIDE
        buffer = np.full((n_windows + 1).sum() * _STRIDE, ord(" "), np.uint8)
        buffer[ranges(text_offsets + 1, texts.lengths)] = normalized
        window_starts = text_offsets[
            lengths_to_row_indices(n_windows)
        ] + _STRIDE * ranges(0, n_windows)
        windows = np.lib.stride_tricks.sliding_window_view(buffer, WINDOW_BYTES)

        toxic_compressor = _make_compressor(self.toxic)
        ordinary_compressor = _make_compressor(self.ordinary)
        bytes_saved = []
        for start in range(0, len(window_starts), _WINDOW_BATCH_SIZE):
            padded = np.pad(
                windows[window_starts[start : start + _WINDOW_BATCH_SIZE]],
                [(0, 0), (0, _FILLER_BYTES)],
            )
            bytes_saved.append(
                _compressed_lengths(ordinary_compressor, padded)
                - _compressed_lengths(toxic_compressor, padded)
            )
        return RaggedArray(np.concatenate(bytes_saved), lengths_to_offsets(n_windows))


def count_words(texts: Iterable[bytes]) -> pa.Table:
    """Return each normalized ``word`` and its document frequency ``n_texts``. Counts can be summed across batches."""
    counts = Counter()
    for text in texts:
        counts.update(_extract_distinct_words(text))
    return pa.table([list(counts), list(counts.values())], schema=_WORD_COUNTS_SCHEMA)


def train_dictionaries(
    toxic_texts: Sequence[bytes], ordinary_word_counts: pa.Table
) -> DictionaryPair:
    """Train both dictionaries from toxic texts and the ``count_words`` output for ordinary text, in any row order."""
    keywords = _select_keywords(toxic_texts, ordinary_word_counts)

    substrings = {
        substring for keyword in keywords for substring in _iter_substrings(keyword)
    } - set(keywords)
    vocabulary = bytearray(b" ")
    for word, _ in _iter_word_counts(ordinary_word_counts):
        vocabulary += word + b" "
    benign = {substring for substring in substrings if substring in vocabulary}
    maximal_substrings = benign - {
        inner for substring in benign for inner in _iter_substrings(substring)
    }
    # Put the shared content last so its match offsets are the same in both dictionaries.
    ordinary_content = b"\t".join([b"\t" * 8, *sorted(maximal_substrings), b"\t" * 8])
    return DictionaryPair(
        b"\n".join([b"\n" * 8, *keywords, ordinary_content]), ordinary_content
    )


def _extract_distinct_words(text: bytes) -> set[bytes]:
    return set(text.translate(_NORMALIZATION_TABLE).split())


def _iter_word_counts(word_counts: pa.Table) -> Iterator[tuple[bytes, int]]:
    """Yield ``(word, count)`` pairs, converting in batches because Python objects use ten times the memory."""
    for batch in word_counts.to_batches(_WORD_BATCH_SIZE):
        yield from zip(
            batch["word"].to_numpy(zero_copy_only=False),
            batch["n_texts"].to_numpy().tolist(),
        )


def _select_keywords(
    toxic_texts: Sequence[bytes], ordinary_word_counts: pa.Table
) -> list[bytes]:
    """Select keywords by greedy set cover. The discount stops a heavily duplicated text from filling the dictionary."""
    inverted_index = defaultdict(list)
    ordinary_counts = Counter()
    for text_idx, text in enumerate(toxic_texts):
        for prefix in (
            prefix
            for word in _extract_distinct_words(text)
            for prefix in _iter_prefixes(word)
        ):
            inverted_index[prefix].append(text_idx)
    for word, count in _iter_word_counts(ordinary_word_counts):
        for prefix in _iter_prefixes(word):
            if prefix not in inverted_index:
                break
            ordinary_counts[prefix] += count
    weights = np.ones(len(toxic_texts))

    def make_heap_entry(prefix: bytes) -> tuple[float, int, bytes]:
        covered, n_words = np.unique(inverted_index[prefix], return_counts=True)
        precision = len(inverted_index[prefix]) / (
            len(inverted_index[prefix]) + ordinary_counts[prefix] + 1
        )
        gain = (
            precision * weights[covered] @ np.sqrt(n_words)
            - _FALSE_POSITIVE_COST * ordinary_counts[prefix]
        )
        return -gain, -len(prefix), prefix

    heap = sorted(
        make_heap_entry(prefix)
        for prefix, postings in inverted_index.items()
        if len(postings) >= ordinary_counts[prefix] + 3
    )
    keywords = []
    while heap and -heap[0][0] >= _MIN_KEYWORD_GAIN and len(keywords) < MAX_KEYWORDS:
        entry = heapq.heappop(heap)
        prefix = entry[-1]
        if (updated_entry := make_heap_entry(prefix)) != entry:
            heapq.heappush(heap, updated_entry)
        elif not any(
            prefix.startswith(keyword) or keyword.startswith(prefix)
            for keyword in keywords
        ):
            keywords.append(prefix)
            weights[inverted_index[prefix]] *= _DISCOUNT
    return keywords


def _iter_prefixes(word: bytes) -> Iterator[bytes]:
    """Yield prefixes of the space-padded word, starting with the shortest that can affect compressed size."""
    padded = b" %b " % word
    return (
        padded[:size]
        for size in range(_MIN_MATCH_BYTES + 1, min(len(padded), MAX_KEYWORD_BYTES) + 1)
    )


def _iter_substrings(keyword: bytes) -> Iterator[bytes]:
    return (
        keyword[i : i + size]
        for size in range(_MIN_MATCH_BYTES, len(keyword))
        for i in range(len(keyword) - size + 1)
    )


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_MIN_MATCH_BYTES,
        window_log=14,
        hash_log=14,
        chain_log=14,
        search_log=5,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_lengths(
    compressor: zstandard.ZstdCompressor, windows: np.ndarray
) -> np.ndarray:
    n_windows, size = windows.shape
    segments = np.column_stack([np.arange(n_windows) * size, np.full(n_windows, size)])
    frames = compressor.multi_compress_to_buffer(
        zstandard.BufferWithSegments(windows.tobytes(), segments.tobytes())
    )
    return np.fromiter(map(len, frames), np.int64, n_windows)
