"""Loads the vocabulary of a byte-level BPE tokenizer file and applies its merge rules exactly."""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arpent.llm.arrays import (
    RaggedArray,
    lists_to_ragged,
    lengths_to_offsets,
    ranges,
    text_bytes,
)
from arpent.llm.bpe.splitting import character_classes, split_words

_NO_MERGE_RANK = 2**30
# Vectorized merging applies one merge per word per step. Longer words would stall the batch, so they use a heap.
_MAX_VECTORIZED_BYTES = 96
# Bytes that tokenizer files map to their own code point. The rest map to consecutive code points from 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merge rules. ``pairs`` holds sorted, bit-packed ID pairs; ``products`` maps rank to merged ID."""

    tokens: pa.Array
    special: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    classes: np.ndarray

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning all words and the index of each text's first word."""
        words, text_offsets = split_words(text_bytes(texts), self.classes, self.special)
        return words.to_binary(), text_offsets

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Return each word's token IDs by applying the lowest-rank merge, leftmost first, until none applies."""
        out_ids = np.full(len(words.values), -1, np.int32)
        special = (
            pc.index_in(words.to_binary(), pa.array(list(self.special), pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        out_ids[words.offsets[:-1][special >= 0]] = np.array(
            list(self.special.values())
        )[special[special >= 0]]
        is_long = words.lengths > _MAX_VECTORIZED_BYTES
        self._merge_side_by_side(
            words, np.flatnonzero((special < 0) & ~is_long), out_ids
        )
        for word_idx in np.flatnonzero((special < 0) & is_long):
            out_ids[words.offsets[word_idx] : words.offsets[word_idx + 1]] = (
                self._merge_by_heap(words.row(word_idx))
            )
        starts = np.flatnonzero(out_ids >= 0)
        return RaggedArray(out_ids[starts], np.searchsorted(starts, words.offsets))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of token IDs. Unknown and null IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self.tokens) - 1
        token_bytes = text_bytes(
            self.tokens.take(
                np.where(flat_ids < 0, empty_id, np.minimum(flat_ids, empty_id))
            )
        )
        texts = RaggedArray(
            token_bytes.values, token_bytes.offsets[lists_to_ragged(ids).offsets]
        ).to_binary()
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left << 32) | right
        idx = self.pairs.searchsorted(pair)
        return np.where(self.pairs[idx] == pair, self.ranks[idx], _NO_MERGE_RANK)

    def _merge_side_by_side(
        self, words: RaggedArray, word_indices: np.ndarray, out_ids: np.ndarray
    ) -> None:
        """Run vectorized BPE on the selected words, writing each token's ID to ``out_ids`` at its start offset."""
        lengths = words.lengths[word_indices]
        positions = ranges(words.offsets[word_indices], lengths)
        data = words.values[positions]
        symbols = self.byte_ids[data]
        ranks = self._rank(self.byte_ids[:, None], self.byte_ids)[
            data, np.roll(data, -1)
        ]
        ranks[np.cumsum(lengths) - 1] = _NO_MERGE_RANK
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best_merge = np.minimum.reduceat(
                (ranks << 32) | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = (best_merge >> 32) != _NO_MERGE_RANK
            idx = best_merge[has_merge] & 0xFFFFFFFF
            symbols[idx], ranks[idx] = self.products[ranks[idx]], _NO_MERGE_RANK
            not_first = idx[idx > offsets[:-1][has_merge]]
            not_last = idx[idx + 2 < offsets[1:][has_merge]]
            ranks[not_first - 1] = self._rank(
                symbols[not_first - 1], symbols[not_first]
            )
            ranks[not_last] = self._rank(symbols[not_last], symbols[not_last + 2])

            is_active = np.repeat(has_merge, lengths)
            out_ids[positions[~is_active]] = symbols[~is_active]
            is_active[idx + 1] = False
            keep = np.flatnonzero(is_active)
            symbols = symbols[keep]
            ranks = ranks[keep]
            positions = positions[keep]
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(self, word: np.ndarray) -> list[int]:
        """Merge one word using a heap. Return the ID of the token starting at each byte, or -1 if there is none."""
        byte_ids = self.byte_ids[word]
        symbols = byte_ids.tolist()
        ranks = [*self._rank(byte_ids[:-1], byte_ids[1:]).tolist(), _NO_MERGE_RANK]
        next_pos = list(range(1, len(word) + 1))
        prev_pos = list(range(-1, len(word)))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE_RANK
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            symbols[pos], symbols[right] = int(self.products[rank]), -1
            ranks[pos] = ranks[right] = _NO_MERGE_RANK
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < len(word):
                    ranks[left] = int(
                        self._rank(symbols[left], symbols[next_pos[left]])
                    )
                    if ranks[left] != _NO_MERGE_RANK:
                        heapq.heappush(heap, (ranks[left], left))
        return symbols


def load_vocabulary(path: str, match_special: bool = True) -> Vocabulary:
    """Load a ``tokenizers`` JSON file. If ``match_special`` is False, special tokens are treated as plain text."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_plain_byte_level(spec)
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_to_char = {b: chr(b) for b in _PRINTABLE_BYTES} | {
        b: chr(256 + i) for i, b in enumerate(unprintable)
    }
    char_to_byte = {char: byte for byte, char in byte_to_char.items()}

    vocab = spec["model"]["vocab"]
    added = spec["added_tokens"]
    id_to_bytes = {
        i: bytes(map(char_to_byte.get, tok))
        for tok, i in vocab.items()
        if set(tok) <= char_to_byte.keys()
    }
    id_to_bytes |= {token["id"]: token["content"].encode() for token in added}
    merges = [
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in spec["model"]["merges"]
    ]
    pair_to_rank = {
        (vocab[left] << 32) | vocab[right]: rank
        for rank, (left, right) in enumerate(merges)
    }
    pairs, ranks = np.array(
        [*sorted(pair_to_rank.items()), (2**63 - 1, _NO_MERGE_RANK)]
    ).T.copy()
    return Vocabulary(
        tokens=pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        ),
        special={
            id_to_bytes[token["id"]]: token["id"]
            for token in added
            if match_special or not token["special"]
        },
        byte_ids=np.array([vocab[byte_to_char[byte]] for byte in range(256)]),
        pairs=pairs,
        ranks=ranks,
        products=np.array([vocab[left + right] for left, right in merges], np.int64),
        classes=character_classes(),
    )


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, _UNSUPPORTED_OPTIONS),
    ]
    options += [
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    tokenizer_type = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(options):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix, suffix or dropout."
        )
