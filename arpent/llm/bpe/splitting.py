r"""Pre-tokenization: splits texts into the words that byte-level BPE encodes independently.

Words are the matches of the GPT-2 pattern, computed for a whole batch at once from character classes::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import functools
import re
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from arpent.llm.arrays import RaggedArray, ranges

LETTER, NUMBER, OTHER, SPACE = range(4)

# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Unicode has no letters, numbers or whitespace beyond its first four planes. Scan those planes in blocks,
# skipping the surrogates.
_CODE_POINT_BLOCKS = [
    range(start, start + 0x800) for start in range(0, 0x40000, 0x800) if start != 0xD800
]


@functools.cache
def character_classes() -> np.ndarray:
    """Return the character class of every code point, according to the Unicode version used by ``tokenizers``."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    classes = np.full(0x110000, OTHER, np.uint8)
    for code_points in _CODE_POINT_BLOCKS:
        for _, (start, end) in pre_tokenize("".join(map(chr, code_points))):
            class_matches = (
                len(pre_tokenize(probe + chr(code_points[end - 1]))) == 1
                for probe in "a1!\t"
            )
            classes[code_points[start] : code_points[end - 1] + 1] = list(
                class_matches
            ).index(True)
    classes[ord(" ")] = SPACE
    return classes


def split_words(
    texts: RaggedArray, classes: np.ndarray, special: Collection[bytes]
) -> tuple[RaggedArray, np.ndarray]:
    """Return the words of UTF-8 texts and the index of each text's first word. Each special token is one word."""
    n_bytes = len(texts.values)
    data = np.concatenate([texts.values, np.zeros(4, np.uint8)])
    special_starts, special_ends = _find_special_tokens(texts, special)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[texts.offsets] = is_boundary[special_starts] = is_boundary[
        special_ends
    ] = True

    byte_classes = _classify_bytes(data, classes)
    is_space = byte_classes == SPACE
    is_word_start = is_boundary.copy()
    is_word_start[1:] |= (byte_classes[1:] != byte_classes[:-1]) & (
        data[:-1] != ord(" ")
    )
    # Split the last whitespace character before a word from the rest of the whitespace run.
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:])
    for _ in range(2):
        last_spaces -= (data[last_spaces] & 0xC0) == 0x80
    is_word_start[last_spaces] = True

    apostrophes = np.flatnonzero(is_word_start & (data == ord("'")))
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == letter) & ~is_boundary[matches + offset]
            ]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    is_word_start[ranges(special_starts + 1, special_ends - special_starts - 1)] = False
    word_offsets = np.flatnonzero(is_word_start[: n_bytes + 1])
    return RaggedArray(texts.values, word_offsets), np.searchsorted(
        word_offsets, texts.offsets
    )


def _classify_bytes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    lookup_table = classes[:128].tobytes() + bytes([OTHER]) * 128
    byte_classes = np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_positions[widths == width]
        code_points = data[starts].astype(np.int64) & (0x7F >> width)
        for offset in range(1, width):
            code_points = (code_points << 6) | (data[starts + offset] & 0x3F)
        byte_classes[starts[:, None] + np.arange(width)] = classes.take(
            code_points, mode="clip"
        )[:, None]
    return byte_classes


def _find_special_tokens(
    texts: RaggedArray, special: Collection[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    spans = []
    if special:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special, key=len, reverse=True)))
        )
        offsets = texts.offsets.tolist()
        spans = [
            m.span()
            for bounds in zip(offsets, offsets[1:])
            for m in pattern.finditer(texts.values, *bounds)
        ]
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    return starts, ends
