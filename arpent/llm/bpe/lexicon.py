"""Maps frequent words to token IDs with a minimal acyclic transducer stored in a memory-mapped file.

Words are inserted in sorted order, and each completed state is replaced by an equivalent one if it exists
(Daciuk, Mihov, Watson and Watson, 2000), so words share both prefixes and suffixes. Each arc consumes a byte
and outputs an integer. The outputs along a word's path sum to its index in the token ID table.
All Python workers on a machine share the file's pages, and none of them has to parse it.
"""

from __future__ import annotations

import os.path
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from arpent.llm.arrays import RaggedArray, lengths_to_offsets

# (is_final, arcs), where each arc is an (input byte, target state) pair.
State = tuple[bool, tuple[tuple[int, int], ...]]


@dataclass(frozen=True)
class Lexicon:
    """A transducer whose start state is stored last. ``labels`` has four 64-bit bitmaps of input bytes per state.

    Arcs are stored in bit order, so an arc's index is its bitmap's ``first_arc`` plus the popcount of the lower bits.
    """

    is_final: np.ndarray
    labels: np.ndarray
    first_arc: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray

    @classmethod
    def compile(cls, words: Sequence[bytes], ids: RaggedArray) -> Lexicon:
        """Build the transducer from distinct words in ascending order and their token IDs."""
        states = _build_minimal_automaton(words)
        labels = [0] * (4 * len(states))
        targets = []
        outputs = []
        n_accepted = []
        for state_id, (is_final, arcs) in enumerate(states):
            n_preceding = int(is_final)
            for byte, target in arcs:
                labels[4 * state_id + byte // 64] |= 1 << (byte % 64)
                targets.append(target)
                outputs.append(n_preceding)
                n_preceding += n_accepted[target]
            n_accepted.append(n_preceding)
        bitmaps = np.array(labels, np.uint64)
        return cls(
            is_final=np.array([is_final for is_final, _ in states], np.uint8),
            labels=bitmaps,
            first_arc=lengths_to_offsets(np.bitwise_count(bitmaps)).astype(np.int32),
            targets=np.array(targets, np.int32),
            outputs=np.array(outputs, np.int32),
            ids=ids.values,
            id_offsets=ids.offsets,
        )

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Memory-map a file serialized with ``to_bytes``. The arrays are read-only, zero-copy views."""
        batch = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        return cls(
            **{
                name: batch[name].values.to_numpy(zero_copy_only=True)
                for name in batch.column_names
            }
        )

    def to_bytes(self) -> bytes:
        """Serialize to a single-row Arrow IPC file with one list column per array."""
        columns = {
            name: pa.ListArray.from_arrays([0, len(data)], data)
            for name, data in vars(self).items()
        }
        batch = pa.record_batch(columns)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def find(self, words: RaggedArray) -> np.ndarray:
        """Return each word's entry index or -1, advancing all words one byte per step. Words must be non-empty."""
        entries = np.full(len(words.offsets) - 1, -1)
        word_idx = np.arange(len(entries))
        pos = words.offsets[:-1]
        state = np.full(len(word_idx), len(self.is_final) - 1)
        output = np.zeros(len(word_idx), np.int32)
        while len(word_idx):
            byte = words.values.take(pos)
            bitmap_idx = 4 * state + (byte >> 6)
            bit = np.uint64(1) << (byte & 63)
            bitmap = self.labels.take(bitmap_idx)
            active = np.flatnonzero((bitmap & bit) != 0)
            arc = (
                self.first_arc.take(bitmap_idx) + np.bitwise_count(bitmap & (bit - 1))
            ).take(active)
            word_idx = word_idx.take(active)
            pos = pos.take(active) + 1
            state = self.targets.take(arc)
            output = output.take(active) + self.outputs.take(arc)

            at_end = pos == words.offsets.take(word_idx + 1)
            accepted = np.flatnonzero(at_end & self.is_final.take(state).view(bool))
            active = np.flatnonzero(~at_end)
            entries[word_idx.take(accepted)] = output.take(accepted)
            word_idx = word_idx.take(active)
            pos = pos.take(active)
            state = state.take(active)
            output = output.take(active)
        return entries

    def ids_of(self, entries: np.ndarray) -> RaggedArray:
        return RaggedArray(self.ids, self.id_offsets).take(entries)


def _build_minimal_automaton(words: Sequence[bytes]) -> list[State]:
    """Return the states of the minimal automaton that accepts the words, in reverse topological order."""
    state_ids: dict[State, int] = {}
    path, prev_word = [(False, [])], b""

    def minimize_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            is_final, arcs = path.pop()
            path[-1][1].append(
                (
                    prev_word[len(path) - 1],
                    state_ids.setdefault((is_final, tuple(arcs)), len(state_ids)),
                )
            )

    for word in words:
        prefix_len = len(os.path.commonprefix([prev_word, word]))
        minimize_suffix(prefix_len)
        path += [
            (depth == len(word), []) for depth in range(prefix_len + 1, len(word) + 1)
        ]
        prev_word = word
    minimize_suffix(0)
    return [*state_ids, (False, tuple(path[0][1]))]
