"""Hierarchical navigable small world (HNSW) index over one shard's unit vectors (Malkov and Yashunin, 2018).

Nodes arrive in random order, so each layer can use the first sixteenth of the nodes in the layer below.
Searches and inserts are batched so that each step is a single vectorized NumPy operation.
Unused slots in a neighbour list are padded with the node's own index.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from arpent.llm.arrays import lengths_to_row_indices, ranges

MAX_NEIGHBOURS = 32

_NEIGHBOURS_PER_INSERT = 16
_LAYER_RATIO = 16
_EF_CONSTRUCTION = 40
_MAX_INSERT_BATCH_SIZE = 512
_VISITED_BYTES = 2**25
_CACHED_VALUES = 2**16
_SCORE_QUANTIZATION_SCALE = 2.0**28


def layer_sizes(n_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, from the entry point down."""
    sizes = [n_nodes]
    while sizes[0] > 1:
        sizes.insert(0, max(sizes[0] // _LAYER_RATIO, 1))
    return sizes


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """Build the graph and return each layer's neighbour lists, top layer first."""
    layers: list[np.ndarray] = []
    n_inserted = 1
    for size in layer_sizes(len(vectors)):
        links = np.repeat(
            np.arange(size, dtype=np.int32)[:, None], MAX_NEIGHBOURS, axis=1
        )
        if layers:
            links[:n_inserted] = layers[-1]
        layers.append(links)
        while n_inserted < size:
            new_nodes = np.arange(
                n_inserted,
                min(
                    size,
                    n_inserted
                    + min(
                        max(n_inserted // 2, _NEIGHBOURS_PER_INSERT),
                        _MAX_INSERT_BATCH_SIZE,
                    ),
                ),
            )
            _insert(vectors, layers, new_nodes)
            n_inserted += len(new_nodes)
    return layers


def search(
    vectors: np.ndarray,
    layers: Sequence[np.ndarray],
    queries: np.ndarray,
    beam_width: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query batch's start offset, top ``beam_width`` nodes per query, and their similarities."""
    batch_size = max(min(_VISITED_BYTES // len(layers[-1]), _MAX_INSERT_BATCH_SIZE), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        entry_points = np.zeros((len(batch), 1), np.int32)
        for links in layers[1:-1]:
            entry_points, _ = _search_layer(vectors, links, batch, entry_points, 1)
        yield start, *_search_layer(
            vectors, layers[-1], batch, entry_points, beam_width
        )


def _compute_similarities(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute each query's similarity to its row of ``nodes``, in batches that fit in the CPU cache."""
    batch_size = max(_CACHED_VALUES // (nodes.shape[1] * vectors.shape[1]), 1)
    batches = (
        slice(start, start + batch_size) for start in range(0, len(nodes), batch_size)
    )
    return np.concatenate(
        [
            vectors.take(nodes[batch], axis=0) @ queries[batch, :, None]
            for batch in batches
        ]
    )[:, :, 0]


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run beam search on one layer, expanding each query's best unexpanded node until none remain.

    Each beam slot is packed into one int64 so that a plain sort merges new candidates: the similarity in the
    upper 32 bits, then the node index, then a low bit that is set until the node is expanded. Unused slots are
    returned with similarity -inf.
    """
    beams = np.zeros((len(queries), beam_width), np.int64)
    visited = np.zeros(len(queries) * len(links), bool)
    active = np.arange(len(queries))
    neighbours = entry_points
    while len(active):
        visited_idx = neighbours + (active * len(links))[:, None]
        packed = (
            (_compute_similarities(vectors, neighbours, queries[active]) + 2)
            * _SCORE_QUANTIZATION_SCALE
        ).astype(np.int64) << 32
        packed = (packed | (2 * neighbours + 1)) * ~visited.take(visited_idx)
        visited[visited_idx] = True
        merged = np.sort(np.hstack([beams[active], packed]), axis=1)[:, -beam_width:]
        best_idx = np.arange(len(active)), (merged * (merged & 1)).argmax(axis=1)
        selected = merged[best_idx]
        merged[best_idx] &= ~1
        beams[active] = merged
        has_unexpanded = (selected & 1) == 1
        active = active[has_unexpanded]
        neighbours = links[(selected[has_unexpanded] & 0xFFFFFFFF) >> 1]
    return (beams & 0xFFFFFFFF) >> 1, np.where(
        beams > 0, (beams >> 32) / _SCORE_QUANTIZATION_SCALE - 2, -np.inf
    )


def _insert(
    vectors: np.ndarray, layers: Sequence[np.ndarray], new_nodes: np.ndarray
) -> None:
    """Link new nodes to neighbours among the existing nodes and within the batch, then add the reverse links."""
    links = layers[-1]
    new_vectors = vectors[new_nodes]
    search_results = search(vectors, layers, new_vectors, _EF_CONSTRUCTION)
    existing_neighbours = np.vstack(
        [np.where(scores > -np.inf, nodes, -1) for _, nodes, scores in search_results]
    )
    batch_scores = np.where(
        np.tri(len(new_nodes), k=-1, dtype=bool), new_vectors @ new_vectors.T, -np.inf
    )
    batch_neighbours = np.minimum(
        new_nodes[np.argsort(-batch_scores, axis=1)[:, :_NEIGHBOURS_PER_INSERT]],
        new_nodes[:, None],
    )
    selected = _select_diverse_neighbours(
        vectors,
        new_nodes,
        np.hstack(
            [
                np.where(
                    existing_neighbours < 0, new_nodes[:, None], existing_neighbours
                ),
                batch_neighbours,
            ]
        ),
        _NEIGHBOURS_PER_INSERT,
    )
    links[new_nodes, :_NEIGHBOURS_PER_INSERT] = selected

    # Column-major traversal orders each target's reverse links by how highly the new nodes rank that target.
    column, row = np.nonzero(selected.T != new_nodes)
    order = np.argsort(selected[row, column], kind="stable")
    targets, n_reverse_links = np.unique(selected[row, column], return_counts=True)
    reverse_links = np.repeat(targets[:, None], n_reverse_links.max(), axis=1)
    reverse_links[
        lengths_to_row_indices(n_reverse_links), ranges(0, n_reverse_links)
    ] = new_nodes[row[order]]
    candidates = np.hstack([links[targets], reverse_links[:, :MAX_NEIGHBOURS]])
    is_link = candidates != targets[:, None]
    links[targets] = _take_selected_candidates(
        candidates, is_link, targets, MAX_NEIGHBOURS
    )
    rows_to_prune = np.flatnonzero(is_link.sum(axis=1) > MAX_NEIGHBOURS)
    for start in range(0, len(rows_to_prune), _MAX_INSERT_BATCH_SIZE):
        rows = rows_to_prune[start : start + _MAX_INSERT_BATCH_SIZE]
        links[targets[rows]] = _select_diverse_neighbours(
            vectors, targets[rows], candidates[rows], MAX_NEIGHBOURS
        )


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, limit: int
) -> np.ndarray:
    """Select neighbours nearest first, skipping candidates that are closer to a selected neighbour than to the node.

    This preserves the links that lead out of a dense cluster.
    """
    scores = np.where(
        candidates == nodes[:, None],
        -np.inf,
        _compute_similarities(vectors, candidates, vectors[nodes]),
    )
    order = np.argsort(-scores, axis=1)
    candidates = np.take_along_axis(candidates, order, 1)
    scores = np.take_along_axis(scores, order, 1)
    candidate_vectors = vectors.take(candidates, axis=0)
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
        > scores[:, None, :]
    )
    is_selected = scores > -np.inf
    for rank in range(candidates.shape[1] - 1):
        is_selected[:, rank + 1 :] &= ~(
            is_selected[:, rank, None] & dominates[:, rank, rank + 1 :]
        )
    return _take_selected_candidates(candidates, is_selected, nodes, limit)


def _take_selected_candidates(
    candidates: np.ndarray, is_selected: np.ndarray, nodes: np.ndarray, limit: int
) -> np.ndarray:
    indices = np.argsort(~is_selected, axis=1, kind="stable")[:, :limit]
    return np.take_along_axis(
        np.where(is_selected, candidates, nodes[:, None]), indices, 1
    )
