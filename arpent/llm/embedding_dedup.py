"""Near-duplicate vector detection using sharded HNSW graphs with audited recall.

Identical vectors are deduplicated, and the rest are hash-partitioned into shards of bounded size, each with
its own graph. Every vector queries every shard: each task takes a pair of shards and searches in both
directions. It first audits recall against brute force, using the queries whose id is divisible by 20 and
synthetic probes exactly at the threshold, and doubles the beam width until both reach the target recall.

Near-duplicates within a shard form a cluster (the ``family`` column). A hit on any member triggers an exact,
double-precision check of the whole cluster, so a vector with more matches than the beam width still finds them
all. Tasks return a count and one edge per vector instead of all pairs, and connected components merge those edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from arpent.functions.columns import is_finite, is_true
from arpent.llm.arrays import RaggedArray, lists_to_ragged, lengths_to_offsets
from arpent.llm.bloom import bloom_join
from arpent.llm.hnsw import MAX_NEIGHBOURS, build, layer_sizes, search
from arpent.llm.tasks import stage
from arpent.plans.components import (
    connected_components,
    update_component_roots,
    with_component,
)
from arpent.plans.stages import get_sql_conf

_N_AUDIT_QUERIES = 256
_INITIAL_BEAM_WIDTH = 16
_MAX_BEAM_WIDTH = 1024
_PRODUCT_BATCH_SIZE = 2**20
# Graph search uses single precision, so hits are accepted within this tolerance and then verified.
_SIMILARITY_TOLERANCE = 1e-4

_GRAPH_COLUMNS = "node bigint, family bigint, links array<int>"
_LINK_COLUMNS = ["id", "n_links", "leader"]
_AUDIT_COLUMNS = ["dim", "query_shard", "shard", "beam", "n_expected", "n_found"]


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Vectors match if their cosine similarity is at least ``threshold``.

    At least ``min_shards`` shards are used, and more if needed to keep each near ``shard_values`` vector elements.
    Search cost scales with rows times shards. Queries whose id is divisible by ``audit_every`` are audited
    against a brute-force search.
    """

    threshold: float = 0.95
    target_recall: float = 0.98
    audit_every: int = 20
    min_shards: int = 4
    shard_values: int = 2**22

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must lie in (0, 1].")


class VectorDedupResult(NamedTuple):
    """Per-row results, and ``audits`` with the beam width and recall counts for each query and target shard pair."""

    verdicts: DataFrame
    audits: DataFrame


def find_near_duplicate_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    plan: SearchConfig = SearchConfig(),
) -> VectorDedupResult:
    """Return each row's id, ``n_links``, ``component_id`` and ``kept``, along with the recall audits.

    ``n_links`` counts the other rows it matches directly. ``component_id`` is the smallest id in its connected
    component, and that row is kept. No match is below the threshold. Vectors that are null, empty or all zero,
    or contain a null or non-finite value, match nothing, and vectors of different dimensions never match.
    A duplicate row counts as another copy of its vector. Rows with a null id are ignored and not returned.
    """
    # Keep single-precision input as is to halve the bytes transferred. Tasks upcast it losslessly.
    ((_, input_type),) = df.select(vector_col).dtypes
    vector = (
        col(vector_col)
        .cast(input_type if input_type == "array<float>" else "array<double>")
        .alias("vector")
    )
    vectors_df = df.select(col(id_col).cast("bigint").alias("id"), vector).where(
        col("id").isNotNull()
    )
    valid_df, invalid_df = (
        vectors_df.where(_is_valid_vector(col("vector")) == is_valid)
        for is_valid in (True, False)
    )
    distinct_df = stage(
        valid_df.groupBy("vector").agg(
            F.min("id").alias("twin"), count("*").alias("n_copies")
        )
    )

    search_results_df = stage(
        _search_shard_pairs(_build_graphs(distinct_df, plan), plan)
    )
    links_df = search_results_df.where(col("id").isNotNull())
    components = connected_components(
        links_df.selectExpr("id AS a", "leader AS b", "id AS near")
    )
    degrees_df = stage(
        links_df.groupBy(col("id").alias("twin")).agg(F.sum("n_links").alias("n_near"))
    )

    copy_counts_df = bloom_join(
        valid_df, distinct_df.where(col("n_copies") > 1), "vector", "left"
    )
    match_counts_df = copy_counts_df.select(
        "id", coalesce("twin", "id").alias("twin"), "n_copies"
    ).join(degrees_df, "twin", "left")
    n_links = (zeroifnull("n_near") + zeroifnull(col("n_copies") - 1)).alias("n_links")
    clustered_df = with_component(
        match_counts_df, "twin", components, "component_id"
    ).select("id", n_links, "component_id")
    result_df = clustered_df.union(invalid_df.select("id", lit(0), "id"))
    return VectorDedupResult(
        result_df.withColumn(
            "kept", col("id") == col("component_id")
        ).withColumnRenamed("id", id_col),
        search_results_df.where(col("id").isNull()).select(*_AUDIT_COLUMNS),
    )


def _is_valid_vector(vector: Column) -> Column:
    min_value = array_min(vector)
    max_value = array_max(vector)
    # array_contains returns null if the value is absent and the array contains a null.
    has_no_nulls = ~array_contains(vector, float("inf"))
    return is_true(
        has_no_nulls
        & is_finite(min_value)
        & is_finite(max_value)
        & ((min_value != 0) | (max_value != 0))
    )


def _build_graphs(distinct_df: DataFrame, plan: SearchConfig) -> DataFrame:
    nodes_df = distinct_df.select(
        F.size("vector").alias("dim"), col("twin").alias("id"), "n_copies", "vector"
    )
    n_shards = greatest(ceil(F.sum("dim") / plan.shard_values), lit(plan.min_shards))
    # Small enough to broadcast: one row per distinct vector length.
    shard_counts_df = broadcast(nodes_df.groupBy("dim").agg(n_shards.alias("n_shards")))
    sharded_df = nodes_df.join(shard_counts_df, "dim").withColumn(
        "shard", pmod(xxhash64("id"), col("n_shards"))
    )
    shards = _group_round_robin(sharded_df, col("shard"), "dim", "shard")
    schema = f"{sharded_df.schema.toNullable().toDDL()}, {_GRAPH_COLUMNS}"
    return stage(
        shards.applyInArrow(
            lambda shard: _build_graph(shard.drop_columns("task"), plan), schema
        )
    )


def _search_shard_pairs(graphs_df: DataFrame, plan: SearchConfig) -> DataFrame:
    replicated_df = graphs_df.withColumn(
        "other", explode(sequence(lit(0), col("n_shards") - 1))
    )
    paired_df = replicated_df.withColumns(
        {"low": least("shard", "other"), "high": greatest("shard", "other")}
    )
    pair_index = shiftright(col("high") * (col("high") + 1), 1) + col("low")
    pairs = _group_round_robin(paired_df, pair_index, "dim", "low", "high")
    schema = ", ".join(f"{name} bigint" for name in _LINK_COLUMNS + _AUDIT_COLUMNS)
    return pairs.applyInArrow(lambda pair: _search_shard_pair(pair, plan), schema)


def _group_round_robin(df: DataFrame, group_index: Column, *keys: str) -> GroupedData:
    """Group rows and assign the groups to partitions round-robin by ``group_index``.

    The groups are small but expensive, so adaptive execution would coalesce them and hash partitioning would
    put several in one task.
    """
    n_partitions = get_sql_conf(df.sparkSession).numShufflePartitions()
    assigned_df = df.withColumn(
        "task", pmod(group_index + F.hash("dim"), lit(n_partitions)).cast("int")
    )
    return assigned_df.repartitionById(n_partitions, "task").groupBy("task", *keys)


def _scaled_vectors(nodes: pa.Table) -> np.ndarray:
    """Return the vectors scaled losslessly by powers of two so that their dot products cannot overflow."""
    vectors = (
        lists_to_ragged(nodes["vector"].combine_chunks())
        .values.astype(np.float64)
        .reshape(len(nodes), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
    ).astype(np.float32)


def _build_graph(shard: pa.Table, plan: SearchConfig) -> pa.Table:
    """Number the nodes in random order and add each node's cluster id and neighbour lists, bottom layer first."""
    nodes = shard.sort_by("id").take(np.random.default_rng(0).permutation(len(shard)))
    unit_vectors = _l2_normalize(_scaled_vectors(nodes))
    node_ids = np.arange(len(nodes))
    layers = build(unit_vectors)[::-1]
    column, row = np.nonzero(
        [
            (unit_vectors * unit_vectors[neighbours]).sum(axis=1) >= plan.threshold
            for neighbours in layers[0].T
        ]
    )
    cluster_ids = update_component_roots(node_ids, row, layers[0][row, column])

    source_nodes = np.concatenate([node_ids[: len(layer)] for layer in layers])
    links = np.vstack(layers)[np.argsort(source_nodes, kind="stable")].ravel()
    links_by_node = RaggedArray(
        links, lengths_to_offsets(np.bincount(source_nodes)) * MAX_NEIGHBOURS
    )
    graph_columns = {
        "node": node_ids,
        "family": cluster_ids,
        "links": links_by_node.to_lists(),
    }
    return pa.table(dict(zip(nodes.column_names, nodes.columns)) | graph_columns)


class _Shard:
    """One shard's HNSW graph, deserialized from its rows."""

    def __init__(self, table: pa.Table) -> None:
        nodes = table.sort_by("node")
        self.number = nodes["shard"][0].as_py()
        self.ids, self.n_copies, self.family = (
            nodes[name].to_numpy() for name in ("id", "n_copies", "family")
        )
        self.members = RaggedArray(
            np.argsort(self.family, kind="stable"),
            lengths_to_offsets(np.bincount(self.family)),
        )
        self.vectors = _scaled_vectors(nodes)
        self.norms, self.unit = np.linalg.norm(self.vectors, axis=1), _l2_normalize(
            self.vectors
        )
        links = lists_to_ragged(nodes["links"].combine_chunks())
        adjacency = links.values.reshape(-1, MAX_NEIGHBOURS)
        row_offsets = links.offsets // MAX_NEIGHBOURS
        sizes = layer_sizes(len(nodes))
        self.layers = [
            adjacency[row_offsets[:size] + len(sizes) - depth]
            for depth, size in enumerate(sizes, 1)
        ]

    def families_near(
        self, queries: np.ndarray, threshold: float, beam_width: int | None
    ) -> np.ndarray:
        """Return distinct hits encoded as ``query * n_nodes + cluster``. Use brute force if ``beam_width`` is None."""
        hits = [np.zeros(0, np.int64)]
        batches = (
            search(self.unit, self.layers, queries, beam_width)
            if beam_width
            else self._scan(queries)
        )
        for start, nodes, scores in batches:
            query_idx, hit_idx = np.nonzero(scores >= threshold - _SIMILARITY_TOLERANCE)
            hits.append(
                np.unique(
                    (start + query_idx) * len(self.ids)
                    + self.family[nodes[query_idx, hit_idx]]
                )
            )
        return np.concatenate(hits)

    def probes(self, threshold: float) -> np.ndarray:
        """Generate worst-case queries that must still match: vectors exactly at the threshold from sampled nodes."""
        rng = np.random.default_rng(self.number)
        targets = self.unit[rng.permutation(len(self.ids))[:_N_AUDIT_QUERIES]]
        noise = rng.standard_normal(targets.shape)
        orthogonal = _l2_normalize(
            noise - targets * (noise * targets).sum(axis=1, keepdims=True)
        )
        return _l2_normalize(
            threshold * targets + np.sqrt(1 - threshold**2) * orthogonal
        )

    def _scan(
        self, queries: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        batch_size = max(_PRODUCT_BATCH_SIZE // len(self.ids), 1)
        for start in range(0, len(queries), batch_size):
            scores = queries[start : start + batch_size] @ self.unit.T
            yield start, np.broadcast_to(np.arange(len(self.ids)), scores.shape), scores


def _tune_beam_width(
    query_shard: _Shard, target_shard: _Shard, plan: SearchConfig
) -> tuple[int | None, int, int]:
    """Return the smallest beam width that meets the target recall, and the audit's expected and found hit counts.

    If even the maximum width falls short, the returned width is None and the shard is searched by brute force.
    """
    beam_width = _INITIAL_BEAM_WIDTH
    for queries in (
        target_shard.probes(plan.threshold),
        query_shard.unit[query_shard.ids % plan.audit_every == 0],
    ):
        expected = target_shard.families_near(queries, plan.threshold, None)
        while True:
            n_found = int(
                np.isin(
                    expected,
                    target_shard.families_near(queries, plan.threshold, beam_width),
                ).sum()
            )
            if beam_width is None or n_found >= plan.target_recall * len(expected):
                break
            beam_width = (
                2 * beam_width
                if beam_width < min(_MAX_BEAM_WIDTH, len(target_shard.ids))
                else None
            )
    return beam_width, len(expected), n_found


def _search_shard_pair(pair: pa.Table, plan: SearchConfig) -> pa.Table:
    """Search two shards against each other, or one against itself. Return a row per matched node and per audit."""
    shard_ids = pair["shard"].to_numpy()
    shards = [
        _Shard(pair.filter(shard_ids == shard_id)) for shard_id in np.unique(shard_ids)
    ]
    left, right = shards[0], shards[-1]
    audits, cluster_pairs = [], []
    for query_shard, target_shard in zip(shards, shards[::-1]):
        beam_width, *recall_counts = _tune_beam_width(query_shard, target_shard, plan)
        audits.append(
            dict(
                zip(
                    _AUDIT_COLUMNS,
                    [
                        left.unit.shape[1],
                        query_shard.number,
                        target_shard.number,
                        beam_width,
                        *recall_counts,
                    ],
                )
            )
        )
        query_idx, target_clusters = np.divmod(
            target_shard.families_near(query_shard.unit, plan.threshold, beam_width),
            len(target_shard.ids),
        )
        cluster_pairs.append(
            [query_shard.family[query_idx], target_clusters]
            if query_shard is left
            else [target_clusters, query_shard.family[query_idx]]
        )
    candidates = np.hstack(cluster_pairs)
    if left is right:
        non_singletons = np.flatnonzero(left.members.lengths > 1)
        candidates = np.hstack(
            [
                np.sort(candidates[:, candidates[0] != candidates[1]], axis=0),
                [non_singletons, non_singletons],
            ]
        )

    ids, n_copies = (
        np.concatenate([getattr(shard, name) for shard in shards])
        for name in ("ids", "n_copies")
    )
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for src, dst in _verify_candidate_pairs(
        left, right, np.unique(candidates, axis=1), plan.threshold
    ):
        dst += len(ids) - len(right.ids)
        np.add.at(n_links, src, n_copies[dst])
        np.add.at(n_links, dst, n_copies[src])
        roots = update_component_roots(roots, src, dst)
    links_table = pa.table([ids, n_links, ids[roots]], _LINK_COLUMNS).filter(
        n_links > 0
    )
    audit_table = pa.Table.from_pylist(
        audits, pa.schema({name: pa.int64() for name in _AUDIT_COLUMNS})
    )
    return pa.concat_tables([links_table, audit_table], promote_options="default")


def _verify_candidate_pairs(
    left: _Shard, right: _Shard, cluster_pairs: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield bounded batches of node pairs from the sorted ``cluster_pairs`` whose exact cosine meets the threshold."""
    cluster_ids, starts = np.unique(cluster_pairs[0], return_index=True)
    buffer, n_buffered = [], 0
    for cluster_id, right_clusters in zip(
        cluster_ids, np.split(cluster_pairs[1], starts[1:])
    ):
        members = left.members.row(cluster_id)
        right_nodes = right.members.take(right_clusters).values
        batch_size = max(_PRODUCT_BATCH_SIZE // len(right_nodes), 1)
        for left_nodes in np.split(
            members, range(batch_size, len(members), batch_size)
        ):
            dot_products = left.vectors[left_nodes] @ right.vectors[right_nodes].T
            is_match = (
                dot_products
                / np.outer(left.norms[left_nodes], right.norms[right_nodes])
                >= threshold
            )
            if left is right:
                is_match &= (left.family[right_nodes] != cluster_id) | (
                    left_nodes[:, None] < right_nodes
                )
            row, column = np.nonzero(is_match)
            buffer.append([left_nodes[row], right_nodes[column]])
            n_buffered += len(row)
            if n_buffered >= _PRODUCT_BATCH_SIZE:
                yield np.hstack(buffer)
                buffer, n_buffered = [], 0
    if n_buffered:
        yield np.hstack(buffer)
