"""Connected components for graphs of any size and diameter.

Spatial graphs have high locality: nearly all links join nearby nodes. Links are therefore partitioned
by location and contracted within each task, which leaves only cross-partition links.
While those are too many for one task, they are reduced further with joins, using local contraction
(Łącki, Mirrokni and Włodarczyk, 2018), which needs a logarithmic number of iterations.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    size,
    sort_array,
    when,
    xxhash64,
)

from arpent.functions.columns import ColumnOrName, column
from arpent.plans.lookups import lookup_join
from arpent.plans.stages import stage_table

LINKS_PER_TASK = 1_000_000

# Pickle this module's helpers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def locality_key(x: ColumnOrName, y: ColumnOrName, cell_size: float) -> Column:
    """Return the ``near`` partitioning key for links, shared by all positions in one grid cell of the given size."""
    return F.hash(floor(column(x) / cell_size), floor(column(y) / cell_size)).alias(
        "near"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return every ``node`` in ``links`` with its ``component``, the smallest node id connected to it.

    ``links`` has the bigint endpoints ``a`` and ``b``, and a locality key ``near`` that connected links
    tend to share. The key affects only the partitioning, never the result.
    """
    # Sort so that a task retried after an executor loss produces the same batches.
    contracted = _contract_within_partitions(
        links.hint("rebalance", "near").sortWithinPartitions("near", "a", "b")
    )
    # A node has one root for each batch of links that it occurs in.
    roots = stage_table(
        contracted.groupBy("node").agg(
            sort_array(collect_set("component")).alias("roots")
        )
    )
    labels = roots.select("node", col("roots")[0].alias("component"))
    root_links = roots.select(
        col("roots")[0].alias("a"),
        explode(F.slice("roots", 2, size("roots"))).alias("b"),
    )
    n_root_links = root_links.count()
    return (
        _propagate_labels(labels, _contract_fully(root_links, n_root_links))
        if n_root_links
        else labels
    )


def with_component(
    df: DataFrame, node: str, components: DataFrame, name: str
) -> DataFrame:
    """Add each row's component as ``name``; an isolated node is its own component."""
    labels = components.select(col("node").alias(node), col("component").alias(name))
    return lookup_join(df, labels, [node], "left").withColumn(
        name, coalesce(name, node)
    )


def update_component_roots(
    initial_roots: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return each node's smallest connected node, given ``initial_roots`` and links between indices ``a`` and ``b``.

    In-memory union-find: attach each link's larger root to the smaller and compress paths, until all links are merged.
    """
    roots = initial_roots.copy()
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _contract_fully(links: DataFrame, n_links: int) -> DataFrame:
    mappings = []
    while n_links > LINKS_PER_TASK:
        representatives = stage_table(
            _choose_representatives(links, seed=len(mappings))
        )
        relabelled = with_component(
            with_component(links, "a", representatives, "new_a"),
            "b",
            representatives,
            "new_b",
        )
        contracted = relabelled.select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        links = stage_table(contracted.where(col("a") != col("b")).distinct())
        n_links = links.count()
        mappings.append(representatives)
    labels = _contract_within_partitions(links.repartition(1))
    if not mappings:
        return labels
    for representatives in reversed(mappings):
        labels = stage_table(_propagate_labels(representatives, labels))
    min_nodes = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    return _propagate_labels(labels, min_nodes)


def _choose_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours, then follow that mapping one more hop."""
    a_has_lower_hash = xxhash64("a", lit(seed)) < xxhash64("b", lit(seed))
    candidates = links.select(
        explode(array("a", "b")).alias("node"),
        when(a_has_lower_hash, col("a")).otherwise(col("b")).alias("offer"),
    )
    representatives = candidates.groupBy("node").agg(
        min_by("offer", xxhash64("offer", lit(seed))).alias("component")
    )
    return _propagate_labels(representatives, representatives)


def _propagate_labels(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap each label through ``mapping``, leaving unmapped labels unchanged."""
    return with_component(labels, "component", mapping, "onward").select(
        "node", col("onward").alias("component")
    )


def _contract_within_partitions(links: DataFrame) -> DataFrame:
    def label_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered_rows += batch.num_rows
            if n_buffered_rows >= LINKS_PER_TASK:
                yield _label_by_min_node(buffer)
                buffer, n_buffered_rows = [], 0
        if n_buffered_rows:
            yield _label_by_min_node(buffer)

    endpoints = links.select(col("a").cast("bigint"), col("b").cast("bigint"))
    return endpoints.mapInArrow(label_partition, "node bigint, component bigint")


def _label_by_min_node(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[endpoint].to_numpy() for endpoint in "ab" for batch in batches]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = update_component_roots(np.arange(len(nodes)), *np.split(node_indices, 2))
    return pa.record_batch({"node": nodes, "component": nodes[roots]})
