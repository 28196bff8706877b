"""Find each base table's transitive dependents, and the order in which to drop and rebuild them.

Removing the base tables splits a catalog's dependency graph into connected components of views (the
``family`` column). Components are independent, so Spark distributes them and each task topologically
sorts its own, regardless of depth. A component too large for one task has its linear chains contracted
by pointer jumping, and the remaining graph is traversed level by level with joins.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    least,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from arpent.operators.comparisons import union_all
from arpent.plans.components import connected_components, with_component
from arpent.plans.lookups import lookup_join, salted_lookup_join
from arpent.plans.ordering import number_rows
from arpent.plans.stages import materialize, stage_table

# Maximum cost, in steps, of a component sorted within a single task. Each edge costs one step per base
# table, plus _STEPS_TO_LOAD, which limits such a component to 200,000 edges.
WORK_PER_FAMILY = 10_000_000

_STEPS_TO_LOAD = 50
_ROWS_PER_BATCH = 100_000
_PAIRS_AT_ONCE = 2**20
_GREATEST_DEPTH = 2**31 - 1

# Pickle this module's helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def dependency_closure(edges: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Return each ``root`` and ``dependent`` reachable from it, with the longest path length as ``depth``.

    ``edges`` has ``source`` and ``dependent`` columns of any matching type; self-loops and duplicates are
    ignored. ``roots`` is a single column of objects and defaults to all those with no dependencies. The
    depth is null if a path from the root can pass through a cycle.
    """
    edges = (
        edges.select("source", "dependent")
        .where(col("source") != col("dependent"))
        .distinct()
    )
    views_df = edges.select(
        col("dependent").alias("source"), lit(True).alias("is_inner")
    ).distinct()
    edges = lookup_join(edges, views_df, ["source"], "left")
    if roots is None:
        edges = edges.withColumn("from_root", col("is_inner").isNull())
    else:
        root_flags_df = (
            roots.toDF("source").distinct().withColumn("from_root", lit(True))
        )
        edges = lookup_join(edges, root_flags_df, ["source"], "left")
    edges = materialize(
        edges.fillna(False, ["is_inner", "from_root"]).withColumn(
            "a", xxhash64("dependent")
        )
    )

    # Hashes only determine which views share a task, so a collision harmlessly merges two components.
    view_edges_df = edges.where("is_inner").select(
        "a", xxhash64("source").alias("b"), col("a").alias("near")
    )
    edges = materialize(
        with_component(edges, "a", connected_components(view_edges_df), "family")
    )
    cost = count("*").cast("double") * (count_if("from_root") + _STEPS_TO_LOAD)
    large_components_df = (
        edges.groupBy("family")
        .agg(cost.alias("steps"))
        .where(col("steps") > WORK_PER_FAMILY)
    )
    if large_components_df.count():
        small_df, large_df = (
            lookup_join(edges, large_components_df, ["family"], how)
            for how in ("left_anti", "left_semi")
        )
        depths_df = _compute_depths_in_partitions(small_df).unionByName(
            _compute_depths_with_joins(stage_table(large_df))
        )
    else:
        depths_df = _compute_depths_in_partitions(edges)
    return depths_df.where(col("root") != col("dependent"))


def rebuild_order(closure: DataFrame) -> DataFrame:
    """Number each root's dependents deepest first as ``drop_order``, and in reverse as ``rebuild_order``."""
    closure = materialize(closure)
    ordered_df = number_rows(
        closure, [col("depth").desc_nulls_first(), "dependent"], "drop_order", ["root"]
    )
    with_counts_df = salted_lookup_join(
        ordered_df,
        closure.groupBy("root").agg(count("*").alias("rebuild_order")),
        ["root"],
    )
    return with_counts_df.withColumn(
        "rebuild_order", col("rebuild_order") + 1 - col("drop_order")
    )


def _compute_depths_in_partitions(edges: DataFrame) -> DataFrame:
    """Compute each component's depths within a task. Objects are indexed by their JSON to support any type."""
    name_cols = (
        to_json(array(endpoint)).alias(f"{endpoint}_name")
        for endpoint in ("source", "dependent")
    )
    edge_list = collect_list(
        struct("source", "dependent", "from_root", *name_cols)
    ).alias("edges")
    schema = edges.select(
        col("source").alias("root"), "dependent", lit(None).cast("int").alias("depth")
    ).schema
    return (
        edges.groupBy("family")
        .agg(edge_list)
        .select("edges")
        .mapInArrow(_compute_component_depths, schema)
    )


def _compute_component_depths(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = batch["edges"].flatten()
        component_ids = np.repeat(
            np.arange(len(batch)), batch["edges"].value_lengths().to_numpy()
        )
        names = pa.concat_arrays(
            [edges.field("source_name"), edges.field("dependent_name")]
        ).dictionary_encode()
        # Put the component id in the high bits so that each component gets contiguous node ids.
        keys = np.tile(component_ids, 2) << 32 | names.indices.to_numpy()
        keys, first_indices, node_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        objects = pa.concat_arrays(
            [edges.field("source"), edges.field("dependent")]
        ).take(first_indices)
        sources, dependents = np.split(node_ids, 2)
        successors = dependents[np.argsort(sources)]
        offsets = np.concatenate(
            [[0], np.cumsum(np.bincount(sources, minlength=len(keys)))]
        )

        roots = np.unique(
            sources[edges.field("from_root").to_numpy(zero_copy_only=False)]
        )
        starts, stops = (
            np.searchsorted(keys >> 32, keys[roots] >> 32, side)
            for side in ("left", "right")
        )
        chunk_bounds = (
            np.flatnonzero(np.diff(np.cumsum(stops - starts) // _PAIRS_AT_ONCE)) + 1
        )
        for chunk in np.split(np.stack([roots, starts, stops]), chunk_bounds, axis=1):
            result = _compute_longest_path_depths(*chunk, successors, offsets)
            for root, view, depth in np.split(
                result, range(_ROWS_PER_BATCH, result.shape[1], _ROWS_PER_BATCH), axis=1
            ):
                depths = pa.array(depth, pa.int32(), mask=depth < 0)
                yield pa.record_batch(
                    {
                        "root": objects.take(root),
                        "dependent": objects.take(view),
                        "depth": depths,
                    }
                )


def _compute_longest_path_depths(
    roots: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    successors: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return stacked arrays of root, reachable node and depth, which is -1 in or downstream of a cycle.

    Each root gets a slot per node in its component, and all roots advance one level at a time. A breadth-first
    pass counts each slot's in-degree; Kahn's algorithm then assigns its depth once all incoming edges are visited.
    """
    node_ids = _ranges(starts, stops)
    root_slots = np.cumsum(stops - starts) - stops + roots

    def expand_frontier(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        edge_starts = offsets[node_ids[slots]]
        edge_stops = offsets[node_ids[slots] + 1]
        next_slots = (
            np.repeat(slots - node_ids[slots], edge_stops - edge_starts)
            + successors[_ranges(edge_starts, edge_stops)]
        )
        return np.unique(next_slots, return_counts=True)

    in_degree = np.zeros(len(node_ids), np.int64)
    visited = np.zeros(len(node_ids), bool)
    frontier = root_slots
    while len(frontier):
        visited[frontier] = True
        next_slots, n_edges = expand_frontier(frontier)
        in_degree[next_slots] += n_edges
        frontier = next_slots[~visited[next_slots]]

    depth = np.full(len(node_ids), -1)
    levels = itertools.count()
    frontier = root_slots[in_degree[root_slots] == 0]
    while len(frontier):
        depth[frontier] = next(levels)
        next_slots, n_edges = expand_frontier(frontier)
        in_degree[next_slots] -= n_edges
        frontier = next_slots[in_degree[next_slots] == 0]
    return np.stack([np.repeat(roots, stops - starts), node_ids, depth])[:, visited]


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def _contract_chains(edges: DataFrame) -> DataFrame:
    """Contract chains into edges weighted by ``steps``, preserving roots, reachability and longest path lengths.

    An edge leaving a view with a single parent is reattached to that parent. Each pass halves every
    linear chain and merges the resulting parallel edges.
    """
    edges = edges.select("source", "dependent", "from_root", lit(1).alias("steps"))
    counts = None
    while True:
        parent_edge = F.min(struct(*edges.columns)).alias("via")
        in_degrees_df = edges.groupBy("dependent").agg(
            count("*").alias("n_inputs"), parent_edge
        )
        single_parent_df = in_degrees_df.where(col("n_inputs") == 1).select(
            col("dependent").alias("source"), "via"
        )
        parent_unless_root = when(~col("from_root"), col("via"))
        joined_df = stage_table(
            lookup_join(edges, single_parent_df, ["source"], "left").withColumn(
                "via", parent_unless_root
            )
        )
        counts, prev_counts = (
            joined_df.agg(count("*"), count("via").alias("n_movable")).first(),
            counts,
        )
        # Also stop on unchanged counts, since a cycle unreachable from any root could otherwise loop forever.
        if counts.n_movable == 0 or counts == prev_counts:
            return joined_df.drop("via")
        steps = least(
            col("steps") + coalesce("via.steps", lit(0)).cast("bigint"),
            lit(_GREATEST_DEPTH),
        )
        source, from_root = (
            coalesce(f"via.{name}", name).alias(name)
            for name in ("source", "from_root")
        )
        edges = joined_df.groupBy(source, "dependent", from_root).agg(
            F.max(steps).alias("steps")
        )


def _compute_depths_with_joins(edges: DataFrame) -> DataFrame:
    """Compute depths for components of any size, using joins for each level of the contracted graph."""
    edges = _contract_chains(edges)

    def extend_paths(paths: DataFrame) -> DataFrame:
        extended_df = salted_lookup_join(
            edges, paths.withColumnRenamed("dependent", "source"), ["source"]
        )
        return extended_df.groupBy("root", "dependent").agg(
            F.max(col("depth") + col("steps")).alias("depth")
        )

    roots_df = edges.where("from_root").select("source").distinct()
    visited_df = frontier_df = roots_df.selectExpr(
        "source AS root", "source AS dependent", "0L AS depth"
    )
    while not frontier_df.isEmpty():
        unioned_df = visited_df.withColumn("is_new", lit(False)).union(
            extend_paths(frontier_df).withColumn("is_new", lit(True))
        )
        merged_df = stage_table(
            unioned_df.groupBy("root", "dependent").agg(F.min("is_new").alias("is_new"))
        )
        visited_df = merged_df.selectExpr("root", "dependent", "0L AS depth")
        frontier_df = merged_df.where("is_new").selectExpr(
            "root", "dependent", "0L AS depth"
        )

    # After k iterations, only nodes at the end of a path of k edges remain. Nodes that are never
    # eliminated are in or downstream of a cycle.
    levels = [visited_df]
    row_counts = [visited_df.count()]
    while row_counts[-1] and (len(row_counts) < 2 or row_counts[-1] != row_counts[-2]):
        levels.append(stage_table(extend_paths(levels[-1])))
        row_counts.append(levels[-1].count())
    depth = when(count("*") < len(levels), F.max("depth")).cast("int")
    return union_all(levels).groupBy("root", "dependent").agg(depth.alias("depth"))
