"""Line network operators: end-to-end merging and connected components. No snapping is applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    flatten,
    inline,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from arpent.functions import geometry, measures, topology
from arpent.functions.columns import evaluate_once
from arpent.functions.geometry import LINE
from arpent.plans.components import connected_components, locality_key, with_component
from arpent.plans.lookups import salted_lookup_join
from arpent.plans.reduction import reduce_shapes
from arpent.plans.stages import materialize

# Edges within a grid cell of this size, in metres, are contracted in the same task. To limit skew, the
# edges of a high-degree node are salted into buckets of about _HUB_LINKS_TOGETHER edges.
_NEIGHBOURHOOD = 4096.0
_HUB_LINKS_TOGETHER = 500


def line_paths(geom: str) -> Column:
    """Return the vertex list of each line member."""
    return flatten(geometry.members_of(geom, LINE)["rings"])


def merge_lines(layer: DataFrame, keys: Sequence[str], geom: str = "geom") -> DataFrame:
    """Merge each group's lines at nodes of degree 2, returning one 2D LINESTRING row per merged line.

    Lines are not merged at higher-degree nodes, split at crossings or deduplicated. Zero-length lines are
    ignored. Merged lines are found as connected components, without collecting a whole group, so a skewed
    placeholder key with millions of rows costs no more than the same rows in small groups.
    """
    path = col("_path")
    members = layer.select(
        *keys,
        col(geom)["srid"].alias("_srid"),
        explode(line_paths(geom)).alias("_path"),
    )
    has_length = (array_min(path["x"]) < array_max(path["x"])) | (
        array_min(path["y"]) < array_max(path["y"])
    )
    paths = materialize(
        members.where(has_length).select(
            struct(*keys).alias("group"),
            monotonically_increasing_id().alias("stretch"),
            topology.to_wkb_2d(geometry.line(path, col("_srid"))).alias("shape"),
            _path_endpoints(path).alias("ends"),
        )
    )
    # Path n has endpoint ids 2n and 2n + 1, so a connection is a pair of ids and needs no coordinates.
    endpoints = paths.select("group", "stretch", posexplode("ends").alias("side", "at"))
    endpoint_id = 2 * col("stretch") + col("side")
    nodes = endpoints.groupBy("group", "at").agg(
        count("*").alias("n_ends"),
        F.min(endpoint_id).alias("end_a"),
        F.max(endpoint_id).alias("end_b"),
    )
    candidate_edges = nodes.withColumns(
        {"a": _path_id_of_endpoint("end_a"), "b": _path_id_of_endpoint("end_b")}
    )
    is_mergeable = (col("n_ends") == 2) & (col("a") != col("b"))
    locality = locality_key("at.x", "at.y", _NEIGHBOURHOOD)
    edges = materialize(
        candidate_edges.where(is_mergeable).select("a", "b", "end_a", "end_b", locality)
    )
    components = connected_components(edges.select("a", "b", "near"))

    # Assign line ids to the edges first, so that the geometries are shuffled for only one join.
    # A path has at most two connections; an unconnected endpoint is an endpoint of the merged line.
    path_connections = (
        with_component(edges, "a", components, "line")
        .select("line", explode(array("end_a", "end_b")).alias("end"))
        .groupBy(_path_id_of_endpoint("end").alias("stretch"))
        .agg(F.min("line").alias("line"), collect_list(col("end") % 2).alias("joined"))
    )
    free_endpoint = array_min(
        F.filter("ends", lambda _, side: ~array_contains("joined", side))
    ).alias("start")
    parts = paths.join(path_connections, "stretch", "left").withColumn(
        "line", coalesce("line", "stretch")
    )
    lines = reduce_shapes(
        parts.select("line", "group", "shape", free_endpoint),
        ["line", "group"],
        topology.line_merge_all(collect_list("shape")).alias("shape"),
        F.min("start").alias("start"),
    )
    decoded = lines.withColumn("shape", topology.from_wkb("shape"))
    return decoded.select(
        "group.*", _rotate_ring(col("shape"), col("start")).alias(geom)
    )


def find_unmergeable_lines(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Return the features whose members do not merge into a single line, with the line count as ``n_lines``."""
    merged = topology.from_wkb(topology.line_merge_all(array(geom)))
    candidates = layer.where(geometry.n_members(geom) > 1)
    return candidates.withColumn(
        "n_lines", evaluate_once(geometry.n_members(merged))
    ).where(col("n_lines") > 1)


def network_components(lines: DataFrame, row_id: str, geom: str = "geom") -> DataFrame:
    """Label each non-null, non-empty line with its connected component, based on shared endpoints.

    Returns the integer row id, ``component_id`` (the component's minimum id), and the component's ``n_lines``
    and ``total_length``. Each line links only to the lowest-id line at each of its nodes, so a node of
    degree n produces O(n) edges rather than all pairs.
    """
    non_empty = lines.where(geometry.is_present(geom))
    endpoints = non_empty.select(
        col(row_id).alias("a"),
        inline(flatten(transform(line_paths(geom), _path_endpoints))),
    )
    nodes = (
        endpoints.groupBy("x", "y")
        .agg(F.min("a").alias("b"), count("*").alias("n_ends"))
        .where(col("n_ends") > 1)
    )
    edges = salted_lookup_join(endpoints, nodes, ["x", "y"]).where(col("a") != col("b"))
    salt = pmod(xxhash64("a"), ceil(col("n_ends") / _HUB_LINKS_TOGETHER))
    locality = (locality_key("x", "y", _NEIGHBOURHOOD) + salt).alias("near")
    components = connected_components(edges.select("a", "b", locality))
    lengths = non_empty.select(row_id, measures.length(geom).alias("_length"))
    labelled = materialize(with_component(lengths, row_id, components, "component_id"))
    totals = labelled.groupBy("component_id").agg(
        count("*").alias("n_lines"), F.sum("_length").alias("total_length")
    )
    return salted_lookup_join(labelled.drop("_length"), totals, ["component_id"])


def _position(vertex: Column) -> Column:
    return struct(vertex["x"].alias("x"), vertex["y"].alias("y"))


def _path_endpoints(path: Column) -> Column:
    return array(_position(path[0]), _position(element_at(path, -1)))


def _path_id_of_endpoint(end: str) -> Column:
    return shiftright(end, 1)


def _rotate_ring(line: Column, start: Column) -> Column:
    """Rotate a closed line to begin at ``start``, its network junction, which merging alone cannot determine."""
    path = line["members"][0]["rings"][0]
    endpoints = _path_endpoints(path)
    start_index = array_position(transform(path, _position), start).cast("int")
    rotated = concat(
        F.slice(path, start_index, array_size(path) - start_index),
        F.slice(path, 1, start_index),
    )
    return when(
        (endpoints[0] == endpoints[1]) & (endpoints[0] != start),
        geometry.line(rotated, line["srid"]),
    ).otherwise(line)
