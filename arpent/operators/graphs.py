"""Build edge and node tables from lines and the points that lie on them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    get,
    inline,
    least,
    reverse,
    struct,
    transform,
)

from arpent.functions import geometry, measures, projection
from arpent.functions.columns import bind
from arpent.operators.splitting import split_lines_at_points
from arpent.plans.lookups import lookup_join, salted_lookup_join
from arpent.plans.ordering import number_rows
from arpent.plans.stages import stage_table


class LineGraph(NamedTuple):
    """Graph tables. ``duplicates`` lists each section that duplicates an edge, with that edge's source line."""

    edges: DataFrame
    nodes: DataFrame
    duplicates: DataFrame


def build_graph(
    lines: DataFrame, points: DataFrame, line_id: str, point_id: str, geom: str = "geom"
) -> LineGraph:
    """Split lines with ``split_lines_at_points`` and turn the sections of non-zero length into edges.

    Sections with the same vertices in either direction are deduplicated, keeping the lowest line id.
    Nodes are edge endpoints, so a crossing alone creates none. Each has a ``node_id`` (from 1, ordered by x
    then y), a ``degree`` (self-loops count twice), and ``point``, the lowest id of any coincident point.
    Edges keep their line's columns and gain ``edge_id``, ``node_a`` and ``node_b``, with ``node_a <= node_b``.
    """
    split_df = split_lines_at_points(lines, points, line_id, geom=geom).withColumn(
        "_course", _course(geom)
    )
    sections_df = stage_table(split_df).where(measures.length(geom) > 0)
    section_key = struct(line_id, "piece_no")
    first_key = col("_first")
    ranked_df = salted_lookup_join(
        sections_df,
        sections_df.groupBy("_course").agg(F.min(section_key).alias("_first")),
        ["_course"],
    )
    duplicates_df = ranked_df.where(section_key != first_key).select(
        line_id, "piece_no", first_key[line_id].alias(f"kept_{line_id}")
    )
    edges_df = number_rows(
        ranked_df.where(section_key == first_key).drop("_first"),
        [line_id, "piece_no"],
        "edge_id",
    )

    endpoint_coords = inline(array(col("_course")[0], element_at("_course", -1)))
    endpoints_df = edges_df.select(
        "edge_id", projection.get_srid(geom).alias("srid"), endpoint_coords
    )
    junctions_df = endpoints_df.groupBy("x", "y").agg(
        count("*").alias("degree"), F.max("srid").alias("srid")
    )
    point_coords_df = points.select(
        col(point_id).alias("point"), inline(geometry.vertices(geom))
    )
    enriched_df = junctions_df.join(
        point_coords_df.groupBy("x", "y").agg(F.min("point").alias("point")),
        ["x", "y"],
        "left",
    )
    nodes_df = number_rows(enriched_df, ["x", "y"], "node_id")

    edge_nodes_df = lookup_join(
        endpoints_df.drop("srid"), nodes_df.select("x", "y", "node_id"), ["x", "y"]
    )
    node_pairs_df = edge_nodes_df.groupBy("edge_id").agg(
        F.min("node_id").alias("node_a"), F.max("node_id").alias("node_b")
    )
    node_geoms_df = nodes_df.select(
        "node_id", "degree", "point", geometry.point("x", "y", col("srid")).alias(geom)
    )
    return LineGraph(
        edges_df.drop("_course").join(node_pairs_df, "edge_id"),
        node_geoms_df,
        duplicates_df,
    )


def _course(geom: str) -> Column:
    """Return a line's XY coordinates without consecutive duplicates, in whichever direction sorts first."""

    def dedupe_consecutive(path: Column) -> Column:
        return F.filter(
            path, lambda vertex, index: ~vertex.eqNullSafe(get(path, index - 1))
        )

    # Adding zero normalizes -0.0 to 0.0.
    coords = transform(
        geometry.vertices(geom),
        lambda vertex: struct(*((vertex[axis] + 0.0).alias(axis) for axis in "xy")),
    )
    return bind(
        bind(coords, dedupe_consecutive), lambda path: least(path, reverse(path))
    )
