"""Buffer a network into corridors and clip another layer to them.

A city-wide corridor is one connected geometry, far too large for a single row. It is therefore built and
stored as square tiles, each dissolved independently. Only segments of the same road are merged across tiles.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    least,
    lit,
    when,
)

from arpent.functions import boxes, geometry, measures, projection, topology
from arpent.functions.columns import is_true, evaluate_once
from arpent.operators.overlay import clip
from arpent.operators.reshaping import explode_members
from arpent.operators.spatial_joins import select_packed_shapes
from arpent.plans import grid
from arpent.plans.reduction import reduce_shapes
from arpent.plans.stages import materialize, spread

# Tile side length, as a multiple of the buffer distance.
TILE_SIZE_FACTOR = 50


class Corridors(NamedTuple):
    """The new corridor as non-overlapping polygons (``ground``) and the roads clipped to it (``stretches``)."""

    ground: DataFrame
    stretches: DataFrame


def find_new_corridors(
    network: DataFrame,
    roads: DataFrame,
    road_id: str,
    distance: float,
    is_served: Column,
    geom: str = "geom",
) -> Corridors:
    """Find the area within ``distance`` of the network but not of its served lines, and clip the roads to it.

    Rows with missing or invalid geometries are dropped. Remaining roads keep their columns, are clipped to
    the new corridor (null if outside it), and gain ``corridor_length``, ``served_length`` and ``new_length``.
    Each segment is counted once, even if it is near multiple lines or repeated in the road's geometry.
    """
    if distance <= 0:
        raise ValueError("The distance must be positive.")
    tiles = materialize(_build_corridor_tiles(network, distance, is_served, geom))
    new_areas = explode_members(
        tiles.select(evaluate_once(topology.from_wkb("_new")).alias(geom)), geom
    )

    valid_roads = roads.where(topology.is_present_and_valid(geom))
    clipped_roads = clip(valid_roads.select(road_id, geom), tiles, geom)
    segments = clipped_roads.select(
        road_id,
        topology.to_wkb_2d(geom).alias("shape"),
        topology.to_wkb_2d(topology.intersection(geom, "_new")).alias("_new"),
    )
    merged_segments = reduce_shapes(
        segments, [road_id], _union_agg("shape"), _union_agg("_new")
    )
    lengths = merged_segments.select(
        road_id, measures.length("shape").alias("corridor_length"), "_new"
    )
    total_length = coalesce("corridor_length", lit(0.0))
    new_length = least(coalesce(measures.length("_new"), lit(0.0)), total_length)
    metrics = {
        "corridor_length": total_length,
        "served_length": total_length - new_length,
        "new_length": new_length,
    }
    with_metrics = valid_roads.join(lengths, road_id, "left").withColumns(
        {geom: topology.from_wkb("_new"), **metrics}
    )
    return Corridors(
        new_areas.where(geometry.n_polygons(geom) > 0).select(geom),
        with_metrics.drop("_new"),
    )


def _build_corridor_tiles(
    network: DataFrame, distance: float, is_served: Column, geom: str
) -> DataFrame:
    """Return each tile's full corridor geometry, with the unserved part as WKB in ``_new``."""
    with_srid = geometry.updated(geom, srid=projection.get_srid(geom))
    lines = spread(network).where(topology.is_present_and_valid(geom))
    buffers = lines.select(
        is_true(is_served).alias("served"),
        evaluate_once(topology.buffer(with_srid, distance)).alias("strip"),
    )
    tiled = grid.explode_to_windows(
        select_packed_shapes(buffers, "strip", "served"), distance * TILE_SIZE_FACTOR
    )
    clipped_geom = topology.clip_to_box("shape", "window")["shape"]
    tile_geom = (
        when(boxes.contains("window", "box"), col("shape"))
        .otherwise(clipped_geom)
        .alias("shape")
    )
    dissolved = reduce_shapes(
        tiled.select("window", "served", tile_geom),
        ["window", "served"],
        _union_agg("shape"),
    )

    decoded = dissolved.withColumn("shape", evaluate_once(topology.from_wkb("shape")))
    polygons = decoded.withColumn(
        "shape", topology.to_wkb_2d(geometry.keep_dimension("shape", geometry.POLYGON))
    )
    served, planned = (
        F.max(when(col("served") == flag, col("shape"))) for flag in (True, False)
    )
    pivoted = polygons.groupBy("window").agg(
        served.alias("served"), planned.alias("planned")
    )
    corridor = topology.from_wkb(
        topology.union_all(array_compact(array("served", "planned")))
    )
    new_corridor = coalesce(
        topology.to_wkb_2d(topology.difference("planned", "served")), "planned"
    )
    return pivoted.select(corridor.alias(geom), new_corridor.alias("_new"))


def _union_agg(name: str) -> Column:
    return topology.union_all(collect_list(name)).alias(name)
