"""Prepare Web Mercator layers for a tiled map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from arpent.functions import boxes, geometry, measures, projection, tiles, topology
from arpent.operators.comparisons import union_all
from arpent.operators.reshaping import reproject
from arpent.operators.spatial_joins import select_packed_rows
from arpent.plans.stages import materialize

# Maximum zoom increase per clipping step, which limits each piece to 16 by 16 child tiles.
_ZOOM_STEP = 4

# Pieces at most this many tiles across at the highest zoom have low fan-out, so they are clipped without a shuffle.
_NARROW_TILES = 4


def tile_layer(
    tile_coords: DataFrame, srid: int = projection.WEB_MERCATOR, target: str = "geom"
) -> DataFrame:
    """Add the bounds of each tile, given by the columns ``z``, ``x`` and ``y``, as a POLYGON."""
    tile_boxes = tile_coords.withColumn(target, tiles.tile_box("z", "x", "y"))
    layer = tile_boxes.withColumn(
        target, boxes.to_polygon(target, projection.WEB_MERCATOR)
    )
    return layer if srid == projection.WEB_MERCATOR else reproject(layer, srid, target)


def find_occupied_tiles(
    points: DataFrame, zooms: Sequence[int], geom: str = "geom"
) -> DataFrame:
    """Return the distinct ``z``, ``x`` and ``y`` of the tiles that contain a point of the layer."""
    point = geometry.first_vertex(geom)
    points_by_zoom = points.where(geometry.is_present(geom)).select(
        geom, explode(lit(list(zooms))).alias("z")
    )
    x = tiles.tile_column(point["x"], "z")
    y = tiles.tile_row(point["y"], "z")
    return points_by_zoom.select("z", x.alias("x"), y.alias("y")).distinct()


def filter_by_scale(
    layer: DataFrame, scales: Sequence[float], min_zoom: Column | int
) -> DataFrame:
    """Return each row once for every ``scale_denominator`` whose ``zoom`` is at least ``min_zoom``."""
    scaled = layer.withColumn("scale_denominator", explode(lit(list(scales))))
    return scaled.withColumn("zoom", tiles.scale_to_zoom("scale_denominator")).where(
        col("zoom") >= min_zoom
    )


def generalize_for_zoom(
    layer: DataFrame, zooms: Sequence[int], geom: str = "geom"
) -> DataFrame:
    """Return each polygon once for every ``zoom`` at which its area is at least one pixel, simplified to pixel size."""
    pixel_size = tiles.resolution("zoom")
    return (
        layer.withColumn("_side", sqrt(greatest(measures.area(geom), lit(0.0))))
        .withColumn("zoom", explode(lit(list(zooms))))
        .where(col("_side") >= pixel_size)
        .withColumn(geom, topology.simplify(geom, pixel_size))
        .drop("_side")
    )


def cut_tiles(layer: DataFrame, zooms: Sequence[int], geom: str = "geom") -> DataFrame:
    """Clip every valid geometry to each tile it intersects, edges included, and add the tile's ``z``, ``x`` and ``y``.

    Every fourth zoom is clipped from the pieces four levels above it, and intermediate zooms from those results.
    This avoids reading a large geometry, such as a coastline, once per tile. Pieces are rebalanced across the
    cluster as they fan out, except narrow ones, whose fan-out is low. Z values are dropped.
    """
    null_tile_columns = (lit(None).cast("int").alias(name) for name in "zxy")
    pieces = select_packed_rows(layer.where(topology.is_valid(geom)), geom).select(
        "*", *null_tile_columns
    )
    pending_zooms, levels, narrow, current_zoom = sorted(set(zooms)), [], [], 0
    is_wide = boxes.size("box") > _NARROW_TILES * tiles.tile_width(
        lit(pending_zooms[-1])
    )
    while pending_zooms[-1] > current_zoom + _ZOOM_STEP:
        current_zoom += _ZOOM_STEP
        ready_zooms, pending_zooms = [
            zoom for zoom in pending_zooms if zoom < current_zoom
        ], [zoom for zoom in pending_zooms if zoom >= current_zoom]
        if ready_zooms:
            pieces = materialize(pieces)
            levels.append(_cut_child_tiles(union_all([pieces, *narrow]), ready_zooms))
        pieces, narrow = _cut_child_tiles(pieces, [current_zoom]), [
            _cut_child_tiles(part, [current_zoom]) for part in narrow
        ]
        if current_zoom == 2 * _ZOOM_STEP:
            materialized = materialize(pieces)
            pieces, narrow = materialized.where(is_wide), [materialized.where(~is_wide)]
        if current_zoom > _ZOOM_STEP:
            pieces = pieces.hint("rebalance")
    levels.append(_cut_child_tiles(union_all([pieces, *narrow]), pending_zooms))
    return union_all(levels).select(
        "z", "x", "y", "row.*", topology.from_wkb("shape").alias(geom)
    )


def _cut_child_tiles(pieces: DataFrame, zooms: list[int]) -> DataFrame:
    """Clip each piece to the tiles at the given zooms, restricted to its parent tile if it has one."""
    z, box = col("finer"), col("box")
    fanout = F.pow(2.0, z - col("z")).cast("int")
    # A box that ends exactly on a tile edge also intersects the adjacent tile.
    margin = tiles.tile_width(z) * 1e-6

    def explode_child_indices(parent: str, first: Column, last: Column) -> Column:
        first = greatest(first, col(parent) * fanout)
        last = least(last, (col(parent) + 1) * fanout - 1)
        return explode(when(first <= last, sequence(first, last)))

    child_x = explode_child_indices(
        "x",
        tiles.tile_column(box["xmin"] - margin, z),
        tiles.tile_column(box["xmax"] + margin, z),
    )
    child_y = explode_child_indices(
        "y",
        tiles.tile_row(box["ymax"] + margin, z),
        tiles.tile_row(box["ymin"] - margin, z),
    )
    piece = when(boxes.contains("tile", box), struct(box, "shape")).otherwise(
        topology.clip_to_box("shape", "tile")
    )
    return (
        pieces.withColumn("finer", explode(lit(zooms)))
        .withColumn("x", child_x)
        .withColumn("y", child_y)
        .withColumn("tile", tiles.tile_box(z, "x", "y"))
        .select("row", z.alias("z"), "x", "y", inline(array(piece)))
        .where(col("shape").isNotNull())
    )
