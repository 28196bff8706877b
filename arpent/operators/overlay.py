"""Overlay operators for two layers. Only valid geometries are processed; repair a layer first to include all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    when,
)

from arpent.functions import boxes, geometry, measures, topology
from arpent.functions.columns import evaluate_once
from arpent.functions.geometry import POLYGON
from arpent.operators.quality import repair_to_polygons
from arpent.operators.spatial_joins import (
    attributes_struct,
    inspect_layers,
    select_packed_shapes,
)
from arpent.plans import grid
from arpent.plans.reduction import reduce_shapes
from arpent.plans.zones import TILE_COLUMNS, tile_zones, zone_join

# Covered area is computed in square windows with this many typical grid cells per side.
CELLS_PER_SHEET = 32

_SHEETS_ACROSS_COVER = 16


def clip(features: DataFrame, zones: DataFrame, geom: str = "geom") -> DataFrame:
    """Return one row per intersecting feature and zone, with the columns of both and their intersection.

    Segments on a zone's boundary are included, segments that a line retraces count once, and a point contact
    yields a point. Apart from the geometry, the column names of the layers must differ.
    """
    inspect_layers(features, zones, geom=geom)
    sides = grid.profile_sides(
        select_packed_shapes(
            features, geom, attributes_struct(features, geom), _is_valid(geom)
        ),
        tile_zones(
            _select_polygons(
                zones, geom, attributes_struct(zones, geom), _is_valid(geom)
            ),
            "shape",
            "row",
            "is_valid",
        ),
    )
    pairs = zone_join(*(side.where(col("is_valid")) for side in sides))
    clipped = pairs.select(
        "l.row.*",
        "r.row.*",
        evaluate_once(topology.intersection("l.shape", "r.shape")).alias(geom),
    )
    return clipped.where(geometry.is_present(geom))


def erase(
    layer: DataFrame, masks: DataFrame, row_id: str, geom: str = "geom"
) -> DataFrame:
    """Subtract the masks from each feature's polygons, and add the number of intersecting masks as ``n_masks``.

    A feature with no intersecting mask keeps its geometry, and a fully covered one is kept with an empty
    geometry. Null and invalid geometries are unchanged, with a null ``n_masks``.
    """
    pairs, _ = _pair_with_cover(layer, masks, row_id, geom)
    unions = reduce_shapes(
        pairs.select("_id", "shape", "copies"), ["_id"], _union_agg(), _count_copies()
    )
    unions = unions.toDF("_id", "_mask", "n_masks")
    masked = layer.join(unions, col(row_id) == col("_id"), "left").withColumn(
        "_valid", topology.is_valid(geom)
    )
    remainder = topology.difference(_extract_polygons(geom), "_mask")
    output_columns = {
        geom: when(col("_valid") & col("_mask").isNotNull(), remainder).otherwise(
            col(geom)
        ),
        "n_masks": when(col("_valid"), coalesce("n_masks", lit(0))),
    }
    return masked.withColumns(output_columns).drop("_id", "_mask", "_valid")


def covered_area(
    layer: DataFrame, cover: DataFrame, row_id: str, geom: str = "geom"
) -> DataFrame:
    """Return each feature's id, the ``area`` of its repaired polygons, and their ``covered_area``.

    Area under overlapping cover geometries counts once. It is summed over grid windows, so the buildings in
    a feature as large as a county are never unioned into a single geometry.
    """
    pairs, cover_side = _pair_with_cover(layer, cover, row_id, geom)
    # If there are very large cover geometries, use larger windows for large features to avoid excessive splitting.
    scaled_size = (
        least("ground_size", lit(cover_side.largest_cell())) / _SHEETS_ACROSS_COVER
    )
    windows = grid.explode_to_windows(
        pairs, greatest(lit(cover_side.typical_cell() * CELLS_PER_SHEET), scaled_size)
    )
    clipped = topology.clip_to_box("shape", "window")["shape"]
    window_shape = (
        when(boxes.contains("window", "box"), col("shape"))
        .otherwise(clipped)
        .alias("shape")
    )
    unions = reduce_shapes(
        windows.select("_id", "window", window_shape), ["_id", "window"], _union_agg()
    )
    features = repair_to_polygons(layer.select(col(row_id).alias("_id"), geom), geom)
    features = features.select(
        "_id",
        topology.to_wkb_2d(_extract_polygons(geom)).alias("ground"),
        measures.area(geom).alias("area"),
    )
    intersection_area = measures.area(topology.intersection("shape", "ground")).alias(
        "shared"
    )
    total_covered = least(coalesce(F.sum("shared"), lit(0.0)), F.max("area")).alias(
        "covered_area"
    )
    window_areas = features.join(unions, "_id", "left").select(
        col("_id").alias(row_id), "area", intersection_area
    )
    return window_areas.groupBy(row_id).agg(F.max("area").alias("area"), total_covered)


def _pair_with_cover(
    layer: DataFrame, cover: DataFrame, row_id: str, geom: str
) -> tuple[DataFrame, grid.JoinSide]:
    """Pair each feature's id with the tile of every distinct valid cover geometry that intersects its polygons.

    ``box`` is the intersection of the two bounding boxes, and ``ground_size`` is the size of the feature's box.
    """
    inspect_layers(layer, cover, geom=geom)
    cover_polygons = _select_polygons(
        cover, geom, lit(1).alias("copies"), _is_valid(geom)
    )
    feature_side, cover_side = grid.profile_sides(
        select_packed_shapes(
            _select_polygons(layer, geom, col(row_id).alias("_id")), "shape", "_id"
        ),
        tile_zones(cover_polygons, "shape", "copies", "is_valid"),
    )
    cover_side = cover_side.where(col("is_valid")).merge_copies(
        _count_copies(), by=TILE_COLUMNS
    )
    pairs = zone_join(
        feature_side, cover_side, exact=topology.intersects("l.shape", "r.shape")
    )
    overlap_box = boxes.intersection("l.box", "r.extent").alias("box")
    feature_size = boxes.size("l.box").alias("ground_size")
    return (
        pairs.select("_id", "r.shape", "copies", overlap_box, feature_size),
        cover_side,
    )


def _union_agg() -> Column:
    return topology.union_all(collect_list("shape")).alias("shape")


def _count_copies() -> Column:
    return F.sum("copies").alias("copies")


def _extract_polygons(geom: str) -> Column:
    """Return the polygonal part of a geometry, dropping any lines and points in a collection."""
    is_polygonal = col(geom)["gtype"].endswith("POLYGON")
    return when(is_polygonal, col(geom)).otherwise(
        geometry.keep_dimension(geom, POLYGON)
    )


def _select_polygons(layer: DataFrame, geom: str, *columns: Column) -> DataFrame:
    return layer.select(*columns, evaluate_once(_extract_polygons(geom)).alias("shape"))


def _is_valid(geom: str) -> Column:
    """Return the ``is_valid`` column. Unlike a filter, it is not evaluated while a join side is being profiled."""
    return topology.is_valid(geom).alias("is_valid")
