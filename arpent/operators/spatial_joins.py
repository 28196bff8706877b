"""Spatial joins: a grid join on bounding boxes (see ``plans.grid``), followed by an exact predicate.

Geometries are matched by what they cover, valid or not, with no distance tolerance. Null and empty
geometries match nothing. Layers in different coordinate systems are rejected, with SRID 0 treated as
Lambert-93. A layer of single points is detected and processed as two coordinates per row.

A joined row has all non-geometry columns of both layers, so those names must differ. To keep a
geometry in the output, copy it to another column first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, inline, lit, struct, when

from arpent.errors import ConstraintViolation
from arpent.functions import boxes, geometry, projection, topology
from arpent.functions.columns import evaluate_once
from arpent.operators.comparisons import union_all
from arpent.operators.derived import with_mercator_scale_factor
from arpent.plans import grid
from arpent.plans.lookups import lookup_join, salted_lookup_join
from arpent.plans.stages import materialize
from arpent.plans.zones import tile_zones, zone_join


def inspect_layers(
    *layers: DataFrame, geom: str = "geom", unlabelled: int = projection.LAMBERT_93
) -> list[bool]:
    """Tell for each layer whether it holds only single points, and refuse a mix of coordinate systems.

    SRID 0 is read as ``unlabelled``. Only the labels are scanned, no coordinates.
    """
    srid = projection.get_srid(geom, unlabelled).alias("srid")
    is_point = (col(geom)["gtype"] == "POINT").alias("is_point")
    metadata = union_all(
        [
            layer.select(lit(i).alias("layer"), srid, is_point)
            for i, layer in enumerate(layers)
        ]
    )
    layer_stats = (
        metadata.groupBy("layer")
        .agg(bool_and("is_point"), F.min("srid"), F.max("srid"))
        .collect()
    )
    srids = sorted(
        {
            srid
            for _, _, *srid_bounds in layer_stats
            for srid in srid_bounds
            if srid is not None
        }
    )
    if len(srids) > 1:
        raise ConstraintViolation(
            f"The layers mix the coordinate systems {srids}; reproject them first"
        )
    non_point_layers = {
        index for index, only_points, _, _ in layer_stats if only_points is False
    }
    return [index not in non_point_layers for index in range(len(layers))]


def attributes_struct(layer: DataFrame, geom: str) -> Column:
    """Pack all non-geometry columns into a ``row`` struct to avoid name collisions with join columns."""
    return struct(*(col(f"`{name}`") for name in layer.columns if name != geom)).alias(
        "row"
    )


def select_packed_shapes(
    layer: DataFrame, geom: str, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` plus the WKB ``shape`` and its bounding ``box``, skipping null and empty geometries."""
    shape = topology.to_wkb_2d(geom).alias("shape")
    box = boxes.bounds(geom).alias("box")
    return layer.where(geometry.is_present(geom)).select(*columns, shape, box)


def select_packed_rows(layer: DataFrame, geom: str) -> DataFrame:
    """Apply ``select_packed_shapes``, keeping all non-geometry columns in a ``row`` struct."""
    return select_packed_shapes(layer, geom, attributes_struct(layer, geom))


def positions(layer: DataFrame, geom: str, *columns: Column | str) -> DataFrame:
    """Select columns of a point layer, with ``x`` and ``y``, which are null for a null or empty point."""
    point = geometry.first_vertex(geom)
    return layer.select(*columns, point["x"].alias("x"), point["y"].alias("y"))


def spatial_join(
    left: DataFrame, right: DataFrame, how: str = "inner", geom: str = "geom"
) -> DataFrame:
    """Join rows whose geometries intersect. With ``how="left"``, unmatched left rows are also kept."""
    if how not in ("inner", "left"):
        raise ValueError(
            "how must be 'inner' or 'left'; see also spatial_semi_join and spatial_anti_join."
        )
    left_is_points, right_is_points = inspect_layers(left, right, geom=geom)
    if right_is_points and not left_is_points:
        pairs = _find_intersecting_pairs(right, left, True, geom).select(
            "r.row.*", "l.row.*"
        )
    else:
        pairs = _find_intersecting_pairs(left, right, left_is_points, geom).select(
            "l.row.*", "r.row.*"
        )
    if how == "inner":
        return pairs
    return pairs.unionByName(
        spatial_anti_join(left, right, geom=geom).drop(geom), allowMissingColumns=True
    )


def spatial_anti_join(
    left: DataFrame, right: DataFrame, distance: float = 0.0, geom: str = "geom"
) -> DataFrame:
    """Return the full left rows with no right geometry within ``distance``; 0 tests for intersection."""
    left_is_points, _ = inspect_layers(left, right, geom=geom)
    if not left_is_points:
        return _filter_by_spatial_match(left, right, distance, "left_anti", geom)
    if distance:
        right_side = (
            grid.profile_side(select_packed_shapes(right, geom))
            .merge_copies()
            .widened(distance)
        )
        is_near = topology.point_distance("r.shape", "l.x", "l.y") <= distance
    else:
        right_side = grid.profile_side(
            _subdivide_for_point_join(right, geom)
        ).merge_copies()
        is_near = _covers_point()
    points = positions(left, geom, struct("*").alias("row"))
    return grid.point_anti_join(points, right_side, is_near).select("row.*")


def spatial_semi_join(
    left: DataFrame, right: DataFrame, distance: float = 0.0, geom: str = "geom"
) -> DataFrame:
    """Return the full left rows with a right geometry within ``distance``, once each."""
    inspect_layers(left, right, geom=geom)
    return _filter_by_spatial_match(left, right, distance, "left_semi", geom)


def containment_join(
    features: DataFrame, zones: DataFrame, geom: str = "geom"
) -> DataFrame:
    """Join each feature to every zone that fully contains it. Lying only on the boundary is not a match."""
    inspect_layers(features, zones, geom=geom)
    sides = grid.profile_sides(
        select_packed_rows(features, geom),
        tile_zones(zones, geom, attributes_struct(zones, geom)),
    )
    contained = zone_join(
        *sides,
        boxes.contains("r.extent", "l.box"),
        exact=topology.contains("r.shape", "l.shape"),
    )
    return contained.select("l.row.*", "r.row.*")


def ground_distance_join(
    left: DataFrame, right: DataFrame, metres: float, geom: str = "geom"
) -> DataFrame:
    """Join Web Mercator geometries within a ground distance of ``metres``, and add ``ground_metres``.

    Map units are converted to metres at the latitude of the left centroid, so the join is not symmetric.
    SRID 0 is treated as Web Mercator.
    """
    inspect_layers(left, right, geom=geom, unlabelled=projection.WEB_MERCATOR)
    left_with_scale = with_mercator_scale_factor(
        left.select(attributes_struct(left, geom), geom), "stretch", geom
    )
    radius = col("stretch") * metres
    expanded_left = select_packed_shapes(
        left_with_scale, geom, "row", "stretch"
    ).withColumn("box", boxes.expand("box", radius))
    distance = evaluate_once(
        topology.distance_within("l.shape", "r.shape", radius) / col("stretch")
    ).alias("ground_metres")
    pairs = grid.box_join(
        *grid.profile_sides(expanded_left, select_packed_rows(right, geom))
    ).select("l.row.*", "r.row.*", distance)
    return pairs.where(col("ground_metres").isNotNull())


def transfer_attribute(
    target: DataFrame,
    source: DataFrame,
    columns: Sequence[str],
    target_id: str,
    source_id: str,
    geom: str = "geom",
) -> DataFrame:
    """Overwrite ``columns`` with the values, nulls included, of the intersecting source feature with the lowest id.

    That id is added as ``source_<source_id>``. Unmatched target features keep their own values.
    """
    source_is_points, _ = inspect_layers(source, target, geom=geom)
    source_key = f"source_{source_id}"
    target_key = col(target_id).alias("_id")
    min_source_id = F.min(source_key).alias(source_key)
    source_geoms = source.select(col(source_id).alias(source_key), geom)
    # Deduplicate sources by geometry before the join, since only the lowest id can be selected.
    if source_is_points:
        unique_points = (
            positions(source_geoms, geom, source_key)
            .groupBy("x", "y")
            .agg(min_source_id)
        )
        windows = grid.profile_side(_subdivide_for_point_join(target, geom, target_key))
        pairs = grid.point_join(unique_points, windows, _covers_point())
    else:
        source_side, target_side = grid.profile_sides(
            select_packed_shapes(source_geoms, geom, source_key),
            select_packed_shapes(target, geom, target_key),
        )
        pairs = grid.box_join(
            source_side.merge_copies(min_source_id), target_side, exact=_intersects()
        )
    source_values = source.select(
        col(source_id).alias(source_key), struct(*columns).alias("_new")
    )
    updates = lookup_join(
        pairs.groupBy("_id").agg(min_source_id), source_values, [source_key]
    ).withColumnRenamed("_id", target_id)
    values = {
        name: when(col(source_key).isNotNull(), col("_new")[name]).otherwise(col(name))
        for name in columns
    }
    return (
        target.join(updates, target_id, "left")
        .withColumns(values)
        .select(*target.columns, source_key)
    )


def build_zone_index(
    zones: DataFrame, geom: str, *columns: Column | str
) -> grid.JoinSide:
    """Build a zone index to reuse across ``join_points_to_zones`` calls, for example in a streaming job."""
    return grid.profile_side(
        materialize(_subdivide_for_point_join(zones, geom, *columns))
    )


def join_points_to_zones(points: DataFrame, index: grid.JoinSide) -> DataFrame:
    """Join rows with ``x`` and ``y`` (as ``l``) to the indexed zones that cover them (as ``r``), boundary included."""
    return grid.point_join(points, index, _covers_point())


def _find_intersecting_pairs(
    left: DataFrame, right: DataFrame, left_is_points: bool, geom: str
) -> DataFrame:
    if not left_is_points:
        return grid.box_join(
            *grid.profile_sides(
                select_packed_rows(left, geom), select_packed_rows(right, geom)
            ),
            exact=_intersects(),
        )
    windows = grid.profile_side(
        _subdivide_for_point_join(right, geom, attributes_struct(right, geom))
    )
    return join_points_to_zones(
        positions(left, geom, attributes_struct(left, geom)), windows
    )


def _filter_by_spatial_match(
    left: DataFrame, right: DataFrame, distance: float, how: str, geom: str
) -> DataFrame:
    """Semi or anti join by distance, deduplicating the geometries on both sides to avoid join fan-out."""
    is_near = topology.distance_within("l.shape", "r.shape", distance).isNotNull()
    left_side, right_side = grid.profile_sides(
        select_packed_shapes(left, geom), select_packed_shapes(right, geom)
    )
    pairs = grid.box_join(
        left_side.merge_copies(),
        right_side.merge_copies().widened(distance),
        exact=is_near,
    )
    matched = pairs.select(col("l.shape").alias("_shape")).distinct()
    return salted_lookup_join(
        left.withColumn("_shape", topology.to_wkb_2d(geom)), matched, ["_shape"], how
    ).drop("_shape")


def _subdivide_for_point_join(
    layer: DataFrame, geom: str, *columns: Column | str
) -> DataFrame:
    """Subdivide complex geometries into small windows, so that a point test costs the same for any geometry."""
    return layer.select(*columns, inline(topology.subdivide_for_points(geom)))


def _covers_point() -> Column:
    return topology.covers_point("r.shape", "l.x", "l.y")


def _intersects() -> Column:
    return topology.intersects("l.shape", "r.shape")
