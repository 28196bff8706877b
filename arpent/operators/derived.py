"""Per-feature derived geometries and measurements. None of these transformations shuffles."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    atan2,
    ceil,
    col,
    cos,
    degrees,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log2,
    radians,
    raise_error,
    sequence,
    signum,
    sin,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from arpent.functions import boxes, geometry, measures, projection, topology
from arpent.functions.columns import bind
from arpent.functions.geometry import LINE, POINT

ARC_STEPS_PER_TURN = 128
INITIAL_INSET = 4.0

# Segments per quarter circle used to approximate an inset around a concave corner.
_INSET_CHORDS = 4


class Smoothing(NamedTuple):
    """Buffer distances to apply in order, after an optional simplification."""

    steps: tuple[float, ...]
    simplify: float | None = None


LIGHT_SMOOTHING = Smoothing(steps=(30, -2, 20))
STRONG_SMOOTHING = Smoothing(steps=(10, -10, 40), simplify=10)


def add_centroids(
    layer: DataFrame, target: str = "centroid", geom: str = "geom"
) -> DataFrame:
    """Add each valid geometry's centroid as a POINT, or null otherwise. It may lie outside the geometry."""
    centroid_df = layer.withColumn(
        "_centre", when(topology.is_valid(geom), measures.centroid(geom))
    )
    return centroid_df.withColumn(
        target, geometry.point("_centre.x", "_centre.y", col(geom)["srid"])
    ).drop("_centre")


def add_interior_points(
    layer: DataFrame, target: str = "interior_point", geom: str = "geom"
) -> DataFrame:
    """Add a POINT guaranteed to lie inside each valid geometry, or null otherwise."""
    return layer.withColumn(
        target, when(topology.is_valid(geom), topology.interior_point(geom))
    )


def add_bounds(
    layer: DataFrame,
    srid: int | None = None,
    target: str = "bounds",
    geom: str = "geom",
) -> DataFrame:
    """Add each geometry's bounding box as ``[xmin, ymin, xmax, ymax]``, after reprojecting to ``srid`` if given."""
    projected = col(geom) if srid is None else projection.transform(geom, srid)
    bbox = boxes.bounds(target)
    return layer.withColumn(target, projected).withColumn(
        target, array(*(bbox[field] for field in boxes.BOUND_FIELDS))
    )


def network_nodes(lines: DataFrame, geom: str = "geom") -> DataFrame:
    """Add ``start_point`` and ``end_point`` (null unless a single line), ``length`` and ``n_vertices``."""
    single_member = when(geometry.n_members(geom) == 1, col(geom)["members"][0])

    def get_endpoint(position: int) -> Column:
        endpoint = geometry.member(
            POINT, array(F.slice(single_member["rings"][0], position, 1))
        )
        return when(
            single_member["dim"] == LINE,
            geometry.from_member(endpoint, col(geom)["srid"]),
        )

    endpoints = {"start_point": get_endpoint(1), "end_point": get_endpoint(-1)}
    return lines.withColumns(
        endpoints
        | {"length": measures.length(geom), "n_vertices": geometry.n_vertices(geom)}
    )


def with_mercator_scale_factor(
    layer: DataFrame, target: str, geom: str = "geom"
) -> DataFrame:
    """Add the map units per ground metre at each centroid. A known SRID other than Web Mercator fails the query."""
    y = measures.centroid(geom)["y"]
    is_unsupported = ~col(geom)["srid"].isin(
        projection.WEB_MERCATOR, projection.UNKNOWN_SRID
    )
    srid_error = raise_error(
        f"Ground distances need shapes in SRID {projection.WEB_MERCATOR}"
    )
    return layer.withColumn(
        target,
        when(is_unsupported, srid_error).otherwise(projection.mercator_scale_factor(y)),
    )


def add_ground_lengths(lines: DataFrame, geom: str = "geom") -> DataFrame:
    """Add the ``map_length`` of Web Mercator lines, and their ``ground_length`` at the centroid's latitude."""
    measured_df = with_mercator_scale_factor(lines, "_stretch", geom).withColumn(
        "map_length", measures.length(geom)
    )
    return measured_df.withColumn(
        "ground_length", col("map_length") / col("_stretch")
    ).drop("_stretch")


def ground_buffers(layer: DataFrame, metres: float, geom: str = "geom") -> DataFrame:
    """Buffer valid Web Mercator geometries by a ground distance, and add it in map units as ``radius``."""
    radius_df = with_mercator_scale_factor(layer, "radius", geom).withColumn(
        "radius", col("radius") * metres
    )
    return radius_df.withColumn(geom, topology.buffer(geom, col("radius")))


def smooth_polygons(
    layer: DataFrame, smoothing: Smoothing = LIGHT_SMOOTHING, geom: str = "geom"
) -> DataFrame:
    """Smooth valid polygons with successive positive and negative buffers. Both presets enlarge them."""
    smoothed = (
        col(geom)
        if smoothing.simplify is None
        else topology.simplify_preserve_topology(geom, smoothing.simplify)
    )
    for distance in smoothing.steps:
        smoothed = topology.buffer(smoothed, distance)
    return layer.withColumn(geom, smoothed)


def oriented_footprints(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Replace each geometry with its minimum rotated rectangle, or null if it has only one distinct vertex.

    Adds the rectangle's ``long_side``, ``short_side``, ``centre_x``, ``centre_y``, and the ``angle`` of
    its long side from the x axis, in degrees in the range [0, 180).
    """
    vertices = geometry.vertices(geom)
    gtype = col(geom)["gtype"]
    corners = col("_ring")
    degenerate_ring = array(*(vertices[index] for index in (0, 1, 1, 0, 0)))
    ring = when(gtype == "POLYGON", vertices).when(
        gtype == "LINESTRING", degenerate_ring
    )

    def measure_side(start: int) -> Column:
        dx, dy = (corners[start + 1][axis] - corners[start][axis] for axis in "xy")
        return struct(
            hypot(dx, dy).alias("length"),
            ((degrees(atan2(dy, dx)) + 180) % 180).alias("angle"),
        )

    sides = measure_side(0), measure_side(1)
    output_cols = {
        geom: when(corners.isNotNull(), geometry.polygon(corners, col(geom)["srid"])),
        "long_side": greatest(*sides)["length"],
        "short_side": least(*sides)["length"],
        "centre_x": (corners[0]["x"] + corners[2]["x"]) / 2,
        "centre_y": (corners[0]["y"] + corners[2]["y"]) / 2,
        "angle": greatest(*sides)["angle"],
    }
    rectangles_df = layer.withColumn(
        geom, topology.minimum_rotated_rectangle(geom)
    ).withColumn("_ring", ring)
    return rectangles_df.withColumns(output_cols).drop("_ring")


def shrink_layer(
    layer: DataFrame, ratio: float, geom: str = "geom", *, simplify: bool = False
) -> DataFrame:
    """Inset valid polygons by the largest of 4, 8, 16, ... that retains more than ``ratio`` of their area.

    Adds that distance as ``inset``, which is 0 where the original is kept. With ``simplify``, the result
    is simplified using the inset as tolerance (2 for an original) and stays valid. A geometry with no
    area, or a ratio of 1 or more, yields null.
    """
    if ratio < 0:
        raise ValueError(
            "The ratio must not be negative, since no inset could ever fall below it."
        )
    original, area = col(geom), col("_area")

    def make_state(inset: Column, result: Column, should_continue: bool) -> Column:
        return struct(
            inset.alias("inset"),
            result.alias("shape"),
            lit(should_continue).alias("goes_on"),
        )

    def try_next_inset(acc: Column, exponent: Column) -> Column:
        inset = INITIAL_INSET * F.pow(2.0, exponent)
        final_state = make_state(acc["inset"], acc["shape"], False)

        def check_area(result: Column) -> Column:
            return when(
                measures.area(result) > area * ratio, make_state(inset, result, True)
            ).otherwise(final_state)

        return when(
            acc["goes_on"],
            bind(topology.buffer(original, -inset, _INSET_CHORDS), check_area),
        ).otherwise(acc)

    def get_max_exponent(inset: Column) -> Column:
        return greatest(floor(log2(inset / INITIAL_INSET)), lit(0))

    # An inset d removes at most d * perimeter, plus a disc per hole. Solving that bound for d gives a safe
    # inset, so smaller ones can be skipped. For the upper limit, an inscribed disc cannot exceed the polygon's area.
    max_loss = area * (1 - ratio)
    perimeter = col("_perimeter")
    safe_inset = (
        2
        * max_loss
        / (
            perimeter
            + sqrt(
                perimeter * perimeter + 4 * math.pi * geometry.n_holes(geom) * max_loss
            )
        )
    )
    exponents = sequence(
        get_max_exponent(safe_inset * 0.99), get_max_exponent(sqrt(area / math.pi)) + 1
    )
    best_state = aggregate(
        exponents,
        make_state(lit(0.0), original.cast(geometry.GEOMETRY), True),
        try_next_inset,
    )

    best_geom = col("_best.shape")
    inset = col("_best.inset")
    result = (
        topology.simplify_preserve_topology(
            best_geom, greatest(inset, lit(INITIAL_INSET / 2))
        )
        if simplify
        else best_geom
    )
    measure_cols = {
        "_area": measures.area(geom),
        "_perimeter": measures.perimeter(geom),
    }
    return (
        layer.withColumns(measure_cols)
        .withColumn("_best", when((area > 0) & (max_loss > 0), best_state))
        .withColumns({geom: result, "inset": inset})
        .drop("_best", *measure_cols)
    )


def build_arcs(
    table: DataFrame,
    start_col: str,
    mid_col: str,
    end_col: str,
    target: str = "geom",
    srid: int | None = None,
) -> DataFrame:
    """Approximate the circular arc through three POINT columns as a line, with a vertex every 1/128 of a turn.

    Adds ``radius`` and the ``sweep`` angle in degrees, positive counter-clockwise. Both are null for
    collinear points, which are connected by straight segments. The SRID defaults to that of the start point.
    """
    first, middle, last = (col("_points")[position] for position in range(3))
    # Work relative to the start point to preserve precision with large coordinates.
    mx, my, ex, ey = (
        point[axis] - first[axis] for point in (middle, last) for axis in "xy"
    )
    cross_product = mx * ey - my * ex
    mid_dist_sq = mx * mx + my * my
    end_dist_sq = ex * ex + ey * ey
    centre_cols = {
        "_cx": try_divide(ey * mid_dist_sq - my * end_dist_sq, 2 * cross_product),
        "_cy": try_divide(mx * end_dist_sq - ex * mid_dist_sq, 2 * cross_product),
    }
    # The sweep is twice the deflection angle between the two chords at the middle point.
    deflection = atan2(cross_product, mx * (ex - mx) + my * (ey - my))
    cx = col("_cx")
    cy = col("_cy")
    sweep = col("sweep")
    step_degrees = 360 / ARC_STEPS_PER_TURN

    def compute_arc_vertex(index: Column) -> Column:
        angle = radians(index * signum(sweep) * step_degrees)
        sine, versine = sin(angle), 1 - cos(angle)
        return geometry.vertex(
            first["x"] + (cx * versine + cy * sine),
            first["y"] + (cy * versine - cx * sine),
        )

    n_steps = greatest(ceil(F.abs(sweep) / step_degrees - 1e-9), lit(1))
    arc_vertices = array_append(
        transform(sequence(lit(0), n_steps - 1), compute_arc_vertex), last
    )
    path = when(sweep.isNotNull(), arc_vertices).otherwise(col("_points"))
    arc = when(
        cross_product.isNotNull(),
        geometry.line(path, col(start_col)["srid"] if srid is None else srid),
    )
    return (
        table.withColumn(
            "_points", array(*map(geometry.first_vertex, (start_col, mid_col, end_col)))
        )
        .withColumns(
            centre_cols | {"sweep": when(cross_product != 0, degrees(2 * deflection))}
        )
        .withColumns({"radius": hypot(cx, cy), target: arc})
        .drop("_points", *centre_cols)
    )
