"""Geometry operations with no Spark built-in equivalent: validity, exact predicates, overlay and buffers.

These run in the executor JVM using the JTS library bundled with Spark. Geometry arguments can be either
structs or 2D WKB (see ``to_wkb_2d``). Functions return null if an argument is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_max, floor, lit, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from arpent import jvm
from arpent.functions import geometry
from arpent.functions.boxes import BOX
from arpent.functions.columns import ColumnOrName, column
from arpent.functions.geometry import GEOMETRY, double_struct_type

# Segments per quarter circle in buffer arcs. With 12, a buffered point has 0.3% less area than a true circle.
DEFAULT_QUAD_SEGMENTS = 12

_VALIDITY_ERROR_SCHEMA = (
    StructType()
    .add("reason", StringType())
    .add("x", DoubleType())
    .add("y", DoubleType())
)
_PIECE_SCHEMA = StructType().add("box", BOX).add("shape", BinaryType())


def to_wkb_2d(geom: ColumnOrName) -> Column:
    """Serialize a geometry to 2D well-known binary (WKB), which has under half the shuffle size of the struct."""
    return jvm.call_java_udf("Shapes.ToWkb", BinaryType(), geom, lit(2))


def to_wkb(geom: ColumnOrName) -> Column:
    """Serialize a geometry to extended WKB, including its SRID and any Z coordinates."""
    has_z = array_max(geometry.vertices(geom)["z"]).isNotNull()
    return jvm.call_java_udf(
        "Shapes.ToWkb", BinaryType(), geom, when(has_z, 3).otherwise(2)
    )


def from_wkb(wkb: ColumnOrName) -> Column:
    """Parse standard or extended WKB; standard WKB gets SRID 0."""
    return jvm.call_java_udf("Shapes.FromWkb", GEOMETRY, wkb)


def try_from_wkb(wkb: ColumnOrName) -> Column:
    """Like ``from_wkb``, but return null for malformed input."""
    return jvm.call_java_udf("Shapes.TryFromWkb", GEOMETRY, wkb)


def to_wkt(geom: ColumnOrName) -> Column:
    """Serialize a geometry to well-known text (WKT)."""
    return jvm.call_java_udf("Shapes.ToWkt", StringType(), geom)


def from_wkt(wkt: ColumnOrName, srid: Column | int) -> Column:
    """Parse WKT into a geometry with the given SRID."""
    return jvm.call_java_udf("Shapes.FromWkt", GEOMETRY, wkt, lit(srid).cast("int"))


def is_valid(geom: ColumnOrName) -> Column:
    """Return whether a geometry is valid under the OGC Simple Features rules. Empty geometries are valid."""
    return jvm.call_java_udf("Repairs.IsValid", BooleanType(), geom)


def is_present_and_valid(geom: ColumnOrName) -> Column:
    """Return whether a geometry is non-null, non-empty and valid. Never returns null."""
    return geometry.is_present(geom) & is_valid(geom)


def fault(geom: ColumnOrName) -> Column:
    """Return the ``reason``, ``x`` and ``y`` of one validity error, or null if the geometry is valid."""
    return jvm.call_java_udf("Repairs.Fault", _VALIDITY_ERROR_SCHEMA, geom)


def rebuild_valid(geom: ColumnOrName) -> Column:
    """Make a geometry valid without losing linework.

    Polygons are rebuilt from all rings using the even-odd rule, and ring segments not on the resulting
    boundary become lines. Lines and points are preserved, and zero-length members collapse to points.
    """
    return jvm.call_java_udf("Repairs.Rebuild", GEOMETRY, geom)


def distance_within(
    a: ColumnOrName, b: ColumnOrName, max_distance: Column | float
) -> Column:
    """Return the minimum distance between two possibly invalid geometries, or null if above ``max_distance``."""
    return jvm.call_java_udf(
        "Relations.DistanceWithin", DoubleType(), a, b, _to_double(max_distance)
    )


def intersects(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return whether two possibly invalid geometries intersect. Never returns null."""
    return distance_within(a, b, 0).isNotNull()


def covers_point(geom: ColumnOrName, x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return whether a point is inside or on the boundary of a possibly invalid geometry."""
    return jvm.call_java_udf(
        "Relations.CoversPoint",
        BooleanType(),
        geom,
        _to_double(column(x)),
        _to_double(column(y)),
    )


def point_distance(geom: ColumnOrName, x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the distance from a point to a non-empty geometry, or 0 if the geometry covers it."""
    return jvm.call_java_udf(
        "Relations.PointDistance",
        DoubleType(),
        geom,
        _to_double(column(x)),
        _to_double(column(y)),
    )


def contains(zone: ColumnOrName, feature: ColumnOrName) -> Column:
    """Return whether a zone covers a feature and the feature is not entirely on the zone's boundary."""
    return jvm.call_java_udf("Relations.Contains", BooleanType(), zone, feature)


def overlaps_or_shares_edge(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return whether two valid polygons overlap or share a boundary segment, so their union is one polygon."""
    return jvm.call_java_udf("Relations.Fuses", BooleanType(), a, b)


def segment_intersections(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the intersection point of two segments (structs of x0, y0, x1, y1), or their overlap's endpoints."""
    return jvm.call_java_udf(
        "Overlays.Crossings", ArrayType(double_struct_type("x", "y")), a, b
    )


def intersection(geom: ColumnOrName, zone: ColumnOrName) -> Column:
    """Return the intersection of a valid geometry with valid polygons, including where they only touch."""
    return jvm.call_java_udf("Overlays.Intersection", GEOMETRY, geom, zone)


def clip_to_box(geom: ColumnOrName, bbox: ColumnOrName) -> Column:
    """Clip a valid geometry to a box; return the result's bounding ``box`` and WKB ``shape``, or null if empty."""
    return jvm.call_java_udf("Overlays.ClipToBox", _PIECE_SCHEMA, geom, bbox)


def difference(geom: ColumnOrName, zone: ColumnOrName) -> Column:
    """Subtract valid polygons from a valid geometry."""
    return jvm.call_java_udf("Overlays.Difference", GEOMETRY, geom, zone)


def union_all(geoms: ColumnOrName) -> Column:
    """Return the union of an array of valid geometries as WKB."""
    return jvm.call_java_udf("Overlays.UnionAll", BinaryType(), geoms)


def line_merge_all(geoms: ColumnOrName) -> Column:
    """Merge the lines in an array of geometries wherever exactly two endpoints meet, and return WKB."""
    return jvm.call_java_udf("Overlays.MergeAll", BinaryType(), geoms)


def convex_hull_all(geoms: ColumnOrName) -> Column:
    """Return the convex hull of an array of geometries as WKB."""
    return jvm.call_java_udf("Outlines.HullAll", BinaryType(), geoms)


def buffer(
    geom: ColumnOrName,
    distance: Column | float,
    quad_segments: int = DEFAULT_QUAD_SEGMENTS,
) -> Column:
    """Buffer a geometry using ``quad_segments`` segments per quarter circle; a negative distance shrinks it."""
    return jvm.call_java_udf(
        "Outlines.Buffer", GEOMETRY, geom, _to_double(distance), lit(quad_segments)
    )


def simplify(geom: ColumnOrName, tolerance: Column | float) -> Column:
    """Simplify each line and ring with Douglas-Peucker, preserving endpoints. The result may be invalid.

    Rings left with fewer than four vertices are dropped, and dropping a shell also drops its holes. A tolerance
    of 0 removes exactly the repeated vertices and those on the segment between their neighbours.
    """
    return jvm.call_java_udf("Outlines.Simplify", GEOMETRY, geom, _to_double(tolerance))


def simplify_preserve_topology(geom: ColumnOrName, tolerance: Column | float) -> Column:
    """Simplify a geometry while preserving its validity and all of its rings."""
    return jvm.call_java_udf(
        "Outlines.SimplifyValid", GEOMETRY, geom, _to_double(tolerance)
    )


def interior_point(geom: ColumnOrName) -> Column:
    """Return a POINT on a valid geometry, strictly inside a polygon if it has one; null if it is empty."""
    return jvm.call_java_udf("Outlines.InteriorPoint", GEOMETRY, geom)


def minimum_bounding_circle(geom: ColumnOrName) -> Column:
    """Return the ``x``, ``y`` and ``radius`` of the smallest circle enclosing all vertices."""
    return jvm.call_java_udf(
        "Outlines.SmallestCircle", double_struct_type("x", "y", "radius"), geom
    )


def minimum_rotated_rectangle(geom: ColumnOrName) -> Column:
    """Return the minimum-area rectangle enclosing all vertices, or a line or point if it is degenerate."""
    return jvm.call_java_udf("Outlines.SmallestRectangle", GEOMETRY, geom)


def subdivide_for_points(geom: ColumnOrName) -> Column:
    """Subdivide a geometry for point queries into an array of disjoint ``box``es, each with a small WKB ``shape``.

    Within its box, each piece covers exactly the same points as the original geometry.
    """
    return jvm.call_java_udf("Partitions.PointWindows", ArrayType(_PIECE_SCHEMA), geom)


def subdivide_zone(geom: ColumnOrName) -> Column:
    """Tile a zone for predicates and overlays, returning an array of ``box``, WKB ``shape``, ``above``, ``up_to``.

    A tile matches a feature if the intersection of the feature's and the zone's bounding boxes starts in
    the tile's box and its size is in the tile's range. A matching tile gives the same results as the full
    zone. If no tile matches, the feature and zone are disjoint. A simple or invalid zone yields one tile.
    """
    tile_schema = (
        StructType([*_PIECE_SCHEMA])
        .add("above", DoubleType())
        .add("up_to", DoubleType())
    )
    return jvm.call_java_udf("Zones.Tiles", ArrayType(tile_schema), geom)


def hilbert_key(bbox: ColumnOrName, cell_size: Column | float = 0.05) -> Column:
    """Return the Hilbert curve index of a box's centre, as a key that preserves spatial locality.

    The curve spans 2^31 cells per axis around the origin, which at 5 cm covers any projected position on Earth.
    """
    bbox = column(bbox)
    x, y = (
        floor((bbox[f"{axis}min"] + bbox[f"{axis}max"]) / 2 / cell_size + 2**30)
        for axis in "xy"
    )
    return jvm.call_java_udf("Partitions.HilbertIndex", LongType(), x, y)


def _to_double(value: Column | float) -> Column:
    return lit(value).cast("double")
