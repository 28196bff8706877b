"""Planar measurements in the layer's CRS units. They are 0 for an empty geometry and ignore Z coordinates.

These could be written with higher-order array functions, but Spark interprets those per vertex and
disables whole-stage code generation for the operator, making them several times slower than calling JTS.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import flatten, when
from pyspark.sql.types import DoubleType

from arpent import jvm
from arpent.functions import geometry
from arpent.functions.columns import ColumnOrName, total


def area(geom: ColumnOrName) -> Column:
    """Return the total area of the polygon members, excluding holes."""
    return jvm.call_java_udf("Measures.Area", DoubleType(), geom)


def length(geom: ColumnOrName) -> Column:
    """Return the total length of the line members."""
    return jvm.call_java_udf("Measures.Length", DoubleType(), geom)


def perimeter(geom: ColumnOrName) -> Column:
    """Return the total length of all polygon rings."""
    rings = flatten(geometry.members_of(geom, geometry.POLYGON)["rings"])
    return total(rings, lambda ring: length(geometry.line(ring, 0)))


def centroid(geom: ColumnOrName) -> Column:
    """Return the centroid as a vertex, weighted by area, falling back to length and then the mean of the points."""
    return jvm.call_java_udf("Measures.Centroid", geometry.VERTEX, geom)


def ring_area(ring: Column) -> Column:
    """Return the area enclosed by a closed ring."""
    return area(geometry.polygon(ring, 0))


def member_size(part: Column) -> Column:
    """Return the area of a polygon member, the length of a line, or 0 for a point."""
    geom = geometry.from_member(part, 0)
    return when(part["dim"] == geometry.POLYGON, area(geom)).otherwise(length(geom))
