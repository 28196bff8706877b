"""Geometry metrics used in job reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from arpent.functions import geometry, measures, topology

# Lengths and areas below this threshold are floating-point noise from clipping and are reported as 0.
ZERO_TOLERANCE = 0.001

_GEOMETRY_METRICS = {
    "gtype": lambda geom: col(geom)["gtype"],
    "srid": lambda geom: col(geom)["srid"],
    "n_members": geometry.n_members,
    "n_polygons": geometry.n_polygons,
    "n_holes": geometry.n_holes,
    "n_vertices": geometry.n_vertices,
    "area": measures.area,
    "length": measures.length,
    "is_valid": topology.is_valid,
    "x": lambda geom: geometry.first_vertex(geom)["x"],
    "y": lambda geom: geometry.first_vertex(geom)["y"],
    "z": lambda geom: geometry.first_vertex(geom)["z"],
}


def describe_geometry(
    *metrics: str, of: str = "geom", prefix: str = ""
) -> list[Column]:
    """Return the requested metrics for a geometry column; ``x``, ``y`` and ``z`` come from its first vertex."""
    return [_GEOMETRY_METRICS[metric](of).alias(prefix + metric) for metric in metrics]
