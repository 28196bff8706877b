"""Axis-aligned bounding boxes, as structs of ``xmin``, ``ymin``, ``xmax`` and ``ymax``. Bounds are inclusive."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    greatest,
    least,
    lit,
    struct,
)

from arpent.functions import geometry
from arpent.functions.columns import ColumnOrName, column

BOUND_FIELDS = ("xmin", "ymin", "xmax", "ymax")
BOX = geometry.double_struct_type(*BOUND_FIELDS)

# Pad margins slightly so that floating-point error never drops a pair at exactly the distance threshold.
_MARGIN_SAFETY_FACTOR = 1.000001


class Extent(NamedTuple):
    """A constant bounding box, such as a map viewport."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float


def box(
    xmin: Column | float,
    ymin: Column | float,
    xmax: Column | float,
    ymax: Column | float,
) -> Column:
    """Build a box struct from its bounds."""
    fields = zip(BOUND_FIELDS, (xmin, ymin, xmax, ymax))
    return struct(*(lit(value).cast("double").alias(name) for name, value in fields))


def bounds(geom: ColumnOrName) -> Column:
    """Return a geometry's bounding box; its fields are null for a null or empty geometry."""
    vertices = geometry.vertices(geom)
    x, y = vertices["x"], vertices["y"]
    return box(array_min(x), array_min(y), array_max(x), array_max(y))


def from_segment(
    x0: ColumnOrName, y0: ColumnOrName, x1: ColumnOrName, y1: ColumnOrName
) -> Column:
    """Return the bounding box of the segment between two points."""
    return box(least(x0, x1), least(y0, y1), greatest(x0, x1), greatest(y0, y1))


def union_agg(bbox: ColumnOrName) -> Column:
    """Aggregate function: return the bounding box of all boxes in a group."""
    bbox = column(bbox)
    return box(
        F.min(bbox["xmin"]),
        F.min(bbox["ymin"]),
        F.max(bbox["xmax"]),
        F.max(bbox["ymax"]),
    )


def expand(bbox: ColumnOrName, margin: Column | float) -> Column:
    """Expand a box by ``margin`` on every side, padded to allow for floating-point error."""
    bbox = column(bbox)
    margin = margin * _MARGIN_SAFETY_FACTOR
    return box(
        bbox["xmin"] - margin,
        bbox["ymin"] - margin,
        bbox["xmax"] + margin,
        bbox["ymax"] + margin,
    )


def intersects(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return whether two boxes intersect."""
    a, b = column(a), column(b)
    return (
        (a["xmin"] <= b["xmax"])
        & (a["xmax"] >= b["xmin"])
        & (a["ymin"] <= b["ymax"])
        & (a["ymax"] >= b["ymin"])
    )


def contains(outer: ColumnOrName, inner: ColumnOrName) -> Column:
    """Return whether ``outer`` fully contains ``inner``."""
    a, b = column(outer), column(inner)
    return (
        (a["xmin"] <= b["xmin"])
        & (a["xmax"] >= b["xmax"])
        & (a["ymin"] <= b["ymin"])
        & (a["ymax"] >= b["ymax"])
    )


def intersection(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the intersection of two overlapping boxes."""
    a, b = column(a), column(b)
    return box(
        *(
            (greatest if field.endswith("min") else least)(a[field], b[field])
            for field in BOUND_FIELDS
        )
    )


def size(bbox: ColumnOrName) -> Column:
    """Return the length of a box's longer side."""
    bbox = column(bbox)
    return greatest(bbox["xmax"] - bbox["xmin"], bbox["ymax"] - bbox["ymin"])


def may_be_within_distance(
    a: ColumnOrName, b: ColumnOrName, distance: Column | float
) -> Column:
    """Return whether two boxes are within ``distance`` of each other, allowing for floating-point error."""
    a = column(a)
    b = column(b)
    max_distance = distance * _MARGIN_SAFETY_FACTOR
    dx = greatest(a["xmin"] - b["xmax"], b["xmin"] - a["xmax"], lit(0.0))
    dy = greatest(a["ymin"] - b["ymax"], b["ymin"] - a["ymax"], lit(0.0))
    return dx * dx + dy * dy <= max_distance * max_distance


def to_polygon(bbox: ColumnOrName, srid: Column | int) -> Column:
    """Convert a box to a POLYGON."""
    xmin, ymin, xmax, ymax = (column(bbox)[field] for field in BOUND_FIELDS)
    corners = [
        geometry.vertex(x, y)
        for x, y in ((xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax))
    ]
    return geometry.polygon(array(*corners, corners[0]), srid)
