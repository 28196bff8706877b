"""Schema, constructors and accessors for the geometry column.

A geometry is a plain nested struct, so it can be stored in Parquet and used with built-in functions::

    struct<gtype: string, srid: int,
           members: array<struct<dim: int, rings: array<array<struct<x, y, z: double>>>>>>

A member's ``dim`` is 0 for a point, 1 for a line and 2 for a polygon. A polygon's rings are closed, with
the shell first and then the holes. A geometry is null, *empty* (no members) or *present*. Invalid geometries
can be stored so that they can be audited and repaired. Functions return null for a null geometry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    array_size,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    reverse,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from arpent.functions.columns import ColumnOrName, column

POINT, LINE, POLYGON = 0, 1, 2
SINGLE_TYPES = ("POINT", "LINESTRING", "POLYGON")
COLLECTION = "GEOMETRYCOLLECTION"


def double_struct_type(*names: str) -> StructType:
    """Return a struct type with a double field for each name."""
    return StructType([StructField(name, DoubleType()) for name in names])


VERTEX = double_struct_type("x", "y", "z")
MEMBER = (
    StructType().add("dim", IntegerType()).add("rings", ArrayType(ArrayType(VERTEX)))
)
GEOMETRY = (
    StructType()
    .add("gtype", StringType())
    .add("srid", IntegerType())
    .add("members", ArrayType(MEMBER))
)


def vertex(x: Column, y: Column, z: Column | None = None) -> Column:
    """Build a vertex; ``z`` defaults to null."""
    return struct(
        *(
            lit(value).cast("double").alias(name)
            for name, value in zip("xyz", (x, y, z))
        )
    )


def member(dim: Column | int, rings: Column) -> Column:
    """Build a member from its vertex arrays."""
    return struct(lit(dim).alias("dim"), rings.alias("rings"))


def shape(gtype: Column | str, srid: Column | int, members: Column) -> Column:
    """Build a geometry, or return null if ``members`` is null."""
    return when(members.isNotNull(), _make_geometry_struct(gtype, srid, members))


def point(x: ColumnOrName, y: ColumnOrName, srid: Column | int) -> Column:
    """Build a POINT, or return null if either coordinate is null."""
    x, y = column(x), column(y)
    return when(
        x.isNotNull() & y.isNotNull(),
        _make_single_geometry(POINT, array(vertex(x, y)), srid),
    )


def line(path: ColumnOrName, srid: Column | int) -> Column:
    """Build a LINESTRING from an array of vertices."""
    return _make_single_geometry(LINE, column(path), srid)


def polygon(shell: ColumnOrName, srid: Column | int) -> Column:
    """Build a POLYGON without holes from a closed ring of vertices."""
    return _make_single_geometry(POLYGON, column(shell), srid)


def from_member(part: ColumnOrName, srid: Column | int) -> Column:
    """Convert a member to a standalone POINT, LINESTRING or POLYGON."""
    part = column(part)
    return when(
        part.isNotNull(),
        _make_geometry_struct(lit(list(SINGLE_TYPES))[part["dim"]], srid, array(part)),
    )


def is_present(geom: ColumnOrName) -> Column:
    """Return whether a geometry is neither null nor empty. Never returns null."""
    return coalesce(n_members(geom), lit(0)) > 0


def members_of(geom: ColumnOrName, dim: int) -> Column:
    """Return the members of the given dimension."""
    return F.filter(column(geom)["members"], lambda part: part["dim"] == dim)


def paths(geom: ColumnOrName) -> Column:
    """Return the vertex arrays of all points, lines and rings."""
    return flatten(column(geom)["members"]["rings"])


def vertices(geom: ColumnOrName) -> Column:
    """Return all vertices in stored order, including duplicate and ring-closing vertices."""
    return flatten(paths(geom))


def first_vertex(geom: ColumnOrName) -> Column:
    """Return the first vertex of the first member, or null if there is none."""
    return get(column(geom)["members"], 0)["rings"][0][0]


def n_members(geom: ColumnOrName) -> Column:
    """Count members without reading any coordinates."""
    return array_size(column(geom)["members"]["dim"])


def n_vertices(geom: ColumnOrName) -> Column:
    """Count vertices, including duplicate and ring-closing vertices."""
    return array_size(vertices(geom))


def n_polygons(geom: ColumnOrName) -> Column:
    """Count polygon members."""
    dims = column(geom)["members"]["dim"]
    return array_size(dims) - array_size(array_remove(dims, POLYGON))


def n_holes(geom: ColumnOrName) -> Column:
    """Count holes (interior rings), i.e. all rings after the first in each member."""
    return array_size(paths(geom)) - n_members(geom)


def updated(
    geom: ColumnOrName,
    *,
    gtype: Column | str | None = None,
    srid: Column | int | None = None,
    members: Column | None = None,
) -> Column:
    """Return the geometry with the given fields replaced.

    Unlike ``withField``, this prevents Spark from inlining an expensive ``geom`` once per field.
    """
    geom = column(geom)
    overrides = {"gtype": gtype, "srid": srid, "members": members}
    fields = (
        geom[name] if value is None else value for name, value in overrides.items()
    )
    return when(geom.isNotNull(), _make_geometry_struct(*fields))


def to_multi(geom: ColumnOrName) -> Column:
    """Promote a single-part geometry to the corresponding MULTI type."""
    gtype = column(geom)["gtype"]
    return updated(
        geom,
        gtype=when(gtype.isin(*SINGLE_TYPES), concat(lit("MULTI"), gtype)).otherwise(
            gtype
        ),
    )


def keep_dimension(geom: ColumnOrName, dim: int) -> Column:
    """Extract the members of the given dimension as a MULTI geometry, which may be empty."""
    return updated(
        geom, gtype=f"MULTI{SINGLE_TYPES[dim]}", members=members_of(geom, dim)
    )


def map_vertices(
    geom: ColumnOrName, func: Callable[[Column], Column], srid: int | None = None
) -> Column:
    """Apply ``func`` to every vertex, and set the SRID if one is given."""

    def map_member(part: Column) -> Column:
        return member(
            part["dim"],
            transform(part["rings"], lambda path: transform(path, lambda v: func(v))),
        )

    return updated(
        geom, srid=srid, members=transform(column(geom)["members"], map_member)
    )


def force_2d(geom: ColumnOrName) -> Column:
    """Set all Z coordinates to null."""
    return map_vertices(geom, lambda v: vertex(v["x"], v["y"]))


def vertex_sequence_key(geom: ColumnOrName, *, backwards: bool = False) -> Column:
    """Return an equality key made of a geometry's type, structure and ordered XY coordinates.

    If ``backwards`` is true, compute the key with every line and ring reversed.
    """
    geom = column(geom)
    points = (
        flatten(transform(paths(geom), lambda path: reverse(path)))
        if backwards
        else vertices(geom)
    )
    layout = transform(
        geom["members"],
        lambda part: array_prepend(
            transform(part["rings"], lambda path: array_size(path)), part["dim"]
        ),
    )
    key = struct(
        geom["gtype"].alias("gtype"),
        layout.alias("layout"),
        points["x"].alias("x"),
        points["y"].alias("y"),
    )
    return when(geom.isNotNull(), key)


def _make_single_geometry(dim: int, path: Column, srid: Column | int) -> Column:
    return _make_geometry_struct(
        SINGLE_TYPES[dim], srid, array(member(dim, array(path)))
    )


def _make_geometry_struct(
    gtype: Column | str, srid: Column | int, members: Column
) -> Column:
    return struct(
        lit(gtype).alias("gtype"), lit(srid).alias("srid"), members.alias("members")
    )
