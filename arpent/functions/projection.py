"""Reprojection between Lambert-93, Web Mercator and longitude/latitude, with no datum shift.

The formulas are from J. P. Snyder, "Map Projections: A Working Manual" (USGS, 1987).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    atan,
    atan2,
    atanh,
    concat,
    cos,
    cosh,
    exp,
    hypot,
    lit,
    log,
    radians,
    raise_error,
    sin,
    sinh,
    tan,
    when,
)

from arpent.functions import geometry
from arpent.functions.columns import ColumnOrName, bind, column

UNKNOWN_SRID = 0
LAMBERT_93 = 2154
WEB_MERCATOR = 3857
LON_LAT = 4326
SUPPORTED_SRIDS = (LAMBERT_93, WEB_MERCATOR, LON_LAT)

# The GRS80 ellipsoid; Web Mercator uses a sphere of the same radius.
EARTH_RADIUS = 6378137.0
_FLATTENING = 1 / 298.257222101
_E2 = _FLATTENING * (2 - _FLATTENING)
_E = math.sqrt(_E2)

# Lambert-93 standard parallels and origin (in degrees and in metres).
_STANDARD_PARALLELS = (44.0, 49.0)
_ORIGIN_LON, _ORIGIN_LAT = 3.0, 46.5
_ORIGIN_X, _ORIGIN_Y = 700000.0, 6600000.0

# Coefficients of sin 2c, sin 4c, sin 6c and sin 8c for converting conformal latitude c to geodetic latitude.
_LATITUDE_SERIES = (
    _E2 / 2 + 5 * _E2**2 / 24 + _E2**3 / 12 + 13 * _E2**4 / 360,
    7 * _E2**2 / 48 + 29 * _E2**3 / 240 + 811 * _E2**4 / 11520,
    7 * _E2**3 / 120 + 81 * _E2**4 / 1120,
    4279 * _E2**4 / 161280,
)


def _compute_lambert_constants() -> tuple[float, float, float]:
    """Return the cone constant, the projected radius of the equator and the northing of the pole."""

    def isometric_lat(degrees: float) -> float:
        sin_lat = math.sin(math.radians(degrees))
        return math.atanh(sin_lat) - _E * math.atanh(_E * sin_lat)

    def parallel_radius(degrees: float) -> float:
        latitude = math.radians(degrees)
        return (
            EARTH_RADIUS
            * math.cos(latitude)
            / math.sqrt(1 - _E2 * math.sin(latitude) ** 2)
        )

    south, north = _STANDARD_PARALLELS
    cone = math.log(parallel_radius(south) / parallel_radius(north)) / (
        isometric_lat(north) - isometric_lat(south)
    )
    equator_radius = (
        parallel_radius(south) / cone * math.exp(cone * isometric_lat(south))
    )
    return (
        cone,
        equator_radius,
        _ORIGIN_Y + equator_radius * math.exp(-cone * isometric_lat(_ORIGIN_LAT)),
    )


_CONE, _EQUATOR_RADIUS, _POLE_Y = _compute_lambert_constants()


def require_supported_srid(srid: int) -> None:
    """Raise ``ValueError`` if the SRID is not supported."""
    if srid not in SUPPORTED_SRIDS:
        raise ValueError(
            f"Unsupported coordinate system {srid}; choose one of {SUPPORTED_SRIDS}."
        )


def get_srid(geom: ColumnOrName, default_srid: int = LAMBERT_93) -> Column:
    """Return a geometry's SRID, or ``default_srid`` if it is unknown (0)."""
    srid = column(geom)["srid"]
    return when(srid == UNKNOWN_SRID, default_srid).otherwise(srid)


def transform(
    geom: ColumnOrName, dst_srid: int, default_srid: int = LAMBERT_93
) -> Column:
    """Reproject a geometry to ``dst_srid``. An unsupported source SRID fails the query."""
    require_supported_srid(dst_srid)
    src_srid = get_srid(geom, default_srid)
    result = when(
        src_srid.isNull() | (src_srid == dst_srid),
        geometry.updated(geom, srid=dst_srid),
    )
    for srid in SUPPORTED_SRIDS:
        if srid != dst_srid:
            result = result.when(
                src_srid == srid, _transform_from(geom, srid, dst_srid)
            )
    return result.otherwise(
        raise_error(
            concat(lit("Unsupported coordinate system "), src_srid.cast("string"))
        )
    )


def transform_vertex(vertex: Column, src_srid: int, dst_srid: int) -> Column:
    """Reproject a vertex, preserving its Z coordinate."""
    require_supported_srid(src_srid)
    require_supported_srid(dst_srid)
    if src_srid == dst_srid:
        return vertex
    if src_srid == LON_LAT:
        return _to_lambert(vertex) if dst_srid == LAMBERT_93 else _to_mercator(vertex)
    lon_lat = (
        _from_lambert(vertex) if src_srid == LAMBERT_93 else _from_mercator(vertex)
    )
    return (
        lon_lat
        if dst_srid == LON_LAT
        else bind(lon_lat, lambda v: transform_vertex(v, LON_LAT, dst_srid))
    )


def mercator_scale_factor(y: Column) -> Column:
    """Return map units per ground metre at a Web Mercator ``y``, i.e. 1 / cos(latitude)."""
    return cosh(y / EARTH_RADIUS)


def _transform_from(geom: ColumnOrName, src_srid: int, dst_srid: int) -> Column:
    return geometry.map_vertices(
        geom, lambda vertex: transform_vertex(vertex, src_srid, dst_srid), srid=dst_srid
    )


def _to_mercator(v: Column) -> Column:
    y = asinh(tan(radians(v["y"]))) * EARTH_RADIUS
    return geometry.vertex(radians(v["x"]) * EARTH_RADIUS, y, v["z"])


def _from_mercator(v: Column) -> Column:
    latitude = atan(sinh(v["y"] / EARTH_RADIUS))
    return geometry.vertex(
        F.degrees(v["x"] / EARTH_RADIUS), F.degrees(latitude), v["z"]
    )


def _to_lambert(v: Column) -> Column:
    sin_lat = sin(radians(v["y"]))
    angle = radians(v["x"] - _ORIGIN_LON) * _CONE

    def to_cartesian(radius: Column) -> Column:
        return geometry.vertex(
            _ORIGIN_X + radius * sin(angle), _POLE_Y - radius * cos(angle), v["z"]
        )

    return bind(
        exp((atanh(sin_lat * _E) * _E - atanh(sin_lat)) * _CONE) * _EQUATOR_RADIUS,
        to_cartesian,
    )


def _from_lambert(v: Column) -> Column:
    dx, dy = v["x"] - _ORIGIN_X, _POLE_Y - v["y"]
    conformal = atan(sinh(log(hypot(dx, dy) / _EQUATOR_RADIUS) / -_CONE))
    latitude = bind(
        conformal,
        lambda c: sum(
            (sin(c * (2 * k)) * a for k, a in enumerate(_LATITUDE_SERIES, 1)), c
        ),
    )
    return geometry.vertex(
        F.degrees(atan2(dx, dy)) / _CONE + _ORIGIN_LON, F.degrees(latitude), v["z"]
    )
