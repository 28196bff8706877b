"""Parse newline-delimited GeoJSON (one Feature per line) with Spark's JSON parser, then validate it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    from_json,
    get,
    json_object_keys,
    lit,
    map_from_arrays,
    repeat,
    schema_of_variant,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from arpent.functions import geometry, projection
from arpent.functions.columns import all_of, is_finite, is_true, evaluate_once
from arpent.functions.geometry import LINE, POINT, POLYGON

EXTENSION = "geojsonl"

# For each geometry type: the dimension of its members, and the array nesting depth of its positions.
_GEOMETRY_TYPES = {
    "Point": (POINT, 0),
    "MultiPoint": (POINT, 1),
    "LineString": (LINE, 1),
    "MultiLineString": (LINE, 2),
    "Polygon": (POLYGON, 2),
    "MultiPolygon": (POLYGON, 3),
}
_SRID_BY_CRS_NAME = {f"EPSG:{srid}": srid for srid in projection.SUPPORTED_SRIDS}


def parse_features(lines_df: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Parse the ``content`` column, adding the given string properties, the unmodified ``geom``, and ``reason``.

    ``reason`` is null for a well-formed feature and otherwise reports the first validation error. A
    feature's ``crs`` names its coordinate system, by default longitude and latitude. Its geometry may be
    null, empty or invalid, but must have enough positions and closed rings.
    """
    feature = col("_feature")
    geom = col("_feature.geometry")
    members = col("_members")
    srid = when(feature["crs"].isNull(), projection.LON_LAT).otherwise(
        _map_lookup(_SRID_BY_CRS_NAME, feature["crs"]["properties"]["name"])
    )
    property_values = {name: feature["properties"][name] for name in properties}
    string_checks = (
        value.isNull() | schema_of_variant(value).isin("STRING", "VOID")
        for value in property_values.values()
    )
    checks = {
        "blank line": col("content").rlike(r"\S"),
        "not one JSON object of the expected form": feature.isNotNull(),
        "not a Feature": feature["type"] == "Feature",
        "property is not text": all_of(string_checks),
        "unknown crs": srid.isNotNull(),
        "no geometry member": geom.isNotNull()
        | array_contains(json_object_keys("content"), "geometry"),
        "unknown geometry type": geom.isNull() | geom["type"].isin(*_GEOMETRY_TYPES),
        "coordinates are not positions": geom.isNull()
        | (_has_only_positions(members) & ~_has_quoted_coordinates()),
        "too few positions": geom.isNull() | forall(members, _has_enough_positions),
        "open ring": geom.isNull() | forall(members, _has_closed_rings),
    }
    reason = coalesce(
        *(when(~is_true(condition), message) for message, condition in checks.items())
    )
    fields = {name: value.cast("string") for name, value in property_values.items()}
    fields["geom"] = geometry.shape(
        _map_lookup({name: name.upper() for name in _GEOMETRY_TYPES}, geom["type"]),
        srid,
        members,
    )
    is_fully_parsed = (
        feature["damage"].isNull()
        & feature["ends"]
        & (array_size(feature["line"]) == 1)
    )
    return (
        lines_df.withColumn(
            "_feature", evaluate_once(_parse_object(col("content"), properties))
        )
        .withColumn("_feature", when(is_fully_parsed, feature["line"][0]))
        .withColumn(
            "_members", evaluate_once(_parse_members(geom["type"], geom["coordinates"]))
        )
        .withColumn("reason", evaluate_once(reason))
        .withColumns(
            {
                name: when(col("reason").isNull(), value)
                for name, value in fields.items()
            }
        )
        .drop("_feature", "_members")
    )


def _map_lookup(mapping: dict, key: Column) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def _parse_object(content: Column, properties: Sequence[str]) -> Column:
    """Parse a line wrapped in a JSON array, because the parser otherwise ignores trailing text after an object."""
    properties_ddl = ", ".join(f"`{name}`: variant" for name in properties)
    schema = f"""
        line array<struct<
            type: string,
            properties: struct<{properties_ddl}>,
            crs: struct<properties: struct<name: string>>,
            geometry: struct<type: string, coordinates: string>>>,
        ends boolean,
        damage string"""
    strict_options = {
        "columnNameOfCorruptRecord": "damage",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    return from_json(
        concat(lit('{"line":['), content, lit('],"ends":true}')), schema, strict_options
    )


def _parse_members(geometry_type: Column, coordinates: Column) -> Column:
    """Parse coordinates into geometry members, padding to MultiPolygon depth so one schema fits every type."""
    padding = 3 - _map_lookup(
        {name: depth for name, (_, depth) in _GEOMETRY_TYPES.items()}, geometry_type
    )
    padded = concat(repeat(lit("["), padding), coordinates, repeat(lit("]"), padding))
    nested = from_json(padded, "array<array<array<array<double>>>>")
    member_coordinates = (
        when(coordinates.rlike(r"\A\[\s*\]\z"), array())
        .when(
            geometry_type == "MultiPoint",
            transform(flatten(flatten(nested)), lambda point: array(array(point))),
        )
        .when(
            geometry_type == "MultiLineString",
            transform(flatten(nested), lambda path: array(path)),
        )
        .otherwise(nested)
    )
    dim = _map_lookup(
        {name: dim for name, (dim, _) in _GEOMETRY_TYPES.items()}, geometry_type
    )
    return transform(
        member_coordinates,
        lambda rings: geometry.member(
            dim, transform(rings, lambda path: transform(path, _to_vertex))
        ),
    )


def _to_vertex(position: Column) -> Column:
    is_valid_position = array_size(position).between(2, 3) & forall(position, is_finite)
    return when(
        is_valid_position, geometry.vertex(position[0], position[1], get(position, 2))
    )


def _has_only_positions(members: Column) -> Column:
    return forall(flatten(flatten(members["rings"])), lambda vertex: vertex.isNotNull())


def _has_quoted_coordinates() -> Column:
    """Check whether the coordinates are a quoted array, which looks like a real array once parsed as a string."""
    content = col("content")
    coordinates = try_variant_get(
        try_parse_json(content), "$.geometry.coordinates", "variant"
    )
    return content.rlike(r':\s*"\s*\[') & (schema_of_variant(coordinates) == "STRING")


def _has_enough_positions(part: Column) -> Column:
    min_positions = lit([1, 2, 4])[part["dim"]]
    return (array_size(part["rings"]) > 0) & forall(
        part["rings"], lambda path: array_size(path) >= min_positions
    )


def _has_closed_rings(part: Column) -> Column:
    def is_closed(ring: Column) -> Column:
        return all_of(
            get(ring, 0)[axis] == try_element_at(ring, lit(-1))[axis] for axis in "xy"
        )

    return (part["dim"] != POLYGON) | forall(part["rings"], is_closed)
