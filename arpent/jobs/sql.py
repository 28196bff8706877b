"""DuckDB SQL fragments for the geometry struct, shared by the jobs' SQL queries."""

from __future__ import annotations

VERTICES = "flatten(flatten([m.rings FOR m IN geom.members]))"
N_VERTICES = f"len({VERTICES})::INT"
IS_PRESENT = "len(geom.members) > 0"
FIRST_VERTEX = "geom.members[1].rings[1][1]"
BOUNDS = ", ".join(
    f"list_{bound}([v.{axis} FOR v IN {VERTICES}]) AS {axis}{bound}"
    for bound in ("min", "max")
    for axis in "xy"
)

# Cross product (twice the signed triangle area) and distance for a point (x, y) and a segment (x0, y0, x1, y1).
_CROSS_PRODUCT = "((x1 - x0) * (y - y0) - (y1 - y0) * (x - x0))"
SEGMENT_DISTANCE = f"""CASE
    WHEN (x - x0) * (x1 - x0) + (y - y0) * (y1 - y0) <= 0 THEN sqrt((x - x0) ^ 2 + (y - y0) ^ 2)
    WHEN (x - x1) * (x0 - x1) + (y - y1) * (y0 - y1) <= 0 THEN sqrt((x - x1) ^ 2 + (y - y1) ^ 2)
    ELSE abs({_CROSS_PRODUCT}) / sqrt((x1 - x0) ^ 2 + (y1 - y0) ^ 2) END"""


def member_length(member: str) -> str:
    """Return a SQL expression for the length of a geometry member."""
    segment_lengths = "[sqrt((r[i + 1].x - r[i].x) ^ 2 + (r[i + 1].y - r[i].y) ^ 2) FOR i IN range(1, len(r))]"
    return f"(({member}.dim = 1)::INT * list_sum([coalesce(list_sum({segment_lengths}), 0) FOR r IN {member}.rings]))"


def member_area(member: str) -> str:
    """Return a SQL expression for the area of a geometry member, excluding holes."""
    shoelace_terms = "[(r[i].x - r[1].x + (r[i + 1].x - r[1].x)) * (r[i + 1].y - r[i].y) FOR i IN range(1, len(r))]"
    ring_areas = f"[abs(coalesce(list_sum({shoelace_terms}), 0)) / if(k = 1, 2, -2) FOR r, k IN {member}.rings]"
    return f"(({member}.dim = 2)::INT * list_sum({ring_areas}))"


LENGTH = f"if(geom IS NULL, NULL, coalesce(list_sum([{member_length('m')} FOR m IN geom.members]), 0))"


def members(table: str) -> str:
    """Return a subquery that explodes a table into one row per ``member``, with its ``member_no``."""
    return f"(SELECT *, unnest(geom.members) AS member, generate_subscripts(geom.members, 1) AS member_no FROM {table})"


def points(table: str) -> str:
    """Return a subquery of rows with a non-null, non-empty geometry, with its first vertex as ``x`` and ``y``."""
    return f"(SELECT * EXCLUDE (geom), {FIRST_VERTEX}.x AS x, {FIRST_VERTEX}.y AS y FROM {table} WHERE {IS_PRESENT})"


def segments(table: str, key: str) -> str:
    """Return a subquery with one row per geometry segment, including its ``shape_id`` and ``member_no``."""
    endpoints = "[{x0: r[i].x, y0: r[i].y, x1: r[i + 1].x, y1: r[i + 1].y} FOR i IN range(1, len(r))]"
    return f"""(
        SELECT {key} AS shape_id, member_no, unnest(flatten([{endpoints} FOR r IN member.rings]), recursive := true),
            member.dim AS dim
        FROM {members(table)})"""


def points_in_shapes(point_table: str, table: str, key: str) -> str:
    """Return a subquery of intersecting point ``gid`` and ``shape_id`` pairs, using ray casting."""
    return f"""(
        SELECT DISTINCT gid, shape_id
        FROM {points(point_table)}
        JOIN (SELECT {key} AS shape_id, {BOUNDS} FROM {table}) ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
        JOIN {segments(table, key)} USING (shape_id)
        WHERE y BETWEEN least(y0, y1) AND greatest(y0, y1)
        GROUP BY gid, shape_id, member_no, dim
        HAVING bool_or({_CROSS_PRODUCT} = 0 AND x BETWEEN least(x0, x1) AND greatest(x0, x1))
            OR dim = 2 AND count_if((y0 > y) <> (y1 > y) AND ({_CROSS_PRODUCT} > 0) = (y1 > y0)) % 2 = 1)"""
