"""Split lines into sections at the points that lie on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    hypot,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from arpent.functions import boxes, geometry
from arpent.operators.networks import line_paths
from arpent.operators.spatial_joins import inspect_layers
from arpent.plans import grid
from arpent.plans.lookups import salted_lookup_join
from arpent.plans.stages import materialize

# Event types along a line. Each value is the change in the number of squares covering the line.
_ENTER, _VERTEX, _LEAVE = 1, 0, -1


def explode_segments(df: DataFrame, path: str) -> DataFrame:
    """Explode a column of vertex arrays into one row per segment: zero-based ``segment_no`` and x0, y0, x1, y1."""
    x = col(path)["x"]
    y = col(path)["y"]
    n_segments = array_size(path) - 1
    endpoints = {"x0": (x, 1), "y0": (y, 1), "x1": (x, 2), "y1": (y, 2)}
    segments = arrays_zip(
        *(
            F.slice(values, start, n_segments).alias(name)
            for name, (values, start) in endpoints.items()
        )
    )
    exploded = df.select("*", posexplode(segments).alias("segment_no", "_segment"))
    return exploded.select("*", "_segment.*").drop(path, "_segment")


def split_lines_at_points(
    lines: DataFrame,
    points: DataFrame,
    row_id: str,
    half_width: float = 0.05,
    snap: float = 0.1,
    geom: str = "geom",
) -> DataFrame:
    """Split lines by removing a small axis-aligned square around each point and snapping the ends to the points.

    Each remaining section becomes a 2D LINESTRING row with its line's attributes, numbered along the
    line by ``piece_no``. Its vertices within ``snap`` of a point are then snapped to the nearest one. A member
    with no point that close is kept unchanged as one piece, Z values included, even if it has zero length.
    """
    inspect_layers(lines, points, geom=geom)
    split_points = materialize(
        points.select(inline(geometry.vertices(geom))).select("x", "y").distinct()
    )
    paths = lines.select(
        col(row_id).alias("_id"), posexplode(line_paths(geom)).alias("member", "_path")
    )
    nearby_segments = materialize(
        _find_segments_near_points(paths, split_points, half_width, snap)
    )
    affected, unaffected = (
        paths.join(nearby_segments, ["_id", "member"], how)
        for how in ("left_semi", "left_anti")
    )
    vertices = materialize(
        _keep_vertices_outside_squares(
            _extract_line_vertices(affected).unionByName(
                _find_square_crossings(nearby_segments)
            )
        )
    )

    with_targets = salted_lookup_join(
        vertices, _find_snap_targets(vertices, split_points, snap), ["x", "y"], "left"
    )
    snapped_vertex = geometry.vertex(
        coalesce("target.x", "x"), coalesce("target.y", "y")
    )
    has_length = (F.min("x") < F.max("x")) | (F.min("y") < F.max("y"))
    sections = with_targets.groupBy("_id", "member", "stretch").agg(
        sort_array(collect_list(struct("stop_no", snapped_vertex.alias("vertex"))))[
            "vertex"
        ].alias("_path"),
        (has_length | bool_and(col("event") == _VERTEX)).alias("is_piece"),
    )
    pieces = sections.where("is_piece").unionByName(
        unaffected, allowMissingColumns=True
    )
    piece_no = row_number().over(Window.partitionBy("_id").orderBy("member", "stretch"))
    split_lines = lines.join(
        pieces.select("_id", piece_no.alias("piece_no"), "_path"),
        col(row_id) == col("_id"),
    )
    return split_lines.withColumn(geom, geometry.line("_path", col(geom)["srid"])).drop(
        "_id", "_path"
    )


def _extract_line_vertices(paths: DataFrame) -> DataFrame:
    """Return the original vertices as events. ``place`` is the segment number plus the fraction along that segment."""
    vertices = paths.select(
        "_id", "member", posexplode("_path").alias("place", "vertex")
    )
    offset = col("place").cast("double")
    event = lit(_VERTEX).alias("event")
    return vertices.select("_id", "member", offset, event, "vertex.x", "vertex.y")


def _find_segments_near_points(
    paths: DataFrame, split_points: DataFrame, half_width: float, snap: float
) -> DataFrame:
    """Return the segments that come within ``snap`` of a point or cross its square, once for each such point.

    ``enter`` and ``leave`` are the fractions along the segment between which it ``crosses`` the square.
    """
    box = boxes.expand(
        boxes.from_segment("x0", "y0", "x1", "y1"), max(half_width, snap)
    )
    search_boxes = grid.profile_side(
        explode_segments(paths, "_path").withColumn("box", box)
    )
    entry_fractions = [lit(0.0)]
    exit_fractions = [lit(1.0)]
    in_bounds_if_parallel = lit(True)
    for axis in "xy":
        start, delta, centre = col(f"{axis}0"), _segment_delta(axis), col(axis)
        fractions = [
            try_divide(centre + offset - start, delta)
            for offset in (-half_width, half_width)
        ]
        entry_fractions.append(least(*fractions))
        exit_fractions.append(greatest(*fractions))
        in_bounds_if_parallel &= (delta != 0) | start.between(
            centre - half_width, centre + half_width
        )

    dot_product = sum(
        (col(axis) - col(f"{axis}0")) * _segment_delta(axis) for axis in "xy"
    )
    projected_fraction = try_divide(
        dot_product, sum(_segment_delta(axis) * _segment_delta(axis) for axis in "xy")
    )
    nearest_x, nearest_y = _interpolate_position(
        least(greatest(projected_fraction, lit(0.0)), lit(1.0))
    )
    return (
        grid.point_join(split_points, search_boxes)
        .withColumns(
            {"enter": greatest(*entry_fractions), "leave": least(*exit_fractions)}
        )
        .withColumn("crosses", in_bounds_if_parallel & (col("enter") < col("leave")))
        .where(
            col("crosses") | (hypot(nearest_x - col("x"), nearest_y - col("y")) <= snap)
        )
        .drop("x", "y", "box")
    )


def _find_square_crossings(segments: DataFrame) -> DataFrame:
    """Return the events where a segment enters and leaves the square around a point."""

    def build_event(fraction: Column, event: int) -> Column:
        (x, y), offset = _interpolate_position(fraction), col("segment_no") + fraction
        return struct(
            offset.alias("place"), lit(event).alias("event"), x.alias("x"), y.alias("y")
        )

    events = array(build_event(col("enter"), _ENTER), build_event(col("leave"), _LEAVE))
    return segments.where("crosses").select("_id", "member", inline(events))


def _segment_delta(axis: str) -> Column:
    return col(f"{axis}1") - col(f"{axis}0")


def _interpolate_position(fraction: Column) -> list[Column]:
    """Return the coordinates at the given fraction along a segment."""
    return [col(f"{axis}0") + fraction * _segment_delta(axis) for axis in "xy"]


def _keep_vertices_outside_squares(events: DataFrame) -> DataFrame:
    """Drop vertices inside squares using a running count of covering squares, and number sections as ``stretch``."""
    event, depth = col("event"), col("depth")
    line_window = Window.partitionBy("_id", "member").orderBy("place", event.desc())
    running_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        events.withColumn("depth", F.sum(event).over(running_window))
        .where(depth == when(event == _ENTER, 1).otherwise(0))
        .withColumns(
            {
                "stretch": count_if(event == _LEAVE).over(running_window),
                "stop_no": row_number().over(line_window),
            }
        )
        .select("_id", "member", "stretch", "stop_no", "event", "x", "y")
    )


def _find_snap_targets(
    vertices: DataFrame, split_points: DataFrame, snap: float
) -> DataFrame:
    """Return each position's nearest point within ``snap`` as ``target``, breaking ties by lowest x, then y."""
    search_boxes = grid.profile_side(
        split_points.withColumn(
            "box", boxes.expand(boxes.from_segment("x", "y", "x", "y"), snap)
        )
    )
    distance = hypot(col("l.x") - col("r.x"), col("l.y") - col("r.y"))
    candidates = grid.point_join(
        vertices.select("x", "y").distinct(), search_boxes, distance <= snap
    )
    return candidates.groupBy("l.x", "l.y").agg(
        F.min(struct(distance, "r.x", "r.y")).alias("target")
    )
