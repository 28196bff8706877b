"""Line noding: splitting lines into straight segments wherever they cross or touch. No snapping is applied.

Candidate pairs come from a bounding box join. At a high-degree node (a hub), all incident segments (spokes)
would pair with each other, although two can overlap beyond the hub only if they have the same direction.
Spokes are therefore joined to the rest of the layer in angular buckets, and to each other only through an
equi-join on hub and direction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    atan2,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    floor,
    inline,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    when,
)

from arpent.functions import boxes, geometry, projection, topology
from arpent.operators.comparisons import union_all
from arpent.operators.networks import line_paths
from arpent.operators.spatial_joins import inspect_layers
from arpent.operators.splitting import explode_segments
from arpent.plans import grid
from arpent.plans.lookups import lookup_join, salted_lookup_join
from arpent.plans.stages import materialize

# A node is a hub if more than this many distinct segments end at it.
HUB_DEGREE = 64

_BUNDLES_PER_RADIAN = 4
_DIRECTIONS_PER_RADIAN = 1e12
_ENDS = ("x0", "y0", "x1", "y1")


def node_lines(
    layer: DataFrame, keys: Sequence[str], geom: str = "geom", row_id: str | None = None
) -> DataFrame:
    """Split each group's lines into distinct straight segments that intersect only at their endpoints.

    Each segment starts at the endpoint with the lower x, then y. With ``row_id``, the result also includes
    each segment's number of source rows, as ``n_rows``, and their minimum id, as ``first_<row_id>``.
    """
    inspect_layers(layer, geom=geom)
    group = struct(*keys, projection.get_srid(geom).alias("_srid")).alias("group")
    source_id = (col(row_id) if row_id else lit(None)).alias("drawn_by")
    paths = layer.select(group, source_id, explode(line_paths(geom)).alias("path"))
    source_segments = _normalize_segments(explode_segments(paths, "path"))
    distinct = source_segments.select("group", "segment").distinct()
    box = boxes.from_segment(*_segment_coordinates("segment")).alias("box")
    segments = materialize(
        distinct.select(monotonically_increasing_id().alias("id"), "*", box)
    )

    split_segments = materialize(_cut(_candidate_pairs(segments)))
    if row_id:
        source_pieces = lookup_join(
            source_segments.select("group", "segment", "drawn_by"),
            split_segments,
            ["group", "segment"],
            "left",
        )
        aggregates = count_distinct("drawn_by").alias("n_rows"), F.min(
            "drawn_by"
        ).alias(f"first_{row_id}")
        pieces = source_pieces.groupBy(
            "group", coalesce("piece", "segment").alias("piece")
        ).agg(*aggregates)
    else:
        pieces = _deduplicate_split_segments(segments, split_segments)
    x0, y0, x1, y1 = _segment_coordinates("piece")
    line = geometry.line(
        array(geometry.vertex(x0, y0), geometry.vertex(x1, y1)), col("group._srid")
    )
    return pieces.select(
        *(col("group")[key].alias(key) for key in keys),
        line.alias(geom),
        *pieces.columns[2:],
    )


def _segment_coordinates(segment: str) -> list[Column]:
    return [col(segment)[name] for name in _ENDS]


def _segment_endpoints() -> Column:
    x0, y0, x1, y1 = _segment_coordinates("segment")
    return array(
        struct(x0.alias("x"), y0.alias("y")), struct(x1.alias("x"), y1.alias("y"))
    )


def _normalize_segments(df: DataFrame) -> DataFrame:
    """Drop zero-length segments and add a ``segment`` column with the endpoints in canonical order."""
    x0, y0, x1, y1 = map(col, _ENDS)
    reversed_segment = struct(
        x1.alias("x0"), y1.alias("y0"), x0.alias("x1"), y0.alias("y1")
    )
    return df.where((x0 != x1) | (y0 != y1)).withColumn(
        "segment", least(struct(x0, y0, x1, y1), reversed_segment)
    )


def _candidate_pairs(segments: DataFrame) -> DataFrame:
    """Return, as ``both``, same-group pairs that may intersect other than at a shared endpoint. Pairs may repeat."""
    endpoints = segments.select("id", explode(_segment_endpoints()).alias("hub"))
    hubs = endpoints.groupBy("hub").count().where(col("count") > HUB_DEGREE)
    if hubs.isEmpty():
        return _find_candidate_segment_pairs(grid.profile_side(segments))

    max_degree_hub = F.max(struct("count", "hub"))["hub"].alias("hub")
    segment_hubs = (
        salted_lookup_join(endpoints, hubs, ["hub"]).groupBy("id").agg(max_degree_hub)
    )
    with_hub = materialize(segments.join(segment_hubs, "id", "left"))
    far_endpoint = array_remove(_segment_endpoints(), col("hub"))[0]
    direction = atan2(
        far_endpoint["y"] - col("hub.y") + 0.0, far_endpoint["x"] - col("hub.x")
    )
    spokes = with_hub.where(col("hub").isNotNull()).withColumn("direction", direction)

    bucketed = spokes.withColumn(
        "bundle", struct("hub", floor(col("direction") * _BUNDLES_PER_RADIAN))
    )
    all_segments, buckets = grid.profile_sides(
        with_hub, bucketed.groupBy("bundle").agg(boxes.union_agg("box").alias("box"))
    )
    bucket_matches = grid.box_join(
        all_segments,
        buckets,
        col("l.hub").isNull() | (col("l.hub") < col("r.bundle.hub")),
    )
    external_pairs = (
        bucket_matches.select("l.*", "r.bundle")
        .alias("l")
        .join(bucketed.alias("r"), "bundle")
    )

    # Rounding may put equal directions in adjacent bins, so a spoke near a bin boundary is assigned to both.
    bin_range = (
        floor(col("direction") * _DIRECTIONS_PER_RADIAN + tolerance)
        for tolerance in (-0.01, 0.01)
    )
    binned = spokes.withColumn("direction", explode(sequence(*bin_range)))
    collinear_pairs = (
        binned.alias("l")
        .join(binned.alias("r"), ["hub", "direction"])
        .where(col("l.id") < col("r.id"))
    )
    non_hub_pairs = _find_candidate_segment_pairs(
        all_segments.where(col("hub").isNull())
    )
    return union_all(
        [
            non_hub_pairs,
            _select_same_group_pairs(
                external_pairs.where(boxes.intersects("l.box", "r.box"))
            ),
            _select_same_group_pairs(collinear_pairs),
        ]
    )


def _find_candidate_segment_pairs(segments: grid.JoinSide) -> DataFrame:
    return _select_same_group_pairs(
        grid.box_join(segments, segments, col("l.id") < col("r.id"))
    )


def _select_same_group_pairs(pairs: DataFrame) -> DataFrame:
    segment_pair = array(
        *(struct(f"{side}.id", f"{side}.group", f"{side}.segment") for side in "lr")
    )
    return pairs.where(col("l.group") == col("r.group")).select(
        segment_pair.alias("both")
    )


def _cut(pairs: DataFrame) -> DataFrame:
    """Split each ``segment`` whose interior intersects a paired segment, returning one row per ``piece``."""
    (x0, y0, x1, y1), x, y = _segment_coordinates("segment"), col("x"), col("y")
    intersections = pairs.select(
        "both",
        inline(
            topology.segment_intersections(
                *(col("both")[side]["segment"] for side in (0, 1))
            )
        ),
    )
    split_points = intersections.select(inline("both"), x, y).where(
        ((x != x0) | (y != y0)) & ((x != x1) | (y != y1))
    )

    # Emit the segment's two endpoints once, together with its first split point.
    segment_window = Window.partitionBy("id").orderBy(
        (x - x0) * (x1 - x0) + (y - y0) * (y1 - y0), x, y
    )
    split_point = array(struct(x, y))
    positions = when(
        row_number().over(segment_window) == 1,
        concat(_segment_endpoints(), split_point),
    ).otherwise(split_point)
    vertices = split_points.withColumn("positions", positions).select(
        "id", "group", "segment", inline("positions")
    )
    piece_columns = {
        "whole": col("segment"),
        "x0": x,
        "y0": y,
        "x1": lead(x).over(segment_window),
        "y1": lead(y).over(segment_window),
    }
    return (
        _normalize_segments(vertices.withColumns(piece_columns))
        .select("group", "whole", "segment")
        .toDF("group", "segment", "piece")
    )


def _deduplicate_split_segments(
    segments: DataFrame, split_segments: DataFrame
) -> DataFrame:
    """Return the deduplicated union of the split pieces and the unsplit segments.

    A single aggregation drops the split originals and deduplicates pieces; an anti join would shuffle twice.
    """
    flagged_dfs = [
        segments.select("group", "segment", lit(False), lit(False)),
        split_segments.select("group", "segment", lit(True), lit(False)),
        split_segments.select("group", "piece", lit(False), lit(True)),
    ]
    grouped = (
        union_all(flagged_dfs)
        .toDF("group", "piece", "is_cut", "is_piece")
        .groupBy("group", "piece")
    )
    with_keep_flag = grouped.agg(
        (bool_or("is_piece") | ~bool_or("is_cut")).alias("stays")
    )
    return with_keep_flag.where("stays").drop("stays")
