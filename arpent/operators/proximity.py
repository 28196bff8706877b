"""Proximity operators for points: nearest-neighbour search and network coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    hypot,
    least,
    lit,
    min_by,
    shiftright,
    struct,
    try_divide,
    when,
)

from arpent.functions import boxes, geometry, topology
from arpent.functions.columns import is_true
from arpent.operators.spatial_joins import (
    inspect_layers,
    select_packed_shapes,
    positions,
    spatial_anti_join,
)
from arpent.plans import grid
from arpent.plans.lookups import lookup_join, salted_lookup_join
from arpent.plans.stages import stage_table

TIE_TOLERANCE = 0.000001

# Each grid pyramid cell has 2^3 by 2^3 children; the search distance spans at most _CELLS_IN_RANGE leaf cells.
_LEVEL_BITS = 3
_CELLS_IN_RANGE = 512


def nearest_feature(
    points: DataFrame,
    features: DataFrame,
    feature_id: str,
    max_distance: float = 1000.0,
    geom: str = "geom",
) -> DataFrame:
    """Add ``nearest_<feature_id>`` and its ``distance`` to each point, dropping points with no feature in range.

    Features within ``TIE_TOLERANCE`` of the minimum distance are tied, and the lowest id is chosen. Searching
    the full range at once would pair every point in a town with thousands of features, so the first pass uses
    a radius based on the typical feature size. Unresolved positions then traverse a pyramid of occupied grid
    cells, pruning cells that cannot contain anything closer than the nearest vertex found so far.
    """
    only_points, _ = inspect_layers(points, features, geom=geom)
    if not only_points:
        raise ValueError(
            "nearest_feature needs a layer of single points; see explode_members and add_centroids."
        )
    query_points = positions(points, geom, struct("*").alias("row")).where(
        col("x").isNotNull()
    )
    sample = geometry.first_vertex(geom).alias("sample")
    packed = select_packed_shapes(
        features, geom, col(feature_id).alias("feature"), sample
    )
    shapes = grid.profile_side(
        stage_table(
            packed.groupBy("shape", "box", "sample").agg(
                F.min("feature").alias("feature")
            )
        )
    )
    cell_size = max(shapes.typical_cell(), max_distance / _CELLS_IN_RANGE)

    radius = min(cell_size / 2, max_distance)
    candidates = grid.point_join(
        query_points.select("x", "y").distinct(), shapes.widened(radius), how="left"
    )
    first_pass = stage_table(
        _select_nearest_feature(
            candidates.select("l.x", "l.y", "r.feature", "r.shape"), radius
        )
    )
    is_resolved = is_true(col("distance") + TIE_TOLERANCE <= radius)
    unresolved = first_pass.where(~is_resolved).select("x", "y")
    second_pass = _select_nearest_feature(
        _descend(unresolved, shapes.rows, cell_size, max_distance), max_distance
    )
    matches = first_pass.where(is_resolved).unionByName(
        second_pass.where(col("feature").isNotNull())
    )
    matched_points = salted_lookup_join(query_points, matches, ["x", "y"])
    return matched_points.select(
        "row.*", col("feature").alias(f"nearest_{feature_id}"), "distance"
    )


def compute_network_coverage(
    points: DataFrame,
    network: DataFrame,
    distance: float,
    keys: Sequence[str],
    geom: str = "geom",
) -> DataFrame:
    """Return each group's ``n_rows``, ``n_reached`` within ``distance`` of the network, and ``percentage`` reached."""
    unreached = spatial_anti_join(points.select(*keys, geom), network, distance, geom)
    flagged = points.select(*keys, lit(False).alias("_missed")).union(
        unreached.select(*keys, lit(True))
    )
    n_rows = count_if(~col("_missed"))
    counts = flagged.groupBy(*keys).agg(
        n_rows.alias("n_rows"), (n_rows - count_if("_missed")).alias("n_reached")
    )
    return counts.withColumn(
        "percentage", try_divide(100.0 * col("n_reached"), "n_rows")
    )


def _descend(
    query_points: DataFrame, shapes: DataFrame, cell_size: float, max_distance: float
) -> DataFrame:
    """Pair each position with its nearest-neighbour candidates, using only bounding boxes and sample vertices."""
    cell = struct(
        *(floor(col("sample")[axis] / cell_size).alias(axis) for axis in "xy")
    )
    parent = struct(
        *(shiftright(col("cell")[axis], _LEVEL_BITS).alias(axis) for axis in "xy")
    )
    westernmost = struct(
        F.min("sample.x").alias("x"), min_by("sample.y", "sample.x").alias("y")
    )
    aggregates = boxes.union_agg("box").alias("box"), westernmost.alias("sample")
    levels = [shapes.withColumn("parent", cell)]
    while len(levels) == 1 or cell_size < 2 * max_distance:
        levels.append(
            levels[-1]
            .groupBy(col("parent").alias("cell"))
            .agg(*aggregates)
            .withColumn("parent", parent)
        )
        cell_size *= 2**_LEVEL_BITS

    sample_distance = hypot(col("sample.x") - col("x"), col("sample.y") - col("y"))
    updated_bound = least(_min_over_position(sample_distance) + TIE_TOLERANCE, "bound")
    within_bound = boxes.may_be_within_distance(
        "box", boxes.from_segment("x", "y", "x", "y"), col("bound")
    )

    def prune_candidates(pairs: DataFrame) -> DataFrame:
        return (
            pairs.where(within_bound)
            .withColumn("bound", updated_bound)
            .where(within_bound)
        )

    top_level = grid.profile_side(
        levels.pop().withColumn("extent", col("box"))
    ).widened(max_distance)
    in_range = grid.point_join(query_points, top_level).select(
        "l.x", "l.y", "cell", "sample", col("extent").alias("box")
    )
    pairs = prune_candidates(in_range.withColumn("bound", lit(float(max_distance))))
    for level in reversed(levels):
        frontier = pairs.select("x", "y", "bound", col("cell").alias("parent"))
        pairs = prune_candidates(lookup_join(frontier, level, ["parent"]))
    return pairs.select("x", "y", "feature", "shape")


def _select_nearest_feature(pairs: DataFrame, radius: float) -> DataFrame:
    """Return each position in ``pairs`` with its nearest ``feature`` within ``radius``, or nulls if there is none."""
    distance = col("distance")
    is_tied = distance <= least(
        _min_over_position(distance) + TIE_TOLERANCE, lit(radius)
    )
    return (
        pairs.select(
            "x",
            "y",
            "feature",
            topology.point_distance("shape", "x", "y").alias("distance"),
        )
        .withColumn("feature", when(is_tied, col("feature")))
        .groupBy("x", "y")
        .agg(
            F.min("feature").alias("feature"),
            min_by(distance, "feature").alias("distance"),
        )
    )


def _min_over_position(value: Column) -> Column:
    return F.min(value).over(Window.partitionBy("x", "y"))
