"""Dissolve valid geometries by group. Groups can be continent-sized, so none is ever collected in full."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, monotonically_increasing_id, struct

from arpent.functions import geometry, topology
from arpent.operators.networks import merge_lines
from arpent.operators.noding import node_lines
from arpent.operators.reshaping import explode_members
from arpent.operators.spatial_joins import inspect_layers, select_packed_shapes
from arpent.plans import grid
from arpent.plans.components import connected_components, locality_key, with_component
from arpent.plans.reduction import reduce_shapes
from arpent.plans.stages import materialize

OVERLAP_DEPTH_THRESHOLD = 64

_CELLS_PER_NEIGHBOURHOOD = 64


def dissolve_polygons(
    layer: DataFrame, keys: Sequence[str], geom: str = "geom"
) -> DataFrame:
    """Union each group's polygons and return one POLYGON row per polygon in the result.

    Polygons that overlap or share a boundary segment are adjacent in a graph. Each connected component
    yields exactly one output polygon, which is unioned in stages. Heavily overlapping clusters are
    unioned first, because they would otherwise produce a quadratic number of pairs.
    """
    inspect_layers(layer, geom=geom)
    valid_df = layer.where(topology.is_valid(geom)).select(
        struct(*keys).alias("group"), col(geom).alias("shape")
    )
    polygons_df = _distinct_polygons(valid_df)
    bucketed_df = polygons_df.withColumn("pile", grid.box_locality_key())
    if (
        bucketed_df.groupBy("group", "pile")
        .count()
        .where(col("count") > OVERLAP_DEPTH_THRESHOLD)
        .count()
    ):
        polygons_df = _distinct_polygons(_union_polygons(bucketed_df, "pile"))
    join_side = grid.profile_side(polygons_df)
    join_conditions = col("l.group") == col("r.group"), col("l.id") < col("r.id")
    pairs_df = grid.box_join(
        join_side,
        join_side,
        *join_conditions,
        exact=topology.overlaps_or_shares_edge("l.shape", "r.shape"),
    )
    locality = locality_key(
        "l.box.xmin", "l.box.ymin", join_side.typical_cell() * _CELLS_PER_NEIGHBOURHOOD
    )
    components = connected_components(
        pairs_df.select(col("l.id").alias("a"), col("r.id").alias("b"), locality)
    )
    dissolved_df = _union_polygons(
        with_component(join_side.rows, "id", components, "patch"), "patch"
    )
    return explode_members(dissolved_df, "shape").select(
        "group.*", col("shape").alias(geom)
    )


def dissolve_lines(
    layer: DataFrame, keys: Sequence[str], geom: str = "geom"
) -> DataFrame:
    """Union each group's lines and return one LINESTRING row per line between junctions.

    Overlapping segments are deduplicated, lines are split where they cross or touch, and the pieces
    are merged wherever exactly two endpoints meet.
    """
    return merge_lines(
        node_lines(layer.where(topology.is_valid(geom)), keys, geom), keys, geom
    )


def _distinct_polygons(layer: DataFrame) -> DataFrame:
    """Return each group's distinct single-part polygons, packed and with an ``id``."""
    polygons_df = explode_members(layer, "shape").where(
        geometry.n_polygons("shape") > 0
    )
    distinct_df = select_packed_shapes(polygons_df, "shape", "group").distinct()
    return materialize(distinct_df.withColumn("id", monotonically_increasing_id()))


def _union_polygons(polygons: DataFrame, key: str) -> DataFrame:
    union_agg = topology.union_all(collect_list("shape")).alias("shape")
    unioned_df = reduce_shapes(
        polygons.select(key, "group", "shape"), [key, "group"], union_agg
    )
    return unioned_df.select("group", topology.from_wkb("shape").alias("shape"))
