"""Single-linkage clustering: group features that are transitively connected within a distance threshold.

A distance self-join would be quadratic in dense areas. Instead, features are binned by their first vertex
into grid cells small enough that all features in a cell are connected, and edges are found between cells.
One linked pair of features is enough to connect two cells, and testing one sample per cell usually finds it.
Only unresolved cell pairs are compared feature by feature, after dense cells have been subdivided.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from arpent.functions import boxes, geometry, measures, projection, topology
from arpent.functions.columns import evaluate_once
from arpent.operators.comparisons import union_all
from arpent.operators.spatial_joins import inspect_layers, positions
from arpent.plans import grid
from arpent.plans.components import connected_components, locality_key, with_component
from arpent.plans.lookups import lookup_join, salted_lookup_join
from arpent.plans.reduction import reduce_shapes
from arpent.plans.stages import stage_table

SHAPES_PER_PART = 1000

# Two cells are compared feature by feature once either contains at most this many features.
SPARSE_CELL = 32

_MAX_SUBDIVISIONS = 24
_CELLS_PER_NEIGHBOURHOOD = 128
# Linked points are at most two cells apart. Their cells are joined on blocks of 4x4 cells.
_REACH_IN_CELLS = 2
_BLOCK_BITS = 2
_CIRCLE_CHORDS = 32


def cluster_within(
    layer: DataFrame, row_id: str, distance: float = 10.0, geom: str = "geom"
) -> DataFrame:
    """Cluster rows that have a geometry, adding ``cluster_id`` (the minimum integer id) and ``cluster_size``."""
    if distance <= 0:
        raise ValueError("The distance must be positive.")
    (only_points,) = inspect_layers(layer, geom=geom)
    binning = _Binning(distance, only_points)
    with_geometry = layer.where(geometry.is_present(geom))
    features = binning.features(with_geometry, row_id, geom)
    cells = stage_table(binning.summarize(features))
    labelled = with_component(
        cells,
        "id",
        connected_components(_find_cell_edges(binning, features, cells)),
        "cluster_id",
    )
    labelled = stage_table(
        labelled.select(col("cell").alias("_cell"), "cluster_id", "n_rows")
    )
    cluster_sizes = labelled.groupBy("cluster_id").agg(
        F.sum("n_rows").alias("cluster_size")
    )
    cell_clusters = salted_lookup_join(
        labelled.drop("n_rows"), cluster_sizes, ["cluster_id"]
    )
    first_vertex = geometry.first_vertex(geom)
    binned = with_geometry.withColumn(
        "_cell", binning.cell(first_vertex["x"], first_vertex["y"])
    )
    return salted_lookup_join(binned, cell_clusters, ["_cell"]).drop("_cell")


def cluster_summary(clustered: DataFrame, geom: str = "geom") -> DataFrame:
    """Compute ``n_features``, ``centroid`` and the minimum bounding circle for each cluster.

    The circle is returned as ``centre``, ``radius`` and a circumscribed polygon, ``circle``. The centroid
    is weighted by area, falling back to length and then point count when the total weight is zero.
    """
    weights = {
        "area": measures.area(geom),
        "length": measures.length(geom),
        "points": geometry.n_vertices(geom),
    }
    weighted = clustered.select(
        "cluster_id", geom, measures.centroid(geom).alias("at")
    ).withColumns(weights)
    sums = {"n_features": lit(1)} | {weight: col(weight) for weight in weights}
    sums |= {
        f"{weight}_{axis}": col(weight) * col("at")[axis]
        for weight in weights
        for axis in "xy"
    }
    parts = weighted.withColumns(sums).select(
        "cluster_id",
        topology.to_wkb_2d(geom).alias("shape"),
        projection.get_srid(geom).alias("srid"),
        *sums,
    )
    # A cluster has the same bounding circle as its convex hull, which can be aggregated in stages.
    hull = topology.convex_hull_all(collect_list("shape")).alias("shape")
    totals = reduce_shapes(
        parts, ["cluster_id", "srid"], hull, *(F.sum(name).alias(name) for name in sums)
    )

    x, y = (
        coalesce(*(try_divide(f"{weight}_{axis}", weight) for weight in weights))
        for axis in "xy"
    )
    srid, radius = col("srid"), col("fit.radius")
    centre = geometry.point("fit.x", "fit.y", srid)
    circle = topology.buffer(
        centre, radius / math.cos(math.pi / _CIRCLE_CHORDS), _CIRCLE_CHORDS // 4
    )
    return totals.withColumn("fit", topology.minimum_bounding_circle("shape")).select(
        "cluster_id",
        "n_features",
        geometry.point(x, y, srid).alias("centroid"),
        centre.alias("centre"),
        radius,
        when(radius > 0, circle).otherwise(centre).alias("circle"),
    )


def collect_cluster_geometries(
    clustered: DataFrame, row_id: str, geom: str = "geom"
) -> DataFrame:
    """Collect each cluster's geometries into a GEOMETRYCOLLECTION.

    Each cluster produces one or more rows of up to roughly ``SHAPES_PER_PART`` features, identified by
    ``part_no``, so that a city-sized cluster is never stored in a single value.
    """
    # The feature whose id equals cluster_id hashes to 0, so every cluster has a part 1.
    bucket_hash = xxhash64(col(row_id).cast("bigint")).bitwiseXOR(
        xxhash64("cluster_id")
    )
    part_no = pmod(bucket_hash, ceil(col("cluster_size") / SHAPES_PER_PART)) + 1
    sorted_rows = sort_array(
        collect_list(struct(row_id, col(geom)["members"].alias("members")))
    )
    collection = geometry.shape(
        geometry.COLLECTION,
        F.max(projection.get_srid(geom)),
        flatten(sorted_rows["members"]),
    )
    return clustered.groupBy("cluster_id", part_no.alias("part_no")).agg(
        collection.alias(geom)
    )


class _Binning:
    """Bins features into grid cells and compares them. Point layers use coordinates directly instead of WKB."""

    def __init__(self, distance: float, only_points: bool) -> None:
        self.distance = distance
        self.only_points = only_points
        self.form = ["x", "y"] if only_points else ["shape"]

    def cell(self, x: Column, y: Column, subdivisions: int = 0) -> Column:
        """Return the cell containing a point. Before subdivision, its diagonal is just under the distance threshold."""
        cell_size = self.distance * 0.707
        scale = 2.0**subdivisions
        return struct(
            floor(x / cell_size * scale).alias("column"),
            floor(y / cell_size * scale).alias("row"),
        )

    def features(self, layer: DataFrame, row_id: str, geom: str) -> DataFrame:
        """Return each feature's ``id``, first vertex, ``box``, ``cell`` and, for non-point layers, WKB ``shape``."""
        feature_id = col(row_id).alias("id")
        x = col("x")
        y = col("y")
        if self.only_points:
            features = positions(layer, geom, feature_id).withColumn(
                "box", boxes.box(x, y, x, y)
            )
        else:
            wkb = topology.to_wkb_2d(geom).alias("shape")
            bbox = boxes.bounds(geom).alias("box")
            features = positions(layer, geom, feature_id, wkb, bbox)
        return features.withColumn("cell", self.cell(x, y))

    def summarize(self, features: DataFrame) -> DataFrame:
        """Aggregate each cell's minimum ``id``, that feature's geometry as a sample, ``extent`` and row count.

        ``n_forms`` is an upper bound on the number of distinct geometries in the cell.
        """
        is_uniform = struct(*map(F.min, self.form)) == struct(*map(F.max, self.form))
        return features.groupBy("cell").agg(
            F.min("id").alias("id"),
            *(min_by(name, "id").alias(name) for name in self.form),
            boxes.union_agg("box").alias("extent"),
            count("*").alias("n_rows"),
            when(is_uniform, 1).otherwise(count("*")).alias("n_forms"),
        )

    def are_linked(self) -> Column:
        """Return whether features ``l`` and ``r`` are within the distance threshold."""
        if not self.only_points:
            return topology.distance_within(
                "l.shape", "r.shape", self.distance
            ).isNotNull()
        dx = col("l.x") - col("r.x")
        dy = col("l.y") - col("r.y")
        return sqrt(dx * dx + dy * dy) <= self.distance

    def verdicts(self, pairs: DataFrame, *edge_columns: Column | str) -> DataFrame:
        """Compare the samples of summarized cell pairs, dropping pairs that cannot be linked."""
        return (
            pairs.where(
                boxes.may_be_within_distance("l.extent", "r.extent", self.distance)
            )
            .select(
                *edge_columns,
                col("l.cell").alias("cell_a"),
                col("r.cell").alias("cell_b"),
                col("r.extent").alias("extent_b"),
                (greatest("l.n_forms", "r.n_forms") > 1).alias("has_others"),
                (least("l.n_forms", "r.n_forms") > SPARSE_CELL).alias("is_crowded"),
                evaluate_once(self.are_linked()).alias("is_linked"),
            )
            .where(col("is_linked") | col("has_others"))
        )


def _find_cell_edges(
    binning: _Binning, features: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return the edges between cells, identifying each cell by its minimum feature id."""
    if binning.only_points:
        neighbours = _pair_nearby_point_cells(cells)
        typical_size = 2 * binning.distance
    else:
        side = grid.profile_side(
            cells.withColumn("box", boxes.expand("extent", binning.distance / 2))
        )
        neighbours = grid.box_join(side, side, col("l.id") < col("r.id"))
        typical_size = side.typical_cell()
    locality = locality_key(
        "l.extent.xmin", "l.extent.ymin", typical_size * _CELLS_PER_NEIGHBOURHOOD
    )
    pairs = stage_table(
        binning.verdicts(
            neighbours, col("l.id").alias("a"), col("r.id").alias("b"), locality
        )
    )

    edges = []
    for subdivisions in range(_MAX_SUBDIVISIONS + 1):
        should_subdivide = col("is_crowded") & lit(subdivisions < _MAX_SUBDIVISIONS)
        confirmed_edges = pairs.where("is_linked").select("a", "b", "near")
        unresolved_pairs = pairs.where(~col("is_linked"))
        if subdivisions:
            unresolved_pairs = unresolved_pairs.join(
                confirmed_edges, ["a", "b"], "left_anti"
            )
        edges += [
            confirmed_edges,
            _compare_features(
                binning, unresolved_pairs.where(~should_subdivide), features
            ),
        ]
        dense_pairs = unresolved_pairs.where(should_subdivide)
        if dense_pairs.count() == 0:
            break
        features, pairs = _subdivide_cells(
            binning, dense_pairs, features, subdivisions + 1
        )
    return union_all(edges)


def _pair_nearby_point_cells(cells: DataFrame) -> DataFrame:
    """Pair each cell ``l`` with the cells ``r`` that sort after it in blocks within range.

    A block has 16 cells regardless of feature density, so this join needs no skew profiling or salting.
    """

    def get_block_index(axis: str, offset: int = 0) -> Column:
        return shiftright(col("cell")[axis] + offset, _BLOCK_BITS)

    block_columns = sequence(
        get_block_index("column"), get_block_index("column", _REACH_IN_CELLS)
    )
    block_rows = sequence(
        get_block_index("row", -_REACH_IN_CELLS),
        get_block_index("row", _REACH_IN_CELLS),
    )
    replicated = cells.withColumn("column", explode(block_columns)).withColumn(
        "row", explode(block_rows)
    )
    left = replicated.withColumn("block", xxhash64("column", "row")).alias("l")
    right = cells.withColumn(
        "block", xxhash64(get_block_index("column"), get_block_index("row"))
    ).alias("r")
    return left.join(
        right, (col("l.block") == col("r.block")) & (col("l.cell") < col("r.cell"))
    )


def _compare_features(
    binning: _Binning, pairs: DataFrame, features: DataFrame
) -> DataFrame:
    """Return the cell pairs that contain linked features. Assumes one cell in each pair is sparse."""
    cell_keys = pairs.select(
        explode(array(xxhash64("cell_a"), xxhash64("cell_b"))).alias("key")
    )
    candidates = features.join(cell_keys, xxhash64("cell") == col("key"), "left_semi")
    distinct_geoms = candidates.select("cell", "box", *binning.form).distinct()
    is_near_other_cell = boxes.may_be_within_distance(
        "l.box", "extent_b", binning.distance
    )
    with_left = _join_cell_contents(
        pairs, "cell_a", distinct_geoms.alias("l"), "l.cell"
    ).where(is_near_other_cell)
    linked = _join_cell_contents(
        with_left, "cell_b", distinct_geoms.alias("r"), "r.cell"
    ).where(binning.are_linked())
    return linked.select("a", "b", "near")


def _subdivide_cells(
    binning: _Binning, pairs: DataFrame, features: DataFrame, subdivisions: int
) -> tuple[DataFrame, DataFrame]:
    """Split the paired cells into quadrants and return the rebinned features and quadrant pairs."""
    parent_cells = pairs.select(
        explode(array("cell_a", "cell_b")).alias("cell")
    ).distinct()
    rebinned = stage_table(
        lookup_join(features, parent_cells, ["cell"], "left_semi")
        .withColumn("cell", binning.cell(col("x"), col("y"), subdivisions))
        .groupBy(*(name for name in features.columns if name != "id"))
        .agg(F.min("id").alias("id"))
    )
    parent = struct(
        *(shiftright(col("cell")[axis], 1).alias(axis) for axis in ("column", "row"))
    )
    quadrants = binning.summarize(rebinned).withColumn("parent", parent)
    with_left = _join_cell_contents(pairs, "cell_a", quadrants.alias("l"), "l.parent")
    quadrant_pairs = _join_cell_contents(
        with_left, "cell_b", quadrants.alias("r"), "r.parent"
    )
    return rebinned, stage_table(binning.verdicts(quadrant_pairs, "a", "b", "near"))


def _join_cell_contents(
    pairs: DataFrame, left_key: str, contents: DataFrame, right_key: str
) -> DataFrame:
    """Join pairs to the contents of one of their cells. The first join key is a hash, as structs are slow to sort."""
    return pairs.join(
        contents,
        (xxhash64(left_key) == xxhash64(right_key)) & (col(left_key) == col(right_key)),
    )
