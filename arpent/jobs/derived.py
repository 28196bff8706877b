"""Jobs that derive a new geometry or measurement from each feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_size, arrays_zip, col

from arpent.functions import boxes, geometry, measures, projection, topology
from arpent.jobs import sql
from arpent.jobs.outputs import save
from arpent.jobs.reports import describe_geometry
from arpent.jobs.tables import read_layer, read_table
from arpent.operators import derived
from arpent.plans.stages import spread

CATCHMENT_METRES = 100
LABEL_AREA_SHARE = 0.6


def add_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parcel's bounding box in longitude/latitude, for use by external tools."""
    with_bounds = derived.add_bounds(
        spread(read_table(spark, data_dir, "parcels")), projection.LON_LAT
    )
    return with_bounds.select(
        "gid",
        *(col("bounds")[i].alias(edge) for i, edge in enumerate(boxes.BOUND_FIELDS)),
    )


def add_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid parcel's centroid and save it alongside the geometry."""
    with_centroids = save(
        derived.add_centroids(spread(read_table(spark, data_dir, "parcels"))),
        "add_centroids",
    )
    return with_centroids.select("gid", *describe_geometry("x", "y", of="centroid"))


def add_interior_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save a point guaranteed to lie inside each valid parcel."""
    with_points = save(
        derived.add_interior_points(spread(read_table(spark, data_dir, "parcels"))),
        "add_interior_points",
    )
    has_point = col("interior_point").isNotNull().alias("has_point")
    return with_points.select(
        "gid", has_point, *describe_geometry("x", "y", of="interior_point")
    )


def ground_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ground length of base map roads, correcting for Web Mercator distortion away from the equator."""
    roads = read_layer(spark, data_dir, "map_features", "roads")
    return derived.add_ground_lengths(roads).select("id", "map_length", "ground_length")


GROUND_LENGTHS_SQL = f"""
WITH steps AS (SELECT *, sqrt((x1 - x0) ^ 2 + (y1 - y0) ^ 2) AS step FROM {sql.segments("map_features", "id")}),
centres AS (SELECT shape_id AS id, coalesce(sum(step * (y0 + y1) / 2) / nullif(sum(step), 0), 0) AS y
    FROM steps GROUP BY ALL)
SELECT id, {sql.LENGTH} AS map_length, map_length * cos(2 * atan(exp(y / 6378137)) - pi() / 2) AS ground_length
FROM map_features LEFT JOIN centres USING (id) WHERE layer = 'roads'
"""


def ground_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each valid map feature by a ground distance of 100 m."""
    buffers = derived.ground_buffers(
        _read_valid_features(spark, data_dir, "map_features"), CATCHMENT_METRES
    )
    return save(buffers, "ground_buffers").select(
        "id", "radius", *describe_geometry("area")
    )


def smooth_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the heat map polygons for display."""
    return _smooth_heat_zones(
        spark, data_dir, derived.LIGHT_SMOOTHING, "smooth_polygons"
    )


def smooth_polygons_boldly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify and smooth the heat map polygons for display at small scales."""
    return _smooth_heat_zones(
        spark, data_dir, derived.STRONG_SMOOTHING, "smooth_polygons_boldly"
    )


def oriented_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum rotated bounding rectangle of each building."""
    rectangles = derived.oriented_footprints(read_table(spark, data_dir, "buildings"))
    area = (col("long_side") * col("short_side")).alias("area")
    measure_cols = area, "long_side", "short_side", "centre_x", "centre_y", "angle"
    return save(rectangles, "oriented_footprints").select("gid", *measure_cols)


def shrink_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inset base map polygons, retaining more than 60% of their area, to keep labels away from edges."""
    polygons = _read_valid_features(spark, data_dir, "map_features").where(
        geometry.n_polygons("geom") > 0
    )
    inset_polygons = derived.shrink_layer(
        polygons.withColumn("area_before", measures.area("geom")), LABEL_AREA_SHARE
    )
    area_after = measures.area("geom").alias("area_after")
    return save(inset_polygons, "shrink_layer").select(
        "id", "area_before", "inset", area_after
    )


def build_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert three-vertex slip roads (start, middle, end) to circular arcs."""
    vertices = geometry.vertices("geom")
    n_distinct_points = array_size(
        array_distinct(arrays_zip(vertices["x"], vertices["y"]))
    )
    has_three_points = (
        (geometry.n_members("geom") == 1)
        & (array_size(vertices) == 3)
        & (n_distinct_points == 3)
    )
    slip_roads = read_table(spark, data_dir, "roads").where(
        (col("type") == "bretelle") & has_three_points
    )
    point_cols = ("start", "via", "end")
    points = {
        name: geometry.point(vertices[i]["x"], vertices[i]["y"], col("geom.srid"))
        for i, name in enumerate(point_cols)
    }
    arcs = save(
        derived.build_arcs(slip_roads.withColumns(points), *point_cols).drop(
            *point_cols
        ),
        "build_arcs",
    )
    return arcs.select(
        "gid", "radius", "sweep", *describe_geometry("n_vertices", "length")
    )


def _smooth_heat_zones(
    spark: SparkSession, data_dir: str, smoothing: derived.Smoothing, job_name: str
) -> DataFrame:
    smoothed = save(
        derived.smooth_polygons(
            _read_valid_features(spark, data_dir, "heat_zones"), smoothing
        ),
        job_name,
    )
    bbox = boxes.bounds("geom")
    width = (bbox["xmax"] - bbox["xmin"]).alias("width")
    height = (bbox["ymax"] - bbox["ymin"]).alias("height")
    return smoothed.select("gid", "range_id", *describe_geometry("area"), width, height)


def _read_valid_features(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return spread(read_table(spark, data_dir, table_name)).where(
        topology.is_present_and_valid("geom")
    )
