"""Row-wise geometry transformations: members, type and SRID metadata, Z coordinates and reprojection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    get,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from arpent.functions import boxes, geometry, measures, projection, topology
from arpent.functions.boxes import Extent
from arpent.functions.columns import evaluate_once
from arpent.functions.geometry import POLYGON

BBOX_COLUMN = "bbox"


def filter_bbox(
    layer: DataFrame, window: Extent, geom: str = "geom", *, stored: bool = False
) -> DataFrame:
    """Keep the rows whose bounding box intersects ``window``, with that box as ``bbox``.

    Set ``stored`` for a layer read directly from ``write_spatially_clustered`` output to filter on the
    stored boxes, so that Parquet predicate pushdown skips data that cannot match.
    """
    if not stored:
        layer = layer.withColumn(BBOX_COLUMN, evaluate_once(boxes.bounds(geom)))
    return layer.where(boxes.intersects(BBOX_COLUMN, boxes.box(*window)))


def reproject(
    layer: DataFrame,
    srid: int,
    geom: str = "geom",
    default_srid: int = projection.LAMBERT_93,
) -> DataFrame:
    """Reproject every geometry to ``srid``. Geometries with SRID 0 are assumed to be in ``default_srid``."""
    return layer.withColumn(geom, projection.transform(geom, srid, default_srid))


def assign_srid(layer: DataFrame, srid: int, geom: str = "geom") -> DataFrame:
    """Set the SRID without transforming coordinates."""
    return layer.withColumn(geom, geometry.updated(geom, srid=srid))


def promote_to_multi(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Promote every single-part geometry to its MULTI type."""
    return layer.withColumn(geom, geometry.to_multi(geom))


def flatten_2d(
    layer: DataFrame, geom: str = "geom", *, explode: bool = False
) -> DataFrame:
    """Drop Z coordinates, and with ``explode`` also split geometries into their members."""
    return (explode_members(layer, geom) if explode else layer).withColumn(
        geom, geometry.force_2d(geom)
    )


def explode_members(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Return one row per member, numbered from 1 by ``member_no``. Null and empty geometries produce no rows."""
    # With a non-outer posexplode, Spark would infer a non-empty filter that recomputes a derived geometry.
    members = layer.select(
        "*", posexplode_outer(col(geom)["members"]).alias("_position", "_member")
    )
    members = members.where(col("_position").isNotNull())
    single_part = geometry.from_member("_member", col(geom)["srid"])
    return members.withColumns(
        {geom: single_part, "member_no": col("_position") + 1}
    ).drop("_position", "_member")


def explode_vertices(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Explode each geometry into rows of ``x``, ``y`` and ``z``, numbered by ``member_no`` and ``vertex_no``."""
    points = explode_members(layer, geom).select(
        "*", posexplode(geometry.vertices(geom)).alias("_position", "_v")
    )
    return points.select("*", (col("_position") + 1).alias("vertex_no"), "_v.*").drop(
        geom, "_position", "_v"
    )


def keep_first_member(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Reduce each geometry to its first member, as a single-part geometry. Empty geometries become null."""
    return layer.withColumn(
        geom, geometry.from_member(get(col(geom)["members"], 0), col(geom)["srid"])
    )


def keep_largest_member(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Reduce each geometry to its largest polygon, falling back to its longest line, then its first member.

    Ties go to the earliest member. The selected position is added as ``member_no``. Empty geometries become null.
    """

    def build_sort_key(part: Column, index: Column) -> Column:
        return struct(
            part["dim"],
            measures.member_size(part).alias("size"),
            (-index).alias("earliness"),
        )

    members = col(geom)["members"]
    largest_member_no = 1 - array_max(transform(members, build_sort_key))["earliness"]
    with_member_no = layer.withColumn(
        "member_no", when(geometry.n_members(geom) == 1, 1).otherwise(largest_member_no)
    )
    return with_member_no.withColumn(
        geom,
        geometry.from_member(get(members, col("member_no") - 1), col(geom)["srid"]),
    )


def drop_redundant_vertices(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Remove repeated and exactly collinear vertices without moving the rest, and promote geometries to MULTI."""
    return promote_to_multi(layer.withColumn(geom, topology.simplify(geom, 0)), geom)


def sieve_layer(layer: DataFrame, min_area: float, geom: str = "geom") -> DataFrame:
    """Keep only the rings that enclose more than ``min_area``, removing small polygons and filling small holes.

    The result is a MULTIPOLYGON, or null if no polygon is left.
    """

    def exceeds_min_area(ring: Column) -> Column:
        return measures.ring_area(ring) > min_area

    def remove_small_holes(part: Column) -> Column:
        return geometry.member(
            POLYGON,
            F.filter(
                part["rings"], lambda ring, index: (index == 0) | exceeds_min_area(ring)
            ),
        )

    large_polygons = F.filter(
        geometry.members_of(geom, POLYGON),
        lambda part: exceeds_min_area(part["rings"][0]),
    )
    sieved = geometry.updated(
        geom,
        gtype="MULTIPOLYGON",
        members=transform(large_polygons, remove_small_holes),
    )
    return layer.withColumn(geom, sieved).withColumn(
        geom, when(geometry.is_present(geom), col(geom))
    )
