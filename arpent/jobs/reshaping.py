"""Jobs that transform a layer's geometry members, types, SRIDs, vertices or coordinate system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from arpent.functions import geometry, projection, topology
from arpent.functions.boxes import Extent
from arpent.jobs import sql
from arpent.jobs.outputs import get_output_folder, save
from arpent.jobs.reports import describe_geometry
from arpent.jobs.tables import read_table
from arpent.operators import reshaping
from arpent.operators.comparisons import union_all
from arpent.sources.parquet import write_table

PARCEL_WINDOW = Extent(500_000, 6_400_000, 700_000, 6_600_000)
SMALL_AREA_THRESHOLD = 20


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the parcels whose bounding box intersects the query window."""
    in_window = reshaping.filter_bbox(
        read_table(spark, data_dir, "parcels"), PARCEL_WINDOW
    )
    return in_window.select("gid", f"{reshaping.BBOX_COLUMN}.*")


FILTER_BBOX_SQL = f"""
SELECT * FROM (SELECT gid, {sql.BOUNDS} FROM parcels)
WHERE xmin <= 700000 AND xmax >= 500000 AND ymin <= 6600000 AND ymax >= 6400000
"""


def flatten_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the chambers into single points without heights, noting which had one."""
    points = reshaping.explode_members(read_table(spark, data_dir, "chambers"))
    points_2d = reshaping.flatten_2d(
        points.withColumn("had_z", geometry.first_vertex("geom")["z"].isNotNull())
    )
    return save(points_2d, "flatten_2d").select(
        "gid", "member_no", *describe_geometry("gtype", "srid", "x", "y", "z"), "had_z"
    )


FLATTEN_2D_SQL = f"""
SELECT gid, member_no::INT AS member_no, 'POINT' AS gtype, geom.srid AS srid, member.rings[1][1].x AS x,
    member.rings[1][1].y AS y, NULL::DOUBLE AS z, member.rings[1][1].z IS NOT NULL AS had_z
FROM {sql.members("chambers")}
"""


def assign_srid_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each chamber's SRID to Lambert-93 and promote it to a multipoint, leaving coordinates unchanged."""
    with_srid = reshaping.assign_srid(
        read_table(spark, data_dir, "chambers"), projection.LAMBERT_93
    )
    multipoints = save(reshaping.promote_to_multi(with_srid), "assign_srid_and_promote")
    return multipoints.select(
        "gid", *describe_geometry("gtype", "srid", "n_members", "x", "y", "z")
    )


ASSIGN_SRID_AND_PROMOTE_SQL = f"""
SELECT gid, 'MULTI' || replace(geom.gtype, 'MULTI', '') AS gtype, if(geom IS NULL, NULL, 2154) AS srid,
    len(geom.members)::INT AS n_members, {sql.FIRST_VERTEX}.x AS x, {sql.FIRST_VERTEX}.y AS y, {sql.FIRST_VERTEX}.z AS z
FROM chambers
"""


def explode_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode buildings into single polygons with the Lambert-93 SRID, copying attributes to each row."""
    polygons = reshaping.explode_members(read_table(spark, data_dir, "buildings"))
    stored = save(
        reshaping.assign_srid(polygons, projection.LAMBERT_93), "explode_buildings"
    )
    metrics = describe_geometry("gtype", "srid", "n_holes", "n_vertices", "area")
    return stored.select("gid", "member_no", "id", "hauteur", "desti_dom", *metrics)


EXPLODE_BUILDINGS_SQL = f"""
SELECT gid, member_no::INT AS member_no, id, hauteur, desti_dom, 'POLYGON' AS gtype, 2154 AS srid,
    len(member.rings)::INT - 1 AS n_holes, len(flatten(member.rings))::INT AS n_vertices,
    {sql.member_area("member")} AS area
FROM {sql.members("buildings")}
"""


def keep_first_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each road to a single linestring by keeping its first member."""
    n_dropped = when(geometry.is_present("geom"), geometry.n_members("geom") - 1)
    first_members = reshaping.keep_first_member(
        read_table(spark, data_dir, "roads").withColumn("n_dropped", n_dropped)
    )
    return save(first_members, "keep_first_member").select(
        "gid", *describe_geometry("gtype", "n_vertices", "length"), "n_dropped"
    )


KEEP_FIRST_MEMBER_SQL = f"""
SELECT gid, if(kept IS NULL, NULL, 'LINESTRING') AS gtype, len(kept.rings[1])::INT AS n_vertices,
    {sql.member_length("kept")} AS length, nullif(len(geom.members), 0)::INT - 1 AS n_dropped
FROM (SELECT *, geom.members[1] AS kept FROM roads)
"""


def keep_largest_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each map feature's largest polygon, falling back to its longest line."""
    largest_members = save(
        reshaping.keep_largest_member(read_table(spark, data_dir, "map_features")),
        "keep_largest_member",
    )
    return largest_members.select(
        "id", "member_no", *describe_geometry("gtype", "n_vertices", "area", "length")
    )


KEEP_LARGEST_MEMBER_SQL = f"""
WITH kept AS (
    SELECT DISTINCT ON (id) id, member_no::INT AS member_no,
        ['POINT', 'LINESTRING', 'POLYGON'][member.dim + 1] AS gtype,
        len(flatten(member.rings))::INT AS n_vertices, {sql.member_area("member")} AS area,
        {sql.member_length("member")} AS length
    FROM {sql.members("map_features")} ORDER BY id, member.dim DESC, area DESC, length DESC, member_no)
SELECT * FROM (SELECT id FROM map_features) LEFT JOIN kept USING (id)
"""


def drop_redundant_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated and collinear vertices from roads without changing their shape."""
    roads = read_table(spark, data_dir, "roads").withColumn(
        "n_before", geometry.n_vertices("geom")
    )
    simplified = save(
        reshaping.drop_redundant_vertices(roads), "drop_redundant_vertices"
    )
    n_after = geometry.n_vertices("geom").alias("n_after")
    return simplified.select(
        "gid",
        *describe_geometry("gtype"),
        "n_before",
        n_after,
        *describe_geometry("length"),
    )


def sieve_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove small polygons and fill small holes in valid parcels."""
    parcels = read_table(spark, data_dir, "parcels").where(
        topology.is_present_and_valid("geom")
    )
    sieved = save(reshaping.sieve_layer(parcels, SMALL_AREA_THRESHOLD), "sieve_layer")
    return sieved.select("gid", *describe_geometry("n_polygons", "n_holes", "area"))


def reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject roads to longitude/latitude and Web Mercator, write both tables, and return their vertices."""
    roads = read_table(spark, data_dir, "roads")
    output_dir = get_output_folder(spark, "reproject")
    target_srids = (projection.LON_LAT, projection.WEB_MERCATOR)
    reprojected = union_all(
        [
            write_table(reshaping.reproject(roads, srid), f"{output_dir}/{srid}")
            for srid in target_srids
        ]
    )
    vertices = reshaping.explode_vertices(
        reprojected.select("gid", *describe_geometry("srid"), "geom")
    )
    return vertices.select("gid", "srid", "member_no", "vertex_no", "x", "y")
