"""Jobs that run spatial joins and proximity queries between two layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from arpent.functions.columns import zero_below
from arpent.jobs import sql
from arpent.jobs.outputs import save
from arpent.jobs.reports import ZERO_TOLERANCE
from arpent.jobs.tables import read_layer, read_table, table_path, table_schema
from arpent.operators import proximity, spatial_joins
from arpent.plans.stages import materialize
from arpent.sources.relations import ParquetRelation, Relation

NEAREST_BUILDING_METRES = 1000
PLACE_TO_ROAD_METRES = 500
NETWORK_REACH_METRES = 25

_ADDRESSES_IN_PARCELS = sql.points_in_shapes("addresses", "parcels", "gid")


def spatial_join_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each address to every parcel it intersects, including on the boundary."""
    addresses = read_table(spark, data_dir, "addresses").select(
        col("gid").alias("address_gid"), "geom"
    )
    parcels = read_table(spark, data_dir, "parcels").select(
        col("gid").alias("parcel_gid"), "geom"
    )
    return spatial_joins.spatial_join(addresses, parcels)


SPATIAL_JOIN_POINTS_SQL = (
    f"SELECT gid AS address_gid, shape_id AS parcel_gid FROM {_ADDRESSES_IN_PARCELS}"
)


def spatial_join_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each building to every parcel it intersects, including on the boundary."""
    buildings = read_table(spark, data_dir, "buildings").select(
        col("gid").alias("building_gid"), "geom"
    )
    parcels = read_table(spark, data_dir, "parcels").select(
        col("gid").alias("parcel_gid"), "geom"
    )
    return spatial_joins.spatial_join(buildings, parcels)


def addresses_outside_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and save the addresses that do not intersect any parcel."""
    addresses = read_table(spark, data_dir, "addresses").select(
        "gid", "st_address", "city", "st_num", "geom"
    )
    unmatched = spatial_joins.spatial_anti_join(
        addresses, read_table(spark, data_dir, "parcels")
    )
    return save(unmatched, "addresses_outside_parcels").drop("geom")


ADDRESSES_OUTSIDE_PARCELS_SQL = f"""
SELECT gid, st_address, city, st_num FROM addresses ANTI JOIN {_ADDRESSES_IN_PARCELS} USING (gid)
"""


def addresses_per_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses located in each municipality, and those with a mismatched municipality code."""
    communes = read_table(spark, data_dir, "communes")
    addresses = read_table(spark, data_dir, "addresses").select(
        col("commune").alias("declared"), "geom"
    )
    is_mismatch = ~col("declared").eqNullSafe(col("commune"))
    counts = (
        spatial_joins.spatial_join(addresses, communes.select("commune", "geom"))
        .groupBy("commune")
        .agg(
            count("*").alias("n_addresses"),
            count_if(is_mismatch).alias("n_misdeclared"),
        )
    )
    return communes.select("commune", "nom").join(counts, "commune", "left").fillna(0)


ADDRESSES_PER_COMMUNE_SQL = f"""
SELECT c.commune, c.nom, count(gid) AS n_addresses,
    count(gid) FILTER (a.commune IS DISTINCT FROM c.commune) AS n_misdeclared
FROM communes AS c
LEFT JOIN {sql.points_in_shapes("addresses", "communes", "commune")} ON shape_id = c.commune
LEFT JOIN addresses AS a USING (gid)
GROUP BY ALL
"""


def transfer_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each parcel's use (``nature``) from the intersecting address with the lowest ``gid``."""
    parcels, addresses = (
        read_table(spark, data_dir, name) for name in ("parcels", "addresses")
    )
    updated = spatial_joins.transfer_attribute(
        parcels, addresses, ["nature"], "gid", "gid"
    )
    return save(updated, "transfer_attribute").select("gid", "nature", "source_gid")


TRANSFER_ATTRIBUTE_SQL = f"""
WITH sources AS (SELECT shape_id, min(gid) AS source_gid FROM {_ADDRESSES_IN_PARCELS} GROUP BY ALL)
SELECT p.gid, if(source_gid IS NULL, p.nature, a.nature) AS nature, source_gid
FROM parcels AS p LEFT JOIN sources ON shape_id = p.gid LEFT JOIN addresses AS a ON a.gid = source_gid
"""


def nearest_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest building within 1000 m of each address."""
    addresses = read_table(spark, data_dir, "addresses").select(
        col("gid").alias("address_gid"), "geom"
    )
    buildings = read_table(spark, data_dir, "buildings")
    nearest = proximity.nearest_feature(
        addresses, buildings, "gid", NEAREST_BUILDING_METRES
    )
    distance = zero_below(col("distance"), ZERO_TOLERANCE).alias("distance")
    return nearest.select(
        "address_gid", col("nearest_gid").alias("building_gid"), distance
    )


NEAREST_FEATURE_SQL = f"""
WITH gaps AS (
    SELECT gid, shape_id, {sql.SEGMENT_DISTANCE} AS gap
    FROM {sql.points("addresses")}
    JOIN (SELECT gid AS shape_id, {sql.BOUNDS} FROM buildings)
        ON x BETWEEN xmin - 1001 AND xmax + 1001 AND y BETWEEN ymin - 1001 AND ymax + 1001
    JOIN {sql.segments("buildings", "gid")} USING (shape_id)
    UNION ALL SELECT *, 0 FROM {sql.points_in_shapes("addresses", "buildings", "gid")}),
tied AS (
    SELECT gid, shape_id, min(gap) AS least_gap FROM gaps WHERE gap <= 1000 GROUP BY gid, shape_id
    QUALIFY least_gap <= min(least_gap) OVER (PARTITION BY gid) + 0.000001)
SELECT gid AS address_gid, min(shape_id) AS building_gid,
    arg_min(if(least_gap < 0.001, 0, least_gap), shape_id) AS distance
FROM tied GROUP BY gid
"""


def ground_distance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join base map places to the roads within a ground distance of 500 m."""
    places = read_layer(spark, data_dir, "map_features", "city_points").select(
        col("id").alias("place_id"), "geom"
    )
    roads = read_layer(spark, data_dir, "map_features", "roads").select(
        col("id").alias("road_id"), "geom"
    )
    pairs = spatial_joins.ground_distance_join(places, roads, PLACE_TO_ROAD_METRES)
    return pairs.withColumn(
        "ground_metres", zero_below(col("ground_metres"), ZERO_TOLERANCE)
    )


GROUND_DISTANCE_JOIN_SQL = f"""
SELECT place_id, road_id, if(metres < 0.001, 0, metres) AS ground_metres
FROM (
    SELECT id AS place_id, shape_id AS road_id, min({sql.SEGMENT_DISTANCE} / cosh(y / 6378137)) AS metres
    FROM {sql.points("(FROM map_features WHERE layer = 'city_points')")},
        {sql.segments("(FROM map_features WHERE layer = 'roads')", "id")}
    GROUP BY ALL)
WHERE metres <= 500
"""


def network_reach_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each street cabinet's addresses within 25 m of an in-service trench."""
    trenches = read_layer(spark, data_dir, "network_lines", "trench").where(
        col("phase") == "en service"
    )
    addresses = read_table(spark, data_dir, "addresses")
    coverage = proximity.compute_network_coverage(
        addresses, trenches, NETWORK_REACH_METRES, ["nom_sro"]
    )
    return coverage.withColumnRenamed("n_rows", "n_addresses")


NETWORK_REACH_SHARE_SQL = f"""
WITH reached AS (
    SELECT DISTINCT gid AS reached_gid
    FROM {sql.points("addresses")},
        {sql.segments("(FROM network_lines WHERE layer = 'trench' AND phase = 'en service')", "gid")}
    WHERE {sql.SEGMENT_DISTANCE} <= 25)
SELECT nom_sro, count(*) AS n_addresses, count(reached_gid) AS n_reached, 100 * n_reached / n_addresses AS percentage
FROM addresses LEFT JOIN reached ON gid = reached_gid GROUP BY nom_sro
"""


def roads_in_opportunity_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roads fully contained in a municipality with a rollout programme."""
    sources = (
        ParquetRelation(table_path(data_dir, name), table_schema(name))
        for name in ("roads", "communes")
    )
    return create_programme_roads_view(
        spark, *sources, "roads_in_opportunity_communes"
    ).drop("geom")


def create_programme_roads_view(
    spark: SparkSession, roads: Relation, communes: Relation, view_name: str
) -> DataFrame:
    """Create a temp view of the roads in rollout municipalities, with geometries, from the current source data.

    Either source may be an external database. Such sources are materialized because the join scans each side twice.
    """
    features = roads.read(spark).select("gid", "id", "type", "emprise", "geom")
    zones = communes.read(spark).where(col("opp").isNotNull()).select("commune", "geom")
    features = materialize(features) if roads.is_live else features
    zones = materialize(zones) if communes.is_live else zones
    contained = spatial_joins.containment_join(
        features.withColumn("road", col("geom")), zones
    )
    contained.select(
        "gid", "commune", "id", "type", "emprise", col("road").alias("geom")
    ).createOrReplaceTempView(view_name)
    return spark.table(view_name)
