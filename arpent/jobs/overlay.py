"""Jobs that overlay two layers or dissolve a single layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat, count, lit, transform, when

from arpent.functions import boxes, geometry, measures
from arpent.functions.columns import total, zero_below
from arpent.jobs.outputs import get_output_folder, save
from arpent.jobs.reports import ZERO_TOLERANCE, describe_geometry
from arpent.jobs.tables import read_table
from arpent.operators import dissolve, overlay
from arpent.operators.reshaping import explode_members
from arpent.plans.stages import materialize
from arpent.sources import parquet

HIGH_DEMAND_CLASS = 4


def clip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip roads to heat zones, save the pieces, and return their total length and count per road-zone pair."""
    roads = read_table(spark, data_dir, "roads").select(
        col("gid").alias("road_gid"), "id", "type", "emprise", "geom"
    )
    zones = read_table(spark, data_dir, "heat_zones").select(
        col("gid").alias("zone_gid"), "geom"
    )
    id_cols = {
        "idligne": concat(lit("L"), "road_gid"),
        "idpolygone": concat(lit("P"), "zone_gid"),
    }
    pieces = materialize(
        explode_members(overlay.clip(roads, zones)).withColumns(id_cols)
    )
    stored = parquet.write_sorted(
        pieces,
        get_output_folder(spark, "clip_lines"),
        ["road_gid", "zone_gid", "member_no"],
    )
    length = zero_below(F.sum(measures.length("geom")), ZERO_TOLERANCE).alias("length")
    return stored.groupBy(*id_cols, "id", "type", "emprise").agg(
        length, count("*").cast("int").alias("n_pieces")
    )


def road_length_per_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum road length by municipality and right-of-way holder, clipping roads at municipal boundaries."""
    roads = read_table(spark, data_dir, "roads").select("emprise", "geom")
    communes = read_table(spark, data_dir, "communes").select("commune", "geom")
    clipped_roads = overlay.clip(roads, communes).select(
        "commune", "emprise", *describe_geometry("length")
    )
    nonzero_length = when(col("length") > ZERO_TOLERANCE, col("length"))
    agg_exprs = count(nonzero_length).alias("n_roads"), F.sum(nonzero_length).alias(
        "length"
    )
    return (
        clipped_roads.groupBy("commune", "emprise")
        .agg(*agg_exprs)
        .where(col("n_roads") > 0)
    )


def erase_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase high-demand heat zones from parcels and write the result with spatial clustering."""
    masks = read_table(spark, data_dir, "heat_zones").where(
        col("range_id") >= HIGH_DEMAND_CLASS
    )
    difference = materialize(
        overlay.erase(read_table(spark, data_dir, "parcels"), masks, "gid")
    )
    stored = parquet.write_spatially_clustered(
        difference, get_output_folder(spark, "erase_masks"), "gid", serial="fid"
    )
    all_areas = transform(
        geometry.members_of("geom", geometry.POLYGON), measures.member_size
    )
    areas = F.filter(all_areas, lambda area: area >= ZERO_TOLERANCE)
    with_areas = stored.withColumn("areas", when(col("n_masks").isNotNull(), areas))
    metrics = array_size("areas").alias("n_polygons"), total(col("areas")).alias("area")
    return with_areas.select("gid", "n_masks", *metrics)


def parcel_built_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair parcels and compute the area and fraction of each covered by buildings."""
    parcels = read_table(spark, data_dir, "parcels").select("gid", "geom")
    coverage = overlay.covered_area(
        parcels, read_table(spark, data_dir, "buildings"), "gid"
    )
    area = col("area")
    built_area = zero_below(col("covered_area"), ZERO_TOLERANCE)
    return coverage.where(area > 0).select(
        "gid", area, built_area.alias("built_area"), (built_area / area).alias("share")
    )


def dissolve_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve heat zones by demand class and return each resulting polygon's area, hole count and bounds."""
    dissolved = dissolve.dissolve_polygons(
        read_table(spark, data_dir, "heat_zones"), ["range_id"]
    )
    holes = F.filter(
        geometry.paths("geom"),
        lambda ring, i: (i > 0) & (measures.ring_area(ring) > ZERO_TOLERANCE),
    )
    bbox_cols = (
        boxes.bounds("geom")[field].alias(field) for field in boxes.BOUND_FIELDS
    )
    metrics = *describe_geometry("area"), array_size(holes).alias("n_holes"), *bbox_cols
    return save(dissolved, "dissolve_polygons").select("range_id", *metrics)
