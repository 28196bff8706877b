"""Jobs that audit and repair geometries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from arpent.functions import geometry, projection
from arpent.functions.columns import is_true
from arpent.functions.geometry import COLLECTION
from arpent.jobs.outputs import get_output_folder, save
from arpent.jobs.reports import describe_geometry
from arpent.jobs.tables import read_table
from arpent.operators import quality
from arpent.operators.comparisons import union_with_source_tag
from arpent.operators.quality import WAS_INVALID
from arpent.plans.stages import spread
from arpent.sources.parquet import replace_table, write_table


def enforce_geometry_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the buildings that are not multipolygons with the Lambert-93 SRID."""
    buildings = read_table(spark, data_dir, "buildings")
    violations = quality.enforce_geometry_type(
        buildings, "MultiPolygon", projection.LAMBERT_93
    )
    return violations.select(
        "gid", *describe_geometry("gtype", "srid"), "wrong_type", "wrong_srid"
    )


ENFORCE_GEOMETRY_TYPE_SQL = """
SELECT gid, geom.gtype AS gtype, geom.srid AS srid, upper(gtype) <> 'MULTIPOLYGON' AS wrong_type,
    srid <> 2154 AS wrong_srid
FROM buildings WHERE wrong_type OR wrong_srid
"""


def audit_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parcels whose geometry is invalid, is missing, or would contain line artifacts after repair."""
    return quality.audit_geometry(_read_parcels(spark, data_dir))


def invalid_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason and location of the validity error for each invalid parcel."""
    return quality.explain_invalid_geometries(
        read_table(spark, data_dir, "parcels"), "gid"
    )


def quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route invalid parcels to a separate quarantine table."""
    output_dir = get_output_folder(spark, "quarantine_invalid")
    split = quality.quarantine_invalid(_read_parcels(spark, data_dir))
    stored = {
        name: write_table(df, f"{output_dir}/{name}")
        for name, df in split._asdict().items()
    }
    return union_with_source_tag(stored, "destination").select(
        "gid", "destination", "commune", *describe_geometry("gtype", "n_vertices")
    )


def repair_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid parcels, preserving all of their linework."""
    repaired = save(
        quality.repair_invalid(_read_parcels(spark, data_dir)), "repair_invalid"
    )
    return repaired.select(
        "gid",
        WAS_INVALID,
        *describe_geometry("n_polygons", "n_holes", "area", "length"),
    )


def repair_to_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid parcels into multipolygons, discarding non-polygon members."""
    repaired = save(
        quality.repair_to_polygons(_read_parcels(spark, data_dir)), "repair_to_polygons"
    )
    metrics = describe_geometry("gtype", "n_members", "area", "length")
    return repaired.select("gid", col(WAS_INVALID).alias("repaired"), *metrics)


def polygons_from_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert parcels that are geometry collections to multipolygons without redundant vertices."""
    parcels = _read_parcels(spark, data_dir).withColumn(
        "was_collection", is_true(col("geom.gtype") == COLLECTION)
    )
    converted = quality.repair_to_polygons(
        parcels, where=col("was_collection"), simplify=True
    )
    metrics = describe_geometry("gtype", "area", "length")
    return save(converted, "polygons_from_collections").select(
        "gid", "was_collection", *metrics
    )


def repair_zero_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid parcels with a zero-width buffer, which is fast but may lose area."""
    repaired = save(
        quality.repair_zero_buffer(_read_parcels(spark, data_dir)), "repair_zero_buffer"
    )
    return repaired.select(
        "gid",
        WAS_INVALID,
        *describe_geometry("gtype", "n_polygons", "area", "is_valid"),
    )


def repair_and_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair parcels and explode them into one row per valid polygon, each with a new ID."""
    polygons = save(
        quality.repair_and_explode(_read_parcels(spark, data_dir), "gid"),
        "repair_and_explode",
    )
    return polygons.select(
        "new_id", "gid", "nature", *describe_geometry("n_holes", "area")
    )


def salvage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the lines that a polygon-only repair would discard, and return their count and length per parcel."""
    lines = quality.repair_and_explode(
        _read_parcels(spark, data_dir), "gid", dim=geometry.LINE
    )
    line_lengths = save(lines, "salvage_lines").select(
        "gid", *describe_geometry("length")
    )
    return line_lengths.groupBy("gid").agg(
        count("*").alias("n_lines"), F.sum("length").alias("length")
    )


def repair_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair parcels and drop null geometries and redundant vertices, auditing before and after."""
    repaired = save_repaired(
        _read_parcels(spark, data_dir),
        "gid",
        "geom",
        get_output_folder(spark, "repair_layer"),
    )
    n_vertices = (
        when(geometry.n_polygons("geom") > 0, geometry.n_vertices("geom"))
        .otherwise(0)
        .alias("n_vertices")
    )
    metrics = (
        *describe_geometry("gtype", "n_polygons"),
        n_vertices,
        *describe_geometry("area", "is_valid"),
    )
    return repaired.select("gid", WAS_INVALID, *metrics)


def save_repaired(
    layer: DataFrame, row_id: str, geom: str, output_dir: str
) -> DataFrame:
    """Repair a layer, write the ``audits``, ``reasons`` and ``layer`` tables, and return the repaired layer."""
    result = quality.repair_layer(layer, row_id, geom=geom)
    replace_table(result.audits, f"{output_dir}/audits")
    replace_table(result.reasons, f"{output_dir}/reasons")
    return write_table(result.layer, f"{output_dir}/layer")


def conform_building_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform buildings to a single geometry type, with the supplier ID as primary key."""
    buildings = spread(read_table(spark, data_dir, "buildings"))
    output_dir = get_output_folder(spark, "conform_building_layer")
    with_status = store_conformed(buildings, "id", projection.LAMBERT_93, output_dir)
    return with_status.select(
        "gid",
        "id",
        "status",
        *describe_geometry("n_polygons", "n_vertices", "area", of="conformed"),
    )


def store_conformed(
    layer: DataFrame, key: str, srid: int, output_dir: str, row_id: str = "gid"
) -> DataFrame:
    """Conform a polygon layer, writing accepted rows to ``kept`` and rejected rows unchanged to ``quarantine``."""
    with_status = quality.conform_layer(layer, key, row_id, srid)
    is_accepted = col("status") == quality.KEPT
    replace_table(
        with_status.where(is_accepted)
        .withColumn("geom", col("conformed"))
        .select(*layer.columns),
        f"{output_dir}/kept",
    )
    replace_table(
        with_status.where(~is_accepted).drop("conformed"), f"{output_dir}/quarantine"
    )
    return with_status


def _read_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "parcels"))
