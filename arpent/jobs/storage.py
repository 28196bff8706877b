"""Jobs that store, export and document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from arpent.functions import geometry, measures
from arpent.jobs import sql
from arpent.jobs.outputs import get_output_folder, ensure_output_schema
from arpent.jobs.reports import describe_geometry
from arpent.jobs.reshaping import FILTER_BBOX_SQL, PARCEL_WINDOW
from arpent.jobs.tables import read_table
from arpent.operators.duplicates import dedupe_keep_first
from arpent.operators.reshaping import BBOX_COLUMN, filter_bbox
from arpent.sources import catalog, csv, parquet


def save_described_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish chambers as a catalog table with table and column comments, and return its metadata and statistics."""
    chambers = read_table(spark, data_dir, "chambers").select(
        "gid", "code_cov", "id_coord", "geom"
    )
    table = f"{ensure_output_schema(spark, get_output_folder(spark, 'save_described_table'), 'published')}.chambers"
    catalog.save_table(
        chambers, table, "Chambres d'accès", {"code_cov": "Code de la chambre"}
    )
    return catalog.describe_table(spark, table)


SAVE_DESCRIBED_TABLE_SQL = """
SELECT unnest(['gid', 'code_cov', 'id_coord', 'geom']) AS column_name, unnest([1, 2, 3, 4]) AS column_no,
    unnest([NULL, 'Code de la chambre']) AS column_description, 'Chambres d''accès' AS table_description,
    count(*) AS n_rows, unnest([count(gid), count(code_cov), count(id_coord), count(geom)]) AS n_filled
FROM chambers
"""


def write_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write addresses sorted by municipality so that municipality lookups scan fewer files."""
    addresses = read_table(spark, data_dir, "addresses")
    output_dir = get_output_folder(spark, "write_sorted")
    stored = parquet.write_sorted(
        addresses,
        output_dir,
        ["commune", "gid"],
        parquet.estimate_file_count(addresses),
    )
    return parquet.with_file_position(stored).select(
        "gid", "commune", "file_no", "row_no"
    )


def write_spatially_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write buildings with spatial clustering so that bounding box queries scan fewer files."""
    buildings = read_table(spark, data_dir, "buildings")
    output_dir = get_output_folder(spark, "write_spatially_clustered")
    stored = parquet.write_spatially_clustered(
        buildings, output_dir, "gid", parquet.estimate_file_count(buildings)
    )
    return parquet.with_file_position(stored).select(
        "gid", f"{BBOX_COLUMN}.*", "file_no"
    )


def read_stored_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parcels with spatial clustering, then sum area by land use in the query window, using data skipping."""
    parcels = read_table(spark, data_dir, "parcels")
    output_dir = get_output_folder(spark, "read_stored_window")
    stored = parquet.write_spatially_clustered(
        parcels, output_dir, "gid", parquet.estimate_file_count(parcels)
    )
    in_window = filter_bbox(stored, PARCEL_WINDOW, stored=True)
    return in_window.groupBy("nature").agg(
        count("*").alias("n_parcels"), F.sum(measures.area("geom")).alias("area")
    )


READ_STORED_WINDOW_SQL = f"""
SELECT nature, count(DISTINCT gid) AS n_parcels, sum({sql.member_area("member")}) AS area
FROM {sql.members("parcels")} SEMI JOIN ({FILTER_BBOX_SQL}) USING (gid) GROUP BY nature
"""


def split_addresses_by_cabinet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition addresses by street cabinet and return summary statistics for each partition."""
    output_dir = get_output_folder(spark, "split_addresses_by_cabinet")
    stored = parquet.split_by_value(
        read_table(spark, data_dir, "addresses"), "nom_sro", output_dir
    )
    return stored.groupBy("nom_sro").agg(
        count("*").alias("n_rows"),
        count_if(geometry.is_present("geom")).alias("n_located"),
        F.min("gid").alias("min_gid"),
        F.max("gid").alias("max_gid"),
    )


SPLIT_ADDRESSES_BY_CABINET_SQL = f"""
SELECT nom_sro, count(*) AS n_rows, count(*) FILTER ({sql.IS_PRESENT}) AS n_located, min(gid) AS min_gid,
    max(gid) AS max_gid
FROM addresses WHERE nom_sro IS NOT NULL GROUP BY nom_sro
"""


def dedupe_export_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate links, keeping the best-ranked one per ordered chamber pair, and export them as CSV."""
    lines = read_table(spark, data_dir, "network_lines")
    output_dir = get_output_folder(spark, "dedupe_export_links")
    deduplicated = dedupe_keep_first(
        lines, ["chambre_a", "chambre_b"], [col("classement").asc_nulls_last(), "gid"]
    )
    links = parquet.write_table(deduplicated, f"{output_dir}/links")
    return csv.export_csv(
        links,
        f"{output_dir}/export",
        ["gid", "chambre_a", "chambre_b", "classement", "compositio"],
    )


DEDUPE_EXPORT_LINKS_SQL = """
SELECT DISTINCT ON (chambre_a, chambre_b) gid, chambre_a, chambre_b, classement, compositio
FROM network_lines ORDER BY classement NULLS LAST, gid
"""


def export_layer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all roads, including geometries, as CSV for another database, then read them back and report metrics."""
    exported = csv.export_csv(
        read_table(spark, data_dir, "roads"),
        get_output_folder(spark, "export_layer_csv"),
    )
    return exported.select(
        "*", *describe_geometry("gtype", "srid", "n_vertices", "length")
    ).drop("geom")


EXPORT_LAYER_CSV_SQL = f"""
SELECT * EXCLUDE (geom), geom.gtype AS gtype, geom.srid AS srid, {sql.N_VERTICES} AS n_vertices, {sql.LENGTH} AS length
FROM roads
"""
