"""Data profiling jobs for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from arpent.jobs import sql
from arpent.jobs.tables import LAYERS, read_table
from arpent.operators import summaries
from arpent.operators.comparisons import union_with_source_tag

HIGH_ELEVATION = 2000
CODES_PER_PART = 20
ADDRESS_TEXT_COLUMNS = (
    "identifiant",
    "st_num",
    "st_address",
    "city",
    "commune",
    "nom_sro",
    "nature",
)


def geometry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty and multipart geometries in each layer, by geometry type and SRID."""
    layers = {name: read_table(spark, data_dir, name).select("geom") for name in LAYERS}
    return summaries.geometry_profile(
        union_with_source_tag(layers, "table_name"), keys=["table_name"]
    )


GEOMETRY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, geom.gtype AS gtype, geom.srid AS srid, count(*) AS n_rows,
        count(geom) AS n_shapes, count(*) FILTER (len(geom.members) = 0) AS n_empty,
        count(*) FILTER (len(geom.members) > 1) AS n_multi
    FROM {name} GROUP BY ALL"""
    for name in LAYERS
)


def multipart_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the multipart features in each network layer, which would not convert intact to single linestrings."""
    return summaries.count_multipart_geometries(
        read_table(spark, data_dir, "network_lines"), keys=["layer"]
    )


MULTIPART_CENSUS_SQL = """
SELECT layer, count(*) AS n_rows, count(geom) AS n_shapes, count(*) FILTER (len(geom.members) = 0) AS n_empty,
    count(*) FILTER (len(geom.members) > 1) AS n_multi
FROM network_lines GROUP BY layer
"""


def layer_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of each layer in its native coordinate system."""
    extents = {
        name: summaries.layer_extent(read_table(spark, data_dir, name))
        for name in LAYERS
    }
    return union_with_source_tag(extents, "table_name").select(
        "table_name", "xmin", "ymin", "xmax", "ymax"
    )


LAYER_EXTENT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, min(v.x) AS xmin, min(v.y) AS ymin, max(v.x) AS xmax, max(v.y) AS ymax
    FROM (SELECT unnest({sql.VERTICES}) AS v FROM {name})"""
    for name in LAYERS
)


def conditional_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each municipality's buildings with an elevation of at least 2000 m."""
    buildings = read_table(spark, data_dir, "buildings")
    percentages = summaries.compute_match_percentage(
        buildings, ["commune"], col("elevation") >= HIGH_ELEVATION
    )
    return percentages.withColumnRenamed("n_matching", "n_high")


CONDITIONAL_SHARE_SQL = """
SELECT commune, count(*) AS n_rows, count(*) FILTER (elevation >= 2000) AS n_high, 100 * n_high / n_rows AS percentage
FROM buildings GROUP BY commune
"""


def collect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each opportunity's chamber codes into a sorted array."""
    collected = summaries.collect_values(
        read_table(spark, data_dir, "chambers"), "code_cov", ["id_coord"]
    )
    n_values = array_size("values").cast("bigint").alias("n_values")
    return collected.select("id_coord", col("values").alias("codes"), n_values)


COLLECT_VALUES_SQL = """
SELECT id_coord, list(code_cov ORDER BY code_cov NULLS LAST) AS codes, count(*) AS n_values FROM chambers GROUP BY ALL
"""


def collect_values_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each opportunity's sorted chamber codes into arrays of at most 20 elements."""
    chambers = read_table(spark, data_dir, "chambers")
    chunks = summaries.collect_values_in_parts(
        chambers, "code_cov", ["id_coord"], CODES_PER_PART
    )
    n_values = array_size("values").cast("bigint").alias("n_values")
    return chunks.select("id_coord", "part_no", col("values").alias("codes"), n_values)


COLLECT_VALUES_IN_PARTS_SQL = """
SELECT id_coord, (place + 19) // 20 AS part_no, list(code_cov ORDER BY place) AS codes, count(*) AS n_values
FROM (SELECT *, row_number() OVER (PARTITION BY id_coord ORDER BY code_cov NULLS LAST) AS place FROM chambers)
GROUP BY ALL
"""


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate null, cardinality and length statistics for each text column of the addresses table."""
    return summaries.column_statistics(
        read_table(spark, data_dir, "addresses"), ADDRESS_TEXT_COLUMNS
    )
