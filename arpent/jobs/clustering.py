"""Jobs that cluster features by distance (single linkage)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from arpent.functions import topology
from arpent.jobs import sql
from arpent.jobs.outputs import save
from arpent.jobs.reports import describe_geometry
from arpent.jobs.tables import read_table
from arpent.operators import clusters
from arpent.plans.lookups import lookup_join
from arpent.plans.stages import spread, stage_table

MAX_GAP_METRES = 10.0


def cluster_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each address to a single-linkage cluster, linking points at most 10 m apart."""
    addresses = read_table(spark, data_dir, "addresses")
    return clusters.cluster_within(addresses, "gid", MAX_GAP_METRES).select(
        "gid", "cluster_id", "cluster_size"
    )


CLUSTER_WITHIN_SQL = f"""
WITH RECURSIVE spots AS (SELECT x, y, min(gid) AS spot FROM {sql.points("addresses")} GROUP BY ALL),
links AS (
    SELECT a.spot AS a, b.spot AS b FROM spots AS a JOIN spots AS b ON b.x BETWEEN a.x - 11 AND a.x + 11
    WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 10),
reach(spot, origin) AS (
    SELECT spot, spot FROM spots UNION SELECT b, origin FROM reach JOIN links ON spot = a WHERE origin < b),
labels AS (SELECT spot, min(origin) AS cluster_id FROM reach GROUP BY ALL)
SELECT gid, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM {sql.points("addresses")} JOIN spots USING (x, y) JOIN labels USING (spot)
"""


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster valid buildings, linking those at most 10 m apart, and summarize each cluster.

    Writes one table keyed by ``cluster_id`` and ``part_no``. Each row holds a size-limited chunk of the cluster's
    geometries, plus the centroid and minimum bounding circle of the whole cluster.
    """
    buildings = (
        spread(read_table(spark, data_dir, "buildings"))
        .select("gid", "geom")
        .where(topology.is_present_and_valid("geom"))
    )
    clustered = clusters.cluster_within(stage_table(buildings), "gid", MAX_GAP_METRES)
    geometries = clusters.collect_cluster_geometries(clustered, "gid")
    cluster_parts = lookup_join(
        geometries, clusters.cluster_summary(clustered), ["cluster_id"]
    )
    saved = save(cluster_parts, "cluster_summary")
    return saved.where(col("part_no") == 1).select(
        "cluster_id",
        col("n_features").alias("n_buildings"),
        *describe_geometry("x", "y", of="centroid", prefix="centroid_"),
        *describe_geometry("x", "y", of="centre", prefix="circle_"),
        "radius",
    )
