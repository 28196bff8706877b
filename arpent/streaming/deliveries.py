"""Streaming ingestion from an inbox. Each delivered file is processed once, even if it arrives late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from arpent.functions import geometry, projection
from arpent.functions.columns import evaluate_once
from arpent.operators.reshaping import reproject
from arpent.operators.spatial_joins import join_points_to_zones, build_zone_index
from arpent.plans import grid
from arpent.sources import csv, geojson, inbox, parquet
from arpent.sources.layers import LayerSchema, prepare_features
from arpent.streaming.batches import (
    DEFAULT_FILES_PER_BATCH,
    MergedTable,
    start_batch_query,
)


def append_deliveries(
    spark: SparkSession,
    inbox_dir: str,
    schema_name: str,
    checkpoint_dir: str,
    srid: int = projection.LAMBERT_93,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    trigger_interval: str | None = None,
) -> tuple[StreamingQuery, LayerSchema]:
    """Append incoming GeoJSON files to their layer tables, reprojected to ``srid`` and promoted to MULTI."""
    layers = LayerSchema(spark, schema_name)
    features = prepare_features(
        inbox.stream_lines(spark, inbox_dir, geojson.EXTENSION, files_per_batch), srid
    )
    return (
        start_batch_query(features, checkpoint_dir, layers.append, trigger_interval),
        layers,
    )


def count_records_by_zone(
    inbox_dir: str,
    schema: StructType,
    group_cols: Sequence[str],
    zones: DataFrame,
    zone_id: str,
    target_dir: str,
    checkpoint_dir: str,
    *,
    srid: int = projection.LAMBERT_93,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    trigger_interval: str | None = None,
) -> tuple[StreamingQuery, MergedTable]:
    """Maintain ``n_records`` by zone and ``group_cols`` from a stream of CSV files with ``lon`` and ``lat`` columns.

    Each record is assigned the lowest zone ID that its point intersects in the ``srid`` coordinate system,
    or null if there is no match. Counts are stored in ``target_dir/counts``. Malformed lines are skipped
    individually and written to ``target_dir/rejects``.
    """
    spark = zones.sparkSession
    zone_index = build_zone_index(
        reproject(zones.dropna(subset=zone_id), srid),
        "geom",
        col(zone_id).alias("zone"),
    )
    records = csv.parse_records(
        inbox.stream_lines(spark, inbox_dir, csv.EXTENSION, files_per_batch), schema
    )
    keys = [zone_id, *group_cols]
    counts_schema = StructType(
        [zones.schema[zone_id], *records.select(*group_cols).schema]
    ).add("n_records", "long")
    total = F.sum("n_records").alias("n_records")
    table = MergedTable(
        spark,
        f"{target_dir}/counts",
        counts_schema,
        lambda counts: counts.groupBy(*keys).agg(total),
    )
    table.claim(checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = inbox.drop_headers(batch_df)
        is_rejected = col("reason").isNotNull()
        rejects = lines.where(is_rejected).select(
            "delivery", "file_name", "content", "reason"
        )
        parquet.replace_partitions(
            rejects.withColumn("batch", lit(batch_id)),
            f"{target_dir}/rejects",
            ["batch"],
        )
        zone_counts = _assign_zones(
            lines.where(~is_rejected), group_cols, zone_index, srid
        ).withColumnRenamed("zone", zone_id)
        table.merge(batch_id, zone_counts.select(*counts_schema.names))

    return (
        start_batch_query(records, checkpoint_dir, process_batch, trigger_interval),
        table,
    )


def _assign_zones(
    records: DataFrame, group_cols: Sequence[str], zone_index: grid.JoinSide, srid: int
) -> DataFrame:
    """Count records by point and ``group_cols``, assigning each point its lowest intersecting ``zone``."""
    lon, lat = col("lon"), col("lat")
    projected_vertex = projection.transform_vertex(
        geometry.vertex(lon, lat), projection.LON_LAT, srid
    )
    point = evaluate_once(
        when((F.abs(lon) <= 180) & (F.abs(lat) < 90), projected_vertex)
    ).alias("at")
    points = records.select(*group_cols, point).select(*group_cols, "at.x", "at.y")
    combined_df = points.unionByName(
        join_points_to_zones(points, zone_index).select("l.*", "zone"),
        allowMissingColumns=True,
    )
    zone = col("zone")
    return combined_df.groupBy(*points.columns).agg(
        F.min(zone).alias("zone"), count_if(zone.isNull()).alias("n_records")
    )
