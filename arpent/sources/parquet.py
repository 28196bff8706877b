"""Parquet readers, writers and layouts for data skipping. All writers overwrite their target."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when
from pyspark.sql.types import StructType

from arpent import folders
from arpent.functions import boxes, projection, text, topology
from arpent.operators.reshaping import BBOX_COLUMN
from arpent.plans.ordering import sort_globally, number_sorted_rows, number_rows
from arpent.plans.stages import estimated_bytes, materialize

FILE_BYTES = 128 * 2**20

_DEGREE_STEP, _METRE_STEP = 5e-7, 0.05


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table and return a DataFrame that reads from it."""
    replace_table(df, path, partition_by)
    return _read_back(df, path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the entire table, regardless of the session's partition overwrite mode."""
    folders.require_safe_overwrite(path, df)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``. The write is idempotent."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType, *, recursive: bool = False
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing. ``recursive`` disables partition discovery."""
    if folders.exists(spark, path):
        return (
            spark.read.schema(schema)
            .parquet(path, recursiveFileLookup=recursive)
            .select(*schema.names)
        )
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def estimate_file_count(df: DataFrame) -> int:
    """Estimate the file count for rewriting a stored table: one per core, at least four, more for large tables."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, 4, math.ceil(estimated_bytes(df) / FILE_BYTES))


def write_sorted(
    df: DataFrame, path: str, columns: Sequence[str], n_files: int | None = None
) -> DataFrame:
    """Write a table in ascending order, nulls last, so that lookups can skip files outside their range.

    Use a unique key as the last sort column so that a skewed value can span several evenly sized files.
    """
    return write_table(
        sort_globally(df, [col(name).asc_nulls_last() for name in columns], n_files),
        path,
    )


def write_spatially_clustered(
    layer: DataFrame,
    path: str,
    row_id: str,
    n_files: int | None = None,
    geom: str = "geom",
    serial: str | None = None,
) -> DataFrame:
    """Write a layer in Hilbert curve order, adding each geometry's bounding box as ``bbox`` for ``filter_bbox``.

    Files are split by row count, with ``row_id`` as the tiebreaker, so dense areas do not produce oversized
    files. ``serial`` names an optional surrogate key column that numbers rows from 1 in storage order.
    """
    resolution = when(col(geom)["srid"] == projection.LON_LAT, _DEGREE_STEP).otherwise(
        _METRE_STEP
    )
    bbox_df = layer.withColumn(BBOX_COLUMN, boxes.bounds(geom))
    keyed_df = bbox_df.withColumn(
        "_place", topology.hilbert_key(BBOX_COLUMN, resolution)
    )
    sorted_df = sort_globally(keyed_df, ["_place", row_id], n_files).drop("_place")
    return write_table(
        number_sorted_rows(sorted_df, serial) if serial else sorted_df, path
    )


def write_tiles(
    df: DataFrame, path: str, row_id: str, zooms: Sequence[int] = ()
) -> DataFrame:
    """Write clipped geometries partitioned by zoom level and sorted by tile.

    Overwrites the zoom levels present in ``df``, and those in ``zooms`` even if now empty. Others are preserved.
    """
    spark, df = df.sparkSession, materialize(df)
    for zoom in zooms:
        if (
            folders.exists(spark, f"{path}/z={zoom}")
            and df.where(col("z") == zoom).isEmpty()
        ):
            replace_table(df.drop("z").limit(0), f"{path}/z={zoom}")
    replace_partitions(sort_globally(df, ["z", "x", "y", row_id]), path, ["z"])
    return _read_back(df, path)


def read_tile(spark: SparkSession, path: str, z: int, x: int, y: int) -> DataFrame:
    """Read one tile written by ``write_tiles``, using partition pruning on zoom and data skipping on x and y."""
    return spark.read.parquet(path).where(
        (col("z") == z) & (col("x") == x) & (col("y") == y)
    )


def with_file_position(stored: DataFrame) -> DataFrame:
    """Add 1-based ``file_no`` (in file name order) and ``row_no`` to a DataFrame read directly from Parquet."""
    indexed_df = stored.withColumns(
        {"_file": col("_metadata.file_name"), "row_no": col("_metadata.row_index") + 1}
    )
    # Part numbers are only padded to five digits, so sort by name length first.
    files = number_rows(
        indexed_df.select("_file").distinct(), [length("_file"), "_file"], "file_no"
    )
    return indexed_df.join(
        files.withColumn("file_no", col("file_no").cast("int")), "_file"
    ).drop("_file")


def split_by_value(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write one dataset per value of a column in a single pass, dropping rows where the value is null.

    Directories are named by ``to_storage_name``, which preserves empty strings, slashes and case on any file
    system. Each dataset keeps all columns. A skewed value is written by several tasks.
    """
    keyed_df = df.where(col(name).isNotNull()).withColumn(
        "dataset", text.to_storage_name(col(name).cast("string"))
    )
    return write_table(keyed_df.hint("rebalance", "dataset"), path, ["dataset"]).drop(
        "dataset"
    )


def read_split(spark: SparkSession, path: str, value: Any) -> DataFrame:
    """Read the dataset that ``split_by_value`` wrote for the given value."""
    partition_value = (
        spark.range(1)
        .select(text.to_storage_name(lit(value).cast("string")))
        .first()[0]
    )
    return spark.read.parquet(f"{path}/dataset={partition_value}")


def _read_back(df: DataFrame, path: str) -> DataFrame:
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return (
        stored_df if stored_df.columns == df.columns else stored_df.select(*df.columns)
    )
