"""Materialize intermediate results so they survive executor loss, and size the work of a stage."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from arpent import folders


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so it can be reused without recomputation."""
    folders.get_shared_folder(rows.sparkSession)
    return rows.checkpoint(eager=True)


def stage_table(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a staging table in the shared folder and read it back.

    A checkpoint inherits its plan's size estimate, which every join inflates. A table gets a fresh
    estimate, so later joins can broadcast it if it is small, and can prune unused columns.
    """
    spark = rows.sparkSession
    path = folders.new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_sql_conf(spark: SparkSession) -> JavaObject:
    """Return the session's JVM ``SQLConf``, which exposes parsed settings with sizes in bytes."""
    return spark._jsparkSession.sessionState().conf()


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, which for a plain table scan is the size of its files."""
    return int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged.

    A few megabytes of compressed geometries produce a single scan task, yet can take minutes to buffer.
    """
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    min_split_bytes = get_sql_conf(spark).filesOpenCostInBytes()
    return (
        rows.repartition(parallelism)
        if estimated_bytes(rows) < parallelism * min_split_bytes
        else rows
    )
