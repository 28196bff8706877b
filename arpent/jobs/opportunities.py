"""Streaming jobs that consume the opportunity change log from a directory of Parquet files.

Each call processes only new files and stores its checkpoint under ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arpent.jobs.tables import table_schema
from arpent.streaming import changes
from arpent.streaming.batches import DEFAULT_FILES_PER_BATCH

OPPORTUNITY_LOG = changes.ChangeLog(key="id_opp", columns=("url",))


def update_opportunities(
    spark: SparkSession,
    change_log_dir: str,
    output_dir: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Update and return ``output_dir/opportunities``, a snapshot of each opportunity's latest state."""
    change_stream = changes.read_changes(
        spark, change_log_dir, table_schema("opportunity_changes"), files_per_batch
    )
    query, table = changes.maintain_snapshot(
        change_stream,
        OPPORTUNITY_LOG,
        f"{output_dir}/opportunities",
        f"{output_dir}/progress",
    )
    query.awaitTermination()
    return table.read()


def update_links(
    change_log_dir: str,
    chambers: DataFrame,
    output_dir: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Update and return ``output_dir/chambers``, which holds each chamber with its opportunity's latest URL."""
    change_stream = changes.read_changes(
        chambers.sparkSession,
        change_log_dir,
        table_schema("opportunity_changes"),
        files_per_batch,
    )
    query, table = changes.propagate_changes(
        change_stream,
        OPPORTUNITY_LOG,
        chambers,
        "id_coord",
        f"{output_dir}/chambers",
        f"{output_dir}/progress",
    )
    query.awaitTermination()
    return table.read()
