"""Duplicate detection and deduplication. Key comparisons are null-safe unless stated otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from arpent.functions import geometry
from arpent.functions.columns import ColumnOrName
from arpent.operators.edits import delete_where
from arpent.plans.lookups import salted_lookup_join
from arpent.plans.ordering import add_running_aggregates


def dedupe_keep_first(
    table: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``.

    Spark also applies this rank limit before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        table.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")
    )


def find_duplicate_rows(
    table: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Return all but the first row per key, ranked by ``row_id``, with ``row_no`` and ``first_<row_id>``."""
    numbered_df = add_running_aggregates(
        table,
        keys,
        [row_id],
        sums={"row_no": lit(1)},
        minima={f"first_{row_id}": col(row_id)},
    )
    return numbered_df.where(col("row_no") > 1)


def find_duplicate_lines(
    layer: DataFrame, row_id: str, geom: str = "geom"
) -> DataFrame:
    """Return the id and ``kept_<row_id>`` of each line that duplicates one with a lower id, ignoring direction."""
    kept_id_col = f"kept_{row_id}"
    canonical_key = least(
        geometry.vertex_sequence_key(geom),
        geometry.vertex_sequence_key(geom, backwards=True),
    )
    lines_df = layer.where(geometry.is_present(geom)).select(
        row_id, canonical_key.alias("_drawing")
    )
    duplicate_keys_df = (
        lines_df.groupBy("_drawing")
        .agg(F.min(row_id).alias(kept_id_col), count("*").alias("_copies"))
        .where(col("_copies") > 1)
    )
    duplicates_df = salted_lookup_join(lines_df, duplicate_keys_df, ["_drawing"])
    return duplicates_df.where(col(row_id) != col(kept_id_col)).select(
        row_id, kept_id_col
    )


def drop_superseded(
    table: DataFrame, key: str, value_col: str, weak_value: Any
) -> DataFrame:
    """Drop rows where ``value_col`` equals ``weak_value`` if a row with the same key has a different value.

    Rows with a null key or a null value are kept and never supersede other rows.
    """
    superseded_keys_df = (
        table.where(col(key).isNotNull() & (col(value_col) != weak_value))
        .select(key, lit(True).alias("_superseded"))
        .distinct()
    )
    flagged_df = salted_lookup_join(table, superseded_keys_df, [key], "left")
    return delete_where(
        flagged_df, col("_superseded") & (col(value_col) == weak_value)
    ).drop("_superseded")
