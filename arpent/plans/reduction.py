"""Tree aggregation of grouped geometries, limiting how many a task combines at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, monotonically_increasing_id

from arpent.functions import boxes, topology
from arpent.plans.lookups import salted_lookup_join
from arpent.plans.ordering import number_rows
from arpent.plans.stages import materialize

FAN_IN = 2048


def reduce_shapes(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``rows.groupBy(keys).agg(aggregates)`` as a tree aggregation, for rows with a WKB ``shape`` column.

    Each aggregate must be aliased to its input column and give the same result when applied to its
    own partial results, as a sum, a union or a hull does. Large groups are sorted along a Hilbert curve
    and aggregated in batches of ``FAN_IN`` neighbours, so interior boundaries dissolve in the first stage.
    """
    rows = materialize(rows)
    large_groups_df = (
        rows.groupBy(*keys).agg(count("*").alias("_size")).where(col("_size") > FAN_IN)
    )
    max_group_size = large_groups_df.agg(F.max("_size")).first()[0]
    if max_group_size is None:
        return rows.groupBy(*keys).agg(*aggregates)

    with_size_df = salted_lookup_join(rows, materialize(large_groups_df), keys, "left")
    keyed_df = (
        with_size_df.where(col("_size").isNotNull())
        .withColumn("_place", topology.from_wkb("shape"))
        .withColumn("_place", topology.hilbert_key(boxes.bounds("_place")))
        .withColumn("_copy", monotonically_increasing_id())
    )
    partial_df = number_rows(materialize(keyed_df), ["_place", "_copy"], "_slot", keys)
    while max_group_size > FAN_IN:
        batch_id = ceil(col("_slot") / FAN_IN).alias("_slot")
        partial_df = partial_df.groupBy(*keys, batch_id).agg(*aggregates)
        max_group_size = -(-max_group_size // FAN_IN)
    partial_df = partial_df.drop("_slot")
    small_groups_df = with_size_df.where(col("_size").isNull()).select(
        *partial_df.columns
    )
    return small_groups_df.unionByName(partial_df).groupBy(*keys).agg(*aggregates)
