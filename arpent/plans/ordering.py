"""Row numbers and running aggregates that never put a whole table, or a whole group, into one task.

Rows are range-partitioned on their group and sort keys, so a skewed group spans many partitions. Each
partition computes local results, then combines them with the totals of the preceding partitions. The
partitioned rows are checkpointed between these steps, because range boundaries are sampled and would
differ if Spark recomputed them.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    from_json,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from arpent.functions.columns import ColumnOrName
from arpent.plans.stages import materialize

# monotonically_increasing_id stores the row index in this many low bits, and the partition ID above them.
_INDEX_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers starting at 1, globally or within each group."""
    if partition_by:
        return add_running_aggregates(
            df, partition_by, order_by, sums={output_col: lit(1)}
        )
    return number_sorted_rows(sort_globally(df, order_by), output_col)


def sort_globally(
    df: DataFrame, order_by: Sequence[ColumnOrName], n_partitions: int | None = None
) -> DataFrame:
    """Sort rows across and within partitions. Spark chooses the partition count unless it is given."""
    partitioned_df = (
        df.repartitionByRange(n_partitions, *order_by)
        if n_partitions
        else df.repartitionByRange(*order_by)
    )
    return partitioned_df.sortWithinPartitions(*order_by)


def number_sorted_rows(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Number rows from 1 in their existing order, without shuffling them."""
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _INDEX_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = itertools.accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    partition_offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    return indexed_df.withColumn(
        output_col, partition_offset + col(output_col).bitwiseAND(2**_INDEX_BITS - 1)
    )


def add_running_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    sums: Mapping[str, Column],
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and minima within each group, up to and including the current row."""
    values = {**sums, **(minima or {})}
    agg_funcs = {name: F.sum if name in sums else F.min for name in values}

    local_window = (
        Window.partitionBy("_part", *partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_df = materialize(
        df.repartitionByRange(*partition_by, *order_by)
        .withColumn("_part", spark_partition_id())
        .withColumns(
            {"_index": row_number().over(local_window)}
            | {
                name: agg_funcs[name](value).over(local_window)
                for name, value in values.items()
            }
        )
    )

    # Only a partition's first group can start in an earlier partition, and only its last can continue
    # into a later one, so the broadcast carry-over totals need just one row per partition.
    group_key = struct(*partition_by)
    last_row = F.max(
        struct(group_key.alias("_group"), "_index", struct(*values).alias("_totals"))
    )
    boundaries_df = local_df.groupBy("_part").agg(
        F.min(group_key).alias("_first"), last_row.alias("_last")
    )
    start_marker = struct(
        col("_first").alias("_group"),
        lit(0).alias("_index"),
        lit(None).alias("_totals"),
    )
    group_window = Window.partitionBy("_group").orderBy("_into", "_index")
    prior_totals = (
        agg_funcs[name](col("_totals")[name]).over(group_window).alias(name)
        for name in values
    )
    carryover_df = (
        boundaries_df.select(
            col("_part").alias("_into"), inline(array(start_marker, "_last"))
        )
        .withColumn("_carried", struct(*prior_totals))
        .where(col("_index") == 0)
        .select("_into", "_group", "_carried")
    )

    def merge_carryover(name: str) -> Column:
        carryover = col("_carried")[name]
        return (
            coalesce(col(name) + carryover, name, carryover)
            if name in sums
            else least(name, carryover)
        )

    join_condition = (col("_part") == col("_into")) & (group_key == col("_group"))
    return (
        local_df.join(broadcast(carryover_df), join_condition, "left")
        .withColumns({name: merge_carryover(name) for name in values})
        .drop("_part", "_index", *carryover_df.columns)
    )
