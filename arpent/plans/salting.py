"""Salting for skewed joins: one side distributes a hot key's rows across salts, the other replicates to all.

Adaptive query execution also handles skew, but only once a partition reaches hundreds of megabytes.
Replicated rows compress so well that a task can become a straggler long before that.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from arpent.plans.stages import get_sql_conf, stage_table

SALT = "_salt"

# Keys with at least this share of a side's rows are salted, so a side has at most 33 hot keys.
HOT_SHARE = 0.03

# Target number of candidate pairs per salt, and the cost of shuffling one row measured in pair comparisons.
PAIRS_PER_SALT = 20_000_000
_PAIRS_PER_ROW = 100

_SALTS_PER_TASK = 4


class HotKey(NamedTuple):
    """A literal join key value, and the share of a side's rows that have it."""

    value: Column
    share: float


def lot() -> Column:
    """Return a pseudorandom number per row, used to draw a fixed-size sample in an aggregation."""
    return xxhash64(monotonically_increasing_id())


def deterministic_salt(df: DataFrame, key_columns: Sequence[str] = ()) -> Column:
    """Return a hash that varies across rows with the same key but is stable across task retries.

    It is computed from the partition ID and the first non-key, non-map column, which is usually the row's ID.
    """
    candidate_columns = [
        name
        for name, data_type in df.dtypes
        if name not in key_columns and "map<" not in data_type
    ]
    return xxhash64(
        spark_partition_id(), *(f"`{name}`" for name in candidate_columns[:1])
    )


def with_salt(
    df: DataFrame,
    key: Column,
    deal: Sequence[HotKey],
    copy: Sequence[HotKey],
    key_columns: Sequence[str] = (),
) -> DataFrame:
    """Add the ``SALT`` join column.

    Rows matching ``deal`` (this side's hot keys) get one salt each. Rows matching ``copy`` (the other
    side's hot keys) are replicated to every salt of that key.
    """
    n_partitions = get_sql_conf(df.sparkSession).numShufflePartitions()

    def get_salt_count(hot_key: HotKey) -> int:
        return math.ceil(_SALTS_PER_TASK * n_partitions * hot_key.share)

    assigned_salts = (
        when(
            key == hot_key.value,
            array(pmod(deterministic_salt(df, key_columns), get_salt_count(hot_key))),
        )
        for hot_key in deal
    )
    replica_salts = (
        when(key == hot_key.value, sequence(lit(0), lit(get_salt_count(hot_key) - 1)))
        for hot_key in copy
    )
    salts = coalesce(*assigned_salts, *replica_salts, lit([0])).cast("array<bigint>")
    return df.withColumn(SALT, salts).withColumn(SALT, explode_outer(SALT))


def salt_by_pair_counts(
    left: DataFrame, right: DataFrame, key: str, *, copy_left: bool
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT`` to both sides of a join, based on the exact number of candidate pairs per key.

    For each hot key, the side with more rows is distributed across salts and the other is replicated.
    If ``copy_left`` is false, the left side is always the one distributed. Hot keys are staged as a
    table, so Spark broadcasts them only if they are small enough.
    """
    n_partitions = get_sql_conf(left.sparkSession).numShufflePartitions()
    keys_df = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    n_left = count_if("is_left").cast("double")
    n_right = count_if(~col("is_left"))
    join_cost = n_left * n_right + _PAIRS_PER_ROW * (n_left + n_right)
    n_salts = least(
        ceil(join_cost / PAIRS_PER_SALT), lit(_SALTS_PER_TASK * n_partitions)
    ).alias("_n_salts")
    distribute_left = ((n_left >= n_right) | lit(not copy_left)).alias("_left_deals")
    hot_keys_df = stage_table(
        keys_df.groupBy(key).agg(n_salts, distribute_left).where(col("_n_salts") > 1)
    )

    def add_salt(df: DataFrame, should_distribute: Column) -> DataFrame:
        assigned_salt = array(pmod(deterministic_salt(df), "_n_salts"))
        salts = when(should_distribute, assigned_salt).otherwise(
            sequence(lit(0), coalesce("_n_salts", lit(1)) - 1)
        )
        columns = (f"`{name}`" for name in df.columns)
        return df.join(hot_keys_df, key, "left").select(
            *columns, explode(salts).alias(SALT)
        )

    return add_salt(left, col("_left_deals")), add_salt(right, ~col("_left_deals"))
