"""Many-to-one lookup joins that handle heavily skewed join keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64

from arpent.functions.columns import all_of
from arpent.plans import salting
from arpent.plans.salting import SALT, HotKey
from arpent.plans.stages import estimated_bytes, get_sql_conf

_SAMPLE_SIZE = 512


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``keys`` with null-safe equality, adding the lookup's non-key columns.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides come directly from
    a shuffle, which a lookup just grouped by the join keys does not. Joining on a hash of the keys
    forces that shuffle and gives a single numeric sort key. The keys themselves are then compared exactly.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    same_type_columns = {name for name, _ in set(df.dtypes) & set(lookup_df.dtypes)}
    hashed_keys = [key for key in keys if key in same_type_columns]
    conditions = [
        col(key).eqNullSafe(col(key_aliases[key]))
        for key in keys
        if key not in hashed_keys
    ]
    if hashed_keys:
        left_key = struct(*hashed_keys)
        right_key = struct(*(col(key_aliases[key]).alias(key) for key in hashed_keys))
        # Express the exact comparison as a range so Spark does not use it as another join key.
        conditions += [
            xxhash64(left_key) == xxhash64(right_key),
            left_key.between(right_key, right_key),
        ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), all_of(conditions), how
    ).drop(*key_aliases.values())


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup_join`` with hot keys salted. Sampling rescans ``df``, so it should be cheap to read.

    Sampling is skipped when either side is small enough to broadcast.
    """
    broadcast_threshold = get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    if (
        min(map(estimated_bytes, (df, lookup_df))) <= broadcast_threshold
        or df.select(*keys).dtypes != lookup_df.select(*keys).dtypes
    ):
        return lookup_join(df, lookup_df, keys, how)
    key_hash = xxhash64(*keys)
    hot_keys = _sample_hot_keys(df, key_hash)
    if not hot_keys:
        return lookup_join(df, lookup_df, keys, how)
    salted_df = salting.with_salt(df, key_hash, hot_keys, (), keys)
    replicated_df = salting.with_salt(lookup_df, key_hash, (), hot_keys)
    return lookup_join(salted_df, replicated_df, [*keys, SALT], how).drop(SALT)


def _sample_hot_keys(df: DataFrame, key: Column) -> list[HotKey]:
    buckets = df.select(key.alias("key"), salting.lot().alias("lot")).groupBy(
        pmod("lot", _SAMPLE_SIZE)
    )
    key_counts = Counter(
        row.key for row in buckets.agg(max_by("key", "lot").alias("key")).collect()
    )
    shares = {
        value: count / key_counts.total()
        for value, count in key_counts.items()
        if count > 1
    }
    return [
        HotKey(lit(value), share)
        for value, share in shares.items()
        if share >= salting.HOT_SHARE
    ]
