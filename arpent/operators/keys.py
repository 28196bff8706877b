"""Surrogate key generation, primary and foreign key checks, and key-based updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from arpent.errors import require_no_rows
from arpent.functions.columns import ColumnOrName, all_of
from arpent.plans.lookups import salted_lookup_join
from arpent.plans.ordering import number_rows


def assign_ids(
    table: DataFrame, order_by: Sequence[ColumnOrName], id_col: str
) -> DataFrame:
    """Add consecutive ids starting at 1. ``order_by`` must order the rows without ties."""
    return number_rows(table, order_by, id_col)


def find_duplicate_keys(table: DataFrame, key: str) -> DataFrame:
    """Return duplicate key values, including null, with ``n_rows`` and the non-null count ``n_filled``."""
    counts_df = table.groupBy(key).agg(
        count("*").alias("n_rows"), count(key).alias("n_filled")
    )
    return counts_df.where(col("n_rows") > 1)


def check_primary_key(
    table: DataFrame, keys: Sequence[str], row_id: str, *, strict: bool = False
) -> DataFrame:
    """Return primary key violations, with ``problem`` set to ``null`` or ``repeated``.

    Each violation includes ``n_rows`` and the lowest ``row_id`` among those rows, as ``first_<row_id>``.
    With ``strict``, any violation raises ``ConstraintViolation``.
    """
    all_keys_non_null = all_of(col(key).isNotNull() for key in keys)
    violation_type = when(~all_keys_non_null, "null").when(count("*") > 1, "repeated")
    violations_df = (
        table.groupBy(*keys)
        .agg(
            violation_type.alias("problem"),
            count("*").alias("n_rows"),
            F.min(row_id).alias(f"first_{row_id}"),
        )
        .where(col("problem").isNotNull())
    )
    if strict:
        require_no_rows(violations_df, f"({', '.join(keys)}) is not a primary key")
    return violations_df


def drop_orphans(
    table: DataFrame, lookup: DataFrame, key: str, lookup_key: str
) -> DataFrame:
    """Drop rows whose key is missing from the lookup table. Rows with a null key are kept."""
    lookup_keys_df = lookup.select(
        col(lookup_key).alias(key), lit(True).alias("_known")
    ).distinct()
    return (
        salted_lookup_join(table, lookup_keys_df, [key], "left")
        .where(col("_known") | col(key).isNull())
        .drop("_known")
    )


def find_missing_keys(
    table: DataFrame, other: DataFrame, key: str, other_key: str
) -> DataFrame:
    """Return rows where ``key NOT IN (other keys)`` is true under SQL null semantics.

    Spark executes NOT IN by broadcasting the other table regardless of its size. Handling the two special
    cases (an empty table or a null key in it) up front with a count allows a regular anti join instead.
    """
    n_rows, n_keys = other.agg(count("*"), count(other_key)).first()
    if n_rows == 0:
        return table
    if n_keys < n_rows:
        return table.where(lit(False))
    other_keys_df = other.select(col(other_key).alias(key)).distinct()
    return salted_lookup_join(
        table.where(col(key).isNotNull()), other_keys_df, [key], "left_anti"
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    key: str,
    source_key: str,
    columns: Sequence[str],
    flag: str | None = None,
) -> DataFrame:
    """Overwrite columns with the values, including nulls, from the source row with the same join key.

    Unmatched rows keep their values, and null keys never match. ``flag`` names an optional output column
    indicating whether the row matched. Duplicate source keys raise ``ConstraintViolation``.
    """
    keyed_df = source.where(col(source_key).isNotNull())
    require_no_rows(
        find_duplicate_keys(keyed_df, source_key),
        f"The source holds a value of {source_key} twice",
    )
    updates_df = keyed_df.select(
        col(source_key).alias(key), struct(*columns).alias("_new")
    )
    is_matched = col("_new").isNotNull()
    assignments = {
        name: when(is_matched, col("_new")[name]).otherwise(col(name))
        for name in columns
    }
    joined_df = salted_lookup_join(target, updates_df, [key], "left")
    return joined_df.withColumns(
        assignments | ({flag: is_matched} if flag else {})
    ).drop("_new")
