"""UPDATE, DELETE and ALTER as row-level transformations. None of them shuffles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    replace,
    struct,
    when,
)
from pyspark.sql.types import DataType

from arpent.functions import numbers
from arpent.functions.columns import all_of, is_true


class Replacement(NamedTuple):
    """Replace ``old`` with ``new`` on rows whose selector matches the LIKE ``pattern``."""

    pattern: str
    old: str
    new: str


class CastResult(NamedTuple):
    """Successfully cast rows, and one error row per value that failed to cast."""

    converted: DataFrame
    errors: DataFrame


def backfill_column(
    table: DataFrame, name: str, data_type: DataType | str, default: Any = None
) -> DataFrame:
    """Fill a column's nulls with a default, adding the column with the given type if it is missing."""
    if name not in table.columns:
        return table.withColumn(name, lit(default).cast(data_type))
    return table.withColumn(
        name, coalesce(name, lit(default).cast(table.schema[name].dataType))
    )


def retype_columns(
    table: DataFrame,
    types: Mapping[str, DataType],
    renames: Mapping[str, str] | None = None,
) -> CastResult:
    """Cast columns to new types, then apply ``renames``.

    A value that fails to cast is never nulled or truncated. Its row is excluded from ``converted`` and
    returned unchanged in ``errors``, with ``error_column`` and ``error_value``.
    """
    schema = table.schema
    cast_cols = {
        name: numbers.try_convert(col(name), schema[name].dataType, types[name])
        for name in types
    }
    cast_checks = {
        name: col(name).isNull() | value.isNotNull()
        for name, value in cast_cols.items()
    }
    error_structs = (
        when(
            ~is_valid,
            struct(
                lit(name).alias("error_column"),
                col(name).cast("string").alias("error_value"),
            ),
        )
        for name, is_valid in cast_checks.items()
    )
    converted_df = (
        table.where(all_of(cast_checks.values()))
        .withColumns(cast_cols)
        .withColumnsRenamed(dict(renames or {}))
    )
    errors_df = table.where(~all_of(cast_checks.values())).select(
        "*", inline(array_compact(array(*error_structs)))
    )
    return CastResult(converted_df, errors_df)


def update_where(
    table: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where ``condition`` is true. All assignments are evaluated against the original row.

    Missing columns are added, and are null on non-matching rows.
    """
    existing_cols = set(table.columns)
    return table.withColumns(
        {
            name: when(condition, value).otherwise(
                col(name) if name in existing_cols else None
            )
            for name, value in assignments.items()
        }
    )


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where ``condition`` is true. Rows where it is null are kept."""
    return table.where(~is_true(condition))


def recode(
    table: DataFrame, source: str, target: str, mapping: Mapping[Any, Any]
) -> DataFrame:
    """Copy ``source`` to ``target``, replacing values via ``mapping``. Unmapped values pass through."""
    value = col(source)
    for old, new in mapping.items():
        value = when(col(source).eqNullSafe(old), new).otherwise(value)
    return table.withColumn(target, value)


def replace_by_rule(
    table: DataFrame,
    source: str,
    target: str,
    selector: str,
    rules: Sequence[Replacement],
) -> DataFrame:
    """Copy a string column, applying the first matching replacement rule. The result is null if none matches."""
    value = lit(None).cast("string")
    for rule in reversed(rules):
        replaced = replace(source, lit(rule.old), lit(rule.new))
        value = when(col(selector).like(rule.pattern), replaced).otherwise(value)
    return table.withColumn(target, value)
