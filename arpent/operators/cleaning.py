"""Clean manually entered text columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    map_from_arrays,
    right,
    substring,
)

from arpent.functions import numbers, text
from arpent.plans.ordering import number_rows


def slugify_names(table: DataFrame, source: str, target: str) -> DataFrame:
    """Add a lowercase, URL-safe slug of each name, with accents removed."""
    return table.withColumn(target, text.slug(source))


def clean_int_columns(table: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse string columns (source to target) as integers, rounding half to even. Invalid values become null."""
    return _parse_double_columns(table, columns).withColumns(
        {name: numbers.to_integer(name) for name in columns.values()}
    )


def clean_numeric_columns(table: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse string columns (source to target) as decimals with 15 significant digits. Invalid values become null."""
    return _parse_double_columns(table, columns).withColumns(
        {name: numbers.to_decimal(name) for name in columns.values()}
    )


def classify_codes(table: DataFrame, source: str, position: int = 2) -> DataFrame:
    """Add the ``character`` at the given position in each code, and its ``kind``: digit, letter or other."""
    with_character = table.withColumn("character", substring(source, position, 1))
    return with_character.withColumn("kind", text.classify_character("character"))


def add_code_suffixes(
    table: DataFrame, source: str, n_characters: int = 2
) -> DataFrame:
    """Add a code's last characters as ``suffix``, and its length as ``n_chars``."""
    return table.withColumns(
        {"suffix": right(source, lit(n_characters)), "n_chars": length(source)}
    )


def extract_by_markers(
    table: DataFrame, source: str, start_positions: Mapping[str, int]
) -> DataFrame:
    """Apply ``text.extract_by_marker`` to each distinct string, once per ``marker`` with its start position.

    ``sort_no`` numbers the strings in code point order, nulls last.
    """
    numbered_texts = number_rows(
        table.select(source).distinct(), [col(source).asc_nulls_last()], "sort_no"
    )
    start_by_marker = map_from_arrays(
        lit(list(start_positions)), lit(list(start_positions.values()))
    )
    with_markers = numbered_texts.select(
        "*", explode(start_by_marker).alias("marker", "_start")
    )
    extracted = text.extract_by_marker(source, col("marker"), col("_start"))
    return with_markers.select(
        "marker", source, extracted.alias("extracted"), "sort_no"
    )


def _parse_double_columns(table: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return table.withColumns(
        {target: numbers.parse_double(source) for source, target in columns.items()}
    )
