"""Parsing and casting of manually entered numbers. Invalid or out-of-range values become null and never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, trim, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from arpent.functions.columns import ColumnOrName, column, is_finite

WIDE_DECIMAL = DecimalType(38, 15)

# Spark's built-in cast also accepts "1d", "NaN" and hexadecimal, so validate the format first.
_DECIMAL_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_NONZERO_MANTISSA = r"\A[^eE1-9]*+[1-9]"


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal number with an optional sign and exponent; return null on overflow or underflow."""
    text = column(text)
    value = text.try_cast("double")
    in_range = is_finite(value) & ((value != 0) | ~text.rlike(_NONZERO_MANTISSA))
    return when(text.rlike(_DECIMAL_NUMBER) & in_range, value)


def parse_year(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer of one to nine digits, ignoring surrounding spaces."""
    return when(column(text).rlike(r"\A *[+-]?\d{1,9} *\z"), trim(text).cast("int"))


def to_integer(value: ColumnOrName, target_type: DataType | str = "int") -> Column:
    """Cast a double to an integer type, rounding half to even."""
    return rint(value).try_cast(target_type)


def to_decimal(value: ColumnOrName, target_type: DecimalType = WIDE_DECIMAL) -> Column:
    """Cast a double to a decimal, keeping its 15 reliable significant digits, then rounding half away from zero.

    For example, 2.675 rounds to 2.68 at scale 2 even though its nearest double is slightly below 2.675.
    """
    value = column(value)
    as_long = value.try_cast("bigint")
    # format_number misrounds ties in integer-valued doubles of 16 to 19 digits, so format those as bigint.
    return (
        when(as_long == value, _format_significant_digits(as_long))
        .otherwise(_format_significant_digits(value))
        .try_cast(target_type)
    )


def try_convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast between types, rounding numbers instead of truncating them; return null if the cast fails."""
    if isinstance(source_type, (DoubleType, FloatType)) and isinstance(
        target_type, DecimalType
    ):
        return to_decimal(value.cast("double"), target_type)
    if isinstance(source_type, (DoubleType, FloatType)) and isinstance(
        target_type, IntegralType
    ):
        return to_integer(value, target_type)
    if isinstance(source_type, DecimalType) and isinstance(target_type, IntegralType):
        return F.round(value).try_cast(target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, DoubleType):
        return parse_double(value)
    if isinstance(source_type, StringType) and isinstance(target_type, NumericType):
        return when(value.rlike(_DECIMAL_NUMBER), value.try_cast(target_type))
    return value.try_cast(target_type)


def _format_significant_digits(number: Column) -> Column:
    return call_function("format_number", number, lit("0.00000000000000E0"))
