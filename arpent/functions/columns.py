"""Small helpers for composing column expressions."""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    lit,
    transform,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, which may reference it several times.

    Spark does not eliminate common subexpressions inside array lambdas or ``when`` branches.
    """
    return transform(array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters do not recompute it. Use as a top-level column.

    Predicate pushdown through a projection inlines the projected expression into the filter, which
    doubles the cost of an expensive expression. Spark does not push such a filter below a generator.
    """
    return explode(array(value))


def total(
    values: Column, func: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Apply ``func`` to each array element and return the sum as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + func(value))


def is_true(condition: Column) -> Column:
    """Return whether a condition is true, treating null as false."""
    return coalesce(condition, lit(False))


def is_finite(value: Column) -> Column:
    """Return whether a double is neither infinite nor NaN."""
    return F.abs(value) < float("inf")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; the result is true if there are none."""
    return functools.reduce(operator.and_, conditions, lit(True))


def zero_below(value: Column, threshold: float) -> Column:
    """Replace values below the threshold with 0, so floating-point noise is not reported as a measurement."""
    return when(value < threshold, 0.0).otherwise(value)
