"""Set operations and count reconciliation for tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit

from arpent.errors import ConstraintViolation
from arpent.functions import geometry
from arpent.plans.lookups import salted_lookup_join


def intersect_tables(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the distinct rows present in both tables, using null-safe comparison by column position."""
    return (
        _flag_row_presence(first, second)
        .where(col("_in_first") & col("_in_second"))
        .select(*first.columns)
    )


def subtract_tables(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the distinct rows in ``first`` but not in ``second``, using null-safe comparison by column position."""
    return (
        _flag_row_presence(first, second)
        .where(~col("_in_second"))
        .select(*first.columns)
    )


def union_with_source_tag(
    tables: Mapping[str, DataFrame], tag_column: str
) -> DataFrame:
    """Union tables by column position, keeping duplicates and adding the source table name as ``tag_column``.

    Raises ``ConstraintViolation`` if column names or types differ between tables.
    """
    if not tables:
        raise ValueError("There is no table to stack.")
    (first_name, first), *others = tables.items()
    if tag_column in first.columns:
        raise ValueError(f"The tables already have a column {tag_column}.")
    for name, table in others:
        if table.dtypes != first.dtypes:
            raise ConstraintViolation(
                f"{name} has the columns {table.dtypes}, but {first_name} has {first.dtypes}"
            )
    return union_all(
        [table.withColumn(tag_column, lit(name)) for name, table in tables.items()]
    )


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column position, using a balanced tree to keep the plan shallow for thousands of inputs."""
    if len(tables) == 1:
        return tables[0]
    middle = len(tables) // 2
    return union_all(tables[:middle]).union(union_all(tables[middle:]))


def reconcile_counts(
    parents: DataFrame, children: DataFrame, count_column: str, geom: str = "geom"
) -> DataFrame:
    """Compare each parent's expected count with the number of children that have an identical geometry.

    Adds ``n_children`` and ``is_equal``. Parents with no matching children are dropped.
    """

    def add_geometry_key(layer: DataFrame) -> DataFrame:
        return layer.where(col(geom).isNotNull()).withColumn(
            "_drawing", geometry.vertex_sequence_key(geom)
        )

    child_counts = (
        add_geometry_key(children)
        .groupBy("_drawing")
        .agg(count("*").alias("n_children"))
    )
    with_counts = salted_lookup_join(
        add_geometry_key(parents), child_counts, ["_drawing"]
    ).drop("_drawing")
    return with_counts.withColumn("is_equal", col(count_column) == col("n_children"))


def _flag_row_presence(first: DataFrame, second: DataFrame) -> DataFrame:
    """Flag which tables contain each distinct row. Unlike a join, this shuffles a hot key only once per task."""
    combined = first.withColumn("_is_first", lit(True)).union(
        second.withColumn("_is_first", lit(False))
    )
    flags = bool_or("_is_first").alias("_in_first"), bool_or(~col("_is_first")).alias(
        "_in_second"
    )
    return combined.groupBy(*first.columns).agg(*flags)
