"""Summary reports for tables and layers. All of them use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from arpent.functions import boxes, geometry
from arpent.plans.ordering import number_rows
from arpent.plans.stages import materialize

# 2^14 buckets give distinct counts a standard error of 0.8%; the median's rank is off by 0.1% at most.
_SKETCH_BITS = 14
_MEDIAN_ACCURACY = 1000


def compute_match_percentage(
    df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return ``n_rows``, ``n_matching`` and the match ``percentage`` per group. A null condition is not a match."""
    counts = df.groupBy(*keys).agg(
        count("*").alias("n_rows"), count_if(condition).alias("n_matching")
    )
    return counts.withColumn(
        "percentage", try_divide(100.0 * col("n_matching"), "n_rows")
    )


def collect_values(
    df: DataFrame, column_name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Collect a column into one sorted ``values`` array per group, keeping duplicates, with nulls last.

    Duplicates are shuffled as counts and expanded only in the result. Each array is still a single
    value that must fit in a row; ``collect_values_in_parts`` has no such limit.
    """
    value_counts = df.groupBy(*keys, col(column_name).alias("_value")).agg(
        count("*").cast("int").alias("_copies")
    )
    runs = sort_array(collect_list(struct(col("_value").isNull(), "_value", "_copies")))
    values = flatten(
        transform(runs, lambda run: array_repeat(run["_value"], run["_copies"]))
    )
    return value_counts.groupBy(*keys).agg(when(count("*") > 0, values).alias("values"))


def collect_values_in_parts(
    df: DataFrame, column_name: str, keys: Sequence[str], part_size: int
) -> DataFrame:
    """Like ``collect_values``, but split each array into rows of up to ``part_size`` values, numbered by ``part_no``."""
    rows = materialize(
        df.select(
            *keys,
            col(column_name).alias("_item"),
            monotonically_increasing_id().alias("_copy"),
        )
    )
    numbered = number_rows(
        rows, [col("_item").asc_nulls_last(), "_copy"], "_place", keys
    )
    parts = numbered.withColumn("part_no", ceil(col("_place") / part_size))
    return collect_values(parts, "_item", [*keys, "part_no"])


def column_statistics(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Profile string columns in one pass: exact row count, null count and maximum length, plus two estimates.

    ``n_distinct`` and ``median_chars`` come from fixed-size sketches, so no raw values are shuffled.
    """

    def profile_column(name: str) -> Column:
        value = col(name)
        # Hash the values first, because the HLL sketch ignores empty strings.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_null"),
            F.max(length(value)).alias("max_chars"),
            hll_sketch_estimate(sketch).alias("n_distinct"),
            percentile_approx(length(value), 0.5, _MEDIAN_ACCURACY).alias(
                "median_chars"
            ),
        )

    return df.agg(array(*map(profile_column, column_names)).alias("columns")).select(
        inline("columns")
    )


def count_multipart_geometries(
    layer: DataFrame, geom: str = "geom", keys: Sequence[Column | str] = ()
) -> DataFrame:
    """Count rows and non-null, empty and multipart geometries."""
    n_members = geometry.n_members(geom)
    return layer.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count(n_members).alias("n_shapes"),
        count_if(n_members == 0).alias("n_empty"),
        count_if(n_members > 1).alias("n_multi"),
    )


def geometry_profile(
    layer: DataFrame, geom: str = "geom", keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``count_multipart_geometries`` for each geometry type and SRID in the layer."""
    return count_multipart_geometries(
        layer,
        geom,
        [*keys, *(col(geom)[field].alias(field) for field in ("gtype", "srid"))],
    )


def layer_extent(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Return one row with the bounding box of all vertices, or nulls if there are none."""
    extent = layer.select(boxes.bounds(geom).alias("box")).agg(
        boxes.union_agg("box").alias("box")
    )
    return extent.select("box.*")
