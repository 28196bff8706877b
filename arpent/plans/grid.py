"""Join rows whose bounding boxes overlap, using an equi-join on grid cells.

Each row is replicated to the cells its box covers (Patel and DeWitt, SIGMOD 1996). A pair is kept only in
the cell that contains the lower-left corner of its overlap (Dittrich and Seeger, ICDE 2000), so no
``distinct`` is needed. One pass over the sides profiles their boxes, from which ``grid_layout`` chooses
the cell sizes, the side to broadcast if one is small enough, and otherwise the hot cells to salt. The
sample can miss a dense area in a large layer, so for those the pairs in every cell are counted as well.
Each side is therefore read more than once and must be deterministic.

In conditions and results, the columns of the two sides are qualified as ``l.name`` and ``r.name``.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log2,
    map_entries,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from arpent.functions import boxes
from arpent.functions.columns import all_of, evaluate_once, total
from arpent.plans import grid_layout, salting
from arpent.plans.grid_layout import (
    JoinSideStats,
    GridLevel,
    JoinSideLayout,
    SizeClassStats,
)
from arpent.plans.stages import spread, get_sql_conf

_SAMPLES_PER_CLASS = 128
_ROW_OVERHEAD_BYTES = 40
_JOIN_COLUMNS = (
    "_grid",
    "_side",
    "_cell",
    salting.SALT,
    *(f"_{bound}" for bound in boxes.BOUND_FIELDS),
)

# Spark's broadcast threshold is meant for compressed files; sizes here are upper bounds on raw rows.
_BROADCAST_HEADROOM = 4


@dataclass(frozen=True)
class JoinSide:
    """One side of a join: rows with a ``box`` column, and statistics on those boxes."""

    rows: DataFrame
    census: JoinSideStats

    def where(self, condition: Column) -> JoinSide:
        """Filter the rows without recomputing the statistics."""
        return JoinSide(self.rows.where(condition), self.census)

    def merge_copies(self, *aggregates: Column, by: Sequence[str] = ()) -> JoinSide:
        """Deduplicate on ``shape`` and the ``by`` columns, applying any ``aggregates``, to avoid join fan-out."""
        keys = "shape", "box", *by
        deduplicated = (
            self.rows.groupBy(*keys).agg(*aggregates)
            if aggregates
            else self.rows.select(*keys).distinct()
        )
        return JoinSide(deduplicated, self.census.without_sample())

    def widened(self, margin: float) -> JoinSide:
        """Expand every box by ``margin`` for a distance join."""
        return JoinSide(
            self.rows.withColumn("box", boxes.expand("box", margin)),
            self.census.widened(margin),
        )

    def typical_cell(self) -> float:
        """Return a cell size that suits most boxes: up to three times their typical size."""
        return 2.0 ** self.census.usual_class()

    def largest_cell(self) -> float:
        """Return a cell size that is larger than any of the boxes."""
        return 2.0 ** max((stats.exponent for stats in self.census.classes), default=0)


def profile_side(rows: DataFrame) -> JoinSide:
    """Collect statistics on ``rows.box``. Rows without a box cannot match and are dropped."""
    return profile_sides(rows)[0]


def profile_sides(*sides: DataFrame) -> list[JoinSide]:
    """Like ``profile_side``, for several sides in one job that collects a bounded number of rows per size class."""
    sides = [
        rows.withColumn("box", evaluate_once(col("box"))).where(
            col("box.xmin").isNotNull()
        )
        for rows in sides
    ]
    corner = "box.xmin", "box.ymin"
    row_metrics = (
        rows.select(lit(i), _size_class(), _estimate_row_bytes(rows), *corner)
        for i, rows in enumerate(sides)
    )
    bucket_stats = (
        functools.reduce(lambda acc, df: acc.union(df), row_metrics)
        .toDF("side", "exponent", "n_bytes", "x", "y")
        .withColumn("lot", salting.lot())
        .groupBy("side", "exponent", pmod("lot", lit(_SAMPLES_PER_CLASS)).alias("urn"))
        .agg(count("*"), F.sum("n_bytes"), max_by("x", "lot"), max_by("y", "lot"))
        .drop("urn")
        .collect()
    )
    return [
        JoinSide(
            rows,
            JoinSideStats.of(
                [
                    SizeClassStats(*stats[1:])
                    for stats in bucket_stats
                    if stats.side == i
                ]
            ),
        )
        for i, rows in enumerate(sides)
    ]


def box_locality_key() -> Column:
    """Return a key shared by boxes of similar size and location."""
    cell_size = F.pow(2.0, _size_class())
    return xxhash64(
        cell_size,
        floor(col("box.xmin") / cell_size),
        floor(col("box.ymin") / cell_size),
    )


def explode_to_windows(rows: DataFrame, side: Column | float) -> DataFrame:
    """Replicate each row to the grid cells that its ``box`` intersects, adding each cell's bounds as ``window``."""
    x = col("_column") * side
    y = col("_row") * side
    replicated = _explode_to_cells(rows, lit(side))
    return replicated.withColumn("window", boxes.box(x, y, x + side, y + side)).drop(
        "_column", "_row"
    )


def box_join(
    left: JoinSide, right: JoinSide, *conditions: Column, exact: Column | None = None
) -> DataFrame:
    """Join rows with overlapping boxes that satisfy ``conditions`` and the ``exact`` predicate, once per pair."""
    spark = left.rows.sparkSession
    broadcast_plan = grid_layout.plan_broadcast_join(
        left.census, right.census, _broadcast_limit(spark)
    )
    left_layout, right_layout = broadcast_plan or grid_layout.plan_shuffle_join(
        left.census, right.census
    )
    corner = (
        floor(greatest(f"l._{axis}min", f"r._{axis}min") / col("l._side"))
        for axis in "xy"
    )
    is_reference_cell = col("l._cell") == xxhash64("l._grid", *corner)
    overlap = (
        col(f"{a}._{axis}min") <= col(f"{b}._{axis}max")
        for axis in "xy"
        for a, b in ("lr", "rl")
    )
    left_cells = _replicate_to_covered_cells(
        spread(left.rows) if right_layout.is_broadcast else left.rows,
        left_layout.levels,
    )
    right_cells = _replicate_to_covered_cells(
        spread(right.rows) if left_layout.is_broadcast else right.rows,
        right_layout.levels,
    )
    return _apply_exact_predicate(
        _join_on_cell(
            left_cells,
            left_layout,
            right_cells,
            right_layout,
            (*overlap, is_reference_cell, *conditions),
            "inner",
        ),
        exact,
    )


def point_join(
    points: DataFrame,
    right: JoinSide,
    exact: Column | None = None,
    *,
    how: str = "inner",
) -> DataFrame:
    """Join each point (columns ``x`` and ``y``) to the boxes that contain it and satisfy the ``exact`` predicate.

    With ``how="left"``, a point outside every box gets a null-padded row, and any other point may get one too.
    """
    left_layout, right_layout = _plan_point_join(points, right)
    point_cells = _explode_to_grids(points, left_layout.levels).withColumn(
        "_cell", _cell_of_point(col("_grid"), col("_side"))
    )
    return _apply_exact_predicate(
        _join_on_cell(
            point_cells,
            left_layout,
            _replicate_to_covered_cells(right.rows, right_layout.levels),
            right_layout,
            _is_in_box(),
            how,
        ),
        exact,
    )


def point_anti_join(
    points: DataFrame, right: JoinSide, exact: Column | None = None
) -> DataFrame:
    """Return the rows that have no match in ``point_join``, including those with null coordinates.

    Runs one anti join per grid level, which stops at a point's first match and builds no pairs.
    """
    # Salt only the points' hot cells: a point replicated across salts would be kept in any salt without a match.
    left_layout, right_layout = _plan_point_join(
        points, JoinSide(right.rows, right.census.without_sample())
    )
    right_cells = _replicate_to_covered_cells(right.rows, right_layout.levels)
    predicates = _is_in_box() + ([] if exact is None else [exact])
    for grid_index, level in enumerate(left_layout.levels):
        # Rows with null coordinates would all share one join key, so salt them to avoid skew.
        cell = _cell_of_point(lit(grid_index), lit(2.0**level.exponent))
        point_cells = points.withColumn(
            "_cell",
            when(col("x").isNull(), salting.deterministic_salt(points)).otherwise(cell),
        )
        points = _join_on_cell(
            point_cells,
            left_layout,
            right_cells.where(col("_grid") == grid_index),
            right_layout,
            predicates,
            "left_anti",
        )
    return points


def _plan_point_join(
    points: DataFrame, right: JoinSide
) -> tuple[JoinSideLayout, JoinSideLayout]:
    """Plan a point join, profiling the points only if they have to be shuffled."""
    spark = points.sparkSession
    broadcast_plan = grid_layout.plan_broadcast_join(
        grid_layout.DEFAULT_POINT_STATS, right.census, _broadcast_limit(spark)
    )
    if broadcast_plan:
        return broadcast_plan
    point_stats = profile_side(
        points.select(boxes.from_segment("x", "y", "x", "y").alias("box"))
    ).census
    return grid_layout.plan_shuffle_join(point_stats, right.census)


def _join_on_cell(
    left: DataFrame,
    left_layout: JoinSideLayout,
    right: DataFrame,
    right_layout: JoinSideLayout,
    predicates: Sequence[Column],
    how: str,
) -> DataFrame:
    """Join on the cell key, always with a strategy hint because Spark's size estimate ignores row replication."""
    keys = ["_cell"]
    if left_layout.unseen_rows * right_layout.unseen_rows > salting.PAIRS_PER_SALT:
        left, right = salting.salt_by_pair_counts(
            left, right, "_cell", copy_left=how == "inner"
        )
        keys.append(salting.SALT)
    elif left_layout.hot_cells or right_layout.hot_cells:
        cell = col("_cell")
        left_hot_keys = _hot_keys(left_layout)
        right_hot_keys = _hot_keys(right_layout)
        left = salting.with_salt(left, cell, deal=left_hot_keys, copy=right_hot_keys)
        right = salting.with_salt(right, cell, deal=right_hot_keys, copy=left_hot_keys)
        keys.append(salting.SALT)
    left, right = left.alias("l"), right.alias("r")
    if left_layout.is_broadcast:
        left = broadcast(left)
    else:
        right = broadcast(right) if right_layout.is_broadcast else right.hint("merge")
    key_conditions = (col(f"l.{key}") == col(f"r.{key}") for key in keys)
    return left.join(right, all_of((*key_conditions, *predicates)), how).drop(
        *_JOIN_COLUMNS
    )


def _apply_exact_predicate(pairs: DataFrame, exact: Column | None) -> DataFrame:
    """Apply ``exact`` after the join. In the join condition, Spark would copy both geometries before comparing boxes."""
    return (
        pairs
        if exact is None
        else pairs.withColumn("_passes", evaluate_once(exact))
        .where("_passes")
        .drop("_passes")
    )


def _hot_keys(side: JoinSideLayout) -> list[salting.HotKey]:
    return [
        salting.HotKey(
            xxhash64(lit(grid_index), *(floor(lit(float(index))) for index in indices)),
            share,
        )
        for (grid_index, *indices), share in side.hot_cells.items()
    ]


def _broadcast_limit(spark: SparkSession) -> int:
    return _BROADCAST_HEADROOM * get_sql_conf(spark).autoBroadcastJoinThreshold()


def _size_class() -> Column:
    return greatest(
        ceil(log2(boxes.size("box") * grid_layout.CELL_TO_BOX_RATIO)),
        lit(grid_layout.MIN_SIZE_CLASS),
    )


def _explode_to_grids(rows: DataFrame, levels: Sequence[GridLevel]) -> DataFrame:
    cell_sizes = [2.0**level.exponent for level in levels]
    if len(cell_sizes) == 1:
        return rows.withColumns({"_grid": lit(0), "_side": lit(cell_sizes[0])})
    return rows.select("*", posexplode(lit(cell_sizes)).alias("_grid", "_side"))


def _explode_to_cells(rows: DataFrame, side: Column) -> DataFrame:
    def explode_cell_indices(axis: str) -> Column:
        return explode(
            sequence(
                *(floor(col(f"box.{axis}{bound}") / side) for bound in ("min", "max"))
            )
        )

    return rows.withColumn("_column", explode_cell_indices("x")).withColumn(
        "_row", explode_cell_indices("y")
    )


def _replicate_to_covered_cells(
    rows: DataFrame, levels: Sequence[GridLevel]
) -> DataFrame:
    """Replicate each row to the cells that its box covers, on every grid level that includes its size class."""
    min_class = lit([level.classes.start for level in levels])[col("_grid")]
    max_class = lit([level.classes.stop - 1 for level in levels])[col("_grid")]
    return (
        _explode_to_grids(rows, levels)
        .where(_size_class().between(min_class, max_class))
        .transform(_explode_to_cells, col("_side"))
        .withColumn("_cell", xxhash64("_grid", "_column", "_row"))
        .withColumns({f"_{bound}": col("box")[bound] for bound in boxes.BOUND_FIELDS})
        .drop("_column", "_row")
    )


def _cell_of_point(grid_index: Column, side: Column) -> Column:
    return xxhash64(grid_index, floor(col("x") / side), floor(col("y") / side))


def _is_in_box() -> list[Column]:
    return [
        col(f"l.{axis}").between(col(f"r._{axis}min"), col(f"r._{axis}max"))
        for axis in "xy"
    ]


def _estimate_row_bytes(rows: DataFrame) -> Column:
    return lit(
        _ROW_OVERHEAD_BYTES
        + sum(
            _estimate_value_bytes(rows[field.name], field.dataType)
            for field in rows.schema
        )
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(data_type, StructType):
        return 16 + sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        return 24 + coalesce(
            total(
                value, lambda item: _estimate_value_bytes(item, data_type.elementType)
            ),
            lit(0),
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return 16 + coalesce(octet_length(value).cast("bigint"), lit(0))
    return 8
