"""Plan the grid levels of a spatial join from each side's bounding box statistics.

Boxes too large to replicate across the fine grid are assigned to a coarser one, where they are joined
with the other side's smaller boxes. This lets one layer mix very different sizes, such as counties and houses.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from arpent.plans.salting import HOT_SHARE

# A cell of side 2^c is at least this many times the size of a box in size class c, and less than twice that.
CELL_TO_BOX_RATIO = 1.5
MIN_SIZE_CLASS = -20

_MAX_SIZE_CLASS = 1024
_NEW_GRID_REPLICATION_THRESHOLD = 4

Cell = tuple[int, int, int]


class SizeClassStats(NamedTuple):
    """Row and byte counts for a group of rows in one size class, with the corner of a randomly sampled box."""

    exponent: int
    n_rows: int
    n_bytes: float
    x: float = 0.0
    y: float = 0.0

    def bytes_on(self, exponent: int) -> float:
        """Return an upper bound on the size of these rows after replication to cells of side 2^exponent."""
        cells_per_axis = (
            math.ceil(2.0 ** min(self.exponent - exponent, 64) / CELL_TO_BOX_RATIO) + 1
        )
        return self.n_bytes * cells_per_axis**2


class JoinSideStats(NamedTuple):
    """Statistics for one join side: totals by ascending size class, and a sample of its spatial distribution."""

    classes: Sequence[SizeClassStats]
    sample: Sequence[SizeClassStats] = ()

    @classmethod
    def of(cls, sample: Sequence[SizeClassStats]) -> JoinSideStats:
        """Aggregate sample statistics by size class."""
        n_rows, n_bytes = Counter(), Counter()
        for stats in sample:
            n_rows[stats.exponent] += stats.n_rows
            n_bytes[stats.exponent] += stats.n_bytes
        return cls(
            [
                SizeClassStats(exponent, n_rows[exponent], n_bytes[exponent])
                for exponent in sorted(n_rows)
            ],
            sample,
        )

    def without_sample(self) -> JoinSideStats:
        """Return the size class totals without the spatial sample."""
        return JoinSideStats(self.classes)

    def widened(self, margin: float) -> JoinSideStats:
        """Return statistics for boxes expanded by ``margin``, counting rows in every size class they may fall in."""

        def expand_size_class(stats: SizeClassStats) -> list[SizeClassStats]:
            max_size = 2.0**stats.exponent / CELL_TO_BOX_RATIO
            min_size = max_size / 2 if stats.exponent > MIN_SIZE_CLASS else 0.0
            low = _size_class((min_size + 2 * margin) * 0.99)
            high = _size_class((max_size + 2 * margin) * 1.01)
            return [
                stats._replace(exponent=exponent) for exponent in range(low, high + 1)
            ]

        classes = JoinSideStats.of(
            [
                expanded
                for stats in self.classes
                for expanded in expand_size_class(stats)
            ]
        ).classes
        return JoinSideStats(
            classes, [expand_size_class(stats)[-1] for stats in self.sample]
        )

    def usual_class(self) -> int:
        """Return the median size class, capped near the 10th percentile so small boxes do not overload its cells."""

        def quantile(fraction: float) -> int:
            remaining = fraction * sum(stats.n_rows for stats in self.classes)
            for stats in self.classes:
                remaining -= stats.n_rows
                if remaining <= 0:
                    return stats.exponent
            return MIN_SIZE_CLASS

        return min(quantile(0.5), quantile(0.1) + 2)


DEFAULT_POINT_STATS = JoinSideStats([SizeClassStats(MIN_SIZE_CLASS, 1, 0)])


class GridLevel(NamedTuple):
    """A grid with cells of side 2^exponent, and the size classes of one join side assigned to it."""

    exponent: int
    classes: range

    def among(self, class_stats: Sequence[SizeClassStats]) -> list[SizeClassStats]:
        """Filter statistics to the size classes assigned to this level."""
        return [stats for stats in class_stats if stats.exponent in self.classes]


class JoinSideLayout(NamedTuple):
    """One join side's grid levels, and its hot cells as (grid, column, row) mapped to their share of its rows.

    On a shuffled side, a cell may hold up to ``unseen_rows`` rows without being detected as hot.
    """

    levels: Sequence[GridLevel]
    hot_cells: Mapping[Cell, float]
    is_broadcast: bool = False
    unseen_rows: float = 0


def plan_broadcast_join(
    left: JoinSideStats, right: JoinSideStats, max_bytes: float
) -> tuple[JoinSideLayout, JoinSideLayout] | None:
    """Return layouts for a broadcast join, or ``None`` if both sides exceed ``max_bytes`` after replication."""

    def estimate_replicated_bytes(
        side_stats: JoinSideStats, levels: Sequence[GridLevel]
    ) -> float:
        if side_stats is DEFAULT_POINT_STATS:
            return math.inf
        return sum(
            stats.bytes_on(level.exponent)
            for level in levels
            for stats in level.among(side_stats.classes)
        )

    left_levels, right_levels = _assign_grid_levels(left, right, coarsening=0)
    left_bytes = estimate_replicated_bytes(left, left_levels)
    right_bytes = estimate_replicated_bytes(right, right_levels)
    if min(left_bytes, right_bytes) > max_bytes:
        return None
    return JoinSideLayout(left_levels, {}, left_bytes < right_bytes), JoinSideLayout(
        right_levels, {}, left_bytes >= right_bytes
    )


def plan_shuffle_join(
    left: JoinSideStats, right: JoinSideStats
) -> tuple[JoinSideLayout, JoinSideLayout]:
    """Return layouts for a shuffle join. Replication costs more in a shuffle, so cells are twice as wide."""
    left_levels, right_levels = _assign_grid_levels(left, right, coarsening=1)
    left_counts = _estimate_rows_per_cell(left, left_levels)
    right_counts = _estimate_rows_per_cell(right, right_levels)

    def find_hot_cells(
        side_stats: JoinSideStats, cell_counts: Mapping[Cell, int]
    ) -> dict[Cell, float]:
        n_rows = sum(stats.n_rows for stats in side_stats.sample)
        return {
            cell: n / n_rows
            for cell, n in cell_counts.items()
            if n >= max(HOT_SHARE * n_rows, 2)
        }

    # A cell is salted on one side only: the one with more rows in it.
    left_hot = {
        cell: share
        for cell, share in find_hot_cells(left, left_counts).items()
        if left_counts[cell] >= right_counts[cell]
    }
    right_hot = {
        cell: share
        for cell, share in find_hot_cells(right, right_counts).items()
        if right_counts[cell] > left_counts[cell]
    }
    left_threshold, right_threshold = (
        HOT_SHARE * sum(stats.n_rows for stats in side.classes)
        for side in (left, right)
    )
    return JoinSideLayout(
        left_levels, left_hot, unseen_rows=left_threshold
    ), JoinSideLayout(right_levels, right_hot, unseen_rows=right_threshold)


def _size_class(size: float) -> int:
    return math.ceil(math.log2(max(size * CELL_TO_BOX_RATIO, 2.0**MIN_SIZE_CLASS)))


def _assign_grid_levels(
    left: JoinSideStats, right: JoinSideStats, coarsening: int
) -> tuple[Sequence[GridLevel], Sequence[GridLevel]]:
    """Assign each pair of size classes to exactly one grid, chosen by the larger of the two."""
    classes = JoinSideStats.of([*left.classes, *right.classes]).classes
    exponent = max(left.usual_class(), right.usual_class()) + coarsening
    # Each extra grid replicates every smaller row once more, so add one only if it saves more than that.
    budget_bytes = _NEW_GRID_REPLICATION_THRESHOLD * sum(
        stats.n_bytes for stats in classes
    )
    levels = []
    min_class = MIN_SIZE_CLASS
    replicated_bytes = 0.0
    for stats in classes:
        if stats.exponent > exponent + 2:
            replicated_bytes += stats.bytes_on(exponent)
            if replicated_bytes > budget_bytes:
                levels.append(GridLevel(exponent, range(min_class, stats.exponent)))
                exponent = stats.exponent
                min_class = stats.exponent
                replicated_bytes = 0.0
    levels.append(GridLevel(exponent, range(min_class, _MAX_SIZE_CLASS + 1)))

    # Use a separate coarse grid for each side's small boxes so they are not joined with each other again.
    grids = [
        (level, GridLevel(level.exponent, range(MIN_SIZE_CLASS, level.classes.stop)))
        for level in levels
    ]
    grids += [
        (GridLevel(level.exponent, range(MIN_SIZE_CLASS, level.classes.start)), level)
        for level in levels
    ]
    used_grids = [
        (left_level, right_level)
        for left_level, right_level in grids
        if left_level.among(left.classes) and right_level.among(right.classes)
    ]
    return tuple(zip(*(used_grids or grids[:1])))


def _estimate_rows_per_cell(
    side_stats: JoinSideStats, levels: Sequence[GridLevel]
) -> Counter[Cell]:
    cell_counts = Counter()
    for grid_index, level in enumerate(levels):
        cell_size = 2.0**level.exponent
        for stats in level.among(side_stats.sample):
            cell_counts[
                grid_index,
                math.floor(stats.x / cell_size),
                math.floor(stats.y / cell_size),
            ] += stats.n_rows
    return cell_counts
