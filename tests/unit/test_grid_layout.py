"""Property tests that a grid layout joins each pair of size classes exactly once, with bounded replication."""

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from arpent.plans import grid_layout
from arpent.plans.grid_layout import JoinSideStats, SizeClassStats

tallies = st.builds(
    lambda exponent, n_rows, x: SizeClassStats(exponent, n_rows, n_rows * 100, x, 0.0),
    st.integers(grid_layout.MIN_SIZE_CLASS, 30),
    st.sampled_from([1, 1000, 10**9]),
    st.floats(-1e7, 1e7),
)
censuses = st.lists(tallies, max_size=8).map(JoinSideStats.of)


@settings(database=None, deadline=None)
@given(censuses, censuses)
def test_each_size_class_pair_is_joined_on_exactly_one_grid(left, right):
    left_placement, right_placement = grid_layout.plan_shuffle_join(left, right)
    for a, b in itertools.product(left.classes, right.classes):
        grids = zip(left_placement.levels, right_placement.levels)
        assert (
            sum(
                a.exponent in level_a.classes and b.exponent in level_b.classes
                for level_a, level_b in grids
            )
            == 1
        )
    assert not set(left_placement.hot_cells) & set(right_placement.hot_cells)


@settings(database=None, deadline=None)
@given(censuses, censuses)
def test_replication_factor_is_bounded_per_grid(left, right):
    n_bytes = sum(stats.n_bytes for stats in [*left.classes, *right.classes])
    for side_stats, placement in zip(
        (left, right), grid_layout.plan_shuffle_join(left, right)
    ):
        for level in placement.levels:
            assert (
                sum(
                    stats.bytes_on(level.exponent)
                    for stats in level.among(side_stats.classes)
                )
                <= 20 * n_bytes
            )
