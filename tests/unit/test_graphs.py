"""Tests for spatial clustering and dependency graphs."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from arpent.functions import geometry, topology
from arpent.jobs.reports import describe_geometry
from arpent.operators import clusters, lineage
from tests import planar
from tests.helpers import (
    assert_same_rows,
    layer,
    random_shapes,
    collect_shapes,
    table,
    values,
)


def expected_labels(ids, links):
    return [
        (gid, min(group), len(group))
        for group in planar.connected_components(ids, links)
        for gid in group
    ]


def test_cluster_distance_threshold_is_inclusive(spark, monkeypatch):
    monkeypatch.setattr(clusters, "SHAPES_PER_PART", 2)
    points = layer(
        spark,
        *(f"POINT ({x} 0)" for x in (20, 0, 10, 31, 20, 20, 20)),
        None,
        "POINT EMPTY",
    )
    clustered = clusters.cluster_within(points, "gid", 10)
    assert values(clustered, "cluster_id") == [1, 1, 1, 4, 1, 1, 1]
    metrics = (
        "n_features",
        *describe_geometry("x", of="centroid"),
        *describe_geometry("x", of="centre"),
        "radius",
    )
    summary = clusters.cluster_summary(clustered)
    assert values(summary, *metrics, by="cluster_id") == [
        (6, 15, 10, 10),
        (1, 31, 31, 0),
    ]
    parts = clusters.collect_cluster_geometries(clustered, "gid")
    assert (
        parts.count() > 2
        and parts.agg(F.sum(geometry.n_members("geom"))).first()[0] == 7
    )
    assert all(
        values(
            clustered.join(summary, "cluster_id"), topology.intersects("circle", "geom")
        )
    )


def test_clusters_of_mixed_shapes_match_brute_force(spark, many_partitions):
    shapes = layer(spark, *random_shapes(17, 70, span=90))
    shapes_by_id = collect_shapes(shapes)
    links = [
        (a, b)
        for a, b in itertools.combinations(shapes_by_id, 2)
        if planar.distance(shapes_by_id[a], shapes_by_id[b]) <= 4.5
    ]
    assert_same_rows(
        clusters.cluster_within(shapes, "gid", 4.5).drop("geom").collect(),
        expected_labels(shapes_by_id, links),
    )


def test_points_cluster_regardless_of_direction_or_position_in_block(
    spark, many_partitions
):
    """Isolated point pairs on both sides of the axes alternate between just under and just over the threshold."""
    rng, points, links = random.Random(23), [], []
    for index, corner in enumerate(
        itertools.product(range(-1500, 1500, 100), repeat=2)
    ):
        x, y = (coord + rng.uniform(0, 50) for coord in corner)
        distance = 10.001 if index % 2 else 9.999
        angle = rng.uniform(0, math.tau)
        points += [
            (x, y),
            (x + distance * math.cos(angle), y + distance * math.sin(angle)),
        ]
        if distance < 10:
            links.append((len(points) - 1, len(points)))
    clustered = clusters.cluster_within(
        layer(spark, *(f"POINT ({x} {y})" for x, y in points)), "gid", 10
    )
    assert_same_rows(
        clustered.drop("geom").collect(),
        expected_labels(range(1, len(points) + 1), links),
    )


def test_dense_cells_are_subdivided_until_connectivity_is_resolved(spark):
    """Two dense diagonals of points are just over the threshold apart; in a second copy, one point connects them."""
    rng = random.Random(19)
    offsets = [rng.uniform(0.5, 4) for _ in range(100)]
    diagonals = [(t, 4.5 - t) for t in offsets] + [(t + 7.2, 11.7 - t) for t in offsets]
    points = [
        *diagonals,
        *((x - 707, y - 707) for x, y in diagonals),
        (9.3 - 707, 9.3 - 707),
    ]
    links = [
        (a, b)
        for (a, p), (b, q) in itertools.combinations(enumerate(points, 1), 2)
        if math.dist(p, q) <= 10
    ]
    expected = expected_labels(range(1, len(points) + 1), links)
    assert len({cluster for _, cluster, _ in expected}) == 3
    clustered = clusters.cluster_within(
        layer(spark, *(f"POINT ({x} {y})" for x, y in points)), "gid", 10
    )
    assert_same_rows(clustered.drop("geom").collect(), expected)


def edges(spark, *pairs):
    return table(spark, "source string, dependent string", *map(tuple, pairs))


@pytest.mark.parametrize("work_per_family", [0, 500_000])
def test_depth_is_longest_path_and_null_downstream_of_cycle(
    spark, monkeypatch, work_per_family
):
    monkeypatch.setattr(lineage, "WORK_PER_FAMILY", work_per_family)
    graph = edges(
        spark, "ab", "ab", "bc", "ac", "cc", "aa", "rx", "xy", "yx", "yc", "pq", "qp"
    )
    expected = [
        ("a", "c", 2, 1, 2),
        ("a", "b", 1, 2, 1),
        ("r", "c", None, 1, 3),
        ("r", "x", None, 2, 2),
    ]
    ordered = lineage.rebuild_order(lineage.dependency_closure(graph))
    assert_same_rows(ordered.collect(), [*expected, ("r", "y", None, 3, 1)])
    closure_from_roots = lineage.dependency_closure(
        graph, roots=table(spark, "view string", "b", "p")
    )
    assert_same_rows(closure_from_roots.collect(), [("b", "c", 1), ("p", "q", None)])


def test_dependency_closure_handles_deep_view_chain(spark):
    closure = lineage.dependency_closure(
        edges(spark, *itertools.pairwise(map(str, range(3000))))
    )
    assert_same_rows(
        closure.collect(), [("0", str(depth), depth) for depth in range(1, 3000)]
    )
