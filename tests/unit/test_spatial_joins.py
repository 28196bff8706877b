"""Tests for spatial joins, using edge cases and random geometries that touch, cross and are often invalid."""

import itertools
import math
import random

import pytest
from pyspark.sql.functions import array_size, expr, lit

from arpent.errors import ConstraintViolation
from arpent.functions import topology
from arpent.operators import proximity, spatial_joins
from tests import planar
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    layer,
    random_shapes,
    ring_wkt,
    collect_shapes,
    rectangle_wkt,
    values,
)

POLYGON_WITH_HOLE = f"POLYGON ({ring_wkt(0, 0, 100)}, {ring_wkt(40, 40, 20)})"


@pytest.mark.parametrize("points_only", [False, True])
def test_all_join_types_match_brute_force(spark, many_partitions, points_only):
    left = layer(
        spark, *random_shapes(1, 90, points_only=points_only), None, "POINT EMPTY"
    )
    right = layer(spark, *random_shapes(2, 50), None, "POLYGON EMPTY", key="other")
    all_pairs = itertools.product(
        collect_shapes(left).items(), collect_shapes(right).items()
    )
    expected = [
        (a, b)
        for (a, left_shape), (b, right_shape) in all_pairs
        if planar.intersects(left_shape, right_shape)
    ]
    matched_ids = sorted({a for a, _ in expected})
    unmatched_ids = [gid for gid in range(1, 93) if gid not in matched_ids]
    pairs = spatial_joins.spatial_join(right, left).select("gid", "other")
    assert_same_rows(pairs.collect(), expected)
    assert not any(
        operator in get_final_plan(pairs)
        for operator in ("Cartesian", "NestedLoop", "Python")
    )
    assert_same_rows(
        spatial_joins.spatial_join(left, right, "left").collect(),
        expected + [(a, None) for a in unmatched_ids],
    )
    assert values(spatial_joins.spatial_semi_join(left, right), "gid") == matched_ids
    assert values(spatial_joins.spatial_anti_join(left, right), "gid") == unmatched_ids


def test_subdividing_complex_polygon_preserves_join_results(spark):
    rng = random.Random(3)
    polar_coords = [
        (rng.randint(300, 400), math.tau * step / 900) for step in range(900)
    ]
    vertices = [
        (2 * round(radius * math.cos(angle)), 2 * round(radius * math.sin(angle)))
        for radius, angle in polar_coords
    ]
    exterior = ", ".join(f"{x} {y}" for x, y in [*vertices, vertices[0]])
    zone = layer(
        spark,
        f"POLYGON (({exterior}), {ring_wkt(-50, -50, 100)}, {ring_wkt(900, 0, 100)})",
        key="zone",
    )
    midpoints = [
        ((x0 + x1) / 2, (y0 + y1) / 2)
        for (x0, y0), (x1, y1) in itertools.pairwise(vertices)
    ]
    coords = [
        *vertices,
        *midpoints,
        *itertools.product(range(-800, 1050, 50), range(-800, 800, 25)),
    ]
    rings = planar.Rings(planar.paths(collect_shapes(zone)[1]))
    pairs = spatial_joins.spatial_join(
        layer(spark, *(f"POINT ({x} {y})" for x, y in coords)), zone
    )
    assert values(pairs, "gid") == [
        gid for gid, xy in enumerate(coords, 1) if rings.covers(xy)
    ]
    assert (
        values(zone, array_size(topology.subdivide_for_points("geom")), by="zone")[0]
        > 7
    )


def test_spatial_join_rejects_mixed_srids_but_allows_unknown_srid(spark):
    zone = layer(spark, rectangle_wkt(0, 0, 5), key="zone")
    assert (
        spatial_joins.spatial_join(layer(spark, "POINT (1 1)", srid=0), zone).count()
        == 1
    )
    with pytest.raises(ConstraintViolation, match="coordinate systems"):
        spatial_joins.spatial_join(layer(spark, "POINT (1 1)", srid=4326), zone)


def test_containment_requires_an_interior_point(spark):
    cases = {
        "LINESTRING (10 10, 20 20)": True,
        "LINESTRING (0 0, 50 0, 50 10)": True,
        "LINESTRING (5 5, 5 5)": True,
        "MULTILINESTRING ((0 0, 50 0), (5 5, 5 5))": True,
        "LINESTRING (0 0, 50 0)": False,
        "LINESTRING (0 5, 0 5)": False,
        "LINESTRING (30 50, 41 50)": False,
        "LINESTRING (45 45, 50 50)": False,
        rectangle_wkt(30, 30, 40): False,
    }
    pairs = spatial_joins.containment_join(
        layer(spark, *cases), layer(spark, POLYGON_WITH_HOLE, key="zone")
    )
    assert values(pairs, "gid") == [
        gid for gid, is_inside in enumerate(cases.values(), 1) if is_inside
    ]


def test_containment_join_handles_invalid_zone(spark):
    zone = layer(
        spark,
        f"MULTIPOLYGON (({ring_wkt(0, 0, 10)}), ({ring_wkt(10, 0, 10)}))",
        key="zone",
    )
    roads = layer(
        spark,
        "LINESTRING (5 5, 15 5)",
        "LINESTRING (10 2, 10 8)",
        "LINESTRING (15 5, 25 5)",
    )
    assert values(spatial_joins.containment_join(roads, zone), "gid") == [1]


def test_ground_distance_uses_the_latitude_of_the_left_shape(spark):
    y = 8399737.89
    points = layer(spark, "POINT (0 0)", f"POINT (0 {y})", None, srid=3857)
    roads = (
        "LINESTRING (500 -9, 500 9)",
        "LINESTRING (900 0, 900 0)",
        f"POINT (900 {y})",
    )
    pairs = spatial_joins.ground_distance_join(
        points, layer(spark, *roads, srid=3857, key="road"), 500
    )
    assert_same_rows(pairs.collect(), [(1, 1, 500.0), (2, 3, 450.0)])


def test_ground_distance_treats_unknown_srid_as_web_mercator(spark):
    road = layer(spark, "LINESTRING (400 -9, 400 9)", srid=3857, key="road")
    assert spatial_joins.ground_distance_join(
        layer(spark, "POINT (0 0)", srid=0), road, 500
    ).collect() == [(1, 1, 400)]


@pytest.mark.parametrize("form", ["POINT ({} 1)", "LINESTRING ({0} 1, {0} 2)"])
def test_transfer_attribute_uses_lowest_source_id_even_if_value_is_null(spark, form):
    parcels = layer(
        spark,
        rectangle_wkt(0, 0, 5),
        rectangle_wkt(5, 0, 5),
        rectangle_wkt(20, 0, 5),
        None,
    ).withColumn("use", lit("own"))
    sources = layer(spark, *(form.format(x) for x in (7, 5, 5, 1)))
    sources = sources.withColumn("use", expr("nullif(string(gid), '1')"))
    updated = spatial_joins.transfer_attribute(parcels, sources, ["use"], "gid", "gid")
    assert values(updated, "use", "source_gid") == [
        ("2", 2),
        (None, 1),
        ("own", None),
        ("own", None),
    ]


def test_nearest_feature_edge_cases(spark, many_partitions):
    buildings = layer(
        spark,
        rectangle_wkt(200.0000005, 0, 10),
        POLYGON_WITH_HOLE,
        POLYGON_WITH_HOLE,
        None,
        "POLYGON EMPTY",
        srid=0,
    )
    coords = ["50 45", "10 10", "150 5", "-1000 50", "-1000.01 50", "50 45"]
    points = layer(spark, *(f"POINT ({xy})" for xy in coords), None, "POINT EMPTY")
    nearest = proximity.nearest_feature(points, buildings, "gid").select(
        "gid", "nearest_gid", "distance"
    )
    assert_same_rows(
        nearest.collect(),
        [(1, 2, 5.0), (2, 2, 0.0), (3, 1, 50.0), (4, 2, 1000.0), (6, 2, 5.0)],
    )
    with pytest.raises(ValueError, match="single points"):
        proximity.nearest_feature(buildings, buildings, "gid")


def test_network_coverage_distance_is_inclusive_and_points_are_counted_once(spark):
    points = layer(
        spark,
        "POINT (700003 6600025)",
        "POINT (700003 6600025.01)",
        "POINT EMPTY",
        None,
    )
    network = layer(spark, *["LINESTRING (700000 6600000, 700049 6600000)"] * 3)
    assert proximity.compute_network_coverage(points, network, 25, []).collect() == [
        (4, 1, 25.0)
    ]
