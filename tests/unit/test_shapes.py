"""Tests for reshaping features and deriving new geometries, using inputs with known results."""

import cmath
import math
import random

import pytest
from pyspark.sql.functions import col, concat, lit

from arpent.functions import geometry, measures, projection, topology
from arpent.functions.boxes import Extent
from arpent.jobs.reports import describe_geometry
from arpent.operators import derived, reshaping
from tests import planar
from tests.helpers import (
    layer,
    ring_wkt,
    collect_shapes,
    rectangle_wkt,
    table,
    texts,
    values,
)

U_SHAPE = "POLYGON ((0 0, 30 0, 30 30, 20 30, 20 10, 10 10, 10 30, 0 30, 0 0))"
MIXED_COLLECTION = f"GEOMETRYCOLLECTION (LINESTRING (0 0, 300 400), {rectangle_wkt(0, 0, 2)}, POINT (1 1))"


def test_measures_include_only_members_of_matching_dimension(spark):
    offset_polygon = (
        f"POLYGON ({ring_wkt(700000, 6600000, 10)}, {ring_wkt(700001, 6600001, 2)})"
    )
    shapes = layer(spark, MIXED_COLLECTION, offset_polygon, "POINT EMPTY", None)
    columns = describe_geometry("area", "length", "n_vertices", "n_holes", "n_polygons")
    assert values(shapes, *columns) == [
        (4, 500, 8, 0, 1),
        (96, 0, 10, 1, 1),
        (0, 0, 0, 0, 0),
        (None,) * 5,
    ]


def test_wkb_round_trip_preserves_type_srid_and_z(spark):
    empty_wkts = "POINT EMPTY", "MULTIPOLYGON EMPTY", "POLYGON EMPTY"
    shapes = layer(
        spark, MIXED_COLLECTION, "POINT Z (1 2 3)", *empty_wkts, None, srid=3857
    )
    assert values(shapes, topology.from_wkb(topology.to_wkb("geom"))) == values(
        shapes, "geom"
    )


def test_bbox_filter_is_inclusive_and_compares_only_bounding_boxes(spark):
    shapes = layer(
        spark,
        "POINT (10 10)",
        "LINESTRING (-5 9, 1 20)",
        "POINT (10.01 5)",
        "POINT EMPTY",
        None,
    )
    assert values(reshaping.filter_bbox(shapes, Extent(0, 0, 10, 10)), "gid") == [1, 2]


def test_reproject_maps_projection_origin_and_round_trips(spark):
    origin = reshaping.reproject(layer(spark, "POINT Z (3 46.5 12)", srid=4326), 2154)
    assert values(origin, *describe_geometry("x", "y", "z", "srid")) == [
        pytest.approx((700000, 6600000, 12, 2154), abs=1e-6)
    ]
    shapes = layer(spark, "POINT (100000 7100000)", "POINT (1200000 6050000)", srid=0)
    for srid in (3857, 4326, 3857, 2154):
        shapes = reshaping.reproject(shapes, srid)
    expected = [
        pytest.approx(xy, abs=1e-4, rel=0)
        for xy in ((100000, 7100000), (1200000, 6050000))
    ]
    assert values(shapes, *describe_geometry("x", "y")) == expected


def test_unsupported_coordinate_systems_are_rejected(spark):
    with pytest.raises(ValueError, match="Unsupported"):
        reshaping.reproject(layer(spark, "POINT (0 0)"), 27572)
    with pytest.raises(Exception, match="Unsupported coordinate system 27572"):
        reshaping.reproject(
            layer(spark, "POINT (0 0)", srid=27572), projection.LON_LAT
        ).collect()
    with pytest.raises(Exception, match="need shapes in SRID 3857"):
        derived.add_ground_lengths(layer(spark, "LINESTRING (0 0, 1 1)")).collect()


def test_flatten_keep_first_member_and_promote_to_multi(spark):
    shapes = layer(spark, "MULTIPOINT Z ((1 1 5), (1 1 6))", "POINT EMPTY", None)
    assert texts(reshaping.flatten_2d(shapes)) == [
        "MULTIPOINT ((1 1), (1 1))",
        "POINT EMPTY",
        None,
    ]
    assert texts(reshaping.flatten_2d(shapes, explode=True)) == ["POINT (1 1)"] * 2
    assert texts(reshaping.keep_first_member(shapes)) == ["POINT Z(1 1 5)", None, None]
    assert values(reshaping.promote_to_multi(shapes), "geom.gtype") == [
        "MULTIPOINT",
        "MULTIPOINT",
        None,
    ]


def test_largest_member_prefers_polygons_and_breaks_ties_by_lowest_index(spark):
    multipolygon_with_hole = f"MULTIPOLYGON (({ring_wkt(0, 0, 10)}, {ring_wkt(0.5, 0.5, 9)}), ({ring_wkt(20, 0, 5)}), ({ring_wkt(30, 0, 5)}))"
    lines = "MULTILINESTRING ((0 0, 1 0), (0 0, 2 0))"
    shapes = layer(
        spark,
        MIXED_COLLECTION,
        multipolygon_with_hole,
        lines,
        "MULTIPOINT (1 1, 2 2)",
        "POINT EMPTY",
    )
    assert values(reshaping.keep_largest_member(shapes), "member_no") == [
        2,
        2,
        2,
        1,
        None,
    ]


def test_only_exactly_redundant_vertices_are_dropped(spark):
    cases = {
        "LINESTRING (0 0, 1 1, 1 1, 2 2, 3 3)": "MULTILINESTRING ((0 0, 3 3))",
        "LINESTRING (0 0, 5 0, 2 0)": "MULTILINESTRING ((0 0, 5 0, 2 0))",
        "LINESTRING (0 0, 1 0.000000001, 2 0)": "MULTILINESTRING ((0 0, 1 0.000000001, 2 0))",
        "LINESTRING (1 1, 1 1, 1 1)": "MULTILINESTRING ((1 1, 1 1))",
        "POLYGON ((1 0, 2 0, 2 1, 2 2, 0 0, 1 0))": "MULTIPOLYGON (((1 0, 2 0, 2 2, 0 0, 1 0)))",
        "LINESTRING EMPTY": "MULTILINESTRING EMPTY",
    }
    assert texts(reshaping.drop_redundant_vertices(layer(spark, *cases))) == list(
        cases.values()
    )


@pytest.mark.parametrize(("threshold", "area"), [(3, 96), (4, 100), (100, None)])
def test_sieve_keeps_rings_strictly_above_the_threshold(spark, threshold, area):
    sieved = reshaping.sieve_layer(
        layer(spark, f"POLYGON ({ring_wkt(0, 0, 10)}, {ring_wkt(1, 1, 2)})"), threshold
    )
    assert values(sieved, measures.area("geom")) == [area]


def test_interior_point_is_inside_polygon_when_centroid_is_outside(spark):
    result = derived.add_interior_points(derived.add_centroids(layer(spark, U_SHAPE)))
    assert values(result, *describe_geometry("x", "y", of="centroid")) == [
        pytest.approx((15, 95 / 7))
    ]
    assert values(
        result,
        *(
            topology.contains("geom", point_col)
            for point_col in ("centroid", "interior_point")
        ),
    ) == [(False, True)]


def test_bounds_and_nodes_handle_multipart_empty_and_null_lines(spark):
    disconnected_wkt = "MULTILINESTRING ((0 0, 1 0), (2 0, 3 0))"
    lines = layer(
        spark,
        "MULTILINESTRING ((3 4, 0 0))",
        disconnected_wkt,
        "LINESTRING EMPTY",
        None,
    )
    assert values(derived.add_bounds(lines), "bounds") == [
        [0, 0, 3, 4],
        [0, 0, 3, 0],
        [None] * 4,
        [None] * 4,
    ]
    assert texts(derived.network_nodes(lines), "start_point") == [
        "POINT (3 4)",
        None,
        None,
        None,
    ]


def test_ground_measures_correct_for_mercator_scale_at_latitude_60(spark):
    y = 8399737.89
    lines = layer(
        spark,
        f"LINESTRING (0 {y}, 1000 {y})",
        f"LINESTRING (0 -{y}, 0 -{y})",
        "LINESTRING EMPTY",
        srid=3857,
    )
    assert values(derived.add_ground_lengths(lines), "ground_length") == [
        pytest.approx(500),
        0,
        None,
    ]
    buffers = derived.ground_buffers(
        layer(spark, "POINT (0 0)", f"POINT (0 {y})", srid=3857), 10
    )
    assert values(buffers, measures.area("geom")) == pytest.approx(
        [math.pi * 100, math.pi * 400], rel=0.004
    )


@pytest.mark.parametrize(
    ("preset", "growth"),
    [(derived.LIGHT_SMOOTHING, 48), (derived.STRONG_SMOOTHING, 40)],
)
def test_smoothing_presets_expand_square_and_fill_hole(spark, preset, growth):
    smoothed = derived.smooth_polygons(
        layer(spark, f"POLYGON ({ring_wkt(0, 0, 100)}, {ring_wkt(40, 40, 15)})"), preset
    )
    area = 100**2 + 400 * growth + math.pi * growth**2
    assert values(smoothed, *describe_geometry("area", "n_holes", "is_valid")) == [
        (pytest.approx(area, rel=0.005), 0, True)
    ]


def test_oriented_footprints_of_rotated_and_degenerate_shapes(spark):
    shapes = layer(
        spark,
        "POLYGON ((0 0, 8 6, 5 10, -3 4, 0 0))",
        "LINESTRING (4 0, 1 0, 0 0)",
        "POINT (1 1)",
        None,
    )
    metrics = values(
        derived.oriented_footprints(shapes),
        "long_side",
        "short_side",
        "angle",
        "centre_x",
    )
    expected_rotated = pytest.approx((10, 5, math.degrees(math.atan2(3, 4)), 2.5))
    assert metrics == [expected_rotated, (4, 0, 0, 2), (None,) * 4, (None,) * 4]


def test_minimum_bounding_rectangles_and_circles_of_degenerate_point_sets(spark):
    rng = random.Random(23)

    def generate_lattice_points():
        transform = cmath.rect(
            rng.choice([0.01, 1, 7]), rng.choice([0, math.pi / 4, rng.random()])
        )
        offsets = (
            complex(rng.randrange(4), rng.randrange(4)) * transform
            for _ in range(rng.randint(2, 12))
        )
        return ", ".join(
            f"{700000 + offset.real} {6600000 + offset.imag}" for offset in offsets
        )

    multipoints = layer(
        spark, *(f"MULTIPOINT ({generate_lattice_points()})" for _ in range(3000))
    )
    footprints = derived.oriented_footprints(
        multipoints.withColumn("circle", topology.minimum_bounding_circle("geom"))
    )
    metrics = values(footprints, col("long_side") * col("short_side"), "circle.radius")
    for (area, radius), shape in zip(metrics, collect_shapes(multipoints).values()):
        points = planar.positions(shape)
        assert area == pytest.approx(
            planar.min_bounding_rectangle_area(points), abs=1e-6
        )
        assert radius == pytest.approx(planar.min_enclosing_circle(points)[2], abs=1e-6)


@pytest.mark.parametrize(
    ("ratio", "expected"),
    [(0.6, (8, 7056)), (0.9, (0, 10000)), (0, (32, 1296)), (1, (None, None))],
)
def test_shrink_stops_before_reaching_area_ratio(spark, ratio, expected):
    shrunk = derived.shrink_layer(
        layer(spark, rectangle_wkt(0, 0, 100), "POLYGON EMPTY", None), ratio
    )
    assert values(shrunk, "inset", measures.area("geom")) == [
        expected,
        (None, None),
        (None, None),
    ]


def test_shrink_and_simplify_jagged_polygon(spark):
    polar_coords = [
        (1000 + 3 * (step % 2), math.tau * step / 3000) for step in [*range(3000), 0]
    ]
    exterior = ", ".join(
        f"{radius * math.cos(angle)} {radius * math.sin(angle)}"
        for radius, angle in polar_coords
    )
    polygon = layer(spark, f"POLYGON (({exterior}))")
    shrunk = values(derived.shrink_layer(polygon, 0.6), "inset", measures.area("geom"))
    assert shrunk == [(128, pytest.approx(math.pi * 872**2, rel=0.002))]
    simplified = derived.shrink_layer(polygon, 0.6, simplify=True)
    assert values(
        simplified, geometry.n_vertices("geom") < 20, topology.is_valid("geom")
    ) == [(True, True)]
    with pytest.raises(ValueError, match="negative"):
        derived.shrink_layer(polygon, -0.1)


def test_arcs_sweep_in_both_directions_and_collinear_points_yield_lines(spark):
    triples = [
        ("-100 0", "0 100", "100 0"),
        ("100 0", "-100 0", "0 -100"),
        ("0 0", "3 3", "1 1"),
        ("0 0", None, "1 1"),
    ]
    df = table(
        spark,
        "gid int, a string, b string, c string",
        *((n, *row) for n, row in enumerate(triples)),
    )
    points = {
        name: topology.from_wkt(concat(lit("POINT ("), name, lit(")")), 2154)
        for name in "abc"
    }
    arcs = derived.build_arcs(df.withColumns(points), *"abc")
    expected = [
        (100, -180, 65, 2154),
        (100, 270, 97, 2154),
        (None, None, 3, 2154),
        (None,) * 4,
    ]
    assert (
        values(arcs, "radius", "sweep", *describe_geometry("n_vertices", "srid"))
        == expected
    )
    half_circle = values(arcs, geometry.vertices("geom"))[0]
    assert all(
        math.hypot(x, y) == pytest.approx(100) and y >= 0 for x, y, _ in half_circle
    )


def test_buffer_area_is_independent_of_vertex_density(spark):
    def build_densified_wkt(n_steps):
        corners = [(0, 0), (8, 0), (8, 4), (4, 4), (4, 8), (0, 8), (0, 0)]
        edge_samples = (
            (a, b, step / n_steps)
            for a, b in zip(corners, corners[1:])
            for step in range(n_steps)
        )
        vertices = (
            f"{x0 + fraction * (x1 - x0)} {y0 + fraction * (y1 - y0)}"
            for (x0, y0), (x1, y1), fraction in edge_samples
        )
        return f"POLYGON (({', '.join(vertices)}, 0 0))"

    expanded_area, shrunk_area = (
        measures.area(topology.buffer("geom", distance)) for distance in (100, -1)
    )
    baseline, *densified = values(
        layer(
            spark,
            build_densified_wkt(1),
            build_densified_wkt(64),
            build_densified_wkt(128),
        ),
        expanded_area,
        shrunk_area,
    )
    assert densified == [pytest.approx(baseline, rel=1e-9)] * 2
