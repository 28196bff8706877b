"""Tests for overlays of random geometries, using integer coordinates so that touches and shared edges are common."""

import itertools
import math

import pytest

from arpent.functions import geometry, measures
from arpent.jobs.reports import describe_geometry
from arpent.operators import dissolve, overlay, proximity, spatial_joins
from tests import planar
from tests.helpers import (
    assert_same_rows,
    layer,
    random_shapes,
    collect_shapes,
    rectangle_wkt,
)

SEEDS = [31]


def valid_rings(shapes):
    """Return the rings of each valid shape that has polygons."""
    rings_by_key = {
        key: planar.paths(shape, 2)
        for key, shape in shapes.items()
        if planar.is_valid(shape)
    }
    return {key: rings for key, rings in rings_by_key.items() if rings}


def rings_to_shape(rings):
    return {
        "members": [
            {"dim": 2, "rings": [[{"x": x, "y": y} for x, y in ring] for ring in rings]}
        ]
    }


def pieces(line, rings):
    """Split a line at the rings and return (segment, is_inside, on_boundary) for each segment."""
    zone = planar.Rings(rings)
    counts = {
        segment: zone.count(planar.midpoint(segment))
        for segment in planar.split(planar.segments(line), zone.edges)
    }
    return [
        (segment, not boundary_hits and crossings % 2 == 1, boundary_hits > 0)
        for segment, (crossings, boundary_hits) in counts.items()
    ]


@pytest.mark.parametrize("seed", SEEDS)
def test_line_clip_and_containment_match_exact_reference(spark, seed):
    lines = layer(
        spark,
        *(wkt for wkt in random_shapes(seed, 600, span=8) if wkt.startswith("LINE"))
    )
    zones = layer(
        spark,
        *random_shapes(seed + 1, 40, span=8),
        rectangle_wkt(-2, -2, 8),
        key="zone"
    )
    valid_lines = {
        key: shape
        for key, shape in collect_shapes(lines).items()
        if planar.is_valid(shape)
    }
    valid_zones = valid_rings(collect_shapes(zones))
    expected_clipped = []
    expected_contained = []
    for (gid, line), (zone, rings) in itertools.product(
        valid_lines.items(), valid_zones.items()
    ):
        if planar.intersects(line, rings_to_shape(rings)):
            segments = pieces(planar.paths(line), rings)
            covered_segments = [
                segment
                for segment, is_inside, on_boundary in segments
                if is_inside or on_boundary
            ]
            expected_clipped.append((gid, zone, planar.length(covered_segments)))
            if len(covered_segments) == len(segments) and any(
                is_inside for _, is_inside, _ in segments
            ):
                expected_contained.append((gid, zone))
    assert_same_rows(
        overlay.clip(lines, zones)
        .select("gid", "zone", measures.length("geom"))
        .collect(),
        expected_clipped,
    )
    polygons = zones.withColumn(
        "geom", geometry.keep_dimension("geom", geometry.POLYGON)
    )
    pairs = spatial_joins.containment_join(lines, polygons).collect()
    assert_same_rows(
        [
            pair
            for pair in pairs
            if pair.gid in valid_lines and pair.zone in valid_zones
        ],
        expected_contained,
    )


@pytest.mark.parametrize("seed", SEEDS)
def test_erase_and_covered_area_sum_to_total_area(spark, seed):
    features, masks = (
        layer(spark, *random_shapes(seed + n, 150, span=20)) for n in (2, 3)
    )
    mask_rings = list(valid_rings(collect_shapes(masks)).values())
    expected_erased = []
    expected_covered = []
    shapes_by_gid = collect_shapes(features)
    parcels = valid_rings(shapes_by_gid)
    for gid, rings in parcels.items():
        intersecting_masks = [
            mask
            for mask in mask_rings
            if planar.intersects(rings_to_shape(rings), rings_to_shape(mask))
        ]
        remaining_area = math.fsum(
            planar.build_region(
                rings,
                *intersecting_masks,
                rule=lambda within: within[0] and not any(within[1:])
            ).areas
        )
        expected_erased.append((gid, len(intersecting_masks), remaining_area, True))
        expected_covered.append((gid, planar.area(shapes_by_gid[gid]) - remaining_area))
    rows = (
        overlay.erase(features, masks, "gid")
        .select("gid", "n_masks", *describe_geometry("area", "is_valid"))
        .collect()
    )
    assert_same_rows([row for row in rows if row.gid in parcels], expected_erased)
    rows = (
        overlay.covered_area(features, masks, "gid")
        .select("gid", "covered_area")
        .collect()
    )
    assert_same_rows([row for row in rows if row.gid in parcels], expected_covered)


@pytest.mark.parametrize("seed", SEEDS)
def test_dissolved_polygons_match_the_exact_union(spark, seed):
    shapes = layer(spark, *random_shapes(seed + 4, 200, span=30))
    union = planar.build_region(*valid_rings(collect_shapes(shapes)).values())
    dissolved = dissolve.dissolve_polygons(shapes, []).select(
        *describe_geometry("area", "is_valid")
    )
    assert_same_rows(dissolved.collect(), [(area, True) for area in union.areas])


@pytest.mark.parametrize("seed", SEEDS)
def test_nearest_feature_breaks_ties_by_lowest_id(spark, seed):
    points = layer(spark, *random_shapes(seed + 5, 60, span=70, points_only=True))
    features = layer(spark, *random_shapes(seed + 6, 30))
    shapes_by_gid = collect_shapes(features)
    expected = []
    for gid, point in collect_shapes(points).items():
        distances = {
            key: float(planar.distance(point, shape))
            for key, shape in shapes_by_gid.items()
        }
        nearest_keys = [
            key
            for key, distance in distances.items()
            if distance <= min(*distances.values(), 19.5) + 1e-6
        ]
        expected += [(gid, key, distances[key]) for key in sorted(nearest_keys)[:1]]
    assert_same_rows(
        proximity.nearest_feature(points, features, "gid", 19.5).drop("geom").collect(),
        expected,
    )
