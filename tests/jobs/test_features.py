"""Test per-feature jobs on the sample data against Python reference implementations."""

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from arpent.jobs import basemap, derived, reshaping
from tests import geodesy, planar
from tests.helpers import assert_same_rows

HALF_WORLD = 20037508.34


def sample_signed_distances(geom, margin, steps=300):
    """Sample the padded bounding box; return boundary distances (negative inside) and the area per sample."""
    xmin, ymin, xmax, ymax = np.add(
        planar.box(planar.positions(geom)), [-margin, -margin, margin, margin]
    )
    index = np.arange(steps**2) + 0.5
    x = xmin + (xmax - xmin) * index / steps**2
    y = ymin + (ymax - ymin) * (index * (math.sqrt(5) - 1) / 2 % 1)
    inside = np.zeros(len(x), dtype=bool)
    for (x0, y0), (x1, y1) in planar.segments(planar.paths(geom, 2)):
        if y0 != y1:
            inside ^= ((y0 > y) != (y1 > y)) & (
                x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)
            )
    distances = planar.boundary_distances(geom, np.column_stack([x, y]))
    return np.where(inside, -distances, distances), (xmax - xmin) * (ymax - ymin) / len(
        x
    )


def sample_simple_results(rows, geoms, n_rows=60):
    """Return evenly spaced result rows whose geometries have few enough vertices to sample quickly."""
    simple_rows = sorted(
        row for row in rows if len(planar.positions(geoms[row[0]])) <= 60
    )
    return simple_rows[:: len(simple_rows) // n_rows + 1]


def test_add_bounds(territory):
    def compute_bounds(points):
        return (
            planar.box(geodesy.lambert_to_degrees(*point) for point in points)
            if points
            else [None] * 4
        )

    expected = [
        (row["gid"], *compute_bounds(planar.positions(row["geom"])))
        for row in territory.rows("parcels")
    ]
    assert_same_rows(
        territory.run(derived.add_bounds), expected, tolerance=1e-9, relative=0
    )


def test_reproject(territory):
    expected = {4326: [], 3857: []}
    for row in territory.rows("roads"):
        for member_no, path in enumerate(planar.paths(row["geom"]), 1):
            for vertex_no, vertex in enumerate(path, 1):
                degrees = geodesy.lambert_to_degrees(*vertex)
                expected[4326].append(
                    (row["gid"], 4326, member_no, vertex_no, *degrees)
                )
                expected[3857].append(
                    (
                        row["gid"],
                        3857,
                        member_no,
                        vertex_no,
                        *geodesy.degrees_to_mercator(*degrees),
                    )
                )
    rows = territory.run(reshaping.reproject)
    for srid, tolerance in ((4326, 1e-9), (3857, 1e-4)):
        assert_same_rows(
            [row for row in rows if row.srid == srid],
            expected[srid],
            tolerance,
            relative=0,
        )


def test_add_centroids(territory):
    centroids = {
        row["gid"]: planar.centroid(row["geom"])
        for row in planar.filter_valid_rows(territory.rows("parcels"))
    }
    expected = [
        (row["gid"], *centroids.get(row["gid"], (None, None)))
        for row in territory.rows("parcels")
    ]
    assert_same_rows(territory.run(derived.add_centroids), expected)


def test_add_interior_points(territory):
    geoms = {
        row["gid"]: row["geom"]
        for row in planar.filter_valid_rows(territory.rows("parcels"))
    }
    rows = territory.run(derived.add_interior_points)
    assert len(rows) == len(territory.rows("parcels"))
    for gid, has_point, x, y in rows:
        assert has_point == (gid in geoms) == (x is not None)
        if has_point and planar.members(geoms[gid], 2):
            assert planar.strictly_inside(geoms[gid], (x, y))
        elif has_point:
            assert planar.covers(geoms[gid], (x, y))


def test_drop_redundant_vertices(territory):
    def compute_metrics(geom):
        paths = planar.paths(geom)
        vertex_counts = sum(map(len, paths)), sum(
            len(planar.remove_redundant_vertices(path)) for path in paths
        )
        return (
            ("MULTILINESTRING", *vertex_counts, planar.length(planar.segments(paths)))
            if geom
            else [None] * 4
        )

    expected = [
        (row["gid"], *compute_metrics(row["geom"])) for row in territory.rows("roads")
    ]
    assert_same_rows(territory.run(reshaping.drop_redundant_vertices), expected)


def test_sieve_layer(territory):
    def compute_metrics(geom):
        large = [
            rings
            for rings in planar.members(geom, 2)
            if planar.polygon_area(rings[:1]) > 20
        ]
        sieved = planar.Region(
            [
                [ring for ring in rings if planar.polygon_area([ring]) > 20]
                for rings in large
            ],
            [],
        )
        return (
            (len(large), sieved.n_holes, math.fsum(sieved.areas))
            if large
            else [None] * 3
        )

    expected = [
        (row["gid"], *compute_metrics(row["geom"]))
        for row in planar.filter_valid_rows(territory.rows("parcels"))
    ]
    assert_same_rows(territory.run(reshaping.sieve_layer), expected)


def test_oriented_footprints(territory):
    geoms = {row["gid"]: row["geom"] for row in territory.rows("buildings")}
    rows = territory.run(derived.oriented_footprints)
    assert len(rows) == len(geoms)
    for row in rows:
        points = np.array(
            [complex(*point) for point in set(planar.positions(geoms[row.gid]))]
        )
        if len(points) < 2:
            assert set(row[1:]) == {None}
            continue
        assert row.area == pytest.approx(
            planar.min_bounding_rectangle_area(planar.positions(geoms[row.gid])),
            abs=1e-6,
        )
        axis_aligned = (points - complex(row.centre_x, row.centre_y)) * np.exp(
            -1j * math.radians(row.angle)
        )
        sides = 2 * abs(axis_aligned.real).max(), 2 * abs(axis_aligned.imag).max()
        assert (row.long_side, row.short_side) == pytest.approx(sides, abs=1e-6)
        assert 0 <= row.angle < 180 and row.long_side >= row.short_side


def test_build_arcs(territory):
    expected = []
    for row in territory.rows("roads"):
        paths = planar.paths(row["geom"])
        if (
            row["type"] != "bretelle"
            or len(paths) != 1
            or not len(paths[0]) == len(set(paths[0])) == 3
        ):
            continue
        if planar.side(*paths[0]) == 0:
            expected.append(
                (row["gid"], None, None, 3, planar.length(pairwise(paths[0])))
            )
            continue
        _, mid, end = (complex(*point) - complex(*paths[0][0]) for point in paths[0])
        centre = mid * (end / mid - abs(end / mid) ** 2) / (2j * (end / mid).imag)
        mid_angle, end_angle = (
            math.degrees(np.angle(1 - point / centre)) % 360 for point in (mid, end)
        )
        sweep = end_angle if mid_angle < end_angle else end_angle - 360
        angles = [*np.arange(0, abs(sweep) - 1e-7, 360 / 128), abs(sweep)]
        length = sum(
            2 * abs(centre) * math.sin(math.radians(b - a) / 2)
            for a, b in pairwise(angles)
        )
        expected.append((row["gid"], abs(centre), sweep, len(angles), length))
    assert_same_rows(territory.run(derived.build_arcs), expected)


def test_ground_buffers(territory):
    geoms = {
        row["id"]: row["geom"]
        for row in planar.filter_valid_rows(territory.rows("map_features"))
    }
    latitudes = {
        key: geodesy.mercator_to_degrees(*planar.centroid(geom))[1]
        for key, geom in geoms.items()
    }
    rows = territory.run(derived.ground_buffers)
    radii = [
        (key, 100 / math.cos(math.radians(latitude)))
        for key, latitude in latitudes.items()
    ]
    assert_same_rows([row[:2] for row in rows], radii)
    for row in sample_simple_results(rows, geoms):
        distances, sample_area = sample_signed_distances(geoms[row.id], row.radius)
        assert row.area == pytest.approx(
            (distances <= row.radius).sum() * sample_area, rel=0.01
        )


def test_smooth_polygons(territory):
    geoms = {
        row["gid"]: row["geom"]
        for row in planar.filter_valid_rows(territory.rows("heat_zones"))
    }
    rows = territory.run(derived.smooth_polygons)
    assert sorted(row.gid for row in rows) == sorted(geoms)
    for row in rows:
        xmin, ymin, xmax, ymax = planar.box(planar.positions(geoms[row.gid]))
        assert (row.width, row.height) == pytest.approx(
            (xmax - xmin + 96, ymax - ymin + 96), rel=0.005
        )
    for row in sample_simple_results(rows, geoms):
        distances, sample_area = sample_signed_distances(geoms[row.gid], 50)
        assert row.area == pytest.approx(
            (distances <= 48).sum() * sample_area, rel=0.01
        )


def test_smooth_polygons_boldly_buffers_by_40m_within_simplification_tolerance(
    territory,
):
    geoms = {
        row["gid"]: row["geom"]
        for row in planar.filter_valid_rows(territory.rows("heat_zones"))
    }
    rows = territory.run(derived.smooth_polygons_boldly)
    assert sorted(row.gid for row in rows) == sorted(geoms)
    for row in rows:
        xmin, ymin, xmax, ymax = planar.box(planar.positions(geoms[row.gid]))
        assert (
            59 < row.width - (xmax - xmin) < 80.5
            and 59 < row.height - (ymax - ymin) < 80.5
        )


def test_shrink_layer(territory):
    features = planar.filter_valid_rows(territory.rows("map_features"))
    geoms = {row["id"]: row["geom"] for row in features if planar.area(row["geom"])}
    rows = territory.run(derived.shrink_layer)
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, planar.area(geom)) for key, geom in geoms.items()],
    )
    assert all(
        0.6 * row.area_before < row.area_after <= row.area_before for row in rows
    )
    for row in sample_simple_results(rows, geoms):
        distances, sample_area = sample_signed_distances(geoms[row.id], 0)
        assert row.area_after == pytest.approx(
            (distances < -row.inset).sum() * sample_area, rel=0.02
        )
        assert (
            distances < -max(2 * row.inset, 4)
        ).sum() * sample_area < 0.605 * row.area_before


def test_label_points(territory):
    geoms = {row["id"]: row["geom"] for row in territory.rows("map_features")}
    rows = territory.run(basemap.label_points)
    assert len(rows) == len(geoms)
    for key, method, x, y in rows:
        geom = geoms[key]
        points = planar.positions(geoms[key])
        polygons = (
            planar.members(geom, 2)
            if planar.is_valid(geom)
            else planar.even_odd_region(geom).polygons
        )
        if not points:
            assert (method, x, y) == (None, None, None)
        elif len(set(points)) == 1:
            assert (method, (x, y)) == ("point", points[0])
        elif 0 < sum(len(ring) for rings in polygons for ring in rings) <= 5:
            assert (method, (x, y)) == (
                "centroid",
                pytest.approx(planar.centroid(geom), abs=1e-6),
            )
        else:
            assert method == "interior"
            assert (planar.strictly_inside if polygons else planar.covers)(geom, (x, y))


def douglas_peucker(path, tolerance):
    chord = {
        "members": [
            {"dim": 1, "rings": [[{"x": x, "y": y} for x, y in (path[0], path[-1])]]}
        ]
    }
    distances = planar.boundary_distances(chord, path)
    if distances.max() <= tolerance:
        return [path[0], path[-1]]
    split_index = distances.argmax()
    return douglas_peucker(path[: split_index + 1], tolerance)[:-1] + douglas_peucker(
        path[split_index:], tolerance
    )


def test_generalize_for_zoom(territory):
    expected = []
    for row in planar.filter_valid_rows(territory.rows("map_features")):
        for zoom in (8, 10, 12):
            pixel_size = 40075016.6855785 / (256 * 2**zoom)
            if math.sqrt(planar.area(row["geom"])) >= pixel_size:
                simplified = [
                    [douglas_peucker(ring, pixel_size) for ring in rings]
                    for rings in planar.members(row["geom"])
                ]
                parts = [
                    [ring for ring in rings if len(ring) > 3]
                    for rings in simplified
                    if len(rings[0]) > 3
                ]
                n_vertices = sum(len(ring) for rings in parts for ring in rings)
                expected.append(
                    (
                        row["id"],
                        zoom,
                        len(parts),
                        n_vertices,
                        math.fsum(map(planar.polygon_area, parts)),
                    )
                )
    assert_same_rows(territory.run(basemap.generalize_for_zoom), expected)


def clipped_measures(geom, west, south, east, north):
    """Return the area and length of a geometry clipped to a box, or None if they are disjoint.

    Edges are split where they cross the box's extended sides. Clamping the rings to the box then gives the area.
    """
    area = length = 0.0
    size = np.array([east - west, north - south])
    intersects = False
    for part, rings in zip(geom["members"], planar.members(geom)):
        for ring_index, path in enumerate(
            np.array(ring) - (west, south) for ring in rings
        ):
            start = path[:-1, None]
            delta = np.diff(path, axis=0)[:, None]
            with np.errstate(divide="ignore", invalid="ignore"):
                fractions = np.nan_to_num(
                    (np.array([(0, 0), size]) - start) / delta
                ).reshape(-1, 4)
            fractions = np.sort(np.clip(np.pad(fractions, ((0, 0), (1, 0))), 0, 1))
            points = np.vstack(
                [(start + fractions[:, :, None] * delta).reshape(-1, 2), path[-1:]]
            )
            clamped = np.clip(points, 0, size)
            is_within = np.abs(points - clamped).max(axis=1) < 1e-9
            intersects |= bool(is_within.any())
            if part["dim"] == 1:
                length += np.hypot(
                    *np.diff(points, axis=0)[is_within[:-1] & is_within[1:]].T
                ).sum()
            if part["dim"] == 2:
                area += abs(np.trapezoid(*clamped.T)) * (-1 if ring_index else 1)
    return (float(area), float(length)) if intersects or area > 1 else None


def tile_parts(geom, z):
    """Yield each tile that intersects the geometry, with the area and length of the intersection."""
    (xmin, ymin, xmax, ymax), w = (
        planar.box(planar.positions(geom)),
        2 * HALF_WORLD / 2**z,
    )
    for x in range(
        int((xmin - 1 + HALF_WORLD) // w), int((xmax + 1 + HALF_WORLD) // w) + 1
    ):
        for y in range(
            int((HALF_WORLD - ymax - 1) // w), int((HALF_WORLD - ymin + 1) // w) + 1
        ):
            bounds = (
                x * w - HALF_WORLD,
                HALF_WORLD - (y + 1) * w,
                (x + 1) * w - HALF_WORLD,
                HALF_WORLD - y * w,
            )
            if measures := clipped_measures(geom, *bounds):
                yield x, y, measures


def test_cut_map_tiles(territory):
    tiles = defaultdict(list)
    for row in planar.filter_valid_rows(territory.rows("map_features")):
        for z in (8, 10, 12):
            for x, y, measures in tile_parts(row["geom"], z):
                tiles[z, x, y, row["layer"]].append(measures)
    expected = [
        (*tile, len(measures), *map(math.fsum, zip(*measures)))
        for tile, measures in tiles.items()
    ]
    assert_same_rows(territory.run(basemap.cut_map_tiles), expected, tolerance=0.001)


def test_publish_base_map(territory):
    def get_label_sort_key(row):
        return row["population"] is not None, -(row["population"] or 0), row["id"]

    occupied_cells, expected = set(), []
    for row in sorted(territory.rows("map_features"), key=get_label_sort_key):
        geom = row["geom"]
        if planar.members(geom, 2) and not planar.is_valid(geom):
            polygons = planar.even_odd_region(geom).polygons
            repaired = [
                [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings]
                for rings in polygons
            ]
            geom = {
                "gtype": "MULTIPOLYGON",
                "members": [{"dim": 2, "rings": rings} for rings in repaired],
            }
        area = planar.area(geom)
        length = planar.length(planar.segments(planar.paths(geom, 1)))
        for z in (10, 12, 14):
            pixel_size = 40075016.6855785 / (256 * 2**z)
            cells = {
                (z, *(round((coord / pixel_size - 32) / 64) for coord in pt))
                for (pt,) in planar.paths(geom, 0)
            }
            if length or area >= pixel_size**2 or cells - occupied_cells:
                has_label = bool(row["name"]) and (
                    not length or len(row["name"]) <= length / 2 ** (20 - z)
                )
                for x, y, measures in tile_parts(geom, z):
                    expected.append(
                        (
                            z,
                            x,
                            y,
                            row["id"],
                            row["layer"],
                            *map(float, measures),
                            has_label,
                        )
                    )
            occupied_cells |= cells
    assert_same_rows(territory.run(basemap.publish_base_map), expected, tolerance=0.001)
