"""Test spatial join, clip and dissolve jobs on the sample layers against an exact geometry reference implementation."""

import functools
import math
from collections import defaultdict

import numpy as np

from arpent.jobs import clustering, locating, overlay
from tests import planar
from tests.helpers import assert_same_rows


def find_intersecting_pairs(left, right):
    candidates_by_gid = defaultdict(list)
    for a, b in planar.find_nearby_row_pairs(left, right):
        candidates_by_gid[a["gid"]].append(b["geom"])
    return candidates_by_gid


def split_roads_by_zone(roads, zones, key):
    """Yield each road and nearby zone, with the road segments inside, on and outside the zone boundary."""
    zones_by_key = {zone[key]: zone for zone in zones}
    get_rings = functools.cache(
        lambda zone_id: planar.Rings(planar.paths(zones_by_key[zone_id]["geom"]))
    )
    for road, zone in planar.find_nearby_row_pairs(roads, zones):
        rings, edges = get_rings(zone[key]), planar.segments(planar.paths(road["geom"]))
        candidate_pairs = planar.find_overlapping_pairs(
            [planar.box(planar.positions(road["geom"]))], rings.boxes
        )
        inside, on_boundary, outside = [], [], []
        degenerate_segments = [
            (path[0], path[0])
            for path in planar.paths(road["geom"])
            if len(set(path)) == 1
        ]
        for segment in [
            *planar.split(edges, [rings.edges[j] for _, j in candidate_pairs]),
            *degenerate_segments,
        ]:
            n_crossings, boundary_hits = rings.count(planar.midpoint(segment))
            (
                on_boundary if boundary_hits else inside if n_crossings % 2 else outside
            ).append(segment)
        yield road, zone, inside, on_boundary, outside


def test_spatial_join_shapes(territory):
    pairs = planar.find_nearby_row_pairs(
        territory.rows("buildings"), territory.rows("parcels")
    )
    expected = [
        (a["gid"], b["gid"])
        for a, b in pairs
        if planar.intersects(a["geom"], b["geom"])
    ]
    assert_same_rows(territory.run(locating.spatial_join_shapes), expected)


def test_roads_in_opportunity_communes(spark, territory):
    communes = [row for row in territory.rows("communes") if row["opp"] is not None]
    expected = [
        (road["gid"], commune["commune"], road["id"], road["type"], road["emprise"])
        for road, commune, inside, _, outside in split_roads_by_zone(
            territory.rows("roads"), communes, "commune"
        )
        if inside and not outside
    ]
    assert_same_rows(territory.run(locating.roads_in_opportunity_communes), expected)
    assert "geom" in spark.table("roads_in_opportunity_communes").columns


def test_clip_lines(territory):
    roads = planar.filter_valid_rows(territory.rows("roads"))
    zones = planar.filter_valid_rows(territory.rows("heat_zones"))
    expected = []
    for road, zone, inside, on_boundary, _ in split_roads_by_zone(roads, zones, "gid"):
        if inside or planar.intersects(road["geom"], zone["geom"]):
            length = planar.length(inside + on_boundary)
            ids = f"L{road['gid']}", f"P{zone['gid']}"
            expected.append(
                (
                    *ids,
                    road["id"],
                    road["type"],
                    road["emprise"],
                    length if length >= 0.001 else 0.0,
                )
            )
    rows = territory.run(overlay.clip_lines)
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(row.n_pieces >= 1 for row in rows)


def test_road_length_per_commune(territory):
    lengths_by_key = defaultdict(list)
    roads = planar.filter_valid_rows(territory.rows("roads"))
    for road, commune, inside, on_boundary, _ in split_roads_by_zone(
        roads, territory.rows("communes"), "commune"
    ):
        if planar.length(inside + on_boundary) > 0.001:
            lengths_by_key[commune["commune"], road["emprise"]].append(
                planar.length(inside + on_boundary)
            )
    expected = [
        (*key, len(lengths), math.fsum(lengths))
        for key, lengths in lengths_by_key.items()
    ]
    assert_same_rows(territory.run(overlay.road_length_per_commune), expected)


def test_erase_masks(territory):
    parcels = territory.rows("parcels")
    candidates = find_intersecting_pairs(
        parcels,
        planar.filter_valid_rows(
            row for row in territory.rows("heat_zones") if (row["range_id"] or 0) >= 4
        ),
    )

    def compute_metrics(parcel):
        if not planar.is_valid(parcel["geom"]):
            return None, None, None
        polygons = {
            "members": [part for part in parcel["geom"]["members"] if part["dim"] == 2]
        }
        masks = [
            planar.paths(mask)
            for mask in candidates[parcel["gid"]]
            if planar.intersects(polygons, mask)
        ]
        difference = planar.build_region(
            planar.paths(polygons),
            *masks,
            rule=lambda within: within[0] and not any(within[1:]),
        )
        areas = [area for area in difference.areas if area >= 0.001]
        return len(masks), len(areas), math.fsum(areas)

    assert_same_rows(
        territory.run(overlay.erase_masks),
        [(row["gid"], *compute_metrics(row)) for row in parcels],
    )


def test_parcel_built_share(territory):
    parcels = territory.rows("parcels")
    candidates = find_intersecting_pairs(
        parcels, planar.filter_valid_rows(territory.rows("buildings"))
    )
    expected = []
    for gid, geom in ((row["gid"], row["geom"]) for row in parcels):
        area = (
            planar.area(geom)
            if planar.is_valid(geom)
            else math.fsum(planar.even_odd_region(geom).areas)
        )
        if area > 0:
            rings = planar.paths(geom, 2), *map(planar.paths, candidates[gid])
            built_area = math.fsum(
                planar.build_region(
                    *rings, rule=lambda within: within[0] and any(within[1:])
                ).areas
            )
            built_area = built_area if built_area >= 0.001 else 0.0
            expected.append((gid, area, built_area, built_area / area))
    assert_same_rows(territory.run(overlay.parcel_built_share), expected)


def test_dissolve_polygons(territory):
    zones = {
        row["gid"]: row
        for row in planar.filter_valid_rows(territory.rows("heat_zones"))
    }
    pairs = planar.find_nearby_row_pairs(zones.values(), zones.values())
    edges = [(a["gid"], b["gid"]) for a, b in pairs if a["range_id"] == b["range_id"]]
    expected = [
        (
            zones[component[0]]["range_id"],
            planar.polygon_area(rings),
            sum(abs(planar.signed_area(hole)) > 0.001 for hole in rings[1:]),
            *planar.box(rings[0]),
        )
        for component in planar.connected_components(zones, edges)
        for rings in planar.build_region(
            *(planar.paths(zones[gid]["geom"]) for gid in component)
        ).polygons
    ]
    assert_same_rows(territory.run(overlay.dissolve_polygons), expected)


def test_cluster_summary(territory):
    buildings = planar.filter_valid_rows(territory.rows("buildings"))
    geoms = {row["gid"]: row["geom"] for row in buildings}
    edges = [
        (a["gid"], b["gid"])
        for a, b in planar.find_nearby_row_pairs(buildings, buildings, 10)
        if a["gid"] < b["gid"] and planar.distance(a["geom"], b["geom"]) <= 10
    ]
    expected = []
    for cluster in planar.connected_components(geoms, edges):
        members = [geoms[gid] for gid in cluster]
        centroid = np.average(
            list(map(planar.centroid, members)),
            axis=0,
            weights=list(map(planar.area, members)),
        )
        circle = planar.min_enclosing_circle(
            [point for geom in members for point in planar.positions(geom)]
        )
        expected.append((min(cluster), len(cluster), *centroid.tolist(), *circle))
    assert_same_rows(territory.run(clustering.cluster_summary), expected)
