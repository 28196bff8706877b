"""Test network jobs on the sample lines against an exact geometry reference implementation."""

import math
import re
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from arpent.jobs import network
from tests import planar
from tests.helpers import assert_same_rows


def test_merge_cables(territory):
    geoms_by_cable = defaultdict(list)
    for row in territory.rows("network_lines", "cable"):
        geoms_by_cable[row["cab_id"]].append(row["geom"])
    expected = []
    for cab_id, geoms in geoms_by_cable.items():
        lengths = planar.merged_lengths(
            [path for geom in geoms for path in planar.paths(geom)]
        )
        expected.append(
            (
                cab_id,
                len(geoms),
                len(lengths),
                math.fsum(lengths),
                max(lengths, default=0.0),
                len(lengths) == 1,
            )
        )
    assert_same_rows(territory.run(network.merge_cables), expected)


def test_unmergeable_lines(territory):
    cables = [
        (row, planar.paths(row["geom"]))
        for row in territory.rows("network_lines", "cable")
    ]
    line_counts = [
        (row["gid"], row["cab_id"], len(paths), len(planar.merged_lengths(paths)))
        for row, paths in cables
    ]
    assert_same_rows(
        territory.run(network.unmergeable_lines),
        [row for row in line_counts if row[-1] > 1],
    )


def test_dissolve_lines(territory):
    def parse_year(text):
        return int(text) if text and re.fullmatch(" *[+-]?[0-9]{1,9} *", text) else None

    edges_by_key = defaultdict(set)
    for row in planar.filter_valid_rows(territory.rows("network_lines")):
        edges_by_key[row["phase"], row["start_date"], row["end_date"]].update(
            planar.segments(planar.paths(row["geom"]))
        )
    expected = []
    for (phase, start, end), edges in edges_by_key.items():
        lengths = planar.merged_lengths(planar.split(list(edges)))
        expected.append(
            (
                phase,
                start,
                end,
                parse_year(start),
                parse_year(end),
                len(lengths),
                math.fsum(lengths),
            )
        )
    assert_same_rows(territory.run(network.dissolve_lines), expected)


def split_path_outside_chambers(path, chambers):
    """Split a path at each chamber's square buffer and merge consecutive segments with midpoints outside them all."""
    offsets = [
        (-0.05, -0.05),
        (0.05, -0.05),
        (0.05, 0.05),
        (-0.05, 0.05),
        (-0.05, -0.05),
    ]
    squares = [
        planar.Rings([[(x + dx, y + dy) for dx, dy in offsets]]) for x, y in chambers
    ]
    sections = [[]]
    for a, b in planar.segments([path]):
        split_points = {
            pt
            for square in squares
            for edge in square.edges
            for pt in planar.segment_intersections((a, b), edge)
        }
        for start, end in pairwise(sorted({a, b} | split_points, reverse=b < a)):
            if any(square.covers(planar.midpoint((start, end))) for square in squares):
                sections.append([])
            elif sections[-1] and start != a:
                sections[-1][-1] = end
            else:
                sections[-1] += [start, end]
    return [section for section in sections if section]


def trench_sections(territory):
    """Yield ``(trench, section number, snapped vertices)`` for each trench section."""

    def snap_to_chamber(point, chambers):
        distance, nearest = min(
            ((math.dist(point, chamber), chamber) for chamber in chambers),
            default=(math.inf, None),
        )
        return nearest if distance <= 0.1 else tuple(map(float, point))

    trenches = territory.rows("network_lines", "trench")
    nearby_chambers = defaultdict(set)
    for trench, chamber in planar.find_nearby_row_pairs(
        trenches, territory.rows("chambers"), 1
    ):
        points = planar.positions(chamber["geom"])
        distances = planar.boundary_distances(trench["geom"], points)
        nearby_chambers[trench["gid"]].update(
            point for point, distance in zip(points, distances) if distance < 1
        )
    for trench in trenches:
        chambers = nearby_chambers[trench["gid"]]
        sections = [
            part
            for path in planar.paths(trench["geom"])
            for part in split_path_outside_chambers(path, chambers)
        ]
        for section_no, section in enumerate(sections, 1):
            yield trench, section_no, [
                snap_to_chamber(point, chambers) for point in section
            ]


def test_split_lines_at_points(territory):
    expected = [
        (
            trench["gid"],
            section_no,
            trench["phase"],
            *vertices[0],
            *vertices[-1],
            planar.length(pairwise(vertices)),
        )
        for trench, section_no, vertices in trench_sections(territory)
    ]
    assert_same_rows(territory.run(network.split_lines_at_points), expected)


def test_build_trench_graph(territory):
    gids_by_path = defaultdict(list)
    chambers = defaultdict(list)
    for trench, _, vertices in trench_sections(territory):
        if len(path := tuple(pt for pt, _ in groupby(vertices))) > 1:
            gids_by_path[min(path, path[::-1])].append(trench["gid"])
    for chamber in territory.rows("chambers"):
        for pt in planar.positions(chamber["geom"]):
            chambers[pt].append(chamber["gid"])
    degrees = Counter(path[end] for path in gids_by_path for end in (0, -1))
    nodes = {
        pt: (node_id, degrees[pt], min(chambers[pt], default=None))
        for node_id, pt in enumerate(sorted(degrees), 1)
    }
    expected = [
        (
            min(gids),
            planar.length(pairwise(path)),
            *sum(zip(nodes[path[0]], nodes[path[-1]]), ()),
        )
        for path, gids in gids_by_path.items()
    ]
    assert_same_rows(territory.run(network.build_trench_graph), expected)


def test_node_lines(territory):
    expected = []
    for layer in ("trench", "duct", "cable"):
        gids_by_edge = defaultdict(set)
        for row in territory.rows("network_lines", layer):
            for edge in planar.segments(planar.paths(row["geom"])):
                gids_by_edge[min(edge, edge[::-1])].add(row["gid"])
        edges, gids_by_segment = list(gids_by_edge), defaultdict(set)
        segments = [
            segment
            for segment in planar.split(edges)
            if planar.length([segment]) >= 1e-6
        ]
        for i, j in planar.find_overlapping_pairs(
            map(planar.box, segments), list(map(planar.box, edges))
        ):
            if all(planar.on_segment(endpoint, *edges[j]) for endpoint in segments[i]):
                gids_by_segment[segments[i]] |= gids_by_edge[edges[j]]
        expected += [
            (layer, *map(float, a + b), len(gids), min(gids))
            for (a, b), gids in gids_by_segment.items()
        ]
    assert_same_rows(territory.run(network.node_lines), expected)


def test_roads_in_new_corridors(territory):
    """Check corridor lengths by sampling the distance to the nearest trench at short intervals along each road."""
    roads = planar.filter_valid_rows(territory.rows("roads"))
    nearby_trenches = defaultdict(list)
    for road, trench in planar.find_nearby_row_pairs(
        roads, planar.filter_valid_rows(territory.rows("network_lines", "trench")), 6
    ):
        nearby_trenches[road["gid"]].append(trench)
    results = {row.gid: row for row in territory.run(network.roads_in_new_corridors)}
    assert len(results) == len(roads)
    for road in roads:
        segments = np.array(
            list(planar.split(planar.segments(planar.paths(road["geom"])))), float
        )
        densified_paths = [
            np.linspace(a, b, 2 + int(math.dist(a, b) * 4)) for a, b in segments
        ]
        midpoints = np.vstack([(path[1:] + path[:-1]) / 2 for path in densified_paths])
        step_lengths = np.concatenate(
            [np.hypot(*np.diff(path, axis=0).T) for path in densified_paths]
        )
        min_distances = np.full((2, len(step_lengths)), np.inf)
        for trench in nearby_trenches[road["gid"]]:
            bbox_min, bbox_max = np.reshape(
                planar.box(planar.positions(trench["geom"])), (2, 2)
            )
            nearby_idx = np.flatnonzero(
                ((midpoints > bbox_min - 6) & (midpoints < bbox_max + 6)).all(axis=1)
            )
            phase_slice = slice(1 + (trench["phase"] == "en service"))
            distances = planar.boundary_distances(trench["geom"], midpoints[nearby_idx])
            min_distances[phase_slice, nearby_idx] = np.minimum(
                min_distances[phase_slice, nearby_idx], distances
            )
        _, emprise, *lengths, new_length = results[road["gid"]]
        assert (emprise, new_length) == (
            road["emprise"],
            pytest.approx(lengths[0] - lengths[1], abs=1e-6),
        )
        for length, distance in zip(lengths, min_distances):
            assert (
                step_lengths[distance <= 4.8].sum() - 0.001
                <= length
                <= step_lengths[distance <= 5.15].sum() + 0.001
            )
