"""Slow, exact reference implementation of planar geometry, using rational numbers, for checking the Spark jobs.

It shares no code or algorithms with the library. Positions are (x, y) pairs, and shapes are geometry
structs converted to plain dictionaries.
"""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np


def members(shape, dim=None):
    """Return each member as a list of paths."""
    parts = [] if shape is None else shape["members"]
    return [
        [[(v["x"], v["y"]) for v in path] for path in m["rings"]]
        for m in parts
        if dim in (None, m["dim"])
    ]


def paths(shape, dim=None):
    return [path for part in members(shape, dim) for path in part]


def positions(shape):
    return [point for path in paths(shape) for point in path]


def segments(input_paths):
    return [(a, b) for path in input_paths for a, b in pairwise(path) if a != b]


def box(points):
    xs, ys = zip(*points)
    return float(min(xs)), float(min(ys)), float(max(xs)), float(max(ys))


def length(edges):
    return math.fsum(math.dist(a, b) for a, b in edges)


def exact(point):
    return Fraction(point[0]), Fraction(point[1])


def cross(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def side(a, b, c):
    """Return 1 if c is left of the line from a to b, -1 if right, and 0 if exactly on it."""
    orientation = cross(a, b, c)
    if abs(orientation) < 0.01:
        orientation = 0 if c in (a, b) else cross(exact(a), exact(b), exact(c))
    return (orientation > 0) - (orientation < 0)


def on_segment(point, a, b):
    return min(a, b) <= point <= max(a, b) and side(a, b, point) == 0


def signed_area(ring):
    points = [exact(point) for point in ring]
    return sum(cross(points[0], a, b) for a, b in pairwise(points)) / 2


def polygon_area(rings):
    return float(
        abs(signed_area(rings[0])) - sum(abs(signed_area(hole)) for hole in rings[1:])
    )


def area(shape):
    return math.fsum(polygon_area(rings) for rings in members(shape, 2))


def centroid(shape):
    masses = []
    for rings in members(shape, 2):
        for index, ring in enumerate(rings):
            sign = (1 if signed_area(ring) > 0 else -1) * (-1 if index else 1)
            masses += [
                (sign * cross(ring[0], a, b), np.mean([ring[0], a, b], axis=0))
                for a, b in pairwise(ring)
            ]
    masses = masses or [
        (math.dist(a, b), np.mean([a, b], axis=0)) for a, b in segments(paths(shape))
    ]
    weights, centres = zip(*(masses or [(1, point) for point in positions(shape)]))
    return tuple(np.average(centres, axis=0, weights=weights).tolist())


def find_overlapping_pairs(boxes_a, boxes_b, margin=0.0):
    """Yield the index pairs of bounding boxes within ``margin`` of each other."""
    bounds = np.array(boxes_b, dtype=float).reshape(-1, 4)
    for i, (xmin, ymin, xmax, ymax) in enumerate(boxes_a):
        padding = margin + 1e-6
        overlaps = (bounds[:, 0] <= xmax + padding) & (bounds[:, 2] >= xmin - padding)
        overlaps &= (bounds[:, 1] <= ymax + padding) & (bounds[:, 3] >= ymin - padding)
        yield from ((i, j) for j in np.flatnonzero(overlaps).tolist())


def find_nearby_row_pairs(left, right, margin=0.0):
    """Yield row pairs whose bounding boxes are within ``margin`` of each other, skipping null and empty shapes."""
    left, right = (
        [row for row in rows if members(row["geom"])] for rows in (left, right)
    )
    boxes = ([box(positions(row["geom"])) for row in rows] for rows in (left, right))
    return ((left[i], right[j]) for i, j in find_overlapping_pairs(*boxes, margin))


def segment_intersections(s, t):
    if side(*s, t[0]) * side(*s, t[1]) < 0 and side(*t, s[0]) * side(*t, s[1]) < 0:
        a, b, c, d = map(exact, (*s, *t))
        fraction = cross(c, d, a) / (cross(c, d, a) - cross(c, d, b))
        return [(a[0] + fraction * (b[0] - a[0]), a[1] + fraction * (b[1] - a[1]))]
    return [end for end in s if on_segment(end, *t)] + [
        end for end in t if on_segment(end, *s)
    ]


def split(edges, splitters=()):
    """Split edges where they intersect each other or a splitter, and return the distinct segments."""
    all_edges = [*edges, *splitters]
    split_points = [set(edge) for edge in edges]
    for i, j in find_overlapping_pairs(
        list(map(box, edges)), list(map(box, all_edges))
    ):
        if i != j:
            split_points[i].update(segment_intersections(edges[i], all_edges[j]))
    return {
        segment
        for edge_points in split_points
        for segment in pairwise(sorted(edge_points))
    }


def midpoint(edge):
    a, b = map(exact, edge)
    return (a[0] + b[0]) / 2, (a[1] + b[1]) / 2


class Rings:
    """Closed rings with point-in-polygon tests based on ray casting and the even-odd rule."""

    def __init__(self, rings):
        self.edges = segments(rings)
        self.boxes = np.array([box(edge) for edge in self.edges]).reshape(-1, 4)

    def count(self, point):
        """Return the number of edges crossed by a rightward ray, and the number the point lies on."""
        y = float(point[1])
        candidate_indices = np.flatnonzero(
            (self.boxes[:, 1] <= y + 1e-6) & (self.boxes[:, 3] >= y - 1e-6)
        )
        edges = [self.edges[i] for i in candidate_indices]
        spanning = [(a, b) for a, b in edges if (a[1] > point[1]) != (b[1] > point[1])]
        n_crossings = sum(side(a, b, point) * (b[1] - a[1]) > 0 for a, b in spanning)
        return n_crossings, sum(on_segment(point, a, b) for a, b in edges)

    def covers(self, point):
        n_crossings, n_touching = self.count(point)
        return n_touching > 0 or n_crossings % 2 == 1


def covers(shape, point):
    on_outline = point in positions(shape) or any(
        on_segment(point, *edge) for edge in segments(paths(shape, 1))
    )
    return on_outline or any(Rings(rings).covers(point) for rings in members(shape, 2))


def strictly_inside(shape, point):
    n_crossings, n_touching = Rings(paths(shape, 2)).count(point)
    return n_touching == 0 and n_crossings % 2 == 1


def boundary_distances(shape, points):
    """Return the distance from each point to the nearest point, line or ring of a shape."""
    points = np.array(points, dtype=float)
    min_distances = np.full(len(points), np.inf)
    for path in map(np.array, paths(shape)):
        for a, b in zip(path, path[1:] if len(path) > 1 else path):
            fraction = np.clip(
                (points - a) @ (b - a) / max((b - a) @ (b - a), 1e-300), 0, 1
            )
            min_distances = np.minimum(
                min_distances, np.hypot(*(points - a - np.outer(fraction, b - a)).T)
            )
    return min_distances


def intersects(a, b):
    if any(
        covers(shape, path[0])
        for shape, other in ((a, b), (b, a))
        for path in paths(other)
    ):
        return True
    edges_a = segments(paths(a))
    edges_b = segments(paths(b))
    return any(
        segment_intersections(edges_a[i], edges_b[j])
        for i, j in find_overlapping_pairs(map(box, edges_a), list(map(box, edges_b)))
    )


def distance(a, b):
    return (
        0.0
        if intersects(a, b)
        else min(
            *boundary_distances(a, positions(b)), *boundary_distances(b, positions(a))
        )
    )


class Region(NamedTuple):
    """Valid polygons, and the input edges that are not part of their boundary."""

    polygons: list
    leftovers: list

    @property
    def areas(self):
        return [polygon_area(rings) for rings in self.polygons]

    @property
    def n_holes(self):
        return sum(len(rings) - 1 for rings in self.polygons)


def build_region(*ring_sets, rule=any):
    """Overlay the ring sets and return the region where ``rule``, given one containment flag per set, is true."""
    operands = [Rings(rings) for rings in ring_sets]
    successors = defaultdict(list)
    non_boundary_edges = []
    for a, b in split([edge for operand in operands for edge in operand.edges]):
        mid = midpoint((a, b))
        counts = [operand.count(mid) for operand in operands]
        right_or_above = rule([n_crossings % 2 == 1 for n_crossings, _ in counts])
        if right_or_above == rule(
            [(n_crossings + n_touching) % 2 == 1 for n_crossings, n_touching in counts]
        ):
            non_boundary_edges.append((a, b))
        elif right_or_above == (b[1] <= a[1]):
            successors[a].append(b)
        else:
            successors[b].append(a)
    rings = _trace_rings(successors)
    polygons = sorted(
        ([ring] for ring in rings if signed_area(ring) > 0), key=polygon_area
    )
    for hole in (ring for ring in rings if signed_area(ring) < 0):
        next(
            polygon
            for polygon in polygons
            if Rings(polygon[:1]).covers(midpoint(hole[:2]))
        ).append(hole)
    return Region(polygons, non_boundary_edges)


def _trace_rings(successors):
    """Traverse boundary edges with the interior on the left, closing a ring whenever a vertex is revisited."""

    def heading(a, b):
        (ax, ay), (bx, by) = exact(a), exact(b)
        return math.atan2(by - ay, bx - ax)

    rings = []
    unvisited = {(a, b) for a, ends in successors.items() for b in ends}
    while unvisited:
        a, b = next(iter(unvisited))
        path = [a]
        while (a, b) in unvisited:
            unvisited.remove((a, b))
            if b in path:
                rings.append([*path[path.index(b) :], b])
                del path[path.index(b) :]
            path.append(b)
            a, b = b, min(
                successors[b],
                key=lambda c, a=a, b=b: (heading(b, a) - heading(b, c)) % math.tau,
            )
    return rings


def even_odd_region(shape):
    return build_region(paths(shape, 2))


def is_valid(shape):
    """Return whether a shape's lines have nonzero length and its polygons match their rings' even-odd region."""
    if shape is None:
        return None
    if "valid" not in shape:
        polygons = members(shape, 2)
        groups = (
            [[polygon] for polygon in polygons]
            if shape["gtype"] == "GEOMETRYCOLLECTION"
            else [polygons]
        )
        shape["valid"] = all(segments([path]) for path in paths(shape, 1)) and all(
            map(_matches_even_odd_region, groups)
        )
    return shape["valid"]


def _matches_even_odd_region(polygons):
    def get_ring_areas(group):
        areas = [[abs(signed_area(ring)) for ring in rings] for rings in group]
        return sorted((shell, sorted(holes)) for shell, *holes in areas)

    region = build_region([ring for rings in polygons for ring in rings])
    input_length, boundary_length = (
        length(segments(ring for rings in group for ring in rings))
        for group in (polygons, region.polygons)
    )
    return math.isclose(input_length, boundary_length) and get_ring_areas(
        region.polygons
    ) == get_ring_areas(polygons)


def filter_valid_rows(rows):
    """Return the rows whose shape is non-null, non-empty and valid."""
    return [row for row in rows if members(row["geom"]) and is_valid(row["geom"])]


def remove_redundant_vertices(path):
    """Return a path without repeated and collinear vertices, keeping its endpoints."""
    distinct = [path[0], *(b for _, b in segments([path]))]
    corners = [
        b
        for a, b, c in zip(distinct, distinct[1:], distinct[2:])
        if not on_segment(b, a, c)
    ]
    return [path[0], *corners, path[-1]]


def connected_components(nodes, edges):
    """Return the connected components of an undirected graph as lists of nodes."""
    neighbours = defaultdict(list)
    components = []
    visited = set()
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for node in nodes:
        if node not in visited:
            visited.add(node)
            components.append([node])
            for current in components[-1]:
                unvisited = set(neighbours[current]) - visited
                visited |= unvisited
                components[-1] += unvisited
    return components


def merged_lengths(lines):
    """Merge lines at nodes of degree two and return the length of each merged line."""
    lines = [path for path in lines if segments([path])]
    lines_by_node = defaultdict(list)
    for index, path in enumerate(lines):
        lines_by_node[path[0]].append(index)
        lines_by_node[path[-1]].append(index)
    chains = connected_components(
        range(len(lines)), [pair for pair in lines_by_node.values() if len(pair) == 2]
    )
    return [length(segments(lines[index] for index in chain)) for chain in chains]


def convex_hull(points):
    def build_half_hull(sorted_points):
        hull = []
        for point in sorted_points:
            while len(hull) > 1 and side(hull[-2], hull[-1], point) <= 0:
                hull.pop()
            hull.append(point)
        return hull[:-1]

    sorted_points = sorted(set(points))
    return (
        build_half_hull(sorted_points) + build_half_hull(sorted_points[::-1])
        or sorted_points
    )


def min_bounding_rectangle_area(points):
    """Return the minimum area over the directions of all point pairs, or None for a single distinct point."""
    coords = np.array([complex(*point) for point in set(points)])
    rotated = ((coords - a) * abs(b - a) / (b - a) for a, b in combinations(coords, 2))
    return min((np.ptp(z.real) * np.ptp(z.imag) for z in rotated), default=None)


def min_enclosing_circle(points):
    """Return the smallest enclosing circle as (x, y, radius), by brute force over hull vertex pairs and triples."""
    origin = complex(*points[0])
    offsets = np.array([complex(*point) - origin for point in convex_hull(points)])
    centres = [offsets[0], *((a + b) / 2 for a, b in combinations(offsets, 2))]
    for a, b, c in combinations(offsets, 3):
        w = (c - a) / (b - a)
        if w.imag:
            centres.append(a + (b - a) * (w - abs(w) ** 2) / (2j * w.imag))
    radii = np.abs(np.subtract.outer(centres, offsets)).max(axis=1)
    best_centre = complex(centres[radii.argmin()] + origin)
    return best_centre.real, best_centre.imag, float(radii.min())
