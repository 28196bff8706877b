"""Tests that shuffle and storage costs scale with output size, regardless of input skew."""

import math
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import (
    array,
    col,
    cos,
    floor,
    lit,
    sin,
    spark_partition_id,
    when,
)

from arpent import folders
from arpent.functions import boxes, geometry, measures
from arpent.operators import (
    dissolve,
    lineage,
    networks,
    noding,
    overlay,
    proximity,
    spatial_joins,
)
from arpent.plans import grid, salting, zones
from tests import planar
from tests.helpers import (
    assert_same_rows,
    layer,
    ring_wkt,
    collect_shapes,
    get_shuffle_stats,
    table,
    values,
)


def outline(vertices):
    return f"({', '.join(f'{x} {y}' for x, y in [*vertices, vertices[0]])})"


def circle_wkt(radius, n_vertices):
    angles = (math.tau * step / n_vertices for step in range(n_vertices))
    return f"POLYGON ({outline([(radius * math.cos(angle), radius * math.sin(angle)) for angle in angles])})"


def create_square_grid(spark, n_per_side, spacing, width):
    """Return a grid of squares, numbered in row-major order from 0 at the origin."""
    x = col("id") % n_per_side * spacing
    y = floor(col("id") / n_per_side) * spacing
    shape = boxes.to_polygon(boxes.box(x, y, x + width, y + width), 2154)
    return spark.range(n_per_side**2).select(
        col("id").alias("gid"), shape.alias("geom")
    )


@pytest.fixture
def results_of(monkeypatch):
    """Return a helper that spies on a module's function and records its return values."""

    def spy(module, name):
        original, results = getattr(module, name), []
        monkeypatch.setattr(
            module, name, lambda *args: results.append(original(*args)) or results[-1]
        )
        return results

    return spy


def test_detailed_mask_is_not_replicated_per_parcel(spark):
    shared_dir = Path(urlparse(folders.get_shared_folder(spark)).path)
    parcels = create_square_grid(spark, 45, 20, 10)
    mask = layer(spark, circle_wkt(1000, 20_000))
    existing_files = set(shared_dir.rglob("*"))
    erased = (
        overlay.erase(parcels, mask, "gid")
        .select("gid", "n_masks", measures.area("geom").alias("area"))
        .collect()
    )
    assert (
        sum(file.stat().st_size for file in set(shared_dir.rglob("*")) - existing_files)
        < 2_000_000
    )
    for gid, n_masks, area in erased:
        min_dist, max_dist = (
            math.hypot(gid % 45 * 20 + offset, gid // 45 * 20 + offset)
            for offset in (0, 10)
        )
        assert (n_masks, area == 0) == (int(min_dist < 1000), max_dist < 1000)
    sides = grid.profile_sides(
        spatial_joins.select_packed_shapes(parcels, "geom", "gid"),
        zones.tile_zones(mask, "geom"),
    )
    metrics = "count(*)", "count(DISTINCT gid)", "max(length(r.shape))"
    n_pairs, n_parcels, n_bytes = zones.zone_join(*sides).selectExpr(*metrics).first()
    assert n_pairs == n_parcels and n_bytes < 20_000


def test_tiled_zone_results_match_untiled_reference(spark, many_partitions):
    rng = random.Random(5)
    polar_coords = [
        (rng.randint(380, 400), math.tau * step / 900) for step in range(900)
    ]
    vertices = [
        (round(6 * radius * math.cos(angle)), round(6 * radius * math.sin(angle)))
        for radius, angle in polar_coords
    ]
    zone = layer(
        spark, f"POLYGON ({outline(vertices)}, {ring_wkt(-50, -50, 100)})", key="zone"
    )
    starts = vertices[::9] + [
        (rng.randint(-2500, 2500), rng.randint(-2500, 2500)) for _ in range(100)
    ]
    max_offsets = [rng.choice([9, 90, 900, 9000]) for _ in starts]
    roads = [
        ((x, y), (x + rng.randint(1, limit), y + rng.randint(-limit, limit)))
        for (x, y), limit in zip(starts, max_offsets)
    ]
    roads += zip(vertices[::17], vertices[1::17])

    rings = planar.Rings(planar.paths(collect_shapes(zone)[1]))
    lengths = []
    contained = []
    for gid, road in enumerate(roads, 1):
        segments = planar.split([road], rings.edges)
        inside = [
            segment for segment in segments if rings.covers(planar.midpoint(segment))
        ]
        if any(rings.covers(end) for segment in segments for end in segment):
            lengths.append((gid, float(planar.length(inside))))
        if len(inside) == len(segments) and not all(
            rings.count(planar.midpoint(segment))[1] for segment in segments
        ):
            contained.append(gid)
    lines = layer(
        spark, *(f"LINESTRING ({x0} {y0}, {x1} {y1})" for (x0, y0), (x1, y1) in roads)
    )
    assert zones.tile_zones(zone, "geom").count() > 10
    assert_same_rows(
        overlay.clip(lines, zone).select("gid", measures.length("geom")).collect(),
        lengths,
    )
    assert values(spatial_joins.containment_join(lines, zone), "gid") == contained


def test_nearest_feature_prunes_candidates_for_points_outside_dense_area(
    spark, results_of
):
    candidates = results_of(proximity, "_descend")
    points = spark.range(1490).select(
        "id", geometry.point(lit(-250), col("id") + 0.5, 2154).alias("geom")
    )
    nearest = proximity.nearest_feature(
        points, create_square_grid(spark, 100, 15, 10), "gid"
    )
    # For points halfway between two rows of buildings, ties are broken by the lower id.
    assert values(nearest, "nearest_gid", by="id") == [
        100 * ((y + 2) // 15) for y in range(1490)
    ]
    assert candidates[0].count() < 10 * 1490


@pytest.mark.parametrize("as_points", [False, True])
def test_dense_cell_with_small_row_share_is_salted_by_pair_count(
    spark, many_partitions, monkeypatch, as_points
):
    monkeypatch.setattr(salting, "PAIRS_PER_SALT", 1000)
    x = when(col("id") < 100, 0.5 + col("id") / 1000).otherwise(col("id") * 8 + 0.5)
    points = spark.range(10_000).select("id", x.alias("x"), lit(0.5).alias("y"))
    squares = grid.profile_side(
        points.select(
            "id", boxes.expand(boxes.from_segment(*"xyxy"), 0.25).alias("box")
        )
    )
    pairs = (
        grid.point_join(points, squares)
        if as_points
        else grid.box_join(squares, squares)
    )
    partition_counts = [
        row[1] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 100 * 100 + 9900 and max(partition_counts) < 6000
    assert grid.point_anti_join(points, squares.where(col("id") < 9000)).count() == 1000


def test_edges_sharing_a_hub_produce_no_candidate_pairs(spark, results_of):
    candidates = results_of(noding, "_candidate_pairs")
    angle = col("id") * math.tau / 50_000
    hub = geometry.vertex(0, 0)
    spoke = geometry.line(
        array(hub, geometry.vertex(100 * cos(angle), 100 * sin(angle))), 2154
    )
    assert (
        noding.node_lines(spark.range(50_000).select(spoke.alias("geom")), []).count()
        == 50_000
    )
    assert candidates[0].count() == 0


def test_noding_with_hubs_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(noding, "HUB_DEGREE", 5)
    rng = random.Random(7)
    points = [(rng.randrange(9), rng.randrange(9)) for _ in range(80)]
    edges = planar.segments(zip([(0, 0), (4, 4), (8, 2)] * 15 + points[65:], points))
    lines = layer(
        spark,
        *(
            f"MULTILINESTRING (({x0} {y0}, {x1} {y1}), (1 1, 1 1))"
            for (x0, y0), (x1, y1) in edges
        ),
    )
    expected = []
    for a, b in planar.split(edges):
        gids = [
            gid
            for gid, edge in enumerate(edges, 1)
            if planar.on_segment(a, *edge) and planar.on_segment(b, *edge)
        ]
        expected.append((*map(float, a + b), len(gids), gids[0]))
    endpoint_cols = (
        geometry.vertices("geom")[end][axis] for end in (0, 1) for axis in "xy"
    )
    noded = noding.node_lines(lines, [], row_id="gid")
    assert_same_rows(
        noded.select(*endpoint_cols, "n_rows", "first_gid").collect(), expected
    )


def test_dissolve_sorts_only_split_segments_and_shuffles_shapes_once(
    spark, monkeypatch, many_partitions, results_of
):
    cut_results = results_of(noding, "_cut")
    reduce_inputs = []
    reduce_shapes = networks.reduce_shapes
    monkeypatch.setattr(
        networks,
        "reduce_shapes",
        lambda *args: reduce_inputs.append(args[0]) or reduce_shapes(*args),
    )
    chain = ", ".join(f"{x} 9" for x in range(50))
    # The second line is contained in the first, and the third crosses both.
    paths = "0 0, 6 0", "2 0, 0 0", "1 -1, 1 3", "7 7, 7 7", chain, chain
    lines = layer(
        spark, *(f"LINESTRING ({path})" for path in paths), "LINESTRING EMPTY", None
    )
    dissolved = dissolve.dissolve_lines(
        lines.withColumn("phase", lit(None).cast("string")), ["phase"]
    )
    expected = [(None, length) for length in (1.0, 1.0, 3.0, 5.0, 49.0)]
    assert_same_rows(
        dissolved.select("phase", measures.length("geom")).collect(), expected
    )
    assert cut_results[0].count() == 7
    assert [
        n_rows
        for columns, n_rows in get_shuffle_stats(reduce_inputs[0])
        if "shape" in columns
    ] == [54]


def test_deep_dependency_chain_needs_few_join_iterations(
    spark, monkeypatch, results_of
):
    monkeypatch.setattr(lineage, "WORK_PER_FAMILY", 0)
    staged_tables = results_of(lineage, "stage_table")
    edges = [(view, view + 1) for view in range(3000)] + [
        (view, view + 2) for view in range(0, 3000, 100)
    ]
    closure = lineage.dependency_closure(
        table(spark, "source int, dependent int", *edges)
    )
    assert sorted(closure.collect()) == [(0, view, view) for view in range(1, 3001)]
    assert len(staged_tables) < 25
