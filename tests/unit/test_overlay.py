"""Tests for clip, erase, dissolve, merge and split operations on small geometries."""

import random

from pyspark.sql.functions import array, lit

from arpent.functions import measures
from arpent.jobs.reports import describe_geometry
from arpent.operators import dissolve, networks, overlay, splitting
from arpent.operators.comparisons import union_all
from arpent.plans import reduction
from tests import planar
from tests.helpers import (
    assert_same_rows,
    layer,
    ring_wkt,
    collect_shapes,
    rectangle_wkt,
    texts,
    values,
)

BOW_TIE = "POLYGON ((0 0, 10 10, 10 0, 0 10, 0 0))"


def test_clip_keeps_boundary_intersections_and_counts_retraced_segments_once(spark):
    lines = layer(
        spark,
        "LINESTRING (-5 5, 15 5)",
        "LINESTRING (-5 0, 15 0)",
        "LINESTRING (10 10, 20 20)",
        "LINESTRING (1 1, 3 1, 2 1)",
        "LINESTRING (4.5 4.5, 5.5 5.5)",
        "LINESTRING (1 1, 1 1)",
        None,
    )
    zones = layer(
        spark,
        f"POLYGON ({ring_wkt(0, 0, 10)}, {ring_wkt(4, 4, 2)})",
        BOW_TIE,
        key="zone",
    )
    clipped = overlay.clip(lines, zones)
    assert values(clipped, "gid", "zone", measures.length("geom")) == [
        (1, 1, 8),
        (2, 1, 10),
        (3, 1, 0),
        (4, 1, 2),
    ]


def test_erase_subtracts_overlapping_masks_once_and_keeps_all_rows(spark, monkeypatch):
    monkeypatch.setattr(reduction, "FAN_IN", 2)
    collection_wkt = (
        f"GEOMETRYCOLLECTION ({rectangle_wkt(50, 0, 2)}, LINESTRING (0 5, 50 5))"
    )
    polygon_wkts = (
        rectangle_wkt(0, 0, 10),
        rectangle_wkt(4, 4, 1),
        rectangle_wkt(7, 10, 3),
    )
    parcels = layer(
        spark, *polygon_wkts, collection_wkt, "POLYGON EMPTY", BOW_TIE, None
    )
    masks = layer(
        spark,
        *[rectangle_wkt(3, 0, 2, 10)] * 2,
        rectangle_wkt(4, 0, 2, 10),
        rectangle_wkt(6, 0, 1, 10),
        BOW_TIE,
    )
    erased = values(
        overlay.erase(parcels, masks, "gid"),
        "n_masks",
        *describe_geometry("n_polygons", "area"),
    )
    assert erased == [
        (4, 2, 60),
        (3, 0, 0),
        (1, 1, 9),
        (0, 1, 4),
        (0, 0, 0),
        (None, 1, 0),
        (None, None, None),
    ]


def test_covered_area_repairs_input_geometries_first(spark):
    cover = layer(
        spark, rectangle_wkt(0, 0, 5, 10), rectangle_wkt(0, 0, 4, 10), BOW_TIE
    )
    covered = overlay.covered_area(
        layer(spark, BOW_TIE, rectangle_wkt(1, 1, 1), rectangle_wkt(20, 0, 2)),
        cover,
        "gid",
    )
    assert values(covered, "area", "covered_area") == [(50, 25), (1, 1), (4, 0)]


def test_covered_area_sums_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(overlay, "CELLS_PER_SHEET", 1)
    cover = layer(
        spark,
        *(rectangle_wkt(x, y, 4) for x in range(-30, 31, 3) for y in range(-28, 28, 7)),
    )
    parcels = layer(
        spark, f"POLYGON ({ring_wkt(-29, -50, 58, 100)}, {ring_wkt(0, 0, 2)})", None
    )
    covered = values(
        overlay.covered_area(parcels, cover, "gid"), "area", "covered_area"
    )
    assert covered == [(5796, 58 * 4 * 8 - 4), (None, 0)]


def test_dissolved_cells_match_the_exact_union(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(reduction, "FAN_IN", 8)
    rng = random.Random(11)
    cells = layer(
        spark,
        *(rectangle_wkt(rng.randrange(14), rng.randrange(14), 1) for _ in range(170)),
    )
    union = planar.build_region(*map(planar.paths, collect_shapes(cells).values()))
    edge_cases = layer(spark, BOW_TIE, None, "POLYGON EMPTY", "LINESTRING (0 0, 9 9)")
    dissolved = dissolve.dissolve_polygons(
        cells.union(edge_cases).withColumn("kind", lit(None).cast("int")), ["kind"]
    )
    expected = [
        (None, "POLYGON", 2154, planar.polygon_area(rings), len(rings) - 1)
        for rings in union.polygons
    ]
    assert_same_rows(
        dissolved.select(
            "kind", *describe_geometry("gtype", "srid", "area", "n_holes")
        ).collect(),
        expected,
    )


def test_dissolve_handles_many_near_duplicate_polygons(spark):
    polygons = layer(
        spark,
        *(rectangle_wkt(step / 1024, 0, 10) for step in range(3000)),
        rectangle_wkt(12, 0, 10),
        rectangle_wkt(50, 0, 1),
    )
    assert sorted(
        dissolve.dissolve_polygons(polygons, []).select(measures.area("geom")).collect()
    ) == [(1,), (220,)]


def test_dissolved_random_lines_match_the_exact_union(spark, many_partitions):
    rng = random.Random(13)
    line_coords = (
        ", ".join(f"{700000 + rng.randrange(7)} {rng.randrange(7)}" for _ in range(3))
        for _ in range(25)
    )
    lines = layer(
        spark,
        *(f"LINESTRING ({coords})" for coords in line_coords),
        f"LINESTRING {ring_wkt(0, 0, 3)}",
    )
    edges = planar.segments(
        path for shape in collect_shapes(lines).values() for path in planar.paths(shape)
    )
    lengths = dissolve.dissolve_lines(lines, []).select(measures.length("geom"))
    assert_same_rows(
        lengths.collect(),
        [(length,) for length in planar.merged_lengths(planar.split(edges))],
    )


def test_lines_merge_only_where_exactly_two_endpoints_meet(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(reduction, "FAN_IN", 4)
    cables = {
        None: [
            f"{x} 0, {x + 1} 0" if x % 3 else f"{x + 1} 0, {x} 0" for x in range(30)
        ],
        "branch": ["0 0, 1 0", "1 0, 3 0", "1 0, 1 3"],
        "repeat": ["0 0, 2 0", "0 0, 2 0"],
        "cross": ["0 0, 2 0", "1 -1, 1 2", "2 0, 2 0"],
        "lasso": ["9 5, 5 5", "5 5, 0 5", "0 5, 0 0, 5 0", "5 0, 5 5"],
    }
    cable_dfs = [
        layer(spark, *(f"LINESTRING ({path})" for path in paths)).withColumn(
            "cable", lit(name).cast("string")
        )
        for name, paths in cables.items()
    ]
    merged = (
        networks.merge_lines(union_all(cable_dfs), ["cable"])
        .select("cable", *describe_geometry("length", "x", "y"))
        .collect()
    )
    expected_lengths = {
        None: [30],
        "branch": [1, 2, 3],
        "repeat": [4],
        "cross": [2, 3],
        "lasso": [4, 20],
    }
    assert {
        name: sorted(row.length for row in merged if row.cable == name)
        for name in cables
    } == expected_lengths
    assert ("lasso", 20, 5, 5) in merged


def test_find_unmergeable_lines_reports_gaps_and_branches(spark):
    members = [
        "(0 0, 1 0), (2 0, 1 0), (5 5, 5 5)",
        "(0 0, 1 0), (1.001 0, 2 0)",
        "(0 0, 1 0), (1 0, 2 0), (1 0, 1 1)",
    ]
    cables = layer(
        spark,
        *(f"MULTILINESTRING ({lines})" for lines in members),
        "MULTILINESTRING EMPTY",
        None,
    )
    assert values(networks.find_unmergeable_lines(cables), "gid", "n_lines") == [
        (2, 2),
        (3, 3),
    ]


def test_network_components_connect_only_at_endpoints(spark, many_partitions):
    lines = [
        "LINESTRING (0 0, 1 0, 2 0)",
        "LINESTRING (1 0, 1 5)",
        "MULTILINESTRING ((2 0, 3 0), (7 7, 8 7))",
    ]
    components = networks.network_components(
        layer(spark, *lines, "LINESTRING (8 9, 8 7)", None), "gid"
    )
    assert values(components, "component_id", "n_lines", "total_length") == [
        (1, 3, 6),
        (2, 1, 5),
        (1, 3, 6),
        (1, 3, 6),
    ]


def test_lines_are_split_at_points_and_snapped_to_them(spark, many_partitions):
    lines = layer(
        spark,
        "LINESTRING (0 0, 10 0, 10 10)",
        "MULTILINESTRING ((0 5, 5 5), (5 8, 0 8))",
        None,
    )
    multipoints = "MULTIPOINT (0 0, 4 0.03, 4 0.03)", "MULTIPOINT (2 8, 2.06 8)"
    points = layer(spark, *multipoints, "POINT (10 0)", "POINT (5.08 5)")
    split_lines = splitting.split_lines_at_points(lines, points, "gid").withColumn(
        "place", array("gid", "piece_no")
    )
    expected = [
        "0 0, 4 0.03",
        "4 0.03, 10 0",
        "10 0, 10 10",
        "0 5, 5.08 5",
        "5 8, 2.06 8",
        "2 8, 0 8",
    ]
    assert texts(split_lines, by="place") == [
        f"LINESTRING ({path})" for path in expected
    ]


def test_split_leaves_members_without_nearby_points_unchanged(spark):
    members = (
        "(9 9 1, 9 9 1), (0 0 1, 0 0 1), (0 0.08 1, 0 0.08 1), (0.09 0.09 1, 5 5 2)"
    )
    lines = layer(spark, f"MULTILINESTRING Z({members})")
    split_lines = splitting.split_lines_at_points(
        lines, layer(spark, "POINT (0 0)"), "gid"
    )
    expected = [
        "LINESTRING Z(9 9 1, 9 9 1)",
        "LINESTRING (0 0, 0 0)",
        "LINESTRING Z(0.09 0.09 1, 5 5 2)",
    ]
    assert texts(split_lines, by="piece_no") == expected
