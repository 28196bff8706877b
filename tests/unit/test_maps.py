"""Tests for map tiles, zoom levels and labels."""

import pytest
from pyspark.sql.functions import col, lit

from arpent.functions import boxes, measures, tiles
from arpent.functions.boxes import Extent
from arpent.jobs.reports import describe_geometry
from arpent.operators import labels, tiling
from arpent.operators.spatial_joins import spatial_join
from tests.helpers import (
    assert_same_rows,
    layer,
    ring_wkt,
    get_shuffle_stats,
    rectangle_wkt,
    table,
    values,
)

HALF_WORLD = 20037508.34


def create_places_df(spark, *rows):
    points = layer(spark, *(f"POINT ({x} 1)" for x, _ in rows), srid=3857)
    return points.withColumn(
        "people",
        lit([population for _, population in rows])[col("gid").cast("int") - 1],
    )


def test_converts_tile_coordinates_to_polygons(spark):
    tile_coords = table(spark, "z int, x int, y int", (1, 0, 0))
    assert values(tiling.tile_layer(tile_coords), boxes.bounds("geom"), by="z") == [
        (-HALF_WORLD, 0, 0, HALF_WORLD)
    ]
    (wgs84_bounds,) = values(
        tiling.tile_layer(tile_coords, 4326), boxes.bounds("geom"), by="z"
    )
    assert tuple(wgs84_bounds) == pytest.approx((-180, 0, 0, 85.0511288))


def test_scales_and_resolutions(spark):
    scales = table(spark, "scale bigint", -5, 0, 250_000, 600_000_000, 600_000_001)
    assert values(scales, tiles.scale_to_zoom("scale"), by="scale") == [
        None,
        None,
        11,
        0,
        None,
    ]
    zooms = table(spark, "zoom int", 0, 10)
    assert values(zooms, tiles.resolution("zoom"), by="zoom") == pytest.approx(
        [156543.033928, 152.874057]
    )


def test_boundary_points_round_to_even_cell_and_ties_leave_rank_gaps(
    spark, many_partitions
):
    towns = create_places_df(
        spark, (0, 5), (10, 5), (3, None), (4, 1), (5, None), (11, 1), (20, 1)
    )
    ranked = values(labels.rank_in_grid(towns, 10, "people"), "cell_x", "cell_rank")
    assert ranked == [(5, 1), (5, 1), (5, 4), (5, 3), (5, 4), (15, 1), (25, 1)]
    assert values(labels.rank_in_grid(towns, 0, "people"), "cell_rank") == [
        1,
        1,
        6,
        3,
        6,
        3,
        3,
    ]


def test_thin_labels_ranks_null_priority_first_and_ignores_points_outside_extent(spark):
    towns = create_places_df(spark, (1, 9), (2, None), (70, 3), (71, 3), (101, 99))
    thinned = labels.thin_labels(towns, Extent(0, 0, 100, 100), 1, "people", "gid")
    assert values(thinned, "gid", "draw_order") == [(2, 1), (3, 2)]


def test_label_point_methods(spark):
    cases = {
        "POINT (1 2)": "point",
        "LINESTRING (1 2, 1 2)": "point",
        "POLYGON ((0 0, 10 0, 10 10, 15 15, 10 10, 0 10, 0 0))": "centroid",
        "POLYGON ((0 0, 10 10, 10 0, 0 10, 0 0))": "interior",
        "POLYGON ((0 0, 10 0, 0 0, 0 0))": "interior",
        "POLYGON ((1 2, 1 2, 1 2, 1 2))": "point",
        "MULTIPOINT (1 2)": "interior",
        "POLYGON EMPTY": None,
        None: None,
    }
    result = labels.label_points(layer(spark, *cases))
    assert values(result, "method", col("label_point").isNull()) == [
        (method, not method) for method in cases.values()
    ]


def test_labelable_lines_excludes_lines_shorter_than_label(spark):
    names = lit(["abcde", "abcdef", "", None, "a"])[col("gid").cast("int") - 1]
    roads = layer(
        spark, *["LINESTRING (0 0, 320 0)"] * 3, "LINESTRING EMPTY", None
    ).withColumn("name", names)
    assert values(labels.labelable_lines(roads, [14], "name"), "gid") == [1, 4]
    assert labels.labelable_lines(roads, [21], "name").count() == 5


def test_generalizing_drops_small_shapes_and_thin_rings(spark):
    shapes = layer(
        spark,
        rectangle_wkt(0, 0, 100),
        rectangle_wkt(0, 0, 5000, 50),
        f"POLYGON ({ring_wkt(0, 0, 900)}, {ring_wkt(9, 9, 50)})",
    )
    simplified = tiling.generalize_for_zoom(shapes, [10])
    assert values(simplified, "gid", *describe_geometry("n_polygons", "n_holes")) == [
        (2, 0, 0),
        (3, 1, 0),
    ]


def test_hierarchical_tiling_matches_direct_spatial_join(spark):
    land = f"POLYGON ((-300000 -200000, 400000 1000, 5000 350000, -300000 -200000), {ring_wkt(9000, 9000, 90000)})"
    features = layer(
        spark,
        "POINT (0 0)",
        "LINESTRING (0 5, 0 90000)",
        land,
        "POLYGON EMPTY",
        None,
        srid=3857,
    )
    zooms = (0, 3, 6, 10)
    clipped = (
        tiling.cut_tiles(features, zooms)
        .withColumn("area", measures.area("geom"))
        .drop("geom")
        .collect()
    )
    ranges = {
        z: range(max(2**z // 2 - 12, 0), min(2**z // 2 + 12, 2**z)) for z in zooms
    }
    tile_coords = table(
        spark,
        "z int, x int, y int",
        *((z, x, y) for z in zooms for x in ranges[z] for y in ranges[z]),
    )
    assert_same_rows(
        [row[:-1] for row in clipped],
        spatial_join(tiling.tile_layer(tile_coords), features).collect(),
    )
    total_area = values(features, measures.area("geom"))[2]
    assert [
        sum(row.area for row in clipped if row.z == z) for z in zooms
    ] == pytest.approx([total_area] * 4, rel=1e-12)
    assert sum(row.gid == 1 and row.z == 10 for row in clipped) == 4


def test_cut_tiles_shuffles_only_wide_shapes(spark):
    houses = [rectangle_wkt(100 * index, 50, 20) for index in range(1, 100)]
    # The road crosses tile boundaries at zooms 8 and 12, and the first house lies on the corner of four tiles.
    shapes = (
        "LINESTRING (100000 5, 170000 5)",
        rectangle_wkt(-10, -10, 20),
        *houses,
        "POLYGON EMPTY",
        None,
    )
    features = layer(spark, *shapes, srid=3857)
    duplicated = features.union(features).withColumn("name", lit(None).cast("string"))
    assert sorted(
        n_rows for _, n_rows in get_shuffle_stats(tiling.cut_tiles(duplicated, [14]))
    ) == [4, 16]

    zooms = (10, 12, 14)
    tile_coords = (
        (z, 2**z // 2 + x, 2**z // 2 + y)
        for z in zooms
        for x in range(-1, 80)
        for y in (-1, 0)
    )
    expected = spatial_join(
        tiling.tile_layer(table(spark, "z int, x int, y int", *tile_coords)), duplicated
    )
    assert_same_rows(
        tiling.cut_tiles(duplicated, zooms).drop("geom").collect(), expected.collect()
    )
