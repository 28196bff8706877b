"""Tests for jobs that write multiple tables, using small geometries with hand-computed expected results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from arpent.functions import tiles
from arpent.jobs import basemap, network, repair, tables, views
from arpent.jobs.reports import describe_geometry
from arpent.sources import parquet
from tests.helpers import assert_same_rows, layer, rectangle_wkt, table, texts, values

BOW_TIE = "POLYGON ((0 0, 10 10, 10 0, 0 10, 0 0))"


def value_by_gid(*choices):
    return lit(list(choices))[col("gid").cast("int") - 1]


def test_store_graph_builds_edges_and_nodes_from_trenches(spark, tmp_path):
    trench_coords = (
        "0 0, 10 0",
        "10 0, 10 0, 4 0",
        "7 -1, 7 1",
        "10 0, 13 0, 13 4, 10 0",
        "20 20, 20 20",
    )
    trenches_df = layer(
        spark, *(f"LINESTRING ({coords})" for coords in trench_coords), None
    )
    chambers_df = layer(
        spark, "POINT (50 50)", "MULTIPOINT (4 0, 10 0)", "POINT (4 0)", srid=0
    )
    edges_df, nodes_df, duplicates_df = network.store_graph(
        trenches_df, chambers_df, str(tmp_path)
    )
    actual = values(
        edges_df,
        "edge_id",
        "gid",
        "node_a",
        "node_b",
        *describe_geometry("length"),
        by="edge_id",
    )
    assert actual == [
        (1, 1, 1, 2, 4),
        (2, 1, 2, 5, 6),
        (3, 3, 3, 4, 2),
        (4, 4, 5, 5, 12),
    ]
    actual = values(
        nodes_df, *describe_geometry("x", "y"), "degree", "point", by="node_id"
    )
    assert actual == [
        (0, 0, 1, None),
        (4, 0, 2, 2),
        (7, -1, 1, None),
        (7, 1, 1, None),
        (10, 0, 3, 2),
    ]
    assert duplicates_df.collect() == [(2, 1, 1)]


def test_road_on_grid_cell_boundary_is_counted_once(spark, tmp_path):
    trenches_df = layer(
        spark,
        "LINESTRING (-300 0, 0 0)",
        *["LINESTRING (-100 0, 600 0)"] * 2,
        "LINESTRING (9 9, 9 9)",
    )
    road_coords = "-200 0, 400 0, 300 0", "50 -20, 50 20", "0 99, 9 99", "1 1, 1 1"
    roads_df = layer(spark, *(f"LINESTRING ({coords})" for coords in road_coords), None)
    result_df = network.store_new_corridors(
        trenches_df, roads_df, 5, when(col("gid") == 1, True), str(tmp_path)
    )
    lengths = result_df.select(
        "gid", "corridor_length", "served_length", "new_length"
    ).collect()
    assert_same_rows(
        lengths,
        [(1, 600.0, 205.0, 395.0), (2, 10.0, 0.0, 10.0), (3, 0.0, 0.0, 0.0)],
        tolerance=0.02,
    )

    corridor_rows = values(
        spark.read.parquet(f"{tmp_path}/corridor"),
        "fid",
        *describe_geometry("is_valid", "area"),
        by="fid",
    )
    assert [row[:2] for row in corridor_rows] == [
        (fid, True) for fid in range(1, len(corridor_rows) + 1)
    ]
    assert sum(row[2] for row in corridor_rows) == pytest.approx(6000)
    road_pieces_df = spark.read.parquet(f"{tmp_path}/road_pieces").select(
        "gid", *describe_geometry("length")
    )
    assert_same_rows(
        road_pieces_df.groupBy("gid").sum("length").collect(),
        [(1, 395.0), (2, 10.0)],
        tolerance=0.02,
    )


def test_nonconforming_rows_are_quarantined_unchanged(spark, tmp_path):
    polygon_3d = "POLYGON Z((0 0 1, 1 0 1, 2 0 1, 2 2 1, 2 2 1, 0 2 1, 0 0 1))"
    wkts = (
        "POLYGON ((0 0, 5 0, 0 0, 0 0))",
        polygon_3d,
        BOW_TIE,
        BOW_TIE,
        rectangle_wkt(0, 0, 1),
        None,
    )
    buildings_df = layer(spark, *wkts, srid=0).withColumn(
        "id", value_by_gid("a", "a", "a", "", None, None)
    )
    status_df = repair.store_conformed(buildings_df, "id", 2154, str(tmp_path))
    assert values(status_df, "status") == [
        "no shape",
        "kept",
        "repeated id",
        "kept",
        "no id",
        "no shape",
    ]
    actual = values(
        spark.read.parquet(f"{tmp_path}/kept"),
        "id",
        *describe_geometry("gtype", "srid", "n_vertices", "area", "z"),
    )
    assert actual == [
        ("a", "MULTIPOLYGON", 2154, 5, 4, None),
        ("", "MULTIPOLYGON", 2154, 8, 50, None),
    ]
    assert texts(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        wkts[0],
        BOW_TIE,
        wkts[4],
        None,
    ]


def test_publish_tiles_selects_labels_and_overwrites_only_requested_zooms(
    spark, tmp_path
):
    tile_width = 2 * tiles.HALF_WORLD / 2**14
    road = f"MULTILINESTRING (({tile_width - 100} 9, {tile_width - 50} 9.5, {tile_width + 100} 9), (5 5, 5 5))"
    self_intersecting = "POLYGON ((10 10, 40 40, 40 10, 10 40, 10 10))"
    geometries_df = layer(
        spark,
        "POINT (100 100)",
        "POINT (2000 100)",
        road,
        self_intersecting,
        "LINESTRING (1 1, 1 1)",
        srid=3857,
    )
    columns = {
        "name": value_by_gid("Town", "", "Rue", None, "x"),
        "population": value_by_gid(9, 5, 0, 0, 99),
        "id": col("gid"),
    }
    features_df = geometries_df.withColumns(columns)

    parts_df = basemap.publish_tiles(features_df, [10, 14], str(tmp_path))
    actual = parts_df.select(
        "z", "x", "id", "labelled", F.round("area"), F.round("length")
    ).collect()
    expected_z10 = [(10, 512, 1, True, 0, 0), (10, 512, 3, False, 0, 200)]
    expected_z14 = [
        (8192, 1, True, 0, 0),
        (8192, 2, False, 0, 0),
        (8192, 3, True, 0, 100),
        (8192, 4, False, 450, 0),
    ]
    assert sorted(actual) == expected_z10 + [
        (14, *part) for part in [*expected_z14, (8193, 3, True, 0, 100)]
    ]
    assert (
        parts_df.where("z = 14 AND id = 3")
        .select("label_point")
        .dropna()
        .distinct()
        .count()
        == 1
    )
    assert values(
        parquet.read_tile(spark, str(tmp_path), 10, 512, 511),
        *describe_geometry("n_vertices"),
    ) == [1, 3]

    assert basemap.publish_tiles(
        features_df.where("id = 4"), [10], str(tmp_path)
    ).isEmpty()
    assert values(spark.read.parquet(str(tmp_path)), "z") == [14] * 5


def test_dependents_are_saved_per_object_and_cleared_on_pop(spark, tmp_path):
    dependencies = [
        ("s", source, "s", view, "v")
        for source, view in ("ta", "ab", "ac", "bc", "Ax", "xy", "yx")
    ]
    deps_df = table(spark, tables.COLUMNS["view_deps"], *dependencies)
    for name in "aA":
        views.save_dependents(deps_df, "s", name, str(tmp_path))
    assert values(
        spark.read.parquet(f"{tmp_path}/*/cyclic"), "dep_name", by="dep_name"
    ) == ["x", "y"]

    def pop_deps(name):
        return [
            (row.dep_name, row.depth)
            for row in views.pop_dependents(spark, "s", name, str(tmp_path)).collect()
        ]

    assert (pop_deps("a"), pop_deps("a"), pop_deps("A")) == (
        [("b", 1), ("c", 2)],
        [],
        [("y", None), ("x", None)],
    )
