"""Test jobs on small tables against hand-computed results rather than reference SQL."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from arpent.functions import topology
from arpent.jobs import (
    basemap,
    cleaning,
    clustering,
    editing,
    integrity,
    locating,
    network,
    profiling,
    reshaping,
)
from arpent.jobs.outputs import OUTPUT_DIR_CONF_KEY
from arpent.jobs.reports import describe_geometry
from arpent.jobs.tables import LAYERS
from arpent.operators import clusters
from tests.helpers import assert_same_rows, rectangle_wkt, table, values


@pytest.fixture
def store(spark, tmp_path):
    """Return a function that writes a table with a subset of its columns. Each row ends with a WKT geometry."""

    def write_table(name, schema_ddl, *rows, srid=2154):
        wkt_df = table(spark, f"{schema_ddl}, geom string", *rows)
        wkt_df.withColumn("geom", topology.from_wkt("geom", srid)).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    return write_table


@pytest.fixture
def run(spark, tmp_path, configure):
    configure({OUTPUT_DIR_CONF_KEY: f"{tmp_path}/out"})
    return lambda job: job(spark, str(tmp_path)).collect()


def test_conditional_share(store, run):
    rows = [("a", 2000), ("a", 1999), ("a", None), ("a", 0), (None, 3000)]
    store("buildings", "commune string, elevation int", *((*row, None) for row in rows))
    assert_same_rows(
        run(profiling.conditional_share), [("a", 4, 1, 25.0), (None, 1, 1, 100.0)]
    )


def test_assign_srid_and_promote_preserves_coordinates(spark, tmp_path, store, run):
    store(
        "chambers",
        "gid bigint",
        (1, "POINT (3 4)"),
        (2, "POINT EMPTY"),
        (3, None),
        srid=0,
    )
    run(reshaping.assign_srid_and_promote)
    output_df = spark.read.parquet(f"{tmp_path}/out/assign_srid_and_promote")
    expected = [
        ("MULTIPOINT", 2154, 3, 4),
        ("MULTIPOINT", 2154, None, None),
        (None,) * 4,
    ]
    assert values(output_df, *describe_geometry("gtype", "srid", "x", "y")) == expected


def test_label_pyramid(store, run):
    # A label cell is 611 m wide at zoom 14 and doubles in width at each lower zoom level.
    cities = [
        (1, 5, "POINT (10 10)"),
        (2, None, "POINT (20 10)"),
        (3, 9, "POINT (1300 10)"),
        (4, 9, None),
    ]
    store(
        "map_features",
        "layer string, id bigint, population bigint",
        *(("city_points", *row) for row in cities),
    )
    assert sorted(run(basemap.label_pyramid)) == [(1, None, 0), (2, 4, 11), (3, 13, 2)]


def test_addresses_per_commune(store, run):
    communes = [
        (code, code * 2, rectangle_wkt(x, 0, 10)) for code, x in zip("abc", (0, 10, 50))
    ]
    store("communes", "commune string, nom string", *communes)
    addresses = [
        (1, "a", "POINT (5 5)"),
        (2, "a", "POINT (10 5)"),
        (3, "z", "POINT (15 5)"),
        (4, "c", "POINT (30 5)"),
    ]
    store("addresses", "gid bigint, commune string", *addresses, (5, "a", None))
    assert sorted(run(locating.addresses_per_commune)) == [
        ("a", "aa", 2, 0),
        ("b", "bb", 2, 2),
        ("c", "cc", 0, 0),
    ]


def test_duplicate_rows(store, run):
    rows = [(9, "a", "Rue", "1"), (4, "a", "Rue", "1"), (5, "a", "rue", "1")]
    rows += [(6, None, None, "1"), (7, None, None, "1")]
    store(
        "addresses",
        "gid bigint, commune string, st_address string, st_num string",
        *((*row, None) for row in rows),
    )
    duplicates = sorted(
        (row.gid, row.row_no, row.first_gid) for row in run(integrity.duplicate_rows)
    )
    assert duplicates == [(7, 2, 6), (9, 2, 4)]


def test_assign_ids(store, run):
    store(
        "buildings",
        "gid bigint, id string",
        (70, "a", None),
        (3, None, None),
        (12, "a", None),
        (99, "B", None),
    )
    assert sorted(run(editing.assign_ids)) == [
        (3, None, 4),
        (12, "a", 2),
        (70, "a", 3),
        (99, "B", 1),
    ]


def test_filter_by_scale(store, run):
    features = (1, "roads", "main", None), (2, "city_park", "", None)
    store("map_features", "id bigint, layer string, class string", *features)
    assert sorted(run(basemap.filter_by_scale)) == [
        (25_000, 1, 14, "main"),
        (100_000, 1, 12, "main"),
    ]


def test_geometry_profile(tmp_path, store, run):
    for name in set(LAYERS) - {"chambers"}:
        (tmp_path / f"{name}.parquet").mkdir()
    store(
        "chambers",
        "gid bigint",
        *enumerate(["POINT (0 0)", "MULTIPOINT (0 0, 1 1)", "MULTIPOINT EMPTY", None]),
    )
    expected = [
        ("POINT", 2154, 1, 1, 0, 0),
        ("MULTIPOINT", 2154, 2, 2, 1, 1),
        (None, None, 1, 0, 0, 0),
    ]
    assert_same_rows(
        run(profiling.geometry_profile), [("chambers", *row) for row in expected]
    )


def test_known_height_is_null_when_malformed_or_out_of_range(store, run):
    heights = {
        "12": 12,
        " 7.5 ": 7.5,
        "7,5": None,
        "9 m": None,
        "1e1": None,
        "0": None,
        "-3": None,
        "9999": None,
    }
    buildings = [
        (gid, raw_height, rectangle_wkt(0, 0, gid))
        for gid, raw_height in enumerate(heights, 1)
    ]
    store("buildings", "gid bigint, hauteur string", *buildings)
    assert [
        row.known_height for row in sorted(run(cleaning.estimate_building_heights))
    ] == list(heights.values())


def test_merge_cables_reports_disconnected_cables(spark, tmp_path, store, run):
    segments = [
        ("whole", "0 0, 1 0"),
        ("whole", "2 0, 1 0"),
        ("broken", "0 0, 1 0"),
        ("broken", "2 0, 3 0"),
    ]
    cables = [
        ("cable", cable_id, f"LINESTRING ({coords})") for cable_id, coords in segments
    ]
    store("network_lines", "layer string, cab_id string", *cables)
    run(network.merge_cables)
    disconnected_df = spark.read.parquet(f"{tmp_path}/out/merge_cables/offenders")
    assert disconnected_df.select("cab_id", "n_lines").collect() == [("broken", 2)]


def test_cluster_summary_writes_geometries_centroid_and_circle_to_one_table(
    spark, tmp_path, store, run, monkeypatch
):
    monkeypatch.setattr(clusters, "SHAPES_PER_PART", 3)
    store(
        "buildings",
        "gid bigint",
        *((gid, rectangle_wkt(10 * gid, 0, 2)) for gid in [*range(1, 10), 50]),
    )
    assert sorted(row[:4] for row in run(clustering.cluster_summary)) == [
        (1, 9, 51, 1),
        (50, 1, 501, 1),
    ]
    parts_df = spark.read.parquet(f"{tmp_path}/out/cluster_summary")
    assert (
        parts_df.count()
        == parts_df.select("cluster_id", "part_no").distinct().count()
        > 2
    )
    n_geoms, contained = parts_df.agg(
        F.sum(size("geom.members")), F.min(topology.contains("circle", "geom"))
    ).first()
    assert n_geoms == 10 and contained
    assert set(
        values(parts_df, *describe_geometry("x", of="centroid"), by="cluster_id")
    ) == {51, 501}
