"""Test the audit and repair jobs on the sample parcels against exact reference geometry."""

import math

import pytest

from arpent.jobs import repair
from arpent.jobs.outputs import OUTPUT_DIR_CONF_KEY
from tests import planar
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def shapes(territory):
    return {row["gid"]: row["geom"] for row in territory.rows("parcels")}


@pytest.fixture(scope="module")
def repairs(shapes):
    repaired_regions = {
        gid: planar.even_odd_region(geom)
        for gid, geom in shapes.items()
        if planar.is_valid(geom) is False
    }
    assert repaired_regions
    return repaired_regions


@pytest.fixture(scope="module")
def audit(shapes, repairs):
    n_mixed = sum(
        bool(region.polygons and region.leftovers) for region in repairs.values()
    )
    return [
        ("non valide", len(repairs)),
        ("geom nulle", list(shapes.values()).count(None)),
        ("collection", n_mixed),
    ]


def to_unrepaired_region(geom):
    return planar.Region(
        planar.members(geom, 2), planar.segments(planar.paths(geom, 1))
    )


def test_audit_geometry(territory, audit):
    assert_same_rows(territory.run(repair.audit_geometry), audit)


def test_invalid_reasons_locates_errors_on_geometry_boundary(
    territory, shapes, repairs
):
    reasons = territory.run(repair.invalid_reasons)
    assert sorted(row.gid for row in reasons) == sorted(repairs)
    for gid, reason, x, y in reasons:
        assert not any(map(str.isdigit, reason))
        assert planar.boundary_distances(shapes[gid], [(x, y)])[0] < 0.001


def test_quarantine_invalid(territory, repairs):
    expected = [
        (
            row["gid"],
            "invalid" if row["gid"] in repairs else "kept",
            row["commune"],
            row["geom"] and row["geom"]["gtype"],
            row["geom"] and len(planar.positions(row["geom"])),
        )
        for row in territory.rows("parcels")
    ]
    assert_same_rows(territory.run(repair.quarantine_invalid), expected)


def test_repair_invalid(territory, shapes, repairs):
    def compute_metrics(region):
        return (
            len(region.polygons),
            region.n_holes,
            math.fsum(region.areas),
            planar.length(region.leftovers),
        )

    expected = [
        (
            gid,
            gid in repairs,
            *(
                compute_metrics(repairs.get(gid) or to_unrepaired_region(geom))
                if geom
                else [None] * 4
            ),
        )
        for gid, geom in shapes.items()
    ]
    assert_same_rows(territory.run(repair.repair_invalid), expected)


def test_repair_to_polygons(territory, shapes, repairs):
    def compute_metrics(gid, geom):
        if gid in repairs:
            return (
                "MULTIPOLYGON",
                len(repairs[gid].polygons),
                math.fsum(repairs[gid].areas),
                0.0,
            )
        if geom is None:
            return [None] * 4
        return (
            geom["gtype"],
            len(geom["members"]),
            planar.area(geom),
            planar.length(to_unrepaired_region(geom).leftovers),
        )

    expected = [
        (gid, gid in repairs, *compute_metrics(gid, geom))
        for gid, geom in shapes.items()
    ]
    assert_same_rows(territory.run(repair.repair_to_polygons), expected)


def test_polygons_from_collections(territory, shapes, repairs):
    def compute_metrics(gid, geom):
        if geom is None:
            return False, None, None, None
        if geom["gtype"] != "GEOMETRYCOLLECTION":
            return False, geom["gtype"], planar.area(geom), 0.0
        return (
            True,
            "MULTIPOLYGON",
            math.fsum((repairs.get(gid) or to_unrepaired_region(geom)).areas),
            0.0,
        )

    expected = [(gid, *compute_metrics(gid, geom)) for gid, geom in shapes.items()]
    assert_same_rows(territory.run(repair.polygons_from_collections), expected)


def test_salvage_lines(territory, shapes, repairs):
    edges_by_gid = {
        gid: (repairs.get(gid) or to_unrepaired_region(geom)).leftovers
        for gid, geom in shapes.items()
    }
    expected = [
        (gid, planar.length(edges)) for gid, edges in edges_by_gid.items() if edges
    ]
    assert_same_rows(
        [(row.gid, row.length) for row in territory.run(repair.salvage_lines)], expected
    )


def test_repair_zero_buffer_changes_only_invalid_geometries(territory, shapes, repairs):
    rows = territory.run(repair.repair_zero_buffer)
    assert sorted(row.gid for row in rows) == sorted(shapes)
    for row in (row for row in rows if shapes[row.gid]):
        assert row.is_valid and row.was_invalid == (row.gid in repairs)
        if row.was_invalid:
            assert row.gtype == "MULTIPOLYGON"
        else:
            assert (row.gtype, row.area) == (
                shapes[row.gid]["gtype"],
                pytest.approx(planar.area(shapes[row.gid])),
            )


def test_repair_and_explode(territory, repairs):
    parts = sorted(
        (
            row["gid"],
            planar.box(rings[0]),
            planar.polygon_area(rings),
            len(rings) - 1,
            row["nature"],
        )
        for row in territory.rows("parcels")
        for rings in (
            repairs.get(row["gid"]) or to_unrepaired_region(row["geom"])
        ).polygons
    )
    expected = [
        (n, gid, nature, n_holes, area)
        for n, (gid, _, area, n_holes, nature) in enumerate(parts, 1)
    ]
    assert_same_rows(territory.run(repair.repair_and_explode), expected)


def test_repair_layer(spark, territory, shapes, repairs, audit, configure, tmp_path):
    def rotate_to_min_vertex(closed_ring):
        start = closed_ring.index(min(closed_ring))
        return closed_ring[start:-1] + closed_ring[: start + 1]

    def compute_metrics(gid, geom):
        region = repairs.get(gid) or to_unrepaired_region(geom)
        rings = [
            rotate_to_min_vertex(ring) if gid in repairs else ring
            for polygon in region.polygons
            for ring in polygon
        ]
        gtype = "MULTILINESTRING" if gid in repairs and not rings else "MULTIPOLYGON"
        return (
            gtype,
            len(region.polygons),
            sum(len(planar.remove_redundant_vertices(ring)) for ring in rings),
            math.fsum(region.areas),
        )

    configure({OUTPUT_DIR_CONF_KEY: str(tmp_path)})
    expected = [
        (gid, gid in repairs, *compute_metrics(gid, geom), True)
        for gid, geom in shapes.items()
        if geom
    ]
    assert_same_rows(territory.run(repair.repair_layer), expected)

    audits = [("before", *count) for count in audit] + [
        ("after", label, 0) for label, _ in audit
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/repair_layer/audits").collect(), audits
    )
    assert spark.read.parquet(f"{tmp_path}/repair_layer/reasons").count() == len(
        repairs
    )


def test_conform_building_layer(territory):
    seen_ids, expected = set(), []
    for row in sorted(territory.rows("buildings"), key=lambda row: row["gid"]):
        geom, building_id = row["geom"], row["id"]
        if planar.is_valid(geom) is False:
            repaired_polygons = planar.even_odd_region(geom).polygons
            ring_starts = [
                [(ring, ring.index(min(ring))) for ring in rings]
                for rings in repaired_polygons
            ]
            polygons = [
                [ring[start:-1] + ring[: start + 1] for ring, start in rings]
                for rings in ring_starts
            ]
        else:
            polygons = planar.members(geom, 2)
        status = (
            "no shape"
            if not polygons
            else (
                "no id"
                if building_id is None
                else "repeated id" if building_id in seen_ids else "kept"
            )
        )
        if status == "kept":
            seen_ids.add(building_id)
        n_vertices = sum(
            len(planar.remove_redundant_vertices(ring))
            for rings in polygons
            for ring in rings
        )
        metrics = (
            len(polygons),
            n_vertices,
            float(sum(map(planar.polygon_area, polygons))),
        )
        expected.append(
            (row["gid"], building_id, status, *(metrics if geom else [None] * 3))
        )
    assert_same_rows(territory.run(repair.conform_building_layer), expected)
