"""Tests for geometry audits and repairs, using one example per defect type and random polygons."""

import math
import random

import pytest
from pyspark.sql.functions import col

from arpent.errors import ConstraintViolation
from arpent.functions import geometry
from arpent.jobs.reports import describe_geometry
from arpent.operators import quality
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
SPIKE = "POLYGON ((0 0, 10 0, 10 10, 13 14, 10 10, 0 10, 0 0))"
COLLAPSED = "POLYGON ((0 0, 5 0, 9 0, 0 0))"
COLLECTION = f"GEOMETRYCOLLECTION ({rectangle_wkt(0, 0, 10)}, LINESTRING (20 0, 21 0))"

# Maps input WKT to the expected (polygon count, hole count, area, line length) after repair.
EXPECTED_REPAIRS = {
    BOW_TIE: (2, 0, 50, 0),
    SPIKE: (1, 0, 100, 5),
    COLLAPSED: (0, 0, 0, 9),
    "POLYGON ((1 1, 1 1, 1 1, 1 1))": (0, 0, 0, 0),
    "POLYGON ((0 0, 5 0, 4 2, 6 2, 5 0, 10 0, 10 10, 0 10, 0 0))": (1, 1, 98, 0),
    f"POLYGON ({ring_wkt(0, 0, 10)}, {ring_wkt(20, 0, 2)})": (2, 0, 104, 0),
    f"POLYGON ({ring_wkt(0, 0, 10)}, {ring_wkt(1, 1, 6)}, {ring_wkt(2, 2, 2)})": (
        2,
        1,
        68,
        0,
    ),
    f"MULTIPOLYGON (({ring_wkt(0, 0, 10)}), ({ring_wkt(10, 0, 10)}))": (1, 0, 200, 10),
    f"MULTIPOLYGON (({ring_wkt(0, 0, 10)}), ({ring_wkt(5, 5, 10)}))": (2, 0, 150, 0),
    f"GEOMETRYCOLLECTION ({BOW_TIE}, LINESTRING (20 0, 21 0))": (2, 0, 50, 1),
    COLLECTION: (1, 0, 100, 1),
    "POLYGON EMPTY": (0, 0, 0, 0),
    None: (None,) * 4,
}


@pytest.fixture
def faulty(spark):
    return layer(spark, *EXPECTED_REPAIRS)


def test_audit_and_quarantine_are_consistent(faulty):
    assert dict(quality.audit_geometry(faulty).collect()) == {
        "non valide": 10,
        "geom nulle": 1,
        "collection": 2,
    }
    assert [
        count for _, count in quality.audit_geometry(faulty.where("gid < 0")).collect()
    ] == [0, 0, 0]
    valid_df, invalid_df = quality.quarantine_invalid(faulty)
    assert (values(valid_df, "gid"), invalid_df.count(), valid_df.columns) == (
        [11, 12, 13],
        10,
        faulty.columns,
    )
    assert values(
        quality.explain_invalid_geometries(faulty, "gid"), "reason", "x", "y"
    )[0] == ("Self-intersection", 5, 5)


def test_repair_preserves_linework_and_is_idempotent(faulty):
    repaired = quality.repair_invalid(faulty)
    assert values(
        repaired, *describe_geometry("n_polygons", "n_holes", "area", "length")
    ) == list(EXPECTED_REPAIRS.values())
    assert not any(values(quality.repair_invalid(repaired), quality.WAS_INVALID))


def test_repaired_random_polygons_match_even_odd_region(spark):
    rng = random.Random(7)
    rings = (
        [f"{rng.randint(0, 8)} {rng.randint(0, 8)}" for _ in range(rng.randint(3, 9))]
        for _ in range(300)
    )
    polygons = layer(
        spark, *(f"POLYGON (({', '.join([*points, points[0]])}))" for points in rings)
    )
    regions = {
        gid: (shape, planar.even_odd_region(shape))
        for gid, shape in collect_shapes(polygons).items()
    }
    expected = [
        (
            gid,
            not planar.is_valid(shape),
            True,
            math.fsum(region.areas),
            planar.length(region.leftovers),
        )
        for gid, (shape, region) in regions.items()
    ]
    columns = (
        "gid",
        quality.WAS_INVALID,
        *describe_geometry("is_valid", "area", "length"),
    )
    assert_same_rows(
        quality.repair_invalid(polygons).select(*columns).collect(), expected
    )
    assert all(
        values(quality.repair_zero_buffer(polygons), *describe_geometry("is_valid"))
    )
    assert all(
        values(
            quality.repair_layer(polygons, "gid").layer, *describe_geometry("is_valid")
        )
    )


def test_repair_to_polygons_supports_row_predicate_and_simplification(spark):
    shapes = layer(
        spark, SPIKE, COLLAPSED, COLLECTION, "POLYGON ((0 0, 5 0, 9 0, 9 9, 0 0))"
    )
    columns = describe_geometry("gtype", "n_vertices")
    expected = [
        ("MULTIPOLYGON", 5),
        ("MULTIPOLYGON", 0),
        ("GEOMETRYCOLLECTION", 7),
        ("POLYGON", 5),
    ]
    assert values(quality.repair_to_polygons(shapes), *columns) == expected
    repaired = quality.repair_to_polygons(shapes, where=col("gid") > 2, simplify=True)
    assert values(repaired, *columns) == [
        ("POLYGON", 7),
        ("POLYGON", 4),
        ("MULTIPOLYGON", 5),
        ("MULTIPOLYGON", 4),
    ]


def test_zero_buffer_repair_drops_half_of_bow_tie(spark):
    repaired = quality.repair_zero_buffer(
        layer(spark, BOW_TIE, COLLAPSED, rectangle_wkt(0, 0, 2))
    )
    assert values(repaired, *describe_geometry("gtype", "area")) == [
        ("MULTIPOLYGON", 25),
        ("MULTIPOLYGON", 0),
        ("POLYGON", 4),
    ]


def test_repair_and_explode_can_extract_lines(spark):
    lines = quality.repair_and_explode(
        layer(spark, BOW_TIE, SPIKE, COLLECTION, None), "gid", dim=geometry.LINE
    )
    assert values(lines, "new_id", "gid", *describe_geometry("length")) == [
        (1, 2, 5),
        (2, 3, 1),
    ]


def test_repair_layer_is_idempotent(faulty):
    first = quality.repair_layer(
        faulty.withColumnRenamed("geom", "outline"), "gid", geom="outline"
    )
    assert first.layer.count() == 12 and first.reasons.count() == 10
    assert values(first.layer.where("gid IN (3, 11)"), "outline.gtype") == [
        "MULTILINESTRING",
        "MULTIPOLYGON",
    ]
    second = quality.repair_layer(first.layer, "gid", geom="outline")
    assert texts(second.layer, "outline") == texts(first.layer, "outline")
    assert set(values(second.audits, "n", by="label")) == {0}


def test_geometry_type_constraint_ignores_case_and_allows_nulls(spark):
    shapes = layer(spark, "MULTIPOLYGON EMPTY", rectangle_wkt(0, 0, 1), None)
    assert values(
        quality.enforce_geometry_type(shapes, "MultiPolygon", 2154), "gid", "wrong_srid"
    ) == [(2, False)]
    assert quality.enforce_geometry_type(shapes, None, 2154, strict=True).isEmpty()
    with pytest.raises(ConstraintViolation):
        quality.enforce_geometry_type(shapes, None, 4326, strict=True)
