"""Auditing and repairing a layer's geometries. Repairs work row by row and never shuffle.

A repair rebuilds an invalid geometry by applying the even-odd rule to all of its rings, so a bow-tie
keeps both lobes. Each repair adds ``was_invalid``, which is never null.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count_if, lit, upper, when

from arpent.errors import require_no_rows
from arpent.functions import boxes, geometry, measures, topology
from arpent.functions.columns import is_true, evaluate_once
from arpent.functions.geometry import COLLECTION, LINE, POLYGON
from arpent.operators.edits import update_where
from arpent.operators.keys import check_primary_key
from arpent.operators.reshaping import (
    assign_srid,
    drop_redundant_vertices,
    explode_members,
    flatten_2d,
)
from arpent.plans.lookups import salted_lookup_join
from arpent.plans.ordering import number_rows
from arpent.plans.stages import materialize, stage_table

WAS_INVALID = "was_invalid"
KEPT = "kept"

# Audit labels: invalid geometries, null geometries, and repairs that mix polygons with leftover lines.
INVALID = "non valide"
NULL_SHAPE = "geom nulle"
MIXED_REPAIR = "collection"


class QuarantineResult(NamedTuple):
    """A layer split by validity; null and empty geometries go to ``kept``."""

    kept: DataFrame
    invalid: DataFrame


class RepairedLayer(NamedTuple):
    """A repaired layer, its ``before`` and ``after`` audits (by ``stage``), and the invalidity reasons."""

    layer: DataFrame
    audits: DataFrame
    reasons: DataFrame


def enforce_geometry_type(
    layer: DataFrame,
    gtype: str | None,
    srid: int,
    geom: str = "geom",
    *,
    strict: bool = False,
) -> DataFrame:
    """Return the rows with a mismatched type or SRID, flagged ``wrong_type`` and ``wrong_srid``. Nulls pass.

    A ``gtype`` of ``None`` accepts any type. With ``strict``, any mismatch raises ``ConstraintViolation``.
    """
    shape = col(geom)
    wrong_type = lit(False) if gtype is None else upper(shape["gtype"]) != gtype.upper()
    flagged = layer.withColumns(
        {"wrong_type": wrong_type, "wrong_srid": shape["srid"] != srid}
    )
    violations = flagged.where(col("wrong_type") | col("wrong_srid"))
    if strict:
        violation_details = violations.select(
            shape["gtype"].alias("gtype"), shape["srid"].alias("srid")
        )
        require_no_rows(
            violation_details, f"{geom} must hold {gtype or 'shapes'} in SRID {srid}"
        )
    return violations


def audit_geometry(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Count invalid geometries, nulls and mixed repairs in one scan, as three rows of ``label`` and ``n``."""
    return _count_findings(
        layer.select(
            _classify_finding(geom, ~topology.is_valid(geom)).alias("finding")
        ),
        "finding",
    )


def explain_invalid_geometries(
    layer: DataFrame, row_id: str, geom: str = "geom"
) -> DataFrame:
    """Return the id of each invalid geometry, with the ``reason`` and location of one of its validity errors."""
    errors = layer.select(row_id, evaluate_once(topology.fault(geom)).alias("fault"))
    return errors.where(col("fault").isNotNull()).select(row_id, "fault.*")


def flag_invalid(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Add ``was_invalid``, which is false for null and empty geometries."""
    return layer.withColumn(WAS_INVALID, is_true(~topology.is_valid(geom)))


def quarantine_invalid(layer: DataFrame, geom: str = "geom") -> QuarantineResult:
    """Split a layer into its invalid rows and all others, validating each geometry once."""
    flagged = materialize(flag_invalid(layer, geom))
    return QuarantineResult(
        *(
            flagged.where(col(WAS_INVALID) == flag).drop(WAS_INVALID)
            for flag in (False, True)
        )
    )


def repair_invalid(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Make invalid geometries valid, keeping spikes, shared edges and collapsed rings as lines."""
    return update_where(
        flag_invalid(layer, geom),
        col(WAS_INVALID),
        {geom: topology.rebuild_valid(geom)},
    )


def repair_to_polygons(
    layer: DataFrame,
    geom: str = "geom",
    *,
    where: Column | None = None,
    simplify: bool = False,
) -> DataFrame:
    """Convert geometries to valid, possibly empty multipolygons, discarding lines and points.

    ``where`` selects the rows, by default the invalid ones; others keep their geometry and type. With
    ``simplify``, redundant vertices are also removed from the selected rows.
    """
    is_selected = col("_chosen")
    polygons = geometry.keep_dimension(geom, POLYGON)
    return (
        flag_invalid(layer, geom)
        .withColumn("_chosen", col(WAS_INVALID) if where is None else where)
        .transform(
            update_where,
            is_selected & col(WAS_INVALID),
            {geom: topology.rebuild_valid(geom)},
        )
        .transform(
            update_where,
            is_selected,
            {geom: topology.simplify(polygons, 0) if simplify else polygons},
        )
        .drop("_chosen")
    )


def repair_zero_buffer(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Replace invalid geometries with their zero-width buffer. This is fast, but a bow-tie loses a lobe."""
    return _repair_with_zero_buffer(flag_invalid(layer, geom), col(WAS_INVALID), geom)


def repair_and_explode(
    layer: DataFrame, row_id: str, dim: int = POLYGON, geom: str = "geom"
) -> DataFrame:
    """Repair a layer and explode it into single polygons or lines, numbered from 1 by ``new_id``.

    Parts are numbered in order of feature id, then bounding box and size.
    """
    repaired = repair_invalid(layer, geom).drop(WAS_INVALID)
    parts = explode_members(
        repaired.withColumn(geom, geometry.keep_dimension(geom, dim)), geom
    )
    size = measures.area(geom) if dim == POLYGON else measures.length(geom)
    # Materialize first: sorting samples its input, which would otherwise repair every geometry twice.
    measured = materialize(
        parts.withColumns({"_box": boxes.bounds(geom), "_size": size})
    )
    return number_rows(measured, [row_id, "_box", "_size", "member_no"], "new_id").drop(
        "_box", "_size", "member_no"
    )


def repair_layer(layer: DataFrame, *row_id: str, geom: str = "geom") -> RepairedLayer:
    """Audit a layer, repair it, and audit it again, all in one pass over its geometries.

    Invalid polygons are rebuilt with the even-odd rule, or become lines if their rings enclose no area.
    Collections are reduced to their polygons, null geometries and redundant vertices are dropped, and all
    geometries are promoted to MULTI. Polygons that fail the second audit are repaired with a zero-width
    buffer. ``row_id`` names the columns that identify a row in ``reasons``.
    """
    shape = col(geom)
    was_invalid = col(WAS_INVALID)
    has_polygons = geometry.n_polygons(geom) > 0
    has_error = col("_fault").isNotNull()
    is_collection = shape["gtype"] == COLLECTION
    polygons = geometry.keep_dimension(geom, POLYGON)
    reduced = (
        when(was_invalid & ~has_polygons, geometry.keep_dimension(geom, LINE))
        .when(was_invalid | is_collection, polygons)
        .otherwise(shape)
    )
    audited = materialize(
        layer.withColumn("_fault", topology.fault(geom))
        .withColumns(
            {
                "_before": _classify_finding(geom, has_error),
                WAS_INVALID: has_error & (has_polygons | is_collection),
            }
        )
        .transform(update_where, was_invalid, {geom: topology.rebuild_valid(polygons)})
        .withColumn(geom, reduced)
        .transform(drop_redundant_vertices, geom)
        .withColumn("_after", _classify_finding(geom, ~topology.is_valid(geom)))
    )
    non_null = audited.where(shape.isNotNull())
    before = _count_findings(audited, "_before").select(
        lit("before").alias("stage"), "*"
    )
    after = _count_findings(non_null, "_after").select(lit("after").alias("stage"), "*")
    repaired = _repair_with_zero_buffer(
        non_null, col("_after").isNotNull() & has_polygons, geom
    )
    reasons = audited.where(has_error).select(*row_id, "_fault.*")
    return RepairedLayer(
        repaired.drop("_fault", "_before", "_after"), before.union(after), reasons
    )


def conform_layer(
    layer: DataFrame, key: str, row_id: str, srid: int, geom: str = "geom"
) -> DataFrame:
    """Add ``conformed``, the geometry as a valid, simplified 2D MULTIPOLYGON assigned ``srid``, and a ``status``.

    The status is the first match among ``no shape`` (no polygon remains), ``no id`` (the key is null),
    ``repeated id`` (a row with a polygon and a lower ``row_id`` has the same key) and ``kept``. Raises
    ``ConstraintViolation`` if the kept rows still violate the primary key or geometry constraints.
    """
    with_srid = assign_srid(
        flatten_2d(layer.withColumn("conformed", col(geom)), "conformed"),
        srid,
        "conformed",
    )
    polygons = repair_to_polygons(
        with_srid, "conformed", where=lit(True), simplify=True
    )
    repaired = stage_table(polygons.drop(WAS_INVALID))
    has_shape = geometry.is_present("conformed")
    first_ids = (
        repaired.where(has_shape).groupBy(key).agg(F.min(row_id).alias("_holder"))
    )
    status = (
        when(~has_shape, "no shape")
        .when(col(key).isNull(), "no id")
        .when(col(row_id) > col("_holder"), "repeated id")
        .otherwise(KEPT)
    )
    with_first_id = salted_lookup_join(repaired, stage_table(first_ids), [key], "left")
    with_status = with_first_id.withColumn("status", status).drop("_holder")

    accepted = with_status.where(col("status") == KEPT)
    shape = col("conformed")
    check_primary_key(accepted, [key], row_id, strict=True)
    is_2d = array_max(geometry.vertices(shape)["z"]).isNull()
    conforms = (
        (shape["gtype"] == "MULTIPOLYGON")
        & (shape["srid"] == srid)
        & is_2d
        & topology.is_valid(shape)
    )
    require_no_rows(
        accepted.where(~conforms).select(row_id),
        f"A kept shape is no valid, flat MULTIPOLYGON in {srid}",
    )
    return with_status


def _repair_with_zero_buffer(
    layer: DataFrame, condition: Column, geom: str
) -> DataFrame:
    is_selected = col("_chosen")
    return (
        layer.withColumn("_chosen", condition)
        .transform(update_where, is_selected, {geom: topology.buffer(geom, 0)})
        .transform(
            update_where,
            is_selected & ~topology.is_valid(geom),
            {geom: topology.rebuild_valid(geom)},
        )
        .transform(
            update_where, is_selected, {geom: geometry.keep_dimension(geom, POLYGON)}
        )
        .drop("_chosen")
    )


def _classify_finding(geom: str, is_invalid: Column) -> Column:
    """Return the most specific audit label for a geometry, or null if none applies."""
    is_mixed = (
        topology.rebuild_valid(geometry.keep_dimension(geom, POLYGON))["gtype"]
        == COLLECTION
    )
    return when(col(geom).isNull(), NULL_SHAPE).when(
        is_invalid, when(is_mixed, MIXED_REPAIR).otherwise(INVALID)
    )


def _count_findings(df: DataFrame, finding_column: str) -> DataFrame:
    finding = col(finding_column)
    counts = df.agg(
        count_if(finding.isin(INVALID, MIXED_REPAIR)).alias(INVALID),
        count_if(finding == NULL_SHAPE).alias(NULL_SHAPE),
        count_if(finding == MIXED_REPAIR).alias(MIXED_REPAIR),
    )
    return counts.unpivot([], counts.columns, "label", "n")
