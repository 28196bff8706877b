"""Building per-tile features from the raw layers of a Web Mercator base map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_list, lit, size, when

from arpent.functions import geometry, measures, tiles, topology
from arpent.functions.columns import is_true
from arpent.functions.geometry import POLYGON
from arpent.operators import labels, quality, tiling
from arpent.operators.edits import update_where
from arpent.plans.stages import materialize, spread


def build_map_tiles(
    features: DataFrame,
    zooms: Sequence[int],
    row_id: str,
    label: str,
    priority: str,
    geom: str = "geom",
) -> DataFrame:
    """Repair features, select those visible at each zoom level, then clip them to tiles and simplify them.

    Each zoom level includes lines of non-zero length, polygons of at least one square pixel, and the point with
    the highest ``priority`` in each label cell. Each output row has the tile's ``z``, ``x`` and ``y``, the
    feature's columns, and the clipped ``area`` and ``length`` before simplification at a one-pixel tolerance.
    ``labelled`` is true if the feature has a label and, for a line, the label fits; ``label_point`` is then
    the same in every tile.
    """
    type_flags = {
        "_is_area": geometry.n_polygons(geom) > 0,
        "_is_point": col(geom)["gtype"] == "POINT",
    }
    repaired = quality.repair_invalid(spread(features).withColumns(type_flags), geom)
    cleaned = update_where(
        repaired, col("_is_area"), {geom: geometry.keep_dimension(geom, POLYGON)}
    )
    size_columns = {"_area": measures.area(geom), "_length": measures.length(geom)}
    with_label_points = labels.label_points(
        cleaned.drop(quality.WAS_INVALID).withColumns(size_columns), geom=geom
    )
    prepared = materialize(with_label_points.drop("method"))

    is_line = col("_length") > 0
    visible_zooms = F.filter(
        lit(list(zooms)),
        lambda zoom: is_line | (col("_area") >= tiles.resolution(zoom) ** 2),
    )
    lines_and_polygons = prepared.withColumn("_zooms", visible_zooms).where(
        size("_zooms") > 0
    )
    points = prepared.where("_is_point")
    selected_labels = labels.select_labels_by_zoom(
        points, zooms, priority, row_id, geom
    )
    visible_points = points.join(
        selected_labels.groupBy(row_id).agg(collect_list("zoom").alias("_zooms")),
        row_id,
    )

    parts = tiling.cut_tiles(
        lines_and_polygons.unionByName(visible_points), zooms, geom
    ).where(array_contains("_zooms", col("z")))
    is_labelled = is_true(
        (col(label) != "")
        & (~is_line | labels.label_fits_line(label, col("_length"), col("z")))
    )
    output_columns = {
        geom: topology.simplify_preserve_topology(geom, tiles.resolution("z")),
        "label_point": when(is_labelled, col("label_point")),
        "area": measures.area(geom),
        "length": measures.length(geom),
        "labelled": is_labelled,
    }
    return parts.withColumns(output_columns).drop("_zooms", *type_flags, *size_columns)
