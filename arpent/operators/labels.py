"""Map label selection and placement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from arpent.functions import geometry, measures, tiles, topology
from arpent.functions.boxes import Extent
from arpent.functions.geometry import POLYGON
from arpent.operators.duplicates import dedupe_keep_first
from arpent.operators.edits import update_where
from arpent.operators.quality import WAS_INVALID, repair_invalid
from arpent.operators.reshaping import filter_bbox
from arpent.plans.lookups import salted_lookup_join
from arpent.plans.ordering import number_rows, add_running_aggregates

CELL_COLUMNS = ("cell_x", "cell_y")

# Label cells are LABEL_PIXELS square. Polygons with at most SIMPLE_POLYGON_VERTICES vertices are labelled
# at their centroid. At FULL_DETAIL_ZOOM a character spans one map unit, and above it every label fits.
LABEL_PIXELS = 64
SIMPLE_POLYGON_VERTICES = 5
FULL_DETAIL_ZOOM = 20


def with_label_cell(
    layer: DataFrame, cell_size: Column | float, geom: str = "geom"
) -> DataFrame:
    """Keep rows with a geometry and add ``cell_x`` and ``cell_y``, the centre of its first vertex's grid cell."""
    anchor = geometry.first_vertex(geom)
    centre_cols = {
        name: tiles.cell_centre(anchor[axis], cell_size)
        for name, axis in zip(CELL_COLUMNS, "xy")
    }
    return layer.where(geometry.is_present(geom)).withColumns(centre_cols)


def rank_in_grid(
    layer: DataFrame, cell_size: float, importance: str, geom: str = "geom"
) -> DataFrame:
    """Add each feature's grid cell and ``cell_rank``, its SQL RANK there by descending importance, nulls last.

    Ranks are computed from row counts per distinct importance, to avoid sorting every row of a dense cell.
    """
    gridded_df = with_label_cell(layer, cell_size, geom)
    counts_df = gridded_df.groupBy(*CELL_COLUMNS, importance).agg(
        count("*").alias("_tied")
    )
    cumulative_df = add_running_aggregates(
        counts_df,
        CELL_COLUMNS,
        [col(importance).desc_nulls_last()],
        sums={"_so_far": col("_tied")},
    )
    ranks_df = cumulative_df.select(
        *CELL_COLUMNS,
        importance,
        (col("_so_far") - col("_tied") + 1).alias("cell_rank"),
    )
    return salted_lookup_join(gridded_df, ranks_df, [*CELL_COLUMNS, importance])


def thin_labels(
    layer: DataFrame,
    viewport: Extent,
    pixel_width: float,
    priority: str,
    row_id: str,
    geom: str = "geom",
) -> DataFrame:
    """Keep the top-ranked feature per label cell in the viewport, and number the results as ``draw_order``.

    Features are ordered by priority descending, nulls first, then by id.
    """
    in_view_df = filter_bbox(layer, viewport, geom).select(*layer.columns)
    order_by = _label_order(priority, row_id)
    selected_df = dedupe_keep_first(
        with_label_cell(in_view_df, LABEL_PIXELS * pixel_width, geom),
        CELL_COLUMNS,
        order_by,
    )
    return number_rows(selected_df, order_by, "draw_order")


def select_labels_by_zoom(
    layer: DataFrame,
    zooms: Sequence[int],
    priority: str,
    row_id: str,
    geom: str = "geom",
) -> DataFrame:
    """Return the id of the top-ranked feature per label cell and ``zoom``, across the whole map."""
    candidates_df = layer.select(
        row_id, priority, geom, explode(lit(list(zooms))).alias("_zoom")
    )
    gridded_df = with_label_cell(
        candidates_df, LABEL_PIXELS * tiles.resolution("_zoom"), geom
    ).drop(geom)
    selected_df = dedupe_keep_first(
        gridded_df, [*CELL_COLUMNS, "_zoom"], _label_order(priority, row_id)
    )
    return selected_df.select(row_id, col("_zoom").alias("zoom"))


def build_label_pyramid(
    layer: DataFrame,
    zooms: Sequence[int],
    priority: str,
    row_id: str,
    geom: str = "geom",
) -> DataFrame:
    """Thin the whole map's labels at each zoom, and add the ``min_zoom`` and ``n_zooms`` at which each is visible."""
    selected_df = select_labels_by_zoom(layer, zooms, priority, row_id, geom)
    zoom_stats_df = selected_df.groupBy(row_id).agg(
        F.min("zoom").alias("min_zoom"), count("*").cast("int").alias("n_zooms")
    )
    return (
        layer.where(geometry.is_present(geom))
        .join(zoom_stats_df, row_id, "left")
        .fillna(0, ["n_zooms"])
    )


def label_points(
    layer: DataFrame, target: str = "label_point", geom: str = "geom"
) -> DataFrame:
    """Add a label anchor POINT computed from each feature's repaired geometry, and the ``method`` used.

    The method is ``point`` for a point, ``centroid`` for a polygon with few vertices, and otherwise ``interior``.
    Rings that enclose no area are labelled as lines.
    """
    label_geom = col(target)
    method = col("method")
    repaired_df = repair_invalid(layer.withColumn(target, col(geom)), target)
    has_repaired_polygon = col(WAS_INVALID) & (geometry.n_polygons(target) > 0)
    is_simple = label_geom["gtype"].endswith("POLYGON") & (
        geometry.n_vertices(target) <= SIMPLE_POLYGON_VERTICES
    )
    method_expr = (
        when(label_geom["gtype"] == "POINT", "point")
        .when(is_simple, "centroid")
        .otherwise("interior")
    )
    anchor = (
        when(method == "point", label_geom)
        .when(
            method == "centroid",
            geometry.point("_centre.x", "_centre.y", label_geom["srid"]),
        )
        .when(method == "interior", topology.interior_point(target))
    )
    return (
        update_where(
            repaired_df,
            has_repaired_polygon,
            {target: geometry.keep_dimension(target, POLYGON)},
        )
        .withColumn("method", when(geometry.is_present(target), method_expr))
        .withColumn("_centre", when(method == "centroid", measures.centroid(target)))
        .withColumn(target, anchor)
        .drop("_centre", WAS_INVALID)
    )


def labelable_lines(
    lines: DataFrame, zooms: Sequence[int], label: str, geom: str = "geom"
) -> DataFrame:
    """Return one row per line and ``zoom`` at which its label fits. Zero-length lines always qualify."""
    exploded_df = lines.withColumn("_length", measures.length(geom)).withColumn(
        "zoom", explode(lit(list(zooms)))
    )
    return exploded_df.where(label_fits_line(label, col("_length"), col("zoom"))).drop(
        "_length"
    )


def label_fits_line(label: str, length: Column, zoom: Column) -> Column:
    """Return whether a label fits along a line of the given length at the given zoom."""
    text_fits = F.length(label).between(1, length / F.pow(2.0, FULL_DETAIL_ZOOM - zoom))
    return (zoom > FULL_DETAIL_ZOOM) | (length == 0) | text_fits


def _label_order(priority: str, row_id: str) -> list[Column]:
    return [col(priority).desc_nulls_first(), col(row_id).asc()]
