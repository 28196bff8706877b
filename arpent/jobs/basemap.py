"""Jobs that prepare the base map tiles, zoom levels and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from arpent.functions import boxes, geometry, measures, projection, topology
from arpent.functions.boxes import Extent
from arpent.functions.columns import zero_below
from arpent.jobs import sql
from arpent.jobs.outputs import get_output_folder, save
from arpent.jobs.reports import ZERO_TOLERANCE, describe_geometry
from arpent.jobs.tables import read_layer, read_table
from arpent.operators import labels, publishing, tiling
from arpent.sources import parquet

LABEL_WINDOW = Extent(-10_000_000, -5_000_000, 10_000_000, 8_000_000)
LABEL_PIXEL_WIDTH = 40
RANKING_CELL_SIZE = 5000
PRINT_SCALES = (0, 25_000, 100_000, 250_000, 600_000_001)
FIRST_ROAD_ZOOM = 12
PLACE_LABEL_ZOOMS = range(4, 15)
ROAD_LABEL_ZOOMS = (12, 14, 16)
INDEX_ZOOMS = (8, 12, 14)
DRAWING_ZOOMS = (8, 10, 12)
PUBLISHED_ZOOMS = (10, 12, 14)

_PLACES = sql.points("(FROM map_features WHERE layer = 'city_points')")


def rank_in_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank map features by population within each label grid cell."""
    ranked = labels.rank_in_grid(
        read_table(spark, data_dir, "map_features"), RANKING_CELL_SIZE, "population"
    )
    return ranked.select("id", *labels.CELL_COLUMNS, "cell_rank")


RANK_IN_GRID_SQL = f"""
SELECT id, round_even((x - 2500) / 5000, 0) * 5000 + 2500 AS cell_x,
    round_even((y - 2500) / 5000, 0) * 5000 + 2500 AS cell_y,
    rank() OVER (PARTITION BY cell_x, cell_y ORDER BY population DESC NULLS LAST) AS cell_rank
FROM {sql.points("map_features")}
"""


def thin_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thin the place labels in a map extent, keeping the most populous place in each 64-pixel cell."""
    columns = ("id", "name", "class", "population")
    places = read_layer(spark, data_dir, "map_features", "city_points").select(
        *columns, "geom"
    )
    visible_labels = labels.thin_labels(
        places, LABEL_WINDOW, LABEL_PIXEL_WIDTH, "population", "id"
    )
    return visible_labels.select(*columns, *labels.CELL_COLUMNS, "draw_order")


THIN_LABELS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY population DESC NULLS FIRST, id) AS draw_order
FROM (
    SELECT id, name, class, population, round_even((x - 1280) / 2560, 0) * 2560 + 1280 AS cell_x,
        round_even((y - 1280) / 2560, 0) * 2560 + 1280 AS cell_y
    FROM {_PLACES} WHERE x BETWEEN -10000000 AND 10000000 AND y BETWEEN -5000000 AND 8000000
    QUALIFY row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY population DESC NULLS FIRST, id) = 1)
"""


def label_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thin all place labels at each zoom level and return each place's minimum visible zoom."""
    places = read_layer(spark, data_dir, "map_features", "city_points")
    return labels.build_label_pyramid(
        places, PLACE_LABEL_ZOOMS, "population", "id"
    ).select("id", "min_zoom", "n_zooms")


LABEL_PYRAMID_SQL = f"""
SELECT id, (min(zoom) FILTER (place = 1))::INT AS min_zoom, (count(*) FILTER (place = 1))::INT AS n_zooms
FROM (
    SELECT id, zoom, row_number() OVER (
        PARTITION BY zoom, round_even((x - s / 2) / s, 0), round_even((y - s / 2) / s, 0)
        ORDER BY population DESC NULLS FIRST, id) AS place
    FROM {_PLACES}, (SELECT zoom, 40075016.6855785::DOUBLE / 4 / 2 ^ zoom AS s FROM range(4, 15) AS zooms(zoom)))
GROUP BY id
"""


def label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save a label anchor point for each map feature, repairing its geometry first."""
    with_anchors = save(
        labels.label_points(read_table(spark, data_dir, "map_features")), "label_points"
    )
    return with_anchors.select(
        "id", "method", *describe_geometry("x", "y", of="label_point")
    )


def labelable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roads that are long enough to fit their name label at each zoom level."""
    roads = read_layer(spark, data_dir, "map_features", "roads")
    return labels.labelable_lines(roads, ROAD_LABEL_ZOOMS, "name").select(
        "id", "zoom", "name"
    )


LABELABLE_LINES_SQL = f"""
SELECT id, zoom, name
FROM (SELECT id, name, {sql.LENGTH} AS room FROM map_features WHERE layer = 'roads'), unnest([12, 14, 16]) AS z(zoom)
WHERE room = 0 OR name <> '' AND length(name) * 2 ^ (20 - zoom) <= room
"""


def filter_by_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert print scales to zoom levels and select the roads visible at each."""
    visible = tiling.filter_by_scale(
        read_layer(spark, data_dir, "map_features", "roads"),
        PRINT_SCALES,
        FIRST_ROAD_ZOOM,
    )
    return visible.select(
        col("scale_denominator").cast("bigint"), "id", "zoom", "class"
    )


FILTER_BY_SCALE_SQL = """
SELECT scale::BIGINT AS scale_denominator, id, round(log2(559082264.028 / nullif(scale, 0)))::INT AS zoom, class
FROM map_features, unnest([0, 25000, 100000, 250000, 600000001]) AS scales(scale)
WHERE layer = 'roads' AND scale <= 600000000 AND zoom >= 12
"""


def tile_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a polygon layer of the tiles that contain a place, in Web Mercator and in longitude/latitude."""
    tile_coords = tiling.find_occupied_tiles(
        read_layer(spark, data_dir, "map_features", "city_points"), INDEX_ZOOMS
    )
    tiles = save(
        tiling.tile_layer(
            tiling.tile_layer(tile_coords), projection.LON_LAT, "degrees"
        ),
        "tile_layer",
    )
    mercator_bbox = boxes.bounds("geom")
    lonlat_bbox = boxes.bounds("degrees")
    lonlat_cols = (
        lonlat_bbox[edge].alias(side)
        for edge, side in zip(boxes.BOUND_FIELDS, ("west", "south", "east", "north"))
    )
    return tiles.select(
        "z",
        "x",
        "y",
        *(mercator_bbox[edge].alias(edge) for edge in boxes.BOUND_FIELDS),
        *lonlat_cols,
    )


TILE_LAYER_SQL = f"""
WITH zooms AS (SELECT z, 20037508.34::DOUBLE AS m, 2 * m / 2 ^ z AS w FROM unnest([8, 12, 14]) AS levels(z)),
tiles AS (SELECT DISTINCT z, m, w, floor((p.x + m) / w)::INT AS x, floor((m - p.y) / w)::INT AS y
    FROM {_PLACES} AS p, zooms)
SELECT z, x, y, x * w - m AS xmin, m - (y + 1) * w AS ymin, (x + 1) * w - m AS xmax, m - y * w AS ymax,
    degrees(xmin / 6378137) AS west, degrees(2 * atan(exp(ymin / 6378137))) - 90 AS south,
    degrees(xmax / 6378137) AS east, degrees(2 * atan(exp(ymax / 6378137))) - 90 AS north
FROM tiles
"""


def generalize_for_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write polygons partitioned by zoom, dropping sub-pixel ones and simplifying the rest to pixel size."""
    features = read_table(spark, data_dir, "map_features")
    polygons = features.where(
        (geometry.n_polygons("geom") > 0) & topology.is_valid("geom")
    )
    simplified = tiling.generalize_for_zoom(polygons, DRAWING_ZOOMS)
    saved = parquet.write_table(
        simplified, get_output_folder(spark, "generalize_for_zoom"), ["zoom"]
    )
    return saved.select(
        "id", "zoom", *describe_geometry("n_polygons", "n_vertices", "area")
    )


def cut_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip all map layers to tiles, write them by zoom and tile, and return totals per tile and layer."""
    clipped = tiling.cut_tiles(
        read_table(spark, data_dir, "map_features"), DRAWING_ZOOMS
    )
    saved = parquet.write_tiles(
        clipped, get_output_folder(spark, "cut_map_tiles"), "id", DRAWING_ZOOMS
    )
    return (
        saved.where(col("z").isin(*DRAWING_ZOOMS))
        .groupBy("z", "x", "y", "layer")
        .agg(
            count("*").alias("n_features"),
            F.sum(measures.area("geom")).alias("area"),
            F.sum(measures.length("geom")).alias("length"),
        )
    )


def publish_base_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full tiling pipeline on the raw map layers and return the features in each tile."""
    features = read_table(spark, data_dir, "map_features")
    output_dir = get_output_folder(spark, "publish_base_map")
    size_cols = (
        zero_below(col(name), ZERO_TOLERANCE).alias(name) for name in ("area", "length")
    )
    return publish_tiles(features, PUBLISHED_ZOOMS, output_dir).select(
        "z", "x", "y", "id", "layer", *size_cols, "labelled"
    )


def publish_tiles(
    features: DataFrame, zooms: Sequence[int], output_dir: str
) -> DataFrame:
    """Build, write and return the tile features for ``zooms``, leaving other zoom levels unchanged."""
    tile_features = publishing.build_map_tiles(
        features, zooms, "id", label="name", priority="population"
    )
    return parquet.write_tiles(tile_features, output_dir, "id", zooms).where(
        col("z").isin(*zooms)
    )
