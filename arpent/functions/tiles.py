"""Web Mercator tiles, zoom levels and label grids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, log2, rint, when

from arpent.functions import boxes
from arpent.functions.columns import ColumnOrName, column

# Standard web map constants: half the world width and the equator length in map units, the tile size
# in pixels, the scale denominator at zoom 0 and the largest denominator that maps to a zoom level.
HALF_WORLD = 20037508.34
EQUATOR_LENGTH = 40075016.6855785
TILE_PIXELS = 256
ZOOM_0_SCALE = 559082264.028
MAX_SCALE = 600000000


def tile_width(zoom: ColumnOrName) -> Column:
    """Return the tile width in map units."""
    return 2 * HALF_WORLD / F.pow(2.0, column(zoom))


def tile_column(x: Column, zoom: ColumnOrName) -> Column:
    """Return the tile column index for an x coordinate, counted from the west."""
    return floor((x + HALF_WORLD) / tile_width(zoom)).cast("int")


def tile_row(y: Column, zoom: ColumnOrName) -> Column:
    """Return the tile row index for a y coordinate, counted from the north."""
    return floor((HALF_WORLD - y) / tile_width(zoom)).cast("int")


def tile_box(zoom: ColumnOrName, x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return a tile's bounding box. Adjacent tiles share edges exactly; indices are not range-checked."""
    x = column(x)
    y = column(y)
    width = tile_width(zoom)
    xmin = x * width - HALF_WORLD
    xmax = (x + 1) * width - HALF_WORLD
    return boxes.box(xmin, HALF_WORLD - (y + 1) * width, xmax, HALF_WORLD - y * width)


def resolution(zoom: ColumnOrName) -> Column:
    """Return the resolution in map units per pixel."""
    return EQUATOR_LENGTH / (TILE_PIXELS * F.pow(2.0, column(zoom)))


def scale_to_zoom(denominator: ColumnOrName) -> Column:
    """Return the zoom level nearest to a map scale, or null if the scale is out of range."""
    denominator = column(denominator)
    zoom = F.round(log2(ZOOM_0_SCALE / denominator)).cast("int")
    return when((denominator > 0) & (denominator <= MAX_SCALE), zoom)


def cell_centre(coordinate: Column, cell_size: Column | float) -> Column:
    """Snap a coordinate to the centre of its label grid cell; boundary values go to the even-indexed cell.

    Returns null if ``cell_size`` is 0 or less, which groups all coordinates into a single cell.
    """
    cell_size = lit(cell_size).cast("double")
    return when(
        cell_size > 0,
        rint((coordinate - cell_size / 2) / cell_size) * cell_size + cell_size / 2,
    )
