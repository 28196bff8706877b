"""Spatial joins between features and zones, at a cost independent of zone complexity.

A complex zone is subdivided once into a tile pyramid (see ``topology.subdivide_zone``). Each feature is
joined to the one tile matching its location and size, which has a few dozen vertices on the zone's boundary
and five in its interior. Spatial predicates and later shuffles therefore never process a large zone's full
geometry for a small feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline

from arpent.functions import boxes, topology
from arpent.plans import grid

# Tile columns besides ``box`` and ``shape``: the zone's bounding box, and the feature size range the tile matches.
TILE_COLUMNS = ("extent", "above", "up_to")


def tile_zones(zones_df: DataFrame, geom: str, *columns: Column | str) -> DataFrame:
    """Explode zones into one row per tile with the selected columns, dropping zones without a geometry."""
    with_extent_df = zones_df.select(
        *columns, boxes.bounds(geom).alias("extent"), col(geom).alias("_zone")
    )
    return with_extent_df.select("*", inline(topology.subdivide_zone("_zone"))).drop(
        "_zone"
    )


def zone_join(
    features: grid.JoinSide,
    tiles: grid.JoinSide,
    *conditions: Column,
    exact: Column | None = None,
) -> DataFrame:
    """Run ``box_join`` against the output of ``tile_zones``.

    A feature matches each zone at most once, and the tile geometry ``r.shape`` represents that zone.
    """
    overlap = boxes.intersection("l.box", "r.extent")
    starts_in_tile = boxes.contains(
        "r.box",
        boxes.box(overlap["xmin"], overlap["ymin"], overlap["xmin"], overlap["ymin"]),
    )
    in_size_range = (boxes.size(overlap) > col("r.above")) & (
        boxes.size(overlap) <= col("r.up_to")
    )
    return grid.box_join(
        features, tiles, in_size_range, starts_in_tile, *conditions, exact=exact
    )
