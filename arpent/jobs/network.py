"""Jobs for the underground network of trenches, ducts and cables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, element_at, lit

from arpent.functions import geometry, measures, numbers, projection
from arpent.jobs import sql
from arpent.jobs.outputs import get_output_folder, save
from arpent.jobs.reports import ZERO_TOLERANCE, describe_geometry
from arpent.jobs.tables import read_layer, read_table
from arpent.operators import (
    corridors,
    derived,
    dissolve,
    graphs,
    networks,
    noding,
    splitting,
)
from arpent.operators.reshaping import explode_members
from arpent.plans.lookups import lookup_join
from arpent.plans.ordering import number_sorted_rows
from arpent.plans.stages import materialize
from arpent.sources.parquet import replace_table, write_table

CORRIDOR_METRES = 5.0
MIN_PIECE_LENGTH = 0.000001


def network_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the start node, end node, length and vertex count to each network line and save the result."""
    edges = save(
        derived.network_nodes(read_table(spark, data_dir, "network_lines")),
        "network_nodes",
    )
    start_cols, end_cols = (
        describe_geometry("x", "y", of=f"{node}_point", prefix=f"{node}_")
        for node in ("start", "end")
    )
    return edges.select("gid", *start_cols, *end_cols, "length", "n_vertices")


NETWORK_NODES_SQL = f"""
SELECT gid, path[1].x AS start_x, path[1].y AS start_y, path[-1].x AS end_x, path[-1].y AS end_y,
    {sql.LENGTH} AS length, {sql.N_VERTICES} AS n_vertices
FROM (SELECT *, if(len(geom.members) = 1, geom.members[1].rings[1], NULL) AS path FROM network_lines)
"""


def merge_cables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each cable's sections at shared endpoints and report cables that are not a single Lambert-93 line.

    Writes ``lines`` (one row per merged line), ``cables`` (per-cable totals) and ``offenders`` (failing cables).
    """
    sections = read_layer(spark, data_dir, "network_lines", "cable")
    output_dir = get_output_folder(spark, "merge_cables")
    lines = write_table(
        networks.merge_lines(sections, ["cab_id"]), f"{output_dir}/lines"
    )
    input_rows = sections.select("cab_id", lit(True).alias("is_input"))
    combined = lines.select("cab_id", *describe_geometry("length", "srid")).unionByName(
        input_rows, allowMissingColumns=True
    )
    totals = combined.groupBy("cab_id").agg(
        count("is_input").alias("n_rows"),
        count("length").alias("n_lines"),
        coalesce(F.sum("length"), lit(0.0)).alias("length"),
        coalesce(F.max("length"), lit(0.0)).alias("longest"),
        (count("length") == 1).alias("is_single"),
        (count_if(col("srid") != projection.LAMBERT_93) > 0).alias("wrong_srid"),
    )
    cables = write_table(totals, f"{output_dir}/cables")
    replace_table(
        cables.where(~col("is_single") | col("wrong_srid")), f"{output_dir}/offenders"
    )
    return cables.drop("wrong_srid")


def unmergeable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cable features that remain multipart after a line merge."""
    unmergeable = networks.find_unmergeable_lines(
        read_layer(spark, data_dir, "network_lines", "cable")
    )
    return unmergeable.select(
        "gid", "cab_id", *describe_geometry("n_members"), "n_lines"
    )


def dissolve_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve network lines by phase and date range, removing overlaps and merging contiguous lines."""
    group_keys = ["phase", "start_date", "end_date"]
    dissolved = save(
        dissolve.dissolve_lines(
            read_table(spark, data_dir, "network_lines"), group_keys
        ),
        "dissolve_lines",
    )
    year_cols = (
        numbers.parse_year(f"{bound}_date").alias(f"{bound}_year")
        for bound in ("start", "end")
    )
    agg_exprs = count("*").alias("n_lines"), F.sum(measures.length("geom")).alias(
        "length"
    )
    return dissolved.groupBy(*group_keys).agg(*year_cols, *agg_exprs)


def split_lines_at_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trenches into sections at the chambers that lie on them."""
    trenches = read_layer(spark, data_dir, "network_lines", "trench")
    sections = splitting.split_lines_at_points(
        trenches, read_table(spark, data_dir, "chambers"), "gid"
    )
    return save(sections, "split_lines_at_points").select(
        "gid", "piece_no", "phase", *_endpoint_columns(), *describe_geometry("length")
    )


def node_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node each network layer into distinct straight segments, splitting wherever lines cross or touch."""
    segments = noding.node_lines(
        read_table(spark, data_dir, "network_lines"), ["layer"], row_id="gid"
    )
    stored = save(
        segments.where(measures.length("geom") >= MIN_PIECE_LENGTH), "node_lines"
    )
    return stored.select("layer", *_endpoint_columns(), "n_rows", "first_gid")


def build_trench_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edge and node tables from trenches and chambers, and return the edges with their endpoint attributes."""
    trenches = read_layer(spark, data_dir, "network_lines", "trench")
    chambers = read_table(spark, data_dir, "chambers")
    edges, nodes, _ = store_graph(
        trenches, chambers, get_output_folder(spark, "build_trench_graph")
    )
    for end in "ab":
        node_attrs = nodes.select("node_id", "degree", "point").toDF(
            f"node_{end}", f"degree_{end}", f"chamber_{end}"
        )
        edges = lookup_join(edges, node_attrs, [f"node_{end}"])
    endpoint_cols = (
        f"{attr}_{end}" for attr in ("node", "degree", "chamber") for end in "ab"
    )
    return edges.select("gid", *describe_geometry("length"), *endpoint_cols)


def store_graph(
    lines: DataFrame, points: DataFrame, output_dir: str
) -> graphs.LineGraph:
    """Build a graph from two layers keyed by ``gid`` and write its ``edges``, ``nodes`` and ``duplicates`` tables."""
    graph = graphs.build_graph(lines, points, "gid", "gid")
    return graphs.LineGraph(
        *(
            write_table(df, f"{output_dir}/{name}")
            for name, df in graph._asdict().items()
        )
    )


def roads_in_new_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road's length within 5 m of any trench, of an in-service trench, and of other trenches only."""
    trenches = read_layer(spark, data_dir, "network_lines", "trench")
    roads = read_table(spark, data_dir, "roads")
    in_service = col("phase") == "en service"
    output_dir = get_output_folder(spark, "roads_in_new_corridors")
    road_lengths = store_new_corridors(
        trenches, roads, CORRIDOR_METRES, in_service, output_dir
    )
    return road_lengths.select(
        "gid", "emprise", "corridor_length", "served_length", "new_length"
    )


def store_new_corridors(
    network: DataFrame,
    roads: DataFrame,
    distance: float,
    is_served: Column,
    output_dir: str,
) -> DataFrame:
    """Write the new ``corridor`` (with sequential key ``fid``) and its ``road_pieces``; return roads with lengths."""
    corridor_polygons, clipped_roads = corridors.find_new_corridors(
        network, roads, "gid", distance, is_served
    )
    replace_table(
        number_sorted_rows(corridor_polygons, "fid"), f"{output_dir}/corridor"
    )
    clipped_roads = materialize(clipped_roads)
    road_pieces = explode_members(clipped_roads.select(*roads.columns)).where(
        measures.length("geom") >= ZERO_TOLERANCE
    )
    replace_table(road_pieces, f"{output_dir}/road_pieces")
    return clipped_roads


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the trench network, linking trenches that share an endpoint."""
    components = networks.network_components(
        read_layer(spark, data_dir, "network_lines", "trench"), "gid"
    )
    return components.withColumnRenamed("n_lines", "n_trenches")


NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE trenches AS (FROM network_lines WHERE layer = 'trench' AND {sql.IS_PRESENT}),
nodes AS (
    SELECT gid, v.x AS x, v.y AS y
    FROM (SELECT gid, unnest([member.rings[1][1], member.rings[1][-1]]) AS v FROM {sql.members("trenches")})),
links AS (SELECT a.gid AS a, b.gid AS b FROM nodes AS a JOIN nodes AS b USING (x, y)),
reach(gid, other) AS (SELECT gid, gid FROM trenches UNION SELECT gid, b FROM reach JOIN links ON other = a)
SELECT reach.gid, min(other) AS component_id, count(*) AS n_trenches, sum({sql.LENGTH}) AS total_length
FROM reach JOIN trenches ON other = trenches.gid GROUP BY reach.gid
"""


def _endpoint_columns() -> list[Column]:
    """Return a line's first vertex as ``x0`` and ``y0``, and its last as ``x1`` and ``y1``."""
    vertices = geometry.vertices("geom")
    return [
        element_at(vertices, index)[axis].alias(f"{axis}{end}")
        for end, index in enumerate((1, -1))
        for axis in "xy"
    ]
