"""Check that jobs write their derived layers, including geometries, even with no output directory configured."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from arpent import folders
from arpent.jobs.registry import get_table_jobs
from arpent.jobs.reports import describe_geometry

AREAS = {"POLYGON", "MULTIPOLYGON"}
LINES = {"LINESTRING"}

# For each job: the allowed output geometry types and the metric used to reconcile the layer with the job's report.
LAYERS = {
    "build_arcs": (LINES, "length"),
    "dissolve_lines": (LINES, "length"),
    "dissolve_polygons": ({"POLYGON"}, "area"),
    "flatten_2d": ({"POINT"}, "x"),
    "ground_buffers": (AREAS, "area"),
    "keep_largest_member": ({"POINT", "LINESTRING", "POLYGON"}, "area"),
    "node_lines": (LINES, None),
    "oriented_footprints": ({"POLYGON", "LINESTRING"}, "area"),
    "polygons_from_collections": (AREAS, "area"),
    "repair_and_explode": ({"POLYGON"}, "area"),
    "salvage_lines": (LINES, "length"),
    "shrink_layer": (AREAS, None),
    "sieve_layer": ({"MULTIPOLYGON"}, "area"),
    "smooth_polygons": (AREAS, "area"),
    "smooth_polygons_boldly": (AREAS, "area"),
    "split_lines_at_points": (LINES, "length"),
    "tile_layer": ({"POLYGON"}, None),
}


@pytest.mark.parametrize("name", LAYERS)
def test_output_layer_is_written_and_matches_report(spark, territory, name):
    shared_dir, (allowed_types, metric) = (
        Path(urlparse(folders.get_shared_folder(spark)).path),
        LAYERS[name],
    )
    existing_dirs = set(shared_dir.glob(f"{name}-*"))
    report = territory.run(get_table_jobs()[name])
    (output_dir,) = set(shared_dir.glob(f"{name}-*")) - existing_dirs
    geoms = (
        spark.read.parquet(str(output_dir))
        .select(*describe_geometry("gtype", metric or "n_vertices"))
        .collect()
    )
    assert set() < {geom.gtype for geom in geoms} - {None} <= allowed_types
    if metric:
        assert sum(geom[metric] or 0 for geom in geoms) == pytest.approx(
            sum(row[metric] or 0 for row in report)
        )
    else:
        assert len(geoms) == len(report) and all(geom.n_vertices for geom in geoms)
