"""Tests for ingesting delivered GeoJSON and CSV files. The malformed lines are synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from arpent.errors import ConstraintViolation
from arpent.jobs import complaints
from arpent.jobs.reports import describe_geometry
from arpent.sources import catalog, csv, geojson, inbox, layers
from tests.helpers import (
    assert_same_rows,
    write_inbox_file,
    feature,
    get_final_plan,
    layer,
    table,
    texts,
    values,
)

HEADER = "name,complaint,descript,boro,lat,lon"
POINT = feature("Point", [3, 46.5])


def create_lines_df(spark, *contents):
    return table(spark, "gid int, content string", *enumerate(contents))


def test_parses_all_geometry_types(spark):
    triangle = [[0, 0], [1, 0], [1, 1], [0, 0]]
    cases = {
        feature("Point", [1, 2.5, 3e0]): "POINT Z(1 2.5 3)",
        feature("MultiPoint", [[1, 2], [3, 4]]): "MULTIPOINT ((1 2), (3 4))",
        feature("LineString", [[1, 2], [1, 2]]): "LINESTRING (1 2, 1 2)",
        feature(
            "MultiLineString", [triangle[:2], triangle[1:3]]
        ): "MULTILINESTRING ((0 0, 1 0), (1 0, 1 1))",
        feature(
            "Polygon", [triangle] * 2
        ): "POLYGON ((0 0, 1 0, 1 1, 0 0), (0 0, 1 0, 1 1, 0 0))",
        feature("MultiPolygon", [[triangle]]): "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)))",
        feature("Point", []): "POINT EMPTY",
        feature("MultiPolygon", []): "MULTIPOLYGON EMPTY",
        ' { "geometry" : null , "properties" : {"nature": "\\u00e9\\"", "id": null}, "t\\u0079pe": "Feature" } ': None,
    }
    parsed = geojson.parse_features(create_lines_df(spark, *cases), ["id", "nature"])
    assert set(values(parsed, "reason")) == {None}
    assert texts(parsed) == list(cases.values())
    assert values(parsed, "id", "nature")[-1] == (None, 'é"')


def test_invalid_features_get_specific_reject_reasons(spark):
    malformed = [
        POINT[:-1],
        POINT[:60],
        POINT + " x",
        POINT + "," + POINT,
        POINT + "]}",
        f"[{POINT}]",
        "7",
        "null",
    ]
    cases = dict.fromkeys(
        [*malformed, POINT.replace('"', "'")],
        "not one JSON object of the expected form",
    )
    invalid_coords = [
        [1],
        [1, 2, 3, 4],
        ["1", 2],
        [1, "NaN"],
        [1, None],
        [[1, 2]],
        None,
        [True, 1],
        "[1, 2]",
    ]
    cases |= dict.fromkeys(
        (feature("Point", coords) for coords in invalid_coords),
        "coordinates are not positions",
    )
    cases |= {
        " ": "blank line",
        POINT.replace("Feature", "Thing"): "not a Feature",
        json.dumps({"type": "Feature", "properties": {}}): "no geometry member",
        feature("Point", [1, 2], id=7): "property is not text",
        feature("Point", [1, 2], srid=27572): "unknown crs",
        feature("Curve", [1, 2]): "unknown geometry type",
        POINT.replace("46.5", "1e999"): "coordinates are not positions",
        feature("LineString", [[1, 2]]): "too few positions",
        feature("MultiPolygon", [[]]): "too few positions",
        feature("Polygon", [[[0, 0], [1, 0], [1, 1], [0, 1]]]): "open ring",
    }
    assert (
        dict(
            geojson.parse_features(create_lines_df(spark, *cases), ["id"])
            .select("content", "reason")
            .collect()
        )
        == cases
    )


def test_ingest_creates_table_per_layer_and_rerun_replaces_tables(
    spark, tmp_path, schema
):
    write_inbox_file(
        tmp_path,
        "first/lot 1+2/posts.geojsonl",
        POINT,
        POINT,
        "",
        feature("Point", [0, -90]),
    )
    write_inbox_file(
        tmp_path, "first/d2/Posts.v2%.geojsonl", feature("Point", [5, 6], srid=2154)
    )
    write_inbox_file(tmp_path, "first/d2/notes.txt", "not a layer")
    loaded = layers.ingest_layers(spark, f"{tmp_path}/first", schema)
    df = loaded.stacked().select(
        "source_file", "delivery", *describe_geometry("gtype", "x", "y")
    )
    origin_row = ("posts", "lot 1+2", "MULTIPOINT", 700000.0, 6600000.0)
    assert_same_rows(
        df.collect(),
        [origin_row, origin_row, ("Posts.v2%", "d2", "MULTIPOINT", 5.0, 6.0)],
    )
    assert spark.table(f"{schema}.posts").columns == [
        "delivery",
        "id",
        "nature",
        "geom",
    ]
    assert values(loaded.rejects(), "reason", by="reason") == [
        "blank line",
        "position cannot be converted",
    ]

    write_inbox_file(tmp_path, "second/d3/pipes.geojsonl", POINT)
    reloaded = layers.ingest_layers(spark, f"{tmp_path}/second", schema)
    assert (
        catalog.table_names(spark, schema) == ["pipes"] and reloaded.rejects().isEmpty()
    )


def test_appends_parquet_and_failed_strict_load_leaves_tables_unchanged(
    spark, tmp_path, schema
):
    write_inbox_file(tmp_path, "first/d1/posts.geojsonl", POINT, "")
    layers.ingest_layers(spark, f"{tmp_path}/first", schema)
    pq.write_table(
        layer(spark, "POINT (3 46.5)", srid=4326).toArrow(),
        tmp_path / "first/d1/posts.parquet",
    )
    appended = layers.ingest_layers(
        spark, f"{tmp_path}/first", schema, file_format="parquet", append=True
    )
    with pytest.raises(ConstraintViolation, match="blank line"):
        layers.ingest_layers(spark, f"{tmp_path}/first", schema, skip_failures=False)
    assert_same_rows(
        appended.load_report().collect(),
        [("posts", "d1", 2, 1, *[700000.0, 6600000.0] * 2)],
    )


def test_consolidation_validates_table_schemas_and_preserves_inputs(
    spark, tmp_path, schema
):
    write_inbox_file(tmp_path, "inbox/d1/posts.geojsonl", POINT)
    staged = layers.ingest_layers(spark, f"{tmp_path}/inbox", schema, srid=None)
    catalog.save_table(spark.table(f"{schema}.posts"), f"{schema}.by_hand")
    for _ in range(2):
        consolidated = layers.consolidate_layers(staged, f"{schema}_out.features")
        assert values(consolidated, "source_file", "geom.srid", by="source_file") == [
            ("by_hand", 4326),
            ("posts", 4326),
        ]
    with pytest.raises(ValueError, match="outside the staging schema"):
        layers.consolidate_layers(staged, f"{schema}.features")
    catalog.save_table(spark.range(1), f"{schema}.other")
    with pytest.raises(ConstraintViolation):
        staged.stacked()


def test_consolidates_files_into_one_repaired_layer(spark, tmp_path, schema):
    bow_tie = feature(
        "Polygon", [[[0, 0], [10, 10], [10, 0], [0, 10], [0, 0]]], srid=2154, id="a"
    )
    zero_area = feature(
        "Polygon", [[[0, 0], [5, 0], [9, 0], [0, 0]]], srid=2154, id="b"
    )
    write_inbox_file(
        tmp_path,
        "inbox/d1/lots.geojsonl",
        bow_tie,
        zero_area,
        feature(None, None, id="c"),
        "{",
    )
    write_inbox_file(
        tmp_path,
        "inbox/d1/pipes.geojsonl",
        feature("LineString", [[1, 1], [1, 1]], id="d"),
    )
    for _ in range(2):
        result = layers.load_consolidate_repair(
            spark, f"{tmp_path}/inbox", schema, f"{schema}_out"
        )
    expected = [
        ("a", True, "MULTIPOLYGON", 50),
        ("b", True, "MULTILINESTRING", 0),
        ("d", False, "MULTILINESTRING", 0),
    ]
    assert (
        values(
            result.layer,
            "id",
            "was_invalid",
            *describe_geometry("gtype", "area"),
            by="id",
        )
        == expected
    )
    assert values(
        result.audits.where("label = 'non valide'"), "stage", "n", by="n"
    ) == [("after", 1), ("before", 3)]
    assert catalog.table_names(spark, f"{schema}_out") == [
        "audits",
        "consolidated",
        "reasons",
        "repaired",
    ]


def test_empty_inbox_returns_empty_results(spark, tmp_path, schema):
    (tmp_path / "inbox").mkdir()
    assert (
        layers.ingest_layers(spark, f"{tmp_path}/inbox", schema).load_report().isEmpty()
    )
    assert complaints.load_complaints(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/out"
    ).isEmpty()


def test_csv_fields_are_unquoted_and_validated(spark):
    valid = {
        ' a\\ ,"b, ""c""","",,1.5,"-2"': (" a\\ ", 'b, "c"', "", None, 1.5, -2),
        ",,,,,": (None,) * 6,
        f"{'é' * 100},,,,,": ("é" * 100, *[None] * 5),
    }
    invalid = {
        "": "expected 6 fields",
        "a,b,c,d,1,2,": "expected 6 fields",
        'a"b,b,c,d,1,2': "stray quote",
        'a,b,c,d,1,"2': "stray quote",
        f'a,b,"{"x" * 50_000}",d,1,2': "descript is not a varchar(100)",
        'a,b,c,d,"",2': "lat is not a double",
        "a,b,c,d,1,NaN": "lon is not a double",
    }
    parsed = csv.parse_records(
        create_lines_df(spark, *valid, *invalid), complaints.COMPLAINT
    )
    assert values(parsed, *complaints.COMPLAINT.names)[: len(valid)] == list(
        valid.values()
    )
    assert values(parsed, "reason") == [None] * len(valid) + list(invalid.values())


def test_one_invalid_line_rejects_entire_file(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    record = "bar,noise,,north,46.5,3"
    write_inbox_file(tmp_path, "inbox/d1/a.csv", *[record] * 31, "bar,noise,,north,,3")
    write_inbox_file(tmp_path, "inbox/d2/a.csv", HEADER, *[record] * 30, "")
    write_inbox_file(tmp_path, "inbox/d2/b.csv", HEADER, record, HEADER)
    write_inbox_file(tmp_path, "inbox/d2/c.csv", HEADER)
    points = complaints.load_complaints(spark, f"{tmp_path}/inbox", f"{tmp_path}/out")
    expected = [("d1", 3.0, 46.5, 4326)] * 30 + [("d1", None, None, None)]
    assert_same_rows(
        points.select("delivery", *describe_geometry("x", "y", "srid")).collect(),
        expected,
    )
    rejected = spark.read.parquet(f"{tmp_path}/out/refused")
    assert values(rejected, "reason", by="file_name") == [
        "expected 6 fields",
        "lat is not a double",
    ]


@pytest.mark.parametrize("most_files, is_shuffled", [(2, False), (1, True)])
def test_drop_headers_shuffles_only_when_file_count_exceeds_broadcast_limit(
    spark, tmp_path, configure, monkeypatch, many_partitions, most_files, is_shuffled
):
    configure({"spark.sql.files.maxPartitionBytes": "16"})
    monkeypatch.setattr(inbox, "MAX_BROADCAST_HEADERS", most_files)
    write_inbox_file(
        tmp_path, "monday/a.csv", "header", "first", "header", "second", "third"
    )
    write_inbox_file(tmp_path, "monday/b.csv", "header")
    data_lines = inbox.drop_headers(
        inbox.read_lines(spark, str(tmp_path), "csv")
    ).select("content")
    assert sorted(line.content for line in data_lines.collect()) == [
        "first",
        "header",
        "second",
        "third",
    ]
    assert ("hashpartitioning" in get_final_plan(data_lines)) == is_shuffled


def test_selected_columns_are_mapped_by_position(spark, tmp_path):
    write_inbox_file(tmp_path, "d1/a.csv", "7;x")
    table_schema = StructType.fromDDL("name string, unused double, n int")
    result = csv.load_csv(
        spark, str(tmp_path), table_schema, ["n", "name"], header=False, separator=";"
    )
    assert result.records.collect() == [("d1", "a.csv", "x", None, 7)]


@pytest.mark.parametrize("name", ["d1/_b.csv", "d1/.b.csv", "_late/a.csv"])
def test_file_hidden_from_spark_raises_unless_name_is_escaped(spark, tmp_path, name):
    write_inbox_file(tmp_path, f"plain/{name}", "line")
    with pytest.raises(ConstraintViolation, match="cannot read"):
        inbox.read_lines(spark, f"{tmp_path}/plain", "csv")
    with pytest.raises(ConstraintViolation, match="cannot read"):
        inbox.stream_lines(spark, f"{tmp_path}/plain", "csv", 1)
    for original_path in (name, "%5F/%.csv"):
        write_inbox_file(
            tmp_path,
            "/".join(["escaped", *map(inbox.stored_name, original_path.split("/"))]),
            "line",
        )
    rows = inbox.read_lines(spark, f"{tmp_path}/escaped", "csv").collect()
    assert {f"{row.delivery}/{row.file_name}" for row in rows} == {name, "%5F/%.csv"}


@pytest.mark.parametrize(
    "dialect", [{"separator": ";", "header": True}, {"separator": ",", "header": False}]
)
def test_csv_export_round_trips_when_records_span_input_splits(
    spark, tmp_path, configure, dialect
):
    notes = lit(['a\n\n"b";,\\\r\n' * 40, "", None, ' "\r', "\n"])[
        col("gid").cast("int") - 1
    ]
    shapes = layer(
        spark,
        "LINESTRING Z(0.1 0.2 3, 4 5 6)",
        "MULTILINESTRING EMPTY",
        None,
        "POINT (1 2)",
        "POINT EMPTY",
    )
    roads = shapes.withColumns(
        {"note": notes, "unlisted": lit(None).cast("int")}
    ).coalesce(1)
    columns = ["geom", "gid", "note"]
    csv.export_csv(roads, f"{tmp_path}/files", columns, **dialect)
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    loaded = csv.load_table(
        spark,
        f"{tmp_path}/files",
        roads.schema,
        f"{tmp_path}/table",
        columns,
        **dialect,
    )
    assert sorted(loaded.collect()) == roads.collect()


@pytest.mark.parametrize("bad", ['2,"open', "2,0102", "2,zz", "two,", "2"])
def test_malformed_record_leaves_table_unchanged(spark, tmp_path, bad):
    original = layer(spark, "POINT (1 2)")
    target = f"{tmp_path}/table"
    original.write.parquet(target)
    write_inbox_file(tmp_path, "files/a.csv", "1,\r", bad, "3,")
    with pytest.raises(ConstraintViolation, match="'line': 2"):
        csv.load_table(
            spark, f"{tmp_path}/files", original.schema, target, header=False
        )
    assert spark.read.parquet(target).collect() == original.collect()
