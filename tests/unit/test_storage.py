"""Tests for sinks, file layouts, catalog tables, JDBC sources and the CLI."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit, when

from arpent import cli, folders
from arpent.functions import geometry, topology
from arpent.functions.boxes import Extent
from arpent.jobs.locating import create_programme_roads_view
from arpent.jobs.outputs import OUTPUT_DIR_CONF_KEY
from arpent.operators.reshaping import filter_bbox
from arpent.sources import catalog, csv, parquet
from arpent.sources.relations import RemoteQuery
from tests.helpers import (
    assert_same_rows,
    write_inbox_file,
    feature,
    get_final_plan,
    layer,
    rectangle_wkt,
    table,
    values,
)

EDGE_CASE_STRINGS = [
    "",
    " a ",
    "A",
    "a",
    "a/b",
    'l\'été; "x"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
]
EDGE_CASE_STRINGS += ["#", "007", "x" * 5000]


def read_column_min_max(directory, column_path):
    """Return a column's (min, max) footer statistics for the first row group of each Parquet file."""
    row_groups = (
        pq.read_metadata(file).row_group(0)
        for file in sorted(directory.glob("*.parquet"))
    )
    columns = (
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    )
    return [
        (column.statistics.min, column.statistics.max)
        for column in columns
        if column.path_in_schema == column_path
    ]


def test_csv_export_round_trips_and_overwrites(spark, tmp_path):
    df = table(
        spark,
        "text string, gid int",
        *((text, i) for i, text in enumerate([*EDGE_CASE_STRINGS, None])),
        (None, None),
    )
    csv.export_csv(df.limit(1), str(tmp_path))
    assert_same_rows(csv.export_csv(df, str(tmp_path)).collect(), df.collect())
    assert (
        next(tmp_path.glob("*.csv"))
        .read_text(encoding="utf-8")
        .startswith("text;gid\n")
    )


def test_split_by_value_writes_one_dataset_per_value(spark, tmp_path):
    df = table(spark, "gid int, cabinet string", *enumerate([*EDGE_CASE_STRINGS, None]))
    parquet.split_by_value(
        table(spark, "gid int, cabinet string", (0, "gone")), "cabinet", str(tmp_path)
    )
    assert (
        values(parquet.split_by_value(df, "cabinet", str(tmp_path)), "cabinet")
        == EDGE_CASE_STRINGS
    )
    assert len(
        {directory.name.lower() for directory in tmp_path.glob("dataset=*")}
    ) == len(EDGE_CASE_STRINGS)
    assert parquet.read_split(spark, str(tmp_path), "").collect() == [(0, "")]


def test_write_table_refuses_to_overwrite_input_or_non_table_path(spark, tmp_path):
    stored_df = parquet.write_table(spark.range(5), f"{tmp_path}/a b")
    with pytest.raises(ValueError, match="read from"):
        parquet.write_table(stored_df.where("id > 1"), f"{tmp_path}/a b")
    with pytest.raises(ValueError, match="not a table"):
        parquet.write_table(spark.range(1), str(tmp_path))
    assert stored_df.count() == 5


@pytest.mark.parametrize(
    "content", [b"", bytes(range(251)) * 3000], ids=["empty", "several_calls"]
)
def test_write_file_writes_all_bytes(spark, tmp_path, content):
    folders.write_file(spark, f"{tmp_path}/file", content)
    assert (tmp_path / "file").read_bytes() == content


def test_write_sorted_spreads_skewed_keys_and_clusters_rare_keys(spark, tmp_path):
    df = spark.range(6000).withColumn(
        "code", when(col("id") % 2 == 0, 0).otherwise(col("id") % 100)
    )
    parquet.write_sorted(df, str(tmp_path), ["code", "id"], n_files=8)
    ranges = read_column_min_max(tmp_path, "code")
    assert sum(low <= 0 <= high for low, high in ranges) >= 4
    assert sum(low <= 61 <= high for low, high in ranges) <= 2


def test_bbox_filter_is_pushed_down_to_parquet(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    position = geometry.point(
        col("id") * 37 % 64, floor(col("id") / 64) * 29 % 64, 2154
    )
    points_df = spark.range(4096).withColumn("geom", position)
    stored_df = parquet.write_spatially_clustered(
        points_df, str(tmp_path), "id", 16, serial="fid"
    )
    filtered_df = filter_bbox(stored_df, Extent(0, 0, 7, 7), stored=True)
    assert filtered_df.count() == 64 and values(stored_df, "fid", by="fid") == list(
        range(1, 4097)
    )
    assert "LessThanOrEqual(bbox.xmin,7.0)" in get_final_plan(filtered_df)
    file_stats = zip(
        read_column_min_max(tmp_path, "bbox.xmin"),
        read_column_min_max(tmp_path, "bbox.ymin"),
    )
    assert 1 <= sum(x[0] <= 7 and y[0] <= 7 for x, y in file_stats) <= 3


def test_append_rows_validates_columns_and_matches_by_name(spark, schema):
    table_name = f"{schema}.target"
    catalog.save_table(
        table(spark, "gid int, a string, b string", (1, "a1", "b1")), table_name
    )
    df = table(spark, "b string, a string, gid int, c string", ("b2", "a2", 2, "c2"))
    with pytest.raises(ValueError, match="no column c"):
        catalog.append_rows(df, table_name, ["gid", "c"])
    assert values(catalog.append_rows(df, table_name, ["b", "gid"]), "a", "b") == [
        ("a1", "b1"),
        (None, "b2"),
    ]


def test_save_table_overwrites_data_and_comments(spark, schema):
    table_name = f"{schema}.described"
    catalog.save_table(spark.range(9), table_name, "old", {"id": "old"})
    catalog.save_table(
        table(spark, "code string", "", None),
        table_name,
        "l'accès \\ ${x}",
        {"code": 'the "code"'},
    )
    assert catalog.describe_table(spark, table_name).collect() == [
        ("code", 1, 'the "code"', "l'accès \\ ${x}", 2, 1)
    ]


def test_view_joins_queries_from_two_jdbc_databases(spark, schema, tmp_path):
    """Use embedded in-memory Derby databases, so no server is required."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )

    def create_jdbc_source(table_name, df, columns="*", **partition_options):
        url = f"jdbc:derby:memory:{schema}_{table_name};create=true"
        varchar_types = ", ".join(
            f"{column.upper()} VARCHAR(20)"
            for column, dtype in df.dtypes
            if dtype == "string"
        )
        jdbc_df = df.withColumn("geom", topology.to_wkb("geom")).toDF(
            *map(str.upper, df.columns)
        )
        jdbc_df.coalesce(1).write.option("createTableColumnTypes", varchar_types).jdbc(
            url, table_name
        )
        return RemoteQuery(
            url, f"SELECT {columns} FROM {table_name}", df.schema, **partition_options
        )

    roads_df = layer(
        spark,
        "LINESTRING (1 1, 2 2)",
        "LINESTRING (1 1, 12 2)",
        "LINESTRING (11 1, 12 2)",
        None,
    )
    roads_df = roads_df.withColumns(
        {name: lit(name) for name in ("id", "type", "emprise")}
    )
    communes_df = layer(
        spark, rectangle_wkt(0, 0, 10), rectangle_wkt(10, 0, 10), key="commune"
    )
    communes_df = communes_df.withColumn(
        "opp", when(col("commune") == 1, "").otherwise("none")
    )
    sources = (
        create_jdbc_source("roads", roads_df, split_by="gid", n_splits=3),
        create_jdbc_source(
            "communes", communes_df, "commune, geom, NULLIF(opp, 'none') AS opp"
        ),
    )
    assert sources[0].read(spark).rdd.getNumPartitions() == 3
    create_programme_roads_view(spark, *sources, schema)
    view_df = spark.sql(f"SELECT gid, commune, geom.srid FROM {schema}")
    assert view_df.collect() == [(1, 1, 2154)]
    assert "IsNotNull(OPP)" in get_final_plan(
        sources[1].read(spark).where("opp IS NOT NULL")
    )


def test_cli_jobs_run_and_ingest_commands(
    spark, territory, tmp_path, configure, capsys
):
    configure({OUTPUT_DIR_CONF_KEY: ""})
    cli.main(["jobs"])
    assert "repair_layer" in capsys.readouterr().out
    cli.main(
        ["run", "flatten_2d", "--data", territory.folder, "--output", str(tmp_path)]
    )
    layer_df, report_df = (
        spark.read.parquet(f"{tmp_path}/{prefix}flatten_2d")
        for prefix in ("", "reports/")
    )
    assert "geom" in layer_df.columns and layer_df.count() == report_df.count() > 0
    write_inbox_file(tmp_path, "inbox/d1/posts.geojsonl", feature("Point", [3, 46.5]))
    cli.main(
        [
            "ingest",
            "--inbox",
            f"{tmp_path}/inbox",
            "--output",
            f"{tmp_path}/all loaded",
            "--srid",
            "4326",
        ]
    )
    assert list(tmp_path.glob("all loaded/layers/**/*.parquet"))
    assert "46.5" in capsys.readouterr().out
