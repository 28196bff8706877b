"""Tests for streaming restarts, batch replays, late-arriving files and mid-batch failures."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from arpent import folders
from arpent.jobs import complaints, opportunities
from arpent.sources import parquet
from arpent.streaming import batches, deliveries
from tests.helpers import (
    assert_same_rows,
    write_inbox_file,
    feature,
    layer,
    rectangle_wkt,
    table,
    values,
)

HEADER = "name,complaint,descript,boro,lat,lon"


def log(spark, log_dir, *changes):
    changes_df = table(
        spark, "seq bigint, id_opp string, op string, url string", *changes
    )
    changes_df.coalesce(1).write.mode("append").parquet(log_dir)


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Return a runner that fails a stream after it writes to a matching path, before the batch is checkpointed."""

    def run(
        run_stream, path_substring, module=parquet, writer_name="replace_partitions"
    ):
        original_write = getattr(module, writer_name)

        def write_then_fail(first_arg, path, *args):
            original_write(first_arg, path, *args)
            if path_substring in path:
                raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(module, writer_name, write_then_fail)
            run_stream()

    return run


def test_late_changes_do_not_override_newer_updates_or_deletes(spark, tmp_path):
    log_dir = f"{tmp_path}/log"
    output_dir = f"{tmp_path}/out"
    log(
        spark,
        log_dir,
        (5, "a", "delete", None),
        (6, "b", "update", "b6"),
        (7, "c", "delete", None),
    )
    opportunities.update_opportunities(spark, log_dir, output_dir)
    late_changes = (1, "a", "insert", "a1"), (2, "b", "delete", None)
    log(
        spark,
        log_dir,
        *late_changes,
        (6, "b", "update", "b6"),
        (8, "c", "insert", None),
    )
    current_df = opportunities.update_opportunities(spark, log_dir, output_dir)
    assert sorted(current_df.collect()) == [
        ("a", 5, False, None),
        ("b", 6, True, "b6"),
        ("c", 8, True, None),
    ]
    spark.range(1).write.parquet(f"{tmp_path}/other/opportunities")
    with pytest.raises(ValueError, match="already exists"):
        opportunities.update_opportunities(spark, log_dir, f"{tmp_path}/other")


def test_child_rows_keep_latest_link_without_rewriting_files(
    spark, tmp_path, stop_after_writing
):
    parent_ids = ["a", "a", "b", "c", None, *(f"quiet{i}" for i in range(20))]
    chambers_df = table(
        spark, "gid int, id_coord string", *enumerate(parent_ids)
    ).withColumn("url", lit("own"))

    def run_stream():
        return opportunities.update_links(
            f"{tmp_path}/log", chambers_df, str(tmp_path), files_per_batch=1
        )

    log(
        spark,
        f"{tmp_path}/log",
        (2, "a", "update", "a2"),
        (3, "a", "delete", None),
        (4, "b", "update", "b4"),
    )
    run_stream()
    initial_files = set(tmp_path.glob("chambers/*/*.parquet"))
    log(spark, f"{tmp_path}/log", (1, "a", "insert", "a1"), (5, "b", "update", None))
    log(spark, f"{tmp_path}/log", (6, "c", "delete", None))
    stop_after_writing(run_stream, "chambers/_commits", folders, "touch")
    assert (
        values(run_stream(), "url", "source_seq")
        == [("a2", 2), ("a2", 2), (None, 5)] + [("own", None)] * 22
    )
    assert initial_files and all(file.exists() for file in initial_files)


def create_totals_table(spark, path):
    schema = counts(spark, 0).schema
    return batches.MergedTable(
        spark, str(path), schema, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )


def counts(spark, n_keys):
    return spark.range(n_keys).withColumn("n", lit(1).cast("bigint"))


def test_batch_write_size_is_independent_of_table_size(spark, tmp_path):
    bytes_written = []
    for n_keys in (1000, 300_000):
        totals_table = create_totals_table(spark, tmp_path / str(n_keys))
        totals_table.merge(0, counts(spark, n_keys))
        initial_files = set(tmp_path.rglob("*.parquet"))
        totals_table.merge(1, counts(spark, 500))
        bytes_written.append(
            sum(
                file.stat().st_size
                for file in set(tmp_path.rglob("*.parquet")) - initial_files
            )
        )
        assert totals_table.read().agg(F.sum("n")).first()[0] == n_keys + 500
    assert bytes_written[0] == bytes_written[1]


def test_totals_are_unaffected_by_compaction_replays_and_uncommitted_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    create_totals_table(spark, tmp_path).merge(0, counts(spark, 1))
    totals_table = create_totals_table(spark, tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(folders, "touch", lambda *args: None)
        create_totals_table(spark, tmp_path).merge(1, counts(spark, 9))
    assert totals_table.read().collect() == [(0, 1)]
    for batch_id in (1, 2, 3, 3, 4, 5):
        totals_table.merge(batch_id, counts(spark, 1))
        assert totals_table.read().collect() == [(0, batch_id + 1)]
    # Part 0-0 is retained because another run wrote it; 4-4 is the most recently superseded part.
    assert [path.split("batches-")[-1][:3] for path in totals_table.superseded()] == [
        "0-0",
        "4-4",
    ]


def test_deliveries_are_appended_exactly_once_regardless_of_file_age(
    spark, tmp_path, schema, stop_after_writing
):
    def run_stream():
        query, layers = deliveries.append_deliveries(
            spark, f"{tmp_path}/inbox", schema, f"{tmp_path}/progress"
        )
        query.awaitTermination()
        return (
            layers.load_report()
            .select("layer", "delivery", "n_loaded", "n_rejected", "xmax")
            .collect()
        )

    point = feature("Point", [5, 6], srid=2154)
    write_inbox_file(tmp_path, "inbox/d2/posts.geojsonl", point, point, "")
    assert run_stream() == [("posts", "d2", 2, 1, 5)]
    write_inbox_file(tmp_path, "inbox/d1/posts.geojsonl", point)
    write_inbox_file(tmp_path, "inbox/d1/pipes.geojsonl", feature(None, None))
    write_inbox_file(tmp_path, "inbox/d1/lots.geojsonl", "")
    os.utime(tmp_path / "inbox/d1/posts.geojsonl", (10**9, 10**9))
    stop_after_writing(run_stream, "delivered")
    expected_late_rows = [
        ("posts", "d1", 1, 0, 5.0),
        ("pipes", "d1", 1, 0, None),
        ("lots", "d1", 0, 1, None),
    ]
    assert_same_rows(run_stream(), [("posts", "d2", 2, 1, 5.0), *expected_late_rows])


def test_replayed_batch_is_not_double_counted(spark, tmp_path, stop_after_writing):
    communes_df = layer(
        spark,
        rectangle_wkt(699000, 6599000, 2000),
        rectangle_wkt(699000, 6599000, 90000),
        None,
        key="commune",
    )

    def run_stream():
        return complaints.count_complaints(
            f"{tmp_path}/inbox", communes_df, f"{tmp_path}/out"
        ).collect()

    # Synthetic records, including malformed rows and out-of-bounds coordinates.
    write_inbox_file(
        tmp_path,
        "inbox/d1/a.csv",
        HEADER,
        *[",noise,,,46.5,3"] * 2,
        ",,,,46.6,3.1",
        "broken",
        HEADER,
    )
    run_stream()
    write_inbox_file(
        tmp_path,
        "inbox/d2/a.csv",
        HEADER,
        ",noise,,,46.5,3",
        ",noise,,,46.5,363",
        ",noise,,,-90,3",
        ",noise,,,,",
    )
    stop_after_writing(run_stream, "counts/_commits", folders, "touch")
    assert_same_rows(run_stream(), [(1, "noise", 3), (2, None, 1), (None, "noise", 3)])
    assert values(
        spark.read.parquet(f"{tmp_path}/out/rejects"), "content", by="content"
    ) == ["broken", HEADER]
