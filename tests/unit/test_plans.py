"""Tests for the distributed primitives, using inputs that trigger their large-scale code paths."""

import itertools
import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    md5,
    nullif,
    spark_partition_id,
    when,
)

from arpent import folders
from arpent.functions import boxes, measures, topology
from arpent.plans import components, grid, reduction
from arpent.plans.lookups import lookup_join, salted_lookup_join
from arpent.plans.ordering import number_rows, add_running_aggregates
from tests import planar
from tests.helpers import assert_same_rows, get_final_plan, layer, rectangle_wkt, table

pytestmark = pytest.mark.usefixtures("many_partitions")


def random_boxes(seed, count):
    """Yield bounding boxes around the origin: mostly small, with some points and some up to a million times larger."""
    rng = random.Random(seed)
    for _ in range(count):
        x, y = rng.randint(-64, 64), rng.randint(-64, 64)
        scale = rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 100, 10**6])
        yield x - scale * rng.randint(0, 4), y - scale * rng.randint(
            0, 4
        ), x + scale * rng.randint(0, 4), y + scale


def measure_boxes(spark, bounds):
    df = table(
        spark,
        "n int, a double, b double, c double, d double",
        *((n, *box) for n, box in enumerate(bounds)),
    )
    return grid.profile_side(df.select("n", boxes.from_segment(*"abcd").alias("box")))


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_box_join_finds_each_overlap_once_across_very_different_sizes(
    spark, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    left = list(random_boxes(1, 300))
    right = list(random_boxes(2, 200))
    pairs = grid.box_join(
        measure_boxes(spark, left), measure_boxes(spark, right)
    ).select("l.n", "r.n")
    assert_same_rows(pairs.collect(), planar.find_overlapping_pairs(left, right))
    assert ("BroadcastHashJoin" in get_final_plan(pairs)) == (threshold != "-1")


def test_box_join_skips_broadcast_when_replicated_size_exceeds_threshold(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20KB"})
    side = measure_boxes(spark, list(random_boxes(3, 400)))
    assert "SortMergeJoin" in get_final_plan(grid.box_join(side, side).select("l.n"))


box_coordinates = st.integers(-40, 40)
small_boxes = st.lists(
    st.builds(
        lambda *p: planar.box([p[:2], p[2:]]),
        box_coordinates,
        box_coordinates,
        box_coordinates,
        box_coordinates,
    ),
    max_size=12,
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(left=small_boxes, right=small_boxes, margin=st.sampled_from([0, 1, 30]))
def test_box_join_with_margin_matches_brute_force(spark, left, right, margin):
    pairs = grid.box_join(
        measure_boxes(spark, left), measure_boxes(spark, right).widened(margin)
    ).select("l.n", "r.n")
    assert_same_rows(
        pairs.collect(), planar.find_overlapping_pairs(left, right, margin)
    )


def test_point_join_and_anti_join_are_complementary(spark):
    bounds = [box for box in random_boxes(4, 300) if box[0] > -500] + [
        (0, 0, 10**6, 10**6)
    ]
    coords = list(itertools.product(range(-600, 70, 8), range(-64, 70, 16)))
    points = table(
        spark,
        "n int, x double, y double",
        *((n, *xy) for n, xy in enumerate(coords)),
        (-1, None, None),
    )
    expected = list(planar.find_overlapping_pairs([xy + xy for xy in coords], bounds))
    side = measure_boxes(spark, bounds)
    assert_same_rows(
        grid.point_join(points, side).select("l.n", "r.n").collect(), expected
    )
    unmatched_ids = set(range(-1, len(coords))) - {n for n, _ in expected}
    assert sorted(
        row.n for row in grid.point_anti_join(points, side).collect()
    ) == sorted(unmatched_ids)


@pytest.mark.parametrize("as_points", [False, True])
def test_grid_joins_distribute_duplicate_locations_across_tasks(spark, as_points):
    x = when(col("id") % 3 == 0, 5.0).otherwise(col("id") * 10.0 + 5)
    skewed_df = spark.range(0, 6000, 1, 2).select(
        "id", x.alias("x"), lit(-5.0).alias("y")
    )
    box_side = measure_boxes(spark, [(n * 10, -9, n * 10 + 9, 0) for n in range(6000)])
    if as_points:
        pairs = grid.point_join(skewed_df, box_side)
    else:
        pairs = grid.box_join(
            box_side,
            grid.profile_side(skewed_df.withColumn("box", boxes.from_segment(*"xyxy"))),
        )
    rows = pairs.select("id", "n", spark_partition_id().alias("task")).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, n if n % 3 else 0) for n in range(6000)
    ]
    assert max(Counter(row.task for row in rows).values()) < 6000 / 4


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(0, 5000, 1, 7).withColumn("key", nullif(col("id") % 3, lit(0)))
    numbered = number_rows(df, [col("key").desc_nulls_last(), "id"], "n")
    assert numbered.rdd.getNumPartitions() > 1
    sorted_ids = sorted(range(5000), key=lambda value: (-(value % 3), value))
    assert sorted(numbered.select("n", "id").collect()) == list(
        enumerate(sorted_ids, 1)
    )
    assert number_rows(df.where("id < 0"), ["id"], "n").collect() == []


def test_running_aggregates_handle_skewed_group_spanning_partitions(spark):
    keys = [
        None if value % 3 == 0 else "hot" if value % 3 == 1 else f"k{value % 50}"
        for value in range(3000)
    ]
    df = table(spark, "id int, key string", *enumerate(keys))
    result = add_running_aggregates(
        df, ["key"], ["id"], sums={"total": col("id")}, minima={"first": col("id")}
    )
    expected = []
    for key in set(keys):
        ids = [row_id for row_id, row_key in enumerate(keys) if row_key == key]
        expected += [
            (row_id, key, total, ids[0])
            for row_id, total in zip(ids, itertools.accumulate(ids))
        ]
    assert_same_rows(result.collect(), expected)


def test_lookup_join_splits_skewed_key_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 90_000, 1, 8).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 1000)
    )
    df = df.withColumn("payload", md5(col("id").cast("string")))
    result = lookup_join(df, df.groupBy("key").count(), ["key"]).agg(
        F.max("count"), F.max("payload")
    )
    assert "skew=true" in get_final_plan(result)
    assert result.collect()[0][0] == 30_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_balances_partitions_without_changing_results(spark, how):
    key = when(col("id") % 3 == 1, 7).when(col("id") % 3 == 2, col("id"))
    df = spark.range(0, 9000, 1, 2).withColumn("key", key)
    lookup = df.groupBy("key").count().where("key IS NULL OR key % 2 = 0")
    salted = (
        salted_lookup_join(df, lookup, ["key"], how)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in salted], lookup_join(df, lookup, ["key"], how).collect()
    )
    assert max(Counter(row.task for row in salted).values()) < 2500


@pytest.mark.parametrize("links_per_task", [40, 1_000_000])
def test_connected_components_of_chain_star_and_isolated_pairs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    nodes = random.Random(5).sample(range(-(10**15), 10**15), 1500)
    edges = [
        *itertools.pairwise(nodes[:700]),
        *((nodes[700], leaf) for leaf in nodes[700:1300]),
    ]
    edges += zip(nodes[1300::2], nodes[1301::2])
    result = components.connected_components(
        table(spark, "a bigint, b bigint", *edges).withColumn("near", col("b"))
    )
    assert_same_rows(
        result.collect(),
        [
            (node, min(component))
            for component in planar.connected_components(nodes, edges)
            for node in component
        ],
    )


def test_large_group_is_reduced_in_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr(reduction, "FAN_IN", 4)
    cells = layer(
        spark,
        *(rectangle_wkt(x, y, 1) for x in range(7) for y in range(7)),
        *[rectangle_wkt(0, 0, 1)] * 9,
    )
    df = cells.select(
        when(col("gid") > 56, "few").alias("key"),
        topology.to_wkb_2d("geom").alias("shape"),
    )
    union = topology.union_all(collect_list("shape")).alias("shape")
    max_batch_size = greatest(F.max("batch"), F.count("*")).alias("batch")
    reduced = reduction.reduce_shapes(
        df.withColumn("batch", lit(0)), ["key"], union, max_batch_size
    )
    metrics = reduced.select("key", measures.area("shape"), "batch")
    assert_same_rows(metrics.collect(), [(None, 49.0, 4), ("few", 1.0, 2)])


def test_local_temp_folder_is_rejected_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders._create_local_temp_folder("yarn")
