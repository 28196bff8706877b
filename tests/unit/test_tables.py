"""Tests for edits, key checks, deduplication, comparisons and summaries on rows with nulls, duplicates and ties."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import DecimalType, IntegerType

from arpent.errors import ConstraintViolation
from arpent.operators import comparisons, duplicates, edits, estimation, keys, summaries
from tests.helpers import assert_same_rows, get_final_plan, layer, table, values


def create_keyed_df(spark, *key_values):
    return table(spark, "gid int, key string", *enumerate(key_values, 1))


def test_backfill_preserves_empty_strings_and_adds_missing_column(spark):
    filled_df = edits.backfill_column(
        create_keyed_df(spark, "", None), "key", "string", "nc"
    )
    assert values(
        edits.backfill_column(filled_df, "year", "int", 2015), "key", "year"
    ) == [("", 2015), ("nc", 2015)]


def test_retype_rounds_decimals_and_rejects_failed_casts(spark):
    powers = [
        2.675,
        -2.675,
        None,
        99999999.994,
        99999999.995,
        float("nan"),
        float("inf"),
    ]
    records = *((i, power, "2015") for i, power in enumerate(powers)), (9, 1e9, "x")
    df = table(spark, "gid int, power double, year string", *records)
    result = edits.retype_columns(
        df, {"power": DecimalType(10, 2), "year": IntegerType()}, {"year": "built"}
    )
    assert values(result.converted, "power") == [
        Decimal("2.68"),
        Decimal("-2.68"),
        None,
        Decimal("99999999.99"),
    ]
    assert values(result.converted, "built") == [2015] * 4
    expected_errors = [
        (4, "power"),
        (5, "power"),
        (6, "power"),
        (9, "power"),
        (9, "year"),
    ]
    assert_same_rows(
        result.errors.select("gid", "error_column").collect(), expected_errors
    )


def test_edits_use_original_values_and_skip_null_conditions(spark):
    df = table(spark, "gid int, a int, b int", (1, 1, 2), (2, 5, 2), (3, None, 2))
    is_ascending = col("a") < col("b")
    swapped_df = edits.update_where(
        df, is_ascending, {"a": col("b"), "b": col("a"), "c": lit("new")}
    )
    assert values(swapped_df, "a", "b", "c") == [
        (2, 1, "new"),
        (5, 2, None),
        (None, 2, None),
    ]
    assert values(edits.delete_where(df, is_ascending), "gid") == [2, 3]


def test_recoding_does_not_chain_and_applies_first_matching_rule(spark):
    df = create_keyed_df(spark, "a", "b", "AxB", None)
    assert values(edits.recode(df, "key", "new", {"a": "b", "b": "c"}), "new") == [
        "b",
        "c",
        "AxB",
        None,
    ]
    rules = [
        edits.Replacement("A_B", "x", "1"),
        edits.Replacement("A%", "x", "2"),
        edits.Replacement("a", "x", "3"),
    ]
    assert values(edits.replace_by_rule(df, "key", "new", "key", rules), "new") == [
        "a",
        None,
        "A1B",
        None,
    ]


def test_key_checks_treat_null_as_a_group(spark):
    df = create_keyed_df(spark, "a", "a", "", None, "A")
    violations_df = keys.check_primary_key(df, ["key"], "gid")
    assert_same_rows(
        violations_df.collect(), [("a", "repeated", 2, 1), (None, "null", 1, 4)]
    )
    assert keys.find_duplicate_keys(
        create_keyed_df(spark, None, None, "a"), "key"
    ).collect() == [(None, 2, 0)]
    assert keys.check_primary_key(df, ["gid"], "gid", strict=True).isEmpty()
    with pytest.raises(ConstraintViolation):
        keys.check_primary_key(df, ["key"], "gid", strict=True)


@pytest.mark.parametrize(
    ("others", "expected"), [(["a", "a"], [2]), (["a", None], []), ([], [1, 2, 3])]
)
def test_find_missing_keys_follows_sql_not_in_semantics(
    spark, many_partitions, others, expected
):
    missing_df = keys.find_missing_keys(
        create_keyed_df(spark, "a", "b", None),
        create_keyed_df(spark, *others),
        "key",
        "key",
    )
    assert values(missing_df, "gid") == expected
    assert "Broadcast" not in get_final_plan(missing_df)


def test_drop_orphans_preserves_null_keys(spark):
    result_df = keys.drop_orphans(
        create_keyed_df(spark, "a", "b", None),
        create_keyed_df(spark, "a", "a", None),
        "key",
        "key",
    )
    assert values(result_df, "gid", "key") == [(1, "a"), (3, None)]


def test_update_from_overwrites_with_null_and_rejects_duplicate_source_keys(spark):
    target_df = create_keyed_df(spark, "a", "b", "c", None).withColumn(
        "url", lit("old")
    )
    source_df = table(
        spark,
        "id string, url string",
        ("a", "new"),
        ("b", None),
        (None, "x"),
        (None, "y"),
    )
    updated_df = keys.update_from(target_df, source_df, "key", "id", ["url"], "matched")
    assert values(updated_df, "url", "matched") == [
        ("new", True),
        (None, True),
        ("old", False),
        ("old", False),
    ]
    with pytest.raises(ConstraintViolation):
        keys.update_from(target_df, source_df.union(source_df), "key", "id", ["url"])


def test_dedupe_keep_first_limits_each_group_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).withColumn("key", nullif(col("id") % 2, lit(0)))
    deduped_df = duplicates.dedupe_keep_first(df, ["key"], [col("id").desc()])
    assert_same_rows(deduped_df.collect(), [(998, None), (999, 1)])
    assert ", Partial" in get_final_plan(deduped_df)


def test_drop_superseded_requires_higher_priority_value_for_same_key(spark):
    records = [
        ("a", "weak"),
        ("a", ""),
        ("b", "weak"),
        ("b", "weak"),
        ("b", None),
        (None, "weak"),
        (None, "strong"),
    ]
    df = table(
        spark,
        "gid int, key string, work string",
        *((i, *row) for i, row in enumerate(records)),
    )
    assert values(duplicates.drop_superseded(df, "key", "work", "weak"), "gid") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_find_duplicate_lines_ignores_only_direction_and_z(spark):
    lines_df = layer(
        spark,
        "LINESTRING (0 0, 2 2)",
        "LINESTRING Z (2 2 5, -0.0 0 5)",
        "LINESTRING (0 0, 1 1, 2 2)",
        "MULTILINESTRING ((0 0, 2 2))",
        "MULTILINESTRING ((0 0, 1 0), (2 0, 3 0, 4 0))",
        "MULTILINESTRING ((1 0, 0 0), (4 0, 3 0, 2 0))",
        "MULTILINESTRING ((0 0, 1 0, 2 0), (3 0, 4 0))",
        *["LINESTRING EMPTY", None] * 2,
    )
    assert values(
        duplicates.find_duplicate_lines(lines_df, "gid"), "gid", "kept_gid"
    ) == [(2, 1), (6, 5)]


def test_reconcile_counts_matches_on_identical_geometries(spark):
    wkts = ["LINESTRING (0 0, 1 1)", "LINESTRING EMPTY", None, "LINESTRING (5 5, 6 6)"]
    parents_df = layer(spark, *wkts).withColumn("declared", lit(2))
    children_df = layer(spark, *wkts[:3], wkts[0], "LINESTRING (6 6, 5 5)")
    counts_df = comparisons.reconcile_counts(parents_df, children_df, "declared")
    assert values(counts_df, "gid", "n_children", "is_equal") == [
        (1, 2, True),
        (2, 1, False),
    ]


def test_set_operations_use_null_safe_equality(spark):
    left_df, right_df = (
        table(spark, "key string", *records)
        for records in (["a", "a", "b", "b", None], ["a", "c", None])
    )
    assert values(comparisons.intersect_tables(left_df, right_df), "key", by="key") == [
        None,
        "a",
    ]
    assert values(comparisons.subtract_tables(left_df, right_df), "key", by="key") == [
        "b"
    ]


def test_collect_values_preserves_duplicates_and_nulls(spark, many_partitions):
    df = create_keyed_df(spark, "é", None, "z", "B", "z", None, "z")
    assert summaries.collect_values(df, "key").first()[0] == [
        "B",
        "z",
        "z",
        "z",
        "é",
        None,
        None,
    ]
    assert summaries.collect_values(df.where("gid < 0"), "key").first()[0] is None
    parts_df = summaries.collect_values_in_parts(df, "key", [], part_size=3)
    assert values(parts_df, "values", by="part_no") == [
        ["B", "z", "z"],
        ["z", "é", None],
        [None],
    ]


def test_summaries_handle_null_and_empty_values(spark):
    no_geometry_df = layer(spark, None, "POINT EMPTY")
    assert summaries.layer_extent(no_geometry_df).collect() == [(None,) * 4]
    assert summaries.count_multipart_geometries(no_geometry_df).collect() == [
        (2, 1, 1, 0)
    ]
    assert summaries.column_statistics(
        create_keyed_df(spark, None), ["key"]
    ).collect() == [("key", 1, 1, None, 0, None)]
    assert summaries.column_statistics(
        create_keyed_df(spark, "", ""), ["key"]
    ).collect() == [("key", 2, 0, 0, 1, 0)]


def test_estimation_handles_missing_predictors_and_unseen_categories(spark):
    training_rows = [
        (n, "a", float(n), float(n % 7 + 1), n**0.5) for n in range(1, 400)
    ]
    edge_case_rows = [
        (401, "a", 100.0, None, None),
        (402, "a", None, -1.0, None),
        (403, "new", 1e300, float("nan"), None),
    ]
    df = table(
        spark,
        "gid int, kind string, u double, v double, y double",
        *training_rows,
        *edge_case_rows,
    )
    estimated_df = estimation.estimate_by_category(
        df, "y", col("y").isNotNull(), "kind", ("u", "v")
    )
    assert values(estimated_df.where("gid > 400"), "estimate") == pytest.approx(
        [10, 200**0.5, 200**0.5], rel=0.2
    )
    untrained_df = estimation.estimate_by_category(
        df, "y", lit(False), "kind", ("u", "v")
    )
    assert set(values(untrained_df, "estimate")) == {None}
