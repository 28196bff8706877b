import hashlib

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from arpent.llm import bloom, exact_dedup, queries
from arpent.llm.__main__ import main
from tests.llm.helpers import CONFLICTING_COLUMNS, documents, assert_rows_equal

EDGE_CASE_ROWS = [
    (1, "Abc"),
    (2, "aBC"),
    (3, "É x"),
    (4, "é X"),
    (5, "é x"),
    (6, None),
    (7, ""),
    (8, "twice"),
    (8, "twice"),
]
LONG_TEXT_ROWS = [
    (9, "long " * 300_000 + "a"),
    (10, "long " * 300_000 + "b"),
    (None, "abc"),
]


def test_sample_corpus_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        queries.exact_copies(spark, corpus.folder), corpus.sql(queries.EXACT_COPIES_SQL)
    )


def test_cli_writes_output_under_job_name(spark, corpus, tmp_path):
    main(["exact_copies", "--data", corpus.folder, "--output", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/exact_copies").count() == len(corpus.texts())


def test_ignores_only_ascii_case_and_treats_null_as_empty(spark):
    result_df = exact_dedup.find_exact_duplicates(
        documents(spark, EDGE_CASE_ROWS + LONG_TEXT_ROWS)
    )
    expected_groups = [
        (1, 2, 2),
        (2, 2, 2),
        (3, 3, 1),
        (4, 5, 2),
        (5, 5, 2),
        (6, 7, 2),
        (7, 7, 2),
        (8, 8, 2),
        (8, 8, 2),
    ]
    assert_rows_equal(
        result_df.select("doc_id", "keep_id", "group_size"),
        [*expected_groups, (9, 9, 1), (10, 10, 1)],
    )
    assert (
        result_df.where("doc_id = 3").first().text_sha256
        == hashlib.sha256("É x".encode()).hexdigest()
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS + LONG_TEXT_ROWS)
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df, keep=F.min)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.drop("text"),
        [(doc_id, *CONFLICTING_COLUMNS) for doc_id in (1, 3, 4, 6, 8, 9, 10, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).collect() == []


def test_folded_bloom_filter_flags_all_duplicate_keys_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_SLOTS", 1000)
    df = (
        spark.range(30_000)
        .union(spark.range(500))
        .union(spark.range(10_000).select(lit(7).cast("bigint")))
    )
    candidates_df, unique_df = bloom.BloomFilter.of_repeated_keys(df, col("id")).split(
        df, col("id")
    )
    min_id, n_unique = unique_df.agg(F.min("id"), count("*")).first()
    assert min_id >= 500 and n_unique > 0.9 * 29_500
    assert candidates_df.count() == 40_500 - n_unique


def test_bloom_join_is_exact_when_keys_exceed_filter_capacity(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_SLOTS", 1)
    joined_df = bloom.bloom_join(
        spark.range(100),
        spark.range(50).withColumn("twice", 2 * col("id")),
        "id",
        "left",
    )
    assert_rows_equal(joined_df, [(i, 2 * i if i < 50 else None) for i in range(100)])
