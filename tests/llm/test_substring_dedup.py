import pytest

from arpent.llm import queries, substring_dedup
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    documents,
    random_words,
    assert_rows_equal,
    remove_repeated_spans,
    words,
)


def test_sample_corpus_matches_reference_sql(spark, corpus):
    assert_rows_equal(
        queries.repeated_passages(spark, corpus.folder),
        corpus.sql(queries.REPEATED_PASSAGES_SQL),
    )


@pytest.mark.parametrize("window, anchor_words", [(7, 2), (5, 5)])
def test_small_vocabulary_texts_match_brute_force(
    spark, monkeypatch, window, anchor_words
):
    monkeypatch.setattr(substring_dedup, "STRETCH_WORDS", 16)
    monkeypatch.setattr(substring_dedup, "STRETCHES_PER_ROW", 50)
    texts = {i - 5: " ".join(random_words(2 * i, i, vocabulary=3)) for i in range(40)}
    texts |= {100: "same " * 500, 101: None, 102: " \t\n"}
    deduplicated_df = substring_dedup.remove_duplicate_spans(
        documents(spark, texts.items()), min_words=window, anchor_words=anchor_words
    )
    assert {
        row.doc_id: words(row.text) for row in deduplicated_df.collect()
    } == remove_repeated_spans(texts, window)


def test_reports_long_span_as_one_maximal_match_and_ignores_short_span(spark):
    long_span = random_words(60_000, 0)
    short_span = random_words(49, 1)
    rows = [
        (1, " ".join(["a", *long_span, "b", *short_span])),
        (2, " ".join(["c", "d", "e", *long_span, "f", *short_span])),
    ]
    assert_rows_equal(
        substring_dedup.find_duplicate_spans(documents(spark, rows)),
        [(2, 3, 60_003, 1, 1)],
    )


def test_span_removal_preserves_other_text_and_columns(spark):
    rows = [
        (1, "x y z"),
        (1, "x y z"),
        (2, " é\tx  y\nz Z\n"),
        (3, "X y z"),
        (4, None),
        (5, "x y z"),
        (None, "x y z"),
    ]
    deduplicated_df = substring_dedup.remove_duplicate_spans(
        documents(spark, rows), min_words=3
    )
    unchanged_rows = [
        (1, "x y z", 3, 0),
        (1, "x y z", 3, 0),
        (3, "X y z", 3, 0),
        (4, None, 0, 0),
        (None, "x y z", 3, 0),
    ]
    expected = [*unchanged_rows, (2, " é\tZ\n", 5, 3), (5, "", 3, 3)]
    assert_rows_equal(
        deduplicated_df,
        [(*row[:2], *CONFLICTING_COLUMNS, *row[2:]) for row in expected],
    )
