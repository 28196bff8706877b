import random

import numpy as np
import pyarrow as pa
import pytest

from arpent.llm import near_dedup, queries
from arpent.llm.odd_sketch import SketchConfig
from tests.helpers import get_shuffle_stats
from tests.llm.helpers import (
    CONFLICTING_COLUMNS,
    documents,
    near_copies,
    random_words,
    assert_rows_equal,
)


def apply_random_edits(original_words, n_edits, seed):
    edited_words = list(original_words)
    for position in random.Random(seed).sample(range(len(original_words)), n_edits):
        edited_words[position] = f"new{seed}-{position}"
    return " ".join(edited_words)


def test_sample_corpus_matches_brute_force(spark, corpus):
    assert_rows_equal(
        queries.near_copies(spark, corpus.folder),
        near_copies(corpus.texts(), 3, "0.85"),
    )


def test_no_false_negatives_in_dense_cluster_near_threshold(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", 16)
    base_words = random_words(100, 0)
    chain_words = random_words(400, 1)
    long_doc_words = random_words(150_000, 2)
    texts = {i: apply_random_edits(base_words, 1 + i % 4, i) for i in range(90)}
    texts |= {
        200 - step: " ".join(chain_words[5 * step : 5 * step + 100])
        for step in range(30)
    }
    # A Jaccard similarity of 17/20 shingles is exactly at the threshold; 16/19 is just below it.
    texts |= {
        301: " ".join(random_words(22, 3)),
        302: " ".join(random_words(19, 3)).upper(),
    }
    texts |= {303: " ".join(random_words(21, 4)), 304: " ".join(random_words(18, 4))}
    texts |= {
        -1: None,
        -2: "",
        -3: " \n",
        -4: "Two words",
        -5: "two\tWORDS ",
        -6: "É",
        -7: "é",
    }
    texts |= {
        401: " ".join(long_doc_words),
        402: apply_random_edits(long_doc_words, 50, 5),
    }
    config = SketchConfig(shingle_words=3, threshold=0.85)
    expected = near_copies(texts, 3, "0.85")
    assert {(302, 17, 301, False), (304, 16, 304, True), (200, 98, 171, False)} <= set(
        expected
    )
    assert_rows_equal(
        near_dedup.find_near_duplicates(documents(spark, texts.items()), scheme=config),
        expected,
    )


def test_shuffles_only_candidate_sketches_once_per_distinct_bucket(
    spark, monkeypatch, many_partitions
):
    captured_dfs = []
    original_map_groups = near_dedup.map_groups
    monkeypatch.setattr(
        near_dedup,
        "map_groups",
        lambda df, *args: captured_dfs.append(df) or original_map_groups(df, *args),
    )
    texts = {i: " ".join(random_words(200, i)) for i in range(300)} | {-1: None, -2: ""}
    texts |= {
        1000 + i: apply_random_edits(random_words(200, i), 1, i) for i in range(5)
    }
    docs_df = documents(spark, [*texts.items(), (7, texts[7]), (None, texts[0])])
    assert_rows_equal(
        near_dedup.find_near_duplicates(docs_df),
        [*near_copies(texts, 5, "0.8"), (7, 196, 7, True)],
    )
    assert (
        max(
            n_rows
            for columns, n_rows in get_shuffle_stats(captured_dfs[0])
            if "sketch" in columns
        )
        < 30
    )
    assert captured_dfs[0].count() == 10


def test_drop_near_duplicates_treats_identical_rows_consistently_and_keeps_null_ids(
    spark,
):
    text = " ".join(random_words(200, 0))
    similar_text = apply_random_edits(random_words(200, 0), 1, 1)
    docs_df = documents(
        spark,
        [
            (1, text),
            (1, text),
            (2, similar_text),
            (2, similar_text),
            (3, None),
            (4, None),
            (None, text),
        ],
    )
    assert_rows_equal(
        near_dedup.drop_near_duplicates(docs_df).drop("text"),
        [(doc_id, *CONFLICTING_COLUMNS) for doc_id in (1, 1, 3, 4, None)],
    )


@pytest.mark.parametrize("n_shared", [800, 900, 980])
def test_odd_sketches_estimate_high_similarities(n_shared):
    config = SketchConfig(shingle_words=1)
    texts = [
        " ".join(f"{pair}-{word}" for word in range(n_words))
        for pair in range(100)
        for n_words in (1000, n_shared)
    ]
    summaries = config.summarize(pa.array(texts)).to_pylist()
    sketches = [int.from_bytes(summary["sketch"], "little") for summary in summaries]
    estimates = config.estimate(
        np.array([(a ^ b).bit_count() for a, b in zip(sketches[::2], sketches[1::2])])
    )
    assert estimates.mean() == pytest.approx(n_shared / 1000, abs=0.01)
    assert estimates.std() < 0.04 and estimates.min() > config.least_estimate() > 0.6


def test_rejects_threshold_too_low_for_sample_count():
    with pytest.raises(ValueError, match="samples"):
        SketchConfig(threshold=0.01)
