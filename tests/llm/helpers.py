"""Synthetic document builders and pure-Python reference implementations of the operators."""

import itertools
import random
import re
from collections import defaultdict
from fractions import Fraction

# Extra columns whose names deliberately collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "id",
    "slot",
    "bits",
    "digest",
    "count",
    "spans",
    "cut",
    "label",
    "key",
]


def documents(spark, rows):
    schema = ", ".join(
        [
            "doc_id bigint",
            "text string",
            *(f"{name} string" for name in CONFLICTING_COLUMNS),
        ]
    )
    return spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    ).coalesce(3)


def random_words(n_words, seed, vocabulary=5000):
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=n_words)
    ]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def assert_rows_equal(df, expected):
    assert collect_sorted_tuples(df) == sorted(map(tuple, expected), key=repr)


def label_connected_components(nodes, edges):
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        queue = [root]
        for node in queue:
            if node not in component_ids:
                component_ids[node] = root
                queue += neighbours[node]
    return component_ids


def near_copies(texts, shingle_size, threshold):
    """Find near-duplicates in a dict of texts by brute force; return (id, shingle count, cluster id, keep flag) tuples."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words((text or "").encode().lower().decode())
        shingles[doc_id] = {
            hash(tuple(tokens[i : i + shingle_size]))
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    def meets_jaccard_threshold(a, b):
        n_shared = len(a & b)
        return n_shared and n_shared >= Fraction(threshold) * (
            len(a) + len(b) - n_shared
        )

    cluster_ids = label_connected_components(
        shingles,
        [
            (a, b)
            for a, b in itertools.combinations(shingles, 2)
            if meets_jaccard_threshold(shingles[a], shingles[b])
        ],
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def remove_repeated_spans(texts, window_size):
    """Map each document id to the words left after removing every window that repeats an earlier one."""
    seen_ngrams, remaining_words = set(), {}
    for doc_id in sorted(texts):
        tokens, duplicate_positions = words(texts[doc_id]), set()
        for i in range(len(tokens) - window_size + 1):
            ngram = tuple(tokens[i : i + window_size])
            if ngram in seen_ngrams:
                duplicate_positions.update(range(i, i + window_size))
            seen_ngrams.add(ngram)
        remaining_words[doc_id] = [
            word for i, word in enumerate(tokens) if i not in duplicate_positions
        ]
    return remaining_words


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
