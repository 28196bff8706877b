import numpy as np

from arpent.llm import hnsw, queries
from arpent.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from tests.llm.helpers import label_connected_components, assert_rows_equal


def table(spark, rows):
    schema = "vec_id bigint, embedding array<double>, id string, vector string"
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], schema)


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(ids, vectors):
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(
        len(ids), dtype=bool
    )
    cluster_ids = label_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (vec_id, int(row.sum()), cluster_ids[vec_id], cluster_ids[vec_id] == vec_id)
        for vec_id, row in zip(ids, adjacency)
    ]


def test_sample_vectors_match_brute_force(spark, corpus):
    ids, vectors = zip(*corpus.sql("SELECT vec_id, embedding FROM embeddings"))
    assert_rows_equal(
        queries.near_vectors(spark, corpus.folder),
        brute_force_dedup(ids, np.array(vectors)),
    )


def test_recall_on_near_threshold_pairs_and_dense_cluster(spark):
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.normal(size=(3000, 48)))
    perturbed_vectors = base_vectors[:600] + rng.normal(size=(600, 48)) * 0.045
    dense_cluster = base_vectors[-1] + rng.normal(size=(1500, 48)) * 0.03
    vectors = np.vstack(
        [base_vectors, perturbed_vectors, dense_cluster, base_vectors[[0] * 50]]
    )
    expected = np.array(brute_force_dedup(range(len(vectors)), vectors))

    result = find_near_duplicate_vectors(table(spark, enumerate(vectors.tolist())))
    actual = np.array(sorted(result.verdicts.collect()))
    assert (actual[:, 1] <= expected[:, 1]).all() and (
        expected[actual[:, 2], 2] == expected[:, 2]
    ).all()
    assert actual[1:600, 1].sum() >= 0.99 * expected[1:600, 1].sum() > 300
    assert actual[:, 1].sum() >= 0.999 * expected[:, 1].sum()
    audits = result.audits.collect()
    assert len(audits) == 16 and all(
        audit.n_found >= 0.98 * audit.n_expected > 0 for audit in audits
    )


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        (10, [5.0, 0.0]),
        (11, [4.0, 3.0]),
        (12, [4.0, -3.001]),
        (13, [-1e300, 0.0]),
        (14, [-1e-300, 0.0]),
    ]
    rows += [
        (15, [5.0, 0.0, 0.0]),
        (15, [5.0, 0.0, 0.0]),
        (16, [2.0]),
        (None, [5.0, 0.0]),
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, [*enumerate(invalid_vectors), *rows]),
        plan=SearchConfig(threshold=0.8),
    ).verdicts
    expected = [
        (10, 1, 10),
        (11, 1, 10),
        (12, 0, 12),
        (13, 1, 13),
        (14, 1, 13),
        (15, 1, 15),
        (15, 1, 15),
        (16, 0, 16),
    ]
    assert_rows_equal(
        result_df.drop("kept"),
        [(vec_id, 0, vec_id) for vec_id in range(len(invalid_vectors))] + expected,
    )


def test_single_precision_vectors_are_compared_in_double_precision(
    spark, many_partitions
):
    # The similarities fall on both sides of the threshold, too close for single precision to resolve.
    angles = np.arccos(0.95) + np.linspace(-3e-7, 3e-7, 21)
    vectors = np.vstack(
        [[1.0, 0.0], [1.0, -0.0], np.column_stack([np.cos(angles), np.sin(angles)])]
    ).astype(np.float32)
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<float>"
    )
    expected = brute_force_dedup(range(len(vectors)), vectors.astype(np.float64))
    assert 5 < expected[0][1] < 18
    assert_rows_equal(find_near_duplicate_vectors(df).verdicts, expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [])).verdicts.collect() == []


def test_wider_beam_improves_hnsw_recall():
    vectors, query_vectors = np.split(
        unit(np.random.default_rng(0).normal(size=(3200, 32))).astype(np.float32),
        [3000],
    )
    layers = hnsw.build(vectors)
    nearest = (query_vectors @ vectors.T).argmax(axis=1)
    assert [len(layer) for layer in layers] == [1, 11, 187, 3000]
    search_results = (
        next(hnsw.search(vectors, layers, query_vectors, beam_width))[1]
        for beam_width in (2, 64)
    )
    narrow_recall, wide_recall = (
        (nodes == nearest[:, None]).any(axis=1).mean() for nodes in search_results
    )
    assert narrow_recall < wide_recall and wide_recall > 0.95
