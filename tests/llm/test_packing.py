import itertools
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from arpent.errors import ConstraintViolation
from arpent.llm import packing, queries
from arpent.llm.bpe.codec import get_tokenizer_path
from tests.llm.helpers import get_executed_plan


def group_and_assert_contiguous(segments, group_col, offset_col):
    """Assert that each group's segments are contiguous from offset 0, and return the total length per group."""
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[offset_col]):
        assert segment[offset_col] == sum(
            previous.length for previous in groups[segment[group_col]]
        )
        groups[segment[group_col]].append(segment)
    return {
        key: sum(segment.length for segment in group) for key, group in groups.items()
    }


def test_packs_every_sample_corpus_token_once_with_little_padding(spark, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = corpus.texts().items()
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts
    }
    segments = queries.packed_documents(spark, corpus.folder).collect()
    for segment in segments:
        token_ids = ids_by_doc[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(
            struct.pack(f"<{len(token_ids)}I", *token_ids)
        )
        assert segment.doc_tokens == len(ids_by_doc[segment.doc_id])
    assert group_and_assert_contiguous(segments, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = group_and_assert_contiguous(segments, "sequence_id", "offset").values()
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


def test_instruction_data_respects_token_segment_and_loss_limits(spark):
    rng = random.Random(0)
    limits = packing.SequenceLimits(tokens=100, segments=4, loss_tokens=40)
    sizes = [(rng.randint(0, 40), rng.randint(1, 25)) for _ in range(300)] + [
        (700, 5),
        (10, 90),
    ]
    token_ids = itertools.count(1)
    rows = [
        (
            n,
            list(itertools.islice(token_ids, n_prompt + n_response)),
            [False] * n_prompt + [True] * n_response,
        )
        for n, (n_prompt, n_response) in enumerate(sizes)
    ]
    rows += [
        (None, [-1, -2], [True]),
        (-1, [-3], None),
        (-2, None, None),
        (-3, [], []),
        *[(-4, [-4], [True])] * 300,
    ]
    schema = "doc_id bigint, ids array<int>, mask array<boolean>, start string, offset string"
    examples_df = spark.createDataFrame(
        [(*row, "clash", "clash") for row in rows], schema
    )

    packed_df = packing.pack(
        packing.split_examples(examples_df, limits, mask_col="mask"),
        limits,
        pieces_per_shard=100,
    )
    sequences = packing.assemble_sequences(packed_df, limits).collect()
    for sequence in sequences:
        n_tokens = sum(sequence.segment_lengths)
        assert (
            n_tokens <= 100
            and len(sequence.segment_lengths) <= 4
            and sum(sequence.loss_mask) <= 40
        )
        assert (
            len(sequence.ids)
            == len(sequence.loss_mask)
            == (n_tokens if n_tokens.bit_count() == 1 else 100)
        )
    actual = [
        pair
        for sequence in sequences
        for pair in zip(sequence.ids, sequence.loss_mask)
        if pair[0]
    ]
    expected = [
        pair
        for _, ids, mask in rows
        for pair in itertools.zip_longest(ids or [], mask or [], fillvalue=False)
    ]
    assert sorted(actual) == sorted(expected)
    assert (
        len(sequences)
        < 1.3 * sum(len(sequence.segment_lengths) for sequence in sequences) / 4
    )


def test_packing_is_deterministic_after_executor_loss(spark, many_partitions):
    segments_df = spark.range(2000).selectExpr(
        "id * 7 % 900 + 1 AS length", "0L AS n_loss"
    )
    packed_rdd = packing.pack(segments_df, pieces_per_shard=200).rdd
    expected = packed_rdd.collect()
    partition_ids = list(range(packed_rdd.getNumPartitions()))
    rows_before_failure = spark.sparkContext.runJob(
        packed_rdd, iter, partition_ids[::2]
    )
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    map_output_tracker.removeOutputsOnExecutor(
        spark.sparkContext.getConf().get("spark.executor.id")
    )
    assert sorted(
        rows_before_failure
        + spark.sparkContext.runJob(packed_rdd, iter, partition_ids[1::2])
    ) == sorted(expected)
    assert sorted(
        packing.pack(segments_df.repartition(3), pieces_per_shard=200).collect()
    ) == sorted(expected)


def test_pack_sends_only_sizes_to_python_and_preserves_input_columns(
    spark, many_partitions
):
    rows = [
        (n % 50 + 1, 0, [n] * (n % 50 + 1), "lot", None, "row", "metadata")
        for n in [*range(200), *[7] * 150]
    ]
    schema = "length bigint, n_loss bigint, ids array<int>, lot string, file string, row string, _metadata string"
    segments_df = spark.createDataFrame(rows, schema)
    packed_df = packing.pack(
        segments_df, packing.SequenceLimits(tokens=100), pieces_per_shard=50
    )
    [arrow_node] = [
        node for node in get_executed_plan(packed_df).splitlines() if "InArrow" in node
    ]
    assert "length#" in arrow_node and "ids#" not in arrow_node

    actual = packed_df.collect()
    assert packed_df.columns == [*segments_df.columns, "sequence_id", "offset"]
    assert sorted(segment[:-2] for segment in actual) == sorted(rows)
    assert (
        max(group_and_assert_contiguous(actual, "sequence_id", "offset").values())
        <= 100
    )


def test_dot_product_heuristic_pairs_long_prompts_with_long_responses():
    demands = np.array([[70] * 5 + [30] * 5, [1] * 10, [5] * 5 + [30] * 5])
    bins, _ = packing.bin_pack_by_dot_product(demands, np.array([100, 8, 35]))
    assert sorted(bins[:5]) == sorted(bins[5:]) == [0, 1, 2, 3, 4]


def test_rejects_segment_exceeding_limits(spark):
    with pytest.raises(ConstraintViolation):
        packing.pack(spark.createDataFrame([(5000, 0)], "length bigint, n_loss bigint"))
