"""Labelled data helpers for the text classifiers: fold assignment and size-limited training samples."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from arpent.llm.tasks import select_texts_with_id, stage


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: at most ``rows`` untruncated texts, totalling at most ``text_bytes`` bytes."""

    rows: int = 8192
    text_bytes: int = 32 * 2**20


def in_fold(id_col: str, fold: int, n_folds: int) -> Column:
    """Return whether a row belongs to ``fold``, using the CRC-32 of its id as a string, modulo ``n_folds``."""
    return crc32(col(id_col).cast("string")) % n_folds == fold


def binary_labels(labels_df: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return ``id`` and ``label`` for documents labelled 0 or 1. Conflicting labels resolve to 1."""
    typed_df = labels_df.select(
        col(id_col).cast("bigint").alias("id"),
        col(label_col).cast("int").alias("label"),
    )
    valid_df = typed_df.where(col("id").isNotNull() & col("label").isin(0, 1))
    return stage(valid_df.groupBy("id").agg(F.max("label").alias("label")))


def draw_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    id_col: str,
    text_col: str,
    limits: SampleLimits,
) -> DataFrame:
    """Return ``id``, ``text`` and ``label`` for the documents from ``binary_labels`` with the lowest id hashes.

    The sample does not depend on partitioning. Texts larger than a quarter of the byte limit are excluded.
    """
    id_hash = xxhash64("id").alias("lot")
    texts_df = select_texts_with_id(docs_df, id_col, text_col)
    sampled_labels_df = (
        labels_df.join(texts_df.select("id"), "id", "left_semi")
        .orderBy(id_hash)
        .limit(limits.rows)
    )
    size = octet_length("text").alias("size")
    candidates_df = stage(
        texts_df.join(broadcast(sampled_labels_df), "id")
        .where(size <= limits.text_bytes // 4)
        .dropDuplicates(["id"])
    )

    sizes = sorted(candidates_df.select(id_hash, size).collect())
    n_within_limit = sum(
        total <= limits.text_bytes
        for total in itertools.accumulate(row.size for row in sizes)
    )
    return (
        candidates_df.where(id_hash < sizes[n_within_limit].lot)
        if n_within_limit < len(sizes)
        else candidates_df
    )


def collect_sample(sample_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Collect the texts and labels of a ``draw_sample`` result to the driver, ordered by id."""
    table = sample_df.toArrow().sort_by("id")
    return table["text"].combine_chunks(), table["label"].to_numpy()
