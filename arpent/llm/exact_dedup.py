"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass hashes every text and builds a filter of possibly duplicated hashes. The second tests each row
against it. Rows not in the filter are guaranteed unique and go straight to the result; only the remaining
candidates are shuffled and grouped by their full SHA-256. Groups are aggregated map-side, and adaptive
execution can split the join back to their members, so even heavily skewed groups are spread across tasks.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    translate,
    unhex,
    when,
)

from arpent.llm.bloom import BloomFilter
from arpent.llm.tasks import select_texts_with_id, stage


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def find_exact_duplicates(
    docs_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    normalize: Callable[[Column], Column] | None = lower_ascii,
    keep: Callable[[str], Column] = F.max,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after ``normalize``, and the ``keep`` aggregate selects the id to
    retain. Null and empty texts form one group. Repeated rows each count towards ``group_size`` and get the same
    result. Rows with a null id are ignored and not returned.
    """
    text = normalize(col("text")) if normalize else col("text")
    hashed_df = stage(
        select_texts_with_id(docs_df, id_col, text_col).select(
            "id", unhex(sha2(text, 256)).alias("digest")
        )
    )
    candidates_df, unique_df = BloomFilter.of_repeated_keys(
        hashed_df, col("digest")
    ).split(hashed_df, col("digest"))

    groups_df = candidates_df.groupBy("digest").agg(
        keep("id").alias("keep_id"), count("*").alias("group_size")
    )
    annotated_df = candidates_df.join(
        stage(groups_df.where(col("group_size") > 1)), "digest", "left"
    )
    keep_id = coalesce("keep_id", "id")
    return unique_df.unionByName(annotated_df, allowMissingColumns=True).select(
        col("id").alias(id_col),
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return one row, with all columns, per group found by ``find_exact_duplicates`` with the given options.

    Repeated rows are reduced to one, and all rows with a null id are kept. Unique texts are not shuffled.
    """
    duplicates_df = stage(
        find_exact_duplicates(docs_df, id_col, text_col, **options)
        .where(col("group_size") > 1)
        .select(id_col, "kept")
    )
    key = col(id_col).cast("bigint")
    candidates_df, unique_df = BloomFilter.of_keys(duplicates_df, key).split(
        docs_df.where(key.isNotNull()), key
    )
    retained_df = candidates_df.join(
        duplicates_df.where(~col("kept")).select(id_col), id_col, "left_anti"
    )
    return unique_df.unionByName(
        retained_df.dropDuplicates([id_col, text_col])
    ).unionByName(docs_df.where(key.isNull()))
