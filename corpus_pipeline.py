"""Build training sequences from raw documents: toxicity filtering, three deduplication stages, and packing.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last return
the columns of ``documents``. Each result is written to Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from arpent.llm import (
    exact_dedup,
    near_dedup,
    packing,
    queries,
    substring_dedup,
    tables,
    toxicity,
)
from arpent.llm.odd_sketch import SketchConfig
from arpent.llm.tasks import stage, unique_column_name

NEAR_DEDUP_SCHEME = SketchConfig(shingle_words=5, threshold=0.8)
MIN_REPEAT_LENGTH = 50


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus labels. Null and empty texts are kept."""
    model = toxicity.fit_toxicity_model(
        tables.read(spark, sf_dir, "documents"), tables.read(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model, queries.DECISION_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the highest ID. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each cluster of near-duplicates. Documents with no words are kept."""
    return near_dedup.drop_near_duplicates(docs, scheme=NEAR_DEDUP_SCHEME)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long spans that occurred earlier, update ``n_chars`` and drop documents that lose all their words."""
    n_words_col, n_removed_col = (
        unique_column_name(docs, name) for name in ("n_words", "n_removed")
    )
    deduped_df = substring_dedup.remove_duplicate_spans(
        docs, count_cols=(n_words_col, n_removed_col), min_words=MIN_REPEAT_LENGTH
    )
    is_modified = col(n_removed_col) > 0
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
    return deduped_df.where(
        ~is_modified | (col(n_removed_col) < col(n_words_col))
    ).drop(n_words_col, n_removed_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs and its position in a 2,048-token sequence.

    Null or empty text yields one chunk with only the EOS token. ``packing.assemble_sequences`` concatenates the chunks.
    """
    return packing.pack(queries.document_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory."""
    docs = tables.read(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
