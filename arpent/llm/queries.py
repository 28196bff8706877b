"""Predefined queries that run each operator on a full corpus table and return per-row results."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_replace, sha2, size, trim

from arpent import folders
from arpent.llm import (
    chat,
    embedding_dedup,
    exact_dedup,
    near_dedup,
    packing,
    quality,
    substring_dedup,
    tables,
    toxicity,
)
from arpent.llm.arrays import lists_to_ragged
from arpent.llm.bpe.codec import Codec, get_tokenizer_path
from arpent.llm.bpe.vocabulary import load_vocabulary
from arpent.llm.labelled import in_fold
from arpent.llm.odd_sketch import SketchConfig
from arpent.llm.tasks import make_arrow_udf, text_or_empty
from arpent.llm.warc import pages

# Minimum score for a positive prediction, and the token id appended to each packed document.
DECISION_SCORE = 0.3
END_OF_DOCUMENT = 1


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read them back and index them."""
    archive_dir = folders.new_scratch_path(spark, "archives")
    pages.archive_pages(tables.read(spark, sf_dir, "pages"), archive_dir)
    return pages.index_archive(spark, archive_dir)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring ASCII case, and mark the largest id in each group as kept."""
    return exact_dedup.find_exact_duplicates(tables.read(spark, sf_dir, "documents"))


EXACT_COPIES_SQL = """
WITH hashed AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, digest AS text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY digest)
"""


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents transitively by a Jaccard similarity of at least 0.85 on three-word shingles."""
    sketch_config = SketchConfig(shingle_words=3, threshold=0.85)
    return near_dedup.find_near_duplicates(
        tables.read(spark, sf_dir, "documents"), scheme=sketch_config
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 20-word span that occurred earlier, and hash the remaining words of each document."""
    deduplicated = substring_dedup.remove_duplicate_spans(
        tables.read(spark, sf_dir, "documents"), min_words=20
    )
    normalized_text = trim(
        regexp_replace(text_or_empty("text"), r"[\x20\x09-\x0D]+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS complete
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word,
           complete AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, excluding duplicates and prefixes of other conversations."""
    return chat.format_conversations(tables.read(spark, sf_dir, "conversations"))


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster embeddings transitively by a cosine similarity of at least 0.95."""
    return embedding_dedup.find_near_duplicate_vectors(
        tables.read(spark, sf_dir, "embeddings")
    ).verdicts


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a toxicity model on 75% of the labels and score every document."""
    docs = tables.read(spark, sf_dir, "documents")
    held_out = in_fold("doc_id", 2, 4)
    model = toxicity.fit_toxicity_model(
        docs, tables.read(spark, sf_dir, "labels").where(~held_out)
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), held_out)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a quality model on 80% of the labels and score every document."""
    docs = tables.read(spark, sf_dir, "documents")
    held_out = in_fold("doc_id", 0, 5)
    model = quality.fit_quality_model(
        docs, tables.read(spark, sf_dir, "labels").where(~held_out)
    )
    return _select_predictions(quality.score_quality(docs, model), held_out)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, then hash the token ids and the decoded text."""
    docs = tables.read(spark, sf_dir, "documents").select("doc_id", "text")
    codec = Codec.for_corpus(docs, load_vocabulary(get_tokenizer_path()))
    return codec.decode(codec.encode(docs)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        make_arrow_udf(spark, _sha256_of_ids, "string")("ids").alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return each piece with a checksum of its token ids."""
    pieces = document_pieces(tables.read(spark, sf_dir, "documents"))
    checksum = make_arrow_udf(spark, _crc32_of_ids, "bigint")("ids")
    packed_pieces = packing.pack(pieces.withColumn("ids_crc32", checksum).drop("ids"))
    return packed_pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents, append ``END_OF_DOCUMENT`` to each, and split them into pieces for packing."""
    texts = docs.select("doc_id", "text")
    encoded = Codec.for_corpus(texts, load_vocabulary(get_tokenizer_path())).encode(
        texts
    )
    with_end_token = encoded.select(
        "doc_id", concat("ids", lit([END_OF_DOCUMENT])).alias("ids")
    )
    return packing.split_examples(with_end_token).withColumnRenamed(
        "n_tokens", "doc_tokens"
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _encode_little_endian(ids: pa.Array) -> Iterator[bytes]:
    ragged_ids = lists_to_ragged(ids)
    return (ragged_ids.row(row).astype("<u4").tobytes() for row in range(len(ids)))


def _sha256_of_ids(ids: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(id_bytes).hexdigest()
            for id_bytes in _encode_little_endian(ids)
        ],
        pa.string(),
    )


def _crc32_of_ids(ids: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.crc32(id_bytes) for id_bytes in _encode_little_endian(ids)], pa.int64()
    )
