"""Encodes a corpus to token IDs and decodes it, matching the output of the ``tokenizers`` package.

Spark counts words across the corpus and precomputes BPE merges for the most frequent ones. These are compiled
into a lexicon that every executor memory-maps. Encoding then needs no shuffle: each distinct word in a batch is
looked up, and the few misses fall back to the merge rules. The lexicon therefore only affects performance.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2, make_valid_utf8

from arpent import folders
from arpent.llm.arrays import RaggedArray, lists_to_ragged, text_bytes
from arpent.llm.bpe.lexicon import Lexicon
from arpent.llm.bpe.vocabulary import Vocabulary
from arpent.llm.tasks import make_arrow_udf, map_partitions, stage, text_or_empty
from arpent.plans.stages import spread

MAX_LEXICON_WORDS = 2**18

_MAX_LEXICON_WORD_LENGTH = 48
_MAX_BUFFERED_COUNTS = 2**19


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Codec:
    """A vocabulary and the name of a lexicon file distributed to the executors of a running application."""

    vocabulary: Vocabulary
    lexicon_name: str

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        text_col: str = "text",
        lexicon_words: int = MAX_LEXICON_WORDS,
    ) -> Codec:
        """Build a codec with a lexicon of the most frequent words in ``docs``. The codec can encode any text.

        ``lexicon_words`` limits the number of words collected to the driver and sent to executors.
        """
        spark = docs.sparkSession
        texts = spread(docs.select(text_or_empty(text_col).alias("text")))
        task_counts_df = map_partitions(
            texts, partial(_count_words, vocabulary), "word binary, count bigint"
        )
        counts_df = stage(
            task_counts_df.groupBy("word")
            .agg(F.sum("count").alias("count"))
            .where(col("count") > 1)
        )

        merge_udf = make_arrow_udf(
            spark,
            lambda words: vocabulary.merge(text_bytes(words)).to_lists(),
            "array<int>",
        )
        frequent_df = counts_df.where(
            col("count") > _find_count_cutoff(counts_df, lexicon_words)
        )
        entries = (
            frequent_df.select("word", merge_udf("word").alias("ids"))
            .toArrow()
            .sort_by("word")
        )
        lexicon = Lexicon.compile(
            entries["word"].to_pylist(),
            lists_to_ragged(entries["ids"].combine_chunks()),
        )

        path = folders.new_scratch_path(spark, "lexicon") + ".arrow"
        folders.write_file(spark, path, lexicon.to_bytes())
        spark.sparkContext.addFile(path)
        return cls(vocabulary, path.rpartition("/")[2])

    def encode(
        self, docs: DataFrame, text_col: str = "text", ids_col: str = "ids"
    ) -> DataFrame:
        """Add a column of token IDs, without adding BOS or EOS tokens. Null and empty texts yield empty lists."""
        vocabulary = self.vocabulary
        lexicon_name = self.lexicon_name

        def encode_batch(texts: pa.Array) -> pa.Array:
            return encode_texts(
                texts, vocabulary, Lexicon.open(SparkFiles.get(lexicon_name))
            )

        encode_udf = make_arrow_udf(docs.sparkSession, encode_batch, "array<int>")
        return spread(docs).withColumn(
            ids_col, encode_udf(make_valid_utf8(text_or_empty(text_col)))
        )

    def decode(
        self, df: DataFrame, ids_col: str = "ids", text_col: str = "text"
    ) -> DataFrame:
        """Add a column with the decoded text of each list of token IDs.

        A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8
        is replaced with U+FFFD.
        """
        decode_udf = make_arrow_udf(df.sparkSession, self.vocabulary.decode, "string")
        return df.withColumn(text_col, decode_udf(ids_col))


def encode_texts(texts: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon) -> pa.Array:
    """Return the token IDs for each text in a batch."""
    words, text_offsets = vocabulary.split(texts)
    dict_encoded = words.dictionary_encode()
    unique_words = text_bytes(dict_encoded.dictionary)
    entries = lexicon.find(unique_words)
    hits = np.flatnonzero(entries >= 0)
    misses = np.flatnonzero(entries < 0)
    id_chunks = [
        lexicon.ids_of(entries[hits]).to_lists(),
        vocabulary.merge(unique_words.take(misses)).to_lists(),
    ]
    inverse_order = np.argsort(np.concatenate([hits, misses]), kind="stable")
    ids = lists_to_ragged(
        pa.concat_arrays(id_chunks).take(inverse_order).take(dict_encoded.indices)
    )
    return RaggedArray(ids.values, ids.offsets[text_offsets]).to_lists()


def _count_words(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts across a task's batches, flushing the buffer when it grows too large."""
    buffer = pa.table(
        {"word": pa.array([], pa.binary()), "count": pa.array([], pa.int64())}
    )
    for batch in batches:
        words, _ = vocabulary.split(batch["text"])
        counts = pa.table(words.value_counts().flatten(), schema=buffer.schema)
        counts = counts.filter(
            pc.less_equal(pc.binary_length(counts["word"]), _MAX_LEXICON_WORD_LENGTH)
        )
        buffer = pa.concat_tables([buffer, counts])
        if len(buffer) > 2 * _MAX_BUFFERED_COUNTS:
            buffer = _sum_word_counts(buffer)
            if len(buffer) > _MAX_BUFFERED_COUNTS:
                yield from buffer.to_batches()
                buffer = buffer.schema.empty_table()
    yield from _sum_word_counts(buffer).to_batches()


def _sum_word_counts(counts: pa.Table) -> pa.Table:
    dict_encoded = counts["word"].combine_chunks().dictionary_encode()
    totals = np.bincount(dict_encoded.indices.to_numpy(), counts["count"].to_numpy())
    return pa.table(
        [dict_encoded.dictionary, totals.astype(np.int64)], schema=counts.schema
    )


def _find_count_cutoff(counts: DataFrame, limit: int) -> int:
    """Return the lowest count that at most ``limit`` words exceed, using a histogram of at most 2,000 bins."""
    bins = counts.groupBy(floor(32 * log2("count"))).agg(
        F.max("count").alias("top"), count("*").alias("n_words")
    )
    for max_count, n_words in sorted(
        bins.select("top", "n_words").collect(), reverse=True
    ):
        limit -= n_words
        if limit < 0:
            return max_count
    return 0
