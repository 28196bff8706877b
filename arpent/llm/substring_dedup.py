"""Substring deduplication using seed-and-extend matching.

1. *Anchor.* Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the word n-gram with the minimum hash
   in every window. Identical windows select the same anchor, so no window-length duplicate is missed.
2. *Seed.* Each occurrence of an anchor is joined only to its first occurrence, avoiding an all-pairs join.
3. *Extend.* Seeds aligned with the same source are grouped into candidate spans. Only those spans are
   extracted from the two documents, and each seed is extended left and right while the words match.
4. *Reseed.* A window not covered by its extended seed may still duplicate another occurrence, which is
   then unresolved for the same reason. A second join on the full window hash resolves these windows.

A word is therefore reported if and only if it lies in a window that also occurs earlier in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from arpent.llm.arrays import (
    RaggedArray,
    gather,
    lengths_to_offsets,
    lengths_to_row_indices,
    batch_slices,
    ranges,
    to_struct_array,
    text_bytes,
)
from arpent.llm.bloom import BloomFilter, bloom_join
from arpent.llm.tasks import (
    BATCH_BYTES,
    make_arrow_udf,
    select_texts_with_id,
    map_batches,
    stage,
    text_or_empty,
    unique_column_name,
)
from arpent.llm.words import hash_ngrams, split_words

# Bucket width in words for grouping seeds into spans, and the target number of spans per copy of a text.
STRETCH_WORDS = 512
STRETCHES_PER_ROW = 2048

_STRETCH = ["id", "source_id", "shift", "start", "end"]
_STRETCH_SCHEMA = "id bigint, source_id bigint, shift bigint, start bigint, end bigint"
_CUT_TYPE = "struct<text: binary, n_words: bigint, n_removed: bigint>"


def find_duplicate_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    min_words: int = 50,
    anchor_words: int = 8,
) -> DataFrame:
    """Return the spans of at least ``min_words`` words that duplicate an earlier span.

    Each row has the document id, ``start`` and ``end`` (zero-based word offsets, end exclusive), ``source_id``
    and ``source_start``. Earlier means in a document with a smaller id, or at a lower offset in the same one.
    Matches aligned with one source are merged into maximal spans; those from different sources may overlap.
    Words are compared without normalization. Null and short texts produce no spans, duplicate rows do not
    match each other, and rows with a null id are ignored. ``anchor_words`` only affects performance.
    """
    if min(min_words, anchor_words) < 1:
        raise ValueError("min_words and anchor_words must be at least 1.")
    window_params = {"window": min_words, "anchor_words": min(anchor_words, min_words)}
    texts = select_texts_with_id(docs, id_col, text_col)

    anchors = map_batches(
        texts,
        partial(_extract_anchors, **window_params),
        "anchor bigint, id bigint, start bigint",
    )
    candidates = _add_span_text(
        _group_seeds_into_spans(
            _find_seed_matches(anchors, ["anchor"]), **window_params
        ),
        texts,
    )
    extended = stage(
        map_batches(
            candidates,
            partial(_extend_seed_matches, **window_params),
            f"{_STRETCH_SCHEMA}, anchor bigint, window bigint",
        )
    )

    is_unresolved = col("window").isNotNull()
    reseeded = _find_seed_matches(
        extended.where(is_unresolved), ["anchor", "window"]
    ).withColumn("end", col("start") + min_words)
    duplicates = _merge_overlapping_matches(
        extended.where(~is_unresolved).select(*_STRETCH).unionByName(reseeded)
    )
    source_start = (col("start") + col("shift")).alias("source_start")
    return duplicates.select(
        col("id").alias(id_col), "start", "end", "source_id", source_start
    )


def remove_duplicate_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_cols: tuple[str, str] = ("n_words", "n_removed"),
    **options,
) -> DataFrame:
    """Remove duplicate spans from each text, and add the original and removed word counts.

    ``options`` are passed to ``find_duplicate_spans``. Each word is removed with its trailing whitespace,
    and the rest of the text is unchanged. All rows are returned, and null texts stay null.
    """
    spans_col = unique_column_name(docs, "spans")
    result_col = unique_column_name(docs, "cut")
    duplicates = find_duplicate_spans(docs, id_col, text_col, **options)
    spans_by_doc = stage(
        duplicates.groupBy(id_col).agg(
            collect_list(struct("start", "end")).alias(spans_col)
        )
    )
    remove_spans_udf = make_arrow_udf(docs.sparkSession, _remove_spans, _CUT_TYPE)
    deduplicated = bloom_join(docs, spans_by_doc, id_col, "left").withColumn(
        result_col, remove_spans_udf(text_or_empty(text_col), spans_col)
    )
    text = when(col(text_col).isNotNull(), col(result_col)["text"].cast("string"))
    counts = dict(
        zip(count_cols, (col(result_col)["n_words"], col(result_col)["n_removed"]))
    )
    return deduplicated.withColumns({text_col: text, **counts}).drop(
        spans_col, result_col
    )


def _find_seed_matches(anchors: DataFrame, keys: list[str]) -> DataFrame:
    """Join each later occurrence of an anchor to the first; ``start + shift`` is the position in the source."""
    position = struct("id", "start")
    join_key = struct(*keys)
    first_occurrences = anchors.groupBy(*keys).agg(
        F.min(position).alias("first"), count("*").alias("count")
    )
    duplicate_anchors = stage(first_occurrences.where(col("count") > 1).drop("count"))
    candidates, _ = BloomFilter.of_keys(duplicate_anchors, join_key).split(
        anchors, join_key
    )
    later_occurrences = candidates.join(duplicate_anchors, keys).where(
        position > col("first")
    )
    shift = col("first.start") - col("start")
    return later_occurrences.select(
        "id", col("first.id").alias("source_id"), shift.alias("shift"), "start"
    )


def _group_seeds_into_spans(
    seeds: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Group nearby seeds with the same source and shift into a span that covers all their windows."""
    grouped = seeds.groupBy(
        "id", "source_id", "shift", floor(col("start") / STRETCH_WORDS)
    )
    start = greatest(F.min("start") - (window - anchor_words), lit(0))
    return stage(
        grouped.agg(
            start.alias("start"), (F.max("start") + window).alias("end")
        ).select(*_STRETCH)
    )


def _add_span_text(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each span's text from its own document (``ours``) and from the source document (``theirs``).

    To limit skew, a document referenced by many spans is salted across several rows.
    """
    sides = spans.withColumn("is_source", explode(lit([False, True])))
    requests = sides.withColumn(
        "holder", when(col("is_source"), col("source_id")).otherwise(col("id"))
    )
    n_parts = ceil(count("*") / STRETCHES_PER_ROW).alias("n_parts")
    hot_keys = stage(requests.groupBy("holder").agg(n_parts).where(col("n_parts") > 1))
    salt = pmod(xxhash64(*_STRETCH), col("n_parts")).alias("part")
    requested_spans = collect_list(struct(*_STRETCH, "is_source")).alias("wanted")
    grouped_requests = stage(
        requests.join(hot_keys, "holder", "left")
        .groupBy("holder", salt)
        .agg(requested_spans)
        .drop("part")
    )

    joined = bloom_join(
        texts.withColumnRenamed("id", "holder"), grouped_requests, "holder"
    )
    span_texts = map_batches(
        joined,
        _extract_span_text,
        f"{_STRETCH_SCHEMA}, is_source boolean, words binary",
    )
    doc_text, source_text = (
        F.max(when(col("is_source") == is_source, col("words")))
        for is_source in (False, True)
    )
    return span_texts.groupBy(*_STRETCH).agg(
        doc_text.alias("ours"), source_text.alias("theirs")
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches with the same document, source and shift."""
    alignment_keys = ["id", "source_id", "shift"]
    window_spec = Window.partitionBy(*alignment_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = matches.withColumn("after_gap", col("start") > prev_max_end)
    runs = gaps.withColumn("run", count_if("after_gap").over(window_spec))
    return runs.groupBy(*alignment_keys, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


def _anchor_hashes(hashes: np.ndarray, anchor_words: int) -> np.ndarray:
    """Hash each candidate anchor. Those with the same first and last word sort last, so are rarely selected.

    Runs of a single word are common throughout a corpus, but rarely extend to a full match.
    """
    ngram_hashes = hash_ngrams(hashes, anchor_words)
    has_equal_ends = hashes[: len(ngram_hashes)] == hashes[anchor_words - 1 :]
    return (ngram_hashes >> 1) | (has_equal_ends.astype(np.uint64) << 63)


def _winnow(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``span`` hashes, taking the leftmost on ties."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < span:
        step = min(width, span - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _extract_anchors(
    batch: pa.RecordBatch, window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    words = split_words(text_bytes(batch["text"]))
    ngram_hashes = _anchor_hashes(words.hashes(), anchor_words)
    min_positions = _winnow(ngram_hashes, window - anchor_words + 1)[
        words.window_starts(window)
    ]
    positions = min_positions[np.diff(min_positions, prepend=-1) != 0]
    row_indices = np.searchsorted(words.offsets, positions, "right") - 1
    anchors = ngram_hashes[positions].view(np.int64)
    yield pa.record_batch(
        {
            "anchor": anchors,
            "id": batch["id"].take(row_indices),
            "start": positions - words.offsets[row_indices],
        }
    )


def _extract_span_text(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Extract the text of each requested span, clipped to the document bounds."""
    words = split_words(text_bytes(batch["text"]))
    spans = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
    row_indices = lengths_to_row_indices(batch["wanted"].value_lengths().to_numpy())
    base_offsets = words.offsets[row_indices] + spans["shift"].to_numpy() * spans[
        "is_source"
    ].to_numpy(zero_copy_only=False)
    bounds = [base_offsets + spans[field].to_numpy() for field in ("start", "end")]
    word_starts, word_ends = np.clip(
        bounds, words.offsets[row_indices], words.offsets[row_indices + 1]
    )
    nonempty = np.flatnonzero(word_starts < word_ends)
    byte_starts = words.starts[word_starts[nonempty]]
    byte_lengths = words.ends[word_ends[nonempty] - 1] - byte_starts
    for chunk in batch_slices(byte_lengths, BATCH_BYTES):
        span_texts = gather(words.data, byte_starts[chunk], byte_lengths[chunk])
        yield spans.take(nonempty[chunk]).append_column("words", span_texts.to_binary())


def _extend_seed_matches(
    batch: pa.RecordBatch, window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Extend the seeds in each candidate span, yielding the matches and then the unresolved windows."""
    doc_words, source_words = (
        split_words(text_bytes(batch[side])) for side in ("ours", "theirs")
    )
    # Words aligned beyond either end of the source count as mismatches.
    n_before_source = np.maximum(
        -batch["start"].to_numpy() - batch["shift"].to_numpy(), 0
    )
    doc_hashes = doc_words.hashes()
    n_aligned = np.clip(doc_words.counts - n_before_source, 0, source_words.counts)
    source_hashes = ~doc_hashes
    source_hashes[ranges(doc_words.offsets[:-1] + n_before_source, n_aligned)] = (
        source_words.hashes()[ranges(source_words.offsets[:-1], n_aligned)]
    )

    anchors = _anchor_hashes(doc_hashes, anchor_words)
    window_starts = doc_words.window_starts(window)
    seeds = _winnow(anchors, window - anchor_words + 1)[window_starts]
    is_shared = anchors[seeds] == _anchor_hashes(source_hashes, anchor_words)[seeds]
    window_starts = window_starts[is_shared]
    seeds = seeds[is_shared]

    row_indices = lengths_to_row_indices(doc_words.counts)[seeds]
    mismatches = np.concatenate(
        [[-1], np.flatnonzero(doc_hashes != source_hashes), [len(doc_hashes)]]
    )
    next_mismatch = np.searchsorted(mismatches, seeds)
    match_starts = np.maximum(
        mismatches[next_mismatch - 1] + 1, doc_words.offsets[row_indices]
    )
    match_ends = np.minimum(
        mismatches[next_mismatch], doc_words.offsets[row_indices + 1]
    )
    is_covered = (match_starts <= window_starts) & (
        window_starts + window <= match_ends
    )
    doc_offsets = (batch["start"].to_numpy() - doc_words.offsets[:-1])[row_indices]

    def build_span_batch(
        indices: np.ndarray, start: np.ndarray, end: np.ndarray, **hash_cols
    ) -> pa.RecordBatch:
        key_cols = {
            name: batch[name].take(row_indices[indices])
            for name in ("id", "source_id", "shift")
        }
        offsets = doc_offsets[indices]
        return pa.record_batch(
            {
                **key_cols,
                "start": start[indices] + offsets,
                "end": end[indices] + offsets,
                **hash_cols,
            }
        )

    matched = np.flatnonzero(is_covered)
    matched = matched[np.diff(match_starts[matched], prepend=-1) != 0]
    null_hashes = pa.nulls(len(matched), pa.int64())
    yield build_span_batch(
        matched, match_starts, match_ends, anchor=null_hashes, window=null_hashes
    )

    unresolved = np.flatnonzero(~is_covered)
    anchor_hashes = anchors[seeds[unresolved]]
    window_hashes = hash_ngrams(doc_hashes, window)[window_starts[unresolved]]
    yield build_span_batch(
        unresolved,
        window_starts,
        window_starts + window,
        anchor=anchor_hashes.view(np.int64),
        window=window_hashes.view(np.int64),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    content = text_bytes(texts)
    words = split_words(content)
    span_rows = lengths_to_row_indices(spans.value_lengths().fill_null(0).to_numpy())
    flat_spans = spans.flatten()

    def count_boundaries(field: str) -> np.ndarray:
        positions = np.minimum(
            words.offsets[span_rows] + flat_spans.field(field).to_numpy(),
            words.offsets[span_rows + 1],
        )
        return np.bincount(positions, minlength=len(words.starts) + 1)

    removed = np.flatnonzero(
        np.cumsum(count_boundaries("start") - count_boundaries("end"))
    )
    word_rows = np.searchsorted(words.offsets, removed, "right") - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[removed + 1],
        content.offsets[word_rows + 1],
    )
    n_bytes = byte_ends - words.starts[removed]
    n_removed_before = np.searchsorted(removed, words.offsets)
    remaining_bytes = np.delete(words.data, ranges(words.starts[removed], n_bytes))
    text = RaggedArray(
        remaining_bytes, content.offsets - lengths_to_offsets(n_bytes)[n_removed_before]
    ).to_binary()
    return to_struct_array(
        text=text, n_words=words.counts, n_removed=np.diff(n_removed_before)
    )
