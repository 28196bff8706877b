"""Near-duplicate clustering with MinHash LSH, odd sketch filtering and exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. The rest are grouped into *buckets*, one per
band key. Each bucket is split into blocks of bounded size, and a pair of blocks forms a *tile*, the unit of
work. Candidate pairs are only materialized within a task. They are filtered by sketch, and only the remaining
documents are joined to their texts. Verification skips pairs that are already connected, so a tile emits
fewer edges than it has documents.

An oversized bucket is almost always a single cluster of near duplicates. Its most central member is compared
with all others first, which connects the cluster in linear time. Only members outside that cluster are then
compared with the whole bucket, so bucket size is never capped and no connection is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from arpent.llm.arrays import (
    RaggedArray,
    lists_to_ragged,
    lengths_to_row_indices,
    batch_slices,
    ranges,
    text_bytes,
)
from arpent.llm.bloom import BloomFilter, bloom_join, bloom_anti_join
from arpent.llm.odd_sketch import SUMMARY_TYPE, SketchConfig
from arpent.llm.tasks import make_arrow_udf, select_texts_with_id, map_groups, stage
from arpent.plans.components import connected_components, with_component
from arpent.plans.stages import spread

# Target number of documents per block. A long document counts once per _SHINGLES_PER_LOAD shingles.
BLOCK_LOAD = 256
_SHINGLES_PER_LOAD = 4096

_PAIRS_AT_ONCE = 2**16
_TILE = ["bucket", "low_block", "high_block"]


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    scheme: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Cluster near duplicates and return each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents match if the Jaccard similarity of their ASCII-lowercased word shingle sets is at least
    ``scheme.threshold``. ``component_id`` is the minimum id in the connected component, and that document
    is kept. A text shorter than the shingle size yields one shingle. A null or blank text yields none and
    never matches. Repeated rows get the same result, and rows with a null id are omitted.
    """
    texts = select_texts_with_id(docs, id_col, text_col)
    summarize_udf = make_arrow_udf(docs.sparkSession, scheme.summarize, SUMMARY_TYPE)
    summaries = stage(
        spread(texts)
        .select("id", summarize_udf("text").alias("summary"))
        .select("id", "summary.*")
    )

    non_empty = summaries.where(col("n_shingles") > 0)
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("id").alias("twin"), count("*").alias("count")
    )
    digest_matches = bloom_join(
        non_empty.select("id", "digest"),
        stage(digest_groups.where(col("count") > 1)),
        "digest",
    )
    duplicates = stage(
        digest_matches.where(col("id") != col("twin"))
        .groupBy("id")
        .agg(F.min("twin").alias("twin"))
    )
    components = _find_duplicate_components(
        bloom_anti_join(non_empty, duplicates, "id"), summaries, texts, scheme
    )

    shingle_counts = summaries.select("id", "n_shingles").join(duplicates, "id", "left")
    labelled = with_component(
        shingle_counts.withColumn("twin", coalesce("twin", "id")),
        "twin",
        components,
        "component_id",
    )
    is_kept = (col("id") == col("component_id")).alias("kept")
    return labelled.select(
        col("id").alias(id_col), "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    scheme: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Drop the duplicates found by ``find_near_duplicates``, preserving all columns and rows with a null id."""
    duplicate_ids = stage(
        find_near_duplicates(docs, id_col, text_col, scheme)
        .where(~col("kept"))
        .select(id_col)
    )
    return bloom_anti_join(docs, duplicate_ids, id_col)


def _find_duplicate_components(
    distinct_summaries: DataFrame,
    summaries: DataFrame,
    texts: DataFrame,
    scheme: SketchConfig,
) -> DataFrame:
    load = ceil(col("n_shingles") / _SHINGLES_PER_LOAD).alias("load")
    band_entries = distinct_summaries.select(
        "id", load, posexplode("bands").alias("band", "bucket")
    )
    buckets = band_entries.groupBy("bucket").agg(
        count("*").alias("count"), (F.sum("load") > BLOCK_LOAD).alias("crowded")
    )
    members = stage(
        bloom_join(band_entries, stage(buckets.where(col("count") > 1)), "bucket")
    )
    members = stage(_deduplicate_buckets(members))
    find_edges = partial(
        _find_similar_pairs, summaries=summaries, texts=texts, scheme=scheme
    )

    oversized = members.where("crowded")
    if oversized.isEmpty():
        return connected_components(
            find_edges(members.withColumns({"label": col("id"), "probes": lit(True)}))
        )

    with_centrality = oversized.withColumn(
        "company", F.sum("count").over(Window.partitionBy("id"))
    )
    centres = stage(
        with_centrality.groupBy("bucket").agg(
            F.max(struct("company", "id"))["id"].alias("centre")
        )
    )
    is_centre = col("id") == col("centre")
    centre_edges = find_edges(
        oversized.join(centres, "bucket").withColumns(
            {"label": col("id"), "probes": is_centre}
        )
    )

    initial_components = stage(connected_components(centre_edges))
    centre_components = with_component(centres, "centre", initial_components, "core")
    labelled = with_component(members, "id", initial_components, "label").join(
        centre_components, "bucket", "left"
    )
    remaining_edges = find_edges(
        stage(labelled.withColumn("probes", ~col("label").eqNullSafe(col("core"))))
    )
    return connected_components(centre_edges.unionByName(remaining_edges))


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Deduplicate buckets with identical members, keeping the earliest band, where their pairs are compared.

    Near duplicates collide in most bands, and each band would otherwise fetch their sketches again. Oversized
    buckets pass through unchanged, so a collected member list never exceeds the block size.
    """
    member_list = sort_array(
        collect_list(struct("id", "load", "count", "crowded"))
    ).alias("members")
    buckets = members.where(~col("crowded")).groupBy("bucket", "band").agg(member_list)
    unique_buckets = buckets.groupBy("members").agg(
        F.min("band").alias("band"), min_by("bucket", "band").alias("bucket")
    )
    return members.where("crowded").unionByName(
        unique_buckets.select("bucket", "band", inline("members"))
    )


def _find_similar_pairs(
    members: DataFrame, summaries: DataFrame, texts: DataFrame, scheme: SketchConfig
) -> DataFrame:
    """Find edges by comparing each row with ``probes`` set to the rows in its bucket with a different ``label``."""
    member_summaries, _ = BloomFilter.of_keys(members, col("id")).split(
        summaries, col("id")
    )
    sketches = member_summaries.select("id", "n_shingles", "sketch", "bands")
    earlier_bands = F.slice("bands", 1, col("band")).alias("earlier_bands")
    with_sketches = _build_block_pairs(members).join(sketches, "id")
    tiles = with_sketches.select(
        *_TILE, "block", "id", "label", "n_shingles", "sketch", earlier_bands
    )
    settings = {"scheme": scheme, "least_estimate": scheme.least_estimate()}

    candidates = stage(
        map_groups(
            tiles,
            _TILE,
            partial(_filter_candidate_rows, **settings),
            tiles.schema.simpleString(),
            ["block"],
        )
    )
    with_texts = bloom_join(texts, candidates, "id")
    edges = map_groups(
        with_texts,
        _TILE,
        partial(_verify_candidate_pairs, **settings),
        "a bigint, b bigint",
        ["block", "id"],
    )
    return stage(edges).withColumn("near", greatest("a", "b"))


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Hash each bucket's probe rows into its first blocks and the rest into later ones, then pair the blocks."""
    n_probe_blocks = col("n_probing")
    n_non_probe_blocks = col("n_resting")
    loads = (
        F.sum(when(col("probes") == is_probe, col("load")).otherwise(0))
        for is_probe in (True, False)
    )
    n_blocks = (ceil(load / BLOCK_LOAD) for load in loads)
    bucket_stats = members.groupBy("bucket").agg(
        *n_blocks, F.min("label") != F.max("label")
    )
    mixed_buckets = stage(
        bucket_stats.toDF("bucket", "n_probing", "n_resting", "mixed").where("mixed")
    )

    id_hash, block = xxhash64("id"), col("block")
    assigned_block = when(col("probes"), pmod(id_hash, n_probe_blocks)).otherwise(
        n_probe_blocks + pmod(id_hash, n_non_probe_blocks)
    )
    n_partners = when(col("probes"), n_probe_blocks + n_non_probe_blocks).otherwise(
        n_probe_blocks
    )
    paired = members.join(mixed_buckets, "bucket").withColumn("block", assigned_block)
    paired = paired.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
    return paired.withColumns(
        {"low_block": least(block, "partner"), "high_block": greatest(block, "partner")}
    )


def _find_candidate_pairs(
    tiles: pa.RecordBatch,
    offsets: np.ndarray,
    scheme: SketchConfig,
    least_estimate: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs that pass the odd sketch filter, each only in its first matching band."""
    block, low_block, high_block, label, size = (
        tiles[name].to_numpy()
        for name in ("block", "low_block", "high_block", "label", "n_shingles")
    )
    sketches = (
        text_bytes(tiles["sketch"]).values.view(np.uint64).reshape(len(tiles), -1)
    )
    earlier_bands = lists_to_ragged(tiles["earlier_bands"])
    tile_index = lengths_to_row_indices(np.diff(offsets))
    n_earlier = earlier_bands.lengths
    tile_end = offsets[tile_index + 1]
    high_start = (
        tile_end
        - np.add.reduceat(block == high_block, offsets[:-1], dtype=np.int64)[tile_index]
    )
    first_partner = np.maximum(high_start, np.arange(len(tiles)) + 1)
    n_partners = np.where(block == low_block, tile_end - first_partner, 0)

    for batch in batch_slices(n_partners, _PAIRS_AT_ONCE):
        a = batch.start + lengths_to_row_indices(n_partners[batch])
        b = ranges(first_partner[batch], n_partners[batch])
        passes_size_filter = np.minimum(
            size[a], size[b]
        ) + 1 > scheme.threshold * np.maximum(size[a], size[b])
        a, b = np.compress(passes_size_filter & (label[a] != label[b]), [a, b], axis=1)
        hamming_distance = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1)
        a, b = np.compress(
            scheme.estimate(hamming_distance) >= least_estimate, [a, b], axis=1
        )
        already_compared = lengths_to_row_indices(n_earlier[a])[
            earlier_bands.take(a).values == earlier_bands.take(b).values
        ]
        yield np.delete(a, already_compared), np.delete(b, already_compared)


def _filter_candidate_rows(
    tiles: pa.RecordBatch, offsets: np.ndarray, **settings
) -> Iterator[pa.RecordBatch]:
    """Keep the rows that belong to at least one candidate pair."""
    is_candidate = np.zeros(len(tiles), bool)
    for a, b in _find_candidate_pairs(tiles, offsets, **settings):
        is_candidate[a] = is_candidate[b] = True
    yield tiles.filter(is_candidate)


def _verify_candidate_pairs(
    tiles: pa.RecordBatch,
    offsets: np.ndarray,
    scheme: SketchConfig,
    least_estimate: float,
) -> Iterator[pa.RecordBatch]:
    """Verify candidates by exact Jaccard similarity, using union-find to skip pairs that are already connected."""
    shingle_hashes = scheme.shingle_sets(tiles["text"])
    encoded = pa.array(shingle_hashes.values).dictionary_encode()
    shingle_sets = RaggedArray(
        encoded.indices.to_numpy().astype(np.intp), shingle_hashes.offsets
    )
    sizes = shingle_hashes.lengths.tolist()
    ids = tiles["id"].to_pylist()
    labels = tiles["label"].to_pylist()
    threshold_num, threshold_denom = Fraction(str(scheme.threshold)).as_integer_ratio()
    marked_by = np.full(len(encoded.dictionary), -1)
    marked_row = -1
    parent = {label: label for label in labels}
    edges = []

    def find_root(label: int) -> int:
        while parent[label] != label:
            parent[label] = label = parent[parent[label]]
        return label

    for left_rows, right_rows in _find_candidate_pairs(
        tiles, offsets, scheme, least_estimate
    ):
        for a, b in zip(left_rows.tolist(), right_rows.tolist()):
            root_a = find_root(labels[a])
            root_b = find_root(labels[b])
            if root_a == root_b:
                continue
            if marked_row != a:
                marked_by[shingle_sets.row(a)] = marked_row = a
            intersection_size = int(
                np.count_nonzero(marked_by[shingle_sets.row(b)] == a)
            )
            if intersection_size * threshold_denom >= threshold_num * (
                sizes[a] + sizes[b] - intersection_size
            ):
                parent[root_b] = root_a
                edges.append((ids[a], ids[b]))
    yield pa.record_batch(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))
