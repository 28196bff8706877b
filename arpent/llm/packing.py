"""Pack tokenized examples into training sequences under three capacity constraints.

Each sequence has a limit on total tokens, segments and loss tokens, which makes this a vector bin packing
problem. Sequences are filled one at a time by greedily choosing the example whose demand vector has the largest
weighted dot product with the remaining capacity (Panigrahy, Talwar, Uyeda and Wieder, 2011), so an example
with a long prompt tends to be packed with one with a long response. Examples are hash-partitioned into shards
of bounded size that are packed independently, at a cost of at most one partially filled sequence per shard.

Apply ``split_examples``, ``pack`` and ``assemble_sequences`` in that order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from arpent.errors import require_no_rows
from arpent.llm.tasks import stage, unique_column_name

PIECES_PER_SHARD = 4096

_PLACEMENT_SCHEMA = "file string, row bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one sequence. If ``loss_tokens`` is None, all tokens may contribute to the loss."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int | None = None

    def __post_init__(self) -> None:
        if min(self.capacity) < 1:
            raise ValueError("Every limit must be at least 1.")

    @property
    def capacity(self) -> tuple[int, int, int]:
        max_loss_tokens = (
            self.tokens
            if self.loss_tokens is None
            else min(self.tokens, self.loss_tokens)
        )
        return self.tokens, self.segments, max_loss_tokens


def split_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    id_col: str = "doc_id",
    ids_col: str = "ids",
    mask_col: str | None = None,
) -> DataFrame:
    """Split examples into pieces that each fit in a sequence.

    The result has the id, ``start``, ``length``, ``n_loss``, ``n_tokens`` and ``ids``. Examples that fit are
    left whole. Larger ones are split at a fixed stride, with every token in exactly one piece. ``start`` is
    the piece's token offset, and ``n_tokens`` is the length of the whole example.

    ``mask_col`` names a boolean array that marks loss tokens. It is split along with the ids and returned as
    ``loss_mask``, with null or missing entries treated as false. Without it, every token is a loss token.
    Examples with null or empty token ids produce no pieces. Duplicate rows and rows with a null id are
    processed normally.
    """
    max_tokens, _, max_loss_tokens = limits.capacity

    def count_loss_tokens(mask: Column) -> Column:
        return size(F.filter(mask, lambda has_loss: has_loss))

    columns = {"id": col(id_col), "ids": col(ids_col), "n_tokens": size(ids_col)}
    if mask_col:
        columns["loss_mask"] = transform(
            ids_col, lambda _, index: get(mask_col, index).eqNullSafe(True)
        )
    projected = examples.select(*(value.alias(name) for name, value in columns.items()))

    n_tokens = col("n_tokens")
    start = col("start")
    n_loss = count_loss_tokens(col("loss_mask")) if mask_col else n_tokens
    with_step = projected.withColumn(
        "step", when(n_loss <= max_loss_tokens, max_tokens).otherwise(max_loss_tokens)
    )
    starts = when(n_tokens > 0, sequence(lit(0), n_tokens - 1, "step"))
    array_slices = {
        name: F.slice(name, start + 1, col("step"))
        for name in ("ids", "loss_mask")
        if name in columns
    }
    return (
        with_step.withColumn("start", explode(starts))
        .withColumns(array_slices)
        .select(
            col("id").alias(id_col),
            start.cast("bigint"),
            size("ids").cast("bigint").alias("length"),
            (count_loss_tokens(col("loss_mask")) if mask_col else size("ids"))
            .cast("bigint")
            .alias("n_loss"),
            n_tokens.cast("bigint"),
            *array_slices,
        )
    )


def pack(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` by its ``length`` and ``n_loss``, preserving other columns.

    Pieces are contiguous from offset 0 in each sequence. Sequence ids are unique but not consecutive. A row
    hash assigns each piece to a shard and breaks ties, so the result does not depend on partitioning.
    Null or out-of-range sizes raise ``ConstraintViolation``; ``split_examples`` never produces them.

    Each shard is loaded in full outside Spark's managed memory, so it carries only piece sizes. The resulting
    placements are joined back to the staged rows, which can be arbitrarily wide.
    """
    max_tokens, _, max_loss_tokens = limits.capacity
    unassigned = pieces.drop("sequence_id", "offset")
    hash_col, file_col, row_col = (
        unique_column_name(unassigned, name) for name in ("lot", "file", "row")
    )
    hashable_cols = (
        f"`{name}`" for name, dtype in unassigned.dtypes if "map<" not in dtype
    )
    staged = stage(unassigned.withColumn(hash_col, xxhash64(*hashable_cols)))
    within_limits = col("length").between(1, max_tokens) & col("n_loss").between(
        0, max_loss_tokens
    )
    require_no_rows(
        staged.where(~within_limits.eqNullSafe(True)).select("length", "n_loss"),
        "A piece fits no sequence",
    )

    file_metadata = staged.metadataColumn("_metadata")
    with_row_keys = staged.withColumns(
        {file_col: file_metadata["file_name"], row_col: file_metadata["row_index"]}
    )
    sizes = with_row_keys.select(hash_col, file_col, row_col, "length", "n_loss").toDF(
        "lot", "file", "row", "length", "n_loss"
    )

    n_shards = staged.count() // pieces_per_shard + 1
    shard_id = pmod("lot", lit(n_shards))
    if (
        not sizes.groupBy(shard_id)
        .count()
        .where(col("count") > 2 * pieces_per_shard)
        .isEmpty()
    ):
        # Many identical rows share a hash and skew a shard. Shard by staged file name and row index instead.
        shard_id = pmod(xxhash64("file", "row"), lit(n_shards))
    shards = sizes.withColumn("shard", shard_id).groupBy("shard")
    placements = shards.applyInArrow(
        lambda shard: _pack_shard(shard, limits, n_shards), _PLACEMENT_SCHEMA
    )
    return with_row_keys.join(
        placements.toDF(file_col, row_col, "sequence_id", "offset"), [file_col, row_col]
    ).drop(hash_col, file_col, row_col)


def assemble_sequences(
    packed_pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``segment_lengths``, ``ids`` and ``loss_mask``.

    A sequence is padded to the token limit unless its length is a power of two. Padding is masked from the loss.
    """
    mask = (
        col("loss_mask")
        if "loss_mask" in packed_pieces.columns
        else array_repeat(lit(True), size("ids"))
    )
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "ids", mask.alias("loss_mask")))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("used")
    )
    n_padding = (
        when(bit_count("used") == 1, 0)
        .otherwise(limits.tokens - col("used"))
        .cast("int")
    )

    def flatten_and_pad(name: str, pad_value: int | bool) -> Column:
        return concat(
            flatten(col("pieces")[name]), array_repeat(lit(pad_value), n_padding)
        ).alias(name)

    lengths = col("pieces")["length"].alias("segment_lengths")
    return sequences.select(
        "sequence_id",
        lengths,
        flatten_and_pad("ids", pad_id),
        flatten_and_pad("loss_mask", False),
    )


def bin_pack_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its offset within that bin, measured in the first resource.

    ``demands`` has one row per resource. Each resource is weighted by its share of the total demand.
    """
    normalized_demands = demands / capacity[:, None]
    weighted_demands = (
        normalized_demands * (normalized_demands.mean(axis=1) / capacity)[:, None]
    )
    bins, offsets = np.zeros((2, demands.shape[1]), np.int64)
    unassigned = np.ones(demands.shape[1], bool)
    remaining_capacity = capacity
    current_bin = 0
    for _ in range(demands.shape[1]):
        feasible = unassigned & (demands <= remaining_capacity[:, None]).all(axis=0)
        if not feasible.any():
            feasible = unassigned
            remaining_capacity = capacity
            current_bin = current_bin + 1
        item = np.argmax(np.where(feasible, remaining_capacity @ weighted_demands, -1))
        bins[item], offsets[item], unassigned[item] = (
            current_bin,
            capacity[0] - remaining_capacity[0],
            False,
        )
        remaining_capacity = remaining_capacity - demands[:, item]
    return bins, offsets


def _pack_shard(shard: pa.Table, limits: SequenceLimits, n_shards: int) -> pa.Table:
    # Break ties between identical rows by staged position so that task retries produce the same placements.
    pieces = shard.sort_by([(name, "ascending") for name in ("lot", "file", "row")])
    demands = np.stack(
        [
            pieces["length"].to_numpy(),
            np.ones(len(pieces), np.int64),
            pieces["n_loss"].to_numpy(),
        ]
    )
    bins, offsets = bin_pack_by_dot_product(demands, np.array(limits.capacity))
    sequence_ids = bins * n_shards + pieces["shard"].to_numpy()
    return pa.table(
        {
            "file": pieces["file"],
            "row": pieces["row"],
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
    )
