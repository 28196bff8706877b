"""Deduplicate chat log snapshots and format the remaining conversations as training text.

A logger that saves the whole chat on every request produces many conversations that are prefixes of a
longer one. Each turn adds a hash of its position, role and text to a running sum, so the sum after a turn
identifies the whole prefix. A conversation is a snapshot if its final hash equals the prefix hash before
some turn, and an anti-join removes it. Only DataFrame functions are used.

Running sums are carried across range partitions and long chats are rendered in parts, so no conversation has
to fit in a single task. Shared prefixes are deduplicated before the anti-join.

A log has the columns ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by turn number, with gaps
ignored and nulls last. Ties are broken by role (system, user, assistant, others) and then by content hash.
Duplicate rows count once, null text is treated as empty, and a null role becomes ``unknown``. Rows with a
null ``conv_id`` are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    length,
    lit,
    md5,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from arpent.llm.bloom import bloom_join
from arpent.llm.tasks import stage, text_or_empty
from arpent.plans import ordering

_ROLE_ORDER = ["system", "user", "assistant"]
_HASH_LANES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``before_role``, role, ``after_role``, text, ``after_text``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def deduplicate_conversations(log_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for each conversation that is not a prefix of a longer one.

    Identical conversations are reduced to the one with the smallest id and counted in ``n_copies``.
    """
    return _deduplicate_by_prefix(_add_prefix_hashes(_extract_turns(log_df)))


def format_conversations(
    log_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render deduplicated conversations as ``conv_id``, ``part_no``, ``n_turns``, ``n_copies`` and ``text``.

    Each conversation is one row with ``part_no`` 0, unless it has more than ``turns_per_part`` turns and is split
    into consecutive parts. ``loss_spans`` holds the character ranges of ``text`` to train on (zero-based,
    end-exclusive): the messages of the template's trained roles, including the end-of-turn marker.
    """
    turns_df = _extract_turns(log_df)
    prefixes_df = _add_prefix_hashes(turns_df)
    turn_key = struct("conv_id", "order").alias("key")

    def get_part_number(position_col: str) -> Column:
        return floor((col(position_col) - 1) / turns_per_part)

    overflow_df = prefixes_df.where(col("position") > turns_per_part).select(
        turn_key, get_part_number("position").alias("part_no")
    )
    assigned_df = bloom_join(
        turns_df.select("*", turn_key), stage(overflow_df), "key", "left"
    ).fillna({"part_no": 0})
    sorted_turns = sort_array(collect_set(struct("order", "role", "text"))).alias(
        "said"
    )
    parts_df = assigned_df.groupBy("conv_id", "part_no").agg(sorted_turns)

    deduplicated_df = _deduplicate_by_prefix(prefixes_df).withColumn(
        "part_no", explode(sequence(lit(0), get_part_number("n_turns")))
    )
    return parts_df.join(deduplicated_df, ["conv_id", "part_no"]).select(
        "conv_id",
        "part_no",
        "n_turns",
        "n_copies",
        _render_turns(col("said"), template).alias("text"),
        _compute_loss_spans(col("said"), template).alias("loss_spans"),
    )


def _extract_turns(log_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``role``, ``text`` and an ``order`` key that sorts and identifies turns within a chat."""
    role = coalesce(col("role").cast("string"), lit("unknown"))
    cleaned_df = log_df.where(col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), text_or_empty("text").alias("text")
    )
    sort_key = struct(
        col("turn").isNull().alias("unnumbered"),
        coalesce("turn", lit(0)).alias("turn"),
        (-array_position(lit(_ROLE_ORDER[::-1]), col("role"))).alias("speaker"),
        md5(concat_ws(":", length("role"), "role", "text")).alias("content"),
    )
    return cleaned_df.select("conv_id", sort_key.alias("order"), "role", "text")


def _rolling_hash_term(lane: str) -> Column:
    """Return a turn's term for one 64-bit lane of the rolling hash, cast to decimal so sums do not overflow."""
    return xxhash64(lit(lane), "position", "order.content").cast("decimal(20, 0)")


def _add_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Return each distinct turn with its ``position`` and the hash of the conversation up to and including it."""
    numbered_df = ordering.number_rows(
        turns_df.select("conv_id", "order").distinct(),
        ["order"],
        "position",
        ["conv_id"],
    )
    return ordering.add_running_aggregates(
        numbered_df,
        ["conv_id"],
        ["position"],
        sums={lane: _rolling_hash_term(lane) for lane in _HASH_LANES},
    )


def _deduplicate_by_prefix(prefixes_df: DataFrame) -> DataFrame:
    last_turn = F.max(struct(col("position").alias("n_turns"), *_HASH_LANES)).alias(
        "whole"
    )
    final_hashes_df = (
        prefixes_df.groupBy("conv_id").agg(last_turn).select("conv_id", "whole.*")
    )
    key_cols = ["n_turns", *_HASH_LANES]
    distinct_df = final_hashes_df.groupBy(*key_cols).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes_df = prefixes_df.select(
        col("position") - 1,
        *(col(lane) - _rolling_hash_term(lane) for lane in _HASH_LANES),
    ).toDF(*key_cols)
    return distinct_df.join(
        proper_prefixes_df.distinct(), key_cols, "left_anti"
    ).select("conv_id", "n_turns", "n_copies")


def _render_turn_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.before_role), turn["role"], lit(template.after_role))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    rendered = transform(
        turns,
        lambda turn: concat(
            _render_turn_header(turn, template), turn["text"], lit(template.after_text)
        ),
    )
    return array_join(rendered, "")


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(_render_turn_header(turn, template))
        end = start + length(turn["text"]) + len(template.after_text)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(
            turn["role"].isin(*template.trained_roles), extended_spans
        ).otherwise(acc["spans"])
        return struct(end.alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(turns, initial, accumulate_spans)["spans"]
