"""Bloom filters built from DataFrame operations, used to avoid shuffling rows that cannot match.

A filter is a table of 64-bit slots. A key sets one bit in each of three lanes of one slot (a blocked Bloom
filter; Putze, Sanders and Singler, 2007), so a membership test is one lookup in a broadcast table. That table
is capped at ``MAX_SLOTS`` rows. Additional keys only send more false positives to the exact check.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from arpent.llm.tasks import stage, unique_column_name

MAX_SLOTS = 2**21

_LANES = 3
_LANE_BITS = 21
# The false positive rate is about 1% at _KEYS_PER_SLOT and about 50% at _KEYS_PER_FULL_SLOT.
_KEYS_PER_SLOT = 4
_KEYS_PER_FULL_SLOT = 32


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as (``slot``, ``bits``) rows for nonzero slots. If ``slots`` is None, all keys match."""

    slots: DataFrame | None
    n_slots: int

    @classmethod
    def of_keys(cls, df: DataFrame, key: Column) -> BloomFilter:
        """Build a filter that matches every key in ``df``. The input is scanned twice."""
        n_keys = df.count()
        if n_keys > MAX_SLOTS * _KEYS_PER_FULL_SLOT:
            return cls(None, 0)
        n_slots = min(MAX_SLOTS, n_keys // _KEYS_PER_SLOT + 1)
        return cls(
            df.groupBy(_slot(key, n_slots).alias("slot")).agg(
                bit_or(_mask(key)).alias("bits")
            ),
            n_slots,
        )

    @classmethod
    def of_repeated_keys(cls, df: DataFrame, key: Column) -> BloomFilter:
        """Build a filter that matches every duplicate key in ``df``.

        Only bits set at least twice are kept. They are counted in a distributed filter sized for the input.
        Few slots have such a bit in every lane, so it can be folded to broadcast size with little accuracy loss.
        """
        required_slots = df.count() // _KEYS_PER_SLOT + 1
        n_slots = min(MAX_SLOTS, required_slots)
        unfolded_slot = _slot(key, n_slots * math.ceil(required_slots / n_slots))
        key_bits_df = df.select(
            unfolded_slot.alias("slot"),
            explode(array(*_key_bit_masks(key))).alias("bit"),
        )
        repeated_bits_df = (
            key_bits_df.groupBy("slot", "bit").count().where(col("count") > 1)
        )
        slots_df = repeated_bits_df.groupBy("slot").agg(bit_or("bit").alias("bits"))
        for lane in range(_LANES):
            slots_df = slots_df.where(
                shiftright("bits", lane * _LANE_BITS) % 2**_LANE_BITS != 0
            )
        folded_df = slots_df.groupBy((col("slot") % n_slots).alias("slot")).agg(
            bit_or("bits").alias("bits")
        )
        return cls(stage(folded_df), n_slots)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without shuffling it."""
        if self.slots is None:
            return df, df.select("*").limit(0)
        slot = unique_column_name(df, "slot")
        bits = unique_column_name(df, "bits")
        probed_df = df.join(
            broadcast(self.slots.toDF(slot, bits)),
            _slot(key, self.n_slots) == col(slot),
            "left",
        )
        might_contain = (
            bit_count(coalesce(bits, lit(0)).bitwiseAND(_mask(key))) == _LANES
        )
        return probed_df.where(might_contain).drop(slot, bits), probed_df.where(
            ~might_contain
        ).drop(slot, bits)


def bloom_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a selective ``inner`` or ``left`` join to a materialized table, shuffling only possible matches."""
    join_key = col(key).cast(lookup_df.schema[key].dataType)
    candidates_df, unmatched_df = BloomFilter.of_keys(lookup_df, join_key).split(
        df, join_key
    )
    joined_df = candidates_df.join(lookup_df, key, how)
    return (
        joined_df
        if how == "inner"
        else unmatched_df.unionByName(joined_df, allowMissingColumns=True)
    )


def bloom_anti_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Anti-join against a materialized table, shuffling only possible matches. Rows with null keys are kept."""
    join_key = col(key).cast(lookup_df.schema[key].dataType)
    candidates_df, unmatched_df = BloomFilter.of_keys(lookup_df, join_key).split(
        df, join_key
    )
    return unmatched_df.unionByName(
        candidates_df.join(lookup_df.select(key), key, "left_anti")
    )


def _slot(key: Column, n_slots: int) -> Column:
    return pmod(xxhash64(key), lit(n_slots))


def _key_bit_masks(key: Column) -> list[Column]:
    shifts = (
        pmod(xxhash64(key, lit(lane)), lit(_LANE_BITS)) + lane * _LANE_BITS
        for lane in range(_LANES)
    )
    return [
        call_function("shiftleft", lit(1).cast("bigint"), shift.cast("int"))
        for shift in shifts
    ]


def _mask(key: Column) -> Column:
    return sum(_key_bit_masks(key))
