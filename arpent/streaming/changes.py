"""Apply a change data capture (CDC) log of inserts, updates and deletes.

Each stored row carries its sequence number and is replaced only by a change with a higher one. Late,
duplicate and out-of-order changes therefore need no watermark, and batch boundaries do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from arpent import folders
from arpent.operators.edits import update_where
from arpent.plans.lookups import salted_lookup_join
from arpent.sources import parquet
from arpent.sources.inbox import NEVER_TOO_OLD
from arpent.streaming.batches import MergedTable, start_batch_query


@dataclass(frozen=True)
class ChangeLog:
    """Column mapping for a change log: its key, value columns, sequence number and operation type."""

    key: str
    columns: Sequence[str]
    sequence: str = "seq"
    operation: str = "op"
    delete: str = "delete"

    def is_live(self) -> Column:
        """Return a predicate that is true for changes other than deletes."""
        return col(self.operation) != self.delete

    def snapshot(self, changes: DataFrame) -> DataFrame:
        """Return the latest state per key: ``last_seq``, ``is_live`` and the value columns (null after a delete)."""
        return self.newest(self.states(changes))

    def states(self, changes: DataFrame) -> DataFrame:
        """Convert each change to the snapshot schema."""
        last_seq = col(self.sequence).alias("last_seq")
        is_live = self.is_live()
        value_cols = (when(is_live, col(name)).alias(name) for name in self.columns)
        return changes.select(self.key, last_seq, is_live.alias("is_live"), *value_cols)

    def newest(self, states: DataFrame) -> DataFrame:
        """Deduplicate snapshot rows by key, keeping the row with the highest ``last_seq``."""
        latest_state = max_by(struct("last_seq", "is_live", *self.columns), "last_seq")
        return (
            states.groupBy(self.key)
            .agg(latest_state.alias("_last"))
            .select(self.key, "_last.*")
        )


@dataclass(frozen=True)
class ChildTable:
    """A child table stored as base rows plus the updates propagated from their parents.

    Each batch stores one row per changed parent, regardless of its child count. Updates are applied on read.
    """

    log: ChangeLog
    parent_key: str
    schema: StructType
    handed_down: MergedTable

    @property
    def rows_path(self) -> str:
        """Path to the child rows from the initial load."""
        return f"{self.handed_down.path}/rows"

    def read(self) -> DataFrame:
        """Return child rows as of the last committed batch, with the last applied sequence number in ``source_seq``."""
        children = self.handed_down.spark.read.schema(self.schema).parquet(
            self.rows_path
        )
        join_key = (
            col(self.log.key)
            .cast(self.schema[self.parent_key].dataType)
            .alias(self.parent_key)
        )
        updates = self.handed_down.read().select(
            join_key, struct("last_seq", *self.log.columns).alias("_new")
        )
        joined_df = salted_lookup_join(children, updates, [self.parent_key], "left")
        update = col("_new")
        updated_df = update_where(
            joined_df,
            update.isNotNull(),
            {name: update[name] for name in self.log.columns},
        )
        return updated_df.withColumn("source_seq", update["last_seq"]).drop("_new")


def read_changes(
    spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream change records from a directory of Parquet files."""
    return (
        spark.readStream.schema(schema)
        .options(maxFilesPerTrigger=files_per_batch, **NEVER_TOO_OLD)
        .parquet(source_dir)
    )


def maintain_snapshot(
    changes: DataFrame,
    log: ChangeLog,
    target_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> tuple[StreamingQuery, MergedTable]:
    """Maintain a ``snapshot`` table from a change stream. Tombstones stop late changes from restoring deleted keys."""
    table = _snapshot_table(changes, log, target_dir, checkpoint_dir)
    return (
        _start_merge_query(
            log.states(changes), table, checkpoint_dir, trigger_interval
        ),
        table,
    )


def propagate_changes(
    changes: DataFrame,
    log: ChangeLog,
    children: DataFrame,
    parent_key: str,
    target_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> tuple[StreamingQuery, ChildTable]:
    """Propagate the log's value columns from parent to child rows, joining on the foreign key ``parent_key``.

    The first run writes ``children`` under ``target_dir``. Deletes are not propagated: child rows keep the
    last values they received.
    """
    table = ChildTable(
        log,
        parent_key,
        children.schema,
        _snapshot_table(changes, log, target_dir, checkpoint_dir),
    )
    if not folders.exists(changes.sparkSession, f"{checkpoint_dir}/table-filled"):
        parquet.replace_table(children, table.rows_path)
        folders.touch(changes.sparkSession, f"{checkpoint_dir}/table-filled")
    upserts = log.states(changes.where(log.is_live() & col(log.key).isNotNull()))
    return (
        _start_merge_query(
            upserts, table.handed_down, checkpoint_dir, trigger_interval
        ),
        table,
    )


def _snapshot_table(
    changes: DataFrame, log: ChangeLog, target_dir: str, checkpoint_dir: str
) -> MergedTable:
    table = MergedTable(
        changes.sparkSession, target_dir, log.snapshot(changes).schema, log.newest
    )
    table.claim(checkpoint_dir)
    return table


def _start_merge_query(
    states: DataFrame,
    table: MergedTable,
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    return start_batch_query(
        states,
        checkpoint_dir,
        lambda batch_df, batch_id: table.merge(batch_id, batch_df),
        trigger_interval,
    )
