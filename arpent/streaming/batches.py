"""Run a stream in micro-batches and merge each batch into a Parquet table exactly once."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from arpent import folders
from arpent.sources import parquet

DEFAULT_FILES_PER_BATCH = 1000

# Number of parts at the same compaction level that are merged into one.
FAN_IN = 8

_PART_NAME = re.compile(r"batches-(\d+)-(\d+)-\w+")


def start_batch_query(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, triggered at an interval such as ``"1 minute"`` or else with ``availableNow``."""
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{checkpoint_dir}/stream"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


class _Part(NamedTuple):
    first_batch: int
    last_batch: int
    name: str


class MergedTable:
    """A merge-on-read table. Each batch adds one small part, and reads apply ``reduce`` to get one row per key.

    A part is visible only once its commit marker exists, so readers never see a partial batch and replaying
    a batch is a no-op. Compaction is tiered: every eighth batch compacts the last eight, every 64th the last
    64, and so on. Each row is thus rewritten a logarithmic number of times, and readers open few parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        reduce: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._reduce = reduce
        self._written_here: set[str] = set()

    def claim(self, checkpoint_dir: str) -> None:
        """Bind the table to one stream. Raise if its directory is non-empty and the checkpoint has no creation marker."""
        if not folders.exists(self.spark, f"{checkpoint_dir}/table-created"):
            if folders.list_entry_names(self.spark, self.path):
                raise ValueError(
                    f"{self.path} already exists, but {checkpoint_dir} has no record of creating it."
                )
            folders.touch(self.spark, f"{checkpoint_dir}/table-created")

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self._reduce(self._rows_of(self._current()))

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Merge a batch of rows matching the table's schema, unless the batch is already committed."""
        active_parts = self._current()
        if active_parts and active_parts[-1].last_batch >= batch_id:
            return
        n_batches = 1
        while (batch_id + 1) % (n_batches * FAN_IN) == 0:
            n_batches *= FAN_IN
        parts_to_compact = [
            part for part in active_parts if part.first_batch > batch_id - n_batches
        ]
        if parts_to_compact:
            self._discard(self._written_here - {part.name for part in active_parts})
        name = f"batches-{batch_id + 1 - n_batches}-{batch_id}-{uuid.uuid4().hex}"
        self._reduce(
            self._rows_of(parts_to_compact).unionByName(changes)
        ).write.parquet(f"{self.path}/{name}")
        folders.touch(self.spark, f"{self.path}/_commits/{name}")
        self._written_here.add(name)

    def superseded(self) -> list[str]:
        """List the directories superseded by compaction. Those from earlier runs must be deleted manually."""
        return [
            f"{self.path}/{part.name}"
            for part in sorted(set(self._committed()) - set(self._current()))
        ]

    def _committed(self) -> list[_Part]:
        matches = map(
            _PART_NAME.fullmatch,
            folders.list_entry_names(self.spark, f"{self.path}/_commits"),
        )
        return [
            _Part(int(match[1]), int(match[2]), match[0]) for match in matches if match
        ]

    def _current(self) -> list[_Part]:
        """Return the committed parts not superseded by compaction, oldest first."""
        active_parts = []
        for part in sorted(
            self._committed(), key=lambda part: (part.first_batch, -part.last_batch)
        ):
            if not active_parts or part.first_batch > active_parts[-1].last_batch:
                active_parts.append(part)
        return active_parts

    def _rows_of(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return parquet.create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{part.name}" for part in parts)
        )

    def _discard(self, part_names: set[str]) -> None:
        """Delete this run's superseded parts. Cleanup lags by one compaction to give readers time to finish."""
        for name in part_names:
            for path in (f"{self.path}/_commits/{name}", f"{self.path}/{name}"):
                file_system, hadoop_path = folders.resolve_hadoop_path(self.spark, path)
                file_system.delete(hadoop_path, True)
        self._written_here -= part_names
