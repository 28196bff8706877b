"""Helpers for running NumPy code in Spark tasks with bounded memory and staging intermediate results."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from arpent.plans.stages import get_sql_conf, stage_table

BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back, cleaning up its shuffle files.

    The staged table survives executor loss, so those shuffle files are never needed again.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return stage_table(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a scalar UDF from a function that takes Arrow arrays and returns one value per row.

    The UDF is marked nondeterministic only to stop Spark from re-evaluating it when filtering on its result.
    """
    _limit_arrow_batch_bytes(spark)

    def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        # Spark passes a single input column as a bare array rather than a tuple.
        yield from (
            function(*batch) if isinstance(batch, tuple) else function(batch)
            for batch in batches
        )
        _release_memory()

    return arrow_udf(evaluate, return_type).asNondeterministic()


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply a function to each partition's iterator of Arrow batches."""
    _limit_arrow_batch_bytes(rows.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _release_memory()

    return rows.mapInArrow(run, schema)


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply a function to each Arrow batch and flatten the results."""
    return map_partitions(
        rows,
        lambda batches: (output for batch in batches for output in function(batch)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply a function to batches of complete groups, passing the row offsets of the groups.

    Intended for large numbers of small groups, where per-group call overhead would dominate. Keys must be
    non-null integers, and the caller is responsible for limiting group size.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            buffered = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            key_changed = np.any(
                [np.diff(buffered[key].to_numpy()) != 0 for key in keys], axis=0
            )
            offsets = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
            if offsets[-1]:
                yield from function(buffered[: offsets[-1]], offsets)
            pending_group = buffered[offsets[-1] :]
        if pending_group is not None:
            yield from function(pending_group, np.array([0, len(pending_group)]))

    return map_partitions(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order_by), run, schema
    )


def select_texts_with_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``id`` and ``text``, dropping rows with a null id."""
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"), text_or_empty(text_col).alias("text")
    )
    return texts.where(col("id").isNotNull())


def text_or_empty(text_col: str) -> Column:
    return coalesce(col(text_col).cast("string"), lit(""))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size in bytes, since text processing uses many times the input's memory."""
    if get_sql_conf(spark).arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def _release_memory() -> None:
    """Release memory freed by a task back to the operating system.

    Python workers are reused across tasks, and the Arrow and NumPy allocators each retain freed pages.
    Without this, a worker would hold unused memory from earlier steps on top of its current working set.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
