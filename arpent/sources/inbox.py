"""Readers for an inbox: a landing directory with one subdirectory of files per delivery.

Text is UTF-8 and read line by line, so a large file is split across tasks. Each row includes
``delivery`` (the parent directory name), ``file_name``, ``file_path`` and ``content``.

Spark's readers skip files and directories whose names start with ``_`` or ``.``. Such names must be escaped
with ``stored_name`` on delivery and are decoded on read. Reading an inbox or starting a stream on it raises
an error if a matching file is hidden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)
from pyspark.sql.types import StructType

from arpent import folders
from arpent.errors import ConstraintViolation
from arpent.plans.stages import materialize

# By default, a file stream ignores files more than a week older than the newest one it has seen.
NEVER_TOO_OLD = {"maxFileAge": "36500d"}

# Maximum number of header row IDs (one per file) to broadcast.
MAX_BROADCAST_HEADERS = 1_000_000

_LINE = "content string"
_ESCAPES = {"_": "%5F", ".": "%2E", "%": "%25"}


def stored_name(name: str) -> str:
    """Escape a delivery or file name for storage in an inbox."""
    return _ESCAPES.get(name[:1], name[:1]) + name[1:]


def read_lines(
    spark: SparkSession, inbox: str, extension: str, separator: str | None = None
) -> DataFrame:
    """Read the lines of all files with the given extension. The separator defaults to any line ending."""
    reader = spark.read.schema(_LINE).options(
        **_get_file_filter_options(spark, inbox, extension)
    )
    return _with_source_metadata(reader.text(inbox, lineSep=separator))


def read_parquet_files(
    spark: SparkSession, inbox: str, schema: StructType
) -> DataFrame:
    """Read all delivered Parquet files, returning the ``schema`` columns instead of ``content``."""
    return _with_source_metadata(
        spark.read.schema(schema)
        .options(**_get_file_filter_options(spark, inbox, "parquet"))
        .parquet(inbox)
    )


def stream_lines(
    spark: SparkSession, inbox: str, extension: str, files_per_batch: int
) -> DataFrame:
    """Stream the inbox's lines. Each file is read once, in a single micro-batch, even if it arrives late."""
    options = (
        _get_file_filter_options(spark, inbox, extension)
        | NEVER_TOO_OLD
        | {"maxFilesPerTrigger": str(files_per_batch)}
    )
    return _with_source_metadata(
        spark.readStream.schema(_LINE).options(**options).text(inbox)
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file. The input must not have been shuffled since it was read.

    The result is backed by materialized data and can be reused. For up to a million files, a broadcast
    join avoids shuffling the lines.
    """
    indexed_df = materialize(lines.withColumn("_order", monotonically_increasing_id()))
    first_splits = indexed_df.where(col("split_start") == 0).groupBy("file_path")
    headers = materialize(
        first_splits.agg(F.min("_order").alias("_order")).drop("file_path")
    )
    if headers.count() <= MAX_BROADCAST_HEADERS:
        headers = broadcast(headers)
    return indexed_df.join(headers, "_order", "left_anti").drop("_order")


def _get_file_filter_options(
    spark: SparkSession, inbox: str, extension: str
) -> dict[str, str]:
    """Check that no matching file is hidden from Spark, then return the reader options that select the files."""
    for hidden_glob in ("[_.]*", "[_.]*/*", "*/[_.]*"):
        file_system, pattern = folders.resolve_hadoop_path(
            spark, f"{inbox}/{hidden_glob}.{extension}"
        )
        if hidden_files := file_system.globStatus(pattern):
            raise ConstraintViolation(
                f"Spark cannot read {hidden_files[0].getPath()}; write a leading _ as %5F and . as %2E"
            )
    return {"pathGlobFilter": f"*.{extension}", "recursiveFileLookup": "true"}


def _decode_path_segment(stored: Column) -> Column:
    for char, escape in _ESCAPES.items():
        stored = regexp_replace(stored, f"^{escape}", char)
    return stored


def _with_source_metadata(df: DataFrame) -> DataFrame:
    path = col("_metadata.file_path")
    # A plus sign is literal in a URI path, so escape it before URL decoding.
    delivery_path = url_decode(
        replace(substring_index(path, "/", -2), lit("+"), lit("%2B"))
    )
    return df.select(
        _decode_path_segment(substring_index(delivery_path, "/", 1)).alias("delivery"),
        _decode_path_segment(substring_index(delivery_path, "/", -1)).alias(
            "file_name"
        ),
        path.alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        *df.columns,
    )
