"""Spark data source ``warc`` for reading and writing directories of ``.warc`` and ``.warc.gz`` files.

The reader packs small files into one partition and splits large files at the record boundaries listed in
the writer's sidecar offset index. A large file without an index is read as a single partition. Predicates on
header columns are pushed down and evaluated before a record's block is read. The block is decoded only if
the record matches and a selected column requires it. Any file system supported by PyArrow can be used.
"""

from __future__ import annotations

import io
import itertools
import operator
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arpent import folders
from arpent.llm.tasks import BATCH_BYTES
from arpent.llm.warc.records import (
    Record,
    encode_record,
    gzip_member,
    scan_records,
    parse_http_message,
)
from arpent.plans.stages import get_sql_conf

# Maps each header column to its WARC header name and Spark SQL type.
HEADER_COLUMNS = {
    "record_type": ("warc-type", "string"),
    "record_id": ("warc-record-id", "string"),
    "target_uri": ("warc-target-uri", "string"),
    "date": ("warc-date", "timestamp"),
    "content_type": ("content-type", "string"),
    "content_length": ("content-length", "bigint"),
    "payload_digest": ("warc-payload-digest", "string"),
    "refers_to": ("warc-refers-to", "string"),
}
BLOCK_COLUMNS = {
    "http_status": "int",
    "http_headers": "map<string, string>",
    "payload": "binary",
}
COLUMNS = {
    "file": "string",
    "offset": "bigint",
    **{name: kind for name, (_, kind) in HEADER_COLUMNS.items()},
    "headers": "map<string, string>",
    **BLOCK_COLUMNS,
}

_SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}
_OFFSET_INDEX_SUFFIX = ".offsets"
_FILE_BUFFER_BYTES = 2**18
_FILE_OPENING_COST = 2**20
_ROW_COST = 2**9

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}

Test = Callable[[dict], bool | None]


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format with a session and enable predicate pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession, path: str, columns: Sequence[str] = tuple(COLUMNS), **options
) -> DataFrame:
    """Read the given columns from a WARC file, or recursively from a directory.

    A column not in ``COLUMNS`` reads the matching header as a string: ``warc_ip_address`` reads WARC-IP-Address.
    Missing headers and unparseable dates are null. For non-HTTP records, the payload is the entire block. A corrupt
    file raises an error unless ``ignoreCorruptFiles`` is enabled, which keeps the records before the corruption.

    Spark 4.1 stores one set of pushed-down predicates per loaded Python source. To apply two different
    filters within one query, call this function twice.
    """
    register(spark)
    schema = ", ".join(
        f"`{name}` {COLUMNS.get(name, 'string')}"
        for name in dict.fromkeys([*columns, "offset"])
    )
    read_options = {
        "maxPartitionBytes": get_sql_conf(spark).filesMaxPartitionBytes(),
        **options,
    }
    records = (
        spark.read.format("warc")
        .schema(schema)
        .options(**read_options)
        .load(folders.qualify_path(spark, path))
    )
    # This always-true filter forces each query to push down its own predicates instead of reusing the previous query's.
    return records.where("offset >= 0").select(*columns)


def write_warc(records: DataFrame, path: str, **options) -> None:
    """Append one archive per partition to a directory, from ``headers`` (map) and ``block`` (binary; null is empty).

    The ``compression`` option is ``gzip`` or ``none``, and ``boundaryBytes`` sets the spacing of split points.
    Archives are moved to their final paths only after all tasks succeed. Existing files are never overwritten.
    """
    spark = records.sparkSession
    register(spark)
    writer = records.select("headers", "block").write.format("warc").mode("append")
    writer.options(**options).save(folders.qualify_path(spark, path))


class WarcDataSource(datasource.DataSource):
    """Data source used by ``read_warc`` and ``write_warc``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"`{name}` {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(to_arrow_schema(schema), self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or write to another folder."
            )
        return WarcWriter(self.options)


@dataclass
class FileRanges(datasource.InputPartition):
    """Input partition listing the ``(file, start, stop)`` byte ranges read by one task."""

    ranges: list[tuple[str, int, int]] = field(default_factory=list)


class WarcReader(datasource.DataSourceReader):
    def __init__(self, schema: pa.Schema, options: Mapping[str, str]) -> None:
        self._schema, self._path = schema, options["path"]
        self._partition_bytes = int(options.get("maxPartitionBytes", 2**27))
        self._ignore_damage = (
            options.get("ignoreCorruptFiles", "false").lower() == "true"
        )
        self._header_names = {
            name: name.replace("_", "-").lower()
            for name in schema.names
            if name not in COLUMNS
        }
        self._header_names |= {
            name: header for name, (header, _) in HEADER_COLUMNS.items()
        }
        self._tests: list[Test] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        evaluators = [_compile_predicate(predicate) for predicate in filters]
        self._tests = [evaluator for evaluator in evaluators if evaluator]
        return [
            predicate
            for predicate, evaluator in zip(filters, evaluators)
            if not evaluator
        ]

    def partitions(self) -> list[FileRanges]:
        partitions, current_bytes = [FileRanges()], 0
        for file, start, stop in self._ranges():
            if current_bytes and current_bytes + stop - start > self._partition_bytes:
                partitions.append(FileRanges())
                current_bytes = 0
            partitions[-1].ranges.append((file, start, stop))
            current_bytes += stop - start + _FILE_OPENING_COST
        return partitions

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in itertools.chain.from_iterable(
            itertools.starmap(self._rows, partition.ranges)
        ):
            rows.append(row)
            buffered_bytes += _ROW_COST + len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _ranges(self) -> Iterator[tuple[str, int, int]]:
        filesystem, path = _resolve_filesystem(self._path)
        if filesystem.get_file_info(path).is_file:
            entries, archives = filesystem.get_file_info(
                [path, path + _OFFSET_INDEX_SUFFIX]
            ), [path]
        else:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            suffixes = tuple(_SUFFIXES.values())
            archives = [
                entry.path
                for entry in entries
                if entry.is_file and entry.path.endswith(suffixes)
            ]
        sizes = {entry.path: entry.size for entry in entries if entry.is_file}
        for file in sorted(archives):
            boundaries, start = [], 0
            if (
                sizes[file] > self._partition_bytes
                and file + _OFFSET_INDEX_SUFFIX in sizes
            ):
                with filesystem.open_input_file(
                    file + _OFFSET_INDEX_SUFFIX
                ) as index_file:
                    boundaries = [int(line) for line in index_file.read().split()]
            for boundary, next_boundary in itertools.pairwise(
                [*boundaries, sizes[file]]
            ):
                if next_boundary - start > self._partition_bytes:
                    yield file, start, boundary
                    start = boundary
            yield file, start, sizes[file]

    def _rows(self, file: str, start: int, stop: int) -> Iterator[dict]:
        needs_block = any(name in BLOCK_COLUMNS for name in self._schema.names)
        filesystem, _ = _resolve_filesystem(self._path)
        with io.BufferedReader(
            filesystem.open_input_file(file), _FILE_BUFFER_BYTES
        ) as stream:
            try:
                for record in scan_records(stream, start, stop):
                    row = self._header_columns(file, record)
                    if all(evaluator(row) for evaluator in self._tests):
                        yield row | _read_block_columns(record) if needs_block else row
            except (ValueError, zlib.error) as error:
                if not self._ignore_damage:
                    raise ValueError(f"{file} is damaged: {error}") from error

    def _header_columns(self, file: str, record: Record) -> dict:
        row = {
            name: record.headers.get(header)
            for name, header in self._header_names.items()
        }
        parsed_values = {
            "content_length": int(row["content_length"]),
            "date": _parse_date(row["date"]),
        }
        return (
            row
            | parsed_values
            | {"file": file, "offset": record.offset, "headers": record.headers}
        )


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes to a per-job staging directory and moves the output of successful task attempts into place on commit."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._compression = options.get("compression", "gzip")
        self._boundary_bytes = int(options.get("boundaryBytes", 2**22))
        self._drafts = f"_drafts-{uuid.uuid4().hex}"
        if self._compression not in _SUFFIXES:
            raise ValueError(f"The compression must be one of {sorted(_SUFFIXES)}.")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(f"{output_dir}/{self._drafts}")
        name = f"part-{uuid.uuid4().hex}{_SUFFIXES[self._compression]}"
        boundaries = [0]
        bytes_written = 0
        with filesystem.open_output_stream(
            self._draft(output_dir, name), None, _FILE_BUFFER_BYTES
        ) as archive:
            for row in (row for batch in iterator for row in batch.to_pylist()):
                if bytes_written - boundaries[-1] >= self._boundary_bytes:
                    boundaries.append(bytes_written)
                record = encode_record(row["headers"] or (), row["block"] or b"")
                bytes_written += archive.write(
                    gzip_member(record) if self._compression == "gzip" else record
                )
        if len(boundaries) == 1:
            return WarcCommitMessage([name] if bytes_written else [])
        with filesystem.open_output_stream(
            self._draft(output_dir, name + _OFFSET_INDEX_SUFFIX), None
        ) as index_file:
            index_file.write(
                "".join(f"{boundary}\n" for boundary in boundaries[1:]).encode()
            )
        return WarcCommitMessage([name + _OFFSET_INDEX_SUFFIX, name])

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        for name in (name for message in messages for name in message.names):
            filesystem.move(self._draft(output_dir, name), f"{output_dir}/{name}")
        self._discard_drafts()

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        self._discard_drafts()

    def _draft(self, output_dir: str, name: str) -> str:
        return f"{output_dir}/{self._drafts}/{name}.open"

    def _discard_drafts(self) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(f"{output_dir}/{self._drafts}")
        filesystem.delete_dir(f"{output_dir}/{self._drafts}")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _compile_predicate(predicate: datasource.Filter) -> Test | None:
    """Compile a header column predicate into a function that uses SQL three-valued logic (None is unknown)."""
    if isinstance(predicate, datasource.Not):
        child_evaluator = _compile_predicate(predicate.child)
        return child_evaluator and (
            lambda row: None if (result := child_evaluator(row)) is None else not result
        )
    name, *nested_fields = predicate.attribute
    if nested_fields or name in BLOCK_COLUMNS:
        return None
    if isinstance(predicate, (datasource.IsNull, datasource.IsNotNull)):
        return lambda row: (row[name] is None) == isinstance(
            predicate, datasource.IsNull
        )
    if isinstance(predicate, datasource.EqualNullSafe):
        return lambda row: row[name] == predicate.value
    compare = _COMPARISONS.get(type(predicate))
    return compare and (
        lambda row: None if row[name] is None else compare(row[name], predicate.value)
    )


def _parse_date(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat((text or "").replace("Z", "+00:00"))
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _read_block_columns(record: Record) -> dict:
    block = record.read_block()
    is_http = (
        record.headers.get("content-type", "").lower().startswith("application/http")
    )
    return dict(
        zip(
            BLOCK_COLUMNS, parse_http_message(block) if is_http else (None, None, block)
        )
    )
