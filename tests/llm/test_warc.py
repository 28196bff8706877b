"""Tests for WARC I/O. All pages and archives defined here, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pyarrow as pa
import pytest
from pyspark.sql import datasource

from arpent.llm import queries
from arpent.llm.warc import pages, records, source
from tests.llm.helpers import get_executed_plan, assert_rows_equal

CHUNKED_HTTP_RESPONSE = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nab\n\r\n2;note\r\ncd\r\n0\r\n\r\n"
RANDOM_BYTES = random.Random(0).randbytes(200_000)
FILE_ENCODERS = {
    "plain": b"".join,
    "sized members": lambda encoded: b"".join(map(records.gzip_member, encoded)),
    "members": lambda encoded: b"".join(map(gzip.compress, encoded)),
    "one member": lambda encoded: gzip.compress(b"".join(encoded)),
}


def make_record(record_type, block, content_type="text/plain"):
    return records.encode_record(
        [("WARC-Type", record_type), ("Content-Type", content_type)], block
    )


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def create_pages_df(spark, rows):
    schema = "page_id bigint, url string, html string, digest string, keep_id string"
    return spark.createDataFrame(
        [(*row, "clash", "clash") for row in rows], schema
    ).coalesce(2)


def read_payloads(path, *filters, **options):
    schema = pa.schema({"record_type": pa.string(), "payload": pa.binary()})
    reader = source.WarcReader(schema, {"path": str(path), **options})
    assert not reader.pushFilters(list(filters))
    return [
        row["payload"]
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def test_sample_pages_round_trip_through_archive(spark, corpus):
    rows = corpus.sql(
        "SELECT page_id, coalesce(html, '') AS body, max(page_id) OVER (PARTITION BY body) FROM pages"
    )
    record_metadata = {
        page_id: ("response", None) if page_id == max_id else ("revisit", max_id)
        for page_id, _, max_id in rows
    }
    expected = [
        (page_id, len(html.encode()), digest(html), *record_metadata[page_id])
        for page_id, html, _ in rows
    ]
    assert_rows_equal(queries.archived_pages(spark, corpus.folder), expected)


def test_deduplicates_payloads_regardless_of_content(spark, tmp_path):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    long_html = "x" * 5_000_000
    rows = [
        (1, "a\r\nWARC-Type: forged", adversarial_html),
        (2, None, adversarial_html),
        (3, "", None),
        (4, "d", ""),
        (5, "e", long_html),
    ]
    pages.archive_pages(
        create_pages_df(spark, [*rows, rows[1], (None, "f", "")]), str(tmp_path)
    )
    n_bytes = len(adversarial_html.encode())
    expected = [
        (1, n_bytes, digest(adversarial_html), "revisit", 2),
        *[(2, n_bytes, digest(adversarial_html), "response", None)] * 2,
    ]
    expected += [(3, 0, digest(""), "revisit", 4), (4, 0, digest(""), "response", None)]
    expected += [
        (5, len(long_html), digest(long_html), "response", None),
        (None, 0, digest(""), "response", None),
    ]
    assert_rows_equal(pages.index_archive(spark, str(tmp_path)), expected)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.iterdir()
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    pages.archive_pages(create_pages_df(spark, []), str(tmp_path / "new"))
    assert pages.index_archive(spark, str(tmp_path / "new")).collect() == []


def test_splits_large_archive_and_pushes_down_header_predicates(spark, tmp_path):
    headers_expr = "map('WARC-Type', if(id % 2 = 0, 'resource', 'request'), 'X-Number', string(id), 'WARC-Date', date)"
    dates_df = spark.range(0, 300, 1, 1).selectExpr(
        "id", "concat(2000 + id, '-06-01T00:00:00Z') AS date"
    )
    records_df = dates_df.selectExpr(
        f"{headers_expr} AS headers", "binary(string(id)) AS block"
    )
    source.write_warc(records_df, str(tmp_path), compression="none", boundaryBytes=1000)
    warc_df = source.read_warc(
        spark, str(tmp_path), [*source.COLUMNS, "x_number"], maxPartitionBytes=10_000
    )

    condition = "record_type IN ('resource', 'x') AND x_number LIKE '1%' AND x_number <> '10' AND date < '2100-01-01'"
    filtered_df = warc_df.where(condition).select("payload")
    assert_rows_equal(filtered_df, [(b"12",), (b"14",), (b"16",), (b"18",)])
    assert "Filter (" not in get_executed_plan(filtered_df)
    assert warc_df.selectExpr("count(*)", "count(DISTINCT offset)").first() == (
        300,
        300,
    )
    assert warc_df.rdd.getNumPartitions() >= 3


@pytest.mark.parametrize("packing", FILE_ENCODERS)
def test_reads_archives_from_other_writers(tmp_path, packing):
    folded_header_record = (
        b"WARC/1.0\nwarc-type: metadata\nNote: one\n two\nContent-Length: 2\n\nhi\n\n"
    )
    encoded = [
        make_record("resource", RANDOM_BYTES),
        make_record("response", CHUNKED_HTTP_RESPONSE, "application/http"),
        folded_header_record,
        make_record("resource", b""),
    ]
    (tmp_path / "a.warc").write_bytes(FILE_ENCODERS[packing](encoded))
    assert read_payloads(tmp_path) == [RANDOM_BYTES, b"ab\ncd", b"hi", b""]
    non_resource_filter = datasource.Not(
        datasource.EqualTo(("record_type",), "resource")
    )
    assert read_payloads(tmp_path / "a.warc", non_resource_filter) == [b"ab\ncd", b"hi"]
    assert (
        read_payloads(
            tmp_path, datasource.Not(datasource.EqualTo(("target_uri",), "absent"))
        )
        == []
    )
    assert (
        next(
            records.scan_records(
                io.BytesIO(folded_header_record), 0, len(folded_header_record)
            )
        ).headers["note"]
        == "one two"
    )


def test_filtered_out_payload_is_not_decoded(tmp_path):
    corrupt_member = bytearray(
        records.gzip_member(make_record("resource", RANDOM_BYTES))
    )
    corrupt_member[100_000] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member + records.gzip_member(make_record("metadata", b"fine"))
    )
    assert read_payloads(
        tmp_path, datasource.EqualTo(("record_type",), "metadata")
    ) == [b"fine"]
    with pytest.raises(ValueError, match="damaged"):
        read_payloads(tmp_path)


@pytest.mark.parametrize("packing", FILE_ENCODERS)
def test_truncated_file_raises_unless_ignoring_corrupt_files(tmp_path, packing):
    archive_bytes = FILE_ENCODERS[packing](
        [make_record("resource", b"first"), make_record("resource", RANDOM_BYTES)]
    )
    (tmp_path / "a.warc").write_bytes(archive_bytes[:-1000])
    assert read_payloads(tmp_path, ignoreCorruptFiles="true") == [b"first"]
    with pytest.raises(ValueError, match="cut short"):
        read_payloads(tmp_path)


def test_commits_only_successful_task_attempt(tmp_path):
    batch = pa.record_batch(
        {
            "headers": pa.array([[]], pa.map_(pa.string(), pa.string())),
            "block": [b"once"],
        }
    )
    writer = source.WarcWriter({"path": str(tmp_path)})
    writer.write(iter([batch]))
    second_attempt = writer.write(iter([batch]))
    assert read_payloads(tmp_path) == []
    writer.commit([second_attempt])
    assert read_payloads(tmp_path) == [b"once"] and len(list(tmp_path.iterdir())) == 1
