"""Write web pages to WARC archives with payload deduplication, and index those archives."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    lit,
    lpad,
    map_from_arrays,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    translate,
    when,
)

from arpent.functions.columns import bind
from arpent.llm.bloom import bloom_join
from arpent.llm.exact_dedup import find_exact_duplicates
from arpent.llm.tasks import stage, text_or_empty
from arpent.llm.warc.source import read_warc, write_warc

# Standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The base-32 digits produced by conv(), and the RFC 4648 Base32 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""

    def hex_to_base32(digest: Column) -> Column:
        chunks = (
            lpad(conv(digest.substr(start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return translate(concat(*chunks), _BASE32HEX_ALPHABET, _BASE32_ALPHABET)

    return bind(sha1(payload), hex_to_base32)


def archive_pages(
    pages: DataFrame, path: str, fetched_at: datetime | None = None, **options
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, passing ``options`` to ``write_warc``.

    Among pages with identical HTML, the one with the largest id is a response and the rest are revisits of it.
    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Duplicate rows are each written
    with the same record id. Pages with a null id are always responses. Unique pages are not shuffled.
    """
    warc_date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        col("page_id").cast("bigint"), "url", text_or_empty("html").alias("html")
    )
    duplicates = find_exact_duplicates(rows, "page_id", "html", normalize=None).where(
        ~col("kept")
    )
    joined = bloom_join(
        rows,
        stage(duplicates.select("page_id", "keep_id").distinct()),
        "page_id",
        "left",
    )

    def build_record_id(page_key: Column) -> Column:
        md5_hex = md5(concat_ws(" ", lit(warc_date), page_key, "digest"))
        return regexp_replace(
            md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    is_revisit = col("keep_id").isNotNull()
    page_id = col("page_id").cast("string")
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(coalesce(page_id, "url")),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": coalesce("url", lit("about:blank")),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Refers-To": when(is_revisit, build_record_id(col("keep_id"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_message = concat_ws(
        "",
        format_string(_HTTP_HEADER_TEMPLATE, octet_length("html")),
        when(~is_revisit, col("html")),
    )
    records = joined.withColumn("digest", base32_sha1(col("html"))).select(
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        http_message.cast("binary").alias("block"),
    )
    write_warc(records, path, **options)


def index_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each record.

    Size and digest are computed from the stored payload. A revisit inherits them from the response it
    references, and ``refers_to`` is that response's page id; all three are null if the response is missing.
    """

    def read_records(record_type: str, *columns: str) -> DataFrame:
        records = read_warc(
            spark, path, ["record_type", "warc_page_id", *columns]
        ).where(col("record_type") == record_type)
        return records.select(
            col("warc_page_id").try_cast("bigint").alias("page_id"),
            "record_type",
            *columns,
        )

    payload = col("payload")
    payload_metadata = {
        "payload_bytes": octet_length(payload).cast("bigint"),
        "payload_digest": base32_sha1(payload),
    }
    responses = stage(
        read_records("response", "record_id", "payload")
        .withColumns(payload_metadata)
        .drop("payload")
    )
    response_lookup = responses.select(
        "record_id", col("page_id").alias("refers_to"), *payload_metadata
    ).distinct()
    revisits = read_records("revisit", "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    indexed = revisits.join(response_lookup, "record_id", "left").unionByName(
        responses, allowMissingColumns=True
    )
    return indexed.select("page_id", *payload_metadata, "record_type", "refers_to")
