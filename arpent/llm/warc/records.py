"""Encode and parse WARC records, uncompressed or as one gzip member each. Content blocks are read lazily."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"
# Prefix of a gzip header whose only extra field, "sl", stores the member's compressed and uncompressed sizes.
_SIZED_MEMBER_PREFIX = (
    _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
)
_SIZED_HEADER_BYTES = len(_SIZED_MEMBER_PREFIX) + 8

_HEADER_READ_BYTES = 2**10
_BLOCK_READ_BYTES = 2**16
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")


class Record:
    """A WARC record with parsed headers, keyed by lowercase name. Its block is only decoded when read."""

    def __init__(self, offset: int, headers: dict[str, str], stream: BinaryIO) -> None:
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(f"the record at byte {offset} has no Content-Length")
        self.offset = offset
        self.headers = headers
        self._stream = stream
        self.n_unread = int(headers["content-length"])

    def read_block(self, max_bytes: int | None = None) -> bytes:
        """Read the rest of the block, up to ``max_bytes`` if given. Only valid until the next record is requested."""
        size = self.n_unread if max_bytes is None else min(self.n_unread, max_bytes)
        content = self._stream.read(size)
        if len(content) < size:
            raise ValueError(f"the record at byte {self.offset} is cut short")
        self.n_unread -= size
        return content


def encode_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, omitting null headers, escaping control characters and setting Content-Length."""
    fields = [
        (name, value)
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields),
        f"Content-Length: {len(block)}",
    ]
    header_text = "\r\n".join(
        _CONTROL_CHARS.sub(lambda match: quote(match[0]), line) for line in lines
    )
    return b"%b\r\n\r\n%b\r\n\r\n" % (header_text.encode(), block)


def gzip_member(record: bytes) -> bytes:
    """Compress a record as a standard gzip member, storing its size in the header so readers can skip it."""
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    body = (
        compressor.compress(record)
        + compressor.flush()
        + struct.pack("<II", zlib.crc32(record), len(record))
    )
    return (
        _SIZED_MEMBER_PREFIX
        + struct.pack("<II", _SIZED_HEADER_BYTES + len(body), len(record))
        + body
    )


def scan_records(file: BinaryIO, start: int, stop: int) -> Iterator[Record]:
    """Yield the records between byte offsets ``start`` and ``stop``, which must be record boundaries.

    Unread blocks are skipped. If a gzip member does not declare its size, the block must be decompressed
    to find its end, and is discarded in chunks.
    """
    file.seek(start)
    while (offset := file.tell()) < stop:
        prefix = file.read(_SIZED_HEADER_BYTES)
        file.seek(offset)
        if prefix.startswith(_GZIP_MAGIC):
            declared_size = (
                int.from_bytes(prefix[-8:-4], "little")
                if prefix[:-8] == _SIZED_MEMBER_PREFIX
                else 0
            )
            if offset + declared_size > stop:
                raise ValueError(f"the record at byte {offset} is cut short")
            yield from _scan_member(file, declared_size)
        elif prefix.startswith((b"\r", b"\n")):
            file.readline()
        else:
            record = Record(offset, _read_headers(file, offset) or {}, file)
            if file.tell() + record.n_unread > stop:
                raise ValueError(f"the record at byte {offset} is cut short")
            yield record
            file.seek(record.n_unread, io.SEEK_CUR)


def parse_http_message(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Return the status, headers and payload of an HTTP message. Only chunked transfer encoding is decoded."""
    head, *body = _BLANK_LINE.split(block, maxsplit=1)
    start_line, *header_lines = head.split(b"\n")
    status_match = re.match(rb"HTTP/\S+ +(\d{3})", start_line)
    headers = _parse_fields(header_lines)
    payload = b"".join(body)
    if "chunked" in headers.get("transfer-encoding", "").lower() and _CHUNK_SIZE.match(
        payload
    ):
        payload = b"".join(_decode_chunked_body(payload))
    return (int(status_match[1]) if status_match else None), headers, payload


class _GzipMemberReader(io.RawIOBase):
    """Streaming decompressor for one gzip member. At EOF, the file is positioned at the next member."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._zlib = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._zlib.eof:
            compressed = self._zlib.unconsumed_tail or self._file.read(
                min(len(buffer), _BLOCK_READ_BYTES)
            )
            decompressed = self._zlib.decompress(compressed, len(buffer))
            if self._zlib.eof:
                self._file.seek(-len(self._zlib.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise ValueError("the last gzip member is cut short")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _scan_member(file: BinaryIO, declared_size: int) -> Iterator[Record]:
    offset = file.tell()
    stream = io.BufferedReader(_GzipMemberReader(file), _HEADER_READ_BYTES)
    while (headers := _read_headers(stream, offset)) is not None:
        record = Record(offset, headers, stream)
        yield record
        if declared_size and record.n_unread:
            file.seek(offset + declared_size)
            return
        while record.n_unread:
            record.read_block(_BLOCK_READ_BYTES)


def _read_headers(stream: BinaryIO, offset: int) -> dict[str, str] | None:
    """Read the WARC version line and header fields, or return None at the end of the stream."""
    while (version := stream.readline(_HEADER_READ_BYTES)).isspace():
        pass
    if not version:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"no record starts at byte {offset}")
    return _parse_fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))


def _parse_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse ``Name: value`` lines, unfolding continuation lines and joining repeated fields with commas."""
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace").rstrip("\r")
        if name is not None and text.startswith((" ", "\t")):
            fields[name] += " " + text.strip(" \t")
        else:
            name, _, value = (part.strip(" \t") for part in text.partition(":"))
            name = name.lower()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decode_chunked_body(body: bytes) -> Iterator[bytes]:
    position = 0
    while (size_match := _CHUNK_SIZE.match(body, position)) and (
        size := int(size_match[1], 16)
    ):
        position = min(size_match.end() + size, len(body))
        yield body[size_match.end() : position]
