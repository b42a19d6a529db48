"""Read and write WARC records (ISO 28500): header fields, a blank line, and a content block of the declared length."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION = "WARC/1.1"
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
GZIP_MEMBER_ERRORS = (EOFError, zlib.error)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_READ_BYTES = 1 << 24


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into (status line and headers, raw payload). Any other block is returned as payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _HEADER_END_PATTERN.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record as its own gzip member so that readers can seek to it. Empty fields are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    compressor = zlib.compressobj(level=4, wbits=_GZIP_WBITS)
    return (
        compressor.compress(f"{VERSION}\r\n{header}\r\n".encode() + block + b"\r\n\r\n")
        + compressor.flush()
    )


def parse_records(content: bytes | None) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, content block) for each record in a plain or gzipped file. Field names are lowercased."""
    stream = open_archive(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and fields:
                fields[name.lower()] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name.lower()] = value.strip()
        yield fields, read_up_to(stream, int(fields.get("content-length", 0)))


def open_archive(content: bytes | None) -> BinaryIO:
    """Return a lazily decompressed stream. After raising one of `GZIP_MEMBER_ERRORS`, it resumes at the next member."""
    content = content or b""
    return (
        io.BufferedReader(_GzipMemberReader(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so that an incorrect declared length cannot cause a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


class _GzipMemberReader(io.RawIOBase):
    """Reads concatenated gzip members, avoiding the `gzip` module's large buffer copy after each small member."""

    def __init__(self, content: bytes):
        self._content = content
        self._position = 0
        self._member = None
        self._member_start = 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self._inflate(len(buffer))
        except GZIP_MEMBER_ERRORS:
            next_offset = self._content.find(_GZIP_MAGIC, self._member_start + 1)
            self._member, self._position = None, (
                next_offset if next_offset >= 0 else len(self._content)
            )
            raise
        buffer[: len(data)] = data
        return len(data)

    def _inflate(self, max_length: int) -> bytes:
        data = b""
        while not data and (self._member or self._position < len(self._content)):
            if not self._member:
                self._member, self._member_start = (
                    zlib.decompressobj(_GZIP_WBITS),
                    self._position,
                )
            decoder = self._member
            chunk = self._content[
                self._position : self._position + io.DEFAULT_BUFFER_SIZE
            ]
            data = decoder.decompress(chunk, max_length)
            if not chunk and not data:
                raise EOFError("the file ends inside a gzip member")
            self._member, unread = (
                (None, decoder.unused_data)
                if decoder.eof
                else (decoder, decoder.unconsumed_tail)
            )
            self._position += len(chunk) - len(unread)
        return data
