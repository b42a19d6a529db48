"""Reader for ARC files, the web crawl archive format that preceded WARC.

A record is a header line followed by a content block, whose length in bytes is the header's last field. The first
record, `filedesc:`, declares the format version, which determines the other header fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from playmart.llm.warc import GZIP_MEMBER_ERRORS, open_archive, read_up_to

# Header line patterns for each version. Old crawlers left unescaped spaces in URLs and content types.
_HEADER_PREFIX_PATTERN = rb"(?P<url>[^ ]+(?: [^ ]*)*?) (?P<ip>\S+) (?P<date>\d{12}(?:\d\d)?) (?P<content_type>[^ ]*(?: [^ ]*)*?)"
_V2_FIELDS_PATTERN = rb" (?P<result_code>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+) (?P<filename>\S+)"
_HEADER_SUFFIX_PATTERN = rb" (?P<length>\d{1,18})\r?\n"
HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + _HEADER_SUFFIX_PATTERN),
    2: re.compile(_HEADER_PREFIX_PATTERN + _V2_FIELDS_PATTERN + _HEADER_SUFFIX_PATTERN),
}

FILEDESC_PREFIX = "filedesc:"
_VERSION_PATTERN = re.compile(rb"([12]) ")


@dataclass(frozen=True)
class ArcRecord:
    """A single ARC record. `offset` is in uncompressed bytes, and `fields` holds the parsed header line."""

    offset: int
    fields: dict[str, str]
    captured_at: datetime
    block: bytes

    @property
    def is_truncated(self) -> bool:
        return len(self.block) < int(self.fields["length"])


class ArcFile:
    """An iterable over the records of a plain or gzipped ARC file, or of several concatenated files.

    After a malformed header, lines are skipped until the next valid header and counted in `skipped_bytes`.
    A corrupt gzip member loses only its own records, and the first such failure is stored in `error`.
    """

    def __init__(self, content: bytes | None):
        self._content = content
        self.n_records = 0
        self.skipped_bytes = 0
        self.error: str | None = None

    def __iter__(self) -> Iterator[ArcRecord]:
        stream = open_archive(self._content)
        version = 1
        offset = 0
        while True:
            try:
                line = stream.readline()
                # A filedesc header is read before its version is known; the v1 pattern finds the length in both.
                is_filedesc = line.startswith(FILEDESC_PREFIX.encode())
                header = _parse_header(line, 1 if is_filedesc else version)
                block = read_up_to(stream, int(header[0]["length"])) if header else b""
            except GZIP_MEMBER_ERRORS as error:
                self.error = self.error or str(error)
                continue
            if not line:
                return
            if header:
                if is_filedesc and (version_match := _VERSION_PATTERN.match(block)):
                    version = int(version_match[1])
                    header = _parse_header(line, version) or header
                self.n_records += 1
                yield ArcRecord(offset, *header, block)
            elif line.strip():
                self.skipped_bytes += len(line)
            offset += len(line) + len(block)


def _parse_header(line: bytes, version: int) -> tuple[dict[str, str], datetime] | None:
    match = HEADER_PATTERNS[version].fullmatch(line)
    if not match:
        return None
    fields = {
        name: value.decode(errors="surrogateescape")
        for name, value in match.groupdict().items()
    }
    date = fields["date"]
    try:
        return fields, datetime(
            int(date[:4]),
            *(int(date[start : start + 2]) for start in range(4, len(date), 2)),
        )
    except ValueError:
        return None
