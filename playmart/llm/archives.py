"""Convert ARC files to WARC with payload deduplication, and read WARC files.

Archives are (path, content) rows, as returned by `read_files`. Tasks decompress one record at a time. The first pass
finds duplicate payloads across all files by shuffling digests rather than payloads. The second converts each ARC file
into one WARC file with the same records in the same order.
"""

from __future__ import annotations

import itertools
import posixpath
import re
import string
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.arc import FILEDESC_PREFIX, ArcFile, ArcRecord
from playmart.llm.warc import (
    HTTP_RESPONSE_CONTENT_TYPE,
    IDENTICAL_PAYLOAD_PROFILE,
    digest,
    format_record,
    parse_records,
    split_http,
)
from playmart.operators.joins import skew_join
from playmart.paths import SharedPath
from playmart.runtime import materialize

_CAPTURE_SCHEMA = """path string, record_id string, url string, date string, http_head binary, payload_bytes bigint,
    payload_digest string"""
_MANIFEST_SCHEMA = "path string, warc_path string, n_records bigint, n_revisits bigint, skipped_bytes bigint, error string"
_RECORD_SCHEMA = f"{_CAPTURE_SCHEMA}, record_type string, refers_to string, is_intact boolean, payload binary"
_RECORDS_PER_BATCH = 256


def make_file_writer(
    spark: SparkSession, location: str
) -> Callable[[str, Iterable[bytes]], str]:
    """Return a `write(name, chunks)` function that tasks call to write a file to a shared folder and get its path.

    A file becomes visible only once it is complete. Task retries overwrite it, so writes are idempotent.
    """
    folder = SharedPath(spark, location).absolute()
    folder.make_folder()
    uri = folder.uri

    def write(name: str, chunks: Iterable[bytes]) -> str:
        fs, base_path = FileSystem.from_uri(
            quote(re.sub(r"^s3a:", "s3:", uri), safe=":/@")
        )
        temp_path = posixpath.join(base_path, f".{uuid.uuid4().hex}.tmp")
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            out.writelines(chunks)
        fs.move(temp_path, posixpath.join(base_path, name))
        return f"{uri}/{name}"

    return write


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files in a folder as (path, content) rows. Each file must be smaller than 2 GB."""
    return spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        "path", "content"
    )


def convert_archives(
    arc_files: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    precedence: Column | str = "date",
) -> DataFrame:
    """Convert each ARC v1 or v2 file to a `.warc.gz` file in `folder`, and return a manifest with one row per file.

    A filedesc record becomes `warcinfo`, an HTTP or DNS response becomes `response`, and anything else `resource`.
    Record IDs are derived from the file path and record offset, so reruns produce byte-identical output.

    Complete HTTP responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the first by
    `precedence` stays a response, and the rest become `revisit` records with only their HTTP headers. `precedence`
    may reference path, url, date and http_head; nulls sort last, and ties are broken by the lowest record ID.

    A null path is treated as an empty string, null or empty content produces an empty file, and duplicate rows
    produce a single file. Other columns are ignored. Incomplete records are marked as truncated. Other corruption is
    reported in `skipped_bytes` or `error`, and all readable records are kept.
    """
    write = make_file_writer(arc_files.sparkSession, folder)
    arc_files = arc_files.select(F.coalesce("path", F.lit("")).alias("path"), "content")
    captures = _flat_map_rows(arc_files, _parse_captures, _CAPTURE_SCHEMA).where(
        F.col("payload_bytes") >= min_revisit_bytes
    )

    def convert_file(
        path: str, content: bytes | None, revisits: list[dict] | None
    ) -> Iterator[tuple]:
        arc_file = ArcFile(content)
        originals = {revisit["own_id"]: revisit for revisit in revisits or []}
        warc_path = write(
            _make_warc_filename(path),
            (_to_warc_record(path, record, originals) for record in arc_file),
        )
        yield path, warc_path, arc_file.n_records, len(
            originals
        ), arc_file.skipped_bytes, arc_file.error

    files_with_revisits = arc_files.join(
        _group_revisits_by_file(captures, precedence), "path", "left"
    )
    return materialize(
        _flat_map_rows(files_with_revisits, convert_file, _MANIFEST_SCHEMA), "manifest"
    ).distinct()


def read_records(warc_files: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Parse WARC files into one row per record, without a shuffle. Null or empty content yields no rows.

    The columns are path, record_id, url, date, http_head, payload_bytes, payload_digest, record_type, refers_to,
    is_intact (the block matches its declared length and SHA-1) and payload. Digests are computed from the stored
    payload, except for a revisit, which has an empty payload and declares the digest of the record it `refers_to`.
    The read fails if a file isn't WARC or its compressed data is corrupt.
    """

    def parse_file(path: str, content: bytes | None) -> Iterator[tuple]:
        for fields, block in parse_records(content):
            is_http = fields.get("content-type", "").startswith("application/http")
            http_head, payload = split_http(block) if is_http else (b"", block)
            record_type = fields.get("warc-type")
            declared_digest = fields.get("warc-block-digest", "")
            length_matches = str(len(block)) == fields.get("content-length")
            yield (
                path,
                *map(fields.get, ("warc-record-id", "warc-target-uri", "warc-date")),
                http_head,
                len(payload),
                (
                    fields.get("warc-payload-digest")
                    if record_type == "revisit"
                    else digest(payload)
                ),
                record_type,
                fields.get("warc-refers-to"),
                length_matches
                and (
                    not declared_digest.startswith("sha1:")
                    or declared_digest == digest(block)
                ),
                payload if with_payloads else None,
            )

    return _flat_map_rows(
        warc_files.select("path", "content"), parse_file, _RECORD_SCHEMA
    )


def _parse_captures(path: str, content: bytes | None) -> Iterator[tuple]:
    for record in ArcFile(content):
        http_head, payload = _split_http_record(record)
        if http_head and not record.is_truncated:
            url = _percent_encode(record.fields["url"])
            yield path, _make_record_id(path, record), url, _format_warc_date(
                record
            ), http_head, len(payload), digest(payload)


def _group_revisits_by_file(captures: DataFrame, precedence: Column | str) -> DataFrame:
    """List each file's duplicate-payload records with their originals. A list is bounded by its file's record count."""
    sort_key = F.struct(
        F.isnull("precedence"), "precedence", "record_id", "url", "date"
    ).alias("claim")
    candidates = materialize(
        captures.withColumn("precedence", F.coalesce(precedence)).drop("http_head"),
        "captures",
    )
    originals = candidates.groupBy("payload_digest").agg(
        F.min(sort_key).alias("original"), F.count("*").alias("n_copies")
    )
    record_digests = candidates.select(
        "path", "payload_digest", F.col("record_id").alias("own_id")
    )
    duplicates = skew_join(
        record_digests, originals.where("n_copies > 1"), ["payload_digest"]
    ).where("own_id <> original.record_id")
    revisits = F.collect_list(
        F.struct("own_id", "original.record_id", "original.url", "original.date")
    )
    return materialize(
        duplicates.groupBy("path").agg(revisits.alias("revisits")), "revisits"
    )


def _to_warc_record(
    path: str, record: ArcRecord, originals: Mapping[str, dict]
) -> bytes:
    url = _percent_encode(record.fields["url"])
    ip_address = record.fields["ip"]
    record_id = _make_record_id(path, record)
    common_fields = {
        "WARC-Record-ID": record_id,
        "WARC-Date": _format_warc_date(record),
    }
    if url.startswith(FILEDESC_PREFIX):
        warcinfo_fields = {
            "WARC-Filename": _make_warc_filename(path),
            "Content-Type": "text/plain",
        }
        return format_record(
            {"WARC-Type": "warcinfo", **common_fields, **warcinfo_fields}, record.block
        )

    http_head, payload = _split_http_record(record)
    fields = {
        "WARC-Type": "response" if http_head or url.startswith("dns:") else "resource",
        **common_fields,
        "WARC-Target-URI": url,
        "WARC-IP-Address": (
            None if ip_address in ("-", "0", "0.0.0.0") else _percent_encode(ip_address)
        ),
        "WARC-Payload-Digest": digest(payload),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        "Content-Type": (
            HTTP_RESPONSE_CONTENT_TYPE
            if http_head
            else _percent_encode(record.fields["content_type"], also=" ")
        ),
    }
    if original := originals.get(record_id):
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    return format_record(fields, http_head if original else record.block)


def _split_http_record(record: ArcRecord) -> tuple[bytes, bytes]:
    is_http = record.fields["url"].lower().startswith(("http:", "https:"))
    return split_http(record.block) if is_http else (b"", record.block)


def _make_record_id(path: str, record: ArcRecord) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record.offset}').urn}>"


def _format_warc_date(record: ArcRecord) -> str:
    return record.captured_at.isoformat() + "Z"


def _make_warc_filename(path: str) -> str:
    """Build a unique WARC filename from the ARC filename and a hash of its full path."""
    stem = re.sub(
        r"[^A-Za-z0-9-]+",
        "-",
        re.sub(r"(\.arc)?(\.gz)?$", "", posixpath.basename(path)),
    )
    return f"{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, path).hex[-16:]}.warc.gz"


def _percent_encode(text: str, also: str = "") -> str:
    return quote(text, safe=string.punctuation + also, errors="surrogateescape")


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Flat-map `func` over the rows of `df`, passing each row's values as positional arguments."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (values for batch in batches for values in zip(*batch.columns))
        output_rows = (
            row
            for values in input_rows
            for row in func(*(value.as_py() for value in values))
        )
        while batch_rows := list(itertools.islice(output_rows, _RECORDS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), schema=arrow_schema
            )

    return df.mapInArrow(map_batches, schema_ddl)
