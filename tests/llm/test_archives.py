"""Tests for ARC to WARC conversion. All crawl data and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest

from playmart.llm.arc import ArcFile
from playmart.llm.archives import convert_archives, read_files, read_records
from tests.compare import local_path, collect_sorted_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# Mimics a record boundary in both the ARC and WARC formats.
ADVERSARIAL_PAYLOAD = b"\xff\x00\r\n\r\nWARC/1.1\r\n\nhttp://fake.example/ 192.0.2.9 20010101000000 text/html 3\nabc\n"


def record(version, url, block, date="19990102030405", content_type="text/html"):
    v2_fields = " 200 checksum - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def description(version):
    return record(
        version,
        "filedesc://crawl.arc",
        f"{version} 0 Test\nURL IP-address ...\n".encode(),
    )


def convert_and_read(spark, output_dir, files, **options):
    files_df = spark.createDataFrame(
        [(*file, "clash") for file in files],
        "path string, content binary, revisits string",
    )
    manifest = convert_archives(files_df, str(output_dir), **options)
    return manifest, read_records(read_files(spark, str(output_dir)))


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_splits_records_by_declared_length_in_both_arc_versions(pack):
    parts = []
    for version in (2, 1):
        parts += [
            description(version),
            record(
                version,
                "http://a.example/a b",
                ADVERSARIAL_PAYLOAD,
                "199901020304",
                "a/b; c=d",
            ),
        ]
    _, v2_record, _, v1_record = ArcFile(b"".join(map(pack, parts)))
    assert v2_record.fields == v1_record.fields | {
        "result_code": "200",
        "checksum": "checksum",
        "location": "-",
        "offset": "0",
        "filename": "crawl.arc",
    }
    assert (v1_record.fields["url"], v1_record.fields["content_type"]) == (
        "http://a.example/a b",
        "a/b; c=d",
    )
    assert (
        v2_record.block == v1_record.block == ADVERSARIAL_PAYLOAD
        and v1_record.offset == sum(map(len, parts[:3]))
    )


def test_conversion_sets_record_type_date_and_digest(spark, tmp_path):
    blocks = {
        "http://a.example/é x": HTTP_HEADER + ADVERSARIAL_PAYLOAD,
        "dns:a.example": b"A 192.0.2.1",
        "ftp://a.example/f": HTTP_HEADER,
    }
    content = description(1) + b"".join(
        record(1, url, block) for url, block in blocks.items()
    )
    manifest, records = convert_and_read(
        spark, tmp_path / "out folder", [("in/crawl.arc", content)]
    )
    rows = records.collect()
    assert [(row.record_type, row.url, row.payload) for row in rows[1:]] == [
        ("response", "http://a.example/%C3%A9%20x", ADVERSARIAL_PAYLOAD),
        ("response", "dns:a.example", b"A 192.0.2.1"),
        ("resource", "ftp://a.example/f", HTTP_HEADER),
    ]
    assert (
        rows[0].record_type == "warcinfo" and len({row.record_id for row in rows}) == 4
    )
    assert {(row.date, row.is_intact) for row in rows} == {
        ("1999-01-02T03:04:05Z", True)
    }
    assert (
        rows[1].payload_digest
        == "sha1:"
        + base64.b32encode(hashlib.sha1(ADVERSARIAL_PAYLOAD).digest()).decode()
    )

    warc_bytes = local_path(manifest.first().warc_path).read_bytes()
    first_member = zlib.decompressobj(wbits=31).decompress(warc_bytes)
    assert first_member.startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    ) and first_member.endswith(b"...\n\r\n\r\n")
    convert_and_read(spark, tmp_path / "out folder", [("in/crawl.arc", content)] * 2)
    assert [path.read_bytes() for path in (tmp_path / "out folder").iterdir()] == [
        warc_bytes
    ]


def test_deduplicates_payloads_across_files_keeping_earliest_capture(spark, tmp_path):
    def make_crawl_file(version, year):
        pages = {"large": HTTP_HEADER + b"same payload", "small": HTTP_HEADER + b"tiny"}
        records = [
            record(
                version,
                f"http://{year}.example/{name}",
                pages[name],
                f"{year}0101000000",
            )
            for name in pages
        ]
        return f"{year}/crawl.arc.gz", gzip.compress(
            description(version) + b"".join(records)
        )

    manifest, records = convert_and_read(
        spark,
        tmp_path,
        [make_crawl_file(1, 2003), make_crawl_file(2, 2001), make_crawl_file(1, 2002)],
        min_revisit_bytes=5,
    )
    original = records.filter("url = 'http://2001.example/large'").first()
    revisits = collect_sorted_rows(
        records.filter("record_type = 'revisit'"),
        "refers_to",
        "payload_digest",
        "http_head",
        "payload",
    )
    assert (
        revisits
        == [(original.record_id, original.payload_digest, HTTP_HEADER, b"")] * 2
    )
    assert collect_sorted_rows(manifest, "n_records", "n_revisits") == [
        (3, 0),
        (3, 1),
        (3, 1),
    ]


def test_reports_corruption_and_keeps_readable_records(spark, tmp_path):
    page = record(1, "http://a.example/", HTTP_HEADER + b"body")
    bad_date_record = record(1, "http://a.example/", b"lost", date="19991399000000")
    files = {
        None: None,
        "empty": b"",
        "garbage": b"not a header\n" + bad_date_record + page,
        "cut": page[:-3],
        "broken": gzip.compress(page) + gzip.compress(page)[:20],
    }
    manifest, records = convert_and_read(spark, tmp_path, files.items())
    assert collect_sorted_rows(
        manifest.selectExpr("path", "n_records", "skipped_bytes", "error IS NOT NULL")
    ) == [
        ("", 0, 0, False),
        ("broken", 1, 0, True),
        ("cut", 1, 0, False),
        ("empty", 0, 0, False),
        ("garbage", 1, 13 + len(bad_date_record), False),
    ]
    assert collect_sorted_rows(records, "record_type", "payload") == [
        ("response", b"bo"),
        ("response", b"body"),
        ("revisit", b""),
    ]
    assert b"WARC-Truncated" in gzip.decompress(
        next(tmp_path.glob("cut-*")).read_bytes()
    )


@pytest.mark.parametrize("size", [50, 100_000])
@pytest.mark.parametrize(
    "damage",
    [
        lambda member: member[: len(member) // 2],
        lambda member: member[:10] + b"\xff" * 9 + member[19:],
        bytes.swapcase,
    ],
    ids=["cut", "overwritten", "garbled"],
)
def test_recovers_records_after_corrupt_gzip_member(damage, size):
    blocks = [random.Random(seed).randbytes(size).hex().encode() for seed in range(4)]
    members = [
        gzip.compress(record(2, "http://a.example/", block), mtime=0)
        for block in blocks
    ]
    members[1] = damage(members[1])
    arc_file = ArcFile(gzip.compress(description(2)) + b"".join(members))
    _, *pages = arc_file
    assert [(page.block, page.fields["result_code"]) for page in pages] == [
        (blocks[i], "200") for i in (0, 2, 3)
    ]
    assert arc_file.error and len({page.offset for page in pages}) == 3


def test_empty_input_produces_no_records(spark, tmp_path):
    assert [df.count() for df in convert_and_read(spark, tmp_path / "out", [])] == [
        0,
        0,
    ]


def test_reader_detects_digest_mismatches_and_truncated_blocks(spark):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: a\r\n b\r\nContent-Length: 2\r\n"
    content = (
        header
        + b"\r\nok\r\n\r\n"
        + header
        + b"WARC-Block-Digest: sha1:AAAA\r\n\r\nno\r\n\r\n"
        + header
        + b"\r\nx"
    )
    records = read_records(
        spark.createDataFrame([("plain.warc", content)], "path string, content binary")
    )
    assert collect_sorted_rows(records, "payload", "is_intact") == [
        (b"no", False),
        (b"ok", True),
        (b"x", False),
    ]
